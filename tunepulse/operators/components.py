"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunepulse.session import saved


def _toward_smallest(links: DataFrame, node: str, other: str, label: str) -> DataFrame:
    """Rows (``node``, ``low``): the smallest of each node and its neighbours.

    Written out so that the join against it reads plain shuffles on both
    sides, which adaptive execution can split when one node has most links.
    """
    return saved(links.groupBy(F.col(node).alias("at"))
                 .agg(F.min(other).alias("low")).select("at", F.least("at", "low").alias("low")), label)


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node: columns ``id`` and ``component``.

    ``component`` is the smallest id reachable through ``links``.  Each pass
    hangs every neighbour on the smallest one seen (first the larger
    neighbours, then the smaller ones) until the links form stars around their
    components' smallest ids; passes grow with the logarithm of the longest
    path.  Only a row count and a checksum reach the driver.  Nodes without a
    link to another node, and links with a null end, do not appear.
    """
    edges = saved(links.where(F.col(left) != F.col(right))
                  .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                  .distinct(), "links")
    state = _checksum(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            edges.select("low", "high"))
        smallest = _toward_smallest(both, "u", "v", "large-star-low")
        large = (both.where("v > u").join(smallest, F.col("u") == F.col("at"))
                 .select(F.col("v").alias("high"), "low").distinct())
        large = saved(large, "large-star")
        smallest = _toward_smallest(large, "high", "low", "small-star-low").withColumnRenamed(
            "low", "root")
        small = (large.join(smallest, F.col("high") == F.col("at"))
                 .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                 .where("high != low").distinct())
        edges = saved(small, "small-star")
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _checksum(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
