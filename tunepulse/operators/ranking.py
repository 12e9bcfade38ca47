"""Ranking, top-k and look-back totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookback(df: DataFrame, as_of: Column, span: str, column: str = "time") -> DataFrame:
    """Rows with ``as_of - span <= time < as_of``."""
    lower = as_of - F.expr(f"INTERVAL {span}")
    return df.where((F.col(column) >= lower) & (F.col(column) < as_of))


def totals_with_latest_followers(df: DataFrame, keys: Sequence[str] = ("name",)) -> DataFrame:
    """Summed count per key; followers of the key's latest bucket, even if NULL."""
    return df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.max_by("followers", "time").alias("followers"))


def totals_with_lowest_count_followers(df: DataFrame) -> DataFrame:
    """Summed count per name; followers of the bucket with the smallest count.

    Ties go to the earliest time and NULL counts rank last, as a store keyed by
    (name, count) returned the group's first row.
    """
    order = F.struct(F.col("count").isNull(), F.col("count"), F.col("time"))
    return df.groupBy("name").agg(F.sum("count").alias("count"),
                                  F.min_by("followers", order).alias("followers"))


def count_order() -> list[Column]:
    """Count descending, then name ascending."""
    return [F.col("count").desc(), F.col("name").asc()]


def top_k(df: DataFrame, k: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Planned as a take-ordered (each task keeps its best ``k``), so only ``k``
    rows per task reach the final ranking.
    """
    order = list(order or count_order())
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per(df: DataFrame, keys: Sequence[str], k: int | None,
              order: Sequence[Column] | None = None) -> DataFrame:
    """Rank rows within each key group; keep ranks up to ``k`` (all if None).

    A rank filter right after ``row_number`` becomes a per-group limit that
    runs before the shuffle.
    """
    order = list(order or count_order())
    ranked = df.withColumn("rank", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked if k is None else ranked.where(F.col("rank") <= k)
