"""As-of join: each row with the latest value known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, readings: DataFrame, keys: Sequence[str], time: str = "time",
                 block: str = "day") -> DataFrame:
    """``rows`` with ``latest``: the key's newest reading at or before the row's time, however old.

    ``latest`` is a struct of the readings' columns other than ``keys``, NULL
    before the first reading; a key has at most one reading at a time.  The
    history of a busy key is cut into blocks of time (a unit of
    ``date_trunc``), so that no task holds all of it.  Each block starts with
    the last reading of the blocks before it, one row per key and block.
    """
    latest = F.struct(*(c for c in readings.columns if c not in keys))
    both = rows.withColumn("_row", F.lit(True)).unionByName(
        readings.select(*keys, time, latest.alias("latest"), F.lit(False).alias("_row")), allowMissingColumns=True)
    both = both.withColumn("_block", F.date_trunc(block, time))
    # At equal times the reading comes first.
    so_far = Window.partitionBy(*keys, "_block").orderBy(time, "_row")
    filled = both.withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where("_row")

    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(*keys, "_block").agg(F.max_by("latest", F.when(F.col("latest").isNotNull(), F.col(time))).alias("_end"))
    starts = ends.select(*keys, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    return (filled.join(starts, [*keys, "_block"])
            .select(*rows.columns, F.coalesce("latest", "_start").alias("latest")))
