"""Shared DataFrame steps: unused column names and distributed numbering."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first variant of it that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, group: str, spread: Column, order: list[str], rows: int,
             name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``.

    A group may hold most of the rows, so it is dealt by the hash of ``spread``
    into about sqrt(``rows``) slices.  Rows are numbered inside their slice by
    ``order``, and the slice's start is the running total of the slices before it.
    """
    slices = max(1, math.isqrt(max(rows, 1)))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(slices)))
    starts = (sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.sum("_n").over(
                  Window.partitionBy(group).orderBy("_slice")) - F.col("_n"))
              .select(F.col(group).alias("_g"), F.col("_slice").alias("_s"), "_start"))
    within = sliced.withColumn("_at", F.row_number().over(
        Window.partitionBy(group, "_slice").orderBy(*order)) - 1)
    return (within.join(starts, (F.col(group) == F.col("_g")) & (F.col("_slice") == F.col("_s")))
            .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
            .drop("_slice", "_at", "_g", "_s", "_start"))
