"""Removing copies that the landing process introduced.

Landed tables hold rows read or dumped twice.  Copies are whole-row equal, so
dropping duplicates on the identifying key is exact.  Jobs project to the
columns they need before calling these, so that the shuffle that removes the
copies moves small rows; the key (a message offset, a file line, a post id)
spreads evenly over partitions even when one artist dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once_per(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies."""
    return df.dropDuplicates(list(keys))


def earliest_per(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` per ``key`` (all columns kept)."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def latest_by(df: DataFrame, keys: Sequence[str], order: Column,
              values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the largest ``order``."""
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values])
