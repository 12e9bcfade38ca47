"""The keyed result store, rebuilt from its write log.

The result store keeps five keyed tables; its write log lists every write
with its time.  Resolving the log keeps, per key, the write with the latest
``written_at``; equal write times go to the larger count, then the larger
followers, NULL lowest.  Names are keyed trimmed and lower-cased.  The
resolution is a hash aggregation on the key with partial aggregation, so a
key written many times costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunepulse.functions.text import name_key
from tunepulse.operators.dedupe import latest_by

RESULT = "result"
LIVE = "live"
MENTION_TREND = "twittertrend"
AUDIENCE_TREND = "spotifytrend"
MENTION_BATCHES = "realtime"
STORED_TABLES = (RESULT, LIVE, MENTION_TREND, AUDIENCE_TREND, MENTION_BATCHES)


def _nulls_lowest(col: str) -> list[Column]:
    return [F.col(col).isNotNull(), F.col(col)]


def write_order(first: str = "count", second: str = "followers") -> Column:
    """Order of competing writes: written_at, then the two values, NULL lowest."""
    return F.struct(F.col("written_at"), *_nulls_lowest(first), *_nulls_lowest(second))


def keyed_writes(writes: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Write log rows of the given tables with artist keys."""
    if tables:
        writes = writes.where(F.col("table_name").isin(list(tables)))
    return writes.withColumn("name", name_key(F.col("name")))


def resolve_store(writes: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Current contents of the stored tables, keyed by (table_name, name, time).

    Columns: table_name, name, time, count, followers, written_at.
    """
    return latest_by(keyed_writes(writes, tables), ["table_name", "name", "time"],
                     write_order(), ["count", "followers", "written_at"])


def stored_table(writes: DataFrame, table: str, lower: Column | None = None,
                 upper: Column | None = None, names: DataFrame | None = None) -> DataFrame:
    """One resolved table (name, time, count, followers), optionally bounded.

    The time bounds are applied before the resolution so that they reach the
    Parquet scan; ``names`` (a DataFrame with a ``name`` column) restricts the
    writes to those artists before they are shuffled for the resolution.
    """
    rows = keyed_writes(writes, [table])
    if lower is not None:
        rows = rows.where(F.col("time") >= lower)
    if upper is not None:
        rows = rows.where(F.col("time") < upper)
    if names is not None:
        rows = rows.join(names, "name", "left_semi")
    # The follower series is about followers, so they decide between its equal write times.
    order = write_order("followers", "count") if table == AUDIENCE_TREND else write_order()
    return latest_by(rows, ["name", "time"], order, ["count", "followers"])


def upsert_by_count(writes: DataFrame, table: str = RESULT) -> DataFrame:
    """The table as a store keyed by (name, count) would hold it.

    Of all writes with one key, whatever their time, the latest written_at
    wins; ties go to the later time, then the larger followers.  Two minutes
    with equal counts leave one row.
    """
    rows = keyed_writes(writes, [table])
    order = F.struct(F.col("written_at"), F.col("time"), *_nulls_lowest("followers"))
    return latest_by(rows, ["name", "count"], order, ["time", "followers"])
