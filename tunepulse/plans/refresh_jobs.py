"""Incremental maintenance of the result store: new writes touch only their own dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.operators.store import resolve_store
from tunepulse.plans.common import instant, table
from tunepulse.session import run_folder
from tunepulse.sources.sinks import read_parts, write_version
from tunepulse.sources.tables import STORE_WRITES

# When the tables were last brought up to date.
LAST_REFRESH = "2026-03-15 12:00:00"
PART = ["table_name", "date"]
KEY = ["table_name", "name", "time"]


def apply_writes(spark: SparkSession, writes: DataFrame, store: str) -> DataFrame:
    """Apply ``writes`` to the tables stored at ``store`` and tell what changed, per table and date.

    Returns table_name, date, inserted, updated, rows and count.  Only the
    dates that the writes concern are read, merged and written anew; the files
    of all others stay as they are.  The last write of a key wins, whichever
    side it is on, so applying the same writes again leaves the same rows.
    """
    new = resolve_store(writes).withColumn("date", F.to_date("time"))
    # One row per table and date.
    touched = [tuple(r) for r in new.select(*PART).distinct().collect()]
    stored = read_parts(spark, store, PART, touched, new.schema)
    both = stored.withColumn("stored", F.lit(True)).unionByName(new.withColumn("written", F.lit(True)), allowMissingColumns=True)
    origin = both.groupBy(*KEY).agg(F.max("stored").alias("stored"), F.max("written").alias("written"))
    merged = resolve_store(both).join(origin, KEY).withColumn("date", F.to_date("time"))
    version = write_version(merged.repartition(*PART), store, PART)
    merged = spark.read.schema(merged.schema).parquet(version)
    return merged.groupBy(*PART).agg(
        F.count_if(F.col("stored").isNull()).alias("inserted"),
        F.count_if(F.col("stored") & F.col("written")).alias("updated"),
        F.count(F.lit(1)).alias("rows"), F.sum("count").alias("count"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current contents of all stored tables: table_name, name, time, count, followers, written_at."""
    schema = "table_name string, name string, time timestamp, count bigint, followers bigint, written_at timestamp, date date"
    return read_parts(spark, store, PART, None, schema).drop("date")


def store_refresh(spark: SparkSession, folder: str, store: str | None = None, since: str = LAST_REFRESH) -> DataFrame:
    """Apply the writes that came since the last refresh; what changed, per table and date.

    ``store`` is the folder of the stored tables.  Without one they are first
    built from the writes before ``since``.
    """
    writes = table(spark, folder, STORE_WRITES)
    if store is None:
        store = run_folder(spark, "store")
        apply_writes(spark, writes.where(F.col("written_at") < instant(since)), store)
    return apply_writes(spark, writes.where(F.col("written_at") >= instant(since)), store)
