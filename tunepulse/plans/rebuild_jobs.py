"""Rebuilding the result store from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.operators.feeds import archive_rejects, decode_polls, decode_statuses
from tunepulse.operators.store import AUDIENCE_TREND, LIVE, MENTION_BATCHES, MENTION_TREND, RESULT
from tunepulse.plans.analytics_jobs import tagged_statuses
from tunepulse.plans.common import table
from tunepulse.plans.ingest_jobs import archive_mentions, keyed_snapshots
from tunepulse.sources.sinks import read_current, write_rejects, write_version
from tunepulse.sources.tables import SEARCH_RESPONSES, STATUS_RECORDS, TWEET_ARCHIVE

# Bucket widths, in seconds, of the stored tables that posts and follower snapshots fill.
POST_TABLES = {LIVE: 1, RESULT: 60, MENTION_BATCHES: 600, MENTION_TREND: 3600}
SNAPSHOT_TABLES = {RESULT: 60, AUDIENCE_TREND: 3600}


def _bucketed(rows: DataFrame, tables: dict[str, int]) -> DataFrame:
    """Each row once per stored table, with the start of its bucket there."""
    width = F.create_map(*(F.lit(x) for table_width in tables.items() for x in table_width))
    second = F.unix_seconds("time")
    spread = rows.select("*", F.explode(width).alias("table_name", "width"))
    return spread.withColumn("time", F.timestamp_seconds(second - F.pmod(second, "width")))


def store_rebuild(spark: SparkSession, folder: str, output: str | None = None,
                  rejects_to: str | None = None) -> DataFrame:
    """All stored tables, rebuilt from the archive, the live statuses and the follower polls.

    Columns: table_name, name, time (bucket start), count, followers.  The
    result table holds the minutes with both a post and a snapshot of the
    artist.  With ``output`` the tables are written there, partitioned by
    their name, as a version that replaces the one before.  With
    ``rejects_to`` the unusable lines, statuses and polls are landed with
    their reason, each feed in its own part.
    """
    posts = archive_mentions(spark, folder).select("name", "time").unionByName(
        tagged_statuses(spark, folder).select("name", "time"))
    # Counting by second first leaves few rows to spread over the tables.
    posts = posts.groupBy("name", F.date_trunc("second", "time").alias("time")).agg(F.count(F.lit(1)).alias("posts"))
    snapshots = keyed_snapshots(spark, folder).select("name", F.col("polled_at").alias("time"), "followers")
    rows = _bucketed(posts, POST_TABLES).unionByName(
        _bucketed(snapshots.withColumn("snapshot", F.lit(True)), SNAPSHOT_TABLES), allowMissingColumns=True)
    store = rows.groupBy("table_name", "name", "time").agg(
        F.sum("posts").alias("count"), F.max("followers").alias("followers"), F.max("snapshot").alias("polled"))
    store = store.where((F.col("table_name") != RESULT) | (F.col("count").isNotNull() & F.col("polled"))).drop("polled")
    if rejects_to:
        feeds = {"archive": archive_rejects(table(spark, folder, TWEET_ARCHIVE)),
                 "live": decode_statuses(table(spark, folder, STATUS_RECORDS)),
                 "polls": decode_polls(table(spark, folder, SEARCH_RESPONSES)).drop("hits")}
        for feed, rejects in feeds.items():
            write_rejects(rejects.where(F.col("reason").isNotNull()), f"{rejects_to}/feed={feed}")
    if output:
        write_version(store, output, ["table_name"])
        return read_current(spark, output, schema=store.schema).select(store.columns)
    return store
