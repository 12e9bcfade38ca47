"""The mention and audience jobs as Structured Streaming queries.

Posts and follower readings are decoded with declared rules, tagged, and
aggregated in event-time windows under a watermark (the allowed lateness);
state older than the watermark is dropped, so it stays bounded however long
the job runs.  Copies of messages are removed within the watermark.  Outputs
go to keyed tables in update mode, so a table always holds the current count
of every bucket, closed or still open; the batch forms in
:mod:`tunepulse.plans` compute the same rows in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.functions.matching import first_term
from tunepulse.operators.feeds import (POSTS_TOPIC, SNAPSHOTS_TOPIC, rejected_messages,
                                       snapshot_readings, valid_posts)
from tunepulse.sources.tables import TOPIC_MESSAGES, stream_table

# Lateness allowed for posts and readings before their bucket is closed.
LATENESS = "6 hours"


def message_stream(spark: SparkSession, folder: str | None = None, fmt: str = "files",
                   options: dict[str, str] | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Topic messages as a stream, with the Kafka source's columns.

    ``fmt="kafka"`` subscribes to the posts and snapshot topics (the
    connector must be on the class path and ``options`` must name the
    brokers); the default reads landed message files from ``folder``, a whole
    backlog as one micro-batch.  The watermark moves between micro-batches, and
    the part files of a table are in no order of time, so splitting them would
    drop older rows as late.  Pass ``files_per_trigger`` only for files whose
    modification times follow the times of their messages.
    Message volume per batch is observed as the metric ``volume``.
    """
    if fmt == "kafka":
        opts = {"subscribe": f"{POSTS_TOPIC},{SNAPSHOTS_TOPIC}"}
        opts.update(options or {})
        stream = spark.readStream.format("kafka").options(**opts).load()
    else:
        stream = stream_table(spark, folder, TOPIC_MESSAGES, files_per_trigger)
    return stream.observe("volume", F.count(F.lit(1)).alias("messages"))


def stream_rejects(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Unusable messages of both topics, copies dropped within the watermark of their broker time."""
    return (rejected_messages(messages).withWatermark("timestamp", lateness)
            .dropDuplicates(["topic", "partition", "offset", "timestamp"]))


def stream_tagged_posts(messages: DataFrame, terms: Sequence[str],
                        lateness: str = LATENESS) -> DataFrame:
    """Tagged posts (name, time, partition, offset), copies dropped within the watermark."""
    posts = valid_posts(messages).select("partition", "offset", "time",
                                         first_term(F.col("text"), terms).alias("name"))
    posts = posts.where(F.col("name").isNotNull()).withWatermark("time", lateness)
    return posts.dropDuplicates(["partition", "offset", "time"])


def stream_readings(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Follower readings (name, time, followers, popularity), copies dropped."""
    readings = snapshot_readings(messages).withWatermark("time", lateness)
    return readings.dropDuplicates(["partition", "offset", "time"])


def stream_mention_counts(messages: DataFrame, terms: Sequence[str], width: str,
                          lateness: str = LATENESS) -> DataFrame:
    """Mentions per (name, bucket): name, time, count."""
    posts = stream_tagged_posts(messages, terms, lateness)
    counts = posts.groupBy(F.window("time", width), "name").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("name", F.col("window.start").alias("time"), "count")


def stream_audience(messages: DataFrame, width: str, lateness: str = LATENESS) -> DataFrame:
    """Follower readings per (name, bucket): name, time, followers, popularity, samples."""
    readings = stream_readings(messages, lateness)
    agg = readings.groupBy(F.window("time", width), "name").agg(
        F.max("followers").alias("followers"), F.max("popularity").alias("popularity"),
        F.count(F.lit(1)).alias("samples"))
    return agg.select("name", F.col("window.start").alias("time"), "followers", "popularity", "samples")


def stream_mention_audience(messages: DataFrame, terms: Sequence[str], how: str = "inner",
                            width: str = "1 minute", lateness: str = LATENESS) -> DataFrame:
    """Per-bucket mention counts joined to follower maxima by artist.

    Both sides are brought to one shape and co-grouped by (bucket, name) in a
    single stateful aggregation: mention rows add to ``count``, readings to
    ``followers`` and ``readings``.  Each side carries its own watermark, and
    the query's watermark is the slower of the two, so a bucket closes only
    when both sides have passed it.  ``how="inner"`` keeps buckets seen on
    both sides, ``how="left"`` every bucket with mentions.  Aggregating before
    pairing means repeated readings never multiply counts.
    """
    posts = stream_tagged_posts(messages, terms, lateness).select(
        "name", "time", F.lit(1).alias("posts"), F.lit(None).cast("bigint").alias("followers"),
        F.lit(0).alias("reading"))
    readings = stream_readings(messages, lateness).select(
        "name", "time", F.lit(0).alias("posts"), "followers", F.lit(1).alias("reading"))
    both = posts.unionByName(readings)
    agg = both.groupBy(F.window("time", width), "name").agg(
        F.sum("posts").alias("count"), F.max("followers").alias("followers"),
        F.sum("reading").alias("readings"))
    keep = F.col("count") > 0
    if how == "inner":
        keep = keep & (F.col("readings") > 0)
    return agg.where(keep).select("name", F.col("window.start").alias("time"),
                                  F.col("count").cast("bigint").alias("count"), "followers")
