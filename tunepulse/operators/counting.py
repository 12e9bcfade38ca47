"""Tagging posts and counting mentions and follower readings per bucket.

Counting is a hash aggregation on (artist, bucket) with a map-side partial
aggregate, so each task ships at most one row per artist and bucket however
many posts one artist has.  Copies of messages are removed before counting
by a shuffle on the message identity, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunepulse.functions.matching import first_term, terms_found
from tunepulse.functions.times import bucket_start
from tunepulse.operators.dedupe import once_per
from tunepulse.operators.feeds import snapshot_readings, valid_posts


def tag_first_mention(posts: DataFrame, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Add ``name``: the highest-priority term found in the lower-cased text."""
    return posts.withColumn("name", first_term(F.col(text), terms))


def tagged_posts(messages: DataFrame, terms: Sequence[str], keep_text: bool = False) -> DataFrame:
    """Valid posts of the topic, each message once, with their tag.

    Columns: partition, offset, timestamp, time, name (NULL when untagged)
    and, on request, text.  Tagging happens before the copies are removed so
    that the shuffle moves short rows.
    """
    cols = ["partition", "offset", "timestamp", "time", "name"] + (["text"] if keep_text else [])
    posts = tag_first_mention(valid_posts(messages), terms).select(*cols)
    return once_per(posts, ["partition", "offset"])


def mention_posts(messages: DataFrame, terms: Sequence[str], within: Column | None = None) -> DataFrame:
    """Tagged posts only (untagged ones dropped): partition, offset, timestamp, time, name.

    ``within`` is a condition on the post, applied before copies are removed,
    so a report over an hour shuffles that hour's mentions only.
    """
    posts = valid_posts(messages)
    if within is not None:
        posts = posts.where(within)
    posts = tag_first_mention(posts, terms).where(F.col("name").isNotNull())
    return once_per(posts.select("partition", "offset", "timestamp", "time", "name"), ["partition", "offset"])


def multi_mentions(messages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Posts containing at least two terms: partition, offset, name, matches."""
    posts = valid_posts(messages).select(
        "partition", "offset", terms_found(F.col("text"), terms).alias("found"))
    posts = once_per(posts.where(F.size("found") >= 2), ["partition", "offset"])
    return posts.select("partition", "offset", F.get("found", 0).alias("name"),
                        F.size("found").cast("int").alias("matches"))


def mention_counts(tagged: DataFrame, width: str, with_last_seen: bool = False) -> DataFrame:
    """Posts per (name, bucket): name, time (bucket start), count[, last_seen]."""
    aggs = [F.count(F.lit(1)).alias("count")]
    if with_last_seen:
        aggs.append(F.max("time").alias("last_seen"))
    counts = tagged.groupBy("name", bucket_start(F.col("time"), width).alias("time")).agg(*aggs)
    return counts


def audience_rollup(readings: DataFrame, width: str) -> DataFrame:
    """Follower readings per (name, bucket).

    Columns: name, time, followers, popularity, samples.  Followers and
    popularity are independent maxima of the non-NULL values (not one
    reading), and samples counts the readings.
    """
    return readings.groupBy("name", bucket_start(F.col("time"), width).alias("time")).agg(
        F.max("followers").alias("followers"),
        F.max("popularity").alias("popularity"),
        F.count(F.lit(1)).alias("samples"))


def topic_snapshots(messages: DataFrame, within: Column | None = None) -> DataFrame:
    """Valid follower readings of the topic, each message once.

    ``within`` is a condition on the reading, applied before copies are removed.
    """
    readings = snapshot_readings(messages)
    if within is not None:
        readings = readings.where(within)
    return once_per(readings, ["partition", "offset"])


def message_volume(messages: DataFrame, width: str = "1 minute") -> DataFrame:
    """Messages per (topic, bucket of broker time), valid or not: topic, time, messages."""
    distinct = once_per(messages.select("topic", "partition", "offset", "timestamp"),
                        ["topic", "partition", "offset"])
    return distinct.groupBy("topic", bucket_start(F.col("timestamp"), width).alias("time")).agg(
        F.count(F.lit(1)).alias("messages"))
