"""Batch jobs over the landed message topics.

The posts topic carries ``{text, time}`` messages and the snapshot topic the
follower readings.  These jobs decode, tag and count them in one batch; the
streaming package runs the same plans incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunepulse.functions.times import bucket_start, stamp_processing_time
from tunepulse.operators.asof import latest_known
from tunepulse.operators.counting import (audience_rollup, mention_counts, mention_posts,
                                          message_volume, multi_mentions, tagged_posts,
                                          topic_snapshots)
from tunepulse.operators.dedupe import once_per
from tunepulse.operators.dictionary import genre_members, members_of
from tunepulse.operators.feeds import (MESSAGE_KEY, SNAPSHOTS_TOPIC, decode_posts,
                                       decode_snapshots, valid_posts)
from tunepulse.operators.ranking import (count_order, lookback, top_k, top_k_per,
                                         totals_with_latest_followers)
from tunepulse.operators.series import l2_normalize
from tunepulse.plans.common import (LIVE_ARTIST_LINE, REPORT_AS_OF, REPORT_GENRE,
                                    dictionary_line, instant, match_terms, table)
from tunepulse.sources.tables import GENRE_LISTS, TOPIC_MESSAGES


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TOPIC_MESSAGES)


def _mentions(spark: SparkSession, folder: str, within: Column | None = None) -> DataFrame:
    return mention_posts(_messages(spark, folder), match_terms(spark, folder), within)


def _starts_within(as_of: str, span: str, unit: str = "minute") -> Column:
    """Whether the minute, or other ``unit``, of a post or reading starts in the ``span`` before ``as_of``."""
    start = F.date_trunc(unit, "time")
    return (start >= instant(as_of) - F.expr(f"INTERVAL {span}")) & (start < instant(as_of))


# --------------------------------------------------------------------------
# Inspecting and decoding messages
# --------------------------------------------------------------------------

def topic_inspect(spark: SparkSession, folder: str, topic: str = SNAPSHOTS_TOPIC) -> DataFrame:
    """One topic's messages with partition, offset, broker time and text value."""
    m = _messages(spark, folder).where(F.col("topic") == topic)
    m = once_per(m.select("partition", "offset", "timestamp", "value"), ["partition", "offset"])
    return m.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def json_decode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post messages decoded to text and time; invalid JSON kept in ``corrupt``."""
    decoded = decode_posts(_messages(spark, folder))
    return once_per(decoded.select("partition", "offset", "text", "time", "corrupt"),
                    ["partition", "offset"])


def json_decode_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot messages decoded to typed, nullable columns."""
    decoded = decode_snapshots(_messages(spark, folder))
    return once_per(decoded.select("partition", "offset", "name", "followers", "popularity",
                                   "url", "genre", "event_time", "corrupt"),
                    ["partition", "offset"])


def topic_message_volume(spark: SparkSession, folder: str, width: str = "1 minute") -> DataFrame:
    """All messages per topic and minute of broker time, valid or not."""
    return message_volume(_messages(spark, folder), width)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values stored at several offsets of a topic (producer retries)."""
    m = once_per(_messages(spark, folder).where(F.col("value").isNotNull())
                 .select(*MESSAGE_KEY, "timestamp", "value"), MESSAGE_KEY)
    groups = m.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return groups.where(F.col("copies") >= 2).select(
        "topic", F.col("value").cast("string").alias("value"), "copies", "first_seen", "last_seen")


def late_arrival_report(spark: SparkSession, folder: str, late_after_s: int = 600) -> DataFrame:
    """Per event hour: posts, posts arriving late, and the largest lateness."""
    posts = once_per(valid_posts(_messages(spark, folder)).select("partition", "offset", "timestamp", "time"),
                     ["partition", "offset"])
    lateness = F.floor((F.unix_micros("timestamp") - F.unix_micros("time")) / 1_000_000)
    posts = posts.withColumn("lateness", lateness.cast("bigint"))
    return posts.groupBy(F.date_trunc("hour", "time").alias("time")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("lateness") > late_after_s, 1)).alias("late"),
        F.max("lateness").alias("max_lateness_s"))


# --------------------------------------------------------------------------
# Tagging and counting
# --------------------------------------------------------------------------

def tag_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid post with its tag (NULL when none): partition, offset, name."""
    tagged = tagged_posts(_messages(spark, folder), match_terms(spark, folder))
    return tagged.select("partition", "offset", "name")


def multi_mention_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts containing several tracked terms, with their tag and term count."""
    return multi_mentions(_messages(spark, folder), match_terms(spark, folder))


def mention_counts_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per artist and minute with the latest post time of the minute."""
    return mention_counts(_mentions(spark, folder), "1 minute", with_last_seen=True).select(
        "name", "time", "count", "last_seen")


def mention_counts_batch(spark: SparkSession, folder: str, width: str) -> DataFrame:
    """Mentions per artist and bucket of the given width, over the whole topic."""
    return mention_counts(_mentions(spark, folder), width).select("name", "time", "count")


def processing_time_counts(spark: SparkSession, folder: str,
                           now: str | None = "2026-03-16 06:00:00.250") -> DataFrame:
    """One batch's mentions per artist stamped with the processing time.

    ``now`` is the batch's wall clock (the current time when None); every
    post's own time is ignored.
    """
    counts = _mentions(spark, folder).groupBy("name").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("name", "count", stamp_processing_time(now).alias("time"))


def order_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist ranked by count within each ten-minute bucket."""
    counts = mention_counts_batch(spark, folder, "10 minutes")
    return top_k_per(counts, ["time"], None).select("time", "rank", "name", "count")


def batch_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` ten-minute counts in display order."""
    counts = mention_counts_batch(spark, folder, "10 minutes")
    order = count_order() + [F.col("time").asc()]
    return top_k(counts, n, order).select("rank", "name", "time", "count")


# --------------------------------------------------------------------------
# Mentions joined to followers
# --------------------------------------------------------------------------

def minute_followers(spark: SparkSession, folder: str, within: Column | None = None) -> DataFrame:
    """Per-minute follower maxima per artist from the snapshot topic."""
    return audience_rollup(topic_snapshots(_messages(spark, folder), within), "1 minute").select(
        "name", "time", "followers")


def mention_audience_join(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Per-minute mention counts joined to per-minute follower maxima.

    Both sides are aggregated before the join so repeated readings do not
    multiply counts.  ``how="left"`` keeps minutes without a reading.
    """
    counts = mention_counts_batch(spark, folder, "1 minute")
    joined = counts.join(minute_followers(spark, folder), ["name", "time"], how)
    return joined.select("name", "time", "count", "followers")


def mention_audience_join_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Inner minute join over the whole topic."""
    return mention_audience_join(spark, folder, "inner")


def mention_audience_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left minute join: every mention minute, followers where known."""
    return mention_audience_join(spark, folder, "left")


def mention_audience_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every mention minute with the artist's latest known followers and the minute they were read.

    Readings without followers are passed over; later readings never count.
    """
    readings = minute_followers(spark, folder).where(F.col("followers").isNotNull())
    known = latest_known(mention_counts_batch(spark, folder, "1 minute"), readings, ["name"])
    return known.select("name", "time", "count", "latest.followers", F.col("latest.time").alias("reading_time"))


def top_artists_by_genre_from_topic(spark: SparkSession, folder: str, genre: str = REPORT_GENRE,
                                    as_of: str = REPORT_AS_OF, span: str = "1 HOUR",
                                    k: int = 10) -> DataFrame:
    """The genre's top ``k`` computed straight from the topic.

    Tag, count and join per minute, keep the span and the genre, total per
    artist, and rank.  The span filter sits on the times of posts and readings,
    so it applies before copies are removed and before counting.
    """
    at, recent = instant(as_of), _starts_within(as_of, span)
    members = members_of(table(spark, folder, GENRE_LISTS), genre)
    counts = mention_counts(_mentions(spark, folder, recent), "1 minute")
    minutes = counts.join(minute_followers(spark, folder, recent), ["name", "time"])
    rows = lookback(minutes, at, span).join(members, "name", "left_semi")
    return top_k(totals_with_latest_followers(rows), k).select("rank", "name", "count", "followers")


def hourly_mentions(spark: SparkSession, folder: str, within: Column | None = None) -> DataFrame:
    """Hourly mention series per artist from the topic."""
    return mention_counts(_mentions(spark, folder, within), "1 hour").select("name", "time", "count")


def hourly_followers(spark: SparkSession, folder: str, within: Column | None = None) -> DataFrame:
    """Hourly follower series per artist (maximum non-NULL reading)."""
    return audience_rollup(topic_snapshots(_messages(spark, folder), within), "1 hour").select(
        "name", "time", "followers")


def trend_compare_from_topic(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                             hours: int = 5) -> DataFrame:
    """The trend comparison computed from the topic instead of the store.

    Only the messages of these hours are shuffled, however long the topic is.
    """
    recent = _starts_within(as_of, f"{hours} HOURS", "hour")
    mentions = l2_normalize(hourly_mentions(spark, folder, recent), "count", "count_scaled")
    audience = l2_normalize(hourly_followers(spark, folder, recent), "followers", "followers_scaled")
    joined = mentions.select("name", "time", "count_scaled").join(
        audience.select("name", "time", "followers_scaled"), ["name", "time"], "full")
    return joined.select("name", "time", "count_scaled", "followers_scaled")


def live_series_from_topic(spark: SparkSession, folder: str, name: str | None = None,
                           as_of: str = REPORT_AS_OF, span: str = "10 MINUTES") -> DataFrame:
    """One artist's per-second mentions over the span, computed from the topic.

    The artist and span filters apply to the posts before counting.
    """
    if name is None:
        name = dictionary_line(spark, folder, LIVE_ARTIST_LINE)
    recent = _mentions(spark, folder, _starts_within(as_of, f"{span} 1 MINUTE"))
    posts = lookback(recent, instant(as_of), span).where(F.col("name") == F.lit(name))
    return mention_counts(posts, "1 second").select("time", "count")


def genre_mention_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mentions per genre and the genre's share of the hour's tagged posts."""
    hourly = hourly_mentions(spark, folder)
    members = genre_members(table(spark, folder, GENRE_LISTS))
    per_genre = hourly.join(members, "name").groupBy("genre", "time").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("artists"))
    totals = hourly.groupBy("time").agg(F.sum("count").alias("_total"))
    return per_genre.join(totals, "time").select(
        "genre", "time", "count", "artists",
        (F.col("count").cast("double") / F.col("_total")).alias("share"))


def late_post_drop_report(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Mentions that a stream with short allowed lateness keeps and drops, per ten-minute bucket.

    The topic is replayed in ten-minute intervals of arrival.  An interval's
    watermark is the latest post time of all intervals before it minus
    ``lateness``; a post whose bucket has ended by then is dropped.  Posts are
    counted per interval and bucket first, so the running maximum and the join
    see one row per interval, whatever the number of posts.
    """
    width = "10 minutes"
    arrived = _mentions(spark, folder).select(
        bucket_start(F.col("timestamp"), width).alias("arrival"), F.col("time").alias("posted"))
    posts = arrived.groupBy("arrival", bucket_start(F.col("posted"), width).alias("time")).agg(
        F.count(F.lit(1)).alias("posts"), F.max("posted").alias("latest"))
    before = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    marks = posts.groupBy("arrival").agg(F.max("latest").alias("latest")).select(
        "arrival", (F.max("latest").over(before) - F.expr(f"INTERVAL {lateness}")).alias("watermark"))
    late = F.coalesce(F.col("time") + F.expr(f"INTERVAL {width}") <= F.col("watermark"), F.lit(False))
    return posts.join(marks, "arrival").groupBy("time").agg(
        F.sum(F.when(late, 0).otherwise(F.col("posts"))).alias("kept"),
        F.sum(F.when(late, F.col("posts")).otherwise(0)).alias("dropped"))
