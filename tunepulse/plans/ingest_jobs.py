"""Ingest jobs: archive backfill, live statuses and follower polls.

Each ingest turns landed raw records into the messages the posts and
snapshot topics carry, sets aside what it cannot use with a reason, and can
publish and land both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.functions.json_members import parse_members, string_value, to_json_message
from tunepulse.functions.matching import first_term, mentions_any
from tunepulse.functions.text import ascii_fold, name_key
from tunepulse.functions.times import format_time, parse_post_time, shift_hours
from tunepulse.operators.dedupe import once_per
from tunepulse.operators.feeds import (LINE_KEY, archive_posts, archive_rejects, decode_polls,
                                       decode_posts, decode_snapshots, decode_statuses,
                                       first_statuses, poll_snapshots, read_posts, rejected)
from tunepulse.operators.counting import audience_rollup, mention_counts
from tunepulse.plans.common import keyword_terms, match_terms, table
from tunepulse.sources.sinks import feed_id, publish, read_current, write_rejects, write_version
from tunepulse.sources.tables import (SEARCH_RESPONSES, STATUS_RECORDS, TOPIC_MESSAGES,
                                      TWEET_ARCHIVE)


# --------------------------------------------------------------------------
# Archive
# --------------------------------------------------------------------------

def _per_line(spark: SparkSession, folder: str, name: str, value: Column) -> DataFrame:
    """One value of every archive line, taken before the copies are removed."""
    lines = table(spark, folder, TWEET_ARCHIVE).select(*LINE_KEY, value.alias(name))
    return once_per(lines, LINE_KEY)


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text member of every archive line parsed as JSON (NULL if absent)."""
    return _per_line(spark, folder, "text", string_value(parse_members(F.col("value"), ["text"])["text"]))


def extract_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """The created_at member of every archive line parsed as JSON, unparsed."""
    member = parse_members(F.col("value"), ["created_at"])["created_at"]
    return _per_line(spark, folder, "created_at", string_value(member))


def extract_text_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Positional extraction: piece 7 of the line split on double quotes."""
    return _per_line(spark, folder, "text", F.get(F.split(F.col("value"), '"', -1), 7))


def extract_created_at_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Positional creation time: piece 2, split on double quotes, of the
    part between the first and any later 'created_at'."""
    after = F.get(F.split(F.col("value"), "created_at", -1), 1)
    return _per_line(spark, folder, "created_at", F.get(F.split(after, '"', -1), 2))


def archive_backfill(spark: SparkSession, folder: str, publish_to: str | None = None,
                     rejects_to: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Archive lines turned into posts: source_file, line_no, text, time.

    Text is ASCII-folded, time is UTC.  With ``publish_to`` the posts are
    published as JSON messages ``{text, time}``; with ``rejects_to`` the
    lines that are not tweets are landed with file, line number and reason.
    A rerun over the same folder replaces what it has published.  The
    streaming form in :mod:`tunepulse.streaming.archive` runs the same plan
    over archive files and resumes without publishing a finished file twice.
    """
    posts = archive_posts(table(spark, folder, TWEET_ARCHIVE))
    if publish_to:
        publish(encode_posts(posts), publish_to, fmt, feed=f"archive {folder}")
    if rejects_to:
        write_rejects(archive_rejects(table(spark, folder, TWEET_ARCHIVE)), rejects_to)
    return posts


def encode_posts(posts: DataFrame) -> DataFrame:
    """Posts as JSON messages with members text and time, in that order."""
    return posts.withColumn("value", to_json_message(F.col("text"), format_time(F.col("time")).alias("time")))


def json_encode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled archive posts serialised as post messages."""
    return encode_posts(archive_posts(table(spark, folder, TWEET_ARCHIVE))).select(
        "source_file", "line_no", "value")


# --------------------------------------------------------------------------
# Live statuses
# --------------------------------------------------------------------------

def live_status_ingest(spark: SparkSession, folder: str, publish_to: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Valid live statuses mentioning a keyword: status_id, text, time.

    Keywords are the first 399 dictionary lines; text is kept as landed.
    """
    statuses = kept_statuses(spark, folder).select("status_id", "text", "time")
    if publish_to:
        publish(encode_posts(statuses), publish_to, fmt, feed=f"live {folder}")
    return statuses


def kept_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Valid statuses matching a keyword, with their author."""
    keywords = keyword_terms(spark, folder)
    valid = decode_statuses(table(spark, folder, STATUS_RECORDS)).where(F.col("reason").isNull())
    return valid.where(mentions_any(F.col("text"), keywords))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live statuses by outcome: kept, unmatched, or a reject reason."""
    keywords = keyword_terms(spark, folder)
    s = decode_statuses(table(spark, folder, STATUS_RECORDS))
    outcome = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        mentions_any(F.col("text"), keywords), F.lit("kept")).otherwise(F.lit("unmatched"))
    return s.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("statuses"))


def _first_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return first_statuses(table(spark, folder, STATUS_RECORDS).select(
        "status_id", "received_at", "created_at", "text"))


def fold_status_text(spark: SparkSession, folder: str) -> DataFrame:
    """Status text folded to ASCII: status_id, folded."""
    return _first_statuses(spark, folder).select("status_id", ascii_fold(F.col("text")).alias("folded"))


def status_post_times(spark: SparkSession, folder: str) -> DataFrame:
    """Status creation times parsed from either post time form."""
    return _first_statuses(spark, folder).select(
        "status_id", "created_at", parse_post_time(F.col("created_at")).alias("time"))


def status_local_times(spark: SparkSession, folder: str, hours: int = -4) -> DataFrame:
    """Status times moved by the producers' fixed offset and formatted."""
    t = parse_post_time(F.col("created_at"))
    return _first_statuses(spark, folder).select(
        "status_id", format_time(shift_hours(t, hours)).alias("local_time"))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and live posts as one feed, duplicates kept.

    Columns: source ('archive' or 'live'), origin ('file:line' or the status
    id), text, time.
    """
    archive = archive_posts(table(spark, folder, TWEET_ARCHIVE)).select(
        F.lit("archive").alias("source"),
        F.concat_ws(":", "source_file", F.col("line_no").cast("string")).alias("origin"),
        "text", "time")
    live = live_status_ingest(spark, folder).select(
        F.lit("live").alias("source"), F.col("status_id").cast("string").alias("origin"),
        "text", "time")
    return archive.unionByName(live)


# --------------------------------------------------------------------------
# Follower polls
# --------------------------------------------------------------------------

def audience_snapshot_ingest(spark: SparkSession, folder: str, publish_to: str | None = None,
                             rejects_to: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Follower snapshots from the first hit of each successful poll."""
    snaps = poll_snapshots(table(spark, folder, SEARCH_RESPONSES))
    if publish_to:
        msgs = snaps.withColumn("value", to_json_message(
            F.col("name"), F.col("followers"), F.col("popularity"), F.col("url")))
        publish(msgs, publish_to, fmt, feed=f"polls {folder}")
    if rejects_to:
        bad = decode_polls(table(spark, folder, SEARCH_RESPONSES)).where(F.col("reason").isNotNull())
        write_rejects(bad.select("query", "polled_at", "http_status", "reason"), rejects_to)
    return snaps


def keyed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Follower snapshots of the polls under their artist key; unnamed ones are dropped."""
    snaps = poll_snapshots(table(spark, folder, SEARCH_RESPONSES))
    return snaps.withColumn("name", name_key(F.col("name"))).where(F.col("name").isNotNull())


def artist_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's most recent follower count, popularity and link."""
    snaps = keyed_snapshots(spark, folder)
    # Latest poll first; ties go to the larger followers (NULL lowest), then
    # to the smaller query, which min_by over the reversed order picks.
    order = F.struct((-F.unix_micros("polled_at")).alias("t"), F.col("followers").isNull().alias("n"),
                     (-F.col("followers")).alias("f"), F.col("query").alias("q"))
    latest = snaps.groupBy("name").agg(
        F.min_by(F.struct("polled_at", "followers", "popularity", "url"), order).alias("_r"))
    return latest.select("name", "_r.polled_at", "_r.followers", "_r.popularity", "_r.url")


def audience_rollup_polls(spark: SparkSession, folder: str, width: str = "1 minute") -> DataFrame:
    """Per-minute follower and popularity maxima per artist from the polls."""
    snaps = keyed_snapshots(spark, folder).withColumn("time", F.col("polled_at"))
    return audience_rollup(snaps, width).select("name", "time", "followers", "popularity", "samples")


def searched_artist() -> Column:
    """The first search hit with the name that the poll searched for, NULL if it failed or found only others."""
    name = name_key(F.col("query"))
    same = F.filter("response.artists.items", lambda x: F.coalesce(name_key(x["name"]) == name, F.lit(False)))
    return F.when(F.col("http_status") == 200, F.get(same, 0))


def verified_follower_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly followers per artist from the search hit that is the artist searched for.

    Each poll counts, also failed ones and those that found someone else; the
    first hit with the searched name gives the followers, wherever it stands.
    """
    hit = searched_artist()
    polls = once_per(table(spark, folder, SEARCH_RESPONSES).select(
        "query", "polled_at", name_key(F.col("query")).alias("name"), hit.isNotNull().alias("matches"),
        hit["followers"]["total"].cast("bigint").alias("followers")), ["query", "polled_at"])
    return polls.groupBy("name", F.date_trunc("hour", "polled_at").alias("time")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("matches").alias("matched"),
        F.max("followers").alias("followers"))


def search_hit_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Polls whose first hit is not the artist searched for.

    match_position is the 1-based position of the first hit named like the
    query (trimmed, lower-cased), NULL when none is.
    """
    polls = decode_polls(table(spark, folder, SEARCH_RESPONSES)).where(F.col("reason").isNull())
    wanted = name_key(F.col("query"))
    first_key = name_key(F.col("name"))
    mismatched = polls.where(first_key.isNull() | (first_key != wanted))
    position = F.array_position("hits", wanted)
    return mismatched.select("query", "polled_at", F.col("name").alias("first_name"),
                             F.when(position > 0, position.cast("int")).alias("match_position"))


# --------------------------------------------------------------------------
# Rejects across feeds
# --------------------------------------------------------------------------

def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per feed and reason."""
    archive = archive_rejects(table(spark, folder, TWEET_ARCHIVE)).select(
        F.lit("archive").alias("feed"), "reason")
    live = decode_statuses(table(spark, folder, STATUS_RECORDS)).select(
        F.lit("live").alias("feed"), "reason")
    messages = table(spark, folder, TOPIC_MESSAGES)
    offsets = ["partition", "offset"]
    posts = once_per(rejected(decode_posts(messages), *offsets, "reason"), offsets).select(
        F.lit("posts").alias("feed"), "reason")
    snaps = once_per(rejected(decode_snapshots(messages), *offsets, "reason"), offsets).select(
        F.lit("snapshots").alias("feed"), "reason")
    polls = decode_polls(table(spark, folder, SEARCH_RESPONSES)).select(
        F.lit("polls").alias("feed"), "reason")
    every = archive.unionByName(live).unionByName(posts).unionByName(snaps).unionByName(polls)
    return (every.where(F.col("reason").isNotNull())
            .groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("records")))


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """The mention table that backfills have filled: the sum over all archives."""
    return read_current(spark, output).groupBy("name", "time").agg(F.sum("count").alias("count"))


def archive_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive posts that mention a tracked artist, each once: source_file, line_no, time, name."""
    name = first_term(F.col("text"), match_terms(spark, folder))
    posts = read_posts(table(spark, folder, TWEET_ARCHIVE)).select(*LINE_KEY, "time", name.alias("name"))
    return once_per(posts.where(F.col("name").isNotNull()), LINE_KEY)


def archive_mention_backfill(spark: SparkSession, folder: str, output: str | None = None,
                             width: str = "10 minutes", rejects_to: str | None = None) -> DataFrame:
    """Archive posts parsed, tagged and counted per artist and bucket in one batch.

    Fills the mention table for past days: name, time (bucket start), count.
    Archived posts are old, so they are counted as a batch rather than merged
    into a live stream where a watermark would drop them.  With ``output``
    the counts are written partitioned by archive folder and date.  A rerun
    over one folder replaces that folder's counts only, and
    :func:`read_backfill` adds up the folders, so archives may share dates.
    With ``rejects_to`` the lines that are not tweets are landed with their reason.
    """
    counts = mention_counts(archive_mentions(spark, folder), width).select("name", "time", "count")
    if output:
        write_version(counts.withColumn("date", F.to_date("time")), f"{output}/archive={feed_id(folder)}", ["date"])
    if rejects_to:
        write_rejects(archive_rejects(table(spark, folder, TWEET_ARCHIVE)), rejects_to)
    return counts
