"""Decoding of the four input feeds into posts and follower snapshots.

Every decoder keeps each input record once and labels the records it sets
aside with the first failing reason, so that a job can both continue with the
valid rows and account for the rejected ones.

Feeds
-----
posts topic     JSON ``{text, time}`` messages (topic ``twitter``)
snapshot topic  JSON ``{name, followers, popularity, url[, genre, timestamp]}``
                messages (topic ``spotify``)
tweet archive   raw tweet JSON lines, one per file line
live statuses   landed statuses of the streaming API
search polls    landed artist-search responses of the follower poller
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunepulse.functions.json_members import integer_value, parse_members, string_value
from tunepulse.functions.text import ascii_fold, name_key
from tunepulse.functions.times import (parse_archive_time, parse_live_time)
from tunepulse.operators.dedupe import earliest_per, once_per

POSTS_TOPIC = "twitter"
SNAPSHOTS_TOPIC = "spotify"
MESSAGE_KEY = ["topic", "partition", "offset"]
LINE_KEY = ["source_file", "line_no"]
# Members of a snapshot message: the coded ones and the documented ones.
SNAPSHOT_MEMBERS = ["name", "followers", "popularity", "url", "genre", "timestamp"]


# --------------------------------------------------------------------------
# Topic messages
# --------------------------------------------------------------------------

def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; producer retries stay."""
    return once_per(messages, MESSAGE_KEY)


def _parsed(messages: DataFrame, topic: str, members: Sequence[str]) -> DataFrame:
    """One topic's messages with their text and JSON members (NULL unless valid UTF-8 and JSON)."""
    m = messages.where(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", "value", F.col("value").cast("string").alias("_raw"))
    return m.withColumn("_obj", F.when(F.is_valid_utf8("_raw"), parse_members(F.col("_raw"), members)))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Unusable messages of both topics, copies not removed.

    Columns: topic, partition, offset, timestamp, reason, value (unchanged).
    """
    columns = ["partition", "offset", "timestamp", "reason", "value"]
    posts = rejected(decode_posts(messages), *columns).withColumn("topic", F.lit(POSTS_TOPIC))
    snapshots = rejected(decode_snapshots(messages), *columns).withColumn("topic", F.lit(SNAPSHOTS_TOPIC))
    return posts.unionByName(snapshots).select("topic", *columns)


def decode_posts(messages: DataFrame) -> DataFrame:
    """Post messages decoded into text and time, with a reject reason.

    Columns: partition, offset, timestamp, value, text, time, corrupt, reason.
    ``corrupt`` holds the raw value when it is not a JSON object; ``reason``
    is ``not_json``, ``no_text`` or ``bad_time`` for rejected messages and
    NULL for valid posts.  Copies are not removed here.
    """
    m = _parsed(messages, POSTS_TOPIC, ["text", "time"])
    decoded = m.select(
        "partition", "offset", "timestamp", "value", "_raw",
        F.col("_obj").isNull().alias("_bad"),
        string_value(F.col("_obj.text")).alias("text"),
        parse_live_time(string_value(F.col("_obj.time"))).alias("time"),
    )
    return decoded.select(
        "partition", "offset", "timestamp", "value",
        F.when(~F.col("_bad"), F.col("text")).alias("text"),
        F.when(~F.col("_bad"), F.col("time")).alias("time"),
        F.when(F.col("_bad"), F.col("_raw")).alias("corrupt"),
        F.when(F.col("_bad"), F.lit("not_json"))
         .when(F.col("text").isNull(), F.lit("no_text"))
         .when(F.col("time").isNull(), F.lit("bad_time")).alias("reason"),
    )


def _select_where(decoded: DataFrame, keep: Callable[[Column], Column], columns: Sequence[str]) -> DataFrame:
    """The columns of the rows whose reason ``keep`` accepts.

    Each record becomes an array of one row, which is filtered and unpacked:
    a plain filter would be pushed below the decoding and parse the record again.
    """
    row = F.array(F.struct("reason", *(c for c in columns if c != "reason")))
    return decoded.select(F.inline(F.filter(row, lambda r: keep(r["reason"])))).select(*columns)


def accepted(decoded: DataFrame, *columns: str) -> DataFrame:
    """Decoded records without a reject reason."""
    return _select_where(decoded, lambda reason: reason.isNull(), columns)


def rejected(decoded: DataFrame, *columns: str) -> DataFrame:
    """Decoded records that were set aside."""
    return _select_where(decoded, lambda reason: reason.isNotNull(), columns)


def valid_posts(messages: DataFrame) -> DataFrame:
    """Valid posts (copies not yet removed): partition, offset, timestamp, text, time."""
    return accepted(decode_posts(messages), "partition", "offset", "timestamp", "text", "time")


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """Snapshot messages decoded with the union of coded and documented fields.

    Columns: partition, offset, timestamp, value, name, followers, popularity, url,
    genre, event_time, corrupt, reason (``not_json``, ``no_name`` or NULL).
    Integers are taken only when the JSON member is an integer; names keep
    their spelling.
    """
    m = _parsed(messages, SNAPSHOTS_TOPIC, SNAPSHOT_MEMBERS)
    o = F.col("_obj")
    decoded = m.select(
        "partition", "offset", "timestamp", "value", "_raw",
        o.isNull().alias("_bad"),
        string_value(o["name"]).alias("name"),
        integer_value(o["followers"], "bigint").alias("followers"),
        integer_value(o["popularity"], "int").alias("popularity"),
        string_value(o["url"]).alias("url"),
        string_value(o["genre"]).alias("genre"),
        parse_live_time(string_value(o["timestamp"])).alias("event_time"),
    )
    return decoded.select(
        "partition", "offset", "timestamp", "value", "name", "followers", "popularity",
        "url", "genre", "event_time",
        F.when(F.col("_bad"), F.col("_raw")).alias("corrupt"),
        F.when(F.col("_bad"), F.lit("not_json"))
         .when(F.col("name").isNull() | (F.length("name") == 0), F.lit("no_name"))
         .alias("reason"),
    )


def snapshot_readings(messages: DataFrame) -> DataFrame:
    """Valid follower readings keyed by artist, copies not yet removed.

    Columns: partition, offset, name (key), followers, popularity, time.  The
    reading's time is its own ``timestamp`` member when present, else the
    broker time.
    """
    valid = accepted(decode_snapshots(messages), "partition", "offset", "name", "followers", "popularity",
                     "event_time", "timestamp")
    return (valid.select("partition", "offset", name_key(F.col("name")).alias("name"),
                    "followers", "popularity",
                    F.coalesce("event_time", "timestamp").alias("time")))


# --------------------------------------------------------------------------
# Tweet archive
# --------------------------------------------------------------------------

def decode_archive(archive: DataFrame, *members: str) -> DataFrame:
    """Archive lines decoded by JSON member; copies are not removed here.

    Columns: source_file, line_no, created_at, text (raw, unfolded), time,
    reason (``not_json``, ``no_created_at``, ``no_text``, ``bad_time`` or
    NULL), and each of the further ``members`` as a VARIANT.  Member order
    inside the line does not matter.  Lines decoded before stay as they are.
    """
    if "reason" in archive.columns:
        return archive
    m = archive.select("source_file", "line_no", "value").withColumn(
        "_obj", parse_members(F.col("value"), ["created_at", "text", *members]))
    o = F.col("_obj")
    decoded = m.select(
        "source_file", "line_no", o.isNull().alias("_bad"),
        string_value(o["created_at"]).alias("created_at"),
        string_value(o["text"]).alias("text"), *(o[name].alias(name) for name in members),
    ).withColumn("time", parse_archive_time(F.col("created_at")))
    return decoded.select(
        "source_file", "line_no", "created_at", "text", "time", *members,
        F.when(F.col("_bad"), F.lit("not_json"))
         .when(F.col("created_at").isNull(), F.lit("no_created_at"))
         .when(F.col("text").isNull(), F.lit("no_text"))
         .when(F.col("time").isNull(), F.lit("bad_time")).alias("reason"),
    )


def read_posts(archive: DataFrame) -> DataFrame:
    """Posts of the archive, copies not yet removed.

    Columns: source_file, line_no, text (ASCII-folded), time (UTC).
    """
    return accepted(decode_archive(archive), "source_file", "line_no", "text", "time").withColumn(
        "text", ascii_fold(F.col("text")))


def archive_posts(archive: DataFrame) -> DataFrame:
    """Posts of the archive, each (source_file, line_no) once."""
    return once_per(read_posts(archive), LINE_KEY)


def archive_rejects(archive: DataFrame) -> DataFrame:
    """Archive lines that are not posts, each once: source_file, line_no, reason."""
    return once_per(rejected(decode_archive(archive), "source_file", "line_no", "reason"), LINE_KEY)


# --------------------------------------------------------------------------
# Live statuses
# --------------------------------------------------------------------------

def first_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status_id, from its earliest landing."""
    return earliest_per(statuses, "status_id", "received_at")


def decode_statuses(statuses: DataFrame) -> DataFrame:
    """Statuses once per id with parsed time and a reject reason.

    Columns: status_id, user_id, text, created_at, time, reason (``no_text``,
    ``bad_time`` or NULL).
    """
    s = first_statuses(statuses.select("status_id", "received_at", "user_id",
                                       "text", "created_at"))
    s = s.withColumn("time", parse_live_time(F.col("created_at")))
    return s.select(
        "status_id", "user_id", "text", "created_at", "time",
        F.when(F.col("text").isNull(), F.lit("no_text"))
         .when(F.col("time").isNull(), F.lit("bad_time")).alias("reason"),
    )


# --------------------------------------------------------------------------
# Search polls
# --------------------------------------------------------------------------

def decode_polls(responses: DataFrame) -> DataFrame:
    """Search polls once per (query, polled_at) with their first hit.

    Columns: query, polled_at, http_status, hits (the keys of all artists
    found), name, followers, popularity, url, reason (``http_error``,
    ``no_items`` or NULL).  The first hit is taken even when it is another
    artist than the one searched for.  Copies are removed after the nested
    response has been shortened to these columns.
    """
    items = F.col("response.artists.items")
    first = F.get(items, 0)
    polls = responses.select(
        "query", "polled_at", "http_status", F.transform(items, lambda x: name_key(x["name"])).alias("hits"),
        first["name"].alias("name"),
        first["followers"]["total"].cast("bigint").alias("followers"),
        first["popularity"].cast("int").alias("popularity"),
        first["external_urls"]["spotify"].alias("url"),
        F.when(F.col("http_status") != 200, F.lit("http_error"))
         .when(F.coalesce(F.size(items), F.lit(-1)) < 1, F.lit("no_items")).alias("reason"),
    )
    return once_per(polls, ["query", "polled_at"])


def poll_snapshots(responses: DataFrame) -> DataFrame:
    """Follower snapshots of successful polls: query, polled_at, name,
    followers, popularity, url."""
    return (decode_polls(responses).where(F.col("reason").isNull())
            .select("query", "polled_at", "name", "followers", "popularity", "url"))
