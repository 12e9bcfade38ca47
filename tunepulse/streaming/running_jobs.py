"""Streaming jobs over an artist's whole history: silences, bursts of mentions and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunepulse.functions.matching import first_term
from tunepulse.operators.feeds import valid_posts
from tunepulse.plans.common import match_terms
from tunepulse.plans.ingest_jobs import archive_mentions
from tunepulse.session import run_folder, use_utc
from tunepulse.sources.sinks import BATCH_COLUMN, has_version, read_current, read_keyed, write_version
from tunepulse.streaming.jobs import LATENESS, message_stream, stream_tagged_posts
from tunepulse.streaming.runner import StreamReport, emit_once, run_keyed

# Report of the most recent run of each job in this process, by job label.
LAST_REPORTS: dict[str, StreamReport] = {}


def stream_hour_ends(messages: DataFrame, terms: list[str], lateness: str = LATENESS) -> DataFrame:
    """First and last post per artist and hour: name (NULL for posts without a tracked artist), time, first, last."""
    posts = valid_posts(messages).select("time", first_term(F.col("text"), terms).alias("name"))
    ends = posts.withWatermark("time", lateness).groupBy(F.window("time", "1 hour"), "name").agg(
        F.min("time").alias("first"), F.max("time").alias("last"))
    return ends.select("name", F.col("window.start").alias("time"), "first", "last")


def silences(hours: DataFrame, until: str | None = None) -> DataFrame:
    """Every time an artist went an hour without a mention: name, last_mention, time (when the hour was over).

    ``hours`` is the table of :func:`stream_hour_ends`.  Two posts of the same
    hour are less than an hour apart, so a silence always begins with the last
    post of its hour and ends with the first of a later one.  A silence must
    be over by ``until``, by default the latest post of anyone.
    """
    end = hours.agg(F.max("last").alias("end")) if until is None else hours.sparkSession.range(1).select(
        F.to_timestamp(F.lit(until)).alias("end"))
    following = F.lead("first").over(Window.partitionBy("name").orderBy("time"))
    over = F.col("last") + F.expr("INTERVAL 1 HOUR")
    gaps = hours.where(F.col("name").isNotNull()).select(
        "name", F.col("last").alias("last_mention"), over.alias("time"), following.alias("next"))
    return (gaps.where(F.col("next").isNull() | (F.col("next") >= F.col("time")))
            .join(F.broadcast(end), F.col("time") <= F.col("end")).select("name", "last_mention", "time"))


def artist_silence_alerts(spark: SparkSession, folder: str, workdir: str | None = None,
                          complete: bool = True, messages: DataFrame | None = None) -> DataFrame:
    """Artists that went a full hour without a mention, each alert emitted once.

    The stream keeps two times per artist and hour, so neither copies of a
    message nor a busy artist add to its state.  The clock is the time of the
    posts of all artists, so an alert does not wait for the silent artist.  With
    ``complete`` the landed messages are all there is; a live topic passes
    ``False``, and an alert goes out when no late post can undo it any more.
    ``messages`` replaces the landed ones, for example by a Kafka stream.
    """
    use_utc(spark)
    base = workdir or run_folder(spark, "silences")
    stream = stream_hour_ends(message_stream(spark, folder) if messages is None else messages, match_terms(spark, folder))
    report = LAST_REPORTS["silences"] = run_keyed(stream, f"{base}/table", f"{base}/checkpoint", keys=["name", "time"])
    hours = read_keyed(spark, f"{base}/table", ["name", "time"], stream.schema)
    alerts = silences(hours, None if complete else report.watermark or "1970-01-01T00:00:00Z")
    return emit_once(alerts, f"{base}/alerts", ["name", "last_mention"])


def bursts(minutes: DataFrame, until: str | None = None, pause: str = "10 MINUTES") -> DataFrame:
    """Posts per artist without a pause longer than ``pause`` between them.

    ``minutes`` has the posts, first and last post time of each artist's
    minutes; a pause can only lie between two of them.  Columns: name,
    start_time, end_time, posts, peak_time and peak, the busiest minute (the
    earliest of equally busy ones).  With ``until`` only bursts that no post after
    that time can prolong are returned.
    """
    by_time = Window.partitionBy("name").orderBy("time")
    begins = F.coalesce(F.col("first") > F.lag("last").over(by_time) + F.expr(f"INTERVAL {pause}"), F.lit(True))
    numbered = minutes.withColumn("begins", begins).withColumn("burst", F.count_if("begins").over(by_time))
    found = numbered.groupBy("name", "burst").agg(
        F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("posts").alias("posts"),
        F.max_by("time", F.struct("posts", -F.unix_seconds("time"))).alias("peak_time"), F.max("posts").alias("peak"))
    if until is not None:
        found = found.where(F.col("end_time") + F.expr(f"INTERVAL {pause}") < F.to_timestamp(F.lit(until)))
    return found.drop("burst")


def mention_sessions(spark: SparkSession, folder: str, workdir: str | None = None, complete: bool = True,
                     messages: DataFrame | None = None) -> DataFrame:
    """Bursts of mentions per artist with start, end and peak, each finished burst emitted once.

    The stream counts posts per minute, so its state does not grow with a burst.
    A burst is finished when the watermark has passed the pause after it; until
    then a late post may prolong it or join it to the next.  With ``complete``
    the landed messages are all there is, and the last bursts go out too.
    ``messages`` replaces the landed ones, for example by a Kafka stream.
    """
    use_utc(spark)
    base = workdir or run_folder(spark, "bursts")
    posts = stream_tagged_posts(message_stream(spark, folder) if messages is None else messages, match_terms(spark, folder))
    stream = posts.groupBy(F.window("time", "1 minute"), "name").agg(
        F.count(F.lit(1)).alias("posts"), F.min("time").alias("first"), F.max("time").alias("last")).select(
        "name", F.col("window.start").alias("time"), "posts", "first", "last")
    report = LAST_REPORTS["bursts"] = run_keyed(stream, f"{base}/table", f"{base}/checkpoint", keys=["name", "time"])
    minutes = read_keyed(spark, f"{base}/table", ["name", "time"], stream.schema)
    found = bursts(minutes, None if complete else report.watermark or "1970-01-01T00:00:00Z")
    return emit_once(found, f"{base}/finished", ["name", "start_time"])


def mention_counts_seeded_stream(spark: SparkSession, folder: str, workdir: str | None = None,
                                 messages: DataFrame | None = None) -> DataFrame:
    """Running mentions per artist that begin with the archive's totals: name, archived, streamed, count, last_seen.

    The archive is counted once, as a batch, and written as the part of the
    keyed table before the first batch; a resumed job finds it there.  Every
    batch writes the new totals, archived posts included.  Copies of a message are
    recognised within the allowed lateness of its arrival, not of its post
    time, so a post counts however old it is.  The state holds one row per
    artist and the offsets of the latest hours.  ``messages`` replaces the
    landed ones, for example by a Kafka stream.
    """
    use_utc(spark)
    base = workdir or run_folder(spark, "running-totals")
    start = f"{base}/table/{BATCH_COLUMN}=-1"
    if not has_version(spark, start):
        counted = archive_mentions(spark, folder).groupBy("name").agg(
            F.count(F.lit(1)).alias("archived"), F.max("time").alias("last_seen"))
        write_version(counted.select("name", "archived", F.lit(0).cast("bigint").alias("streamed"),
                                     F.col("archived").alias("count"), "last_seen"), start)
    # One row per tracked artist, whose number the dictionary limits.
    archive = read_current(spark, start).select("name", "archived", F.col("last_seen").alias("last_archived"))

    posts = valid_posts(message_stream(spark, folder) if messages is None else messages).select(
        "partition", "offset", "timestamp", "time", first_term(F.col("text"), match_terms(spark, folder)).alias("name"))
    posts = (posts.where(F.col("name").isNotNull()).withWatermark("timestamp", LATENESS)
             .dropDuplicates(["partition", "offset", "timestamp"]))
    streamed = posts.groupBy("name").agg(F.count(F.lit(1)).alias("streamed"), F.max("time").alias("last_streamed"))
    archived = F.coalesce("archived", F.lit(0))
    totals = streamed.join(F.broadcast(archive), "name", "left").select(
        "name", archived.alias("archived"), "streamed", (archived + F.col("streamed")).alias("count"),
        F.greatest("last_archived", "last_streamed").alias("last_seen"))
    LAST_REPORTS["running-totals"] = run_keyed(totals, f"{base}/table", f"{base}/checkpoint", keys=["name"])
    return read_keyed(spark, f"{base}/table", ["name"]).select(totals.columns)
