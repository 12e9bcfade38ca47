"""Runnable streaming jobs: each processes the available messages into its
keyed table and returns the table's current contents.

Checkpoints and tables live under ``spark.checkpoint.dir``.  Passing the
same ``workdir`` again resumes a stopped job from its checkpoint; by default
each call starts a fresh job folder.  Every job reads the messages landed in
``folder``, or those of ``messages``: any stream with the Kafka source's columns,
such as ``message_stream(spark, fmt="kafka", options=...)``.

The ``start_`` functions run the three main jobs on, batch after batch, until
they are stopped; :func:`current_rows` reads their tables at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunepulse.plans.analytics_jobs import mention_spikes
from tunepulse.plans.common import match_terms
from tunepulse.session import run_folder, use_utc
from tunepulse.sources.sinks import read_current, read_keyed
from tunepulse.streaming.jobs import (LATENESS, message_stream, stream_audience,
                                      stream_mention_audience, stream_mention_counts, stream_rejects)
from tunepulse.streaming.runner import StreamReport, emit_once, run_keyed, start_keyed

# Report of the most recent run of each job in this process, by job label.
LAST_REPORTS: dict[str, StreamReport] = {}
BUCKET_KEY = ["name", "time"]


def _messages(spark: SparkSession, folder: str, messages: DataFrame | None) -> DataFrame:
    use_utc(spark)
    return message_stream(spark, folder) if messages is None else messages


def _run(spark: SparkSession, label: str, stream: DataFrame, keys: list[str],
         workdir: str | None) -> DataFrame:
    base = workdir or run_folder(spark, label)
    LAST_REPORTS[label] = run_keyed(stream, f"{base}/table", f"{base}/checkpoint", keys=keys)
    return read_keyed(spark, f"{base}/table", keys, stream.schema)


def rejected_messages_stream(spark: SparkSession, folder: str, workdir: str | None = None,
                             messages: DataFrame | None = None) -> DataFrame:
    """Messages of both topics that no job can use, each once, with reason and unchanged value.

    Every other stream skips these messages; this job keeps them for repair.
    :func:`reject_counts` tells how many each batch set aside.
    """
    return _run(spark, "rejects", stream_rejects(_messages(spark, folder, messages)),
                ["topic", "partition", "offset"], workdir).select(
        "topic", "partition", "offset", "timestamp", "reason", "value")


def reject_counts(spark: SparkSession, workdir: str) -> DataFrame:
    """Rejected messages per batch and reason of a :func:`rejected_messages_stream` job."""
    return read_current(spark, f"{workdir}/table").groupBy("batch_id", "topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"))


def _closed(rows: DataFrame, report: StreamReport, width: str, complete: bool) -> DataFrame:
    """Buckets that no message can change any more: those behind the watermark, or all of a complete input."""
    if complete:
        return rows
    end = F.col("time") + F.expr(f"INTERVAL {width}")
    return rows.where(end <= F.to_timestamp(F.lit(report.watermark or "1970-01-01T00:00:00Z")))


def spike_alerts_stream(spark: SparkSession, folder: str, workdir: str | None = None,
                        complete: bool = True, messages: DataFrame | None = None) -> DataFrame:
    """Minutes in which an artist's mentions jump above the trailing hour, each alert emitted once.

    Minute counts are streamed into a keyed table; minutes that are closed are
    compared with their hour before.  Passing the same ``workdir`` resumes the
    job.  With ``complete`` the landed messages are all there is, so their last
    minutes count as closed; a live topic passes ``False``.
    """
    base = workdir or run_folder(spark, "spikes")
    counts = mention_counts_stream(spark, folder, "1 minute", workdir=base, label="spikes", messages=messages)
    alerts = _closed(mention_spikes(counts), LAST_REPORTS["spikes"], "1 minute", complete)
    return emit_once(alerts, f"{base}/alerts", BUCKET_KEY)


def mention_counts_stream(spark: SparkSession, folder: str, width: str = "10 minutes",
                          lateness: str = LATENESS, workdir: str | None = None,
                          label: str = "mentions-10m", messages: DataFrame | None = None) -> DataFrame:
    """Mentions per artist and bucket into the keyed mention table."""
    stream = stream_mention_counts(_messages(spark, folder, messages), match_terms(spark, folder),
                                   width, lateness)
    return _run(spark, label, stream, BUCKET_KEY, workdir).select("name", "time", "count")


def mention_counts_stream_10m(spark: SparkSession, folder: str, workdir: str | None = None,
                              messages: DataFrame | None = None) -> DataFrame:
    """Ten-minute mention counts per artist (the mention table)."""
    return mention_counts_stream(spark, folder, "10 minutes", LATENESS, workdir, "mentions-10m", messages)


def mention_trend_stream_1h(spark: SparkSession, folder: str, workdir: str | None = None,
                            messages: DataFrame | None = None) -> DataFrame:
    """Hourly mention series per artist (mention side of the trend)."""
    return mention_counts_stream(spark, folder, "1 hour", LATENESS, workdir, "mentions-1h", messages)


def live_mentions_stream_1s(spark: SparkSession, folder: str, workdir: str | None = None,
                            messages: DataFrame | None = None) -> DataFrame:
    """Per-second mention counts per artist (the live table)."""
    return mention_counts_stream(spark, folder, "1 second", LATENESS, workdir, "mentions-1s", messages)


def late_post_drop_stream(spark: SparkSession, folder: str, lateness: str = "10 minutes",
                          workdir: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Ten-minute mention counts with a short allowed lateness.

    Posts arriving after the watermark has closed their bucket are dropped;
    the number dropped is in ``LAST_REPORTS["mentions-10m-short"].dropped_late``.
    """
    return mention_counts_stream(spark, folder, "10 minutes", lateness, workdir, "mentions-10m-short", messages)


def audience_stream(spark: SparkSession, folder: str, width: str, lateness: str = LATENESS,
                    workdir: str | None = None, label: str = "audience",
                    messages: DataFrame | None = None) -> DataFrame:
    """Follower maxima and samples per artist and bucket."""
    stream = stream_audience(_messages(spark, folder, messages), width, lateness)
    return _run(spark, label, stream, BUCKET_KEY, workdir)


def audience_rollup_stream_1m(spark: SparkSession, folder: str, workdir: str | None = None,
                              messages: DataFrame | None = None) -> DataFrame:
    """Per-minute follower and popularity maxima and samples per artist."""
    return audience_stream(spark, folder, "1 minute", LATENESS, workdir, "audience-1m", messages).select(
        "name", "time", "followers", "popularity", "samples")


def audience_trend_stream_1h(spark: SparkSession, folder: str, workdir: str | None = None,
                             messages: DataFrame | None = None) -> DataFrame:
    """Hourly follower series per artist (audience side of the trend)."""
    return audience_stream(spark, folder, "1 hour", LATENESS, workdir, "audience-1h", messages).select(
        "name", "time", "followers")


def mention_audience_stream(spark: SparkSession, folder: str, how: str = "inner",
                            lateness: str = LATENESS, workdir: str | None = None,
                            messages: DataFrame | None = None) -> DataFrame:
    """Per-minute mentions joined to follower maxima into the result table."""
    stream = stream_mention_audience(_messages(spark, folder, messages), match_terms(spark, folder),
                                     how, "1 minute", lateness)
    return _run(spark, f"result-{how}", stream, BUCKET_KEY, workdir).select(
        "name", "time", "count", "followers")


def mention_audience_join_stream_1m(spark: SparkSession, folder: str, workdir: str | None = None,
                                    messages: DataFrame | None = None) -> DataFrame:
    """The result stream: minutes seen on both sides."""
    return mention_audience_stream(spark, folder, "inner", LATENESS, workdir, messages)


def mention_audience_left_join_stream_1m(spark: SparkSession, folder: str, workdir: str | None = None,
                                         complete: bool = True, messages: DataFrame | None = None) -> DataFrame:
    """The result stream keeping mention minutes without a reading, each minute emitted once.

    A minute goes out after posts and readings have both passed it; with
    ``complete`` the landed messages are all there is, and the last ones go too.
    """
    base = workdir or run_folder(spark, "result-left")
    rows = mention_audience_stream(spark, folder, "left", workdir=base, messages=messages)
    closed = _closed(rows, LAST_REPORTS["result-left"], "1 minute", complete)
    return emit_once(closed, f"{base}/emitted", BUCKET_KEY)


# --------------------------------------------------------------------------
# Jobs that run on
# --------------------------------------------------------------------------

def _start(stream: DataFrame, workdir: str, interval: str) -> StreamingQuery:
    return start_keyed(stream, f"{workdir}/table", f"{workdir}/checkpoint", available_now=False,
                       interval=interval, keys=BUCKET_KEY)


def start_mention_counts(spark: SparkSession, folder: str, workdir: str, width: str = "10 minutes",
                         interval: str = "10 seconds", messages: DataFrame | None = None) -> StreamingQuery:
    """Keep counting mentions per artist and bucket, with a batch every ``interval``, until stopped."""
    return _start(stream_mention_counts(_messages(spark, folder, messages), match_terms(spark, folder), width),
                  workdir, interval)


def start_audience(spark: SparkSession, folder: str, workdir: str, width: str = "1 minute",
                   interval: str = "10 seconds", messages: DataFrame | None = None) -> StreamingQuery:
    """Keep follower maxima per artist and bucket up to date until stopped."""
    return _start(stream_audience(_messages(spark, folder, messages), width), workdir, interval)


def start_mention_audience(spark: SparkSession, folder: str, workdir: str, how: str = "inner",
                           interval: str = "10 seconds", messages: DataFrame | None = None) -> StreamingQuery:
    """Keep joining each minute's mentions to its followers until stopped."""
    return _start(stream_mention_audience(_messages(spark, folder, messages), match_terms(spark, folder), how),
                  workdir, interval)


def current_rows(spark: SparkSession, workdir: str) -> DataFrame:
    """The table of a running or finished job, with its newest row per artist and bucket."""
    return read_keyed(spark, f"{workdir}/table", BUCKET_KEY)
