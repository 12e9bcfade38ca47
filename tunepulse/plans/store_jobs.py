"""Reports over the keyed result store (rebuilt from its write log).

These answer the dashboard questions: the top ten artists of a genre over
the last ten minutes or hour, the five-hour trend comparison of mentions and
followers, and one artist's live per-second series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.operators.dictionary import genre_members, members_of
from tunepulse.operators.ranking import (count_order, top_k, top_k_per,
                                         totals_with_latest_followers,
                                         totals_with_lowest_count_followers)
from tunepulse.operators.series import hour_labels, l2_normalize, latest_points
from tunepulse.operators.store import (AUDIENCE_TREND, LIVE, MENTION_TREND, RESULT,
                                       resolve_store, stored_table, upsert_by_count)
from tunepulse.plans.common import (LIVE_ARTIST_LINE, REPORT_AS_OF, REPORT_GENRE,
                                    dictionary_line, instant, table)
from tunepulse.sources.sinks import write_version
from tunepulse.sources.tables import GENRE_LISTS, STORE_WRITES


def _window_rows(spark: SparkSession, folder: str, store: str, as_of: str, span: str,
                 names: DataFrame | None = None) -> DataFrame:
    at = instant(as_of)
    return stored_table(table(spark, folder, STORE_WRITES), store,
                        lower=at - F.expr(f"INTERVAL {span}"), upper=at, names=names)


def store_compaction(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Current contents of every stored table: the last write per key wins.

    With ``output``, the tables are also written there partitioned by table
    and date, as a version that replaces the one before.
    """
    current = resolve_store(table(spark, folder, STORE_WRITES)).select(
        "table_name", "name", "time", "count", "followers", "written_at")
    if output:
        write_version(current.withColumn("date", F.to_date("time")), output, ["table_name", "date"])
    return current


def result_upsert_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The result table as a store keyed by (name, count) holds it."""
    return upsert_by_count(table(spark, folder, STORE_WRITES), RESULT).select(
        "name", "count", "time", "followers")


def lookback_totals(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                    span: str = "1 HOUR") -> DataFrame:
    """Mentions per artist over the look-back span, with latest followers."""
    rows = _window_rows(spark, folder, RESULT, as_of, span)
    return totals_with_latest_followers(rows).select("name", "count", "followers")


def lookback_totals_lowest_count(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                                 span: str = "1 HOUR") -> DataFrame:
    """Look-back totals with followers of the lowest-count bucket."""
    rows = _window_rows(spark, folder, RESULT, as_of, span)
    return totals_with_lowest_count_followers(rows).select("name", "count", "followers")


def top_artists_overall(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                        span: str = "1 HOUR", k: int = 10) -> DataFrame:
    """The ``k`` most mentioned artists of any genre over the span."""
    totals = lookback_totals(spark, folder, as_of, span)
    return top_k(totals, k).select("rank", "name", "count", "followers")


def top_artists_by_genre(spark: SparkSession, folder: str, genre: str = REPORT_GENRE,
                         as_of: str = REPORT_AS_OF, span: str = "1 HOUR", k: int = 10) -> DataFrame:
    """The ``k`` most mentioned artists of one genre over the span, with followers.

    The genre filter is a semi-join against the genre's (size-checked,
    broadcast) member list and runs on the write log before it is resolved,
    so only the genre's writes are shuffled and aggregated.
    """
    members = members_of(table(spark, folder, GENRE_LISTS), genre)
    rows = _window_rows(spark, folder, RESULT, as_of, span, names=members)
    return top_k(totals_with_latest_followers(rows), k).select("rank", "name", "count", "followers")


def top_artists_by_genre_1h(spark: SparkSession, folder: str, genre: str = REPORT_GENRE,
                            as_of: str = REPORT_AS_OF) -> DataFrame:
    """Top ten of a genre over the last hour (the main dashboard question)."""
    return top_artists_by_genre(spark, folder, genre, as_of, "1 HOUR")


def top_artists_by_genre_10m(spark: SparkSession, folder: str, genre: str = REPORT_GENRE,
                             as_of: str = REPORT_AS_OF) -> DataFrame:
    """Top ten of a genre over the last ten minutes."""
    return top_artists_by_genre(spark, folder, genre, as_of, "10 MINUTES")


def top_artists_every_genre(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                            span: str = "1 HOUR", k: int = 10) -> DataFrame:
    """Top ``k`` of every genre in one pass, for precomputing all genre pages.

    Per-artist totals are computed once and then joined to the (size-checked)
    membership, so an artist in many genres is aggregated once.
    """
    totals = totals_with_latest_followers(_window_rows(spark, folder, RESULT, as_of, span))
    members = genre_members(table(spark, folder, GENRE_LISTS))
    ranked = top_k_per(totals.join(members, "name"), ["genre"], k)
    return ranked.select("genre", "rank", "name", "count", "followers")


def top_artists_by_genre_sliding(spark: SparkSession, folder: str, genre: str = REPORT_GENRE,
                                 first: str = "2026-03-14 01:00:00",
                                 last: str = "2026-03-16 00:00:00",
                                 step_minutes: int = 10, span_minutes: int = 60,
                                 k: int = 10) -> DataFrame:
    """The genre's top ``k`` over a trailing span at every step between two clocks.

    Each stored bucket contributes to the steps whose trailing span holds it:
    the steps ``s`` with ``time < s <= time + span`` on the step grid, at most
    ``span / step`` of them.  The bucket rows are fanned out to those steps and
    totalled per (step, artist), so the cost is a constant multiple of the
    rows rather than one scan per step.
    """
    step = step_minutes * 60
    span = span_minutes * 60
    lo, hi = instant(first), instant(last)
    members = members_of(table(spark, folder, GENRE_LISTS), genre)
    rows = stored_table(table(spark, folder, STORE_WRITES), RESULT,
                        lower=lo - F.expr(f"INTERVAL {span_minutes} MINUTES"), upper=hi, names=members)
    t = F.unix_seconds("time")
    first_step = (F.floor(t / step) + 1) * step
    last_step = F.floor((t + span) / step) * step
    fanned = rows.withColumn("as_of", F.explode(F.sequence(first_step, last_step, F.lit(step).cast("bigint"))))
    fanned = fanned.withColumn("as_of", F.timestamp_seconds("as_of"))
    fanned = fanned.where((F.col("as_of") >= lo) & (F.col("as_of") <= hi))
    totals = totals_with_latest_followers(fanned, ["as_of", "name"])
    ranked = top_k_per(totals, ["as_of"], k)
    return ranked.select("as_of", "rank", "name", "count", "followers")


def _trend_side(spark: SparkSession, folder: str, store: str, value: str, as_of: str,
                hours: int, points: int) -> DataFrame:
    rows = _window_rows(spark, folder, store, as_of, f"{hours} HOURS")
    newest = latest_points(rows.select("name", "time", F.col(value).alias("value")), points)
    return l2_normalize(newest, "value", "scaled")


def trend_compare(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                  hours: int = 5, points: int = 5) -> DataFrame:
    """Every artist's last hours of mentions and followers, each scaled, paired on time.

    Each series keeps at most its newest ``points`` hours, is divided by its
    Euclidean norm, and the two are full-outer joined on (name, time).
    """
    mentions = _trend_side(spark, folder, MENTION_TREND, "count", as_of, hours, points)
    audience = _trend_side(spark, folder, AUDIENCE_TREND, "followers", as_of, hours, points)
    joined = mentions.select("name", "time", F.col("scaled").alias("count_scaled")).join(
        audience.select("name", "time", F.col("scaled").alias("followers_scaled")),
        ["name", "time"], "full")
    return joined.select("name", "time", "count_scaled", "followers_scaled")


def series_align_positional(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                            hours: int = 5, points: int = 5) -> DataFrame:
    """Trend pairing by list position: points paired newest first.

    Both series are numbered from their newest point; the mention list's
    positions drive the rows and the follower value at the same position is
    attached.  Labels run from ``as_of - hours`` upwards, so the newest point
    gets the earliest label, reproducing the reversed time axis.
    """
    mentions = _trend_side(spark, folder, MENTION_TREND, "count", as_of, hours, points)
    audience = _trend_side(spark, folder, AUDIENCE_TREND, "followers", as_of, hours, points)
    joined = mentions.select("name", "position", F.col("scaled").alias("count_scaled")).join(
        audience.select("name", "position", F.col("scaled").alias("followers_scaled")),
        ["name", "position"], "left")
    start = instant(as_of) - F.expr(f"INTERVAL {hours} HOURS")
    return joined.select("name", "position", hour_labels(F.col("position"), start).alias("label"),
                         "count_scaled", "followers_scaled")


def latest_trend_points(spark: SparkSession, folder: str, points: int = 5) -> DataFrame:
    """Each artist's newest points of the hourly mention series (no time filter)."""
    rows = stored_table(table(spark, folder, STORE_WRITES), MENTION_TREND)
    return latest_points(rows, points).select("name", "time", "position", "count")


def scaled_follower_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's whole hourly follower series scaled to unit length."""
    rows = stored_table(table(spark, folder, STORE_WRITES), AUDIENCE_TREND)
    return l2_normalize(rows, "followers", "followers_scaled").select("name", "time", "followers_scaled")


def hourly_rank(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned artists in every hour of the mention series."""
    rows = stored_table(table(spark, folder, STORE_WRITES), MENTION_TREND).where(F.col("count").isNotNull())
    return top_k_per(rows, ["time"], k, count_order()).select("time", "rank", "name", "count")


def live_series(spark: SparkSession, folder: str, name: str | None = None,
                as_of: str = REPORT_AS_OF, span: str = "10 MINUTES") -> DataFrame:
    """One artist's stored per-second counts over the span (the live page)."""
    if name is None:
        name = dictionary_line(spark, folder, LIVE_ARTIST_LINE)
    at = instant(as_of)
    rows = stored_table(table(spark, folder, STORE_WRITES), LIVE,
                        lower=at - F.expr(f"INTERVAL {span}"), upper=at)
    return rows.where(F.col("name") == F.lit(name)).select("time", "count")


