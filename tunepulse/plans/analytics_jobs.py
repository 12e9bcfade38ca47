"""Analytics on the mention and follower series.

Reach (distinct authors), approximate summaries cheap enough for every
artist and hour, follower growth, the mention-follower relationship, spike
alerts and next-hour forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunepulse.functions.matching import first_term, terms_found
from tunepulse.operators.feeds import decode_statuses, valid_posts
from tunepulse.operators.dedupe import once_per
from tunepulse.operators.series import previous_hour_change
from tunepulse.operators.stats import least_squares
from tunepulse.plans.common import instant, match_terms, table
from tunepulse.plans.topic_jobs import (hourly_followers, hourly_mentions,
                                        mention_counts_batch)
from tunepulse.sources.tables import STATUS_RECORDS, TOPIC_MESSAGES


def tagged_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Live statuses that mention a tracked artist, each once: status_id, user_id, time, name."""
    terms = match_terms(spark, folder)
    s = decode_statuses(table(spark, folder, STATUS_RECORDS)).where(F.col("reason").isNull())
    s = s.select("status_id", "user_id", "time", first_term(F.col("text"), terms).alias("name"))
    return s.where(F.col("name").isNotNull())


def distinct_authors_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Exact posts and distinct authors per artist and hour of the live feed."""
    s = tagged_statuses(spark, folder)
    return s.groupBy("name", F.date_trunc("hour", "time").alias("time")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors"))


def approx_distinct_authors(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Posts (exact) and approximate distinct authors per artist and hour.

    Authors are counted with a HyperLogLog++ sketch per group, whose size is
    fixed by ``rsd`` however many posts a group has.
    """
    s = tagged_statuses(spark, folder)
    return s.groupBy("name", F.date_trunc("hour", "time").alias("time")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id", rsd).alias("authors"))


def approx_mention_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each artist's per-minute counts.

    Uses Spark's quantile summaries, whose rank error is at most
    ``minutes / accuracy``.
    """
    counts = mention_counts_batch(spark, folder, "1 minute")
    q = counts.groupBy("name").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.percentile_approx("count", [0.5, 0.9], accuracy).alias("q"))
    return q.select("name", "minutes", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"))


def approx_top_artists_hourly(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Artists taking at least ``share`` of each hour's tagged posts, with counts.

    Mentions are keyed by dictionary terms, so an hour has at most one counter
    per tracked artist: the partial aggregation before the shuffle is already
    bounded by the dictionary size and the counts are exact.
    """
    hourly = hourly_mentions(spark, folder)
    total = F.sum("count").over(Window.partitionBy("time"))
    return (hourly.withColumn("_total", total)
            .where(F.col("count") >= F.col("_total") * share)
            .select("time", "name", "count"))


def follower_growth_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly follower level per artist and its change from the previous hour."""
    levels = hourly_followers(spark, folder)
    return previous_hour_change(levels, "followers", "growth").select("name", "time", "followers", "growth")


def mention_follower_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of hourly mentions and followers per artist."""
    mentions = hourly_mentions(spark, folder)
    followers = hourly_followers(spark, folder).where(F.col("followers").isNotNull())
    pairs = mentions.join(followers, ["name", "time"])
    x, y = F.col("count").cast("double"), F.col("followers").cast("double")
    stats = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("hours"), F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    ok = (F.col("hours") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return stats.select("name", "hours", F.when(ok, r).alias("correlation"))


def _response_rows(spark: SparkSession, folder: str) -> DataFrame:
    growth = follower_growth_hourly(spark, folder).where(F.col("growth").isNotNull())
    mentions = hourly_mentions(spark, folder)
    one_hour = F.expr("INTERVAL 1 HOUR")
    rows = growth.select("name", (F.col("time") - one_hour).alias("time"), F.col("growth").alias("label"))
    now = mentions.select("name", "time", F.col("count").alias("mentions"))
    prev = mentions.select("name", (F.col("time") + one_hour).alias("time"), F.col("count").alias("mentions_prev"))
    rows = rows.join(now, ["name", "time"], "left").join(prev, ["name", "time"], "left")
    return rows.fillna(0, ["mentions", "mentions_prev"])


def follower_response_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of next-hour follower growth on mentions.

    Features are the artist's mentions in the hour and the hour before; the
    label is the follower growth of the following hour.  One row per term
    (intercept, mentions, mentions_prev); no rows when the fit is singular.
    """
    coef, n = least_squares(_response_rows(spark, folder), "label", ["mentions", "mentions_prev"])
    schema = "term string, coefficient double, rows bigint"
    if coef is None:
        return spark.createDataFrame([], schema)
    terms = ["intercept", "mentions", "mentions_prev"]
    return spark.createDataFrame([(t, c, n) for t, c in zip(terms, coef)], schema)


def _median(values: Column) -> Column:
    """Median of an array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def mention_forecast_next_hour(spark: SparkSession, folder: str,
                               start: str = "2026-03-15 18:00:00", horizon: int = 6,
                               backtests: int = 4) -> DataFrame:
    """Forecast each artist's hourly mentions for ``horizon`` hours (a day at most) from ``start``.

    Each artist's hourly counts before ``start`` become one array, in which
    hours without posts count 0.  The candidates use only hours before their
    origin: the last hour, the same hour a day earlier, and the medians of the
    last 3, 6, 12 and 24 hours (medians, because accuracy is judged by
    absolute error).  Each candidate is backtested from ``backtests`` earlier
    origins, ``horizon`` hours apart, and the one with the smallest total
    absolute error forecasts from ``start``.  Only sums of errors reach the
    driver.
    """
    # The earliest origin looks back over the longest window, a day.
    length = 24 + backtests * horizon
    ago = ((F.unix_seconds(instant(start)) - F.unix_seconds("time")) / 3600).cast("int")
    known = F.collect_list(F.when(ago.between(1, length), F.struct((length - ago).alias("hour"), "count")))
    series = mention_counts_batch(spark, folder, "1 hour").groupBy("name").agg(
        F.map_from_entries(known).alias("known")).select("name", F.transform(
            F.sequence(F.lit(0), F.lit(length - 1)),
            lambda hour: F.coalesce(F.try_element_at("known", hour), F.lit(0))).alias("counts"))

    windows = {"last": 1, "med3": 3, "med6": 6, "med12": 12, "med24": 24}
    methods = [*windows, "daily"]
    origins = F.sequence(F.lit(24), F.lit(length), F.lit(horizon))
    ahead = (series.select("name", "counts", F.explode(origins).alias("origin"))
             .select("*", *(_median(F.slice("counts", F.col("origin") - k + 1, k)).alias(m) for m, k in windows.items()))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step"))
             .withColumn("hour", F.col("origin") + F.col("step"))
             .withColumn("daily", F.get("counts", F.col("hour") - 24).cast("double")))
    tests = ahead.where(F.col("origin") < length).withColumn("actual", F.get("counts", F.col("hour")))
    errors = tests.agg(*(F.sum(F.abs(F.col(m) - F.col("actual"))).alias(m) for m in methods)).first()
    best = min(methods, key=lambda m: (errors[m] if errors[m] is not None else float("inf"), methods.index(m)))
    return ahead.where(F.col("origin") == length).select(
        "name", (instant(start) + F.make_dt_interval(F.lit(0), F.col("step"))).alias("time"),
        F.col(best).alias("forecast"))


def mention_spikes(counts: DataFrame, min_count: int = 5, factor: float = 3.0) -> DataFrame:
    """Minutes whose mentions jump above the artist's trailing-hour average.

    ``counts`` holds mentions per (name, minute).  The baseline is the sum over
    the 60 minutes before the minute, divided by 60 (minutes without posts
    count as 0).  A range frame over the minute number finds it without
    materialising empty minutes.
    """
    minute = F.floor(F.unix_seconds("time") / 60)
    w = Window.partitionBy("name").orderBy(minute).rangeBetween(-60, -1)
    with_base = counts.withColumn("baseline", F.coalesce(F.sum("count").over(w), F.lit(0)) / 60.0)
    alerts = with_base.where((F.col("count") >= min_count) & (F.col("count") >= factor * F.col("baseline")))
    return alerts.select("name", "time", "count", "baseline")


def mention_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The spikes of all landed posts, in one batch."""
    return mention_spikes(mention_counts_batch(spark, folder, "1 minute"))


def artist_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """How often two tracked artists are mentioned together: posts and Jaccard similarity.

    Every term in a post counts, not only the one that tags it.  Pairs in which
    one term contains the other are left out.  A post gives at most one row per
    pair of terms in it, and both counts are bounded by the dictionary.
    """
    found = valid_posts(table(spark, folder, TOPIC_MESSAGES)).select(
        "partition", "offset", terms_found(F.col("text"), match_terms(spark, folder)).alias("found"))
    found = once_per(found.where(F.size("found") > 0), ["partition", "offset"])
    singles = found.select(F.explode("found").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    pairs = (found.where(F.size("found") > 1)
             .select("found", F.explode("found").alias("name_a"))
             .select("name_a", F.explode("found").alias("name_b")).where("name_a < name_b")
             .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("posts"))
             .where(~F.contains("name_a", "name_b") & ~F.contains("name_b", "name_a")))
    both = (pairs.join(singles.select(F.col("name").alias("name_a"), F.col("n").alias("n_a")), "name_a")
            .join(singles.select(F.col("name").alias("name_b"), F.col("n").alias("n_b")), "name_b"))
    return both.select("name_a", "name_b", "posts", (
        F.col("posts") / (F.col("n_a") + F.col("n_b") - F.col("posts"))).alias("similarity"))


def mention_follower_divergence(spark: SparkSession, folder: str,
                                as_of: str = "2026-03-16 00:00:00") -> DataFrame:
    """Whose mentions outgrew their followers: the last day against the day before.

    ``divergence`` is the growth of mentions over that of followers.  Artists
    without mentions or followers on either day are left out.
    """
    ago = F.floor((F.unix_seconds(instant(as_of)) - F.unix_seconds("time") - 1) / 86_400)

    counts = hourly_mentions(spark, folder).withColumn("ago", ago).where("ago between 0 and 1")
    mentions = counts.groupBy("name").agg(
        F.sum(F.when(F.col("ago") == 1, F.col("count"))).alias("mentions_before"),
        F.sum(F.when(F.col("ago") == 0, F.col("count"))).alias("mentions"))
    audience = hourly_followers(spark, folder).withColumn("ago", ago).where("ago between 0 and 1")
    followers = audience.groupBy("name").agg(
        F.max(F.when(F.col("ago") == 1, F.col("followers"))).alias("followers_before"),
        F.max(F.when(F.col("ago") == 0, F.col("followers"))).alias("followers"))
    rows = mentions.join(followers, "name").where(
        "mentions > 0 and mentions_before > 0 and followers > 0 and followers_before > 0")
    rows = rows.withColumns({"mention_ratio": F.col("mentions") / F.col("mentions_before"),
                             "follower_ratio": F.col("followers") / F.col("followers_before")})
    return rows.select("name", "mentions_before", "mentions", "followers_before", "followers", "mention_ratio",
                       "follower_ratio", (F.col("mention_ratio") / F.col("follower_ratio")).alias("divergence"))
