"""Reach of artists over any span of hours, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.plans.analytics_jobs import tagged_statuses
from tunepulse.plans.common import instant
from tunepulse.session import run_folder
from tunepulse.sources.sinks import read_parts, write_version

# Base-2 logarithm of the accounts a summary holds exactly; beyond, its error is about 1 %.
SUMMARY_SIZE = 14
SUMMARIES = "name string, hour timestamp, accounts binary, date date"


def store_reach(posts: DataFrame, store: str) -> None:
    """Add a summary of the accounts (``user_id``) per name and hour for the dates of ``posts``.

    A summary is a Theta sketch.  The posts of a date must be complete: its
    summaries replace earlier ones, and those of other dates stay as they are.
    """
    summaries = posts.groupBy("name", F.date_trunc("hour", "time").alias("hour")).agg(
        F.theta_sketch_agg("user_id", F.lit(SUMMARY_SIZE)).alias("accounts"))
    write_version(summaries.withColumn("date", F.to_date("hour")), store, ["date"])


def reach(spark: SparkSession, store: str, since: str, until: str) -> DataFrame:
    """Accounts that mention at least one (``either``) or each (``both``) of two names from ``since`` to before ``until``.

    Only stored summaries are read.  One row per pair of names with a post in
    the span, in order, each name also with itself: name_a, name_b, either, both.
    """
    span = read_parts(spark, store, ["date"], None, SUMMARIES).where(
        (F.col("date") >= F.to_date(instant(since))) & (F.col("hour") >= instant(since)) & (F.col("hour") < instant(until)))
    names = span.groupBy("name").agg(F.theta_union_agg("accounts", F.lit(SUMMARY_SIZE)).alias("accounts"))
    # One row per tracked artist, whose number the dictionary limits, so all pairs are few.
    every = names.agg(F.array_sort(F.collect_list(F.struct("name", "accounts"))).alias("every"))
    pairs = every.select("every", F.posexplode("every").alias("at", "a")).select(
        "a", F.explode(F.slice("every", F.col("at") + 1, F.size("every"))).alias("b"))
    return pairs.select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
        F.theta_sketch_estimate(F.theta_union("a.accounts", "b.accounts", F.lit(SUMMARY_SIZE))).alias("either"),
        F.theta_sketch_estimate(F.theta_intersection("a.accounts", "b.accounts")).alias("both"))


def author_reach(spark: SparkSession, folder: str, since: str = "2026-03-14 18:00:00", until: str = "2026-03-15 06:00:00",
                 store: str | None = None) -> DataFrame:
    """Reach of every pair of artists in the live feed over a span of hours.

    ``store`` names a folder of summaries that :func:`store_reach` has filled;
    without one the landed statuses are summarised first.
    """
    if store is None:
        store = run_folder(spark, "reach")
        store_reach(tagged_statuses(spark, folder), store)
    return reach(spark, store, since, until)
