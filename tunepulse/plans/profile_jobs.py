"""Jobs that bring several sources together: artist profiles and the audit of the stored trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.functions.text import name_key, strip_quotes
from tunepulse.operators.dictionary import chart_names, genre_members
from tunepulse.operators.store import AUDIENCE_TREND, MENTION_TREND, resolve_store
from tunepulse.plans.common import table
from tunepulse.plans.dictionary_jobs import dictionary_load
from tunepulse.plans.ingest_jobs import searched_artist
from tunepulse.plans.topic_jobs import hourly_followers, hourly_mentions
from tunepulse.sources.tables import CHART_LINES, GENRE_LISTS, SEARCH_RESPONSES, STORE_WRITES


def artist_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tracked artist: priority, genres, chart entries and the latest data of the music service.

    A chart entry counts if its whole artist field is the name, so a
    collaboration counts for none of its members.  read_at, artist_id, url,
    popularity and followers come from the artist's latest poll that found them,
    wherever they stood among the hits; they are NULL if no poll did.  Every source
    is brought down to the tracked artists before it is shuffled.
    """
    artists = dictionary_load(spark, folder).select(F.col("term").alias("name"), "priority")
    names = artists.select("name")
    genres = genre_members(table(spark, folder, GENRE_LISTS)).join(names, "name", "left_semi").groupBy("name").agg(
        F.sort_array(F.collect_set("genre")).alias("genres"))
    entries = chart_names(table(spark, folder, CHART_LINES)).select(name_key(strip_quotes(F.col("name"))).alias("name"))
    charted = entries.join(names, "name", "left_semi").groupBy("name").agg(F.count(F.lit(1)).alias("chart_entries"))
    polls = table(spark, folder, SEARCH_RESPONSES).select(
        name_key(F.col("query")).alias("name"), "query", "polled_at", searched_artist().alias("hit"))
    found = polls.where(F.col("hit").isNotNull()).join(names, "name", "left_semi").select(
        "name", F.struct(
            (-F.unix_micros("polled_at")).alias("newest"), "query", F.col("polled_at").alias("read_at"),
            F.col("hit.id").alias("artist_id"), F.col("hit.external_urls.spotify").alias("url"),
            F.col("hit.popularity").alias("popularity"), F.col("hit.followers.total").alias("followers")).alias("poll"))
    latest = found.groupBy("name").agg(F.min("poll").alias("poll"))
    return artists.join(genres, "name", "left").join(charted, "name", "left").join(latest, "name", "left").select(
        "name", "priority", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("chart_entries", F.lit(0)).cast("bigint").alias("chart_entries"),
        *[f"poll.{column}" for column in ("read_at", "artist_id", "url", "popularity", "followers")])


def store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a stored trend table and the message topic disagree, to know what to repair.

    finding is ``missing`` if the store lacks the hour, ``extra`` if the topic
    gives none, and ``differs`` if the values are unequal; a NULL equals only a
    NULL.  Both sides hold one row per table, artist and hour and meet in one
    aggregation, so stored rows without a name or time are found too.
    """
    value = F.when(F.col("table_name") == MENTION_TREND, F.col("count")).otherwise(F.col("followers"))
    key = ["table_name", "name", "time"]

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(*key, F.col("value").alias(own), F.lit(None).cast("bigint").alias(other),
                           F.lit(own).alias("side"))

    stored = resolve_store(table(spark, folder, STORE_WRITES), [MENTION_TREND, AUDIENCE_TREND])
    mentions = hourly_mentions(spark, folder).select(
        F.lit(MENTION_TREND).alias("table_name"), "name", "time", F.col("count").alias("value"))
    audience = hourly_followers(spark, folder).select(
        F.lit(AUDIENCE_TREND).alias("table_name"), "name", "time", F.col("followers").alias("value"))
    both = side(stored.select(*key, value.alias("value")), "stored", "expected").unionByName(
        side(mentions.unionByName(audience), "expected", "stored"))
    hours = both.groupBy(*key).agg(
        F.max("stored").alias("stored"), F.max("expected").alias("expected"),
        F.bool_or(F.col("side") == "stored").alias("in_store"), F.bool_or(F.col("side") == "expected").alias("in_topic"))
    finding = F.when(~F.col("in_store"), "missing").when(~F.col("in_topic"), "extra").when(
        ~F.col("stored").eqNullSafe(F.col("expected")), "differs")
    return hours.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        *key, "finding", "stored", "expected")
