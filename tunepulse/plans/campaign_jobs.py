"""Campaigns: nearly equal posts of several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.functions.json_members import integer_value
from tunepulse.functions.text import WORD
from tunepulse.operators.components import components
from tunepulse.operators.feeds import accepted, decode_archive
from tunepulse.operators.word_sets import near_equal_sets
from tunepulse.plans.common import table
from tunepulse.session import saved
from tunepulse.sources.tables import TWEET_ARCHIVE


def archived_tweets(archive: DataFrame) -> DataFrame:
    """Posts of the archive with their account, each id once: id, user_id, time, text (unfolded).

    Of several lines with one id the first by file and line counts.  Posts
    without an integer id or account id are left out.
    """
    account = F.try_variant_get("user", "$.id", "variant")
    lines = accepted(decode_archive(archive, "id", "user").withColumns(
        {"id": integer_value(F.col("id")), "user_id": integer_value(account)}),
        "source_file", "line_no", "id", "user_id", "time", "text")
    first = F.min_by(F.struct("user_id", "time", "text"), F.struct("source_file", "line_no"))
    return (lines.where("id IS NOT NULL AND user_id IS NOT NULL")
            .groupBy("id").agg(first.alias("post")).select("id", "post.*"))


def copied_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal archived posts by two accounts or more, which inflate an artist's mentions.

    Posts are nearly equal when at least four fifths of the different words
    they hold together occur in both, whatever the case, order and punctuation;
    chains of such posts are one group.  Columns: group_id (its smallest post
    id), posts, accounts, first_seen, last_seen, and the text of that post.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))))
    posts = saved(archived_tweets(table(spark, folder, TWEET_ARCHIVE)).withColumn("words", words),
                  "tweets").where(F.size("words") > 0)
    sets = saved(posts.groupBy("words").agg(
        F.min("id").alias("id"), (F.min("user_id") != F.max("user_id")).alias("several")), "word-sets")
    groups = components(near_equal_sets(sets.select("id", "words")), "a", "b").select(
        F.explode(F.array("id", "component")).alias("member"), "component").distinct()

    # A set of one account without a link is in no group.  Posts find their set by a digest, shorter than the words.
    digest = F.unhex(F.md5(F.array_join("words", " "))).alias("digest")
    placed = (sets.select("id", "several", digest).join(groups, F.col("id") == F.col("member"), "left")
              .where("several OR component IS NOT NULL")
              .select("digest", F.coalesce("component", "id").alias("group_id")))
    accounts = posts.select("user_id", "time", digest).join(placed, "digest").groupBy("group_id", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    found = accounts.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("posts").alias("posts"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen")).where("accounts > 1")
    return found.join(posts.select(F.col("id").alias("group_id"), "text"), "group_id").select(
        "group_id", "posts", "accounts", "first_seen", "last_seen", "text")
