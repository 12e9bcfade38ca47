"""Discovery reports: what made an artist surge, and whom to track next."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunepulse.functions.json_members import parse_members, string_value
from tunepulse.functions.matching import terms_of_long_list
from tunepulse.functions.text import WORD, trim_space
from tunepulse.operators.counting import tag_first_mention
from tunepulse.operators.dedupe import once_per
from tunepulse.operators.dictionary import clean_chart_names, term_list
from tunepulse.operators.feeds import LINE_KEY, valid_posts
from tunepulse.operators.ranking import top_k_per
from tunepulse.plans.common import match_terms, table
from tunepulse.plans.topic_jobs import hourly_mentions
from tunepulse.sources.tables import CHART_LINES, TOPIC_MESSAGES, TWEET_ARCHIVE

# Most chart artists that the tasks may match at once; a larger chart is rejected.
MAX_CANDIDATES = 200_000


def mention_surge_words(spark: SparkSession, folder: str, k: int = 10, least_share: float = 0.1) -> DataFrame:
    """The ``k`` words that set an artist's busiest hour apart from its other posts.

    Words are ranked by the share of their posts that fall in the busiest hour
    (the earliest of equally busy ones); words in less than ``least_share`` of
    that hour's posts are left out.  A word counts once per post.
    """
    # One row per tracked artist, whose number the dictionary limits.
    surges = hourly_mentions(spark, folder).groupBy("name").agg(F.max_by(
        F.struct("time", "count"), F.struct("count", -F.unix_seconds("time"))).alias("surge"))

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    posts = tag_first_mention(valid_posts(table(spark, folder, TOPIC_MESSAGES)), match_terms(spark, folder))
    posts = once_per(posts.where(F.col("name").isNotNull()).select(
        "partition", "offset", "name", F.date_trunc("hour", "time").alias("hour"), words.alias("words")),
        ["partition", "offset"])
    counts = (posts.join(F.broadcast(surges), "name")
              .select("name", "surge", (F.col("hour") == F.col("surge.time")).alias("surging"),
                      F.explode("words").alias("word"))
              .groupBy("name", "surge", "word")
              .agg(F.count_if("surging").alias("surge_posts"), F.count(F.lit(1)).alias("posts"))
              .where(F.col("surge_posts") / F.col("surge.count") >= least_share))
    order = [(F.col("surge_posts") / F.col("posts")).desc(), F.col("surge_posts").desc(), F.col("word")]
    return top_k_per(counts, ["name"], k, order).select(
        "name", "rank", F.col("surge.time").alias("time"), "word", "surge_posts", "posts")


def untracked_artist_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Chart artists missing from the dictionary, with the archive posts that mention them.

    ``gained`` counts the posts that mention no tracked artist, which tracking
    this one would add.
    """
    tracked = match_terms(spark, folder)
    names = clean_chart_names(table(spark, folder, CHART_LINES)).select(trim_space(F.col("name_lower")).alias("term"))
    names = names.where((F.length("term") > 0) & ~F.col("term").isin(tracked)).distinct()
    candidates = term_list(names.withColumn("priority", F.lit(0)), MAX_CANDIDATES)

    text = string_value(parse_members(F.col("value"), ["text"])["text"])
    found = table(spark, folder, TWEET_ARCHIVE).select(
        *LINE_KEY, terms_of_long_list(text, candidates + tracked).alias("found"))
    known = F.array(*map(F.lit, tracked)).cast("array<string>")
    mentions = found.select(*LINE_KEY, F.arrays_overlap("found", known).alias("tracked"),
                            F.explode(F.array_except("found", known)).alias("name"))
    return once_per(mentions, [*LINE_KEY, "name"]).groupBy("name").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(~F.col("tracked")).alias("gained"))


def _allowed_edits(length: Column) -> Column:
    """Edits that a spelling of a name of this length may have: none below 5 characters, 2 from 9 on."""
    return F.when(length >= 9, 2).when(length >= 5, 1).otherwise(0)


def misspelled_artist_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings one or two edits from a tracked name, with the posts they would add: name, spelling, distance, posts.

    Only posts that mention no tracked artist count.  A spelling is a run of
    words of a post, joined by blanks.  Two edits change the number of blanks
    by two at most, which bounds the runs that can match.  Posts are counted
    per spelling first, so each different spelling is compared with the names
    once, and only with names of nearly its length.
    """
    terms = match_terms(spark, folder)
    forms = [(term, " ".join("".join(c if unicodedata.category(c)[0] == "L" or c.isdecimal() else " " for c in term).split()))
             for term in terms]
    forms = [(term, form) for term, form in forms if len(form) >= 5]
    sizes = sorted({n for _, form in forms for n in range(max(1, form.count(" ") - 1), form.count(" ") + 4)})
    if not forms:
        return spark.createDataFrame([], "name string, spelling string, distance int, posts bigint")
    shortest, longest = min(len(f) for _, f in forms) - 2, max(len(f) for _, f in forms) + 2

    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    posts = tag_first_mention(valid_posts(table(spark, folder, TOPIC_MESSAGES)), terms).where(F.col("name").isNull())
    posts = once_per(posts.select("partition", "offset", words.alias("words")), ["partition", "offset"])
    runs = F.flatten(F.transform(F.array(*map(F.lit, sizes)), lambda size: F.when(
        F.size("words") >= size, F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(
            F.slice("words", at, size), " "))).otherwise(F.array().cast("array<string>"))))
    spellings = (posts.select(F.explode(F.array_distinct(runs)).alias("spelling"))
                 .where(F.length("spelling").between(shortest, longest))
                 .groupBy("spelling").agg(F.count(F.lit(1)).alias("posts")))

    names = F.array(*(F.struct(F.lit(term).alias("name"), F.lit(form).alias("form")) for term, form in forms))
    near = F.filter(F.transform(names, lambda n: F.struct(n["name"].alias("name"), F.when(
        F.abs(F.length(n["form"]) - F.length("spelling")) <= _allowed_edits(F.length(n["form"])),
        F.levenshtein(n["form"], "spelling")).alias("distance"), _allowed_edits(F.length(n["form"])).alias("most"))),
        lambda n: n["distance"] <= n["most"])
    return spellings.select("spelling", "posts", F.inline(near)).select("name", "spelling", "distance", "posts")
