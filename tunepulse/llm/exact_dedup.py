"""Exact deduplication that resolves frequent texts before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunepulse.llm.frames import unused_name
from tunepulse.session import saved

#: Texts reported by the frequency sketch, and counters it keeps.  The report
#: bounds the broadcast; a text that the sketch misses holds less than about
#: 1.4 / COUNTERS of all rows, so its rows fit one task.
FREQUENT = 2000
COUNTERS = 16384

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, the row that stays of its group of equal texts.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal when they agree after deleting ASCII white space; the row
    with the most code points stays, then the smallest key, then (for rows
    repeating a key) one of them.  Null texts are empty texts and form one
    group; rows with a null key lose ties.

    A Misra-Gries sketch names the frequent digests.  An exact count verifies
    them, and their winners, at most ``FREQUENT`` rows, are broadcast, so the
    rows of frequent texts are settled where they are read.  The other digests
    are shuffled and ranked; no text is ever shuffled.
    """
    rows = saved(docs.select(
        F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        text_digest(F.col(text)).alias("digest")), "digests")
    best = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"),
                    F.col("id"), F.col("row"))

    frequent = (rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})").alias("top"))
                .select(F.explode("top").alias("top"))
                .where("top.count > 1").select(F.col("top.item").alias("digest")))
    winners = saved(rows.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest")
                    .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")), "winners")

    settled = rows.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    ranked = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumn("best", F.min(best).over(same_text))
              .withColumn("group_size", F.count(F.lit(1)).over(same_text)))
    result = [F.col("id").alias(key), F.col("best.id").alias("keep_id"), F.col("group_size"),
              (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256")]
    return settled.select(*result).unionAll(ranked.select(*result))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one of each group of equal texts, with their columns.

    A row that repeats both the key and the text of the one that stays goes too.
    Such repeats are counted on key and digest alone, so only the join moves
    texts, and only texts with repeats are compared once more.
    """
    stays = (exact_duplicates(docs, key, text).groupBy(F.col(key).alias("stays"), "text_sha256")
             .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("repeats")).where("kept"))
    digest, repeats = unused_name(docs, "digest"), unused_name(docs, "repeats")
    marked = docs.withColumn(digest, text_digest(F.col(text)))
    found = marked.join(stays, marked[key].eqNullSafe(stays["stays"]) & (marked[digest] == stays["text_sha256"])).select(
        *(marked[c] for c in marked.columns), stays["repeats"].alias(repeats))
    once = found.where(F.col(repeats) == 1)
    return once.unionAll(found.where(F.col(repeats) > 1).dropDuplicates([key, digest])).select(*docs.columns)
