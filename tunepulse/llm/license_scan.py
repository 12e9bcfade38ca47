"""License notices found by diagonal voting of word pairs against templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively: words -> label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices of common licenses, matched with small changes: words -> label.
NOTICES = {
    "released under the mit license": "mit",
    "the mit license mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier gpl 2 0": "gpl-2.0",
    "spdx license identifier gpl 3 0": "gpl-3.0",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier mpl 2 0": "mpl-2.0",
    "spdx license identifier bsd 2 clause": "bsd",
    "spdx license identifier bsd 3 clause": "bsd",
}

#: Words that, put into a notice with the first word, make it another license.
CHANGES = {"cc": ("nc", "nd", "sa"), "gnu": ("lesser", "affero", "library")}

#: Diagonals this close belong to one span: so many words may be put in or left out in a row.
DRIFT = 2
#: Share of a notice's words that a span must cover in order.
COVER = 0.9

#: Everything that is not a letter, a digit or beyond ASCII; texts are lower-cased before.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _template_pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every word pair of every template with its place; template 0 marks a document's start.

    Pairs that ``bars`` marks stand where a word was put in that makes a notice another license.
    """
    rows = [(0, "", False, 1, -1, False, None, None)]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()], 1):
        words = text.split()
        if len(words) < 2:
            raise ValueError(f"a template needs two words or more: {text!r}")
        exact = number <= len(phrases)
        changes = [] if exact else [x for word, others in CHANGES.items() if word in words for x in others]
        for at, (one, two) in enumerate(zip(words, words[1:])):
            barred = {(one, x) for x in changes if x != two} | {(x, two) for x in changes if x != one}
            rows += [(number, label, exact, len(words), at, pair != (one, two), *pair)
                     for pair in [(one, two), *sorted(barred)]]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, length int, at int,"
                                        " bars boolean, one string, two string")
    return table.select(F.when(F.col("template") == 0, 0).otherwise(F.xxhash64("one", "two")).alias("gram"),
                        "template", "label", "exact", "length", "at", "bars")


def scanned(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
            key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of every document, one row per input row.

    Returns ``key``, ``n_words``, ``n_base`` (places of phrases), ``first_word``
    and ``last_word`` (smallest and largest start of a phrase, null without
    one), ``base_labels``, ``labels`` (with those of notices), and ``score``,
    the best share of a template that the text covers (0 without a hit).
    Null and empty texts have no words.

    The hashes of all rolling word pairs join the template pairs, whose number
    is fixed by the templates.  Hits at one offset between text and template
    (a diagonal) vote together; neighbouring diagonals are merged, so a notice
    with a word added or missing is one span; a span counts when it covers
    enough of the template's words and no word in it makes it another license
    (``CHANGES``).  Each document also sends one marker
    through the join, so texts without a hit need no second pass.
    """
    # Two signs beyond ASCII have ASCII lower-case forms; they stay beyond ASCII here.
    plain = F.lower(F.replace(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")),
                              F.lit("İ"), F.lit("ĸ")))
    words = docs.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"),
                        F.array_remove(F.split(plain, BREAKS), "").alias("words"))
    pairs = words.select("id", "row", F.size("words").cast("long").alias("n_words"), F.expr(
        "concat(array(0L), zip_with(words, slice(words, 2, size(words)), (one, two) -> xxhash64(one, two)))"
    ).alias("grams"))
    hits = (pairs.select("id", "row", "n_words", F.posexplode("grams").alias("pos", "gram"))
            .join(F.broadcast(_template_pairs(docs.sparkSession, phrases, notices)), "gram"))

    document = ["id", "row", "n_words"]
    template = ["template", "label", "exact", "length"]
    diagonals = (hits.withColumn("diagonal", F.col("pos") - 1 - F.col("at"))
                 .groupBy(*document, *template, "diagonal").agg(F.collect_set(F.when(~F.col("bars"), F.col("at"))).alias("ats"),
                      F.bool_or("bars").alias("barred")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) <= F.when(F.col("exact"), 0).otherwise(DRIFT)
    spans = (diagonals.withColumn("new", F.when(apart, 0).otherwise(1))
             .withColumn("span", F.sum("new").over(along))
             .groupBy(*document, *template, "span")
             .agg(F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
                  F.bool_or("barred").alias("barred"))
             .withColumn("cover", F.size(F.array_union("ats", F.transform("ats", lambda at: at + 1))) / F.col("length"))
             .withColumn("place", F.col("exact") & (F.size("ats") == F.col("length") - 1))
             .withColumn("found", F.col("place") | (~F.col("exact") & (F.col("cover") >= COVER)
                                                    & ~F.col("barred") & (F.col("template") > 0))))

    def joined(which: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.col(which), F.col("label")))), ",")

    return (spans.groupBy(*document).agg(
        F.count_if("place").alias("n_base"),
        F.min(F.when(F.col("place"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("place"), F.col("start"))).cast("long").alias("last_word"),
        joined("place").alias("base_labels"), joined("found").alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.least("cover", F.lit(1.0)))), F.lit(0.0)).alias("score"))
        .select(F.col("id").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels",
                "labels", "score"))
