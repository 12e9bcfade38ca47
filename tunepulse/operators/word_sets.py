"""Links between nearly equal sets of words, complete and without comparing all pairs.

Two sets are nearly equal when at least four fifths of the words they hold
together occur in both.  With ``c`` shared words, that is so exactly when the
words that only one of them has number at most a quarter of ``c``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunepulse.session import saved

# Sets that share at least this many words may differ by three words or more.
LONG = 12


def _links_by_parts(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` through parts that sets have in common.

    Every set is filed under itself and under what is left without one word.
    The sets filed under one part share it, so each links to the one with the
    fewest further words if it links to any of them: a part shared by a million
    sets gives a million links, not all pairs.  A part is known by two combined
    hashes: leaving a word out of the whole takes it out again.
    """
    hashed = sets.select("id", F.expr(
        "transform(words, w -> struct(xxhash64(w) AS one, xxhash64('second', w) AS two))").alias("hashes"))
    combined = hashed.select("id", "hashes", *(
        F.expr(f"aggregate(hashes, 0L, (sum, x) -> sum ^ x.{name})").alias(name) for name in ("one", "two")))
    parts = combined.select("id", F.expr("""inline(concat(
        array(struct(size(hashes) AS shared, one, two, 0 AS extra)),
        transform(hashes, x -> struct(size(hashes) - 1 AS shared, one ^ x.one AS one, two ^ x.two AS two, 1 AS extra))))
        """)).where(F.col("extra") <= F.floor(F.col("shared") / 4))
    part = Window.partitionBy("shared", "one", "two").orderBy("extra", "id")
    return (parts.withColumns({"least": F.first("id").over(part), "least_extra": F.first("extra").over(part)})
            .where((F.col("id") != F.col("least"))
                   & (F.col("extra") + F.col("least_extra") <= F.floor(F.col("shared") / 4)))
            .select(F.col("id").alias("a"), F.col("least").alias("b")))


def _fragments(hashed: DataFrame) -> DataFrame:
    """Keys of which two nearly equal sets that share ``LONG`` words or more have one in common.

    If the smaller set has 8 v to 8 v + 7 words, at most 2 v + 1 words are in
    one of the two only.  Deal all words by hash to v + 1 fragments: in one
    fragment the sets differ by a word at most.  So every set is filed under each
    of its fragments, whole and without any one word, for every v that a partner may have.
    """
    return (hashed.where(F.col("size") >= LONG)
            .withColumn("v", F.explode(F.expr(f"sequence(greatest({LONG}, (4 * size + 4) div 5) div 8, size div 8)")))
            .withColumn("fragment", F.explode(F.expr("sequence(0L, v)")))
            .withColumn("hashes", F.expr("filter(hashes, x -> pmod(x, v + 1) = fragment)"))
            .withColumn("whole", F.expr("aggregate(hashes, 0L, (sum, x) -> sum ^ x)"))
            .withColumn("key", F.explode(F.expr(
                "transform(concat(array(0L), hashes), x -> xxhash64(v, fragment, whole ^ x))"))))


def _pairs(left: DataFrame, right: DataFrame, order: str) -> DataFrame:
    """Pairs ``a``, ``b`` of sets with a common key whose sketches allow them to be nearly equal."""
    return (left.alias("l").join(right.alias("r"), F.expr(f"""
        l.key = r.key AND {order} AND l.family != r.family AND 9 * bit_count(l.sketch ^ r.sketch) <= l.size + r.size"""))
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")))


def _links_by_keys(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Links between sets that differ by two words or more and have no common neighbour in ``links``.

    Sets that share ``LONG`` words have a fragment in common.  Of sets that share
    8 to ``LONG`` - 1, one may hold the other and two words more.  In the order of
    the hashes, either both of these are among its first six words, and all
    after them are the last ones of the smaller set, or the first six without
    one word are the first five of the smaller set.  Sets with a common key are
    compared by a sketch, in which every word flips one of 64 bits, and by their
    words if that fits.
    """
    family = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("family"))
    hashed = (sets.where("size(words) >= 8").join(family, "id", "left")
              .select("id", F.least("id", "family").alias("family"), F.size("words").alias("size"),
                      F.array_sort(F.transform("words", lambda w: F.xxhash64(w))).alias("hashes"))
              .withColumn("sketch", F.expr(
                  "aggregate(hashes, 0L, (bits, x) -> bits ^ shiftleft(1L, cast(shiftright(x, 40) & 63 AS int)))")))
    row = ["id", "family", "size", "sketch", "key"]
    filed = _fragments(hashed).select(row)
    part = "aggregate(slice(hashes, {}, {}), 0L, (sum, x) -> sum ^ x)"
    smaller = hashed.where(F.col("size") < LONG).withColumn("key", F.explode(F.expr(f"""array(
        xxhash64('first', size, {part.format(1, 5)}), xxhash64('last', size, {part.format(5, "size")}))""")))
    larger = (hashed.where(F.col("size").between(10, LONG + 1)).withColumn("first", F.expr(part.format(1, 6)))
              .withColumn("key", F.explode(F.expr(f"""concat(
                  transform(slice(hashes, 1, 6), x -> xxhash64('first', size - 2, first ^ x)),
                  array(xxhash64('last', size - 2, {part.format(7, "size")})))"""))))
    alike = _pairs(filed, filed, "l.id < r.id").unionAll(
        _pairs(smaller.select(row), larger.select(row), "l.size + 2 = r.size")).distinct()
    one, other = (sets.select(F.col("id").alias(end), F.col("words").alias(f"words_{end}")) for end in "ab")
    return (alike.join(one, "a").join(other, "b")
            .where(9 * F.size(F.array_intersect("words_a", "words_b")) >= 4 * (F.size("words_a") + F.size("words_b")))
            .select("a", "b"))


def near_equal_sets(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect every two nearly equal sets, directly or over others.

    ``sets`` has ``id`` (bigint) and ``words``, an array without repeated words;
    every set occurs once.  All links are true ones.  Sets that differ by a word
    or two from a common part link to one of those that hold it; others are
    compared where they share a key made of several words.
    """
    links = saved(_links_by_parts(sets), "links-by-parts")
    return links.unionAll(_links_by_keys(sets, links))
