"""Collocations: phrases whose words stand together more often than chance, by Toivonen's mining.

A sample proposes the frequent phrases.  One pass over all texts then counts
these and their negative border: phrases that are not proposed but whose parts
are.  The border is large and hardly ever frequent, so its phrases are counted
by their hash alone.  Those that may be frequent join the proposed ones.  While
they are many, further passes count them and their border; once they are few,
one final pass counts them and all that lies beyond them.  The sample decides
only how many passes are needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunepulse.session import saved

#: Share of the text that proposes phrases, and the share of the least count, scaled to the sample, asked of them.
SAMPLE, CAUTION = 0.1, 0.3
#: Bytes of each stretch of text in the sample.
STRETCH = 500
#: Bits of the filter that tells tasks which phrases to extend.  Its size is fixed: were it ever full,
#: more phrases than necessary would be counted, with the same result.
FILTER_BITS = 1 << 26
#: Places that the hashes of phrases fall into: few enough for short rows, many enough to hardly ever share one.
#: Border phrases that share a place and seem frequent together are counted by name in the next pass.
PLACES = 1 << 40
#: Bytes of text whose phrases a task counts at once.
CHUNK = 1 << 22

COUNTS = "lang string, words int, phrase string, place long, count long"
#: Lower-cases A-Z, makes tabs blanks, and ends a piece at punctuation and line breaks.
SPLIT = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash."""
    at = (hashes >> np.uint64(1)) % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _chunks(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about CHUNK bytes that end where a piece ends."""
    at = 0
    while at < len(data):
        end = len(data) if len(data) - at <= CHUNK else (data.rfind(b"\n", at, at + CHUNK) + 1
                                                         or data.find(b"\n", at + CHUNK) + 1 or len(data))
        yield data[at:end]
        at = end


def chunk_counts(data: bytes, lang: str, wanted: np.ndarray, seen: np.ndarray | None,
                 longest: int, final: bool = False) -> Iterator[pa.RecordBatch]:
    """Count the phrases of ``data`` whose parts, one word shorter, are both in the filter ``wanted``.

    Phrases in the filter are counted by name and the others by hash (``place``)
    alone.  What an earlier pass with the filter ``seen`` has counted in the same
    way is left out; without ``seen`` this is the first pass, which also counts
    all single words and, as a phrase of no words, their number.  The ``final``
    pass does not wait for the counts of new phrases: it takes them all for
    frequent, counts them by name and goes on to longer ones.
    """
    # Arrow splits and numbers the words; as Python objects they would take most of the time and memory.
    # The blank and the end of a piece come first and so get the numbers 0 and 1.
    text = pa.array([b" \n " + data.replace(b"\n", b" \n ")], pa.binary())
    parts = pc.split_pattern(text, b" ").values.dictionary_encode()
    blank, end = 0, 1
    ids, words = parts.indices.to_numpy().astype(np.int64), parts.dictionary
    del text, parts
    ids = ids[ids != blank]
    word_hash = np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))

    def batch(size: int, texts: pa.Array | None, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        rows = len(counts)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(rows, pa.string()) if texts is None else pa.repeat(lang, rows),
             pa.repeat(pa.scalar(size, pa.int32()), rows),
             pa.nulls(rows, pa.string()) if texts is None else texts.cast(pa.string()),
             pa.array(((hashes >> np.uint64(1)) % np.uint64(PLACES)).astype(np.int64)), pa.array(counts.astype(np.int64))],
            names=["lang", "words", "phrase", "place", "count"])

    # ``at`` holds the phrase that begins at each place; ``old`` tells which phrases an earlier pass has counted.
    # ``now`` and ``before`` tell which of them this pass and an earlier pass extend.
    at, texts = ids, words
    hashes = word_hash * np.uint64(0x9E3779B97F4A7C15) + np.uint64(xxhash.xxh64_intdigest(lang))
    old = np.arange(len(words)) > end
    now = old & _marked(wanted, hashes)
    if seen is None:
        counts = np.bincount(ids, minlength=len(words))[end + 1:]
        yield batch(1, words[end + 1:], hashes[end + 1:], counts)
        yield batch(0, pa.array([b""]), np.zeros(1, np.uint64), np.array([counts.sum()]))
    for size in range(2, longest + 1):
        before = old & _marked(seen, hashes) if seen is not None else np.zeros(len(now), bool)
        open_now = now[at] if size == 2 else (at >= 0) & now[at]
        places = np.flatnonzero(open_now[:-1] & open_now[1:])
        if not len(places):
            return
        codes, pairs = pd.factorize(at[places] * len(words) + ids[places + size - 1])
        first = np.empty(len(pairs), np.int64)
        first[codes[::-1]] = places[::-1]
        old = before[at[first]] & before[at[first + 1]]
        head, last = np.divmod(pairs, len(words))
        hashes = (hashes[head] ^ hashes[head] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word_hash[last]
        counts = np.bincount(codes, minlength=len(pairs))
        named = _marked(wanted, hashes) | (~old if final else False)
        border = ~named & ~old
        yield batch(size, None, hashes[border], counts[border])
        # Only these phrases are extended or reported by name, so only they need their text.
        kept = np.flatnonzero(named)
        if not len(kept):
            return
        texts = pc.binary_join_element_wise(texts.take(pa.array(head[kept])), words.take(pa.array(last[kept])), b" ")
        fresh = ~(old & _marked(seen, hashes))[kept] if seen is not None else np.ones(len(kept), bool)
        yield batch(size, texts.filter(pa.array(fresh)), hashes[kept][fresh], counts[kept][fresh])
        renamed = np.full(len(pairs), -1)
        renamed[kept] = np.arange(len(kept))
        codes, hashes, old = renamed[codes], hashes[kept], old[kept]
        at = np.full(len(ids), -1)
        at[places] = codes
        now = np.ones(len(kept), bool)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short stretches of whole words at even distances, as if all texts were one.

    Unlike whole rows, they also catch a phrase that one text repeats many times.
    """
    every, ahead = int(STRETCH / SAMPLE), 0
    for rows in batches:
        found = []
        for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
            text = (text or "").encode()
            while ahead < len(text):
                words = text[ahead:ahead + STRETCH].partition(b" ")[2].rpartition(b" ")[0]
                found.append((lang, words.decode()))
                ahead += every
            ahead -= len(text)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)],
                                         names=["lang", "text"])


def _counted(texts: DataFrame, wanted: np.ndarray, seen: np.ndarray | None, longest: int, least: int,
             final: bool) -> DataFrame:
    """What one pass over ``texts`` (lang, text) counts at least ``least`` times; border phrases have no name."""
    given = texts.sparkSession.sparkContext.broadcast((wanted, seen))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = given.value
        waiting, size = defaultdict(list), 0

        def done() -> Iterator[pa.RecordBatch]:
            while waiting:
                lang, parts = waiting.popitem()
                for data in _chunks(b"\n".join(parts)):
                    yield from chunk_counts(data, lang, wanted, seen, longest, final)

        for rows in batches:
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text")):
                text = text.as_buffer()
                if text is not None:
                    waiting[lang].append(text.to_pybytes().translate(SPLIT))
                    size += text.size
                if size >= CHUNK:
                    yield from done()
                    size = 0
        yield from done()

    found = texts.mapInArrow(counts, COUNTS).groupBy("lang", "words", "phrase", "place").agg(
        F.sum("count").alias("count"))
    result = saved(found.where((F.col("count") >= least) | (F.col("words") == 0)), "phrases")
    given.destroy()
    return result


def _filter(phrases: DataFrame) -> np.ndarray:
    """The filter that holds the phrases; Spark sets the bits."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    place = F.col("place") % FILTER_BITS + 1
    blocks = (phrases.where("words > 0").groupBy(F.bitmap_bucket_number(place))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))))
    for number, block in blocks.collect():
        block = np.frombuffer(block, np.uint8)
        bits[(number - 1) * len(block):number * len(block)] = block
    return bits


def frequent_phrases(texts: DataFrame, least: int, longest: int, wanted: np.ndarray | None = None) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language, with exact counts.

    ``texts`` has the columns lang and text; ``wanted`` is the filter of the
    phrases proposed.  Returns lang, phrase, words, place and count; the phrase
    of no words counts all words.
    """
    wanted = np.zeros(FILTER_BITS // 8, np.uint8) if wanted is None else wanted
    seen, found, final = None, None, False
    while True:
        new = _counted(texts, wanted, seen, longest, least, final)
        named = new.where("phrase IS NOT NULL")
        found = named if found is None else found.unionAll(named)
        if final:
            return found
        grown = wanted | _filter(new)
        if (grown == wanted).all():
            return found
        final = bool(np.bitwise_count(grown ^ wanted).sum() < np.bitwise_count(wanted).sum())
        seen, wanted = wanted, grown


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, lang: str = "lang",
                 text: str = "text", no_lang: str = "und") -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A-Z is lower-cased; texts are cut into pieces at . , ; : ! ? and line
    breaks, and pieces into words at blanks and tabs.  ``n`` counts all words of
    the language and ``a`` the phrase, overlaps included.  Cutting a phrase in
    two gives parts that occur ``l`` and ``r`` times and the score
    floor(1000 a n / (l r)); the cut with the lowest score counts, on ties the
    first.  Phrases that occur only inside one longer frequent phrase are
    dropped.  Ranks go by score, then count, then the phrase's bytes.

    Null texts are empty; a null language is ``no_lang``.  Repeated rows count
    each time.  Without a frequent phrase there are no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(no_lang)).alias("lang"), F.col(text).alias("text"))
    sample = saved(texts.mapInArrow(_stretches, "lang string, text string"), "phrase-sample")
    proposed = frequent_phrases(sample, max(2, int(least * SAMPLE * CAUTION)), longest)
    found = saved(frequent_phrases(texts, least, longest, _filter(proposed)).drop("place"), "frequent-phrases")

    candidates = found.where("words >= 2").withColumnRenamed("count", "a")
    # A phrase inside a longer one that is as frequent also lies in one just a word longer.
    word = F.split("phrase", " ")
    longer = (candidates.where("words >= 3").select(
        "lang", "a", F.explode(F.array(F.array_join(F.slice(word, F.lit(1), F.col("words") - 1), " "),
                                       F.array_join(F.slice(word, F.lit(2), F.col("words") - 1), " "))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("inside")))
    alone = candidates.join(longer, ["lang", "phrase"], "left").where("inside IS NULL OR inside < a")

    cuts = alone.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), F.array_join(F.slice(word, F.lit(1), k), " ").alias("first"),
            F.array_join(F.slice(word, k + 1, F.col("words")), " ").alias("rest")))).alias("cut"))
    parts = found.where("words BETWEEN 1 AND " + str(longest - 1))
    cuts = (cuts.select("lang", "phrase", "a", "cut.*")
            .join(parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
            .join(saved(found.where("words = 0").select("lang", F.col("count").alias("n")), "word-totals"), "lang"))
    a, n, left, right = (F.col(c).cast("decimal(18, 0)") for c in "anlr")
    cuts = cuts.withColumn("score", F.call_function("div", a * n * 1000, left * right))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
