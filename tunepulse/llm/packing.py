"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunepulse.llm.cutting_stock import cut_patterns
from tunepulse.llm.frames import numbered
from tunepulse.llm.words import WordTable, kept, portions
from tunepulse.session import saved

#: Lengths are planned in steps of this many tokens.
STEP = 8
#: Encoded words a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters of new words encoded as one text; the tokenizer needs some hundred bytes for each.
TOGETHER = 150_000
#: A control character that the tokenizer encodes as one id of its own.
MARK = "\x01"


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that never joins words across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordTable(self._learn, REMEMBERED)

    def _learn(self, words: list[str]) -> tuple[list[bytes]]:
        """Encode new words: many as one text, with a mark between them that none of them holds."""
        mark = self._encode(MARK)
        assert len(mark) == 1
        plain = []
        for part in portions([word for word in words if MARK not in word], len, TOGETHER):
            ids = self._encode(f" {MARK} ".join(part))
            raw, start = ids.tobytes(), 0
            for end in [*(4 * np.flatnonzero(ids == mark[0])).tolist(), len(raw)]:
                plain.append(raw[start:end])
                start = end + 4
        plain = iter(plain)
        return ([self._encode(word).tobytes() if MARK in word else next(plain) for word in words],)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; one that spells out an added token is encoded whole."""
        whole = [any(map(text.__contains__, self.added)) for text in texts]
        found = self.words.numbers([[] if x else text.replace("\n", " ").split(" ") for x, text in zip(whole, texts)])
        ids = self.words.columns[0].__getitem__
        return [self._encode(text).tobytes() if x else b"".join(map(ids, numbers))
                for x, text, numbers in zip(whole, texts, found)]


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str,
           text: str) -> DataFrame:
    """Documents cut where they fill a sequence: start, length and CRC-32 of each piece's ids."""
    @F.pandas_udf("doc_tokens long, lengths array<int>, crcs array<long>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, end = kept(tokenizer, lambda: WordTokenizer(tokenizer)), np.array([end_id], "<u4").tobytes()
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 1024):
                for ids in own.encode([x or "" for x in texts.iloc[at:at + 1024]]):
                    ids += end
                    parts = [ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                    rows.append((len(ids) // 4, [len(p) // 4 for p in parts], list(map(zlib.crc32, parts))))
            yield pd.DataFrame(rows, columns=["doc_tokens", "lengths", "crcs"])

    return (docs.select(F.col(key).alias("doc"), cut(F.col(text)).alias("cut"))
            .select("doc", "cut.doc_tokens", F.posexplode(F.arrays_zip("cut.lengths", "cut.crcs")).alias("nth", "piece"))
            .select("doc", (F.col("nth").cast("long") * capacity).alias("start"),
                    F.col("piece.lengths").cast("long").alias("length"),
                    F.col("piece.crcs").alias("ids_crc32"), "doc_tokens"))


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document stands: its ``sequence_id`` and ``offset``.

    A document's ids are those of ``tokenizer`` (a file) and ``end_id``; a null
    or empty text has only the latter.  Documents are cut only where they fill
    a whole sequence.  Returns, per piece, ``key``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  Rows that
    repeat a key are packed like other documents.

    The plan needs only the histogram of piece lengths, at most
    ``capacity / STEP`` counts.  Pieces are ranked within their length step,
    and each rank falls into one repeat of one pattern, so a join with the
    small pattern table places all of them at once.
    """
    spark = docs.sparkSession
    cut = saved(pieces(docs, tokenizer, capacity, end_id, key, text), "pieces").withColumn(
        "size", F.ceil(F.col("length") / STEP))
    histogram = {row["size"]: row["count"] for row in cut.groupBy("size").count().collect()}
    layout, sequences, ranked = [], 0, dict.fromkeys(histogram, 0)
    for pattern, times in cut_patterns(histogram, capacity // STEP):
        for size, each in pattern.items():
            layout.append((size, ranked[size], ranked[size] + each * times, each, sequences))
            ranked[size] += each * times
        sequences += times
    plan = spark.createDataFrame(layout, "at_size long, from_rank long, to_rank long, each long, first long")
    ranks = numbered(cut, "size", F.struct("doc", "start"), ["doc", "start", "length", "ids_crc32"],
                     sum(histogram.values()), "rank")
    placed = ranks.join(F.broadcast(plan), (F.col("size") == F.col("at_size"))
                        & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (placed.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each")))
            .withColumn("offset", F.sum("length").over(before) - F.col("length"))
            .select(F.col("doc").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
