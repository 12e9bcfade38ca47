"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each partition."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunepulse.llm.words import WordTable, kept, portions

#: Split pattern published with the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Encoded words a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Texts whose new words are contracted together.
TEXTS_AT_ONCE = 1024
#: Longest word in bytes that the recursive query contracts.
LONG_WORD = 256
#: A recursive query keeps the rows of all its rounds: so many rounds, and rows over them, one query may have.
#: Words that need more rounds go on from there in the next query.
ROUNDS, ROWS = 24, 3_000_000

#: Contracts, per word, the leftmost pair of lowest rank, round by round.  A word
#: without a pair sends no rows on, so its last round holds its tokens.
CONTRACT = f"""
WITH RECURSIVE rounds AS (
    SELECT 0 AS round, word, pos, token FROM positions
    UNION ALL
    (WITH best AS (
        SELECT a.word, min((merged << 32) + a.pos) AS pick
        FROM rounds a JOIN rounds b ON a.word = b.word AND b.pos = a.pos + 1
        JOIN merges ON a.token = left_token AND b.token = right_token
        GROUP BY a.word)
     SELECT round + 1, word, CASE WHEN pos > (pick & 4294967295) THEN pos - 1 ELSE pos END,
            CASE WHEN pos = (pick & 4294967295) THEN pick >> 32 ELSE token END
     FROM rounds JOIN best USING (word)
     WHERE pos <> (pick & 4294967295) + 1 AND round < {ROUNDS}))
SELECT word, any_value(round) < {ROUNDS} AS done, list(token ORDER BY pos) AS tokens
FROM rounds JOIN (SELECT word, max(round) AS round FROM rounds GROUP BY word) USING (word, round)
GROUP BY word
"""

#: Joins token ids to their bytes and puts them together in order.
DECODE = """
SELECT word, string_agg(piece, '' ORDER BY pos) AS hex_bytes
FROM positions JOIN pieces ON positions.token = pieces.token GROUP BY word
"""


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Ranks of a tiktoken file: base64 token and rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same contraction for one very long word, over a heap of its pairs."""
    size = len(word)
    end = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    alive = [True] * size
    heap = []

    def offer(at: int) -> None:
        after = end[at]
        if after < size and (rank := ranks.get(word[at:end[after]])) is not None:
            heapq.heappush(heap, (rank, at, end[after]))

    for at in range(size):
        offer(at)
    while heap:
        _, at, stop = heapq.heappop(heap)
        if not alive[at] or end[at] >= size or end[end[at]] != stop:
            continue
        alive[end[at]] = False
        end[at] = stop
        if stop < size:
            before[stop] = at
        offer(at)
        if before[at] >= 0:
            offer(before[at])
    return [ranks[word[at:end[at]]] for at in range(size) if alive[at]]


class Codec:
    """Encodes words and decodes ids of one vocabulary; remembers what it has seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "350MB", "temp_directory": ""})
        pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        merges = pa.table(dict(zip(("left_token", "right_token", "merged"),
                                   map(pa.array, np.array(pairs, np.int64).reshape(-1, 3).T.copy()))))
        pieces = pa.table({"token": pa.array(list(ranks.values()), pa.int64()),
                           "piece": [token.hex() for token in ranks]})
        for name, table in (("merges", merges), ("pieces", pieces)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        self.words = WordTable(self._learn, REMEMBERED)

    def _positions(self, lengths: np.ndarray, tokens: np.ndarray) -> None:
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        table = pa.table({"word": np.repeat(np.arange(len(lengths)), lengths),
                          "pos": np.arange(len(tokens)) - starts, "token": tokens})
        self.db.register("positions", table)

    def _learn(self, words: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Little-endian 32-bit ids of new words, and the bytes that those ids decode to."""
        encoded, decoded = [], []
        for part in portions(words, lambda word: min(len(word), ROUNDS) * len(word) * 4 + 1, ROWS):
            raw = [word.encode() for word in part]
            found = [[self.ranks[w]] if w in self.ranks
                     else merge_long(w, self.ranks) if len(w) > LONG_WORD else None for w in raw]
            open_words = [i for i, ids in enumerate(found) if ids is None]
            tokens = {i: self.byte_ids[np.frombuffer(raw[i], np.uint8)] for i in open_words}
            while open_words:
                self._positions(np.array([len(tokens[i]) for i in open_words]),
                                np.concatenate([tokens[i] for i in open_words]))
                left = []
                for i, done, ids in self.db.execute(CONTRACT).fetchall():
                    if done:
                        found[open_words[i]] = ids
                    else:
                        tokens[open_words[i]] = np.array(ids, np.int64)
                        left.append(open_words[i])
                open_words = left
            self._positions(np.array([len(ids) for ids in found]),
                            np.array([i for ids in found for i in ids], np.int64))
            pieces = dict(self.db.execute(DECODE).fetchall())
            encoded += [np.array(ids, "<u4").tobytes() for ids in found]
            decoded += [bytes.fromhex(pieces[i]) for i in range(len(found))]
        return encoded, decoded

    def code(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Per text, its ids (little-endian, 32 bits each) and the bytes they decode to."""
        found = self.words.numbers([self.split.findall(text) for text in texts])
        ids, pieces = (column.__getitem__ for column in self.words.columns)
        return [(b"".join(map(ids, numbers)), b"".join(map(pieces, numbers))) for numbers in found]


def encoded(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document.

    ``ids_sha256`` digests the ids as little-endian 32-bit integers, without
    special tokens; ``decoded_sha256`` digests the bytes that the ids decode
    to.  Null texts count as empty and have no token.  Texts are encoded whole;
    a partition's distinct words are contracted together in DuckDB.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = kept(hash(frozenset(ranks.items())), lambda: Codec(ranks))
        for texts in batches:
            rows = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                for ids, decoded in own.code([x or "" for x in texts.iloc[at:at + TEXTS_AT_ONCE]]):
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                 hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key), coded(F.col(text)).alias("_coded")).select(key, "_coded.*")
