"""Unigram token counts with dynamic programming shared along a trie of words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunepulse.llm.byte_bpe import SPLIT
from tunepulse.llm.words import WordTable

#: Word counts a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities of a ranked vocabulary under Zipf's law: p ~ 1 / (rank + 1)."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def count_words(words: list[bytes], scores: dict[bytes, float], longest: int) -> list[int]:
    """Tokens in the most probable segmentation of each of the sorted ``words``.

    Sorted words visit their trie depth first: the stack holds the forward
    scores of the current path, so a prefix shared with the word before is not
    scored again.  Of equally probable segmentations the one with fewer tokens
    counts.  Every single byte must be in the vocabulary.
    """
    path, best, tokens, counts = b"", [0.0], [0], []
    for word in words:
        size = len(word)
        shared = 0
        if word[:len(path)] == path:
            shared = len(path)
        else:
            limit = min(len(path), size)
            while shared < limit and word[shared] == path[shared]:
                shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, size + 1):
            top, fewest = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and tokens[start] + 1 < fewest:
                        top, fewest = score, tokens[start] + 1
            best.append(top)
            tokens.append(fewest)
        path = word
        counts.append(tokens[size])
    return counts


def token_counts(docs: DataFrame, scores: dict[bytes, float], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_words`` (pre-tokens) and ``n_tokens`` of every document.

    Null and empty texts have neither.  Each batch of documents inserts its new
    distinct pre-tokens into one trie; their counts are kept at its terminals.
    """
    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split, longest = regex.compile(SPLIT), max(map(len, scores))

        def learn(words: list[str]) -> tuple[list[int]]:
            raw = [word.encode() for word in words]
            order = sorted(range(len(raw)), key=raw.__getitem__)
            counts = dict(zip(order, count_words([raw[i] for i in order], scores, longest)))
            return ([counts[i] for i in range(len(raw))],)

        table = WordTable(learn, REMEMBERED)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), 1024):
                found = table.numbers([split.findall(x or "") for x in texts.iloc[at:at + 1024]])
                rows += [(len(numbers), sum(map(table.columns[0].__getitem__, numbers))) for numbers in found]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select(F.col(key), counted(F.col(text)).alias("_counted")).select(key, "_counted.*")
