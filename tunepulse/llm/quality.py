"""Text quality classifier: hashed word n-grams, logistic regression, FTRL updates."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunepulse.llm.words import release
from tunepulse.session import saved

#: Hash buckets of the model.
BUCKETS = 1 << 18
#: Labelled documents the model is fitted on; more labels than this are sampled by hash.
TRAIN_ROWS = 8000
EPOCHS = 4
#: FTRL-proximal step size, smoothing and penalties.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 1.0

#: Words (letters and digits of any script) and runs of other signs.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def features(text: bytes | None) -> np.ndarray:
    """Buckets of a text's words and word pairs, repeats included, and two of the whole text.

    The last is the bias; the one before it tells, in tenths, how many of the
    word pairs have occurred earlier in the text.
    """
    words = TOKEN.findall(text or b"")
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = single[:-1] * np.uint64(0x9E3779B1) + single[1:]
    again = 10 * (len(pairs) - len(np.unique(pairs))) // max(1, len(pairs))
    hashed = (np.append(single, pairs) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    whole = np.array([BUCKETS - 12 + again, BUCKETS - 1], np.uint64)
    return np.append(hashed % np.uint64(BUCKETS - 12), whole).astype(np.int32)


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def score(text: bytes | None, weights: np.ndarray) -> float:
    """Probability of label 1: the sparse dot product of counts and weights, through a sigmoid."""
    used = features(text)
    grams = weights[used[:-2]].sum(dtype=np.float64) / max(1, len(used) - 2) ** 0.5
    return float(_sigmoid(grams + weights[used[-2:]].sum()))


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Follow-the-regularised-leader over (buckets, label) rows; returns the weights."""
    z, n, weights = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    sparse = []
    for buckets, label in rows:
        at, count = np.unique(buckets[:-2], return_counts=True)
        sparse.append((np.append(at, buckets[-2:]),
                       np.append(count / max(1, len(buckets) - 2) ** 0.5, [1.0, 1.0]), label))
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(sparse)):
            at, value, label = sparse[i]
            w = weights[at]
            slope = (_sigmoid(w @ value) - label) * value
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
            weights[at] = np.where(np.abs(z[at]) <= L1, 0, -(z[at] - np.sign(z[at]) * L1)
                                   / ((BETA + np.sqrt(grown)) / ALPHA + L2))
    return weights.astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights fitted on at most ``rows`` labelled documents, chosen by the hash of their key.

    Null labels and labels without a document are left out.  Executors hash the
    chosen texts; one task makes the updates, which depend on each other.
    Without any usable label all weights are zero and every score is 0.5.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(rows))

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series([features(x) for x in texts])

    texts = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    sample = saved(texts.join(F.broadcast(chosen), "_key").select(
        "_key", "_label", hashed(F.col("_text")).alias("buckets")), "quality-sample")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pd.concat([*batches, pd.DataFrame({"_key": [], "_label": [], "buckets": []})])
        known = known.sort_values("_key", kind="stable")
        weights = fit([(b, int(y)) for b, y in zip(known["buckets"], known["_label"])])
        yield pd.DataFrame({"weights": [weights.tobytes()]})

    model = sample.repartition(1).mapInPandas(fitted, "weights binary").first()
    return np.frombuffer(model[0], np.float32) if model else np.zeros(BUCKETS, np.float32)


def probability(text: Column, weights: np.ndarray) -> Column:
    """The ``score`` of a text column; null texts score like empty ones."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series([score(x, weights) for x in texts], dtype="float64")

    return scores(text.cast("binary"))
