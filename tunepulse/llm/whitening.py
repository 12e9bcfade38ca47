"""Whitening of vectors with eigenvectors refined beyond double precision."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunepulse.session import saved

#: Entries become integers: ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this size have no exact integer form; their vectors count as unusable.
LARGEST = float(1 << 42)
#: Vectors worked on at once.
BLOCK = 8192
#: Most refinement steps; each about doubles the number of right digits.
STEPS = 30


def _parts(matrix: np.ndarray, bits: int, axis: int) -> list[np.ndarray]:
    """Three double matrices of few bits each that add up to ``matrix``, with one exponent per line of ``axis``."""
    rest, parts = matrix.astype(np.longdouble), []
    for _ in range(3):
        largest = np.abs(rest).max(axis=axis, keepdims=True).astype(float)
        unit = np.exp2(np.where(largest > 0, np.frexp(largest)[1], 0) - float(bits))
        parts.append((np.rint(rest / unit) * unit).astype(float))
        rest = rest - parts[-1]
    return parts


def precise_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` in extended precision: the parts' products are exact in double arithmetic."""
    bits = (53 - math.ceil(math.log2(max(2, left.shape[1])))) // 2
    rights = _parts(right, bits, 0)
    total = np.zeros((left.shape[0], right.shape[1]), np.longdouble)
    for i, part in enumerate(_parts(left, bits, 1)):
        for other in rights[:3 - i]:
            total += part @ other
    return total


def _clusters(values: np.ndarray, width: float) -> Iterator[slice]:
    """Runs of two or more neighbours in the sorted ``values`` that are no more than ``width`` apart."""
    ends = [*(np.flatnonzero(np.abs(np.diff(values)) > width) + 1).tolist(), len(values)]
    for start, end in zip([0, *ends], ends):
        if end - start > 1:
            yield slice(start, end)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in extended precision.

    Single-precision eigenvectors are corrected by the iteration of Ogita and
    Aishima, which needs only matrix products.  It cannot tell apart eigenvalues
    closer than the current error, so the vectors of such a cluster are first
    turned by the eigenvectors of the small matrix between them, with the
    cluster's mean taken off so that the differences keep their digits.
    """
    size, scale = len(matrix), np.abs(matrix).max()
    if not scale:
        return np.zeros(size, np.longdouble), np.eye(size, dtype=np.longdouble)
    matrix = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    same = np.eye(size, dtype=bool)
    for _ in range(STEPS):
        off = same - precise_product(vectors.T, vectors)
        image = precise_product(vectors.T, precise_product(matrix, vectors))
        off, image = (off + off.T) / 2, (image + image.T) / 2
        values = np.diag(image) / (1 - np.diag(off))
        order = np.argsort(-values, kind="stable")
        vectors, values, off, image = vectors[:, order], values[order], off[order][:, order], image[order][:, order]
        error = float(2 * (np.linalg.norm((image - np.diag(values)).astype(float))
                           + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(off.astype(float))))
        gap = values - values[:, None]
        apart = np.abs(gap) > error
        change = np.where(apart & ~same, (image + values * off) / np.where(apart, gap, 1), off / 2)
        vectors = vectors + precise_product(vectors, change)
        turned = False
        for near in _clusters(values, error):
            part = vectors[:, near]
            inner = precise_product(part.T, precise_product(matrix, part) - values[near].mean() * part)
            width = np.abs(inner - np.diag(np.diag(inner))).max()
            if width > 1e-18:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * np.abs(inner).max())).astype(float))[1][:, ::-1]
                vectors[:, near] = precise_product(part, turn)
                turned = True
        if not turned and np.abs(change).max() < 1e-17:
            break
    return values * scale, vectors


def _blocks(batches: Iterator[pd.DataFrame], middle: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with their vectors as integers, less the integer ``middle``; doubles hold them exactly."""
    for rows in batches:
        for at in range(0, len(rows), BLOCK):
            block = rows.iloc[at:at + BLOCK]
            yield block, np.floor(SCALE * np.stack(block["vector"]).astype(float)) + SHIFT - middle


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], middle: np.ndarray) -> np.ndarray:
    """The sum of ``measure`` over all blocks of vectors.

    Each task adds up its own blocks; the tasks' sums, one small row each, are
    added in two further steps, so no task meets more than about the square
    root of their number.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(block) for _, block in _blocks(batches, middle))
        if not np.isscalar(total):
            yield pd.DataFrame({"total": [total.tobytes()]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(x) for rows in batches for x in rows["total"])
        if not np.isscalar(total):
            yield pd.DataFrame({"total": [total.tobytes()]})

    sums = saved(vectors.select("vector").mapInPandas(measured, "total binary"), "vector-sums")
    for tasks in (math.isqrt(sums.count()) + 1, 1):
        sums = sums.repartition(tasks).mapInPandas(added, "total binary")
    return np.frombuffer(sums.first()[0])


def whitened(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the strongest ``components``, scaled to unit variance.

    Returns, per vector and component (from 1, by falling eigenvalue):
    ``key``, ``component``, ``n`` (vectors fitted), ``deviation`` (decimal:
    n^2 times the squared distance from the mean, exact), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry in which the measured covariance of
    the whitened coordinates differs from the identity.

    Vectors that are null or hold null, non-finite or enormous entries are left
    out, and so are those whose length is not the most frequent one (the
    smaller one on ties).  Repeated rows count each time.  Components without
    variance have no whitened form and no rows, so equal vectors give none at all.

    Only sums, the covariance matrix and its eigenvectors, whose sizes depend on
    the vectors' length alone, pass through the driver.
    """
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: F.abs(x) <= LARGEST))
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = (f"id {vectors.schema[key].dataType.simpleString()}, deviation string, scores array<double>")
    if length is None:
        scores, values, trace, n, error = vectors.sparkSession.createDataFrame([], schema), np.zeros(0), 1.0, 0, 0.0
    else:
        size, n = length
        usable = usable.where(F.size("vector") == size)
        # Whole numbers close to the mean keep all sums small enough to be exact.
        middle = np.rint(_total(usable, lambda x: x.sum(axis=0), np.zeros(size)) / n)
        sums = _total(usable, lambda x: np.append(x.T @ x, x.sum(axis=0)), middle).astype(np.longdouble)
        square, total = sums[:-size].reshape(size, size), sums[-size:]
        covariance = (square - np.outer(total, total) / n) / n
        values, axes = eigenvectors(covariance)
        trace = float(np.trace(covariance))
        values = values[:components][values[:components] > 1e-15 * trace]
        axes = (axes[:, :len(values)] / np.sqrt(values)).astype(float)
        rest, whole = (total / n).astype(float), [int(x) for x in total]

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows, block in _blocks(batches, middle):
                largest = n * (np.abs(block).max() + 1)
                kind = np.int64 if largest * largest * size < 2.0 ** 62 else object
                if kind is object:
                    block_whole = np.array([[int(x) for x in row] for row in block], object)
                else:
                    block_whole = block.astype(np.int64)
                deviation = ((n * block_whole - np.array(whole, kind)) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": rows["id"], "deviation": [str(x) for x in deviation],
                                    "scores": list((block - rest) @ axes)})

        scores = saved(usable.mapInPandas(scored, schema), "whitened")
        error = _identity_error(scores, n, len(values))
    shares = F.array(*(F.lit(float(x) / trace) for x in values)).cast("array<double>")
    return (scores.select("id", "deviation", F.posexplode("scores").alias("at", "whitened"))
            .select(F.col("id").alias(key), (F.col("at") + 1).cast("int").alias("component"),
                    F.lit(n).cast("long").alias("n"), F.expr("try_cast(deviation AS decimal(38, 0))").alias("deviation"),
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def _identity_error(scores: DataFrame, n: int, count: int) -> float:
    """Largest entry of the scores' covariance (divisor ``n``) minus the identity; 0 without components."""
    if not count:
        return 0.0
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    covariances = scores.agg(*(F.covar_pop(F.get("scores", F.lit(i)), F.get("scores", F.lit(j))) for i, j in pairs)).first()
    return float(max(abs(c - (i == j)) for (i, j), c in zip(pairs, covariances)))
