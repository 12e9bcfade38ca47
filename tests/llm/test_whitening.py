"""Whitening against plain covariances, and eigenvectors against known ones."""

from __future__ import annotations

import numpy as np
import pytest

from tunepulse.llm.whitening import eigenvectors, whitened

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def test_vectors_match_a_plain_whitening(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(400, 12)) * np.linspace(1, 0.2, 12) + 3).astype(np.float32)
    # Made up for the test: vectors that cannot be used, and a repeated row.
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [3e38] * 12]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist())]
    docs = spark.createDataFrame([(*r, 1, "x") for r in [*rows, *((1000 + i, v) for i, v in enumerate(odd))]], SCHEMA)
    found = whitened(docs).collect()
    whole = np.floor(1024 * np.array([v for _, v in rows], float)).astype(int) + 100_000
    n, total = len(whole), whole.sum(axis=0)
    centred = whole - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    plain = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 8 * n
    signs = {}
    for row in found:
        i, k = row["vec_id"], row["component"] - 1
        sign = signs.setdefault(k, np.sign(row["whitened"] * plain[i, k]))
        assert row["whitened"] == pytest.approx(sign * plain[i, k], abs=1e-9)
        assert row["deviation"] == int(((n * whole[i] - total) ** 2).sum()) and row["n"] == n
        assert row["explained"] == pytest.approx(values[::-1][k] / values.sum()) and row["identity_error"] < 1e-12


def test_few_or_equal_vectors(spark):
    def rows(*vectors):
        return whitened(spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert rows() == rows(None, []) == rows([1.0, 2.0]) == rows([1.0, 2.0], [1.0, 2.0]) == []
    assert [(r["component"], abs(r["whitened"]), r["explained"]) for r in rows([1.0, 5.0], [2.0, 5.0])] == [(1, 1, 1)] * 2


def test_enormous_entries_keep_an_exact_deviation(spark):
    vectors = [[1e12, 0.0], [-1e12, 1.0], [5e11, 2.0]]
    docs = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[1024 * int(x) + 100_000 for x in v] for v in vectors]
    total = [sum(x) for x in zip(*whole)]
    for row in whitened(docs).collect():
        assert row["deviation"] == sum((3 * x - s) ** 2 for x, s in zip(whole[row["vec_id"]], total))


@pytest.mark.parametrize("values", [np.linspace(2, 1, 40), [5, 5 - 1e-6, 5 - 2e-6, 4, 4 - 1e-7, 3, 2, 1], [3, 3, 3, 1, 1, 0]])
def test_eigenvectors_are_right_beyond_double_precision(values):
    values, rng = np.array(values, np.longdouble), np.random.default_rng(0)
    axes = np.eye(len(values), dtype=np.longdouble)
    for mirror in rng.normal(size=(3, len(values))).astype(np.longdouble):
        axes -= 2 * np.outer(axes @ mirror, mirror) / (mirror @ mirror)
    matrix = (axes * values) @ axes.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-17 * 10
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    if len(set(values)) == len(values):
        assert np.abs(np.abs((vectors * axes).sum(axis=0)) - 1).max() < 1e-15
        assert np.minimum(np.abs(vectors - axes), np.abs(vectors + axes)).max() < 1e-11
