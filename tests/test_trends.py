"""Turning points and similar trends against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tunepulse.operators.trends import least_distances, turning_points, warped_distances
from tunepulse.plans import topic_jobs, trend_jobs


def _cut(counts):
    """The best of all cuts, by trying each."""
    def pieces(cuts):
        return [counts[a:b] for a, b in itertools.pairwise([0, *cuts, len(counts)])]

    def deviation(piece):
        level = sorted(piece)[(len(piece) - 1) // 2]
        return sum(abs(x - level) for x in piece)

    cuts = min((c for n in range(len(counts)) for c in itertools.combinations(range(1, len(counts)), n)),
               key=lambda c: (sum(10 * deviation(p) + deviation(counts) for p in pieces(c)), len(c), c))
    return [(at, len(p), sorted(p)[(len(p) - 1) // 2]) for at, p in zip([0, *cuts], pieces(cuts))]


def test_turning_points_match_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(60):
        level = np.repeat(rng.integers(0, 30, 4), rng.integers(1, 4, 4))
        counts = (level + rng.integers(0, 4, len(level))).tolist()
        assert turning_points(counts) == _cut(counts), counts
    assert turning_points([0] * 9) == [(0, 9, 0)] and turning_points([5]) == [(0, 1, 5)] and turning_points([]) == []


def _warped(a, b, reach):
    @cache
    def best(i, j):
        if abs(i - j) > reach or i < 0 or j < 0:
            return float("inf")
        before = 0 if i == j == 0 else min(best(i - 1, j), best(i, j - 1), best(i - 1, j - 1))
        return abs(a[i] - b[j]) + before

    return best(len(a) - 1, len(b) - 1)


def test_warping_and_its_bound():
    series = np.random.default_rng(4).random((12, 20))
    for one in series:
        found = warped_distances(one, series, 3)
        assert found == pytest.approx([_warped(one.tolist(), other.tolist(), 3) for other in series])
        assert (least_distances(one, series, 3) <= found + 1e-12).all()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reports_match_plain_series(spark, folder):
    hours = defaultdict(dict)
    for r in topic_jobs.hourly_mentions(spark, folder).collect():
        hours[r["name"]][r["time"]] = r["count"]
    first, last = (f(t for times in hours.values() for t in times) for f in (min, max))
    every = [first + dt.timedelta(hours=i) for i in range(int((last - first).total_seconds() // 3600) + 1)]
    series = {name: [times.get(t, 0) for t in every] for name, times in hours.items()}

    found = sorted(map(tuple, trend_jobs.trend_turning_points(spark, folder).collect()))
    assert found == sorted((name, every[at], size, level) for name, counts in series.items()
                           for at, size, level in turning_points(counts))
    similar = defaultdict(list)
    for r in trend_jobs.similar_trends(spark, folder).orderBy("name", "rank").collect():
        similar[r["name"]].append((r["distance"], r["other"]))
    scaled = {name: (np.array(x) / np.linalg.norm(x)).tolist() for name, x in series.items()}
    assert set(similar) == set(series)
    for name in sorted(series)[::9]:
        plain = {other: _warped(scaled[name], scaled[other], 3) for other in scaled if other != name}
        assert [d for d, _ in similar[name]] == pytest.approx(sorted(plain.values())[:10])
        assert len({o for _, o in similar[name]}) == 10 and all(d == pytest.approx(plain[o]) for d, o in similar[name])
