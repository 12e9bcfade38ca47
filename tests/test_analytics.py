"""Analytics jobs checked against direct computations over the same counts."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest

from tunepulse.plans import analytics_jobs, topic_jobs

H = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def minute_counts(spark, medium):
    return [tuple(r) for r in topic_jobs.mention_counts_batch(spark, medium, "1 minute").collect()]


@pytest.fixture(scope="module")
def hourly(spark, medium):
    return {(r["name"], r["time"]): r["count"] for r in topic_jobs.hourly_mentions(spark, medium).collect()}


def test_spike_alerts_brute_force(spark, medium, minute_counts):
    by_name = collections.defaultdict(dict)
    for name, t, c in minute_counts:
        by_name[name][t] = c
    want = set()
    for name, series in by_name.items():
        for t, c in series.items():
            base = sum(series.get(t - dt.timedelta(minutes=k), 0) for k in range(1, 61)) / 60.0
            if c >= 5 and c >= 3 * base:
                want.add((name, t, c, round(base, 9)))
    got = {(r["name"], r["time"], r["count"], round(r["baseline"], 9))
           for r in analytics_jobs.mention_spike_alerts(spark, medium).collect()}
    assert got == want


def test_quantiles_within_rank_error(spark, medium, minute_counts):
    samples = collections.defaultdict(list)
    for name, _, c in minute_counts:
        samples[name].append(c)
    got = {r["name"]: r for r in analytics_jobs.approx_mention_quantiles(spark, medium).collect()}
    assert set(got) == set(samples)
    for name, values in samples.items():
        values.sort()
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        assert got[name]["minutes"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ok = {values[r - 1] for r in range(max(1, target - tol), min(n, target + tol) + 1)}
            assert got[name][col] in ok


def test_heavy_hitters_exact(spark, medium, hourly):
    totals = collections.Counter()
    for (_, t), c in hourly.items():
        totals[t] += c
    want = {(t, n, c) for (n, t), c in hourly.items() if c >= 0.01 * totals[t]}
    got = {tuple(r) for r in analytics_jobs.approx_top_artists_hourly(spark, medium).collect()}
    assert got == want


def test_correlation_against_numpy(spark, medium, hourly):
    followers = {(r["name"], r["time"]): r["followers"]
                 for r in topic_jobs.hourly_followers(spark, medium).collect() if r["followers"] is not None}
    pairs = collections.defaultdict(list)
    for k, c in hourly.items():
        if k in followers:
            pairs[k[0]].append((c, followers[k]))
    got = {r["name"]: r for r in analytics_jobs.mention_follower_correlation(spark, medium).collect()}
    assert set(got) == set(pairs)
    for name, xy in pairs.items():
        x, y = np.array(xy, dtype=float).T
        assert got[name]["hours"] == len(xy)
        if len(xy) < 3 or x.std() == 0 or y.std() == 0:
            assert got[name]["correlation"] is None
        else:
            assert abs(got[name]["correlation"] - np.corrcoef(x, y)[0, 1]) < 1e-9


def test_response_model_against_numpy(spark, medium, hourly):
    growth = {(r["name"], r["time"]): r["growth"]
              for r in analytics_jobs.follower_growth_hourly(spark, medium).collect() if r["growth"] is not None}
    rows = [(1.0, hourly.get((n, t - H), 0), hourly.get((n, t - 2 * H), 0), g) for (n, t), g in growth.items()]
    x = np.array([r[:3] for r in rows], dtype=float)
    y = np.array([r[3] for r in rows], dtype=float)
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r for r in analytics_jobs.follower_response_model(spark, medium).collect()}
    for i, term in enumerate(["intercept", "mentions", "mentions_prev"]):
        assert got[term]["rows"] == len(rows)
        assert abs(got[term]["coefficient"] - coef[i]) <= 1e-6 * max(1.0, abs(coef[i]))


def test_forecast_beats_or_matches_last_hour(spark, medium, hourly):
    start = dt.datetime(2026, 3, 15, 18)
    names = {n for n, _ in hourly}
    got = {(r["name"], r["time"]): r["forecast"]
           for r in analytics_jobs.mention_forecast_next_hour(spark, medium).collect()}
    hours = [start + k * H for k in range(6)]
    assert set(got) == {(n, t) for n in names for t in hours}
    assert all(v >= 0 for v in got.values())
    err = sum(abs(got[(n, t)] - hourly.get((n, t), 0)) for n in names for t in hours)
    naive = sum(abs(hourly.get((n, start - H), 0) - hourly.get((n, t), 0)) for n in names for t in hours)
    assert err <= naive
