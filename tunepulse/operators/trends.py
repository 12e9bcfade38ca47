"""Shapes of trends: lasting shifts of a series, and series that rise and fall alike."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd


def _median_costs(counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every piece [start, end): the sum of distances from its lower median, and that median."""
    size = len(counts)
    cost, level = np.zeros((size, size + 1), np.int64), np.zeros((size, size + 1), np.int64)
    for start in range(size):
        # The lower half (with the middle one) and the upper half of the piece, each sorted, and their sums.
        low, high, below, above = [], [], 0, 0
        for end, count in enumerate(counts[start:], start + 1):
            if low and count > low[-1]:
                bisect.insort(high, count)
                above += count
            else:
                bisect.insort(low, count)
                below += count
            if len(low) > len(high) + 1:
                moved = low.pop()
                high.insert(0, moved)
                below, above = below - moved, above + moved
            elif len(high) > len(low):
                moved = high.pop(0)
                low.append(moved)
                below, above = below + moved, above - moved
            level[start, end] = low[-1]
            cost[start, end] = above - below + low[-1] * (len(low) - len(high))
    return cost, level


def turning_points(counts: list[int], parts: int = 10) -> list[tuple[int, int, int]]:
    """Cut a series where its level shifts lastingly: (start, length, level) of each piece.

    A level is the lower median.  The cut with the smallest sum of distances from
    the levels is chosen, where every piece costs one of ``parts`` equal parts
    of the uncut series' sum.  On ties it has the fewest pieces, then the
    earliest cuts.  All sums are whole numbers, so ties are exact.
    """
    size = len(counts)
    cost, level = _median_costs(counts)
    price = int(cost[0, size]) if size else 0
    # From the end: the best total, number of pieces and first cut of each rest of the series.
    best = [(0, 0)] * (size + 1)
    cut = [size] * (size + 1)
    for start in range(size - 1, -1, -1):
        best[start], cut[start] = min(
            ((parts * int(cost[start, end]) + price + best[end][0], best[end][1] + 1), end) for end in range(start + 1, size + 1))
    pieces, start = [], 0
    while start < size:
        pieces.append((start, cut[start] - start, int(level[start, cut[start]])))
        start = cut[start]
    return pieces


def warped_distances(one: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """Time-warping distance of one series to each of the ``others`` (rows), pairing points up to ``reach`` apart."""
    size = len(one)
    row = np.full((size + 1, len(others)), np.inf)
    row[0] = 0
    for i in range(1, size + 1):
        last, row = row, np.full_like(row, np.inf)
        for j in range(max(1, i - reach), min(size, i + reach) + 1):
            row[j] = np.abs(one[i - 1] - others[:, j - 1]) + np.minimum(np.minimum(last[j], row[j - 1]), last[j - 1])
    return row[size]


def least_distances(one: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """A lower bound of :func:`warped_distances`: how far each point lies outside the other series' nearby range."""
    padded = np.pad(others, ((0, 0), (reach, reach)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1, axis=1)
    return np.maximum(np.maximum(near.min(axis=2) - one, one - near.max(axis=2)), 0).sum(axis=1)


def most_similar(batches: Iterator[pd.DataFrame], names: list[str], series: np.ndarray, reach: int, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` series closest to each one named in the batches; only those that the bound lets in are compared."""
    place = {name: i for i, name in enumerate(names)}
    for rows in batches:
        found = []
        for name in rows["name"]:
            one, bound = series[place[name]], least_distances(series[place[name]], series, reach)
            bound[place[name]] = np.inf
            order = np.argsort(bound, kind="stable")[:len(names) - 1]
            near = []
            for at in range(0, len(order), 64):
                if len(near) >= k and bound[order[at]] > near[k - 1][0]:
                    break
                part = order[at:at + 64]
                near = sorted([*near, *zip(warped_distances(one, series[part], reach).tolist(), part.tolist())])[:k]
            found += [(name, rank, names[other], distance) for rank, (distance, other) in enumerate(near, 1)]
        yield pd.DataFrame(found, columns=["name", "rank", "other", "distance"])
