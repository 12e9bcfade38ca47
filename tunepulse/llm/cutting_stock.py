"""Cutting stock by column generation: which sizes share a sequence, and how often."""

from __future__ import annotations

import numpy as np

#: Simplex steps after which the current patterns are used as they are.
STEPS = 4000


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable multiset of ``sizes`` within ``capacity``, by knapsack dynamic programming."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            gains = value[room - sizes[:fits]] + prices[:fits]
            pick = int(np.argmax(gains))
            if gains[pick] > value[room] + 1e-12:
                value[room], taken[room] = gains[pick], pick
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern, float(value[capacity])


def fill_greedily(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns for what rounding left over: largest first, each repeated while it fits."""
    left, found = left.copy(), []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        left -= pattern * times
        found.append((pattern, times))
    return found


def cut_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> pieces) and their repeats that hold every piece of ``histogram`` once.

    The linear program minimises the number of sequences over all patterns;
    its dual prices value the sizes, and a knapsack finds the pattern that is
    worth more than the sequence it costs.  Fractional repeats are rounded
    down, and the few pieces left are packed largest first.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    demand = np.array([histogram[int(s)] for s in sizes], np.int64)
    fill = capacity // sizes
    basis = np.diag(fill)
    inverse, amount = np.diag(1 / fill), demand / fill
    for _ in range(STEPS):
        pattern, value = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.where(rising, amount / np.where(rising, change, 1), np.inf)
        out = int(np.argmin(ratios))
        amount = np.maximum(amount - change * ratios[out], 0)
        amount[out] = ratios[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        basis[:, out] = pattern
    found, left = [], demand.copy()
    for i in np.argsort(-amount):
        used = basis[:, i] > 0
        times = min(int(amount[i] + 1e-6), int((left[used] // basis[used, i]).min()))
        if times:
            found.append((basis[:, i], times))
            left -= basis[:, i] * times
    return [({int(s): int(n) for s, n in zip(sizes, pattern) if n}, times)
            for pattern, times in found + fill_greedily(sizes, left, capacity)]
