"""Connected items within one task."""

from __future__ import annotations

import numpy as np


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Within one task's block of ``count`` items: the smallest index linked with each, over any path."""
    root = np.arange(count)
    while True:
        low = root.copy()
        np.minimum.at(low, left, root[right])
        np.minimum.at(low, right, root[left])
        low = low[low]
        if (low == root).all():
            return root
        root = low
