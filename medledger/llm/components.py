"""Cheapest spanning forests of small graphs."""

from __future__ import annotations

import numpy as np


def spanning_parents(cost: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
    """Parent of each node in a cheapest spanning forest of a small symmetric cost matrix; -1 for roots.

    Infinite costs are no edges.
    """
    n = len(cost)
    parent, best, via = np.full(n, -1), np.full(n, np.inf, cost.dtype), np.full(n, -1)
    open_ = np.ones(n, bool)
    for _ in range(n):
        at = int(np.argmin(best))
        if best[at] == np.inf:
            at = int(np.argmax(open_))
        else:
            parent[at] = via[at]
        open_[at] = False
        best[at] = np.inf
        nearer = open_ & (cost[at] < best)
        best[nearer] = cost[at][nearer]
        via[nearer] = at
    return parent
