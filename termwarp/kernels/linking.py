"""Connected components over a bounded number of edges, using vectorized union-find."""

from __future__ import annotations

import numpy as np


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` and return the smallest node in each node's component."""
    roots = roots.copy()
    while len(src):
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
