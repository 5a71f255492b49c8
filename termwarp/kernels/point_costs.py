"""Cost statistics of each point against a whole series, computed from its sorted values."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from termwarp.kernels.ragged import Ragged, offsets


def point_costs(a: Ragged, b: Ragged, tolerance: float) -> tuple[np.ndarray, ...]:
    """Return the nearest index in ``b`` and the min, mean and max cost for each point of ``a``.

    The nearest index is the first whose cost is within ``tolerance`` of the minimum. Every series
    in ``b`` must be non-empty.
    """
    b_rows, bounds = b.owners(), offsets(b.lengths)
    order = np.lexsort((b.flat(), b_rows))
    values = b.flat()[order]
    points = a.flat()
    a_rows = a.owners()
    start, end = bounds[a_rows], bounds[a_rows + 1]

    def cost(indices: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.abs(points[rows] - values[indices])

    split = _bisect(start, end, lambda idx, rows: values[idx] < points[rows])
    min_cost = np.minimum(
        cost(np.maximum(split - 1, start)), cost(np.minimum(split, end - 1))
    )
    low = _bisect(
        start, split, lambda idx, rows: cost(idx, rows) > min_cost[rows] + tolerance
    )
    high = _bisect(
        split, end, lambda idx, rows: cost(idx, rows) <= min_cost[rows] + tolerance
    )
    nearest = _range_minima(order, low, high) - start

    # Center on the median before summing to avoid losing precision on series with a large offset.
    medians = values[bounds[:-1] + b.lengths // 2]
    sums = _segmented_cumsum(
        (values - medians[b_rows]) / b.lengths[b_rows], bounds[b_rows]
    )
    below = np.where(split > start, sums[split - 1], 0)
    shift = (points - medians[a_rows]) * ((2 * split - start - end) / (end - start))
    return (
        nearest,
        min_cost,
        shift + sums[end - 1] - 2 * below,
        np.maximum(cost(start), cost(end - 1)),
    )


def _bisect(low: np.ndarray, high: np.ndarray, is_before: Callable) -> np.ndarray:
    """Binary search each range for the first index where ``is_before(indices, rows)`` is false."""
    low, high, rows = low.copy(), high.copy(), np.flatnonzero(low < high)
    while len(rows):
        middle = (low[rows] + high[rows]) // 2
        before = is_before(middle, rows)
        low[rows[before]], high[rows[~before]] = middle[before] + 1, middle[~before]
        rows = rows[low[rows] < high[rows]]
    return low


def _segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute per-segment prefix sums in place, by doubling so that no series affects another."""
    indices, stride = np.arange(len(values)), 1
    while len(indices := indices[indices - stride >= starts[indices]]):
        values[indices] += values[indices - stride]
        stride *= 2
    return values


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty range, using two overlapping power-of-two windows."""
    minima = values[low]
    rows = np.arange(len(low))
    width = 1
    while len(rows := rows[high[rows] - low[rows] >= 2 * width]):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        minima[rows] = np.minimum(values[low[rows]], values[high[rows] - width])
    return minima
