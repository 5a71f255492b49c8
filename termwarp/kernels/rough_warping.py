"""Prune pairs of series with 16-bit quantized DTW, at a fraction of the cost of exact DTW.

Points are clipped, which can only reduce distances, and quantized to small fractions of the pair's
limit. Rounding adds at most one unit per cell of a path, so no pair within its limit is pruned.
"""

from __future__ import annotations

import numpy as np

from termwarp.kernels.ragged import Ragged
from termwarp.kernels.warping import batch_by_length

# Points lie within UNITS of zero and sums are capped at FAR on each check, so 16 bits suffice.
UNITS, FAR, STEPS_PER_CHECK = 2_048, 4_095, 12


def may_be_within_limits(a: Ragged, b: Ragged, limits: np.ndarray) -> np.ndarray:
    """Return a mask that is False for pairs whose distance is guaranteed to exceed their limit.

    Series must be non-empty and limits must be positive.
    """
    is_candidate = np.ones(len(a), bool)
    eligible = np.flatnonzero(
        np.isfinite(limits) & (a.lengths + b.lengths < FAR - UNITS)
    )
    for batch in batch_by_length(
        a.lengths[eligible], b.lengths[eligible], cells_per_word=4
    ):
        pairs = eligible[batch]
        is_candidate[pairs] = _batch_may_be_within_limits(
            a.take(pairs), b.take(pairs), limits[pairs]
        )
    return is_candidate


def _batch_may_be_within_limits(a: Ragged, b: Ragged, limits: np.ndarray) -> np.ndarray:
    x, y, n, m = a.columns(), b.columns(), a.lengths, b.lengths
    half_min = x.min(axis=0) / 2
    half_max = x.max(axis=0) / 2
    scales = UNITS / np.maximum(limits, half_max - half_min)
    x, y = (_rounded(points, half_min + half_max, scales) for points in (x, y))
    cutoffs = limits * scales + n + m
    last_steps = n + m - 2
    x_bounds, y_bounds = (
        _remaining_cost_bounds(x, y, n),
        _remaining_cost_bounds(y, x, m)[::-1].copy(),
    )
    y = y[::-1].copy()
    end_steps = set(last_steps.tolist())
    active = np.arange(len(a))
    result = np.zeros(len(a), bool)
    # Each anti-diagonal stores the cell of row i at index i + 1.
    prev2, prev, curr = np.full((3, len(x) + 1, len(a)), FAR, np.uint16)
    prev2[0] = 0

    def diagonal_slices(step: int) -> tuple[slice, slice]:
        """Return the slices of ``x`` and the reversed ``y`` that lie on an anti-diagonal."""
        low = max(step - len(y) + 1, 0)
        high = min(step + 1, len(x))
        shift = len(y) - 1 - step
        return slice(low, high), slice(low + shift, high + shift)

    def lower_bound(diagonal: np.ndarray, step: int) -> np.ndarray:
        rows, columns = diagonal_slices(step)
        cells = diagonal[1:][rows]
        np.minimum(cells, np.full_like(cells, FAR), out=cells)
        return (cells + np.maximum(x_bounds[rows], y_bounds[columns])).min(axis=0)

    for step in range(len(x) + len(y) - 1):
        rows, columns = diagonal_slices(step)
        cells, costs = curr[1:][rows], x[rows] - y[columns]
        np.minimum(prev[rows], prev[1:][rows], out=cells)
        np.minimum(cells, prev2[rows], out=cells)
        cells += np.abs(costs, out=costs).view(np.uint16)
        prev2[0] = FAR
        prev2, prev, curr = prev, curr, prev2
        if step in end_steps:
            done = np.flatnonzero(last_steps == step)
            result[active[done]] = prev[n[done], done] <= cutoffs[done]
        if (step + 1) % STEPS_PER_CHECK == 0:
            # Every warping path crosses at least one of two consecutive anti-diagonals.
            min_cost = np.minimum(lower_bound(prev2, step - 1), lower_bound(prev, step))
            keep_idx = np.flatnonzero((min_cost <= cutoffs) & (last_steps > step))
            if not len(keep_idx):
                break
            if 2 * len(keep_idx) < len(active):
                state = (
                    x,
                    y,
                    x_bounds,
                    y_bounds,
                    prev2,
                    prev,
                    active,
                    n,
                    cutoffs,
                    last_steps,
                )
                x, y, x_bounds, y_bounds, prev2, prev, *rest = (
                    arr.take(keep_idx, -1) for arr in state
                )
                (active, n, cutoffs, last_steps), curr = rest, np.full_like(prev, FAR)
    return result


def _rounded(points: np.ndarray, centers: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Center, scale and quantize each column to int16. Overwrites ``points``."""
    with np.errstate(over="ignore"):
        points -= centers
        points *= scales
    return np.rint(points.clip(-UNITS, UNITS, out=points), out=points).astype(np.int16)


def _remaining_cost_bounds(
    series: np.ndarray, other: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the cost remaining after each point.

    Each later point costs at least its distance to the range of ``other``, and the last points of
    the two series must align.
    """
    gaps = np.abs(
        series - np.minimum(np.maximum(series, other.min(axis=0)), other.max(axis=0))
    )
    gaps *= np.arange(len(series), dtype=np.int16)[:, None] < lengths.astype(np.int16)
    gaps[lengths - 1, np.arange(len(lengths))] = np.abs(series[-1] - other[-1])
    bounds = np.zeros_like(gaps)
    cap = np.full_like(gaps[0], FAR)
    for row in range(len(series) - 1, 0, -1):
        np.minimum(bounds[row] + gaps[row], cap, out=bounds[row - 1])
    return bounds.view(np.uint16)
