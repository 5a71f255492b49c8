"""Approximate DTW distances, computed in a corridor around the path between downsampled series."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termwarp.kernels.ragged import Ragged, offsets, concat_ranges
from termwarp.kernels.warping import batch_by_length, dtw_paths

COARSENING_FACTOR = 8
# Series are downsampled further if the coarse cost matrix would exceed this many cells per point.
COARSE_CELLS = 256


def approximate_dtw_distances(a: Ragged, b: Ragged, radius: int) -> np.ndarray:
    """Return each pair's minimum warping cost within ``radius`` points of the coarse path."""
    result = np.where(a.lengths + b.lengths == 0, 0.0, np.inf)
    has_path = a.lengths * b.lengths > 0
    for batch in batch_by_length(
        has_path * (a.lengths + b.lengths), np.full(len(a), 2 * radius + 1)
    ):
        x, y = a.take(batch), b.take(batch)
        result[batch] = _sweep_corridors(x, y, _corridor_centres(x, y), radius)
    return result


def _coarsen(series: Ragged, factors: np.ndarray) -> Ragged:
    lengths = -(-series.lengths // factors)
    series_ids = series.owners()
    positions = concat_ranges(np.zeros_like(factors), series.lengths)
    bins = offsets(lengths)[series_ids] + positions // factors[series_ids]
    means = np.bincount(bins, series.flat() / np.bincount(bins)[bins])
    return Ragged(means, offsets(lengths)[:-1], lengths)


def _corridor_centres(a: Ragged, b: Ragged) -> np.ndarray:
    """Return the row at which the coarse path crosses each anti-diagonal, for every pair."""
    n, m = a.lengths, b.lengths
    factors = np.maximum(
        np.sqrt(n * m / (COARSE_CELLS * (n + m))).astype(int) + 1, COARSENING_FACTOR
    )
    pairs, i, j = dtw_paths(_coarsen(a, factors), _coarsen(b, factors))
    # Concatenate all paths on one axis, ending each at the last cell of its cost matrix.
    origins = np.arange(len(a)) * (n + m).max()
    positions = np.append(
        origins[pairs] + (i + j) * factors[pairs], origins + n + m - 2
    )
    order = np.argsort(positions, kind="stable")
    rows = np.append(i * factors[pairs], n - 1)
    steps = np.minimum(np.arange((n + m).max() - 1)[:, None], n + m - 2)
    return np.interp(origins + steps, positions[order], rows[order]).astype(int)


def _sliding_windows(
    series: Ragged, radius: int, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded window of ``radius`` around every point, and each series' start offset."""
    starts = offsets(series.lengths + radius)
    padded = np.full(starts[-1] + radius, fill_value)
    padded[concat_ranges(starts[:-1] + radius, series.lengths)] = series.flat()
    return sliding_window_view(padded, 2 * radius + 1), starts[:-1]


def _sweep_corridors(
    a: Ragged, b: Ragged, centres: np.ndarray, radius: int
) -> np.ndarray:
    """Run DTW on all pairs at once, shifting each anti-diagonal to follow its corridor centre."""
    (x, x_starts), (y, y_starts) = _sliding_windows(
        a, radius, np.inf
    ), _sliding_windows(b, radius, -np.inf)
    pairs = np.arange(len(a))
    last_steps = a.lengths + b.lengths - 2
    columns = (
        y_starts + np.minimum(np.arange(len(centres))[:, None], last_steps) - centres
    )
    shifts = np.diff(centres, axis=0, prepend=np.zeros((2, len(a)), int))

    diagonals = np.full((3, len(a), 2 * radius + 3), np.inf)
    diagonals[1, :, radius] = 0
    shifted = sliding_window_view(diagonals, 2 * radius + 1, axis=2)
    centre_costs = np.empty(centres.shape)
    for step, (rows, shift, prev_shift) in enumerate(
        zip(x_starts + centres, shifts[1:], shifts)
    ):
        prev = shifted[(step - 1) % 3]
        prev2 = shifted[(step - 2) % 3]
        min_costs = np.minimum(prev[pairs, shift], prev[pairs, shift + 1])
        np.minimum(min_costs, prev2[pairs, shift + prev_shift], out=min_costs)
        costs = np.abs(x[rows] - y[columns[step], ::-1])
        centre_costs[step] = np.add(min_costs, costs, out=diagonals[step % 3, :, 1:-1])[
            :, radius
        ]
    return centre_costs[last_steps, pairs]
