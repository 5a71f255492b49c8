"""Lower bounds on DTW distances, used to prune most pairs of a tile before the full computation."""

from __future__ import annotations

import numpy as np

from termwarp.kernels.ragged import Ragged, offsets
from termwarp.kernels.rough_warping import may_be_within_limits
from termwarp.kernels.warping import warp_distances

LEVELS = 128
END_POINTS = 6
PAIRS_PER_BATCH = 1 << 11
# Limits are widened by these margins so that rounding never prunes a pair exactly on its limit.
ABSOLUTE_MARGIN = 2e-6
RELATIVE_MARGIN = 1e-9


class SeriesSummaries:
    """Non-empty series with their extrema, endpoints and interior points (``inner``).

    ``ends`` holds the first and last ``END_POINTS`` points, indexed by (offset, end, series).
    """

    def __init__(self, series: Ragged):
        values = series.flat()
        starts = offsets(series.lengths)
        self.series = series
        self.first = values[starts[:-1]]
        self.last = values[starts[1:] - 1]
        self.low = np.minimum.reduceat(values, starts[:-1])
        self.high = np.maximum.reduceat(values, starts[:-1])
        self.inner = Ragged(
            series.values, series.starts + 1, np.maximum(series.lengths - 2, 0)
        )
        steps = np.minimum(np.arange(END_POINTS)[:, None], series.lengths - 1)
        self.ends = values[
            np.stack([starts[:-1] + steps, starts[1:] - 1 - steps], axis=1)
        ]


def _excess_lower_bounds(
    values: np.ndarray, series_ids: np.ndarray, count: int, thresholds: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the total excess of each of ``count`` series over each threshold.

    Thresholds are rounded up to a few levels, so a pair costs one table lookup at any length.
    """
    levels = np.unique(np.sort(thresholds)[:: -(len(thresholds) // LEVELS + 1)])
    above = np.flatnonzero(values > levels[0])
    bins = np.searchsorted(levels, values[above]) - 1
    cells = bins * count + series_ids[above]
    size = len(levels) * count
    sums = (
        np.bincount(cells, values[above] - levels[bins], size)
        .astype(float)
        .reshape(-1, count)
    )
    counts = np.bincount(cells, minlength=size).reshape(-1, count)
    count_above = 0
    bin_widths = np.minimum(np.diff(levels), np.finfo(float).max)
    for level in range(len(levels) - 1, 0, -1):
        count_above += counts[level]
        sums[level - 1] += sums[level] + count_above * bin_widths[level - 1]
    return sums[np.searchsorted(levels, thresholds)]


def _out_of_range_costs(a: SeriesSummaries, b: SeriesSummaries) -> np.ndarray:
    """Bound how far the interior points of each ``a`` series lie outside each range in ``b``."""
    values = a.inner.flat()
    series_ids = a.inner.owners()
    count = len(a.inner)
    return _excess_lower_bounds(
        values, series_ids, count, b.high
    ) + _excess_lower_bounds(-values, series_ids, count, -b.low)


def coarse_lower_bounds(
    a: SeriesSummaries, b: SeriesSummaries, limits: np.ndarray | float = np.inf
) -> np.ndarray:
    """Compute a lower bound for every pair, refining those that are within their row's limit.

    Endpoints align with endpoints (Kim et al., 2001), and every other point costs at least its
    distance to the other series' range (Yi et al., 1998).
    """
    bounds = np.abs(a.last[:, None] - b.last)
    range_costs = (_out_of_range_costs(b, a), _out_of_range_costs(a, b).T)
    bounds[np.ix_(a.series.lengths == 1, b.series.lengths == 1)] = 0
    bounds += np.abs(a.first[:, None] - b.first)
    bounds += np.maximum(*range_costs)
    to_refine = bounds <= np.reshape(widen_limits(limits), (-1, 1))
    to_refine &= (a.low[:, None] <= b.high) & (a.high[:, None] >= b.low)
    to_refine &= (a.series.lengths >= 2 * END_POINTS)[:, None] & (
        b.series.lengths >= 2 * END_POINTS
    )
    cells = np.flatnonzero(to_refine)
    for start in range(0, len(cells), PAIRS_PER_BATCH):
        pairs = np.divmod(cells[start : start + PAIRS_PER_BATCH], len(b.series))
        refined = (
            range_costs[0][pairs]
            + range_costs[1][pairs]
            + _endpoint_costs(a, b, *pairs)
        )
        bounds[pairs] = np.maximum(bounds[pairs], refined)
    return bounds


def _endpoint_costs(
    a: SeriesSummaries, b: SeriesSummaries, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Bound the cost beyond the interior out-of-range costs, for pairs with overlapping ranges.

    A cell costs each point's distance to the shared range, plus their distance once clipped to it.
    From either end, a path must cross each L-shaped band around that corner (Tan et al., 2019).
    """
    low = np.maximum(a.low[i], b.low[j])
    high = np.minimum(a.high[i], b.high[j])
    total = 0
    running_min = np.inf
    running_max = -np.inf
    for offset, (a_ends, b_ends) in enumerate(zip(a.ends, b.ends)):
        points = np.stack([a_ends.take(i, 1), b_ends.take(j, 1)])
        clipped = np.minimum(np.maximum(points, low), high)
        if not offset:
            total = np.abs(points - clipped).sum(axis=0)
        running_min = np.minimum(running_min, clipped)
        running_max = np.maximum(running_max, clipped)
        gaps = np.maximum(clipped - running_max[::-1], running_min[::-1] - clipped)
        total += np.maximum(np.minimum(*gaps), 0)
    return total.sum(axis=0)


def summary_dissimilarity(
    a: SeriesSummaries, b: SeriesSummaries, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Sum the differences in extrema and endpoints. A heuristic for ranking pairs, not a bound."""
    features = ("low", "high", "first", "last")
    return sum(np.abs(getattr(a, name)[i] - getattr(b, name)[j]) for name in features)


def _extrema_lower_bounds(
    a: SeriesSummaries, b: SeriesSummaries, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Bound the distance by the larger gap between the minima or the maxima (Kim et al., 2001)."""
    return np.maximum(abs(a.low[i] - b.low[j]), abs(a.high[i] - b.high[j]))


def widen_limits(limits: np.ndarray | float) -> np.ndarray | float:
    """Add a tolerance for rounding errors to the limits."""
    return limits * (1 + RELATIVE_MARGIN) + ABSOLUTE_MARGIN


def find_pairs_within_limits(
    a: SeriesSummaries,
    b: SeriesSummaries,
    rows: np.ndarray,
    columns: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, column, distance) for the given pairs that are within their row's limit.

    Bounds are cascaded: each is computed only for the pairs that cheaper ones did not prune.
    """
    limits = widen_limits(limits)
    is_near = _extrema_lower_bounds(a, b, rows, columns) <= limits[rows]
    rows, columns = rows[is_near], columns[is_near]
    is_candidate = may_be_within_limits(
        a.series.take(rows), b.series.take(columns), limits[rows]
    )
    rows = rows[is_candidate]
    columns = columns[is_candidate]
    distances = warp_distances(
        a.series.take(rows), b.series.take(columns), limits=limits[rows]
    )
    is_within = distances <= limits[rows]
    return rows[is_within], columns[is_within], distances[is_within]
