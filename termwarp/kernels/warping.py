"""Dynamic time warping (DTW) for a batch of series pairs.

Cells on the same anti-diagonal of the cost matrix are independent, as are different pairs. Pairs
of similar shape are stacked as columns and processed together, one diagonal per step. Only two
diagonals are kept in memory at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import chain
from math import ceil, floor, isqrt

import numpy as np

from termwarp.kernels.ragged import Ragged

# Diagonals of this many cells fit in the CPU cache; per-step overhead equals STEP_COST cells.
DIAGONAL_CELLS = 1 << 15
STEP_COST = 4_000
STEPS_PER_CHECK = 16
# Memory limits for a batch's series and for the part of its cost matrix kept for backtracking.
MAX_BATCH_POINTS = 1 << 22
TRACE_CELLS = 1 << 23
TIE_DECIMALS = 6

# A span is (diagonal index, first row, end row). A diagonal is (first row, cells), where the cells
# are padded with one row at each end for the neighbours outside the span.
Span = tuple[int, int, int]
Diagonal = tuple[int, np.ndarray]
# The cumulative costs above and to the left of a block. Each starts with the corner cell.
Edges = tuple[np.ndarray, np.ndarray]


def _diagonal_spans(
    n: int, m: int, centres: np.ndarray | int = 0, half_width: float = np.inf
) -> list[Span]:
    """Return each diagonal's rows within ``half_width`` of its centre, for an n by m matrix."""
    steps = np.arange(n + m - 1)
    lows = np.maximum(np.maximum(steps - m + 1, 0), np.ceil(centres - half_width))
    highs = np.minimum(np.minimum(steps, n - 1), np.floor(centres + half_width)) + 1
    return list(
        zip(steps.tolist(), lows.astype(int).tolist(), highs.astype(int).tolist())
    )


def _initial_diagonals(
    pairs: int, edges: Edges | None = None
) -> tuple[Diagonal, Diagonal]:
    """Return the two boundary diagonals; without edges, 0 in the corner and infinity elsewhere."""
    corner, border = np.full((2, 2, pairs), np.inf)
    top, left = edges or ([0, np.inf], [0, np.inf])
    corner[0], border[0], border[1] = top[0], top[1], left[1]
    return (0, corner), (0, border)


def _sweep(
    a: np.ndarray,
    b: np.ndarray,
    spans: list[Span],
    before: tuple[Diagonal, ...],
    edges: Edges | None = None,
) -> Iterator[Diagonal]:
    """Yield cumulative costs along ``spans``, resuming from the two diagonals in ``before``."""
    b_reversed = np.ascontiguousarray(b[::-1])
    (prev2_low, prev2), (prev_low, prev) = before
    for step, low, high in spans:
        width = high - low
        up_idx = low - prev_low
        diag_idx = low - prev2_low
        cells = np.empty((width + 2, a.shape[1]))
        cells[:: width + 1] = np.inf
        inner = cells[1:-1]
        np.minimum(
            prev[up_idx : up_idx + width],
            prev[up_idx + 1 : up_idx + width + 1],
            out=inner,
        )
        np.minimum(inner, prev2[diag_idx : diag_idx + width], out=inner)
        b_start = len(b) - 1 - step + low
        costs = a[low:high] - b_reversed[b_start : b_start + width]
        inner += np.abs(costs, out=costs)
        if edges and step + 2 <= len(b):
            cells[0] = edges[0][step + 2]
        if edges and step + 2 <= len(a):
            cells[-1] = edges[1][step + 2]
        yield low, cells
        prev2_low = prev_low
        prev2 = prev
        prev_low = low
        prev = cells


def _sweep_costs(n: np.ndarray, m: np.ndarray, step_cost: int) -> np.ndarray:
    """Estimate the cost, in cells, of sweeping each prefix of the pairs as one padded batch."""
    n = np.maximum.accumulate(n).astype(float)
    m = np.maximum.accumulate(m)
    return (n + m) * step_cost + n * m * np.arange(1, len(n) + 1)


def batch_by_length(
    n: np.ndarray, m: np.ndarray, cells_per_word: int = 1
) -> Iterator[np.ndarray]:
    """Yield index batches of non-empty pairs, splitting by length while that lowers the cost."""
    groups = [np.flatnonzero((n > 0) & (m > 0))]
    step_cost = STEP_COST * cells_per_word
    max_cells = DIAGONAL_CELLS * cells_per_word

    def prefix_costs(pairs: np.ndarray) -> np.ndarray:
        return _sweep_costs(n[pairs], m[pairs], step_cost)

    while groups:
        pairs = groups.pop()
        if not len(pairs):
            continue
        best_cost = prefix_costs(pairs)[-1]
        best_split = []
        for lengths in (n, m) if len(pairs) > 1 else ():
            ascending = pairs[np.argsort(lengths[pairs])]
            descending = ascending[::-1]
            costs = prefix_costs(ascending)[:-1] + prefix_costs(descending)[-2::-1]
            if costs.min() < best_cost:
                best_cost = costs.min()
                best_split = np.split(ascending, [costs.argmin() + 1])
        groups += best_split
        if not best_split:
            shorter, longer = sorted((n[pairs].max(), m[pairs].max()))
            batch_size = max(1, min(max_cells // shorter, MAX_BATCH_POINTS // longer))
            yield from np.array_split(pairs, -(-len(pairs) // batch_size))


def warp_distances(
    a: Ragged,
    b: Ragged,
    radii: np.ndarray | None = None,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the DTW distance of every pair.

    ``radii`` restricts paths to the Sakoe-Chiba band ``|i - j| <= radius``. With ``limits``, a pair
    that is certain to exceed its limit may be abandoned early and reported as infinite.
    """
    result = np.where(a.lengths + b.lengths == 0, 0.0, np.inf)
    for batch in batch_by_length(a.lengths, b.lengths):
        options = (
            None if option is None else option[batch] for option in (radii, limits)
        )
        result[batch] = _batch_distances(a.take(batch), b.take(batch), *options)
    return result


def _batch_distances(
    a: Ragged, b: Ragged, radii: np.ndarray | None, limits: np.ndarray | None
) -> np.ndarray:
    x = a.columns()
    y = b.columns()
    result = np.full(len(a), np.inf)
    half_width = np.inf if radii is None else radii.max() / 2
    spans = _diagonal_spans(
        len(x), len(y), np.arange(len(x) + len(y) - 1) / 2, half_width
    )
    last_steps = a.lengths + b.lengths - 2
    end_steps, active, recent = (
        set(last_steps.tolist()),
        np.arange(len(a)),
        _initial_diagonals(len(a)),
    )
    for start in range(0, len(spans), STEPS_PER_CHECK):
        diagonals = _sweep(x, y, spans[start : start + STEPS_PER_CHECK], recent)
        for step, (low, cells) in enumerate(diagonals, start):
            recent = recent[1], (low, cells)
            if radii is not None:
                rows = np.arange(low - 1, low - 1 + len(cells))
                cells[np.abs(2 * rows - step)[:, None] > radii[active]] = np.inf
            if step in end_steps:
                done = np.flatnonzero(last_steps[active] == step)
                result[active[done]] = cells[a.lengths[active[done]] - low, done]
        # Every path crosses one of two consecutive diagonals, and its cost never decreases.
        keep_mask = last_steps[active] > step
        if limits is not None:
            keep_mask &= (
                np.minimum(*(cells.min(axis=0) for _, cells in recent))
                <= limits[active]
            )
        if not keep_mask.any():
            break
        if keep_mask.mean() < 0.85:
            active = active[keep_mask]
            x = x.compress(keep_mask, 1)
            y = y.compress(keep_mask, 1)
            recent = tuple((low, cells.compress(keep_mask, 1)) for low, cells in recent)
    return result


def _sweep_in_reverse(
    a: np.ndarray, b: np.ndarray, spans: list[Span], edges: Edges | None = None
) -> Iterator[tuple[int, Diagonal, Diagonal]]:
    """Yield every step from last to first, with its two preceding diagonals.

    A cost matrix too large for memory is swept twice: the first pass stores only checkpoints.
    """
    max_width = max(high - low for _, low, high in spans)
    chunk_size = max(TRACE_CELLS // (max_width * a.shape[1]), isqrt(len(spans)))
    chunks = [
        spans[start : start + chunk_size] for start in range(0, len(spans), chunk_size)
    ]
    checkpoints = [_initial_diagonals(a.shape[1], edges)]
    for chunk in chunks[:-1]:
        sweep = _sweep(a, b, chunk, checkpoints[-1], edges)
        checkpoints.append(tuple(deque(chain(checkpoints[-1], sweep), 2)))
    for chunk, checkpoint in zip(reversed(chunks), reversed(checkpoints)):
        diagonals = [*checkpoint, *_sweep(a, b, chunk, checkpoint, edges)]
        for idx in reversed(range(len(chunk))):
            yield chunk[idx][0], diagonals[idx], diagonals[idx + 1]


def _backtrack_paths(
    a: np.ndarray, b: np.ndarray, spans: list[Span], n: np.ndarray, m: np.ndarray
) -> np.ndarray:
    """Return rows (pair, i, j) for the cells on one batch's optimal paths, in reverse order."""
    i, j, visited = n - 1, m - 1, []
    for step, (prev2_low, prev2), (prev_low, prev) in _sweep_in_reverse(a, b, spans):
        active = np.flatnonzero(i + j == step)
        row, column = i[active], j[active]
        visited.append((active, row, column))
        costs = (
            prev2[row - prev2_low, active],
            prev[row - prev_low, active],
            prev[row - prev_low + 1, active],
        )
        direction = np.round(costs, TIE_DECIMALS).argmin(axis=0)
        direction[column == 0] = 1
        direction[row == 0] = 2
        i[active], j[active] = row - (direction != 2), column - (direction != 1)
    return np.concatenate(visited, axis=1)


def dtw_paths(a: Ragged, b: Ragged) -> np.ndarray:
    """Return rows (pair, i, j) of every pair's optimal warping path, ordered and zero-indexed.

    Ties are broken in favour of the diagonal predecessor, then the one above.
    """
    paths = [np.empty((3, 0), np.int64)]
    for batch in batch_by_length(a.lengths, b.lengths):
        left, right = a.take(batch), b.take(batch)
        x, y = left.columns(), right.columns()
        cells = _backtrack_paths(
            x, y, _diagonal_spans(len(x), len(y)), left.lengths, right.lengths
        )[:, ::-1]
        cells[0] = batch[cells[0]]
        paths.append(cells)
    cells = np.concatenate(paths, axis=1)
    return cells[:, np.argsort(cells[0], kind="stable")]


def find_best_subsequences(templates: Ragged, series: Ragged) -> tuple[np.ndarray, ...]:
    """Return the first index, last index and distance of each non-empty pair's best subsequence.

    An open-begin forward pass finds the earliest optimal end. A backward pass from that end then
    finds the latest optimal start.
    """
    (first, last), distances = np.zeros((2, len(series)), int), np.zeros(len(series))
    for batch in batch_by_length(templates.lengths, series.lengths):
        a, b = templates.take(batch), series.take(batch)
        last[batch], _ = _find_best_end(a, b, start_cost=0)
        offset_from_end, distances[batch] = _find_best_end(
            _reverse_prefixes(a, a.lengths),
            _reverse_prefixes(b, last[batch] + 1),
            start_cost=np.inf,
        )
        first[batch] = last[batch] - offset_from_end
    return first, last, distances


def _reverse_prefixes(series: Ragged, lengths: np.ndarray) -> Ragged:
    """Return the first ``lengths`` points of each series in reverse order."""
    return Ragged(
        series.values[::-1], len(series.values) - series.starts - lengths, lengths
    )


def _find_best_end(
    a: Ragged, b: Ragged, start_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and cost of the first minimum in each cost matrix's last row.

    ``start_cost`` is the penalty for starting after the first point of ``b``.
    """
    x = a.columns()
    y = b.columns()
    pairs = np.arange(len(a))
    edges = np.append(0, np.full(len(y), start_cost)), np.append(
        0, np.full(len(x), np.inf)
    )
    last_row = np.full(y.shape, np.inf)
    sweep = _sweep(
        x, y, _diagonal_spans(len(x), len(y)), _initial_diagonals(len(a), edges), edges
    )
    for step, (low, cells) in enumerate(sweep):
        columns = step - a.lengths + 1
        active = pairs[(columns >= 0) & (columns < b.lengths)]
        last_row[columns[active], active] = cells[a.lengths[active] - low, active]
    ends = np.round(last_row, TIE_DECIMALS).argmin(axis=0)
    return ends, last_row[ends, pairs]


def compute_block_edges(
    a: np.ndarray,
    b: np.ndarray,
    top: np.ndarray,
    left: np.ndarray,
    offset: int = 0,
    radius: float = np.inf,
) -> Edges:
    """Compute the bottom and right edges of a cost matrix block from its top and left edges.

    Paths are restricted to cells with ``|i - j + offset| <= radius``.
    """
    bottom = np.full(len(b) + 1, left[-1])
    right = np.full(len(a) + 1, top[-1])
    edges = top, left
    sweep = _sweep(
        a[:, None],
        b[:, None],
        _diagonal_spans(len(a), len(b)),
        _initial_diagonals(1, edges),
        edges,
    )
    for step, (low, cells) in enumerate(sweep):
        inner = cells[1:-1, 0]
        if radius < np.inf:
            inner[: max(ceil((step - offset - radius) / 2) - low, 0)] = np.inf
            inner[max(floor((step - offset + radius) / 2) - low + 1, 0) :] = np.inf
        if step + 2 > len(b):
            right[step + 2 - len(b)] = inner[0]
        if step + 2 > len(a):
            bottom[step + 2 - len(a)] = inner[-1]
    return bottom, right


def backtrack_block(
    a: np.ndarray,
    b: np.ndarray,
    top: np.ndarray,
    left: np.ndarray,
    is_top: bool,
    is_left: bool,
) -> np.ndarray:
    """Return rows (i, j) of the optimal path from the cell preceding a block to its last cell.

    ``is_top`` and ``is_left`` mark blocks on the borders of the full matrix, which no path crosses.
    """
    path = [(len(a) - 1, len(b) - 1)]
    reverse_sweep = _sweep_in_reverse(
        a[:, None], b[:, None], _diagonal_spans(len(a), len(b)), (top, left)
    )
    for step, (prev2_low, prev2), (prev_low, prev) in reverse_sweep:
        i, j = path[-1]
        if min(i, j) < 0:
            break
        if i + j == step:
            costs = prev2[i - prev2_low], prev[i - prev_low], prev[i - prev_low + 1]
            direction = np.round(costs, TIE_DECIMALS).argmin()
            direction = 2 if is_top and not i else 1 if is_left and not j else direction
            path.append((i - (direction != 2), j - (direction != 1)))
    return np.array(path[::-1]).T
