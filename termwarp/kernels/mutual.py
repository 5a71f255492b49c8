"""Bidirectional top-k Jaccard search within a tile, computing intersection counts only once."""

from __future__ import annotations

import numpy as np

from termwarp.kernels.overlap import (
    GROUP_SIZE,
    STRIP_CELLS,
    Matches,
    IntersectionCounts,
)
from termwarp.kernels.ragged import Ragged, top_k_per_row

# Number of row groups whose counts (one byte each) are buffered before each column search.
HELD_GROUPS = 32


def mutual_nearest(left: Ragged, right: Ragged, k: int) -> tuple[Matches, Matches]:
    """Return the top-k (set, neighbor, distance) matches, left to right and right to left.

    Only sets that share a code are matched. Ties are broken by lowest index.
    """
    groups = _group_by_size(left.lengths, k)
    rows = groups.ravel()
    grouped = Ragged(
        left.values, left.starts[rows], np.where(rows < 0, 0, left.lengths[rows])
    )
    overlaps = IntersectionCounts(grouped, right, k)
    backward = _ColumnSearch(left.lengths, right.lengths, overlaps.examples.ravel(), k)
    forward = []
    shape = (groups.shape[1], overlaps.examples.size)
    buffer = np.empty((HELD_GROUPS, *shape), np.min_scalar_type(left.lengths.max()))
    for batch, counts in overlaps.strips(multiple=shape[0]):
        query_idx, neighbor_idx, distances = overlaps.nearest(batch, counts, pad=False)
        forward.append((rows[query_idx], neighbor_idx, distances))
        for group, grid in enumerate(
            counts.reshape(-1, *shape), batch.start // shape[0]
        ):
            slot = group % HELD_GROUPS
            buffer[slot] = grid
            if slot + 1 == HELD_GROUPS or group + 1 == len(groups):
                backward.add(groups[group - slot : group + 1], buffer[: slot + 1])
    return tuple(map(np.concatenate, zip(*forward))), backward.best()


def _group_by_size(sizes: np.ndarray, k: int) -> np.ndarray:
    """Group the indices of similarly sized sets into matrix rows, padded with -1.

    The groups are shuffled so that the first few already provide close matches for every size.
    """
    group_size = min(max(len(sizes) // (4 * k), 1), GROUP_SIZE)
    sorted_idx = np.append(np.argsort(sizes), np.full(-len(sizes) % group_size, -1))
    return np.random.default_rng(0).permutation(sorted_idx.reshape(-1, group_size))


class _ColumnSearch:
    """Track the k nearest rows of each column over a stream of row groups.

    The score count / (sum of sizes) increases with similarity. A group's maximum count gives a
    lower bound on its best score for a column. Its rows are scanned only for columns where they
    could reach the k-th highest lower bound.
    """

    def __init__(
        self, row_sizes: np.ndarray, sizes: np.ndarray, columns: np.ndarray, k: int
    ):
        self._row_sizes = row_sizes
        self._sizes = sizes[columns]
        self._columns = columns
        self._k = k
        self._assured = np.full(
            (len(columns), k), np.finfo(np.float32).tiny, np.float32
        )
        self._contenders = [(np.empty(0, int),) * 3]
        self._unranked = 0

    def add(self, groups: np.ndarray, counts: np.ndarray) -> None:
        """Update the bounds and candidates with the intersection counts of a batch of groups."""
        sizes, row_sizes = (
            arr.astype("f4") for arr in (self._sizes, self._row_sizes[groups])
        )
        maxima = counts.max(axis=1).astype(np.float32)
        bounds = np.hstack(
            [self._assured, (maxima / (sizes + row_sizes.max(axis=1)[:, None])).T]
        )
        self._assured = np.sort(np.ascontiguousarray(bounds), axis=1)[:, -self._k :]
        threshold = self._assured[:, 0].copy()
        for rows, member_sizes, max_counts, grid in zip(
            groups, row_sizes, maxima, counts
        ):
            cells = np.flatnonzero(
                max_counts / (sizes + member_sizes.min()) >= threshold
            )
            overlap = grid.take(cells, axis=1)
            scores = overlap.astype(np.float32) / (sizes[cells] + member_sizes[:, None])
            keep_idx = np.divmod(
                np.flatnonzero(scores >= threshold[cells]), max(len(cells), 1)
            )
            self._contenders.append(
                (cells[keep_idx[1]], rows[keep_idx[0]], overlap[keep_idx])
            )
            self._unranked += len(keep_idx[0])
            if self._unranked > STRIP_CELLS:
                self._contenders, self._unranked = [self._ranked()[:3]], 0

    def best(self) -> Matches:
        """Return (column, row, distance) for the top k matches of each column."""
        cells, rows, _, distances = self._ranked()
        return self._columns[cells], rows, distances

    def _ranked(self) -> list[np.ndarray]:
        """Return (cell, row, count, distance) for the candidates in the current top k."""
        cells, rows, overlap = map(np.concatenate, zip(*self._contenders))
        size_sums = self._sizes[cells] + self._row_sizes[rows]
        scores = overlap.astype(np.float32) / size_sums.astype(np.float32)
        valid = np.flatnonzero(scores >= self._assured[cells, 0])
        distances = (size_sums - 2 * overlap) / (size_sums - overlap)
        top_k = valid[
            top_k_per_row(cells[valid], self._k, distances[valid], rows[valid])
        ]
        return [arr[top_k] for arr in (cells, rows, overlap, distances)]
