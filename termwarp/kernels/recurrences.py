"""Nearest-neighbor search for every subsequence, within pairs of segments of one series."""

from __future__ import annotations

import numpy as np

from termwarp.kernels.ragged import Ragged, offsets, concat_ranges
from termwarp.kernels.warping import TIE_DECIMALS, warp_distances

PAIRS_PER_BATCH = 1 << 18


def find_nearest_subsequences(
    left: Ragged, right: Ragged, shifts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return (row, subsequence, match, distance) for each matched subsequence of both segments.

    The right segment starts ``shifts`` points after the left; a shift of 0 means they are the same
    segment. Subsequences are identified by their start offset relative to the left segment. A
    match never overlaps its subsequence, and ties are broken by earliest start.
    """
    n_left, n_right = (
        np.maximum(side.lengths - width + 1, 0) for side in (left, right)
    )
    rows = np.repeat(np.arange(len(left)), n_left)
    starts = concat_ranges(np.zeros_like(n_left), n_left)
    min_starts = np.maximum(starts + width - shifts[rows], 0)
    n_pairs = np.maximum(n_right[rows] - min_starts, 0)
    # Each subsequence has a slot. Slots of a distinct right segment follow those of the left.
    n_extra = np.where(shifts > 0, n_right, 0)
    slots = offsets(n_left + n_extra)
    positions = concat_ranges(
        np.column_stack([0 * shifts, shifts]).ravel(), np.ravel([n_left, n_extra], "F")
    )
    tracker = _NearestMatchTracker(slots[-1])

    splits = np.flatnonzero(np.diff(offsets(n_pairs)[:-1] // PAIRS_PER_BATCH)) + 1
    for batch in np.split(np.arange(len(rows)), splits):
        idx = np.repeat(batch, n_pairs[batch])
        j = concat_ranges(min_starts[batch], n_pairs[batch])
        row = rows[idx]
        i = starts[idx]
        widths = np.full(len(idx), width)
        distances = warp_distances(
            Ragged(left.values, left.starts[row] + i, widths),
            Ragged(right.values, right.starts[row] + j, widths),
        )
        slot_i = slots[row] + i
        slot_j = slots[row + 1] - n_right[row] + j
        tracker.offer(
            np.append(slot_i, slot_j), np.append(slot_j, slot_i), np.tile(distances, 2)
        )

    matched = np.flatnonzero(tracker.matches < len(positions))
    row_idx = np.searchsorted(slots, matched, "right") - 1
    return (
        row_idx,
        positions[matched],
        positions[tracker.matches[matched]],
        tracker.distances[matched],
    )


class _NearestMatchTracker:
    """Track the nearest match seen for each slot, breaking ties by lowest slot index."""

    def __init__(self, num_slots: int):
        self.matches = np.full(num_slots, num_slots)
        self.distances = np.full(num_slots, np.inf)
        self._rounded = self.distances.copy()

    def offer(
        self, slots: np.ndarray, matches: np.ndarray, distances: np.ndarray
    ) -> None:
        """Update the nearest matches with a batch of candidate pairs."""
        rounded = distances.round(TIE_DECIMALS)
        self.matches[slots[rounded < self._rounded[slots]]] = len(self.matches)
        np.minimum.at(self._rounded, slots, rounded)
        tied = np.flatnonzero(rounded == self._rounded[slots])
        np.minimum.at(self.matches, slots[tied], matches[tied])
        selected = tied[matches[tied] == self.matches[slots[tied]]]
        self.distances[slots[selected]] = distances[selected]
