"""Set similarity join within one tile, using an R-tree of count vectors (Zhang et al., 2017).

Each set is mapped to a point by hashing its elements into groups and counting each group. The sum
of the element-wise minima of two count vectors is an upper bound on the intersection size. Applied
to the upper corners of two bounding boxes, the same bound holds for all the points they contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from termwarp.kernels.ragged import Ragged
from termwarp.llm.kernels.words import bucket

GROUPS = 128
FAN_OUT = 4
# Maximum number of array elements in one batch of comparisons.
CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class BoundingBoxes:
    """One tree level, storing each box's upper corner and its minimum and maximum set size."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> BoundingBoxes:
        """Build the parent level by merging every ``FAN_OUT`` consecutive boxes."""
        starts = np.arange(0, len(self.corners), FAN_OUT)
        return BoundingBoxes(
            np.maximum.reduceat(self.corners, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


@dataclass(frozen=True)
class CountTree:
    """A packed R-tree. Level 0 holds the count vectors of ``rows``; the last level is the root."""

    rows: np.ndarray
    levels: list[BoundingBoxes]

    @classmethod
    def of(cls, sets: Ragged, rows: np.ndarray) -> CountTree:
        """Build a tree over the given ``rows`` of ``sets``, whose elements are hashes."""
        selected = sets.take(rows)
        flat_indices = selected.owners() * GROUPS + bucket(selected.flat(), GROUPS)
        points = np.bincount(flat_indices, minlength=len(rows) * GROUPS).reshape(
            -1, GROUPS
        )
        points = points.astype(np.min_scalar_type(points.max(initial=0)))
        order = _packing_order(
            np.column_stack([selected.lengths, points]), np.arange(len(rows))
        )
        levels = [
            BoundingBoxes(
                points[order], selected.lengths[order], selected.lengths[order]
            )
        ]
        while len(levels[-1].corners) > 1:
            levels.append(levels[-1].parents())
        return cls(rows[order], levels)

    def join(
        self, other: CountTree, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate row pairs whose similarity upper bound meets the threshold.

        A self-join yields each pair only once.
        """
        left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        batch_size = max(CELLS_PER_BATCH // (GROUPS * FAN_OUT**2), 1)

        def descend(height: int, left: np.ndarray, right: np.ndarray):
            left_boxes, right_boxes = (
                t.levels[min(height, len(t.levels) - 1)] for t in (self, other)
            )
            is_valid = (left < len(left_boxes.corners)) & (
                right < len(right_boxes.corners)
            )
            if other is self:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            max_overlap = np.minimum(
                left_boxes.corners[left], right_boxes.corners[right]
            ).sum(1, np.int64)
            max_overlap = np.minimum(
                max_overlap,
                np.minimum(left_boxes.largest[left], right_boxes.largest[right]),
            )
            is_candidate = meets_similarity_threshold(
                max_overlap,
                left_boxes.smallest[left] + right_boxes.smallest[right],
                threshold,
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if not height:
                yield self.rows[left], other.rows[right]
                return
            for start in range(0, len(left), batch_size):
                yield from descend(
                    height - 1,
                    (
                        left[start : start + batch_size, None] * FAN_OUT + left_child
                    ).ravel(),
                    (
                        right[start : start + batch_size, None] * FAN_OUT + right_child
                    ).ravel(),
                )

        root = np.zeros(1, np.int64)
        return descend(max(len(self.levels), len(other.levels)) - 1, root, root)


def meets_similarity_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether set pairs with this overlap and combined size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= threshold.numerator * (
        total_size - overlap
    )


class IntersectionCounter:
    """Computes exact intersection sizes from a bitmap of the elements found in multiple sets."""

    def __init__(self, sets: Ragged):
        _, codes, frequencies = np.unique(
            sets.flat(), return_inverse=True, return_counts=True
        )
        is_shared = frequencies[codes] > 1
        bit_positions = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
        self._bits = np.zeros(
            (len(sets), bit_positions.max(initial=0) // 64 + 1), np.uint64
        )
        word_indices = sets.owners()[is_shared] * self._bits.shape[1] + (
            bit_positions >> 6
        )
        np.add.at(
            self._bits.ravel(),
            word_indices,
            np.uint64(1) << (bit_positions & 63).view(np.uint64),
        )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of rows. The rows of a pair must differ."""
        sizes = np.empty(len(left), np.int64)
        batch_size = max(CELLS_PER_BATCH // (8 * self._bits.shape[1]), 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            sizes[batch] = np.bitwise_count(
                self._bits[left[batch]] & self._bits[right[batch]]
            ).sum(1)
        return sizes


def _packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows for top-down bulk loading, splitting each node along its widest dimension."""
    if len(rows) <= FAN_OUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    child_size = FAN_OUT
    while child_size * FAN_OUT < len(rows):
        child_size *= FAN_OUT
    children = (
        rows[start : start + child_size] for start in range(0, len(rows), child_size)
    )
    return np.concatenate([_packing_order(points, child) for child in children])
