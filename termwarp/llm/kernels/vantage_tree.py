"""Vantage-point trees (Yianilos, 1993) over distinct 64-bit fingerprints.

Each node partitions its fingerprints by Hamming distance to a vantage point. By the triangle
inequality, a query that falls d outside a branch's distance range is at least d away from every
fingerprint in that branch.

Nearly all full fingerprints are 28 to 36 bits away from any given point, so this bound alone would
prune very little. Each node therefore measures distance within a single byte, and successive levels
cycle through the bytes. Lower bounds from different bytes are additive, which makes the number of
leaves a query visits polynomial in the tree depth. The bounds are packed into one word, ``gaps``,
in which the popcount of each byte is the lower bound for that byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from termwarp.kernels.ragged import Ragged, offsets

# Batch sizes for query traversal and pair comparison, chosen to fit in the CPU cache.
STEP_QUERIES, STEP_PAIRS = 1 << 14, 1 << 16

_BYTE_MASKS = np.array([0xFF << 8 * byte for byte in range(8)], np.uint64)
_BOUND_BITS = np.array(
    [0x0101010101010101 * ((1 << bound) - 1) for bound in range(9)], np.uint64
)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed vantage-point tree. Node 0 is the root, and leaves have ``inner == 0``.

    A fingerprint belongs to the inner child if it differs from the node's vantage point in at most
    ``limits`` of the bits selected by ``masks``. Otherwise it belongs to the outer child, at
    ``inner + 1``. ``members`` lists each leaf's indices into ``points``.
    """

    points: np.ndarray
    vantages: np.ndarray
    masks: np.ndarray
    limits: np.ndarray
    inner: np.ndarray
    members: Ragged

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int, depth: int = 0) -> VantageTree:
        """Build a tree of distinct points rooted at ``depth``, splitting as evenly as possible."""
        vantages, masks = np.zeros((2, 2 * len(points) + 1), np.uint64)
        limits = np.zeros(len(masks), np.int8)
        inner = np.zeros(len(masks), np.int64)
        assignments, num_nodes = np.zeros(len(points), np.int64), 1
        active = np.random.default_rng(0).permutation(len(points))
        while len(
            active := active[
                np.bincount(assignments[active])[assignments[active]] > leaf_size
            ]
        ):
            overfull, first_indices, group_ids = np.unique(
                assignments[active], return_index=True, return_inverse=True
            )
            vantages[overfull], masks[overfull] = (
                points[active[first_indices]],
                _BYTE_MASKS[depth % 8],
            )
            distances = np.bitwise_count(
                (points[active] ^ vantages[overfull][group_ids])
                & _BYTE_MASKS[depth % 8]
            )
            counts = np.bincount(9 * group_ids + distances, minlength=9 * len(overfull))
            counts = counts.reshape(-1, 9).cumsum(axis=1)
            limits[overfull] = np.abs(2 * counts - counts[:, -1:]).argmin(axis=1)
            # If all of a node's points are equal in this byte, retry the split on the next byte.
            splittable = overfull[counts[:, 0] < counts[:, -1]]
            inner[splittable] = num_nodes + 2 * np.arange(len(splittable))
            children = inner[overfull][group_ids] + (
                distances > limits[overfull][group_ids]
            )
            assignments[active] = np.where(children > 0, children, assignments[active])
            num_nodes, depth = num_nodes + 2 * len(splittable), depth + 1
        sizes = np.bincount(assignments, minlength=num_nodes)
        members = Ragged(np.argsort(assignments), offsets(sizes)[:-1], sizes)
        return cls(
            points,
            *(a[:num_nodes].copy() for a in (vantages, masks, limits, inner)),
            members,
        )

    def without_points(self) -> VantageTree:
        """Return a copy with only the nodes, which is sufficient for routing queries."""
        return replace(
            self, points=self.points[:0], members=Ragged(*np.zeros((3, 0), np.int64))
        )

    def reach(
        self, queries: np.ndarray, gaps: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf, gaps) for leaves whose lower bound is within ``radius``.

        A query's ``gaps`` are zero only on the path to its own leaf, and it leaves that path only
        for outer children. For two fingerprints in different leaves, it is sufficient that one of
        them visits the other's leaf.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64), gaps)]
        while stack:
            rows, nodes, gaps = state = stack.pop()
            if len(rows) > STEP_QUERIES:
                stack += zip(*(np.array_split(array, 2) for array in state))
                continue
            is_leaf = self.inner[nodes] == 0
            if is_leaf.any():
                yield tuple(array[is_leaf] for array in state)
                rows, nodes, gaps = (array[~is_leaf] for array in state)
            if len(rows):
                is_outer, far_gaps = self._sides(queries[rows], nodes)
                far_gaps |= gaps
                visit_far = np.flatnonzero(
                    (np.bitwise_count(far_gaps) <= radius) & (~is_outer | (gaps > 0))
                )
                inner_children = self.inner[nodes]
                near_state = rows, inner_children + is_outer, gaps
                far_state = (
                    rows[visit_far],
                    inner_children[visit_far] + ~is_outer[visit_far],
                    far_gaps[visit_far],
                )
                stack.append(tuple(map(np.append, near_state, far_state)))

    def path(self, node: int) -> list[int]:
        """Return the path from ``node`` up to the root."""
        path = [node]
        while path[-1]:
            path.append(int(np.argmax(self.inner == (path[-1] - 1) | 1)))
        return path

    def gaps_along(self, path: list[int], queries: np.ndarray) -> np.ndarray:
        """Return each query's packed lower bounds at the first node of a :meth:`path`."""
        gaps = np.zeros_like(queries)
        for child, parent in zip(path, path[1:]):
            is_outer, far_gaps = self._sides(queries, parent)
            gaps |= far_gaps * (self.inner[parent] + is_outer != child)
        return gaps

    def pairs(
        self, queries: np.ndarray, gaps: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, point) index pairs within ``radius`` from the leaves each query visits."""
        leaf_rows, leaf_points = self._leaves
        chunk_size = STEP_PAIRS // leaf_points.shape[1] + 1
        for rows, nodes, _ in self.reach(queries, gaps, radius):
            distances = np.empty((len(rows), leaf_points.shape[1]), np.uint8)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(rows), chunk_size)
            ):
                diff_bits = leaf_points.take(leaf_rows[nodes[chunk]], axis=0)
                diff_bits ^= queries[rows[chunk], None]
                np.bitwise_count(diff_bits, out=distances[chunk])
            visits, slots = np.divmod(
                np.flatnonzero(distances <= radius), leaf_points.shape[1]
            )
            is_valid = slots < self.members.lengths[nodes[visits]]
            visits, slots = visits[is_valid], slots[is_valid]
            yield rows[visits], self.members.values[
                self.members.starts[nodes[visits]] + slots
            ]

    @cached_property
    def _leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """The row index of each leaf, and a padded matrix with one row of points per leaf."""
        is_leaf = self.inner == 0
        return (
            is_leaf.cumsum() - 1,
            self.points[self.members.take(is_leaf).columns().T.copy()],
        )

    def _sides(
        self, queries: np.ndarray, nodes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each query is in the outer child, and its lower bound to the sibling."""
        distances = np.bitwise_count(
            (queries ^ self.vantages[nodes]) & self.masks[nodes]
        )
        margin = distances.view(np.int8) - self.limits[nodes]
        return (
            margin > 0,
            _BOUND_BITS.take(np.maximum(margin, 1 - margin)) & self.masks[nodes],
        )
