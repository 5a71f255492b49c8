"""A nearest-neighbour graph over unit vectors with robust pruning (Subramanya et al., 2019).

Searches are vectorized across queries, and points are inserted in batches that double in size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from termwarp.kernels.ragged import top_k_per_row

BATCH_SIZE = 512
# Searches start from the first few nodes to avoid getting stuck in a single dense cluster.
NUM_ENTRY_POINTS = 16

# A beam entry packs the distance bits, the node ID and an expanded flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_NO_NODE = (1 << 31) - 1


@dataclass(frozen=True)
class PrunedGraph:
    """A graph over ``points``. ``edges`` has one row of neighbours per point, padded with -1."""

    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> PrunedGraph:
        """Build a graph from ``float32`` points, which should be in random order."""
        graph = cls(points, np.full((len(points), degree), -1, np.int32))
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + BATCH_SIZE, len(points)),
            )
            _, visited = cls(points[:num_inserted], graph.edges[:num_inserted]).search(
                points[new_nodes], beam
            )
            graph._prune(new_nodes, visited, alpha)
            graph._link_back(new_nodes, alpha)
            num_inserted += len(new_nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found for each query, and all the nodes it expanded.

        Each beam search expands the nearest unexpanded node in its beam until none remain.
        """
        num_queries = len(queries)
        seen = np.zeros((num_queries, len(self.points) + 1), bool)
        seen[:, -1] = True
        beams = np.full((num_queries, beam), _EMPTY_ENTRY)
        visited = []
        active = np.arange(num_queries)
        candidates = np.tile(
            np.arange(min(NUM_ENTRY_POINTS, len(self.points))), (num_queries, 1)
        )
        while len(active):
            already_seen = seen[active[:, None], candidates]
            seen[active[:, None], candidates] = True
            distance_bits = (
                self._gaps(queries[active], candidates).view(np.int32).astype(np.int64)
            )
            entries = np.where(
                already_seen, _EMPTY_ENTRY, distance_bits << 32 | candidates << 1
            )
            merged = np.sort(np.hstack([beams[active], entries]))[:, :beam]
            beams[active] = merged
            nearest = (merged & 1).argmin(axis=1)
            has_unexpanded = beams[active, nearest] & 1 == 0
            active = active[has_unexpanded]
            nearest = nearest[has_unexpanded]
            beams[active, nearest] |= 1
            visited.append(np.full(num_queries, -1))
            visited[-1][active] = _decode_node_ids(beams[active, nearest])
            candidates = self.edges[visited[-1][active]]
        return _decode_node_ids(beams), np.column_stack(visited)

    def _gaps(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return half the squared Euclidean distance from each query to the nodes in its row."""
        dot_products = self.points.take(nodes, axis=0) @ queries[:, :, None]
        return np.abs(1 - dot_products[:, :, 0])

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Link each node to its nearest candidates that are not occluded by a selected neighbour.

        A candidate is occluded if it is much closer to a selected neighbour than to the node. The
        first pass applies this rule strictly, so that long-range edges survive in dense clusters.
        The second pass relaxes it by ``alpha`` to fill the remaining slots.
        """
        distances = np.where(
            candidates < 0, np.inf, self._gaps(self.points[nodes], candidates)
        )
        order = np.argsort(distances, axis=1)
        candidates, distances = (
            np.take_along_axis(a, order, 1) for a in (candidates, distances)
        )
        vectors = self.points.take(candidates, axis=0)
        pairwise_distances = np.abs(1 - vectors @ vectors.transpose(0, 2, 1))

        degree = self.edges.shape[1]
        selected = np.zeros(distances.shape, bool)
        counts = np.zeros(len(nodes), int)
        for slack in (1, alpha**2):
            distance_to_selected = np.full(distances.shape, np.inf, np.float32)
            for rank in range(distances.shape[1]):
                not_occluded = (
                    slack * distance_to_selected[:, rank] > distances[:, rank]
                )
                newly_selected = not_occluded & (counts < degree) & ~selected[:, rank]
                selected[:, rank] |= newly_selected
                counts += newly_selected
                rows = np.flatnonzero(selected[:, rank])
                distance_to_selected[rows, rank:] = np.minimum(
                    distance_to_selected[rows, rank:],
                    pairwise_distances[rows, rank, rank:],
                )
        self._set_edges(nodes, candidates, selected)

    def _link_back(self, new_nodes: np.ndarray, alpha: float) -> None:
        """Add reverse edges to the new nodes, then prune nodes that exceed the maximum degree."""
        degree = self.edges.shape[1]
        distances = self._gaps(self.points[new_nodes], self.edges[new_nodes])
        rows, cols = np.nonzero(self.edges[new_nodes] >= 0)
        targets = self.edges[new_nodes[rows], cols]
        top_edges = top_k_per_row(targets, degree, distances[rows, cols])
        nodes, starts, group_ids = np.unique(
            targets[top_edges], return_index=True, return_inverse=True
        )
        reverse_edges = np.full((len(nodes), degree), -1)
        reverse_edges[group_ids, np.arange(len(top_edges)) - starts[group_ids]] = (
            new_nodes[rows[top_edges]]
        )

        candidates = -np.sort(-np.hstack([self.edges[nodes], reverse_edges]))
        counts = (candidates >= 0).sum(axis=1)
        self.edges[nodes] = candidates[:, :degree]
        overfull = np.flatnonzero(counts > degree)
        overfull = overfull[np.argsort(counts[overfull], kind="stable")]
        for start in range(0, len(overfull), BATCH_SIZE):
            batch = overfull[start : start + BATCH_SIZE]
            self._prune(nodes[batch], candidates[batch, : counts[batch[-1]]], alpha)

    def _set_edges(
        self, nodes: np.ndarray, candidates: np.ndarray, selected: np.ndarray
    ) -> None:
        rows, cols = np.nonzero(selected)
        self.edges[nodes] = -1
        self.edges[nodes[rows], selected.cumsum(axis=1)[rows, cols] - 1] = candidates[
            rows, cols
        ]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    nodes = entries >> 1 & _NO_NODE
    return np.where(nodes == _NO_NODE, -1, nodes)
