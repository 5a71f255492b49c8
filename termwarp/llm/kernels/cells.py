"""Cluster vectors into cells and bound the maximum inner product of a query within each cell."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 4
ROWS_PER_CHUNK = 2048
# Tolerance for rounding error in a bound, relative to the bound's maximum possible value.
_EPSILON = 1e-9


def fit_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` centres using farthest-first seeding and a few k-means steps."""
    sq_norms = np.square(points).sum(axis=1)
    seed_indices = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(seed_indices) < max_centres and min_sq_distances.max() > 0:
        seed_indices.append(farthest := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest]),
        )
    centres = points[seed_indices]
    for _ in range(LLOYD_STEPS):
        cells = nearest_centres(points, centres)
        _, starts, sizes = np.unique(
            np.sort(cells), return_index=True, return_counts=True
        )
        centres = (
            np.add.reduceat(points[np.argsort(cells, kind="stable")], starts)
            / sizes[:, None]
        )
    return centres


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    half_sq_norms = np.square(centres).sum(axis=1) / 2
    chunks = np.split(points, range(ROWS_PER_CHUNK, len(points), ROWS_PER_CHUNK))
    return np.concatenate(
        [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


@dataclass(frozen=True)
class BoundingBalls:
    """A centre and radius for each of the ``cells``, enclosing all vectors in that cell."""

    cells: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    def likeliest(self, query: np.ndarray) -> int:
        """Return the cell whose centre has the highest inner product with the query."""
        return self.cells[(self.centres @ query).argmax()]

    def reaching(self, query: np.ndarray, min_score: float) -> np.ndarray:
        """Return the cells that may contain a vector scoring at least ``min_score``."""
        return self.cells[
            self.centres @ query + np.linalg.norm(query) * self.radii >= min_score
        ]


def radius(points: np.ndarray, centre: np.ndarray) -> float:
    """Return the maximum distance from the centre to a point, plus a rounding tolerance."""
    max_distance = np.linalg.norm(points - centre, axis=1).max()
    return max_distance + _EPSILON * (max_distance + np.linalg.norm(centre))
