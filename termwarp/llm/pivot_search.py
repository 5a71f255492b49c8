"""Exact top-k inner product search with pivot-based pruning (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a query and a vector is at least the difference of
their distances to any pivot. Given both norms, the largest such difference yields an upper bound on
their inner product. Vectors are scored in descending order of that bound, stopping once it falls
below the k-th best score from either this shard or previously searched shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.kernels.ragged import to_lists
from termwarp.llm.vector_shards import (
    VALID_VECTOR_FILTER,
    build_shards,
    select_finite_vectors,
    to_matrix,
    search_shards,
)

INITIAL_STEP_SIZE = 32
# Allows for float32 rounding error in the pivot distances, relative to the largest distance.
_ROUNDING_TOLERANCE = 1e-6
# Scores that overflow int64 are clamped to these values for ranking.
_SENTINEL_BOUNDS = 1 - (1 << 63), (1 << 63) - 1


def build_pivot_tables(
    vectors: DataFrame, scale: float = 256, shard_rows: int = 8192, pivots: int = 32
) -> DataFrame:
    """Index ``vec_id``, ``embedding`` rows, quantizing each component to ``floor(scale * x)``.

    Each shard selects ``pivots`` vectors by farthest-first traversal and stores the distance from
    every vector to each pivot. The index is a DataFrame that can be persisted. Rows with a null id,
    a null vector or a non-finite component are dropped. A scaled component that overflows int64
    raises an error.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        points = _positions(to_matrix(shard["vector"]))
        pivot_ordinals = np.full(len(points), -1)
        distance_cols = []
        min_distances = np.linalg.norm(points - points.mean(axis=0), axis=1) + 1
        while len(distance_cols) < pivots and min_distances.any():
            pivot = min_distances.argmax()
            pivot_ordinals[pivot] = len(distance_cols)
            distance_cols.append(np.linalg.norm(points - points[pivot], axis=1))
            min_distances = (
                np.minimum(min_distances, distance_cols[-1])
                if len(distance_cols) > 1
                else distance_cols[0]
            )
        distance_matrix = np.column_stack(distance_cols).astype(np.float32)
        distances = to_lists(
            distance_matrix.ravel(), np.full(len(points), len(distance_cols))
        )
        indexed = shard.select(["id", "vector"]).append_column(
            "pivot", pa.array(pivot_ordinals)
        )
        return indexed.append_column("distances", distances)

    schema = "id bigint, vector array<bigint>, pivot bigint, distances array<float>"
    return build_shards(
        _quantize_vectors(vectors, scale), shard_rows, index_shard, schema, _positions
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256
) -> DataFrame:
    """Return the top ``k`` integer inner products for each ``vec_id``, ``embedding`` query row.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query is
    compared with vectors of the same dimension, excluding those with its own id; ties go to the
    smaller id. Queries are filtered and quantized like the indexed rows, and duplicate ids are
    deduplicated by best score. Other columns are ignored, and the result is empty if either input
    is. Vectors of any norm are supported; an error is raised only if a score in the result
    overflows int64.
    """

    def search_shard(shard: pa.Table, query_batch: pa.Table) -> pa.Table:
        table = PivotTable(shard)
        query_ids = query_batch["id"].to_numpy()
        query_rows = zip(
            query_ids,
            to_matrix(query_batch["vector"]),
            query_batch["floor"].to_pylist(),
        )
        results = [
            table.search(query_id, vector, k, floor)
            for query_id, vector, floor in query_rows
        ]
        ids, scores, _ = zip(*results)
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.hstack(ids),
                "score": np.hstack(scores),
            }
        )

    top_k_df = search_shards(
        index,
        _quantize_vectors(queries, scale),
        k,
        search_shard,
        pa.int64(),
        _positions,
    )
    error_message = F.format_string(
        "the score of %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    overflow_check = F.when(
        F.col("score").isin(*_SENTINEL_BOUNDS), F.raise_error(error_message)
    )
    return top_k_df.withColumn("score", overflow_check.otherwise(F.col("score")))


class PivotTable:
    """In-memory search structure for a single index shard."""

    def __init__(self, shard: pa.Table):
        self._ids = shard["id"].to_numpy()
        self._points = to_matrix(shard["vector"])
        self._squares = np.square(self._points, dtype=float).sum(axis=1)
        self._distances = np.ascontiguousarray(to_matrix(shard["distances"]).T)
        pivot_rows = np.argsort(shard["pivot"].to_numpy())[-len(self._distances) :]
        self._pivots = self._points[pivot_rows].astype(float)
        self._reach = float(self._distances.max())

    def search(
        self, query_id: int, query: np.ndarray, k: int, floor: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores, and the number of vectors scored.

        Vectors whose upper bound is below the minimum score ``floor`` are pruned.
        """
        upper_bounds = self._bounds(query)
        can_reach_floor = True if floor is None else upper_bounds >= floor
        candidates = np.flatnonzero(can_reach_floor & (self._ids != query_id))
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        ids = scores = np.zeros(0, np.int64)
        num_scored = 0
        while len(candidates):
            rows, candidates = np.split(
                candidates, [max(INITIAL_STEP_SIZE, 3 * num_scored)]
            )
            num_scored += len(rows)
            new_scores = self._scores(rows, query)
            if len(scores) == k:
                rows = rows[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            ids, scores = _select_top_k(
                np.append(ids, self._ids[rows]), np.append(scores, new_scores), k
            )
            if len(scores) == k:
                candidates = candidates[upper_bounds[candidates] >= scores[-1]]
        return ids, scores, num_scored

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        points = self._points.take(rows, axis=0)
        scores = np.einsum("ij,j->i", points, query)
        may_overflow = (
            self._squares[rows] * np.square(query, dtype=float).sum() > 2.0**124
        )
        if may_overflow.any():
            exact_scores = points[may_overflow].astype(object) @ query.astype(object)
            scores[may_overflow] = exact_scores.clip(*_SENTINEL_BOUNDS)
        return scores

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        query_distances = np.linalg.norm(self._pivots - query, axis=1)
        diffs = self._distances - query_distances.astype(np.float32)[:, None]
        tolerance = _ROUNDING_TOLERANCE * max(self._reach, query_distances.max())
        min_distances = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0).astype(float) - tolerance, 0
        )
        squared_norm_sums = (self._squares + np.square(query, dtype=float).sum()) * (
            1 + 1e-12
        )
        return (squared_norm_sums - min_distances**2) / 2


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _positions(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(float)


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    def quantize(x: Column) -> Column:
        error_message = F.format_string(
            "a scaled component of %d does not fit 64 bits", "id"
        )
        # Spark may evaluate this before filtering out invalid rows, so repeat the filter here.
        overflows = (F.abs(x * scale) >= 2.0**63) & F.expr(VALID_VECTOR_FILTER)
        return F.when(overflows, F.raise_error(error_message)).otherwise(
            F.floor(x * scale)
        )

    return select_finite_vectors(df).withColumn(
        "vector", F.transform("vector", quantize)
    )
