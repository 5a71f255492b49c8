"""Approximate nearest-neighbor search by cosine similarity, with a robust-pruned graph per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termwarp.kernels.ragged import Ragged, top_k_per_row, concat_ranges, to_lists
from termwarp.llm.kernels.pruned_graph import BATCH_SIZE, PrunedGraph
from termwarp.llm.vector_shards import (
    build_shards,
    select_finite_vectors,
    to_matrix,
    search_shards,
)


def build_graphs(
    vectors: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build a graph index over ``vec_id`` and ``embedding``, as a table that can be saved.

    A greedy search of width ``beam`` finds candidate neighbors for each vector, of which at most
    ``degree`` are kept. A candidate is pruned if a nearer neighbor is ``alpha`` times closer to it.
    Identical vectors in a shard are deduplicated into one node. Rows with a null id, or with a
    null, zero or non-finite vector, are skipped.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        distinct, nodes = np.unique(
            to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(distinct))
        node_id_pairs = np.stack(
            [np.argsort(permutation)[nodes.ravel()], shard["id"].to_numpy()]
        )
        (nodes, ids), distinct = np.unique(node_id_pairs, axis=1), distinct[permutation]
        edges = PrunedGraph.build(
            _unit_vectors(_rescale(distinct)), degree, beam, alpha
        ).edges
        return pa.table(
            {
                "node": np.arange(len(distinct)),
                "ids": to_lists(ids, np.bincount(nodes)),
                "vector": to_lists(
                    distinct.ravel(), np.full(len(distinct), distinct.shape[1])
                ),
                "edges": to_lists(edges.ravel(), np.full(len(distinct), degree)),
            }
        )

    schema = "node bigint, ids array<bigint>, vector array<double>, edges array<int>"
    return build_shards(
        _filter_valid_vectors(vectors), shard_rows, build_shard, schema, _positions
    )


def search_graphs(
    index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 128
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each query (``vec_id``, ``embedding``) by beam search.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. A query is compared with vectors of the same dimension,
    excluding those with its own id; ties go to the smaller id. Queries are validated like indexed
    rows, and a duplicate id appears once, with its best score. Other columns are ignored; no rows
    are returned if either input is empty.
    """
    beam = max(beam, k + 1)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        node_vectors = _rescale(to_matrix(shard["vector"]))
        ids_by_node = Ragged.of(shard["ids"])
        graph = PrunedGraph(_unit_vectors(node_vectors), to_matrix(shard["edges"]))
        results = []
        for start in range(0, len(query_block), BATCH_SIZE):
            batch = query_block.slice(start, BATCH_SIZE)
            query_vectors, query_ids = (
                _rescale(to_matrix(batch["vector"])),
                batch["id"].to_numpy(),
            )
            beams, _ = graph.search(_unit_vectors(query_vectors), beam)
            cosines = np.column_stack(
                [
                    _cosine_similarities(query_vectors, node_vectors[nodes])
                    for nodes in beams.T
                ]
            )
            rows, cols = np.nonzero(beams >= 0)
            nodes = beams[rows, cols]
            counts = np.minimum(ids_by_node.lengths[nodes], k + 1)
            ids = ids_by_node.values[concat_ranges(ids_by_node.starts[nodes], counts)]
            rows, scores = np.repeat(rows, counts), np.repeat(
                cosines[rows, cols], counts
            )
            non_self = np.flatnonzero(ids != query_ids[rows])
            top_k = non_self[
                top_k_per_row(rows[non_self], k, -scores[non_self], ids[non_self])
            ]
            columns = {"query_id": query_ids[rows], "vec_id": ids, "score": scores}
            results.append(pa.table(columns).take(top_k))
        return pa.concat_tables(results)

    return search_shards(
        index, _filter_valid_vectors(queries), k, search_shard, pa.float64(), _positions
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return select_finite_vectors(df).where("exists(vector, x -> x != 0)")


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _positions(vectors: np.ndarray) -> np.ndarray:
    rescaled = _rescale(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products
