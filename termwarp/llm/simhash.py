"""SimHash near-duplicate detection (Charikar, 2002) with exact search in a vantage-point tree.

The top levels of the tree partition the distinct fingerprints into shards of bounded size. Each
fingerprint is indexed in one shard and sent as a probe to every other shard whose boundary is
within the radius. Each task builds the subtree for its shard, queries it with the shard's own
fingerprints and then with the streamed probes, and emits only enough edges to preserve
connectivity. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termwarp.kernels.linking import merge_components
from termwarp.kernels.ragged import to_lists
from termwarp.llm.frames import drop_null_ids, select_texts, written
from termwarp.llm.kernels.vantage_tree import VantageTree
from termwarp.llm.kernels.words import run_starts
from termwarp.operators.components import connected_components
from termwarp.plans.joins import lookup
from termwarp.plans.shipping import broadcast_by_value
from termwarp.plans.staging import cores

SEED = 42
LEAF_SIZE = 192
# Approximate bounds on fingerprints per shard. Shards shrink within them to keep every core busy.
SHARD_SIZE, LEAST_SHARD_SIZE = 1 << 20, 1 << 10
# The routing tree is built from a sample, which affects only shard balance, not the results.
SAMPLE_PER_SHARD, MAX_SAMPLE = 32, 1 << 21
# Batch size for routing fingerprints to shards and for processing probes and pairs.
STEP_SIZE = 1 << 20

_LINKS_SCHEMA = "left bigint, right bigint"


def fingerprints(docs: DataFrame, width: int = 5) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint`` of ``width``-word shingles.

    Texts are split on ASCII whitespace, and A-Z is lowercased. Each shingle is joined with spaces
    and hashed using XXH64 with seed 42. A bit is set if it is set in more than half of the hashes.
    A text shorter than ``width`` words is a single shingle; a null or blank text has fingerprint 0.
    """
    if width < 1:
        raise ValueError("the width must be positive")

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        hashes = [
            _simhash(text.as_py(), width) for text in column.cast(pa.large_binary())
        ]
        return pa.array(hashes, pa.int64())

    texts_df = select_texts(docs, F.col("doc_id").cast("bigint"))
    return texts_df.select("doc_id", simhash("text").alias("fingerprint"))


def cluster_by_simhash(docs: DataFrame, width: int = 5, radius: int = 3) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance ``radius``.

    Returns the rows of :func:`fingerprints` with a ``component_id``, the smallest id in the
    connected component. To deduplicate, keep the rows where it equals ``doc_id``.

    Null and blank texts have fingerprint 0 and are clustered like any other. Long texts are not
    truncated, and a bit set in exactly half of the hashes is 0. Rows with a null id are dropped;
    rows with a duplicate id are all kept, each clustered by its own text. Other columns are
    ignored, and empty input yields an empty result.
    """
    if radius < 0:
        raise ValueError("the radius must not be negative")
    fingerprints_df = written(fingerprints(drop_null_ids(docs), width))
    distinct_df = written(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), _has_multiple_docs()
        )
    )
    components_df = connected_components(find_spanning_links(distinct_df, radius)).toDF(
        "fingerprint", "component"
    )
    clustered_df = written(
        distinct_df.join(components_df.hint("merge"), "fingerprint", "left")
        .where("shared OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_ids_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    component_ids_df = lookup(clustered_df, min_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints_df, component_ids_df, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_spanning_links(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Return ``left``, ``right`` edges with the same connectivity as all pairs within ``radius``.

    ``distinct_df`` must be materialized, with unique, non-null ``fingerprint`` values.
    """
    points = distinct_df.select("fingerprint")
    count = distinct_df.count()
    shard_size = min(max(count // (2 * cores(points)), LEAST_SHARD_SIZE), SHARD_SIZE)
    tree = _build_routing_tree(points, count, shard_size)
    broadcast_tree = broadcast_by_value(points.sparkSession, tree)
    num_shards = np.count_nonzero(tree.inner == 0)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _pack_shard_batches,
            _rebatch(_route_to_shards(broadcast_tree.value, batches, radius)),
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every shard owns at least its sampled fingerprints, and those sort before its probes.
        for (leaf, is_probe), entries in groupby(
            _unpack_shard_batches(batches), lambda entry: entry[:2]
        ):
            chunks = (chunk for chunk, in _rebatch(entry[2:] for entry in entries))
            if not is_probe:
                shard = _ShardIndex(
                    broadcast_tree.value, leaf, np.concatenate(list(chunks)), radius
                )
                yield shard.own_links()
            else:
                yield from (
                    edges for chunk in chunks for edges in shard.links_of(chunk)
                )

    routed_df = points.repartition(int(num_shards), "fingerprint").mapInArrow(
        route, "leaf int, is_visiting boolean, fingerprints array<bigint>"
    )
    partitioned_df = routed_df.repartitionById(len(tree.inner), "leaf")
    return partitioned_df.sortWithinPartitions("leaf", "is_visiting").mapInArrow(
        search, _LINKS_SCHEMA
    )


class _ShardIndex:
    """The subtree under one routing tree leaf, with the connected components of its fingerprints."""

    def __init__(
        self, top: VantageTree, leaf: int, local_points: np.ndarray, radius: int
    ):
        self._top = top
        self._path = top.path(leaf)
        self._radius = radius
        self._points = np.sort(local_points)
        self._tree = VantageTree.of(self._points, LEAF_SIZE, len(self._path) - 1)
        self._roots = np.arange(len(local_points))
        for pairs in _rebatch(
            self._tree.pairs(self._points, np.zeros_like(local_points), radius)
        ):
            self._roots = merge_components(self._roots, *pairs)

    def own_links(self) -> pa.RecordBatch:
        """Return an edge from each non-root fingerprint in the shard to its component's root."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return _to_link_batch(
            self._points[non_roots], self._points[self._roots[non_roots]]
        )

    def links_of(self, probes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield edges from each probe to the root of every component it matches within the radius."""
        lower_bounds = self._top.gaps_along(self._path, probes)
        for probe_rows, neighbor_rows in _rebatch(
            self._tree.pairs(probes, lower_bounds, self._radius)
        ):
            edge_keys = np.unique(
                probe_rows * len(self._points) + self._roots[neighbor_rows]
            )
            yield _to_link_batch(
                probes[edge_keys // len(self._points)],
                self._points[edge_keys % len(self._points)],
            )


def _has_multiple_docs() -> Column:
    return (F.min("doc_id") < F.max("doc_id")).alias("shared")


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(width, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def _build_routing_tree(points: DataFrame, count: int, shard_size: int) -> VantageTree:
    sample_modulus = max(shard_size // SAMPLE_PER_SHARD, count // MAX_SAMPLE + 1)
    sample = points.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    ).toArrow()
    return VantageTree.of(
        np.sort(_as_uint64(sample[0])), SAMPLE_PER_SHARD
    ).without_points()


def _route_to_shards(
    top: VantageTree, batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (fingerprint, leaf, is_probe) arrays covering every shard a fingerprint must search."""
    for batch in batches:
        points = _as_uint64(batch["fingerprint"])
        for rows, leaves, lower_bounds in top.reach(
            points, np.zeros_like(points), radius
        ):
            yield points[rows], leaves, lower_bounds > 0


def _pack_shard_batches(visits: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    """Pack each shard's own fingerprints into one row and its probes into another."""
    order = np.argsort(2 * visits[1] + visits[2])
    points, leaves, is_probe = (column[order] for column in visits)
    group_starts = run_starts(leaves, is_probe)
    fingerprint_lists = to_lists(
        points.view(np.int64), np.diff(group_starts, append=len(points))
    )
    return pa.record_batch(
        [
            leaves[group_starts].astype(np.int32),
            is_probe[group_starts],
            fingerprint_lists,
        ],
        ["leaf", "is_visiting", "fingerprints"],
    )


def _unpack_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Yield (leaf, is_probe, fingerprints) for each run of rows with the same leaf and probe flag."""
    for batch in batches:
        leaves, is_probe = (np.asarray(batch[name]) for name in ("leaf", "is_visiting"))
        for start, end in pairwise([*run_starts(leaves, is_probe), len(batch)]):
            points = _as_uint64(batch["fingerprints"][start:end].flatten())
            yield int(leaves[start]), bool(is_probe[start]), points


def _rebatch(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate column chunks into batches of at least STEP_SIZE rows, except for the last."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= STEP_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_rows = [], 0
    if num_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _to_link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"left": left.view(np.int64), "right": right.view(np.int64)})
