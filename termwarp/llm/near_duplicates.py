"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

A tree over the whole corpus would not fit in one task, so prefix filtering first partitions the
documents into cells without missing any pair. Two similar sets share one of their rarest shingles;
each such shingle maps to the cell named by the smallest id that has it, and a document is
replicated to the cells of its rarest shingles. Most documents have enough unique shingles to be
pruned entirely. Within a cell, the tree generates candidate pairs and bitmaps verify them.
Identical sets are deduplicated before the join, large cells are split into bounded tiles, and pairs
are never shuffled out of their tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import total
from termwarp.kernels.linking import merge_components
from termwarp.kernels.ragged import (
    Ragged,
    list_lengths,
    offsets,
    concat_ranges,
    to_lists,
)
from termwarp.llm.frames import drop_null_ids, written
from termwarp.llm.kernels.count_tree import (
    CountTree,
    IntersectionCounter,
    meets_similarity_threshold,
)
from termwarp.llm.kernels.lists import group_by_shard, flat
from termwarp.llm.kernels.words import (
    ROW_BYTES,
    bucket,
    hash_lowercase_words,
    mix64,
    row_sums,
    hashed_shingle_sets,
)
from termwarp.operators.components import connected_components
from termwarp.plans.joins import broadcast_if_small, lookup, stage_with_size

BLOCK_BYTES = 4 << 20
# One side of a tile holds about this many shingles or this many sets, whichever is reached first.
TILE_SHINGLES = 300_000
TILE_SETS = 1_500
# Minimum tile size when splitting a skewed cell towards one tile per shuffle partition.
MIN_SETS_PER_TILE = 100

_DOC_FREQUENCIES_SCHEMA = (
    "block bigint, shard bigint, shingle array<int>, holders array<int>"
)
_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, n_rows bigint, n_shingles bigint, digest binary,"
    " rarest array<bigint>, shingles array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per document with
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other documents it matches) and ``n_rows`` (the number of rows with
    its id). If ``count_links`` is false, ``n_links`` is omitted, and the same components are much
    cheaper to compute when a text has very many near duplicates.

    A text with fewer than ``width`` words is one shingle; a null or blank text has no shingles and
    no matches. Long texts are not truncated, and the threshold is inclusive. Rows with a null id
    are dropped, rows with duplicate ids become one document with their maximum text, and other
    columns are ignored. Empty input returns no rows. Shingles are compared by 64-bit hash.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and the width must be positive"
        )
    rational_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets_df = written(_sets(drop_null_ids(docs), width, rational_threshold))
    distinct_df = written(
        sets_df.where("size(rarest) > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    components_df = _link_similar_sets(
        sets_df.join(distinct_df.drop("digest"), "doc_id"),
        rational_threshold,
        count_links,
    )
    digest_clusters_df = distinct_df.join(components_df, "doc_id", "left").select(
        "digest",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.expr("coalesce(links, 0) + copies - 1 AS n_links"),
    )
    doc_digests_df = sets_df.select("doc_id", "n_shingles", "n_rows", "digest")
    clusters_df = lookup(
        doc_digests_df, digest_clusters_df.where("n_links > 0"), ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_rows",
    )
    return clusters_df if count_links else clusters_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row, with the smallest id, per :func:`cluster_near_duplicates` cluster."""
    clusters_df = cluster_near_duplicates(docs, width, threshold, count_links=False)
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = clusters_df.where(~is_canonical | (F.col("n_rows") > 1)).select(
        "doc_id", is_canonical.alias("kept")
    )
    duplicates = stage_with_size(duplicates, repeated=F.count_if("kept"))
    unique_df = drop_null_ids(docs).join(
        broadcast_if_small(duplicates), "doc_id", "left_anti"
    )
    if not duplicates.facts["repeated"]:
        return unique_df.to(docs.schema)
    duplicate_id_df = docs.join(
        broadcast_if_small(duplicates).where("kept"), "doc_id", "left_semi"
    )
    nested_df = duplicate_id_df.select(
        "doc_id", F.struct("text").alias("text"), F.struct("*").alias("row")
    )
    deduplicated_df = nested_df.groupBy("doc_id").agg(
        F.max_by("row", "text").alias("row")
    )
    return deduplicated_df.select("row.*").unionByName(unique_df)


def _sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's shingle count and digest, plus its shingles if it may have a match."""
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes, n_duplicate_ids = texts_df.select(
        total(F.octet_length("text").cast("bigint") + ROW_BYTES),
        F.count("*") - F.count_distinct("doc_id"),
    ).first()
    if n_duplicate_ids:
        texts_df = texts_df.groupBy("doc_id").agg(
            F.max("text").alias("text"), F.count("*").alias("n_rows")
        )
    else:
        texts_df = texts_df.withColumn("n_rows", F.lit(1).cast("bigint"))
    counter = _ShingleFrequencyCounter(width, threshold, total_bytes // BLOCK_BYTES + 1)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(counter.blocks)).alias("block")
    blocks = texts_df.select("*", block).groupBy("block")

    partial_counts_df = blocks.applyInArrow(
        lambda block: counter.count(block), _DOC_FREQUENCIES_SCHEMA
    )
    totals = (
        partial_counts_df.groupBy("shard")
        .applyInArrow(_aggregate_shared_shingles, _DOC_FREQUENCIES_SCHEMA)
        .groupBy("block")
    )
    return blocks.cogroup(totals).applyInArrow(
        lambda block, freqs: counter.describe(block, freqs), _SHINGLE_SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """Computes shingle document frequencies, from which each block selects its rarest shingles.

    Each block pre-aggregates to one count per shingle and gets back totals only for shared ones.
    There are as many shards as blocks, and within a shard a shingle is keyed by the low 32 bits of
    its hash. Collisions may inflate a count, which adds work but never loses a match.
    """

    width: int
    threshold: Fraction
    blocks: int

    def count(self, block: pa.Table) -> pa.Table:
        keys, counts = np.unique(self._keys(self._read(block)[2]), return_counts=True)
        columns = {"shingle": keys.astype(np.int32), "holders": counts.astype(np.int32)}
        return pa.table(
            group_by_shard(block["block"][0].as_py(), keys >> 32, **columns)
        )

    def describe(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        ids, row_counts, sets = self._read(block)
        doc_freqs = _lookup_doc_frequencies(self._keys(sets), totals)
        # Prefix filter: a match lacks at most this many shingles, so it overlaps any longer prefix.
        max_missing = (
            sets.lengths
            * (1 - self.threshold).numerator
            // (1 - self.threshold).denominator
        )
        unique_counts = row_sums((doc_freqs == 1).astype(np.int64), sets.lengths)
        probe_counts = np.where(
            sets.lengths > 0, np.maximum(max_missing + 1 - unique_counts, 0), 0
        )

        sizes = np.where(probe_counts > 0, sets.lengths, 0)
        indices = concat_ranges(sets.starts, sizes)
        shingles = sets.values[indices].view(np.int64)
        rarity_order = np.lexsort(
            (doc_freqs[indices], np.repeat(np.arange(len(ids)), sizes))
        )
        rarest = shingles[
            rarity_order[
                concat_ranges(offsets(sizes)[:-1] + unique_counts, probe_counts)
            ]
        ]
        checksums = [
            row_sums(hashes, sets.lengths)
            for hashes in (sets.values, mix64(sets.values))
        ]
        return pa.table(
            {
                "doc_id": ids,
                "n_rows": row_counts,
                "n_shingles": sets.lengths,
                "digest": np.column_stack(checksums).view("V16").ravel().tolist(),
                "rarest": to_lists(rarest, probe_counts),
                "shingles": to_lists(shingles, sizes),
            }
        )

    def _read(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return a block's document ids, the row count per id, and the shingle sets."""
        sets = hashed_shingle_sets(
            hash_lowercase_words(block["text"].combine_chunks()), self.width
        )
        return block["doc_id"].to_numpy(), block["n_rows"].to_numpy(), sets

    def _keys(self, sets: Ragged) -> np.ndarray:
        return _pack_shingle_key(bucket(sets.values, self.blocks), sets.values)


def _pack_shingle_key(shards: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shards << 32 | shingles.astype(np.uint32)


def _aggregate_shared_shingles(reports: pa.Table) -> pa.Table:
    """Sum one shard's partial counts and return, per block, the shingles with a total above 1.

    Totals are only used to sort shingles by rarity, so they can safely be clamped to 32 bits.
    """
    shingles, counts = flat(reports, "shingle", "holders")
    codes = pc.dictionary_encode(shingles).indices.to_numpy()
    totals = np.minimum(np.bincount(codes, counts), np.iinfo(np.int32).max)[codes]
    is_shared = totals > 1
    sizes = row_sums(is_shared.astype(np.int64), list_lengths(reports["shingle"]))
    list_columns = (
        to_lists(column[is_shared].astype(np.int32), sizes)
        for column in (shingles, totals)
    )
    result = pa.table(
        [reports["block"], reports["shard"], *list_columns], reports.column_names
    )
    return result.filter(sizes > 0)


def _lookup_doc_frequencies(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each key's document frequency in the block's shared shingles, defaulting to 1."""
    shingles, counts = flat(totals, "shingle", "holders")
    shards = np.repeat(totals["shard"].to_numpy(), list_lengths(totals["shingle"]))
    indices = pc.index_in(
        keys, pa.array(_pack_shingle_key(shards, shingles))
    ).fill_null(-1)
    return np.append(counts, 1)[indices.to_numpy()]


def _replicate_to_cells(chosen: DataFrame) -> DataFrame:
    """Return one row for each shingle set and each ``cell`` it is assigned to."""
    probes_df = chosen.select(
        "doc_id", "n_shingles", F.explode("rarest").alias("shingle")
    )
    shingle_cells_df = probes_df.groupBy("shingle").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("n")
    )
    doc_cells_df = written(
        lookup(probes_df, shingle_cells_df.where("n > 1").drop("n"), ["shingle"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_set("cell").alias("cells"))
    )
    return doc_cells_df.select("doc_id", "n_shingles", F.explode("cells").alias("cell"))


def _link_similar_sets(
    chosen: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """Return the ``component_id`` of each matched set and the number of ``links`` found for it.

    A skewed cell is salted into parts, and each part is joined with the first ``meets`` parts.
    Counting links requires joining all pairs of parts. Otherwise, a first pass joins every part
    with the first one, which connects most of a near-duplicate cluster, and a second pass compares
    only the sets outside the cell's largest component against the whole cell.
    """
    assignments_df = _replicate_to_cells(chosen)
    skewed_cells = stage_with_size(
        assignments_df.groupBy("cell")
        .agg(_parts(assignments_df).alias("parts"))
        .where("parts > 1")
    )
    salted_df = lookup(
        assignments_df,
        skewed_cells.frame,
        ["cell"],
        "left",
        skewed_cells.facts["bytes"],
    )
    salted_df = salted_df.fillna({"parts": 1}).withColumn(
        "part", _salt_partition("parts")
    )
    n_parts_to_join = (
        F.col("parts") if count_links else F.expr("if(part = 0, parts, 1)")
    )
    matches_df = written(
        _join_tiles(chosen, salted_df.withColumn("meets", n_parts_to_join), threshold)
    )
    if count_links or not skewed_cells.rows:
        return _merge_tile_components(matches_df)

    labeled_df = written(
        salted_df.where("parts > 1").join(
            _merge_tile_components(matches_df), "doc_id", "left"
        )
    )
    component_sizes_df = (
        labeled_df.dropna(subset="component_id").groupBy("cell", "component_id").count()
    )
    largest_df = component_sizes_df.groupBy("cell").agg(
        F.max_by("component_id", "count").alias("largest")
    )
    is_in_largest = F.expr("(component_id = largest) IS TRUE")
    labeled_df = lookup(labeled_df.drop("parts"), largest_df, ["cell"], "left")
    part_counts_df = labeled_df.groupBy("cell").agg(
        _parts(assignments_df, ~is_in_largest).alias("open"),
        _parts(assignments_df, is_in_largest).alias("settled"),
    )
    tiling_cols = {
        "part": F.when(
            is_in_largest, F.col("open") + _salt_partition("settled")
        ).otherwise(_salt_partition("open")),
        "meets": F.col("open") + F.when(is_in_largest, 0).otherwise(F.col("settled")),
    }
    second_pass_df = lookup(
        labeled_df, part_counts_df.where("open > 0"), ["cell"]
    ).withColumns(tiling_cols)
    return _merge_tile_components(
        matches_df.union(written(_join_tiles(chosen, second_pass_df, threshold)))
    )


def _parts(visits: DataFrame, condition: Column | bool = True) -> Column:
    """Build an aggregate for the number of parts needed by a cell's sets matching ``condition``."""
    sizes = F.when(F.lit(condition), F.col("n_shingles"))
    n_partitions = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_for_parallelism = F.least(
        F.count(sizes) / MIN_SETS_PER_TILE, F.lit(isqrt(2 * n_partitions))
    )
    n_parts = F.greatest(
        F.sum(sizes) / TILE_SHINGLES, F.count(sizes) / TILE_SETS, parts_for_parallelism
    )
    return F.least(F.ceil(n_parts), F.count(sizes))


def _salt_partition(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "cell"), parts)


def _join_tiles(chosen: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, per matched set and tile, its ``links`` and the smallest id in its local component.

    Two sets that share several cells are compared only in the first of those cells.
    """
    doc_assignments_df = visits.groupBy("doc_id").agg(
        F.collect_list(F.struct("cell", "part", "meets")).alias("visits")
    )
    tile_rows_df = (
        chosen.select("doc_id", "copies", "shingles")
        .join(doc_assignments_df, "doc_id")
        .select("*", F.inline("visits"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .selectExpr(
            "cell",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
            "part > other AS across",
            "doc_id",
            "copies",
            "shingles",
            "filter(visits.cell, visited -> visited < cell) AS earlier",
        )
    )
    # Assign a cell's tiles round-robin, since hash partitioning would put several in one task.
    n_partitions = int(
        tile_rows_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_id = F.expr(
        f"int(pmod(hash(cell) + high * (high + 1) div 2 + low, {n_partitions}))"
    )
    partitioned_df = tile_rows_df.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return partitioned_df.groupBy("task", "cell", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, threshold),
        "doc_id bigint, root bigint, links bigint",
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = Ragged.of(tile["shingles"])
    sets = Ragged(sets.values.view(np.uint64), sets.starts, sets.lengths)
    is_right_side = tile["across"].to_numpy()
    left_tree = right_tree = CountTree.of(sets, np.flatnonzero(~is_right_side))
    if tile["low"][0] != tile["high"][0]:
        right_tree = CountTree.of(sets, np.flatnonzero(is_right_side))

    shingle_overlap = IntersectionCounter(sets)
    earlier_cell_overlap = IntersectionCounter(Ragged.of(tile["earlier"]))
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for left, right in left_tree.join(right_tree, threshold):
        is_new_pair = earlier_cell_overlap.between(left, right) == 0
        left = left[is_new_pair]
        right = right[is_new_pair]
        size_sums = sets.lengths[left] + sets.lengths[right]
        is_similar = meets_similarity_threshold(
            shingle_overlap.between(left, right), size_sums, threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = merge_components(roots, left, right)
    has_links = link_counts > 0
    return pa.table(
        {
            "doc_id": ids[has_links],
            "root": ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _merge_tile_components(matches_df: DataFrame) -> DataFrame:
    """Merge per-tile results into each matched set's total ``links`` and global ``component_id``."""
    nodes_df = written(
        matches_df.groupBy("doc_id").agg(
            F.min("root").alias("node"), F.sum("links").alias("links")
        )
    )
    edges_df = (
        matches_df.join(nodes_df, "doc_id")
        .selectExpr("root AS left", "node AS right")
        .distinct()
    )
    components_df = written(connected_components(edges_df))
    component_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    node_labels_df = lookup(components_df, component_ids_df, ["component"]).drop(
        "component"
    )
    return lookup(nodes_df, node_labels_df, ["node"], "left").select(
        "doc_id", "links", F.coalesce("component_id", "node").alias("component_id")
    )
