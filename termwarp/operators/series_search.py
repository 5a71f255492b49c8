"""Exact nearest-neighbour search and similarity joins over series under DTW distance.

Series have ``id`` and non-empty ``points``. A query probes only the zones near its own value range,
and within a tile, lower bounds prune most of the remaining pairs. Duplicates are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwarp.functions.dtw import round_for_ranking
from termwarp.kernels.bounds import (
    SeriesSummaries,
    coarse_lower_bounds,
    summary_dissimilarity,
    find_pairs_within_limits,
    widen_limits,
)
from termwarp.kernels.linking import merge_components
from termwarp.kernels.ragged import Ragged, top_k_per_row
from termwarp.kernels.warping import TIE_DECIMALS
from termwarp.operators.components import connected_components
from termwarp.operators.series_zones import SeriesZones
from termwarp.plans.copies import DuplicateGroups, limit_duplicates
from termwarp.plans.joins import broadcast_if_small, lookup, stage_with_size
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import checkpoint, run_concurrently, checkpoint_with_metrics
from termwarp.plans.tiling import TiledJoin

LINKS_PER_STEP = 4_096


def nearest_series(queries: DataFrame, collection: DataFrame, k: int) -> DataFrame:
    """Replace each query's ``points`` with ``neighbors``: (distance, id, label) of the k nearest.

    The collection must also have a ``label``. A first pass over each query's own zone gives an upper
    bound on its k-th neighbour's distance, and a second searches the other zones within that bound.
    """
    query_groups, examples = run_concurrently(
        queries.sparkSession,
        lambda: DuplicateGroups.of(queries, ["points"]),
        lambda: checkpoint_with_metrics(
            limit_duplicates(collection, ["points"], k), **SeriesZones.facts()
        ),
    )
    zones = SeriesZones.of(examples)
    schema = StructType.fromDDL("digest binary, distance double, id bigint")
    schema.add("label", collection.schema["label"].dataType)

    def search_zones(probes: DataFrame, zone_ids: Column) -> DataFrame:
        tiles = zones.tiles(
            probes.select("digest", "points", "limit"), zone_ids, examples.frame
        )
        return tiles.apply(partial(_find_nearest_in_tile, k=k), schema)

    def keep_top_k(matches: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches, ["digest"], [round_for_ranking(F.col("distance")), "id"], k
        )

    probes = query_groups.distinct.frame
    first_pass = stage_with_size(
        keep_top_k(
            search_zones(probes.withColumn("limit", F.lit(inf)), zones.likeliest())
        )
    )
    kth_match = broadcast_if_small(first_pass).where(F.col("rank") == k)
    bounded = probes.join(
        kth_match.select("digest", F.col("distance").alias("limit")), "digest", "left"
    )
    other_zones = F.array_except(zones.within_limit(), zones.likeliest())
    second_pass = search_zones(checkpoint(bounded.fillna({"limit": inf})), other_zones)
    ranked = keep_top_k(first_pass.frame.drop("rank").unionByName(second_pass))
    entry = F.struct("rank", F.struct("distance", "id", "label").alias("match"))
    neighbors = ranked.groupBy("digest").agg(
        F.sort_array(F.collect_list(entry)).alias("neighbors")
    )
    results = query_groups.attach(neighbors).drop("points")
    return results.withColumn("neighbors", F.coalesce("neighbors.match", F.array()))


def nearest_other_series(
    queries: DataFrame, collection: DataFrame, k: int
) -> DataFrame:
    """Like :func:`nearest_series` without labels, but a query never matches its own ``id``."""
    results = nearest_series(queries, collection.withColumn("label", F.lit(0)), k + 1)
    without_self = F.filter("neighbors", lambda neighbor: neighbor.id != F.col("id"))
    return results.withColumn("neighbors", F.slice(without_self, 1, k))


def _build_outlines(*blocks: pa.Table) -> Iterator[SeriesSummaries]:
    return (SeriesSummaries(Ragged.of(block["points"])) for block in blocks)


def _find_nearest_in_tile(
    queries: pa.Table, examples: pa.Table, k: int
) -> Iterator[dict]:
    """Evaluate each query's candidates best-first, tightening its limit as matches are found."""
    a, b = _build_outlines(queries, examples)
    ids = examples["id"].to_numpy()
    limits = queries["limit"].to_numpy().copy()
    bounds = coarse_lower_bounds(a, b, limits)
    i, j = np.nonzero(bounds <= widen_limits(limits)[:, None])
    j = j[np.lexsort((bounds[i, j] + summary_dissimilarity(a, b, i, j), i))]
    # A query that already has a finite limit gains little from the first, small batches.
    ranks = np.arange(len(i)) - np.searchsorted(i, i) + 8 * k * np.isfinite(limits)[i]
    bounds = bounds[i, j]
    rows = np.empty(0, int)
    columns = np.empty(0, int)
    distances = np.empty(0)
    start, stop = 0, k
    while start <= ranks.max(initial=-1):
        in_batch = (
            (ranks >= start) & (ranks < stop) & (bounds <= widen_limits(limits)[i])
        )
        matches = find_pairs_within_limits(a, b, i[in_batch], j[in_batch], limits)
        rows, columns, distances = map(
            np.concatenate, zip((rows, columns, distances), matches)
        )
        top_k = top_k_per_row(rows, k, np.round(distances, TIE_DECIMALS), ids[columns])
        rows = rows[top_k]
        columns = columns[top_k]
        distances = distances[top_k]
        rows_with_k = np.flatnonzero(np.bincount(rows, minlength=len(queries)) == k)
        limits[rows_with_k] = distances[np.searchsorted(rows, rows_with_k) + k - 1]
        start, stop = stop, stop * 8
    yield {
        "digest": queries["digest"].take(rows),
        "distance": distances,
        "id": ids[columns],
        "label": examples["label"].take(columns),
    }


def _build_self_join_tiles(
    series: DataFrame, limit: float
) -> tuple[DuplicateGroups, TiledJoin]:
    duplicates = DuplicateGroups.of(series, ["points"], **SeriesZones.facts())
    zones = SeriesZones.of(duplicates.distinct)
    distinct = duplicates.distinct.frame.drop("copies")
    probes = distinct.withColumn("limit", F.lit(limit))
    return duplicates, zones.tiles(probes, zones.within_limit(), distinct)


class _TileCandidatePairs:
    """A tile's pairs that pass the lower-bound filter, restricted to left id < right id."""

    def __init__(self, left: pa.Table, right: pa.Table, limit: float):
        self._sides = tuple(_build_outlines(left, right))
        self._limit = limit
        is_candidate = coarse_lower_bounds(*self._sides, limit) <= widen_limits(limit)
        is_ordered = left["id"].to_numpy()[:, None] < right["id"].to_numpy()
        self.rows, self.columns = np.nonzero(is_candidate & is_ordered)

    def close(self, indices: np.ndarray | slice) -> tuple[np.ndarray, ...]:
        """Return (row, column, distance) for the selected candidates that are within the limit."""
        limits = np.full(len(self._sides[0].series), self._limit)
        matches = find_pairs_within_limits(
            *self._sides, self.rows[indices], self.columns[indices], limits
        )
        is_close = np.round(matches[2], TIE_DECIMALS) <= self._limit
        return tuple(column[is_close] for column in matches)


def _find_pairs_in_tile(
    left: pa.Table, right: pa.Table, limit: float
) -> Iterator[dict]:
    rows, columns, distances = _TileCandidatePairs(left, right, limit).close(
        slice(None)
    )
    left_digests = left["digest"].take(rows)
    right_digests = right["digest"].take(columns)
    yield {"one": left_digests, "other": right_digests, "distance": distances}


def close_pairs(series: DataFrame, limit: float) -> DataFrame:
    """Return all pairs ``left_id < right_id`` whose ``distance`` is at most ``limit``."""
    duplicates, tiles = _build_self_join_tiles(series, limit)
    schema = StructType.fromDDL("one binary, other binary, distance double")
    distinct_pairs = checkpoint(
        tiles.apply(partial(_find_pairs_in_tile, limit=limit), schema)
    )
    self_pairs = duplicates.distinct.frame.where(F.col("copies") > 1).select(
        "digest", "digest", F.lit(0.0)
    )
    pairs = distinct_pairs.union(self_pairs).withColumn(
        "is_equal", F.col("one") == F.col("other")
    )
    expanded = duplicates.expand(
        duplicates.expand(pairs, "one", "one_id"), "other", "other_id"
    )
    return expanded.where(
        ~F.col("is_equal") | (F.col("one_id") < F.col("other_id"))
    ).select(
        F.least("one_id", "other_id").alias("left_id"),
        F.greatest("one_id", "other_id").alias("right_id"),
        "distance",
    )


def _build_tile_spanning_forest(
    left: pa.Table, right: pa.Table, limit: float
) -> Iterator[dict]:
    """Yield a spanning forest of a tile's close pairs, skipping pairs that are already connected."""
    pairs = _TileCandidatePairs(left, right, limit)
    ids, nodes = np.unique(
        np.concatenate([left["id"], right["id"]]), return_inverse=True
    )
    row_nodes, column_nodes = np.split(nodes, [len(left)])
    roots = np.arange(len(ids))
    pending = np.random.default_rng(0).permutation(len(pairs.rows))
    batch_size = LINKS_PER_STEP
    while len(pending):
        rows, columns, _ = pairs.close(pending[:batch_size])
        roots = merge_components(roots, row_nodes[rows], column_nodes[columns])
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
        endpoints = row_nodes[pairs.rows[pending]], column_nodes[pairs.columns[pending]]
        pending = pending[roots[endpoints[0]] != roots[endpoints[1]]]
    is_child = roots != np.arange(len(ids))
    yield {"left": ids[is_child], "right": ids[roots[is_child]]}


def cluster_series(series: DataFrame, limit: float) -> DataFrame:
    """Return each ``id`` with the smallest id and size of its connected component of close pairs.

    Duplicates are not expanded into pairs, and the pairs within a component are never materialized.
    """
    duplicates, tiles = _build_self_join_tiles(series, limit)
    schema = StructType.fromDDL("left bigint, right bigint")
    components = connected_components(
        tiles.apply(partial(_build_tile_spanning_forest, limit=limit), schema)
    )
    distinct = duplicates.distinct.frame.select(
        "digest", F.col("id").alias("node"), "copies"
    )
    assignments = checkpoint(
        distinct.join(components.hint("merge"), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = assignments.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("copies").alias("group_size")
    )
    results = lookup(assignments.select("digest", "component"), clusters, ["component"])
    return duplicates.attach(results).select("id", "group_id", "group_size")
