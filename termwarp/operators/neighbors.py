"""Exact and LSH-based k-nearest-neighbour search over term sets by Jaccard distance.

Queries are deduplicated, and only the first k of any identical examples are kept. Small query sets
are broadcast to the example partitions; larger ones are joined in tiles of bounded size. Each task
maintains the top k matches per query while streaming blocks of examples, and a grouped top-k merges
the results of a few tasks. Pairs are never materialized as rows, so the disk usage of a large
search is proportional to its input.

When both sides are large, the examples are partitioned into zones by content and size, and each
query searches its own zone first. This gives an upper bound on the k-th distance, which is used to
prune zones and to filter the matches from other tiles. In the largest searches, a query with too
few LSH candidates gets an initial bound from the examples sharing its longest band prefixes.

A join on terms would not speed up the exact search: the k-th neighbour of a text is usually so
distant that even the best prefix filter keeps half of all pairs, each at many times the cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cached_property, partial, reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from termwarp.functions.voting import majority_vote, tally
from termwarp.kernels.bitmaps import Matches, iter_nearest_batches, find_nearest_sets
from termwarp.kernels.candidates import (
    filter_by_buckets,
    nearest_candidates,
    filter_by_shared_bucket,
)
from termwarp.kernels.memory import release_memory
from termwarp.kernels.mutual import mutual_nearest
from termwarp.kernels.overlap import IntersectionCounts, possible_neighbors
from termwarp.kernels.ragged import Ragged, to_struct_lists
from termwarp.kernels.shortlists import TopKMatches
from termwarp.operators.forest import find_forest_matches
from termwarp.operators.set_zones import SetZones, ZonePredicate
from termwarp.plans.copies import DuplicateGroups, compute_digest, limit_duplicates
from termwarp.plans.joins import (
    broadcast_if_small,
    fits_broadcast,
    lookup,
    stage_with_size,
)
from termwarp.plans.ranking import with_cumulative_offset
from termwarp.plans.staging import (
    CheckpointedFrame,
    checkpoint,
    evaluate_once,
    run_concurrently,
    checkpoint_with_metrics,
)
from termwarp.plans.tiling import (
    TILE,
    Scan,
    JoinSide,
    BlockNestedLoopJoin,
    TiledJoin,
    coalesce_batches,
    plan_block_nested_loop_join,
    plan_tiled_cross_join,
    tile_buckets,
    tile_triangle,
)

DEFAULT_NUM_NEIGHBORS = 15
SETS_PER_BLOCK = 65_536
# Above this many queries, comparisons are expensive enough that balanced tiles justify a shuffle.
SCANNING_QUERIES = 32_768
# For up to this many queries, a bucket filter is pushed down to the scan of a stored index.
MAX_SEEK_QUERIES = 2_048
# With fewer blocks of examples than this, a second pass costs more than its pruning saves.
BOUNDED_BLOCKS = 16
# An LSH forest costs about 30,000 pair comparisons per row, so it is built only when that is a
# small fraction of the total work.
FOREST_PAIRS_PER_ROW = 2_000_000
# Up to this many pairs, or possible query-zone combinations, rows are shuffled to their tiles.
# Larger searches use a block nested loop join over blocks that are stored once.
SHUFFLED_PAIRS, SHUFFLED_VISITS = 1 << 32, 1 << 21
# Limits the queries per block nested loop join task so that it buffers about this many matches.
MAX_BUFFERED_MATCHES = 3 << 19
# Each block nested loop join grows the plan, so only this many of the largest groups get their own.
MAX_SWEEP_GROUPS = 64
# Buckets count as skewed if two distinct queries share more than this many of them on average.
SKEW_SHARE_THRESHOLD = 0.01


class NeighborSearch:
    """Reusable nearest-neighbour search over examples with ``id``, ``label`` and ``codes``.

    Queries have ``id`` and ``codes``. In the result, ``codes`` is replaced by ``neighbors``: a list
    of (distance, id, label) sorted by distance, then id. The distance between two empty sets is 0.
    With ``within``, a query is compared only to examples with the same values in those columns.
    ``entries`` optionally provides the stored output of :func:`build_bucket_index`.
    """

    def __init__(
        self,
        examples: DataFrame,
        k: int = DEFAULT_NUM_NEIGHBORS,
        within: Sequence[str] = (),
        entries: DataFrame | None = None,
    ):
        if k < 1:
            raise ValueError("k must be positive")
        self.k = k
        self._within = list(within)
        self._entries = entries
        self._values = [*within, "codes", *({"buckets"} & set(examples.columns))]
        self._all_examples = _with_empty_set_sentinel(examples).select(
            "id", "label", *self._values
        )
        self.match_schema = StructType.fromDDL(
            "digest binary, distance double, id bigint"
        ).add("label", examples.schema["label"].dataType)

    def exact(self, queries: DataFrame, keep_codes: bool = False) -> DataFrame:
        """Find the exact k nearest examples for each query, with no distance cutoff."""
        if self._within:
            query_groups, _ = self._group_with_examples(queries)
            results = self._nearest_within(query_groups.distinct)
        else:
            query_groups = self.group(queries)
            results = self._nearest_of_all(query_groups.distinct)
        return self._answer(query_groups, results, keep_codes)

    def improve(self, queries: DataFrame) -> DataFrame:
        """Run an exact search, keeping ``codes`` and merging with any existing ``neighbors``.

        Existing neighbours must be the k nearest from a disjoint set of examples. The examples are
        broadcast when small enough, which avoids a shuffle.
        """
        neighbors_type = ArrayType(StructType(self.match_schema.fields[1:]))
        previous = (
            F.col("neighbors")
            if "neighbors" in queries.columns
            else F.array().cast(neighbors_type)
        )
        queries = queries.withColumn("earlier", previous).drop("neighbors")
        if self._within or not fits_broadcast(self._examples.facts["bytes"]):
            results = self.exact(queries, keep_codes=True)
        else:
            block = (
                self._examples.frame.select("id", "label", "codes")
                .toArrow()
                .sort_by("id")
            )
            examples = queries.sparkSession.sparkContext.broadcast(block)
            k = self.k

            @F.arrow_udf(neighbors_type)
            def find_nearest(codes: pa.Array, limits: pa.Array) -> pa.Array:
                return _build_match_lists(codes, examples.value, k, limits.to_numpy())

            max_distance = F.coalesce(F.get("earlier", k - 1).distance, F.lit(1.0))
            results = queries.withColumn(
                "neighbors",
                evaluate_once(find_nearest(_codes_or_sentinel(), max_distance)),
            )
        top_k = F.slice(F.sort_array(F.concat("neighbors", "earlier")), 1, self.k)
        return results.withColumn("neighbors", top_k).drop("earlier")

    def approximate(self, queries: DataFrame) -> DataFrame:
        """Find the k nearest examples among those sharing one of the query's LSH ``buckets``.

        A query with fewer than k candidates falls back to exact search and has ``used_lsh`` false.
        No separate count is needed: a query has enough candidates iff its merged list has k items.
        """
        if self._within or "buckets" not in self._values:
            raise ValueError(
                "approximate search needs examples with buckets, and no 'within'"
            )
        query_groups = self.group(queries)
        probes = query_groups.distinct
        lsh_results = merge_matches(self._candidate_matches(probes), ["digest"], self.k)
        complete = stage_with_size(lsh_results.where(F.size("neighbors") == self.k))
        results = complete.frame.withColumn("used_lsh", F.lit(True))
        if complete.rows < probes.rows:
            remaining = probes.frame.join(
                broadcast_if_small(complete), "digest", "left_anti"
            )
            if fits_broadcast(probes.facts["bytes"]):
                remaining = replace(
                    probes, frame=remaining, rows=probes.rows - complete.rows
                )
            else:
                remaining = stage_with_size(remaining)
            fallback_results = self._nearest_of_all(remaining, is_fallback=True)
            results = results.unionByName(fallback_results, allowMissingColumns=True)
        return self._answer(query_groups, results).fillna({"used_lsh": False})

    def mutual(self) -> DataFrame:
        """For each example, find the k nearest examples sharing a code with it, including itself.

        For small tables, each pair of blocks is compared once and yields matches in both directions.
        Large tables use the exact search, whose distance bounds save more time and leave fewer
        matches to merge.
        """
        if self._within:
            raise ValueError("mutual search takes no 'within'")
        query_groups, examples = self._group_with_examples(
            self._all_examples.drop("label")
        )
        if self._examples.rows**2 > SHUFFLED_PAIRS:
            overlapping = F.filter("neighbors", lambda neighbor: neighbor.distance < 1)
            results = self._nearest_of_all(query_groups.distinct)
            return self._answer(
                query_groups, results.withColumn("neighbors", overlapping)
            )
        sets = examples.select(
            "id", "label", "codes", compute_digest(self._values).alias("digest")
        )
        tiles = tile_triangle(
            JoinSide(sets, ["id"]), self._examples.rows, SETS_PER_BLOCK
        )
        matches = tiles.apply(
            partial(_bidirectional_matches, k=self.k), self.match_schema
        )
        return self._answer(query_groups, merge_matches(matches, ["digest"], self.k))

    def group(self, queries: DataFrame) -> DuplicateGroups:
        """Group duplicate queries so that each is searched once."""
        return DuplicateGroups.of(_with_empty_set_sentinel(queries), self._values)

    def all_tiles(
        self,
        probes: CheckpointedFrame,
        extra_cols: Sequence[str] = (),
        lists_per_query: int = 1,
    ) -> TiledJoin | Scan | BlockNestedLoopJoin:
        """Plan a cross join of all examples with deduplicated queries that have size metrics.

        Blocks are sized to hold ``lists_per_query`` lists of k matches for each query.
        """
        left = probes.frame.select("digest", "codes", *extra_cols)
        columns = ["id", "label", "codes"]
        if _can_broadcast_scan(probes):
            return Scan(
                left, self._all_examples.select(*columns, *extra_cols), SETS_PER_BLOCK
            )
        sides = _sides(left, self._examples.frame.select(*columns, *extra_cols))
        row_counts = probes.rows, self._examples.rows
        if prod(row_counts) <= SHUFFLED_PAIRS:
            return plan_tiled_cross_join(*sides, *row_counts, SETS_PER_BLOCK)
        return plan_block_nested_loop_join(
            *sides, *row_counts, _sweep_block_sizes(lists_per_query * self.k)
        )

    def _candidate_matches(self, probes: CheckpointedFrame) -> DataFrame:
        """Match LSH candidates, broadcasting the queries if they fit and joining on bucket if not."""
        entries = self._entries
        examples = self._all_examples
        if not fits_broadcast(probes.facts["bytes"]):
            query_entries = _explode_buckets(
                probes.frame.select("digest", "codes", "buckets")
            )
            if skew_join := self._sweep_if_crowded(query_entries, probes.rows):
                kernel = partial(
                    _top_k_candidates_in_run, k=self.k, block=2 * SETS_PER_BLOCK
                )
                return skew_join.apply_to_runs(kernel, self.match_schema)
            example_entries = (
                _explode_buckets(self._examples.frame) if entries is None else entries
            )
            kernel = partial(_top_k_candidates_in_bundle, k=self.k)
            return _build_tiles(
                query_entries, example_entries, ["bucket"]
            ).apply_to_bundles(kernel, self.match_schema)
        if entries is not None and probes.rows <= MAX_SEEK_QUERIES:
            examples = _seek(entries, probes.frame).drop("bucket").distinct()
        scan = Scan(
            probes.frame.select("digest", "codes", "buckets"),
            examples,
            2 * SETS_PER_BLOCK,
        )
        return scan.apply(
            partial(_top_k_candidates_in_block, k=self.k), self.match_schema
        )

    def _sweep_if_crowded(
        self, query_entries: DataFrame, queries: int
    ) -> BlockNestedLoopJoin | None:
        """Plan a block nested loop join for a large search with skewed buckets, else return None.

        Tiling skewed buckets would replicate rows many times. The queries are stored in bucket
        order, so each task needs only a few of the examples it streams.
        """
        num_examples = self._all_examples.count()
        if queries * num_examples <= SHUFFLED_PAIRS:
            return None
        collisions = F.expr("sum(double(count) * (count - 1))")
        bucket_sizes = checkpoint_with_metrics(
            query_entries.groupBy("bucket").count(),
            entries=F.sum("count"),
            meetings=collisions,
        )
        if bucket_sizes.facts["meetings"] <= SKEW_SHARE_THRESHOLD * queries**2:
            return None
        offsets = with_cumulative_offset(
            bucket_sizes.frame, ["bucket"], "count", "start"
        )
        sides = _sides(lookup(query_entries, offsets, ["bucket"]), self._all_examples)
        num_entries = bucket_sizes.facts["entries"]
        positions = F.expr("start + pmod(xxhash64(digest), count)") / num_entries
        plan = plan_block_nested_loop_join(
            *sides,
            num_entries,
            num_examples,
            _sweep_block_sizes(self.k),
            left_places=positions,
        )
        return replace(plan, ranged=("bucket", "buckets"))

    def _nearest_within(self, probes: CheckpointedFrame) -> DataFrame:
        """Search by group, with a block nested loop join per large group and tiles for the rest."""
        group_key = F.xxhash64(*self._within)
        examples = self._examples
        frames = probes.frame.select("digest", "codes", *self._within), examples.frame
        is_large = probes.rows * examples.rows > SHUFFLED_PAIRS
        large_groups = _find_largest_groups(*frames, group_key) if is_large else []

        def plan_group_join(group_hash: int, *row_counts: int) -> BlockNestedLoopJoin:
            group_frames = (
                frame.where(group_key == group_hash).drop(*self._within)
                for frame in frames
            )
            return plan_block_nested_loop_join(
                *_sides(*group_frames), *row_counts, _sweep_block_sizes(self.k)
            )

        steps = [partial(plan_group_join, *row) for row in large_groups]
        if not large_groups or sum(row.queries for row in large_groups) < probes.rows:
            remaining = (
                frame.where(~group_key.isin([row.name for row in large_groups]))
                for frame in frames
            )
            steps.append(partial(_build_tiles, *remaining, self._within))
        plans = run_concurrently(probes.frame.sparkSession, *steps)
        return merge_matches(
            reduce(DataFrame.union, map(self._matches, plans)), ["digest"], self.k
        )

    def _nearest_of_all(
        self, probes: CheckpointedFrame, is_fallback: bool = False
    ) -> DataFrame:
        if (
            _can_broadcast_scan(probes)
            or self._examples.rows <= BOUNDED_BLOCKS * SETS_PER_BLOCK
        ):
            return self._nearest(self.all_tiles(probes))
        zones = self._zones
        row_counts = (probes.rows, self._examples.rows)
        zoned_examples = zones.placed.drop("buckets")

        def tighten_limits(queries: DataFrame, matches: DataFrame) -> DataFrame:
            """Add ``neighbors`` from the matches and lower ``limit`` to the k-th distance."""
            joined = queries.join(
                merge_matches(matches, ["digest"], self.k), "digest", "left"
            )
            kth_distance = F.get("neighbors", self.k - 1).distance
            return joined.withColumn("limit", F.least("limit", kth_distance))

        def match_by_zone(queries: DataFrame) -> DataFrame:
            return self._matches(_build_tiles(queries, zoned_examples, ["zone"]))

        initial_cols = F.lit(1.0).alias("limit"), zones.home().alias("zone")
        zoned_queries = checkpoint(
            probes.frame.select("digest", "codes", *initial_cols)
        )
        if is_fallback and prod(row_counts) > FOREST_PAIRS_PER_ROW * sum(row_counts):
            forest_matches = find_forest_matches(zoned_queries, zones.placed, self.k)
            zoned_queries = checkpoint(
                tighten_limits(zoned_queries, forest_matches).drop("neighbors")
            )
        if probes.rows * zones.count > SHUFFLED_VISITS:
            # Without a limit, each block of a zone returns k matches per query, so use few blocks.
            zone_sides = JoinSide(zoned_queries, ["digest"]), JoinSide(
                zoned_examples, ["id"]
            )
            tiles = tile_buckets(
                *zone_sides, ["zone"], SETS_PER_BLOCK, whole_blocks=True
            )
            first_pass = tighten_limits(zoned_queries, self._matches(tiles))
            sides = _sides(
                first_pass.select("digest", "codes", "limit"), zoned_examples
            )
            plan = plan_block_nested_loop_join(
                *sides, *row_counts, _sweep_block_sizes(self.k), zones.places()
            )
            return merge_matches(self._matches(plan, zones.reach()), ["digest"], self.k)
        first_pass = checkpoint(
            tighten_limits(zoned_queries, match_by_zone(zoned_queries))
        )
        other_zones = F.explode(F.array_remove(zones.within("limit"), F.col("zone")))
        cross_zone_queries = first_pass.drop("neighbors").withColumn(
            "zone", other_zones
        )
        all_matches = first_pass.select("digest", F.inline("neighbors")).unionByName(
            match_by_zone(cross_zone_queries)
        )
        return merge_matches(all_matches, ["digest"], self.k)

    @cached_property
    def _zones(self) -> SetZones:
        return SetZones(self._examples, SETS_PER_BLOCK)

    def _group_with_examples(
        self, queries: DataFrame
    ) -> tuple[DuplicateGroups, DataFrame]:
        steps = (lambda: self.group(queries)), (lambda: self._examples.frame)
        return tuple(run_concurrently(queries.sparkSession, *steps))

    @cached_property
    def _examples(self) -> CheckpointedFrame:
        return stage_with_size(
            limit_duplicates(self._all_examples, [*self._within, "codes"], self.k)
        )

    def _nearest(self, tiles: TiledJoin | Scan | BlockNestedLoopJoin) -> DataFrame:
        return merge_matches(self._matches(tiles), ["digest"], self.k)

    def _matches(
        self,
        tiles: TiledJoin | Scan | BlockNestedLoopJoin,
        reaches: ZonePredicate | None = None,
    ) -> DataFrame:
        kernel = partial(_top_k_matches_in_run, k=self.k, reaches=reaches)
        return tiles.apply_to_runs(kernel, self.match_schema)

    @staticmethod
    def _answer(
        query_groups: DuplicateGroups, results: DataFrame, keep_codes: bool = False
    ) -> DataFrame:
        joined = query_groups.attach(results).drop("buckets")
        original_codes = F.array_remove("codes", -1)
        joined = (
            joined.withColumn("codes", original_codes)
            if keep_codes
            else joined.drop("codes")
        )
        return joined.withColumn("neighbors", F.coalesce("neighbors", F.array()))


def build_bucket_index(examples: DataFrame, k: int) -> DataFrame:
    """Return one row per example and LSH bucket, sorted by bucket to enable data skipping."""
    return _explode_buckets(
        limit_duplicates(_with_empty_set_sentinel(examples), ["codes"], k)
    ).orderBy("bucket", "id")


def _seek(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Filter the index to the buckets of a small query set, using predicate pushdown."""
    buckets = {
        bucket
        for (query_buckets,) in probes.select("buckets").collect()
        for bucket in query_buckets
    }
    return entries.where(
        f"bucket IN ({', '.join(map('{}L'.format, sorted(buckets))) or 'NULL'})"
    )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.withColumn("bucket", F.explode("buckets"))


def _build_tiles(
    probes: DataFrame, examples: DataFrame, keys: Sequence[str]
) -> TiledJoin:
    return tile_buckets(
        JoinSide(probes, ["digest"]), JoinSide(examples, ["id"]), keys, SETS_PER_BLOCK
    )


def _sides(probes: DataFrame, examples: DataFrame) -> tuple[JoinSide, JoinSide]:
    return JoinSide(probes, ["digest"]), JoinSide(examples, ["id", "codes"])


def _find_largest_groups(
    probes: DataFrame, examples: DataFrame, group_key: Column
) -> list[Row]:
    """Return ``name`` and the ``queries`` and ``examples`` counts of the groups with most pairs."""
    query_counts, example_counts = (
        frame.groupBy(group_key).count() for frame in (probes, examples)
    )
    group_sizes = query_counts.toDF("name", "queries").join(
        example_counts.toDF("name", "examples"), "name"
    )
    num_pairs = F.col("queries").cast("double") * F.col("examples")
    return (
        group_sizes.where(num_pairs > SHUFFLED_PAIRS)
        .orderBy(num_pairs.desc())
        .take(MAX_SWEEP_GROUPS)
    )


def _sweep_block_sizes(matches_per_query: int) -> tuple[int, int]:
    return (
        min(SETS_PER_BLOCK, MAX_BUFFERED_MATCHES // matches_per_query + 1),
        SETS_PER_BLOCK,
    )


def _can_broadcast_scan(probes: CheckpointedFrame) -> bool:
    return probes.rows <= SCANNING_QUERIES and fits_broadcast(probes.facts["bytes"])


def _with_empty_set_sentinel(sets: DataFrame) -> DataFrame:
    """Give empty sets a sentinel code so that they match only each other."""
    return sets.withColumn("codes", _codes_or_sentinel())


def _codes_or_sentinel() -> Column:
    return F.expr("if(size(codes) > 0, codes, array(-1))")


def _build_match_lists(
    codes: pa.Array, examples: pa.Table, k: int, limits: np.ndarray
) -> pa.Array:
    matches = find_nearest_sets(
        Ragged.of(codes), Ragged.of(examples["codes"]), k, limits
    )
    order = np.argsort(matches[0])
    rows, columns, distances = (array[order] for array in matches)
    example_fields = {
        name: examples[name].combine_chunks().take(columns) for name in ("id", "label")
    }
    return to_struct_lists(
        {"distance": distances} | example_fields,
        np.bincount(rows, minlength=len(codes)),
    )


def _top_k_matches_in_run(
    queries: pa.Table,
    run: Iterable[pa.Table],
    k: int,
    reaches: ZonePredicate | None = None,
) -> Iterator[dict]:
    """Yield each query's top k matches in a run of blocks, pruning zones by ``reaches`` if given."""
    query_sets = Ragged.of(queries["codes"])
    rows = np.arange(len(queries))
    has_limits = "limit" in queries.column_names
    top_k = TopKMatches(
        queries["limit"].to_numpy() if has_limits else np.ones(len(queries)), k
    )
    for block in run:
        limits = top_k.tighten()
        if reaches:
            zones = block["zone"].unique().to_numpy()
            rows = np.flatnonzero(reaches(query_sets, limits, zones).any(axis=1))
        if len(rows):
            examples = possible_neighbors(block, k)
            release_memory()
            sets = query_sets.take(rows), Ragged.of(examples["codes"])
            for local_rows, columns, distances in iter_nearest_batches(
                *sets, k, limits[rows]
            ):
                top_k.add(examples, (rows[local_rows], columns, distances))
    for top_matches in top_k.best():
        yield build_shortlist_columns(queries, top_matches, top_matches["row"])


def _bidirectional_matches(left: pa.Table, right: pa.Table, k: int) -> Iterator[dict]:
    left = left.sort_by("id")
    right = right.sort_by("id")
    sets = Ragged.of(left["codes"]), Ragged.of(right["codes"])
    if left["id"].equals(right["id"]):
        overlaps = IntersectionCounts(*sets, k)
        match_batches = [
            overlaps.nearest(*strip, pad=False) for strip in overlaps.strips()
        ]
        yield build_match_columns(left, right, match_batches)
    else:
        forward, backward = mutual_nearest(*sets, k)
        yield build_match_columns(left, right, [forward])
        yield build_match_columns(right, left, [backward])


def _top_k_candidates_in_block(
    queries: pa.Table, examples: pa.Table, k: int
) -> Iterator[dict]:
    """Yield each query's top k LSH candidates in a block.

    With strict bands most rows share no bucket, so they are dropped before their codes are read.
    """
    examples = filter_by_shared_bucket(examples, queries)
    if len(examples):
        queries = filter_by_shared_bucket(queries, examples)
        examples = possible_neighbors(examples, k)
        yield build_match_columns(
            queries, examples, [nearest_candidates(queries, examples, k)]
        )


def _top_k_candidates_in_run(
    queries: pa.Table, run: Iterable[pa.Table], k: int, block: int
) -> Iterator[dict]:
    """Yield a run's top k matches in each query's ``bucket``, ``block`` candidates at a time."""
    buckets = queries["bucket"].unique()
    top_k = TopKMatches(np.ones(len(queries)), k)
    candidate_batches = (
        batch
        for table in run
        for batch in filter_by_buckets(table, buckets).to_batches()
    )
    for examples in map(
        partial(possible_neighbors, k=k), coalesce_batches(candidate_batches, block)
    ):
        top_k.add(
            examples, nearest_candidates(queries, examples, k, limits=top_k.tighten())
        )
    for top_matches in top_k.best():
        yield build_shortlist_columns(queries, top_matches, top_matches["row"])


def _top_k_candidates_in_bundle(
    queries: pa.Table, examples: pa.Table, k: int
) -> Iterator[dict]:
    examples = examples.sort_by("id")
    yield build_match_columns(
        queries, examples, [nearest_candidates(queries, examples, k, TILE)]
    )


def build_match_columns(
    queries: pa.Table, examples: pa.Table, match_batches: list[Matches]
) -> dict:
    """Build a tile's result columns from batches of (query index, example index, distance)."""
    rows, columns, distances = map(np.concatenate, zip(*match_batches))
    return {
        "digest": queries["digest"].take(rows),
        "distance": distances,
        "id": examples["id"].take(columns),
        "label": examples["label"].take(columns),
    }


def build_shortlist_columns(
    queries: pa.Table, top_matches: pa.Table, rows: pa.ChunkedArray | np.ndarray
) -> dict:
    """Build the result columns for top-k matches; ``rows`` holds each match's query index."""
    match_columns = {name: top_matches[name] for name in ("distance", "id", "label")}
    return {"digest": queries["digest"].take(rows), **match_columns}


def merge_matches(matches: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Collect the top k distinct matches per key into the sorted array ``neighbors``."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("distance", "id"))
    top_k = matches.withColumn("place", rank).where(F.col("place") <= k)
    neighbors = F.sort_array(F.collect_set(F.struct("distance", "id", "label")))
    return top_k.groupBy(*keys).agg(neighbors.alias("neighbors"))


def find_related_sets(
    sets: DataFrame, k: int = DEFAULT_NUM_NEIGHBORS, queries: DataFrame | None = None
) -> DataFrame:
    """Find the k nearest other sets sharing a term, for all ``sets`` or the subset ``queries``."""
    has_terms = F.size("codes") > 0
    search = NeighborSearch(sets.where(has_terms), k + 1)
    results = (
        search.mutual() if queries is None else search.exact(queries.where(has_terms))
    )
    related = F.filter(
        "neighbors",
        lambda neighbor: (neighbor.id != F.col("id")) & (neighbor.distance < 1),
    )
    return results.withColumn("neighbors", F.slice(related, 1, k))


def explode_neighbors(results: DataFrame) -> DataFrame:
    """Explode into 1-based ``rank``, ``neighbor_id``, ``distance`` and ``neighbor_label``."""
    exploded = results.select(
        "*", F.posexplode_outer("neighbors").alias("place", "neighbor")
    )
    return exploded.where("place IS NOT NULL").selectExpr(
        "* EXCEPT (neighbors, place, neighbor)",
        "place + 1 AS rank",
        "neighbor.id AS neighbor_id",
        "neighbor.distance AS distance",
        "neighbor.label AS neighbor_label",
    )


def vote(results: DataFrame) -> DataFrame:
    """Replace ``neighbors`` with ``predicted``, their most frequent label (smallest on a tie)."""
    return results.withColumn(
        "predicted", majority_vote(F.col("neighbors.label"))
    ).drop("neighbors")


def vote_margins(results: DataFrame) -> DataFrame:
    """Return each query's predicted label, runner-up, vote margin and mean neighbour distance."""
    total_distance = F.aggregate(
        F.col("neighbors.distance"), F.lit(0.0), lambda acc, x: acc + x
    )
    tallied = results.where(F.size("neighbors") > 0).select(
        "id",
        tally(F.col("neighbors.label")).alias("tally"),
        (total_distance / F.size("neighbors")).alias("mean_distance"),
    )
    winner = F.get("tally", 0)
    runner_up = F.get("tally", 1)
    return tallied.select(
        "id",
        winner.label.alias("predicted"),
        winner.votes.alias("votes"),
        runner_up.label.alias("runner_up"),
        (winner.votes - F.coalesce(runner_up.votes, F.lit(0))).alias("margin"),
        "mean_distance",
    )
