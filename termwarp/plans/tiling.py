"""Join two tables in tiles of bounded size.

Each side of a bucket is hash-partitioned into blocks, and each pair of a left and a right block
forms one tile. A skewed bucket with a third of all rows is thus split into many equal tasks, while
a two-row bucket stays a single tile. Each left-right row pair of a bucket occurs exactly once.

Replicating each row to all its tiles needs shuffle space proportional to the number of pairs.
Large searches therefore checkpoint every block once, and tasks read the blocks that they need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby, product
from math import ceil, comb, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termwarp.kernels.memory import release_memory
from termwarp.plans.ranking import row_index_in_partition
from termwarp.plans.staging import (
    CheckpointedFrame,
    checkpoint,
    run_concurrently,
    cores,
    checkpoint_with_metrics,
)

TILE, BUNDLE = "_tile", "_bundle"
# Maximum number of bucket count rows (three numbers each) to broadcast.
BROADCAST_BUCKETS = 1_000_000
BUNDLES_PER_TASK = 4
MAX_TASKS = 200_000
# Above this replication factor, a side is first repartitioned to suit its replicated size.
MANY_COPIES = 16
# Per-tile overhead of a row, in pair comparisons. Left rows cost more as they also return results.
LEFT_ROW_COST, RIGHT_ROW_COST = 8_000, 2_000
# Each nested loop run emits results for every left row, so runs are added only to use idle cores.
MIN_RUNS = 2
RESULT_BATCH_ROWS = 1 << 16

TileKernel = Callable[[pa.Table, pa.Table], Iterable[dict]]
RunKernel = Callable[[pa.Table, Iterable[pa.Table]], Iterable[dict]]


@dataclass(frozen=True)
class JoinSide:
    """One input of a tiled join, with the columns that identify its rows."""

    frame: DataFrame
    identity: Sequence[str]


@dataclass(frozen=True)
class TiledJoin:
    """Both join inputs, with rows replicated to their tiles. Bundles group small tiles together."""

    left: DataFrame
    right: DataFrame
    bundles: int

    @property
    def tasks(self) -> int:
        """The number of partitions that the tiles are distributed over."""
        target_tasks = max(
            cores(self.left) * BUNDLES_PER_TASK, self.bundles // BUNDLES_PER_TASK
        )
        return min(self.bundles, target_tasks, MAX_TASKS)

    def join(self, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join the two sides on ``keys`` within each tile."""
        join_keys = [*keys, TILE]
        left, right = (
            side.drop(BUNDLE).repartition(self.tasks, *join_keys)
            for side in (self.left, self.right)
        )
        return left.join(right.hint("merge"), join_keys, how).drop(TILE)

    def apply(self, kernel: TileKernel, schema: StructType) -> DataFrame:
        """Apply ``kernel`` to the two blocks of each tile. It yields dicts of result columns."""

        def process_tiles(left: pa.Table, right: pa.Table) -> Iterator[dict]:
            return (
                result
                for blocks in _iter_block_pairs(left, right)
                for result in kernel(*blocks)
            )

        return self.apply_to_bundles(process_tiles, schema)

    def apply_to_runs(self, kernel: RunKernel, schema: StructType) -> DataFrame:
        """Like :meth:`BlockNestedLoopJoin.apply_to_runs`, with one block per run.

        A worker holds one tile in memory at a time and streams results, regardless of bundle size.
        """
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right in _swept_blocks(batches):
                if len(left) and len(right):
                    yield from _to_record_batches(kernel(left, [right]), arrow_schema)

        left, right = (
            side.select(
                TILE, BUNDLE, F.expr(f"struct(* EXCEPT ({TILE}, {BUNDLE}))").alias(name)
            )
            for name, side in (("left", self.left), ("right", self.right))
        )
        rows = left.unionByName(right, allowMissingColumns=True).repartitionById(
            self.tasks, BUNDLE
        )
        return _wrap_sides_in_arrays(rows.sortWithinPartitions(TILE)).mapInArrow(
            process_partition, schema
        )

    def apply_to_bundles(self, kernel: TileKernel, schema: StructType) -> DataFrame:
        """Like :meth:`apply`, for a kernel that takes a bundle and separates tiles by ``TILE``."""
        arrow_schema = to_arrow_schema(schema)

        def process_bundle(left: pa.Table, right: pa.Table) -> pa.Table:
            result = _run_kernel(
                kernel,
                [(left, right)] if len(left) and len(right) else [],
                arrow_schema,
            )
            release_memory()
            return result

        left, right = (
            side.repartitionById(self.tasks, BUNDLE).toDF(*side.columns).groupBy(BUNDLE)
            for side in (self.left, self.right)
        )
        return left.cogroup(right).applyInArrow(process_bundle, schema)


@dataclass(frozen=True)
class Scan:
    """A shuffle-free join that broadcasts a size-checked left side to each right block."""

    left: DataFrame
    right: DataFrame
    block: int

    def apply(self, kernel: TileKernel, schema: StructType) -> DataFrame:
        """Apply ``kernel`` to each tile, like :meth:`TiledJoin.apply`."""

        def process_blocks(
            left: pa.Table, right_blocks: Iterable[pa.Table]
        ) -> Iterator[dict]:
            return (result for right in right_blocks for result in kernel(left, right))

        return self.apply_to_runs(process_blocks, schema)

    def apply_to_runs(self, kernel: RunKernel, schema: StructType) -> DataFrame:
        """Like :meth:`BlockNestedLoopJoin.apply_to_runs`, with one run per partition."""
        left = self.left.sparkSession.sparkContext.broadcast(
            self.left.toArrow().combine_chunks()
        )
        arrow_schema = to_arrow_schema(schema)
        block_size = self.block

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if len(left.value):
                yield from _to_record_batches(
                    kernel(left.value, coalesce_batches(batches, block_size)),
                    arrow_schema,
                )

        return self.right.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class BlockNestedLoopJoin:
    """A join without replication: each task holds a left block and streams a run of right blocks.

    Both sides are checkpointed, with one partition and one row per block. ``ranged`` optionally
    names a left column and a right array column for range pruning: a right row is skipped if none
    of its values lies within the left block's min/max range.
    """

    left: DataFrame
    right: DataFrame
    runs: int
    ranged: tuple[str, str] | None = None

    def apply_to_runs(self, kernel: RunKernel, schema: StructType) -> DataFrame:
        """Apply ``kernel`` to each left block and run. It yields dicts of result columns."""
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles = _swept_blocks(batches)
            if first_tile := next(tiles, None):
                right_blocks = (right for _, right in chain([first_tile], tiles))
                yield from _to_record_batches(
                    kernel(first_tile[0], right_blocks), arrow_schema
                )

        # A Cartesian product pairs up partitions and buffers only its second side in memory.
        buffered_df = self.left.toDF("left").hint("shuffle_replicate_nl")
        tiles = self.right.toDF("right").coalesce(self.runs).crossJoin(buffered_df)
        if self.ranged:
            left_col, right_array_col = self.ranged
            bounds = (
                f"array_min(left.{left_col}) AS low",
                f"array_max(left.{left_col}) AS high",
            )
            in_range = f"exists(other.{right_array_col}, value -> value >= low AND value <= high)"
            pruned_right = F.expr(f"filter(right, other -> {in_range})")
            # Use a generator so that the bounds are computed once per tile, not once per row.
            tiles = tiles.selectExpr("*", f"inline(array(struct({', '.join(bounds)})))")
            tiles = tiles.select("left", pruned_right.alias("right"))
        # Explode tiles so a batch holds only part of one. Only the first includes the left block.
        left_if_first = F.expr(f"slice(left, 1, if({TILE} = 0, size(left), 0))")
        indexed_df = tiles.withColumn(TILE, row_index_in_partition()).withColumn(
            "left", left_if_first
        )
        rows = indexed_df.select(TILE, F.inline(F.arrays_zip("left", "right")))
        return _wrap_sides_in_arrays(rows).mapInArrow(process_partition, schema)


def plan_block_nested_loop_join(
    left: JoinSide,
    right: JoinSide,
    left_rows: int,
    right_rows: int,
    block_sizes: tuple[int, int],
    right_places: Column | None = None,
    left_places: Column | None = None,
) -> BlockNestedLoopJoin:
    """Like :func:`plan_tiled_cross_join`, but with disk usage linear in the number of rows.

    Neither side may be empty. ``block_sizes`` holds the left and right block sizes.
    ``right_places`` and ``left_places`` optionally map each side's rows uniformly onto 0 to 1 for
    range partitioning, so that rows with nearby values share a block.
    """
    min_splits = ceil(left_rows / block_sizes[0]), MIN_RUNS
    left_blocks, num_runs = _choose_grid_shape(
        left_rows, right_rows, min_splits, cores(left.frame)
    )
    right_blocks = num_runs * ceil(right_rows / (num_runs * block_sizes[1]))
    checkpointed_dfs = run_concurrently(
        left.frame.sparkSession,
        lambda: _checkpoint_blocks(left, left_blocks, left_places),
        lambda: _checkpoint_blocks(right, right_blocks, right_places),
    )
    return BlockNestedLoopJoin(*checkpointed_dfs, num_runs)


def _checkpoint_blocks(
    side: JoinSide, num_blocks: int, position: Column | None = None
) -> DataFrame:
    block_key = (
        F.xxhash64(F.lit(TILE), *side.identity)
        if position is None
        else F.floor(position * num_blocks)
    )
    block_id = F.pmod(block_key, F.lit(num_blocks)).cast("int").alias(TILE)
    partitioned_df = side.frame.select(
        block_id, F.struct("*").alias("row")
    ).repartitionById(num_blocks, TILE)
    return checkpoint(
        partitioned_df.groupBy(TILE).agg(F.collect_list("row").alias("rows")).drop(TILE)
    )


def _choose_grid_shape(
    left_rows: int, right_rows: int, min_splits: Iterable[int], num_cores: int
) -> tuple[int, int]:
    """Choose the number of splits per side that minimizes estimated runtime on ``num_cores``."""

    def estimate_runtime(grid: tuple[int, int]) -> float:
        left_size = left_rows / grid[0]
        right_size = right_rows / grid[1]
        tile_cost = (
            left_size * right_size
            + LEFT_ROW_COST * left_size
            + RIGHT_ROW_COST * right_size
        )
        return ceil(grid[0] * grid[1] / num_cores) * tile_cost

    return min(
        product(*(range(n, n + min(num_cores, 256)) for n in min_splits)),
        key=estimate_runtime,
    )


def plan_tiled_cross_join(
    left: JoinSide, right: JoinSide, left_rows: int, right_rows: int, block: int
) -> TiledJoin:
    """Plan a cross join in tiles of at most about ``block`` rows per side."""
    min_splits = (max(1, ceil(rows / block)) for rows in (left_rows, right_rows))
    left_blocks, right_blocks = _choose_grid_shape(
        left_rows, right_rows, min_splits, cores(left.frame)
    )
    grid_exprs = (
        "0L AS _bucket",
        f"{left_blocks}L AS _left_blocks",
        f"{right_blocks}L AS _right_blocks",
    )
    return _replicate_to_tiles(
        _repartition_for_replication(left, left_rows, left_rows * right_blocks, block),
        _repartition_for_replication(
            right, right_rows, right_rows * left_blocks, block
        ),
        lambda frame: frame.selectExpr("*", *grid_exprs),
        left_blocks * right_blocks,
    )


def tile_triangle(side: JoinSide, rows: int, block: int) -> TiledJoin:
    """Plan a self-join with one tile per unordered pair of blocks, including self-pairs."""
    num_cores = cores(side.frame)
    min_blocks = max(1, ceil(rows / block))

    def estimate_runtime(num_blocks: int) -> float:
        block_size = rows / num_blocks
        return (
            ceil(comb(num_blocks + 1, 2) / num_cores)
            * block_size
            * (block_size + 2 * LEFT_ROW_COST)
        )

    num_blocks = min(
        range(min_blocks, min_blocks + min(num_cores, 256)), key=estimate_runtime
    )
    num_bundles = min(comb(num_blocks + 1, 2), 2**31 - 1)
    block_id = F.pmod(F.xxhash64(*side.identity), F.lit(num_blocks))
    frame = _repartition_for_replication(
        side, rows, rows * num_blocks / 2, block
    ).frame.withColumn("_own", block_id)

    def assign_tiles(other_blocks_sql: str) -> DataFrame:
        low = "least(_own, _other)"
        high = "greatest(_own, _other)"
        tile_index = f"{high} * ({high} + 1) div 2 + {low}"
        return frame.selectExpr(
            "*", f"explode({other_blocks_sql}) AS _other"
        ).selectExpr(
            "* EXCEPT (_own, _other)",
            f"{tile_index} AS {TILE}",
            f"int(({tile_index}) % {num_bundles}) AS {BUNDLE}",
        )

    return TiledJoin(
        assign_tiles(f"sequence(_own, {num_blocks - 1})"),
        assign_tiles("sequence(0, _own)"),
        num_bundles,
    )


def tile_buckets(
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    block: int,
    keep_unmatched: bool = False,
    whole_blocks: bool = False,
) -> TiledJoin:
    """Plan a tiled equi-join on ``keys``. Both inputs are read more than once.

    A first pass counts the rows in each bucket. If the counts are small enough to broadcast, they
    also filter out unmatched rows before the shuffle. Otherwise only the counts of skewed buckets
    are broadcast, and the block size grows as needed to limit their number. With ``whole_blocks``,
    the block size is not reduced as long as there is at least one bucket per core.
    """
    if any(
        left.frame.schema[key].dataType != right.frame.schema[key].dataType
        for key in keys
    ):
        raise TypeError(
            f"{list(keys)} must have the same types on both sides to hash alike"
        )
    bucket = F.xxhash64(*keys).alias("_bucket")
    num_cores = cores(left.frame)
    bucket_counts = _count_bucket_rows(
        left.frame.select(bucket), right.frame.select(bucket), keep_unmatched
    )
    left_rows, right_rows, num_pairs = (
        bucket_counts.facts[name] or 0 for name in ("lefts", "rights", "pairs")
    )

    # Reduce the block size, to no less than a sixteenth, until there are enough tiles for all cores.
    block_size = min(
        block, ceil(max(sqrt(num_pairs / (BUNDLES_PER_TASK * num_cores)), block / 16))
    )
    if whole_blocks and bucket_counts.rows >= num_cores:
        block_size = block
    counts_df, how = bucket_counts.frame, "inner"
    if bucket_counts.rows > BROADCAST_BUCKETS:
        block_size = max(block_size, ceil((left_rows + right_rows) / BROADCAST_BUCKETS))
        counts_df, how = (
            counts_df.where(f"greatest(lefts, rights) > {block_size}"),
            "left",
        )
        left_rows = left.frame.count()
        right_rows = right.frame.count()

    def with_block_counts(frame: DataFrame) -> DataFrame:
        broadcast_counts = F.broadcast(counts_df.toDF("_bucket", "_lefts", "_rights"))
        joined_df = frame.select("*", bucket).join(broadcast_counts, "_bucket", how)
        return joined_df.selectExpr(
            "* EXCEPT (_lefts, _rights)",
            f"greatest(ceil(_lefts / {block_size}), 1) AS _left_blocks",
            f"greatest(ceil(_rights / {block_size}), 1) AS _right_blocks",
        )

    # A bundle holds about two full blocks. Heavy workloads are split further to keep all cores busy.
    bundles_by_memory = (left_rows + right_rows + 2 * num_pairs / block_size) / (
        2 * block
    )
    bundles_by_work = min(num_pairs / (block / 8) ** 2, BUNDLES_PER_TASK * num_cores)
    return _replicate_to_tiles(
        _repartition_for_replication(left, left_rows, num_pairs / block_size, block),
        _repartition_for_replication(right, right_rows, num_pairs / block_size, block),
        with_block_counts,
        num_cores * ceil(max(bundles_by_memory, bundles_by_work, 1) / num_cores),
    )


def _count_bucket_rows(
    left: DataFrame, right: DataFrame, keep_unmatched: bool
) -> CheckpointedFrame:
    """Count the rows per side in each bucket that produces output, with totals as metrics."""
    counts_df = (
        left.withColumn("is_left", F.lit(True))
        .union(right.withColumn("is_left", F.lit(False)))
        .groupBy("_bucket")
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .where("lefts > 0" if keep_unmatched else "lefts > 0 AND rights > 0")
    )
    num_pairs = F.expr("sum(double(lefts) * rights)")
    return checkpoint_with_metrics(
        counts_df, lefts=F.sum("lefts"), rights=F.sum("rights"), pairs=num_pairs
    )


def _repartition_for_replication(
    side: JoinSide, rows: int, replicated_rows: float, block: int
) -> JoinSide:
    if replicated_rows <= MANY_COPIES * rows:
        return side
    num_partitions = min(
        cores(side.frame) + int(replicated_rows / (MANY_COPIES * block)), MAX_TASKS
    )
    return replace(side, frame=side.frame.repartition(num_partitions, *side.identity))


def _replicate_to_tiles(
    left: JoinSide,
    right: JoinSide,
    with_block_counts: Callable[[DataFrame], DataFrame],
    num_bundles: int,
) -> TiledJoin:
    """Replicate each row to every tile of its block, given its bucket's block count per side."""
    num_bundles = min(num_bundles, 2**31 - 1)

    def assign_tiles(side: JoinSide, block_col: str, other_block_col: str) -> DataFrame:
        id_cols = ", ".join(f"`{name}`" for name in side.identity)
        replicated_df = with_block_counts(side.frame).selectExpr(
            "*",
            f"pmod(xxhash64('{block_col}', {id_cols}), {block_col}_blocks) AS {block_col}",
            f"explode(sequence(0, {other_block_col}_blocks - 1)) AS {other_block_col}",
        )
        tile_index = "_left * _right_blocks + _right"
        return replicated_df.selectExpr(
            "* EXCEPT (_bucket, _left, _right, _left_blocks, _right_blocks)",
            f"xxhash64(_bucket, {tile_index}) AS {TILE}",
            f"int((pmod(_bucket, {num_bundles}) + {tile_index}) % {num_bundles}) AS {BUNDLE}",
        )

    return TiledJoin(
        assign_tiles(left, "_left", "_right"),
        assign_tiles(right, "_right", "_left"),
        num_bundles,
    )


def _run_kernel(
    kernel: TileKernel, tiles: Iterable[tuple[pa.Table, pa.Table]], schema: pa.Schema
) -> pa.Table:
    results = (
        pa.table(columns, schema) for blocks in tiles for columns in kernel(*blocks)
    )
    return pa.concat_tables([schema.empty_table(), *results]).combine_chunks()


def _to_record_batches(
    results: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        yield from pa.table(columns, schema).combine_chunks().to_batches(
            RESULT_BATCH_ROWS
        )
    release_memory()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``rows`` rows, except for the last."""
    buffer = []
    for chunk in (
        batch.slice(offset, rows)
        for batch in batches
        for offset in range(0, len(batch), rows)
    ):
        buffer.append(chunk)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _wrap_sides_in_arrays(rows: DataFrame) -> DataFrame:
    """Wrap ``left`` and ``right`` in single-element arrays, using an empty array for null.

    Converting consecutive null arrays to Arrow takes time quadratic in their number.
    """
    side_exprs = (
        f"if(`{n}` IS NULL, array(), array(`{n}`)) AS `{n}`" for n in ("left", "right")
    )
    return rows.selectExpr(TILE, *side_exprs)


def _swept_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Yield each tile's left and right block from the output of :func:`_wrap_sides_in_arrays`."""

    def assemble_blocks(chunks: Iterable[pa.RecordBatch]) -> list[pa.Table]:
        columns = pa.Table.from_batches(list(chunks)).select(["left", "right"]).columns
        return [
            pa.Table.from_struct_array(pc.list_flatten(column).combine_chunks())
            for column in columns
        ]

    split_batches = chain.from_iterable(map(_split_batch_by_tile, batches))
    for _, chunks in groupby(split_batches, lambda chunk: chunk[TILE][0]):
        tile = assemble_blocks(chunks)
        release_memory()
        yield tile


def _split_batch_by_tile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into zero-copy slices of consecutive rows with the same tile ID."""
    ends = pc.run_end_encode(batch[TILE]).run_ends.to_pylist()
    return (batch.slice(start, end - start) for start, end in zip([0, *ends], ends))


def _iter_block_pairs(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Iterate over the left and right blocks of each tile in a bundle."""
    left = left.sort_by(TILE)
    right = right.sort_by(TILE)
    left_tiles = left[TILE].to_numpy()
    right_tiles = right[TILE].to_numpy()
    common_tiles = np.intersect1d(left_tiles, right_tiles)

    def iter_blocks(table: pa.Table, tile_ids: np.ndarray) -> Iterator[pa.Table]:
        bounds = zip(
            np.searchsorted(tile_ids, common_tiles),
            np.searchsorted(tile_ids, common_tiles, "right"),
        )
        return (table.slice(start, stop - start) for start, stop in bounds)

    return zip(iter_blocks(left, left_tiles), iter_blocks(right, right_tiles))
