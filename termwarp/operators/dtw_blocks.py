"""Exact DTW distances and warping paths for series that are too long for a single task.

Each series is split into chunks, which divides the cost matrix into blocks. Blocks on the same
anti-diagonal are computed in parallel, and only their edges are passed to the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwarp.functions.common import record
from termwarp.kernels.ragged import Ragged
from termwarp.kernels.warping import backtrack_block, compute_block_edges
from termwarp.plans.staging import (
    CheckpointedFrame,
    checkpoint,
    cores,
    checkpoint_with_metrics,
)

CHUNK_POINTS = 16_384

_IS_LAST_BLOCK_SQL = "row = rows - 1 AND column = columns - 1"
_PATH_SEGMENT_TYPE = (
    "struct<i: array<int>, j: array<int>, cost: array<double>, to_i: int, to_j: int>"
)


def blockwise_distances(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Return the ``key`` and DTW ``distance`` of each pair of non-empty, chunked series.

    Each chunk has its pair's ``key``, an ``is_a`` flag, a 0-based ``index`` and ``chunk_size``
    ``points`` (the last may have fewer). If a ``radius`` column is present, only cells with
    ``|i - j| <= radius`` are considered, and blocks far outside that band are skipped.
    """
    distance = F.element_at("edges.bottom", -1).alias("distance")
    diagonals = _solve_diagonals(checkpoint(chunks), chunk_size)
    final_diagonals = (
        diagonal.frame
        for diagonal in diagonals
        if diagonal.facts["last"] or not diagonal.rows
    )
    return (
        reduce(DataFrame.union, final_diagonals)
        .where(_IS_LAST_BLOCK_SQL)
        .select("key", distance)
    )


def blockwise_paths(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Return each pair's optimal path as ``key``, 1-based ``step``, ``i``, ``j``, and ``cost``.

    The edges of all blocks are retained so that the path can be backtracked one block at a time.
    """
    chunks = checkpoint(chunks)
    frontier = None
    segments = []
    for diagonal in reversed(list(_solve_diagonals(chunks, chunk_size))):
        path_ends = diagonal.frame.where(_IS_LAST_BLOCK_SQL).selectExpr(
            "key", "row", "column", "-1 AS i", "-1 AS j"
        )
        frontier = path_ends if frontier is None else frontier.union(path_ends)
        block_keys = ["key", "row", "column"]
        input_cols = "a", "b", "top", "left", "i", "j"
        backtracked = checkpoint(
            _join_block_points(
                frontier.join(diagonal.frame, block_keys), chunks, cores(chunks)
            ).select(
                *block_keys,
                F.arrow_udf(_backtrack_block_paths, _PATH_SEGMENT_TYPE)(
                    *input_cols
                ).alias("stretch"),
            )
        )
        segments.append(backtracked)
        predecessors = backtracked.selectExpr(
            "key",
            "row - int(stretch.to_i < 0)",
            "column - int(stretch.to_j < 0)",
            "stretch.to_i",
            "stretch.to_j",
        )
        frontier = checkpoint(
            frontier.join(backtracked, "key", "left_anti").union(predecessors)
        )

    path_window = Window.partitionBy("key").orderBy("row", "column")
    step_offset = F.sum(F.size("stretch.i")).over(path_window) - F.size("stretch.i")
    cells = F.arrays_zip(
        *(F.col(f"stretch.{name}").alias(name) for name in ("i", "j", "cost"))
    )
    return (
        reduce(DataFrame.union, segments)
        .withColumn("before", step_offset)
        .select(
            "key", "row", "column", "before", F.posexplode(cells).alias("place", "cell")
        )
        .selectExpr(
            "key",
            "int(before + place + 1) AS step",
            f"int(row * {chunk_size} + cell.i + 1) AS i",
            f"int(column * {chunk_size} + cell.j + 1) AS j",
            "cell.cost",
        )
    )


def _solve_diagonals(chunks: DataFrame, chunk_size: int) -> Iterator[CheckpointedFrame]:
    """Yield the blocks of each anti-diagonal in order, with their bottom and right ``edges``."""
    radius = F.max("radius") if "radius" in chunks.columns else F.lit(float("inf"))
    grids = chunks.groupBy("key").agg(
        F.count_if("is_a").alias("rows"),
        F.count_if(~F.col("is_a")).alias("columns"),
        radius.cast("double").alias("radius"),
    )
    ready_blocks = grids.select(
        "*", F.inline(F.array(_block_struct(F.lit(0), F.lit(0))))
    )
    num_partitions = cores(chunks)
    edges_udf = F.arrow_udf(
        _compute_block_edges, "struct<bottom: array<double>, right: array<double>>"
    )
    offset = (F.col("row") - F.col("column")) * chunk_size
    while True:
        edges = edges_udf("a", "b", "top", "left", offset, "radius")
        blocks = (
            _join_block_points(ready_blocks, chunks, num_partitions)
            .withColumn("edges", edges)
            .drop("a", "b")
        )
        diagonal = checkpoint_with_metrics(
            blocks, last=F.expr(f"count_if({_IS_LAST_BLOCK_SQL})")
        )
        yield diagonal
        if diagonal.facts["last"] == diagonal.rows:
            return
        ready_blocks = _propagate_edges(diagonal.frame).where(
            F.abs(offset) - chunk_size <= F.col("radius")
        )
        num_partitions = max(cores(chunks), diagonal.rows)


def _block_struct(row: Column, column: Column, **known_edges: Column) -> Column:
    """Build a struct of a block's position and its ``top`` and ``left`` edges (null if unknown)."""
    edges = {
        name: known_edges.get(name, F.lit(None).cast("array<double>"))
        for name in ("top", "left")
    }
    return record(row=row.cast("long"), column=column.cast("long"), **edges)


def _join_block_points(
    blocks: DataFrame, chunks: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each block to its chunks ``a`` and ``b``, and repartition the blocks evenly."""
    a = chunks.where("is_a").select("key", "index", "points").toDF("key", "row", "a")
    b = (
        chunks.where("NOT is_a")
        .select("key", "index", "points")
        .toDF("key", "column", "b")
    )
    partition_id = (
        F.pmod(F.xxhash64("key"), F.lit(num_partitions)) + F.col("row")
    ) % num_partitions
    return (
        blocks.join(a.hint("merge"), ["key", "row"])
        .join(b.hint("merge"), ["key", "column"])
        .repartitionById(num_partitions, partition_id.cast("int"))
    )


def _propagate_edges(solved_blocks: DataFrame) -> DataFrame:
    """Propagate each solved block's edges to the blocks below it and to its right."""
    lower_block = _block_struct(
        F.col("row") + 1, F.col("column"), top=F.col("edges.bottom")
    )
    right_block = _block_struct(
        F.col("row"), F.col("column") + 1, left=F.col("edges.right")
    )
    grid_cols = ["key", "rows", "columns", "radius"]
    return (
        solved_blocks.select(*grid_cols, F.inline(F.array(lower_block, right_block)))
        .where((F.col("row") < F.col("rows")) & (F.col("column") < F.col("columns")))
        .groupBy(*grid_cols, "row", "column")
        .agg(*(F.first(edge, ignorenulls=True).alias(edge) for edge in ("top", "left")))
    )


def _iter_block_inputs(*columns: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's chunks and edges. Missing edges are infinite except at the corner."""
    ragged_columns = [Ragged.of(column) for column in columns]
    for block_idx in range(len(columns[0])):
        x, y, top, left = (column.row(block_idx) for column in ragged_columns)
        corner = [*top[:1], *left[:1], 0.0][0]
        top = top if len(top) else np.append(corner, np.full(len(y), np.inf))
        left = left if len(left) else np.append(corner, np.full(len(x), np.inf))
        yield x, y, top, left


def _compute_block_edges(
    a: pa.Array,
    b: pa.Array,
    top: pa.Array,
    left: pa.Array,
    offset: pa.Array,
    radius: pa.Array,
) -> pa.Array:
    blocks = zip(
        _iter_block_inputs(a, b, top, left), offset.to_pylist(), radius.to_pylist()
    )
    edges = (compute_block_edges(*block, *band) for block, *band in blocks)
    return pa.array([{"bottom": bottom, "right": right} for bottom, right in edges])


def _backtrack_block_paths(
    a: pa.Array, b: pa.Array, top: pa.Array, left: pa.Array, i: pa.Array, j: pa.Array
) -> pa.Array:
    """Return each block's path segment ending at cell ``i``, ``j``, and the cell preceding it.

    Index -1 denotes a block's last row or column, which is also the one just before the next block.
    """
    segments = []
    for block_idx, (x, y, top_edge, left_edge) in enumerate(
        _iter_block_inputs(a, b, top, left)
    ):
        n = i[block_idx].as_py() % len(x) + 1
        m = j[block_idx].as_py() % len(y) + 1
        boundary_flags = not top[block_idx].is_valid, not left[block_idx].is_valid
        rows, columns = backtrack_block(
            x[:n], y[:m], top_edge, left_edge, *boundary_flags
        ).astype(np.int32)
        costs = np.abs(x[rows[1:]] - y[columns[1:]])
        segments.append(
            {
                "i": rows[1:],
                "j": columns[1:],
                "cost": costs,
                "to_i": rows[0],
                "to_j": columns[0],
            }
        )
    return pa.array(segments)
