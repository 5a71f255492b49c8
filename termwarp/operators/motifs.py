"""Time series motif and anomaly detection using a DTW matrix profile (Yeh et al., 2016).

The distance for each pair of subsequences is computed once and used for both. A series that fits in
one block is processed without a shuffle. Longer series are split into blocks, and the block pairs
are distributed across the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import record
from termwarp.kernels.ragged import Ragged, to_struct_lists
from termwarp.kernels.recurrences import find_nearest_subsequences
from termwarp.kernels.warping import TIE_DECIMALS
from termwarp.plans.joins import salted_join
from termwarp.plans.staging import (
    CheckpointedFrame,
    checkpoint,
    evaluate_once,
    cores,
    checkpoint_with_metrics,
)
from termwarp.plans.tiling import MAX_TASKS

SUBSEQUENCE_POINTS = 16
STRETCHES_PER_BLOCK = 512
BLOCKS_PER_TILE = 16

_MATCHES_TYPE = (
    "array<struct<order: double, match_point: int, first_point: int, distance: double>>"
)


def compute_matrix_profile(
    series: DataFrame, width: int = SUBSEQUENCE_POINTS
) -> DataFrame:
    """Match each subsequence of ``width`` points in series given as ``id`` and ``points``.

    The match is the nearest non-overlapping subsequence of the same series, so a series shorter
    than ``2 * width`` produces no rows. ``first_point`` and ``match_point`` are 1-based. Within
    each series, ``is_motif`` flags the row with the smallest ``distance`` and ``is_anomaly`` the
    row with the largest. Ties are broken by earliest start. Series that share an id are processed
    separately.
    """
    if width < 1:
        raise ValueError("width must be positive")
    num_blocks = F.expr(f"(size(points) - {width}) div {STRETCHES_PER_BLOCK} + 1")
    series_df = series.select("id", evaluate_once(F.col("points")).alias("points"))
    series_df = series_df.where(F.size("points") >= 2 * width).withColumn(
        "blocks", num_blocks
    )
    checkpointed = checkpoint_with_metrics(
        series_df.withColumn("key", F.monotonically_increasing_id()),
        meetings=F.expr("sum(if(blocks > 1, blocks * (blocks + 1) div 2, 0))"),
    )
    single_block_matches = _matches(
        "points", "points", F.lit(1), F.lit(1), width
    ).alias("matches")
    profiles = checkpointed.frame.where("blocks = 1").select("id", single_block_matches)
    if checkpointed.facts["meetings"]:
        profiles = profiles.union(_compute_blockwise_profiles(checkpointed, width))

    def find_extremum_start(sign: int) -> Column:
        sort_keys = F.transform(
            "matches", lambda match: record(by=sign * match.order, at=match.first_point)
        )
        return F.array_min(sort_keys).at

    return (
        profiles.withColumns(
            {"motif": find_extremum_start(1), "anomaly": find_extremum_start(-1)}
        )
        .select("id", "motif", "anomaly", F.inline("matches"))
        .selectExpr(
            *("id", "first_point", "match_point", "distance"),
            "first_point = motif AS is_motif",
            "first_point = anomaly AS is_anomaly",
        )
    )


def _compute_blockwise_profiles(series: CheckpointedFrame, width: int) -> DataFrame:
    """Return the ``id`` and all ``matches`` of each series that spans multiple blocks."""
    starts_sql = f"sequence(1, size(points) - {width - 1}, {STRETCHES_PER_BLOCK})"
    slice_sql = f"slice(points, start, {STRETCHES_PER_BLOCK + width - 1})"
    blocks_sql = f"inline(transform({starts_sql}, start -> struct(start, {slice_sql}))) AS (start, piece)"
    blocks = checkpoint(
        series.frame.where("blocks > 1").selectExpr("key", "id", blocks_sql)
    )
    other_blocks = blocks.selectExpr("key", "start AS other_start", "piece AS other")
    num_partitions = min(
        cores(blocks) + series.facts["meetings"] // BLOCKS_PER_TILE, MAX_TASKS
    )
    return (
        salted_join(blocks, other_blocks, ["key"], BLOCKS_PER_TILE)
        .where("start <= other_start")
        .repartition(num_partitions, "key", "start", "other_start")
        .withColumn(
            "match",
            F.explode(_matches("piece", "other", "start", "other_start", width)),
        )
        .groupBy("key", "id", "match.first_point")
        .agg(F.min("match").alias("match"))
        .groupBy("key", "id")
        .agg(F.collect_list("match"))
        .drop("key")
    )


def _matches(
    left: str, right: str, start: Column | str, other: Column | str, width: int
) -> Column:
    """Match blocks starting at ``start`` and ``other``, returning structs that sort best first."""

    @F.arrow_udf(_MATCHES_TYPE)
    def matches(
        a: pa.Array, b: pa.Array, starts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        starts = starts.to_numpy()
        blocks = (Ragged.of(a), Ragged.of(b))
        rows, query_offsets, match_offsets, distances = find_nearest_subsequences(
            *blocks, other_starts.to_numpy() - starts, width
        )
        fields = {
            "order": distances.round(TIE_DECIMALS),
            "match_point": starts[rows] + match_offsets.astype(np.int32),
            "first_point": starts[rows] + query_offsets.astype(np.int32),
            "distance": distances,
        }
        return to_struct_lists(fields, np.bincount(rows, minlength=len(a)))

    return matches(left, right, start, other)
