"""Dynamic time warping (DTW) distances between series stored as one row per reading."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.dtw import dtw_distance
from termwarp.operators.dtw_blocks import CHUNK_POINTS, blockwise_distances
from termwarp.plans.joins import lookup, stage_with_size
from termwarp.plans.ranking import with_global_index


def distances_from_readings(
    readings: DataFrame, order_cols: Sequence[str], chunk: int = CHUNK_POINTS
) -> DataFrame:
    """Return the series lengths ``n_a`` and ``n_b`` and the DTW ``distance`` for each ``key``.

    Readings have ``key``, the flag ``is_a``, a finite ``value`` and the ``order_cols``. Lengths are
    computed first. Series of up to ``chunk`` points are collected into arrays; longer ones are
    processed in chunks and never held in memory in full.
    """
    is_a = F.col("is_a")
    lengths = F.count_if(is_a).alias("n_a"), F.count_if(~is_a).alias("n_b")
    long_keys = stage_with_size(
        readings.groupBy("key").agg(*lengths).where(F.greatest("n_a", "n_b") > chunk)
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return lookup(
            readings, keys.select("key"), ["key"], how, long_keys.facts["bytes"]
        )

    short_distances = (
        (filter_by_keys(long_keys.frame, "left_anti") if long_keys.rows else readings)
        .groupBy("key")
        .agg(
            *lengths,
            _collect_sorted_values(order_cols, is_a).alias("a"),
            _collect_sorted_values(order_cols, ~is_a).alias("b"),
        )
        .select("key", "n_a", "n_b", dtw_distance("a", "b").alias("distance"))
    )
    if not long_keys.rows:
        return short_distances
    paired_readings = filter_by_keys(
        long_keys.frame.where(F.least("n_a", "n_b") > 0), "left_semi"
    )
    long_distances = blockwise_distances(
        _split_into_chunks(paired_readings, order_cols, chunk), chunk
    )
    return short_distances.unionByName(
        long_keys.frame.join(long_distances, "key", "left").fillna({"distance": inf})
    )


def _collect_sorted_values(order_cols: Sequence[str], condition: Column) -> Column:
    """Aggregate the values matching ``condition`` into an array sorted by ``order_cols``."""
    reading = F.struct(*order_cols, F.col("value").alias("_point"))
    return F.sort_array(F.collect_list(F.when(condition, reading)))["_point"]


def _split_into_chunks(
    readings: DataFrame, order_cols: Sequence[str], chunk: int
) -> DataFrame:
    indexed = with_global_index(readings, ["key", "is_a", *order_cols], "position")
    start_offsets = indexed.groupBy("key", "is_a").agg(F.min("position").alias("start"))
    return (
        lookup(indexed, start_offsets, ["key", "is_a"])
        .groupBy(
            "key", "is_a", F.expr(f"(position - start) div {chunk}").alias("index")
        )
        .agg(_collect_sorted_values(["position"], F.lit(True)).alias("points"))
    )
