"""DTW operations on pairs of series. Each row is processed in its partition, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.dtw import (
    band_radius,
    banded_dtw_distance,
    cost_profile,
    dtw_distance,
    approximate_dtw_distance,
    dtw_path,
)
from termwarp.functions.series import parse_points, series_status
from termwarp.operators.dtw_blocks import (
    CHUNK_POINTS,
    blockwise_distances,
    blockwise_paths,
)
from termwarp.plans.joins import lookup
from termwarp.plans.staging import (
    CheckpointedFrame,
    evaluate_once,
    cores,
    checkpoint_with_metrics,
)

BAND_PERCENT = 10
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Distances that differ by no more than this count as equal.
ROUNDING_TOLERANCE = 1e-6


def parse_pairs(pairs: DataFrame) -> DataFrame:
    """Parse ``series_a`` and ``series_b`` into the arrays ``a`` and ``b``, null if invalid."""
    return pairs.withColumns(
        {"a": parse_points("series_a"), "b": parse_points("series_b")}
    )


def select_valid_series(
    df: DataFrame, text_col: str, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` and ``points`` where ``text_col`` holds a valid, non-empty series."""
    parsed = df.select(*columns, evaluate_once(parse_points(text_col)).alias("points"))
    return parsed.where(F.size("points") > 0)


def describe_sides(parsed: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows with ``side``, ``status``, ``n_points`` and ``points``."""
    return parsed.unpivot("id", ["a", "b"], "side", "points").select(
        "id",
        "side",
        series_status(F.col("points")).alias("status"),
        F.array_size("points").alias("n_points"),
        "points",
    )


def distances(
    parsed: DataFrame, chunk: int = CHUNK_POINTS, extra_cols: Sequence[str] = ()
) -> CheckpointedFrame:
    """Return ``id``, the ``extra_cols`` and the exact DTW ``distance`` of every pair.

    If ``extra_cols`` includes ``radius``, it constrains the warping window. The ``invalid`` metric
    counts null distances. Pairs with more than ``chunk`` points on both sides would cause straggler
    tasks, so they are skipped in the first pass and computed blockwise.
    """
    is_long = _is_long_pair(chunk)
    columns = ["id", *extra_cols]
    short_a = F.when(~is_long, F.col("a"))
    band_cols = [name for name in extra_cols if name == "radius"]
    distance = (
        banded_dtw_distance(short_a, "b", *band_cols)
        if band_cols
        else dtw_distance(short_a, "b")
    )
    invalid_count = F.count_if(F.col("distance").isNull())
    flagged = parsed.select(
        *columns, distance.alias("distance"), is_long.alias("is_long")
    )
    first_pass = checkpoint_with_metrics(
        flagged, invalid=invalid_count, long=F.count_if("is_long")
    )
    short_distances = first_pass.frame.where("NOT is_long").drop("is_long")
    if not first_pass.facts["long"]:
        return replace(first_pass, frame=short_distances)
    long_pairs = _stage_long_pairs(parsed.select(*columns, "a", "b"), chunk).frame
    long_distances = long_pairs.join(
        blockwise_distances(_explode_chunks(long_pairs, chunk, *band_cols), chunk),
        "key",
    )
    return checkpoint_with_metrics(
        short_distances.union(long_distances.select(*columns, "distance")),
        invalid=invalid_count,
    )


def _is_long_pair(chunk: int) -> Column:
    return F.expr(f"(array_size(a) > {chunk} AND array_size(b) > {chunk}) IS TRUE")


def _stage_long_pairs(parsed: DataFrame, chunk: int) -> CheckpointedFrame:
    """Checkpoint the long pairs with a surrogate ``key`` that is unique even if ids are not."""
    return checkpoint_with_metrics(
        parsed.where(_is_long_pair(chunk)).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )


def _explode_chunks(long_pairs: DataFrame, chunk: int, *extra_cols: str) -> DataFrame:
    chunks_expr = (
        f"transform(sequence(1, size(whole), {chunk}), at -> slice(whole, at, {chunk}))"
    )
    sides = long_pairs.selectExpr(
        "key", *extra_cols, "stack(2, true, a, false, b) AS (is_a, whole)"
    )
    return sides.selectExpr(
        "key", *extra_cols, "is_a", f"posexplode({chunks_expr}) AS (index, points)"
    )


def banded_distances(
    parsed: DataFrame, percent: int = BAND_PERCENT, chunk: int = CHUNK_POINTS
) -> DataFrame:
    """Return the DTW ``distance`` and ``radius`` for a band of ``percent`` of the longer length."""
    banded = parsed.withColumn("radius", band_radius("a", "b", percent))
    return distances(banded, chunk, ["radius"]).frame


def approximation_errors(
    parsed: DataFrame, relative_tolerance: float = 0.1
) -> DataFrame:
    """Measure how much the ``banded`` and ``approximate`` distances overestimate the exact one.

    Pairs with a finite distance are grouped by ``max_points``, the longer length rounded up to a
    power of two. ``exact_pairs`` counts pairs with no error, and ``close_pairs`` those within
    ``relative_tolerance``. ``excess`` is total error over total distance, null if the latter is 0.
    """
    max_length = F.greatest(F.array_size("a"), F.array_size("b"))
    exponent = F.when(max_length > 1, F.length(F.bin(max_length - 1))).otherwise(0)
    estimates = parsed.select(
        "id",
        F.pow(F.lit(2), exponent).cast("bigint").alias("max_points"),
        approximate_dtw_distance("a", "b").alias("approximate"),
    )
    banded = banded_distances(parsed).selectExpr("id", "distance AS banded")
    finite = distances(parsed).frame.where(F.col("distance") < float("inf"))
    error = F.col("estimate") - F.col("distance")
    return (
        estimates.join(finite.hint("merge"), "id")
        .join(banded.hint("merge"), "id")
        .unpivot(
            ["max_points", "distance"], ["banded", "approximate"], "method", "estimate"
        )
        .groupBy("method", "max_points")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(error <= ROUNDING_TOLERANCE).alias("exact_pairs"),
            F.count_if(
                error <= ROUNDING_TOLERANCE + relative_tolerance * F.col("distance")
            ).alias("close_pairs"),
            F.try_divide(F.sum(error), F.sum("distance")).alias("excess"),
        )
    )


def _explode_with_position(
    parsed: DataFrame, entries: Column, position_col: str
) -> DataFrame:
    exploded = parsed.select("id", F.posexplode(entries).alias("position", "entry"))
    return exploded.select("id", (F.col("position") + 1).alias(position_col), "entry.*")


def alignments(parsed: DataFrame, chunk: int = CHUNK_POINTS) -> DataFrame:
    """Return one row per ``step`` of each optimal warping path, with ``i``, ``j`` and ``cost``.

    Pairs with more than ``chunk`` points on both sides are computed blockwise.
    """
    short_paths = _explode_with_position(
        parsed, dtw_path(F.when(~_is_long_pair(chunk), F.col("a")), "b"), "step"
    )
    long_pairs = _stage_long_pairs(parsed.select("id", "a", "b"), chunk)
    if not long_pairs.rows:
        return short_paths
    long_paths = blockwise_paths(_explode_chunks(long_pairs.frame, chunk), chunk)
    return short_paths.unionByName(
        lookup(long_paths, long_pairs.frame.select("key", "id"), ["key"]).drop("key")
    )


def cost_profiles(parsed: DataFrame) -> DataFrame:
    """Return one row per point ``i`` of series ``a``, summarizing its costs against ``b``."""
    return _explode_with_position(parsed, cost_profile("a", "b"), "i")


def distance_quantiles(scored: DataFrame, percentiles: list[int]) -> DataFrame:
    """Estimate percentiles of the finite distances with one sketch per core; count as ``pairs``."""
    finite_distance = F.when(F.col("distance") < float("inf"), F.col("distance"))
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = scored.coalesce(cores(scored)).agg(
        F.count(finite_distance).alias("pairs"),
        F.percentile_approx(finite_distance, probabilities, QUANTILE_ACCURACY).alias(
            "distances"
        ),
    )
    quantiles = F.inline(F.arrays_zip(F.lit(percentiles), "distances")).alias(
        "pct", "distance"
    )
    return summary.select("pairs", quantiles).select("pct", "pairs", "distance")
