"""Dynamic time warping (DTW) queries: pair distances, similarity search and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.functions.dtw import approximate_dtw_distance
from termwarp.functions.series import parse_points, standardize
from termwarp.jobs import series as job
from termwarp.learning.medoids import cluster_medoids
from termwarp.learning.templates import compute_barycenters, classify_by_templates
from termwarp.operators import series_pairs
from termwarp.operators.neighbors import explode_neighbors
from termwarp.operators.series_log import distances_from_readings
from termwarp.operators.series_pairs import select_valid_series
from termwarp.operators.series_search import (
    close_pairs,
    cluster_series,
    nearest_other_series,
)
from termwarp.operators.stretches import match_subsequences
from termwarp.plans.staging import checkpoint, new_scratch_path, spread
from termwarp.queries.inputs import Tables
from termwarp.sources.outputs import read_result

DISTANCE_THRESHOLD = 5.0
PERCENTILES = [1, 5, 25, 50, 75, 95, 99]


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Tables(spark, data_dir)["series_pairs"])


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_pairs.parse_pairs(_load_pairs(spark, data_dir))


def _load_first_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_series(_load_pairs(spark, data_dir), "series_a", "id")


def _standardize_series(series_df: DataFrame) -> DataFrame:
    return series_df.withColumn("points", standardize(F.col("points")))


def _templates(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = Tables(spark, data_dir)["series_templates"].where(
        F.col("shape").isNotNull()
    )
    valid_df = select_valid_series(labelled_df, "points", "template_id", "shape")
    return _standardize_series(valid_df.toDF("id", "label", "points"))


def score_series_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the exact DTW distance of each pair.

    The distance is null if either series is invalid, infinity if one is empty, and 0 if both are.
    """
    output_path = new_scratch_path(spark, "distances")
    job.score_series_pairs(
        spark, Tables(spark, data_dir).path("series_pairs"), output_path
    )
    return read_result(spark, output_path, "id bigint, distance double")


def parse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate both series of each pair.

    Only a flat JSON array of finite numbers is valid. Malformed input never fails the query.
    """
    return series_pairs.describe_sides(_parsed(spark, data_dir))


def pointwise_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the costs of each ``series_a`` point against all ``series_b`` points of its pair.

    This reveals points with no close match without returning the full cost matrix.
    """
    return series_pairs.cost_profiles(_parsed(spark, data_dir))


def dtw_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal warping path of each pair, showing which points are aligned.

    The costs along a path sum to the distance. Pairs with an invalid or empty series have no rows.
    """
    return series_pairs.alignments(_parsed(spark, data_dir))


def dtw_banded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's DTW distance within a Sakoe-Chiba band of 10% of the longer length.

    The band is widened to the length difference if that is larger, so a path always exists.
    """
    return series_pairs.banded_distances(_parsed(spark, data_dir))


def dtw_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper bound on each pair's DTW distance in linear time."""
    return _parsed(spark, data_dir).select(
        "id", approximate_dtw_distance("a", "b").alias("estimate")
    )


def dtw_shortcut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error of banded and approximate DTW by series length, to help choose a method.

    For each method, count the pairs that are exact or within 10% and aggregate the overestimation.
    """
    return series_pairs.approximation_errors(
        checkpoint(_parsed(spark, data_dir).select("id", "a", "b"))
    )


def dtw_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the pair distances, to help choose a threshold."""
    scored = series_pairs.distances(_parsed(spark, data_dir))
    return series_pairs.distance_quantiles(scored.frame, PERCENTILES)


def dtw_nearest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest ``series_b`` from other pairs for each ``series_a``.

    Values are not standardized. Distances equal to six decimals are ties, broken by the smaller id.
    """
    candidates_df = select_valid_series(_load_pairs(spark, data_dir), "series_b", "id")
    neighbors_df = nearest_other_series(
        checkpoint(_load_first_series(spark, data_dir)), candidates_df, k=3
    )
    match_id = F.col("neighbor_id").alias("match_id")
    return explode_neighbors(neighbors_df).select("id", "rank", match_id, "distance")


def dtw_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join ``series_a`` to find all pairs with a DTW distance of at most 5."""
    return close_pairs(
        checkpoint(_load_first_series(spark, data_dir)), DISTANCE_THRESHOLD
    )


def dtw_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``series_a`` into connected components, linking series within DTW distance 5.

    Each component is identified by its smallest id. A series with no neighbors is a singleton.
    """
    return cluster_series(
        checkpoint(_load_first_series(spark, data_dir)), DISTANCE_THRESHOLD
    )


def classify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the shape of each ``series_a`` by its three nearest templates, after standardizing.

    The result includes the nearest template and its distance. Invalid or empty series get nulls.
    """
    series_df = _load_pairs(spark, data_dir).select(
        "id", parse_points("series_a").alias("points")
    )
    classified_df = classify_by_templates(
        _standardize_series(series_df), _templates(spark, data_dir)
    )
    return classified_df.select(
        "id", F.col("label").alias("shape"), "template_id", "distance"
    )


def dtw_subsequence_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the subsequence of each ``series_a`` that best matches each template.

    Series and templates are standardized over their full length, so offset and scale are ignored.
    """
    templates_df = Tables(spark, data_dir)["series_templates"]
    valid_df = select_valid_series(
        templates_df, "points", F.col("template_id").alias("id")
    )
    return match_subsequences(
        _standardize_series(_load_first_series(spark, data_dir)),
        _standardize_series(valid_df),
    )


def dtw_motifs_and_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the motif job and return each 16-point ``series_a`` subsequence with its nearest match.

    Within a series, the subsequence with the closest match is the motif, and the one with the most
    distant match is the anomaly.
    """
    output_path = new_scratch_path(spark, "motifs")
    job.find_motifs(spark, Tables(spark, data_dir).path("series_pairs"), output_path)
    return spark.read.parquet(f"{output_path}/stretches")


def series_barycenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the barycenter of the series assigned to each shape, as an improved template."""
    templates_df = checkpoint(_templates(spark, data_dir))
    classified_df = classify_by_templates(
        _standardize_series(_load_first_series(spark, data_dir)), templates_df
    )
    return compute_barycenters(
        checkpoint(classified_df), templates_df
    ).withColumnRenamed("label", "shape")


def cluster_series_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the standardized ``series_a`` around six medoids."""
    return cluster_medoids(_standardize_series(_load_first_series(spark, data_dir)))


def event_series_dtw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DTW distance between each user's time-ordered view values and click values.

    Events without a user, timestamp or finite value are dropped. The distance is infinite for a
    user with only one event type.
    """
    events_df = Tables(spark, data_dir)["events"].where(
        F.col("event_type").isin("view", "click")
        & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & (F.abs("value") < float("inf"))
    )
    order_cols = ["ts", "event_id", "value"]
    is_view = (F.col("event_type") == "view").alias("is_a")
    scored_df = distances_from_readings(
        events_df.select(F.col("user_id").alias("key"), is_view, *order_cols),
        order_cols,
    )
    return scored_df.toDF("user_id", "n_views", "n_clicks", "distance")
