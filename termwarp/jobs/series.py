"""Jobs on a table of series pairs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from termwarp.functions.series import standardize
from termwarp.operators.motifs import SUBSEQUENCE_POINTS, compute_matrix_profile
from termwarp.operators.series_pairs import distances, parse_pairs, select_valid_series
from termwarp.plans.staging import spread
from termwarp.sources.files import require_path_absent
from termwarp.sources.inputs import read_series_pairs
from termwarp.sources.outputs import write_csv, write_distances, write_report


def score_series_pairs(spark: SparkSession, pairs_path: str, output_path: str) -> dict:
    """Write the DTW distance of every pair as CSV, leaving it empty for invalid pairs."""
    require_path_absent(spark, output_path)
    pairs = parse_pairs(spread(read_series_pairs(spark, pairs_path)))
    scored = distances(pairs)
    report = {"pairs": scored.rows, "invalid_pairs": scored.facts["invalid"]}
    write_distances(scored, output_path)
    write_report(spark, output_path, report)
    return report


def find_motifs(
    spark: SparkSession,
    pairs_path: str,
    output_path: str,
    width: int = SUBSEQUENCE_POINTS,
) -> dict:
    """Find the top motif and anomaly (discord) in the first series of every pair.

    Series are standardized as a whole, not per subsequence. Writes every subsequence and its
    nearest match to the ``stretches`` table, and each series' motif and anomaly to the ``extremes``
    CSV. Series that are invalid or too short are skipped and counted in the report.
    """
    require_path_absent(spark, output_path)
    pairs = spread(read_series_pairs(spark, pairs_path).drop("series_b"))
    series = select_valid_series(pairs, "series_a", "id")
    profile = compute_matrix_profile(
        series.withColumn("points", standardize(series.points)), width
    )
    profile.write.parquet(f"{output_path}/stretches")

    subsequences = spark.read.schema(profile.schema).parquet(f"{output_path}/stretches")
    unpivot_expr = "stack(2, 'motif', is_motif, 'anomaly', is_anomaly) AS (kind, holds)"
    extremes = subsequences.selectExpr(
        "id", unpivot_expr, "first_point", "match_point", "distance"
    )
    num_profiled = subsequences.where("is_motif").count()
    extremes = extremes.where("holds").drop("holds")
    write_csv(extremes, f"{output_path}/extremes", ["id", "kind"], 2 * num_profiled)
    report = {
        "profiled_series": num_profiled,
        "skipped_series": pairs.count() - num_profiled,
    }
    write_report(spark, output_path, report)
    return report
