"""Classify series against labelled templates and refine the templates by DTW averaging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import array_literal, record, deterministic_sum
from termwarp.functions.dtw import (
    round_for_ranking,
    dtw_distance,
    dtw_distances_to_anchors,
    dtw_path,
)
from termwarp.functions.voting import majority_vote
from termwarp.operators.series_search import nearest_series
from termwarp.plans.joins import fits_broadcast, lookup, stage_with_size
from termwarp.plans.ranking import top_n_per_group

BROADCAST_TEMPLATES = 256
# Bin width for the median of aligned values, as a fraction of their mean alignment cost.
MEDIAN_RESOLUTION = 0.01


def classify_by_templates(
    series: DataFrame, templates: DataFrame, k: int = 3
) -> DataFrame:
    """Add the majority ``label`` of the k nearest templates, and the nearest one's id and distance.

    Both inputs need ``id`` and ``points``; templates also need an integer ``label``. Null or empty
    series get nulls. Small template sets are inlined as literals; larger ones use a distributed
    nearest-neighbor search.
    """
    staged_templates = stage_with_size(templates)
    has_points = F.array_size("points") > 0
    if staged_templates.rows <= BROADCAST_TEMPLATES and fits_broadcast(
        staged_templates.facts["bytes"]
    ):
        neighbors = F.when(
            has_points, _nearest_templates(staged_templates.frame.collect(), k)
        )
        with_neighbors = series.withColumn("neighbors", neighbors)
    else:
        queries = series.where(has_points).select("id", "points")
        with_neighbors = series.join(
            nearest_series(queries, staged_templates.frame, k), "id", "left"
        )
    nearest = F.get("neighbors", 0)
    return with_neighbors.select(
        *series.columns,
        majority_vote(F.col("neighbors.label")).alias("label"),
        nearest.id.alias("template_id"),
        nearest.distance.alias("distance"),
    )


def _nearest_templates(templates: list, k: int) -> Column:
    ids = array_literal((template.id for template in templates), "bigint")
    labels = array_literal((template.label for template in templates), "int")
    candidates = F.transform(
        dtw_distances_to_anchors("points", [template.points for template in templates]),
        lambda distance, index: record(
            order=round_for_ranking(distance),
            id=ids[index],
            label=labels[index],
            distance=distance,
        ),
    )
    return F.slice(F.sort_array(candidates), 1, k)


def compute_barycenters(
    members: DataFrame, templates: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute each label's DTW barycenter from members with ``id``, ``label`` and ``points``.

    The barycenter is initialized to the label's best template. Each iteration moves every point to
    the median of the member points aligned to it (after Petitjean et al., 2011), until the
    improvement is less than ``tolerance`` times the template's total distance. Returns ``members``,
    ``template_id``, ``template_total``, the barycenter ``points`` and their distance sum ``total``.
    """
    members = members.select("id", "label", F.col("points").alias("member"))
    state = stage_with_size(
        _best_templates(members, templates), unsettled=F.count("trial")
    )
    while state.facts["unsettled"]:
        candidates = state.frame.where(F.col("trial").isNotNull()).select(
            "label", "trial", "bin"
        )
        step_results = _median_step(
            lookup(members, candidates, ["label"], size=state.facts["bytes"])
        )
        trial_total = F.col("trial_total")
        is_better = F.col("total") - trial_total > tolerance * F.col("template_total")
        updates = {
            "points": F.when(is_better, F.col("trial")).otherwise(F.col("points")),
            "total": F.when(is_better, trial_total).otherwise(F.col("total")),
            "trial": F.when(is_better, F.col("next")),
        }
        updated = state.frame.join(step_results, "label", "left").withColumns(updates)
        state = stage_with_size(
            updated.drop("trial_total", "next"), unsettled=F.count("trial")
        )
    return state.frame.drop("trial", "bin")


def _best_templates(members: DataFrame, templates: DataFrame) -> DataFrame:
    candidates = stage_with_size(
        templates.select("label", F.col("id").alias("template_id"), "points")
    )
    totals = (
        lookup(members, candidates.frame, ["label"], size=candidates.facts["bytes"])
        .withColumn("distance", dtw_distance("points", "member"))
        .groupBy("label", "template_id", "points")
        .agg(
            F.count("*").alias("members"),
            deterministic_sum(F.col("distance")).alias("template_total"),
            F.sum(F.size("points") + F.size("member")).alias("matches"),
        )
    )
    bin_width = MEDIAN_RESOLUTION * F.col("template_total") / F.col("matches")
    order = [round_for_ranking(F.col("template_total")), "template_id"]
    return top_n_per_group(totals, ["label"], order, 1).select(
        "label",
        "members",
        "template_id",
        "template_total",
        "points",
        F.lit(float("inf")).alias("total"),
        F.col("points").alias("trial"),
        F.greatest(bin_width, F.lit(1e-15)).alias("bin"),
    )


def _median_step(pairs: DataFrame) -> DataFrame:
    """Return each label's total distance to its ``trial`` barycenter, and the ``next`` candidate.

    Binning keeps the median's aggregation state small and its result independent of partitioning.
    """
    alignments = pairs.withColumn("distance", dtw_distance("trial", "member")).select(
        "*", F.inline(dtw_path("trial", "member"))
    )
    binned_value = F.rint(F.element_at("member", F.col("j")) / F.col("bin")) * F.col(
        "bin"
    )
    once_per_member = F.when(F.col("i") + F.col("j") == 2, F.col("distance"))
    bins = alignments.groupBy("label", "i", binned_value.alias("matched")).agg(
        F.count("*").alias("times"),
        deterministic_sum(once_per_member).alias("trial_total"),
    )
    medians = bins.groupBy("label", "i").agg(
        F.percentile("matched", 0.5, F.col("times")).alias("point"),
        deterministic_sum(F.col("trial_total")).alias("trial_total"),
    )
    return medians.groupBy("label").agg(
        F.max("trial_total").alias("trial_total"),
        F.sort_array(F.collect_list(F.struct("i", "point"))).point.alias("next"),
    )
