"""K-medoids clustering under DTW distance, at near-linear cost in the number of series.

Finding a cluster's exact medoid requires all pairwise distances. Instead, members are eliminated by
successive halving (Baharav and Tse, 2019): each round shrinks the candidate set and grows the
shared reference sample (the panel) it is scored against, until the panel is the whole cluster.
All sampling is based on id hashes, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termwarp.functions.common import array_literal, record, deterministic_sum
from termwarp.functions.dtw import (
    round_for_ranking,
    dtw_distance,
    dtw_distances_to_anchors,
)
from termwarp.kernels.ragged import Ragged
from termwarp.kernels.warping import TIE_DECIMALS, warp_distances
from termwarp.plans.copies import limit_duplicates
from termwarp.plans.joins import fits_broadcast, lookup
from termwarp.plans.ranking import top_n_per_group, with_global_index
from termwarp.plans.staging import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
)
from termwarp.plans.tiling import JoinSide, tile_buckets

# Each round, the candidate set shrinks and the reference sample grows by this factor.
GROWTH_FACTOR = 8
# The initial reference sample has this many members per doubling of the cluster size.
PANEL_PER_DOUBLING = 4
SERIES_PER_BLOCK = 512

_TOTALS_SCHEMA = "cluster int, id bigint, total double"


def cluster_medoids(
    series: DataFrame, k: int = 6, tolerance: float = 0.025
) -> DataFrame:
    """Assign series (``id``, ``points``) to the nearest of k medoids, with the ``distance`` to it.

    Each initial medoid is sampled from all series in proportion to their distance from those
    already chosen. Iteration stops when the relative drop in total distance is within ``tolerance``.
    """
    checkpointed = checkpoint_with_metrics(
        series.select("id", "points"), longest=F.max(F.size("points"))
    )
    medoids, iteration = _first_id(checkpointed.frame, _uniform_by_id(0)), 0
    while True:
        medoids, iteration = sorted(medoids), iteration + 1
        assigned = _assign_clusters(checkpointed, medoids)
        distinct = [
            medoids[cluster] for cluster in sorted(assigned.facts["own_medoid"])
        ]
        if len(distinct) < len(medoids):
            medoids = distinct
        elif not assigned.facts["farthest"]:
            break
        elif len(medoids) < k:
            sampling_key = round_for_ranking(F.col("distance")) / -F.log(
                _uniform_by_id(iteration)
            )
            medoids += _first_id(assigned.frame, sampling_key.desc())
        else:
            new_medoids = _select_medoids(assigned, iteration)
            if (
                sum(row.total for row in new_medoids)
                >= (1 - tolerance) * assigned.facts["total"]
            ):
                break
            medoids = [row.id for row in new_medoids]
    return assigned.frame.select("id", "medoid_id", "distance")


def _uniform_by_id(seed: int) -> Column:
    """Hash each id to a uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / 2.0**52


def _first_id(series: DataFrame, order: Column) -> list[int]:
    return [row.id for row in series.drop("points").orderBy(order, "id").take(1)]


def _with_nearest(series: CheckpointedFrame, medoids: list[int]) -> DataFrame:
    """Add the ``nearest`` medoid, broadcasting medoids if guaranteed to fit and joining if not."""

    def make_candidate(distance: Column, cluster: Column) -> Column:
        return record(
            order=round_for_ranking(distance), cluster=cluster, distance=distance
        )

    anchors = series.frame.where(F.col("id").isin(medoids)).toDF("medoid", "anchor")
    if fits_broadcast(8 * len(medoids) * (series.facts["longest"] or 0)):
        distances = dtw_distances_to_anchors(
            "points", list(map(dict(anchors.collect()).get, medoids))
        )
        return series.frame.withColumn(
            "nearest", F.array_min(F.transform(distances, make_candidate))
        )
    exploded_medoids = F.posexplode(array_literal(medoids, "bigint")).alias(
        "cluster", "medoid"
    )
    pairs = lookup(series.frame.select("*", exploded_medoids), anchors, ["medoid"])
    scored = pairs.select(
        "id", make_candidate(dtw_distance("points", "anchor"), F.col("cluster"))
    )
    nearest = (
        scored.toDF("id", "option").groupBy("id").agg(F.min("option").alias("nearest"))
    )
    return series.frame.join(nearest.hint("merge"), "id")


def _assign_clusters(
    series: CheckpointedFrame, medoids: list[int]
) -> CheckpointedFrame:
    nearest = _with_nearest(series, medoids)
    medoid_id = array_literal(medoids, "bigint")[F.col("nearest.cluster")]
    columns = (
        "id",
        "points",
        "nearest.cluster",
        medoid_id.alias("medoid_id"),
        "nearest.distance",
    )
    return checkpoint_with_metrics(
        nearest.select(*columns),
        total=deterministic_sum(round_for_ranking(F.col("distance"))),
        farthest=F.max(round_for_ranking(F.col("distance"))),
        own_medoid=F.expr("collect_set(if(id = medoid_id, cluster, NULL))"),
        sizes=F.array(
            *(F.count_if(F.col("cluster") == i) for i in range(len(medoids)))
        ),
    )


def _select_medoids(assigned: CheckpointedFrame, seed: int) -> list[Row]:
    """Return each cluster's selected medoid ``id`` and its ``total`` distance to all members."""

    def per_cluster(values) -> Column:
        return array_literal(values, "double")[F.col("cluster")]

    members = assigned.frame.drop("distance")
    sizes = np.array(assigned.facts["sizes"])
    fractions = PANEL_PER_DOUBLING * np.log2(2 * sizes) / sizes
    candidates = checkpoint(limit_duplicates(members, ["points"], 1))
    while True:
        # Sampling half of a cluster or more saves no work, so score against all of it.
        fractions[fractions >= 0.5] = 1
        is_sampled = (_uniform_by_id(seed) < per_cluster(fractions)) | F.expr(
            "id = medoid_id"
        )
        sides = JoinSide(candidates, ["id"]), JoinSide(
            members.where(is_sampled), ["id"]
        )
        scored = (
            tile_buckets(*sides, ["cluster"], SERIES_PER_BLOCK)
            .apply(_tile_distance_sums, StructType.fromDDL(_TOTALS_SCHEMA))
            .groupBy("cluster", "id")
            .agg(deterministic_sum(F.col("total")).alias("total"))
        )
        if fractions.min() == 1:
            return sorted(
                top_n_per_group(scored, ["cluster"], ["total", "id"], 1).collect()
            )
        ranked = with_global_index(scored, ["cluster", "total", "id"], "place")
        counts = [
            count for _, count in sorted(ranked.groupBy("cluster").count().collect())
        ]
        cutoffs = (
            start + n / GROWTH_FACTOR
            for start, n in zip(accumulate(counts, initial=0), counts)
        )
        top_ranked = ranked.where(F.col("place") < per_cluster(cutoffs))
        candidates = checkpoint(candidates.join(top_ranked, "id", "left_semi"))
        fractions = fractions * GROWTH_FACTOR


def _tile_distance_sums(field: pa.Table, panel: pa.Table) -> Iterator[dict]:
    """Sum the distances from each candidate in ``field`` to the reference series in ``panel``.

    Distances are summed in fixed point, so the result does not depend on row order.
    """
    rows, columns = np.divmod(np.arange(len(field) * len(panel)), len(panel))
    sides = Ragged.of(field["points"]).take(rows), Ragged.of(panel["points"]).take(
        columns
    )
    scaled_sums = np.bincount(rows, np.rint(warp_distances(*sides) * 10**TIE_DECIMALS))
    yield {
        "cluster": field["cluster"],
        "id": field["id"],
        "total": scaled_sums / 10**TIE_DECIMALS,
    }
