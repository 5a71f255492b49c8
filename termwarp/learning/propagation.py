"""Label propagation over a nearest-neighbour graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.voting import tally
from termwarp.operators.neighbors import (
    DEFAULT_NUM_NEIGHBORS,
    explode_neighbors,
    find_related_sets,
)
from termwarp.plans.joins import lookup, stage_with_size
from termwarp.plans.staging import CheckpointedFrame, checkpoint


def propagate_labels(
    sets: DataFrame, steps: int = 10, k: int = DEFAULT_NUM_NEIGHBORS
) -> DataFrame:
    """Return ``id``, ``predicted`` and ``votes`` for the sets whose ``label`` is null.

    Each step synchronously assigns every unlabelled set the most frequent label among its k related
    sets. Neighbours are searched only for unlabelled sets, since known labels never change.
    Iteration stops early once a step changes no predictions.
    """
    unlabelled = sets.where(F.col("label").isNull()).select("id", "codes")
    edges = explode_neighbors(find_related_sets(sets, k, unlabelled))
    edges = checkpoint(edges.select("id", "neighbor_id", "neighbor_label"))
    state = _count_votes(edges.withColumnRenamed("neighbor_label", "vote"))
    for _ in range(steps - 1):
        predictions = state.frame.select(F.col("id").alias("neighbor_id"), "predicted")
        votes = lookup(
            edges, predictions, ["neighbor_id"], "left", state.facts["bytes"]
        )
        previous_checksum = state.facts["checksum"]
        state = _count_votes(
            votes.withColumn("vote", F.coalesce("neighbor_label", "predicted"))
        )
        if state.facts["checksum"] == previous_checksum:
            break
    return unlabelled.select("id").join(state.frame, "id", "left").fillna({"votes": 0})


def _count_votes(votes: DataFrame) -> CheckpointedFrame:
    winners = votes.groupBy("id").agg(
        F.get(tally(F.collect_list("vote")), 0).alias("winner")
    )
    labels = winners.select(
        "id", F.col("winner.label").alias("predicted"), "winner.votes"
    )
    return stage_with_size(labels, checksum=F.bit_xor(F.xxhash64("id", "predicted")))
