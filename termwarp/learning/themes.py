"""Unsupervised clustering of documents into themes with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import elementwise_sum, array_literal, total
from termwarp.learning.vectors import select_feature_terms, with_count_vectors
from termwarp.operators.vocabulary import Vocabulary
from termwarp.plans.copies import DuplicateGroups
from termwarp.plans.joins import lookup, stage_with_size
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import checkpoint, checkpoint_with_metrics

SEED = 1
# Clustering has converged once at most this fraction of documents is closer to another centroid.
REASSIGNMENT_TOLERANCE = 0.01
# Smaller improvements in squared distance are rounding error and do not trigger a reassignment.
MIN_GAIN = 1e-9


class SetKMeans:
    """K-means over non-empty sets of ``terms``, represented as unit vectors.

    Identical sets are deduplicated and weighted by their count.
    """

    def __init__(self, term_sets: DataFrame, vocabulary: Vocabulary, k: int = 8):
        sorted_sets = checkpoint(
            term_sets.select("id", F.sort_array("terms").alias("terms"))
        )
        self._copies = DuplicateGroups.of(
            sorted_sets.where(F.size("terms") > 0), ["terms"]
        )
        distinct = self._copies.distinct
        k = min(k, distinct.rows)
        if k < 2:
            self._assigned = distinct.frame.withColumn("cluster", F.lit(0))
            return
        terms = select_feature_terms(vocabulary)
        counts = with_count_vectors(distinct.spread(), terms)
        vectors = checkpoint(
            Normalizer(inputCol="features", outputCol="unit").transform(counts)
        )
        kmeans = KMeans(
            k=k, featuresCol="unit", predictionCol="cluster", weightCol="copies"
        )
        model = kmeans.setSeed(SEED).setMaxIter(50).setTol(0.01).fit(vectors)
        self._assigned = _fill_empty_clusters(
            model.transform(vectors).drop("features", "unit"), k
        )
        self._settle(k)

    def centres(self) -> DataFrame:
        """Return the centroid of each ``cluster`` as one ``weight`` per ``term``."""
        sizes = self._assigned.groupBy("cluster").agg(F.sum("copies").alias("members"))
        weighted_sum = F.sum(F.col("copies") * F.col("value")).alias("mass")
        sums = self._entries().groupBy("cluster", "term").agg(weighted_sum)
        weight = (F.col("mass") / F.col("members")).alias("weight")
        return lookup(sums, sizes, ["cluster"]).select("cluster", "term", weight)

    def members(self, centroids: DataFrame) -> DataFrame:
        """Return each ``id`` with its ``cluster`` and its ``squared_distance`` to the centroid."""
        squared_norms = centroids.groupBy("cluster").agg(
            F.sum(F.col("weight") ** 2).alias("norm")
        )
        dot_products = (
            lookup(self._entries(), centroids, ["cluster", "term"])
            .groupBy("digest", "cluster")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
        )
        distance = F.greatest(1 - 2 * F.col("product") + F.col("norm"), F.lit(0.0))
        distances = lookup(dot_products, squared_norms, ["cluster"]).withColumn(
            "squared_distance", distance
        )
        return self._copies.attach(distances).select(
            "id", "cluster", "squared_distance"
        )

    def _settle(self, k: int) -> None:
        """Check assignments over the full vocabulary and run Lloyd's algorithm to convergence."""
        reassignment_rate = F.expr(
            "sum(if(nearest != cluster, copies, 0)) / sum(copies)"
        )
        while True:
            staged = checkpoint_with_metrics(
                self._with_nearest(k), restless=reassignment_rate
            )
            if staged.facts["restless"] <= REASSIGNMENT_TOLERANCE:
                return
            reassigned = staged.frame.withColumn("cluster", F.col("nearest")).drop(
                "nearest"
            )
            self._assigned = _fill_empty_clusters(reassigned, k)

    def _with_nearest(self, k: int) -> DataFrame:
        """Add the ``nearest`` cluster to each assigned set; ties keep the current cluster."""
        weights = (
            total(F.when(F.col("cluster") == cluster, F.col("weight")))
            for cluster in range(k)
        )
        by_term = self.centres().groupBy("term").agg(F.array(*weights).alias("weights"))
        centroids = stage_with_size(
            by_term, norms=elementwise_sum(F.transform("weights", lambda w: w * w), k)
        )
        # Squared distances, omitting the constant 1 contributed by the unit vector's norm.
        shifted_distances = (
            squared_norm - 2 * F.col("sums")[cluster] / F.sqrt(F.size("terms"))
            for cluster, squared_norm in enumerate(centroids.facts["norms"])
        )
        gain = "gaps[cluster] - array_min(gaps)"
        best = "array_position(gaps, array_min(gaps)) - 1"
        return (
            lookup(
                self._entries(),
                centroids.frame,
                ["term"],
                size=centroids.facts["bytes"],
            )
            .groupBy("digest", "id", "copies", "cluster")
            .agg(
                F.collect_list("term").alias("terms"),
                elementwise_sum(F.col("weights"), k).alias("sums"),
            )
            .withColumn("gaps", F.array(*shifted_distances))
            .withColumn(
                "nearest", F.expr(f"if({gain} > {MIN_GAIN}, int({best}), cluster)")
            )
            .drop("sums", "gaps")
        )

    def _entries(self) -> DataFrame:
        normalized = self._assigned.withColumn("value", 1 / F.sqrt(F.size("terms")))
        return normalized.withColumn("term", F.explode("terms")).drop("terms")


def _fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty cluster by reassigning a set from a cluster that has more than one."""
    staged = checkpoint_with_metrics(assignments, used=F.collect_set("cluster"))
    empty_clusters = sorted(set(range(k)) - set(staged.facts["used"]))
    if not empty_clusters:
        return staged.frame
    candidates = top_n_per_group(staged.frame, ["cluster"], ["id"], k).where(
        F.col("rank") > 1
    )
    ids_to_move = [
        row.id
        for row in candidates.orderBy("rank", "id").limit(len(empty_clusters)).collect()
    ]
    cluster_by_id = F.map_from_arrays(
        array_literal(ids_to_move, "bigint"), array_literal(empty_clusters, "int")
    )
    return staged.frame.withColumn(
        "cluster", F.coalesce(cluster_by_id[F.col("id")], "cluster")
    )
