"""Classifiers that scale linearly with corpus size: naive Bayes and logistic regression.

Both are fitted on sets with ``id``, ``label`` and ``terms`` columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.functions.common import total
from termwarp.kernels.ragged import list_lengths
from termwarp.learning.descent import Objective, minimize
from termwarp.learning.vectors import select_feature_terms, with_count_vectors
from termwarp.operators.vocabulary import Vocabulary
from termwarp.plans.joins import fits_broadcast, lookup, stage_with_size
from termwarp.plans.staging import (
    CheckpointedFrame,
    checkpoint,
    ensure_materialized,
    checkpoint_with_metrics,
)
from termwarp.sources.files import read_json, write_json

WEIGHTS_SCHEMA = "term string, weights array<double>"
_SUMS_SCHEMA = "term string, error double, loss double"
# Weights are quantized to multiples of this value. Their sums are then exact, so identical sets get
# identical scores regardless of summation order.
WEIGHT_RESOLUTION = 2.0**-40
# At this tolerance, probabilities are within about 0.001 of those at the optimum.
TOLERANCE = 1e-4
# The intercept is fitted as a term present in every set. Real terms are never empty.
INTERCEPT_TERM = ""


@dataclass(frozen=True)
class LinearModel:
    """A bias and per-term weights for each label. Weights stay in a DataFrame of any size."""

    labels: list[int]
    biases: list[float]
    weights: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        self.weights.write.parquet(f"{path}/weights")
        classes = {"labels": self.labels, "biases": self.biases}
        write_json(self.weights.sparkSession, f"{path}/classes.json", classes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model."""
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights")
        return cls(**read_json(spark, f"{path}/classes.json"), weights=weights)

    def predict(self, sets: DataFrame) -> DataFrame:
        """Return ``id``, the ``predicted`` label and a ``probabilities`` map keyed by label.

        Ties go to the smallest label. A model without labels predicts null. Sets with a null or
        duplicate id are scored independently.
        """
        if not self.labels:
            null_types = {"predicted": "int", "probabilities": "map<int, double>"}
            return sets.select(
                "id", *(F.lit(None).cast(t).alias(c) for c, t in null_types.items())
            )
        rows = checkpoint(
            sets.select("id", "terms", F.monotonically_increasing_id().alias("row"))
        )
        exploded = rows.select("id", "row", F.explode_outer("terms").alias("term"))
        scores = (
            total(F.rint(F.col("weights")[i] / WEIGHT_RESOLUTION)) * WEIGHT_RESOLUTION
            + bias
            for i, bias in enumerate(self.biases)
        )
        grouped = lookup(exploded, self.weights, ["term"], "left").groupBy("id", "row")
        max_score = F.array_max("scores")
        exp_scores = [
            F.exp(F.col("scores")[i] - max_score) for i in range(len(self.labels))
        ]
        probs = F.array(*(exp_score / sum(exp_scores) for exp_score in exp_scores))
        return grouped.agg(F.array(*scores).alias("scores")).select(
            "id",
            F.lit(self.labels)[F.array_position("scores", max_score) - 1].alias(
                "predicted"
            ),
            F.map_from_arrays(F.lit(self.labels), probs).alias("probabilities"),
        )


def _class_sizes(sets: DataFrame) -> dict[int, int]:
    """Count the sets in each class, in label order; only one row per class is collected."""
    return dict(sorted(sets.groupBy("label").count().collect()))


def fit_naive_bayes(sets: DataFrame) -> LinearModel:
    """Fit Bernoulli naive Bayes with add-one smoothing over all terms in the sets.

    The bias is the score of the empty set; each weight is the log-odds added by its term.
    """
    sizes = _class_sizes(sets)
    probs = (
        (F.count_if(F.col("label") == label) + 1) / (size + 2)
        for label, size in sizes.items()
    )
    log_absent = (total(F.log1p(-F.col("chances")[i])) for i in range(len(sizes)))
    by_term = sets.select("label", F.explode("terms").alias("term")).groupBy("term")
    terms = checkpoint_with_metrics(
        by_term.agg(F.array(*probs).cast("array<double>").alias("chances")),
        absent=F.array(*log_absent),
    )
    log_priors = (
        log((size + 1) / (sum(sizes.values()) + len(sizes))) for size in sizes.values()
    )
    biases = [
        prior + absent for prior, absent in zip(log_priors, terms.facts["absent"])
    ]
    weights = F.transform("chances", lambda prob: F.log(prob) - F.log1p(-prob))
    return LinearModel(
        list(sizes), biases, terms.frame.select("term", weights.alias("weights"))
    )


def fit_logistic(
    sets: DataFrame, vocabulary: Vocabulary, penalty: float = 0.005
) -> LinearModel:
    """Fit L2-regularized logistic regression for labels 0 and 1.

    Minimizes the mean log loss plus ``penalty`` times the squared weights. Warm-starts from an
    MLlib fit on the frequent terms, then optimizes all terms until the gradient is within tolerance.
    """
    sets = ensure_materialized(sets.select("label", "terms"))
    sizes = _class_sizes(sets)
    terms = select_feature_terms(vocabulary)
    if len(sizes) < 2 or not terms:
        empty_weights = sets.sparkSession.createDataFrame([], WEIGHTS_SCHEMA)
        return LinearModel(
            list(sizes), [log(size) for size in sizes.values()], empty_weights
        )
    examples = checkpoint(with_count_vectors(sets, terms).select("label", "features"))
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=TOLERANCE
    )
    model = estimator.fit(examples)
    intercept = model.intercept
    coefficients = model.coefficients.toArray()
    table = pa.table(
        {"term": [INTERCEPT_TERM, *terms], "weight": [intercept, *coefficients]}
    )
    weights = sets.sparkSession.createDataFrame(table)
    is_term = F.col("term") != INTERCEPT_TERM
    initial_weights = (
        vocabulary.table.select("term").join(weights, "term", "full").fillna(0.0)
    )
    weights = minimize(
        _make_log_loss_objective(sets, sum(sizes.values()), penalty),
        initial_weights,
        TOLERANCE,
    )
    intercept = weights.where(~is_term).first().weight
    label_weights = weights.where(is_term).selectExpr(
        "term", "array(0D, weight) AS weights"
    )
    return LinearModel(list(sizes), [0.0, intercept], label_weights)


def _make_log_loss_objective(
    sets: DataFrame, num_sets: int, penalty: float
) -> Objective:
    """Build the objective that :func:`fit_logistic` minimizes over ``num_sets`` materialized sets.

    Weights are broadcast when small enough, so each pass shuffles only per-term sums. Larger
    weight tables are joined with the exploded terms.
    """
    term_col = F.explode(F.array_append("terms", INTERCEPT_TERM)).alias("term")
    with_ids = sets.withColumn("id", F.monotonically_increasing_id())
    get_exploded = cache(lambda: checkpoint(with_ids.select("id", "label", term_col)))
    penalized = F.when(F.col("term") != INTERCEPT_TERM, F.col("weight")).otherwise(0.0)

    def objective(weights: DataFrame) -> tuple[float, DataFrame]:
        table = stage_with_size(
            weights.select("term", "weight"), squares=F.sum(penalized**2)
        )
        can_broadcast = fits_broadcast(table.facts["bytes"])
        loss, errors = (
            _errors_via_broadcast(sets, table)
            if can_broadcast
            else _errors_via_join(get_exploded(), table)
        )
        gradient = F.coalesce("error", F.lit(0.0)) / num_sets + 2 * penalty * penalized
        gradient_df = weights.join(errors.hint("merge"), "term", "left").withColumn(
            "slope", gradient
        )
        return loss / num_sets + penalty * table.facts["squares"], gradient_df

    return objective


def _errors_via_broadcast(
    sets: DataFrame, weights: CheckpointedFrame
) -> tuple[float, DataFrame]:
    """Return the total loss and, per ``term``, the summed ``error`` of the sets containing it."""
    bc_weights = sets.sparkSession.sparkContext.broadcast(weights.frame.toArrow())

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = bc_weights.value["term"].combine_chunks()
        values = bc_weights.value["weight"].to_numpy()
        (errors, losses), intercept_idx = (
            np.zeros((2, len(terms))),
            terms.index(INTERCEPT_TERM).as_py(),
        )
        for batch in batches:
            matches = (
                pc.index_in(batch["terms"].flatten(), terms).fill_null(-1).to_numpy()
            )
            row_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["terms"]))[
                matches >= 0
            ]
            term_idx = matches[matches >= 0]
            labels = batch["label"].to_numpy()
            scores = (
                np.bincount(row_idx, values[term_idx], len(batch))
                + values[intercept_idx]
            )
            residuals = np.exp(-np.logaddexp(0, -scores)) - labels
            errors += np.bincount(term_idx, residuals[row_idx], len(terms))
            errors[intercept_idx] += residuals.sum()
            losses[intercept_idx] += (np.logaddexp(0, scores) - labels * scores).sum()
        sums = pa.record_batch({"term": terms, "error": errors, "loss": losses})
        yield sums.filter((errors != 0) | (losses != 0))

    partial_sums = (
        sets.select("label", "terms")
        .mapInArrow(aggregate_partition, _SUMS_SCHEMA)
        .groupBy("term")
    )
    sums = (F.sum(name).alias(name) for name in ("error", "loss"))
    totals = checkpoint_with_metrics(
        partial_sums.agg(*sums), loss=F.coalesce(F.sum("loss"), F.lit(0.0))
    )
    return totals.facts["loss"], totals.frame.drop("loss")


def _errors_via_join(
    exploded: DataFrame, weights: CheckpointedFrame
) -> tuple[float, DataFrame]:
    """Compute the same result as :func:`_errors_via_broadcast` from one row per set and term."""
    loss = F.expr("greatest(score, 0) + log1p(exp(-abs(score))) - label * score")
    error = F.expr("1 / (1 + exp(-score)) - label").alias("error")
    scores = (
        lookup(exploded, weights.frame, ["term"], size=weights.facts["bytes"])
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("score"), F.collect_list("term").alias("terms"))
    )
    scored = checkpoint_with_metrics(scores, loss=F.sum(loss))
    errors = scored.frame.select(F.explode("terms").alias("term"), error).groupBy(
        "term"
    )
    return scored.facts["loss"], errors.agg(F.sum("error").alias("error"))
