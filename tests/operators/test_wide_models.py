"""Test that models train on every term when the vocabulary exceeds MLlib's dense vector size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from termwarp.learning import linear, vectors
from termwarp.learning.descent import minimize
from termwarp.learning.topics import fit_topics
from termwarp.plans import joins
from tests.operators.test_examples import bags, fit
from tests.support import collect_rows


def test_topics_take_in_rare_terms(spark):
    sports_text = "goal goal goal team team referee"
    finance_text = "bank bank bank loan loan audit"
    texts = [sports_text] * 20 + [finance_text] * 20 + ["audit audit audit", ""]
    documents = bags(spark, texts, [0] * 20 + [1] * 20 + [2, None])
    rows = fit_topics(documents, fit(documents), k=2, top_terms=3).collect()
    top_by_label = {
        row.label: row for row in rows if row.kind == "class" and row.rank == 1
    }
    for label, text in enumerate([sports_text, finance_text, finance_text]):
        terms = {
            row.term
            for row in rows
            if row.term and row.topic == top_by_label[label].topic
        }
        assert terms == set(text.split())
        assert top_by_label[label].weight > 0.9


def test_fit_topics_trains_on_every_document(spark):
    texts = [f"{'goal team' if i % 2 else 'bank loan'} marker{i}" for i in range(3000)]
    documents = bags(spark, texts, [0] * len(texts))
    rows = fit_topics(documents, fit(documents), k=2, top_terms=4000).collect()
    terms = {
        row.term
        for row in rows
        if row.kind == "term" and row.weight >= 1 / (6 * len(texts))
    }
    assert terms == {term for text in texts for term in text.split()}


def test_minimize_converges_on_quadratic_objective(spark):
    def quadratic_objective(weights):
        curvature = F.col("term") ** 2
        residual = F.col("weight") - F.col("term")
        loss = weights.agg(F.sum(curvature * residual**2)).first()[0]
        return loss, weights.withColumn("slope", 2 * curvature * residual)

    initial_df = spark.range(1, 4, numPartitions=2).selectExpr(
        "id AS term", "0D AS weight"
    )
    solution = np.array(
        sorted(collect_rows(minimize(quadratic_objective, initial_df, 1e-5)))
    )
    assert solution[:, 1] == pytest.approx([1, 2, 3], abs=1e-5)


def test_fit_logistic_does_not_checkpoint_a_row_per_term_occurrence(spark, monkeypatch):
    texts = ["good fine film", "bad dull film", "good dull plot", "bad fine plot"] * 10
    documents = bags(spark, texts, [1, 0, 1, 0] * 10)
    vocabulary = fit(documents)
    checkpoint = type(documents).checkpoint
    saved_dfs = []
    monkeypatch.setattr(
        type(documents),
        "checkpoint",
        lambda df: saved_dfs.append(checkpoint(df)) or saved_dfs[-1],
    )
    model = linear.fit_logistic(vocabulary.encode(documents), vocabulary)
    weights = {
        term: class_weights[1] for term, class_weights in model.weights.collect()
    }
    assert weights["good"] > 1 and weights["bad"] < -1
    assert max(df.count() for df in saved_dfs) == len(texts)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_log_loss_and_gradient_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, ["a", "b"]), (0, ["b"]), (1, []), (0, ["b"])]
    weights = {linear.INTERCEPT_TERM: 0.2, "a": 1.0, "b": -0.5, "unused": 0.3}
    train_df = spark.createDataFrame(rows, "label int, terms array<string>").coalesce(2)
    weights_df = spark.createDataFrame(
        weights.items(), "term string, weight double"
    ).coalesce(1)
    actual_loss, gradient_df = linear._make_log_loss_objective(
        train_df, len(rows), 0.1
    )(weights_df)

    features = np.array(
        [[t in (linear.INTERCEPT_TERM, *doc) for t in weights] for _, doc in rows]
    )
    labels = np.array([label for label, _ in rows])
    coefs = np.array([*weights.values()])
    probabilities = 1 / (1 + np.exp(-(features @ coefs)))
    penalized_coefs = coefs * [0, 1, 1, 1]
    log_loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()
    expected_gradient = (probabilities - labels) @ features / len(
        rows
    ) + 0.2 * penalized_coefs
    assert actual_loss == pytest.approx(
        log_loss + 0.1 * penalized_coefs @ penalized_coefs
    )
    actual_gradient = dict(collect_rows(gradient_df.select("term", "slope")))
    assert actual_gradient == pytest.approx(dict(zip(weights, expected_gradient)))
