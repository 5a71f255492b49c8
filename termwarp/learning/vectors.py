"""Convert term lists to sparse feature vectors for MLlib."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.operators.vocabulary import Vocabulary

MAX_DIMENSIONS = 1 << 18


def select_feature_terms(vocabulary: Vocabulary) -> list[str]:
    """Return the terms to use as features, in descending order of document frequency.

    MLlib sends a dense model to every task, so the number of features must be capped. The MLlib fit
    only initializes a fit over the full vocabulary, which stores the model as a table and checks
    for convergence.
    """
    top_terms = vocabulary.table.orderBy(F.desc("documents"), "term").limit(
        MAX_DIMENSIONS
    )
    return [row.term for row in top_terms.collect()]


def with_count_vectors(
    df: DataFrame, terms: list[str], column: str = "terms"
) -> DataFrame:
    """Add a ``features`` vector with the count of each given term in the array ``column``."""
    return CountVectorizerModel.from_vocabulary(terms, column, "features").transform(df)
