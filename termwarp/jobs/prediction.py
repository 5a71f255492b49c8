"""Batch inference on new documents with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwarp.corpora import CORPORA
from termwarp.learning.encoder import Encoder
from termwarp.learning.linear import LinearModel
from termwarp.learning.neighbor_model import NeighborModel, is_neighbor_model
from termwarp.plans.staging import checkpoint_with_metrics
from termwarp.sources.files import require_path_absent
from termwarp.sources.inputs import read_corpus
from termwarp.sources.outputs import write_predictions


def apply_model(
    spark: SparkSession, model_folder: str, documents_df: DataFrame
) -> DataFrame:
    """Return ``predicted`` labels for documents with ``id`` and ``text``, using any saved model."""
    if is_neighbor_model(spark, model_folder):
        return NeighborModel(spark, model_folder).predict(documents_df)
    encoded_df = Encoder.load(spark, model_folder).sets(documents_df)
    return LinearModel.load(spark, model_folder).predict(encoded_df)


def predict(
    spark: SparkSession,
    model_folder: str,
    corpus: str,
    test_path: str,
    output_path: str,
) -> None:
    """Write a saved model's predictions for test documents from the news or reviews corpus."""
    if corpus not in CORPORA:
        raise ValueError(f"corpus must be one of {list(CORPORA)}, not {corpus!r}")
    require_path_absent(spark, output_path)
    corpus_spec = CORPORA[corpus]
    documents_df = corpus_spec.documents(read_corpus(spark, test_path, corpus_spec))
    write_predictions(
        checkpoint_with_metrics(apply_model(spark, model_folder, documents_df)),
        output_path,
        corpus_spec,
    )
