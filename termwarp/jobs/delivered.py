"""Ingest and classify delivered review files, tracking the status of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import REVIEWS
from termwarp.jobs.loading import read_loaded_records, write_deliveries
from termwarp.learning.encoder import prepare_search_splits
from termwarp.operators.cleaning import REVIEW_CLEANER
from termwarp.operators.features import Features
from termwarp.operators.neighbors import DEFAULT_NUM_NEIGHBORS, NeighborSearch, vote
from termwarp.operators.vocabulary import REVIEW_RULE, TermRule
from termwarp.plans.ranking import with_global_index
from termwarp.plans.staging import checkpoint_with_metrics
from termwarp.sources.inputs import read_corpus
from termwarp.sources.outputs import read_result, write_csv, write_report

_RECORD_KEY = ["file_id", "record_no"]


def classify_deliveries(
    spark: SparkSession,
    files_path: str,
    train_path: str,
    output_path: str,
    k: int = DEFAULT_NUM_NEIGHBORS,
    min_df: int = REVIEW_RULE.min_df,
) -> dict:
    """Predict sentiment for unlabelled delivered reviews, training on stored and delivered labels.

    Writes the records and quarantine tables, and the predictions as CSV. Distance ties are broken
    in favor of stored reviews, then delivered reviews in file and record order.
    """
    counts = write_deliveries(
        spark, files_path, "reviews", output_path, decimal_labels=True
    )
    records_df = spark.read.parquet(f"{output_path}/records")
    stored_df = read_corpus(spark, train_path, REVIEWS, labelled=True)
    train_df = _assign_tiebreak_ids(
        REVIEWS.labelled(stored_df), REVIEWS.labelled(records_df, *_RECORD_KEY)
    )
    test_df = REVIEWS.unlabelled(records_df, *_RECORD_KEY)

    features = Features.fit(
        train_df, test_df, REVIEW_CLEANER, TermRule(min_df, by_mean=True)
    )
    examples, queries = prepare_search_splits(features)
    predictions = checkpoint_with_metrics(
        vote(NeighborSearch(examples, k).exact(queries))
    )
    output_df = predictions.frame.select(
        *_RECORD_KEY, "id", F.col("predicted").alias("sentiment")
    )
    write_csv(output_df, f"{output_path}/predictions", _RECORD_KEY, predictions.rows)

    valid_counts = {
        "labelled": counts.pop("ok", 0) - predictions.rows,
        "predicted": predictions.rows,
    }
    num_skipped = REVIEWS.unlabelled(stored_df).count()
    report = {
        "records": valid_counts | counts,
        "skipped_training_rows": num_skipped,
        **features.summary(),
    }
    write_report(spark, output_path, report)
    return report


def read_classified(spark: SparkSession, output_path: str) -> DataFrame:
    """Read every record processed by :func:`classify_deliveries`, with its status and sentiment."""
    schema = "file_id bigint, record_no int, id bigint, predicted int"
    predictions_df = read_result(spark, f"{output_path}/predictions", schema).drop("id")
    records_df = read_loaded_records(spark, output_path).join(
        predictions_df, _RECORD_KEY, "left"
    )
    return records_df.selectExpr(
        *_RECORD_KEY,
        "if(status = 'ok', if(sentiment IS NULL, 'predicted', 'labelled'), status) AS status",
        "id",
        "coalesce(sentiment, predicted) AS sentiment",
    )


def _assign_tiebreak_ids(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Union both inputs, assigning delivered rows ids that sort after all stored ids.

    Stored ids are reassigned only if they are large enough for the new ids to risk overflow.
    """
    max_id = stored_df.agg(F.max("id")).first()[0] or 0
    if max_id > 1 << 62:
        stored_df = with_global_index(stored_df, ["id"], "id")
        max_id = 1 << 62
    indexed_df = with_global_index(delivered_df, _RECORD_KEY, "id").drop(*_RECORD_KEY)
    return stored_df.unionByName(indexed_df.withColumn("id", F.col("id") + max_id + 1))
