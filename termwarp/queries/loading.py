"""Queries for ingesting delivered CSV files and validating input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import CORPORA
from termwarp.jobs.delivered import classify_deliveries, read_classified
from termwarp.jobs.loading import load_deliveries, read_loaded_records
from termwarp.operators.series_pairs import parse_pairs
from termwarp.operators.validation import validate_corpus, validate_series_pairs
from termwarp.plans.staging import new_scratch_path
from termwarp.queries.inputs import Tables


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    output_path = new_scratch_path(spark, f"loaded-{dataset}")
    load_deliveries(
        spark, Tables(spark, data_dir).path("csv_files"), dataset, output_path
    )
    return read_loaded_records(spark, output_path)


def load_news_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered article files and return both loaded and quarantined records.

    An invalid record is quarantined with the first check it fails (``field_count``, ``bad_id`` or
    ``bad_label``), so one malformed record does not block the rest of its file.
    """
    return _load_dataset(spark, data_dir, "news")


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered review files and return both loaded and quarantined records."""
    return _load_dataset(spark, data_dir, "reviews")


def load_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered series pair files and return both loaded and quarantined records.

    A record can fail with ``field_count``, ``bad_id`` or ``bad_series``. An empty list is a valid
    series.
    """
    return _load_dataset(spark, data_dir, "series")


def classify_delivered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered review with its outcome: used for training, predicted or quarantined.

    Decimal labels such as ``1.0`` are accepted. Missing or duplicate ids never cause records to be
    merged or dropped.
    """
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "delivered-reviews")
    classify_deliveries(
        spark, tables.path("csv_files"), tables.path("reviews_train"), output_path
    )
    return read_classified(spark, output_path)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each input table that fail each data quality check.

    Intended for review before a long run. A row can fail several checks. Among rows with identical
    text, all but one count as duplicates.
    """
    tables = Tables(spark, data_dir)
    reports = {
        "series_pairs": validate_series_pairs(parse_pairs(tables["series_pairs"]))
    }
    for prefix, corpus in CORPORA.items():
        for name in (f"{prefix}_train", f"{prefix}_test"):
            reports[name] = validate_corpus(tables[name], corpus)
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
