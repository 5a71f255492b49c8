"""Read and write job results as directories of CSV files with headers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import Corpus
from termwarp.plans.staging import CheckpointedFrame
from termwarp.sources.files import write_json

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
REPORT_FILE = "_report.json"
ROWS_PER_FILE = 5_000_000

_log = logging.getLogger(__name__)


def write_csv(rows: DataFrame, path: str, order: Sequence[str], count: int) -> None:
    """Write CSV to a new directory, globally sorted by ``order`` when read in file name order.

    ``count`` is the approximate row count and determines the number of files. Range partitioning
    into multiple files evaluates the input twice, so checkpoint expensive input first.
    """
    num_files = count // ROWS_PER_FILE + 1
    sorted_df = rows.repartitionByRange(num_files, *order).sortWithinPartitions(*order)
    sorted_df.write.csv(path, **CSV_OPTIONS)


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV result, applying ``schema`` by position. Multiline fields are not supported."""
    return spark.read.csv(path, schema, header=True, escape='"')


def write_predictions(
    predictions: CheckpointedFrame, path: str, corpus: Corpus
) -> None:
    """Write ``id`` and ``predicted`` using the corpus's header names."""
    headers = corpus.id_header, corpus.prediction_header
    renamed_df = predictions.frame.select("id", "predicted").toDF(*headers)
    write_csv(renamed_df, path, [corpus.id_header], predictions.rows)


def write_distances(distances: CheckpointedFrame, path: str) -> None:
    """Write ``id,distance`` without rounding; null distances are written as empty fields."""
    typed_df = distances.frame.select(
        F.col("id").cast("bigint"), F.col("distance").cast("double")
    )
    write_csv(typed_df, path, ["id"], distances.rows)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Log a job's metrics and save them in its output directory, in a file Spark readers ignore."""
    _log.info("%s: %s", path, report)
    write_json(spark, f"{path}/{REPORT_FILE}", report)
