"""Load delivered CSV files into typed tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.corpora import CORPORA
from termwarp.plans.staging import checkpoint, run_concurrently, spread
from termwarp.sources.deliveries import parse_corpus_records, parse_series_records
from termwarp.sources.files import require_path_absent
from termwarp.sources.outputs import write_report
from termwarp.sources.tables import SCHEMAS

DATASETS = [*CORPORA, "series"]


def load_deliveries(
    spark: SparkSession,
    files_path: str,
    dataset: str,
    output_path: str,
    decimal_labels: bool = False,
) -> dict:
    """Load news, reviews or series files into the records and quarantine tables.

    Set decimal_labels to accept labels such as 1.0. Downstream jobs read the records table.
    """
    counts = write_deliveries(spark, files_path, dataset, output_path, decimal_labels)
    report = {"loaded": counts.pop("ok", 0), "quarantined": sum(counts.values())}
    write_report(spark, output_path, report)
    return report


def write_deliveries(
    spark: SparkSession,
    files_path: str,
    dataset: str,
    output_path: str,
    decimal_labels: bool,
) -> dict[str, int]:
    """Write the ``records`` and ``quarantine`` tables and return record counts by status."""
    if dataset not in DATASETS:
        raise ValueError(f"dataset must be one of {DATASETS}, not {dataset!r}")
    require_path_absent(spark, output_path)
    files_df = spark.read.schema(SCHEMAS["csv_files"]).parquet(files_path)
    dataset_df = spread(files_df.where(F.col("dataset") == dataset), "file_id")
    if dataset in CORPORA:
        records_df = checkpoint(
            parse_corpus_records(dataset_df, CORPORA[dataset], decimal_labels)
        )
    else:
        records_df = checkpoint(parse_series_records(dataset_df))
    valid_df = records_df.where("status = 'ok'").drop("status")
    invalid_df = records_df.where("status != 'ok'").select(
        "file_id", "record_no", "status"
    )
    counts, *_ = run_concurrently(
        spark,
        records_df.groupBy("status").count().collect,
        lambda: valid_df.write.parquet(f"{output_path}/records"),
        lambda: invalid_df.write.parquet(f"{output_path}/quarantine"),
    )
    return dict(sorted(counts))


def read_loaded_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all records of a load with their ``status``. Quarantined rows have null data columns."""
    quarantine_reader = spark.read.schema(
        "file_id bigint, record_no int, status string"
    )
    valid_df = spark.read.parquet(f"{output_path}/records").withColumn(
        "status", F.lit("ok")
    )
    return quarantine_reader.parquet(f"{output_path}/quarantine").unionByName(
        valid_df, allowMissingColumns=True
    )
