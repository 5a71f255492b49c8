"""Helpers for reading documents, materializing intermediate tables and aggregating task counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwarp.llm.kernels.words import slice_batches
from termwarp.plans.staging import cores, new_scratch_path

# An input smaller than this per core may be a single row group, which only one task can read.
SMALL_TABLE_BYTES = 8 << 20
SUM_SLICE_SIZE = 2048

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups and frequent size checks bound writer and reader memory when rows are large.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 2,
}


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``extra_columns`` and ``text`` (empty if null), repartitioning small inputs."""
    return repartition_if_small(
        docs.select(*extra_columns, F.coalesce("text", F.lit("")).alias("text"))
    )


def words(text: Column) -> Column:
    """Split text on ASCII whitespace; null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def compute_text_metric(
    compute: Callable[[pa.RecordBatch], np.ndarray], **extra_columns: Column
) -> Column:
    """Apply ``compute`` to bounded slices of ``text`` and ``extra_columns``, one number per row.

    Null texts are treated as empty. All other columns stay in the JVM.
    """
    names = ["text", *extra_columns]

    @F.arrow_udf("double")
    def metric_udf(*columns: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch(list(columns), names)])
        return pa.array(np.concatenate([np.zeros(0), *map(compute, slices)]))

    return metric_udf(F.coalesce("text", F.lit("")), *extra_columns.values())


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the scanned table is small."""
    scan = frame._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    is_small = int(scan.stats().sizeInBytes()) < cores(frame) * SMALL_TABLE_BYTES
    return frame.repartition(cores(frame)) if is_small else frame


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(F.col("doc_id").isNotNull())


def uniform(salt: str, seed: int) -> Column:
    """Return a pseudorandom number in (0, 1), hashed from ``doc_id`` so retries reproduce it."""
    hashed = F.xxhash64(F.lit(salt), F.lit(seed), F.col("doc_id").cast("bigint"))
    return (F.shiftrightunsigned(hashed, 12) + 0.5) / float(1 << 52)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up shuffle files as soon as each action in this context completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def written(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in the shared scratch directory.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark, "table")
    with shuffles_released(spark):
        frame.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def distributed_bincount(
    frame: DataFrame,
    to_bins: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count how often ``to_bins`` yields each index below ``size``, across all partitions.

    Each task builds a local histogram, whose slices are then summed by separate tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for bin_indices in to_bins(batches):
            counts += np.bincount(bin_indices, minlength=size)
        if counts.any():
            starts = range(0, size, SUM_SLICE_SIZE)
            slices = [
                counts[start : start + SUM_SLICE_SIZE].tobytes() for start in starts
            ]
            yield pa.record_batch({"first": list(starts), "counts": slices})

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["counts"])
        total = sum(np.frombuffer(buffer, np.int64) for buffer in buffers)
        yield pa.record_batch({"first": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "first bigint, counts binary"
    slice_sums = (
        frame.mapInArrow(count_partition, schema)
        .groupBy("first")
        .applyInArrow(merge_counts, schema)
    )
    totals = np.zeros(size, np.int64)
    for start, buffer in slice_sums.collect():
        totals[start : start + SUM_SLICE_SIZE] = np.frombuffer(buffer, np.int64)
    return totals
