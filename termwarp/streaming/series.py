"""Compute DTW distances for a stream of series pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termwarp.operators.dtw_blocks import CHUNK_POINTS
from termwarp.operators.series_pairs import distances, parse_pairs
from termwarp.plans.staging import spread
from termwarp.sources.store import PartitionedTable
from termwarp.streaming.runner import Feed

_SERIES_COLUMNS = ["series_a", "series_b"]


def _open_scored_table(spark: SparkSession, output_path: str) -> PartitionedTable:
    schema = "id bigint, n_a int, n_b int, distance double"
    return PartitionedTable(spark, f"{output_path}/scored", schema)


def _open_quarantine_table(spark: SparkSession, output_path: str) -> PartitionedTable:
    schema = "id bigint, series_a string, series_b string"
    return PartitionedTable(spark, f"{output_path}/quarantine", schema)


def score_pairs_stream(
    spark: SparkSession, feed: Feed, output_path: str, chunk: int = CHUNK_POINTS
) -> StreamingQuery:
    """Append the distances of streamed pairs, and quarantine invalid pairs with their raw text.

    Pairs with more than ``chunk`` points in both series are split across multiple tasks.
    """
    scored = _open_scored_table(spark, output_path)
    quarantine = _open_quarantine_table(spark, output_path)
    is_invalid = F.col("a").isNull() | F.col("b").isNull()
    extra_columns = {
        "n_a": F.array_size("a"),
        "n_b": F.array_size("b"),
        **{name: F.when(is_invalid, F.col(name)) for name in _SERIES_COLUMNS},
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_pairs(spread(batch_df)).withColumns(extra_columns)
        distances_df = distances(parsed_df, chunk, list(extra_columns)).frame
        scored.add(batch_id, distances_df.where("distance IS NOT NULL"))
        quarantine.add(batch_id, distances_df.where("distance IS NULL"))

    pairs_df = feed.read(spark, "series_pairs")
    return feed.start(pairs_df.writeStream.foreachBatch(append_batch), output_path)


def read_scored_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the valid pairs processed so far, with their series lengths and distance."""
    return _open_scored_table(spark, output_path).read()


def read_quarantined_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the raw text of the pairs quarantined so far for containing an invalid series."""
    return _open_quarantine_table(spark, output_path).read()
