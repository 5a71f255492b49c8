"""Read CSV files as string columns, taking each file's schema from its own header."""

from __future__ import annotations

import csv
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from termwarp.plans.joins import lookup
from termwarp.plans.ranking import with_cumulative_offset
from termwarp.plans.staging import (
    PARTITION_BYTES,
    CheckpointedFrame,
    checkpoint,
    evaluate_once,
)
from termwarp.sources import csv_records

# Sort key for records across all files: ``file``, then ``block`` (split offset), then ``row``.
POSITION_COLUMN = "_position"
# With more distinct first lines than this, the files are assumed to lack headers.
MAX_HEADERS = 1_000
# Up to this many splits, each header group reads only its own files. Above it, each scans them all.
LISTED_SPLITS = 100_000

_RAGGED, _FRAGMENT = "_ragged_record", "_fragment"
# RFC 4180: quoted fields may contain line breaks and doubled quotes, and backslashes are literal.
_CSV_READ_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _RAGGED}

ColumnSelector = Callable[[DataFrame], list[Column]]


def scan_csv(
    spark: SparkSession, path: str, columns: ColumnSelector | None = None
) -> list[DataFrame]:
    """Return one checkpointed DataFrame per distinct header at ``path``.

    Each has the selected columns (all by default) plus ``POSITION_COLUMN``. A first pass over the
    lines discovers the headers. Each splittable file is then read by multiple tasks without a full
    shuffle. A record whose field count differs from its header's raises an error.
    """
    splits = csv_records.summarize_splits(csv_records.scan_lines(spark, [path]))
    should_list_file = F.col("headed") & F.lit(splits.rows <= LISTED_SPLITS)
    header_stats = (
        splits.frame.dropna(subset="header")
        .groupBy("header")
        .agg(
            F.bool_or("multi_line").alias("multi_line"),
            F.bool_or("quoted").alias("crossed"),
            F.count("*").alias("splits"),
            F.sum("bytes").alias("bytes"),
            F.collect_list(F.when(should_list_file, F.col("file"))).alias("files"),
        )
        .orderBy("header")
        .take(MAX_HEADERS + 1)
    )
    if not header_stats:
        raise ValueError(f"{path} holds no CSV file with a header")
    if len(header_stats) > MAX_HEADERS:
        raise ValueError(
            f"the files at {path} have more than {MAX_HEADERS} different headers"
        )
    return [
        _HeaderGroup(path, stats, splits, len(header_stats) == 1, columns).read()
        for stats in header_stats
    ]


def add_row_numbers(rows: DataFrame, output_col: str) -> DataFrame:
    """Add 0-based row numbers in ``POSITION_COLUMN`` order.

    Positions are contiguous within a split, so a per-split offset avoids shuffling the rows.
    """
    position = F.col(POSITION_COLUMN)
    splits_df = rows.groupBy(
        position.file.alias("file"), position.block.alias("block")
    ).agg(F.count("*").alias("rows"), F.min(position.row).alias("first"))
    offsets_df = with_cumulative_offset(
        splits_df, ["file", "block"], "rows", "offset"
    ).select(
        csv_records.split_key().alias("_split"), F.expr("offset - first AS _shift")
    )
    keyed_df = rows.withColumn(
        "_split", csv_records.split_key(position.file, position.block)
    )
    numbered_df = lookup(keyed_df, offsets_df, ["_split"]).withColumn(
        output_col, position.row + F.col("_shift")
    )
    return numbered_df.drop("_split", "_shift")


class _HeaderGroup:
    """Reader for the files at a path that share the same header."""

    def __init__(
        self,
        path: str,
        stats: Row,
        splits: CheckpointedFrame,
        is_only_group: bool,
        columns: ColumnSelector | None,
    ):
        self._facts = stats
        self._splits = splits
        self._columns = columns
        self._spark = splits.frame.sparkSession
        escaped_paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(file)) for file in stats.files
        ]
        self._paths = [path] if is_only_group or not escaped_paths else escaped_paths
        self._is_mixed = not is_only_group and not escaped_paths
        column_names = []
        for name in next(csv.reader([stats.header])):
            is_valid_name = name and name.lower() not in map(str.lower, column_names)
            column_names.append(name if is_valid_name else f"_c{len(column_names)}")
        self._schema = StructType(
            [StructField(name, StringType()) for name in (*column_names, _RAGGED)]
        )

    def read(self) -> DataFrame:
        """Parse, validate and checkpoint the records of this group's files."""
        if not self._facts.multi_line:
            return self._stored(self._single_lines()).drop(_FRAGMENT)
        lines_df = self._own(
            csv_records.scan_lines(self._spark, self._paths), F.col("file")
        )
        parsed_df = self._stored(
            self._parsed(csv_records.extract_records(lines_df, self._splits))
        )
        if not self._facts.crossed:
            return parsed_df.drop(_FRAGMENT)
        fragments_df = (
            parsed_df.select(_FRAGMENT, POSITION_COLUMN)
            .toDF("fragment", "position")
            .dropna()
        )
        reassembled_df = csv_records.reassemble_records(fragments_df).withColumn(
            "fragment", _null_string()
        )
        complete_df = parsed_df.where(F.col(_FRAGMENT).isNull())
        return complete_df.union(
            checkpoint(self._chosen(self._parsed(reassembled_df)))
        ).drop(_FRAGMENT)

    def _single_lines(self) -> DataFrame:
        position = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        reader = self._spark.read.options(
            **_CSV_READ_OPTIONS, header=True, columnPruning=False
        )
        df = reader.csv(self._paths, self._schema).select(
            "*", position.alias(POSITION_COLUMN)
        )
        return self._own(df, F.col(POSITION_COLUMN).file).withColumn(
            _FRAGMENT, _null_string()
        )

    def _own(self, rows: DataFrame, file: Column) -> DataFrame:
        """Filter out rows from files with a different header, if the scan includes any."""
        if not self._is_mixed:
            return rows
        header_splits_df = self._splits.frame.where(
            F.col("headed") & (F.col("header") == self._facts.header)
        )
        file_keys_df = header_splits_df.select(F.xxhash64("file").alias("_file"))
        return lookup(
            rows.withColumn("_file", F.xxhash64(file)), file_keys_df, ["_file"]
        ).drop("_file")

    def _parsed(self, records: DataFrame) -> DataFrame:
        fields = evaluate_once(
            F.from_csv("text", self._schema.toDDL(), _CSV_READ_OPTIONS)
        ).alias("fields")
        return records.select(fields, "position", "fragment").select(
            "fields.*",
            F.col("position").alias(POSITION_COLUMN),
            F.col("fragment").alias(_FRAGMENT),
        )

    def _chosen(self, rows: DataFrame) -> DataFrame:
        error_template = "a record of %s does not have the fields of its header: %s"
        error_expr = F.raise_error(
            F.format_string(error_template, F.col(POSITION_COLUMN).file, _RAGGED)
        )
        validated_position = F.when(
            F.col(_RAGGED).isNull(), F.col(POSITION_COLUMN)
        ).otherwise(error_expr)
        rows = rows.withColumn(POSITION_COLUMN, validated_position).drop(_RAGGED)
        if self._columns is None:
            return rows
        return rows.select(
            *self._columns(rows.drop(_FRAGMENT)), POSITION_COLUMN, _FRAGMENT
        )

    def _stored(self, rows: DataFrame) -> DataFrame:
        """Validate and checkpoint rows, repartitioning only large unsplittable files (e.g. gzip)."""
        rows = self._chosen(rows)
        target_partitions = self._facts.bytes // PARTITION_BYTES
        needs_repartition = 2 * self._facts.splits < target_partitions
        return checkpoint(
            rows.repartition(target_partitions, POSITION_COLUMN)
            if needs_repartition
            else rows
        )


def _null_string() -> Column:
    return F.lit(None).cast("string")
