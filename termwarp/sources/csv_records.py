"""Parallel record splitting for CSV files with line breaks in quoted fields.

A task that starts mid-file cannot know whether it is inside a quoted field. The first pass
therefore scans each input split under both assumptions: ``opens`` is true if the split ends inside
quotes when starting outside, and ``stays`` is true if it does so when starting inside. Composing
these flags in file order gives the initial quote state of every split. The second pass extracts
records locally within each split. Only the fragments of records that span a split boundary (at most
one record per boundary) are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termwarp.kernels.quoting import LineChunk, drop_blank_pieces
from termwarp.plans.joins import lookup
from termwarp.plans.staging import CheckpointedFrame, checkpoint_with_metrics

_SPLIT_FIELDS = {"file": pa.string(), "block": pa.int64()}
_FLAG_FIELDS = dict.fromkeys(["opens", "stays", "multi_line"], pa.bool_())
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {**_SPLIT_FIELDS, **_FLAG_FIELDS, "heading": pa.binary(), "bytes": pa.int64()}
)
_FRAGMENT_SCHEMA = pa.schema(
    {**_SPLIT_FIELDS, "row": pa.int64(), "text": pa.binary(), "is_whole": pa.bool_()}
)
# Sentinel row number for a fragment that continues a record from an earlier split.
_CONTINUATION_ROW = -1


def scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line as ``value``, with its ``file``, split offset ``block`` and ``split`` key."""
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS block"
    )
    return lines_df.withColumn("split", split_key())


def split_key(file: Column | str = "file", block: Column | str = "block") -> Column:
    """Hash a split to an 8-byte join key, so metadata for millions of splits can be broadcast."""
    return F.xxhash64(file, block)


def summarize_splits(lines_df: DataFrame) -> CheckpointedFrame:
    """Return one row per split, with its file's ``header``. Raise ValueError on an unclosed quote.

    ``quoted`` is true if the split starts inside quotes, ``headed`` is true if it contains the
    header, and ``bytes`` is its size. A file has a ``multi_line`` split if and only if it contains
    a quoted line break.
    """
    summaries_df = lines_df.mapInArrow(
        _summarize_split_batches, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    file_window = Window.partitionBy("file").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Equal flags reset the quote state regardless of earlier splits; `opens` alone toggles it.
    opens = F.col("opens")
    stays = F.col("stays")
    flips = F.col("flips")
    last_reset = F.last(F.when(opens == stays, opens.cast("int") + flips), True).over(
        file_window
    )
    splits_df = (
        summaries_df.withColumn("flips", F.count_if(opens & ~stays).over(file_window))
        .withColumn("ends_quoted", (F.coalesce(last_reset, F.lit(0)) + flips) % 2 == 1)
        .select(
            *("file", "block", "bytes", "multi_line"),
            F.first("heading", True)
            .over(full_file_window)
            .cast("string")
            .alias("header"),
            F.lag("ends_quoted", 1, False).over(file_window).alias("quoted"),
            (
                F.isnotnull("heading") & (F.count("heading").over(file_window) == 1)
            ).alias("headed"),
            F.last("ends_quoted").over(full_file_window).alias("unclosed"),
        )
    )
    checkpointed = checkpoint_with_metrics(
        splits_df, unclosed=F.min(F.when(F.col("unclosed"), F.col("file")))
    )
    if checkpointed.facts["unclosed"]:
        raise ValueError(f"{checkpointed.facts['unclosed']} ends inside a quoted field")
    return checkpointed


def extract_records(lines_df: DataFrame, splits: CheckpointedFrame) -> DataFrame:
    """Return the ``text`` and ``position`` of each record, skipping headers and blank records.

    Quoted line breaks are preserved. A record that spans a split boundary instead produces one
    ``fragment`` per split, to be passed to :func:`reassemble_records`.
    """
    non_default_df = splits.frame.where("quoted OR headed != (block = 0)")
    start_states_df = non_default_df.select(
        split_key().alias("split"), "quoted", "headed"
    )
    joined_df = lookup(
        lines_df, start_states_df, ["split"], "left", size=24 * splits.rows
    )
    joined_df = joined_df.fillna({"quoted": False}).withColumn(
        "headed", F.expr("nvl(headed, block = 0)")
    )
    return joined_df.mapInArrow(
        _extract_fragment_batches, from_arrow_schema(_FRAGMENT_SCHEMA)
    ).selectExpr(
        "if(is_whole, string(text), NULL) AS text",
        "if(is_whole, NULL, string(text)) AS fragment",
        "struct(file, block, row) AS position",
    )


def reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate (``fragment``, ``position``) rows into (``text``, ``position``) records."""
    file_window = Window.partitionBy("file").orderBy("position")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "fragment")))
    return (
        fragments_df.select("*", "position.file")
        .withColumn(
            "record",
            F.count_if(F.col("position.row") != _CONTINUATION_ROW).over(file_window),
        )
        .groupBy("file", "record")
        .agg(
            F.array_join(sorted_fragments.fragment, "").alias("text"),
            F.min("position").alias("position"),
        )
        .select("text", "position")
    )


def _splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Group batches by split, yielding each split's metadata and an iterator of its line chunks."""

    def iter_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["split"])) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                (split,) = batch.drop_columns("value").slice(start, 1).to_pylist()
                yield split, batch["value"][start:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarize_split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _splits(batches):
        summary = {"opens": False, "stays": True, "multi_line": False, "bytes": 0}
        for chunk in chunks:
            lines = LineChunk(chunk)
            summary["bytes"] += chunk.nbytes
            summary["multi_line"] |= bool(lines.quoted_breaks(summary["opens"]).any())
            for flag in ("opens", "stays"):
                summary[flag] = bool(lines.quoted_breaks(summary[flag])[-1])
            if "heading" not in summary and len(
                texts := drop_blank_pieces(lines.pieces())
            ):
                summary["heading"] = texts[0].as_py()
        yield pa.RecordBatch.from_pylist([split | summary], _SPLIT_SUMMARY_SCHEMA)


def _extract_fragment_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _splits(batches):
        for start_row, texts, is_whole in _parse_split(
            chunks, split["quoted"], split["headed"]
        ):
            split_cols = (pa.repeat(split[name], len(texts)) for name in _SPLIT_FIELDS)
            row_numbers = start_row + np.arange(len(texts))
            whole_flags = np.full(len(texts), is_whole)
            yield pa.record_batch(
                [*split_cols, row_numbers, texts, whole_flags], schema=_FRAGMENT_SCHEMA
            )


def _parse_split(
    chunks: Iterable[pa.Array], in_quotes: bool, skip_header: bool
) -> Iterator[tuple]:
    """Yield a split's records and fragments in batches of ``(start_row, texts, is_whole)``."""
    is_continuation = in_quotes
    pending = []
    row_number = 0
    for lines in map(LineChunk, chunks):
        quoted_breaks = lines.quoted_breaks(in_quotes)
        pieces = lines.pieces(~quoted_breaks)
        in_quotes = quoted_breaks[-1]
        pending.append(pieces[0].as_py())
        if len(pieces) == 1:
            continue
        first_record = pa.array([b"".join(pending)])
        pending = [pieces[-1].as_py()]
        if is_continuation:
            yield _CONTINUATION_ROW, first_record, False
            first_record = first_record[:0]
            is_continuation = False
        if len(
            records := drop_blank_pieces(pa.concat_arrays([first_record, pieces[1:-1]]))
        ):
            records = records[int(skip_header) :]
            skip_header = False
            yield row_number, records, True
            row_number += len(records)
    if in_quotes:
        yield _CONTINUATION_ROW if is_continuation else row_number, pa.array(
            [b"".join(pending)]
        ), False
