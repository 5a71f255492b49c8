"""Pack tokenized documents into fixed-length training sequences.

Documents are split into chunks: full-length sequences and one remainder. Only the histogram of
chunk lengths is collected to the driver. A cutting-stock solver turns it into packing patterns, and
the chunks, ranked by length, fill the slots of those patterns in order.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.kernels.ragged import offsets, concat_ranges
from termwarp.llm.frames import select_texts, written
from termwarp.llm.kernels.cutting_stock import solve_cutting_stock
from termwarp.llm.kernels.words import slice_batches
from termwarp.llm.tokenizing import WordCachingTokenizer
from termwarp.plans.joins import broadcast_if_small, stage_with_size
from termwarp.plans.ranking import with_global_index
from termwarp.plans.shipping import broadcast_by_value

ID_BYTES = 4
# The solver holds a square matrix with one row per length, which takes 512 MB at this capacity.
MAX_CAPACITY = 8192

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class Slots(NamedTuple):
    """Slots for ``pieces`` equal-length chunks, in groups of ``abreast`` every ``stride`` tokens.

    ``address`` is the token offset of the first slot in the concatenation of all sequences.
    """

    length: int
    address: int
    pieces: int
    abreast: int
    stride: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.002,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Each document is encoded in full and terminated with ``end_id``. Returns one row per chunk with
    ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids`` (little-endian
    uint32). Excluding the last sequence, the padding fraction is at most ``max_padding``:
    remainders are split again if packing them whole would exceed it. The tokenizer defaults to
    ``byte_bpe_50k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.

    Null and empty texts encode to just ``end_id``, and invalid UTF-8 becomes U+FFFD. Every row is
    packed, even with a null or duplicate id, and equal-length chunks are assigned to slots in
    ``doc_id`` order. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < capacity <= MAX_CAPACITY:
        raise ValueError(f"the capacity must lie between 1 and {MAX_CAPACITY}")
    chunks_df = _tokenize_and_split(docs, tokenizer_file, capacity, end_id)
    chunks_df = written(chunks_df.withColumn("piece", F.monotonically_increasing_id()))
    sort_keys = ["length", "doc_id", "start", "piece"]
    ranked_df = with_global_index(
        chunks_df.select(*sort_keys), sort_keys, "rank", save=written
    )

    plan = plan_slots(
        dict(ranked_df.groupBy("length").count().collect()), capacity, max_padding
    )
    columns = dict(
        zip(Slots._fields, np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T)
    )
    columns["first_rank"] = offsets(columns["pieces"])[:-1]
    slots_df = docs.sparkSession.createDataFrame(pa.table(columns))
    addresses_df = (
        ranked_df.join(F.broadcast(slots_df), "length")
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .where("turn >= 0 AND turn < pieces")
        .selectExpr(
            "piece",
            "address + turn div abreast * stride + turn % abreast * length AS at",
        )
    )
    assigned_df = chunks_df.join(
        broadcast_if_small(stage_with_size(addresses_df)), "piece"
    )
    return _split_at_sequence_boundaries(assigned_df, capacity)


def assemble_sequences(
    chunks_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per ``sequence_id``.

    ``ids`` is padded to ``capacity``, unless ``n_tokens`` is a power of two. ``doc_ids`` and
    ``offsets`` mark where each document starts, for masking cross-document attention.
    """
    boundaries = F.array_sort(F.collect_list(F.struct("offset", "doc_id")))
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        boundaries.doc_id.alias("doc_ids"),
        boundaries.offset.alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_BYTES
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.withColumn(
        "ids", F.rpad("ids", padded_bytes.cast("int"), padding)
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Slots]:
    """Allocate slots for all chunks in a length histogram, sorted by ascending length.

    The least-filled bins are discarded until the padding is within ``max_padding``. Their chunks
    are concatenated after all other bins.
    """
    pattern_counts = solve_cutting_stock(histogram, capacity)
    padding_budget = int(
        max_padding * sum(length * count for length, count in histogram.items())
    )
    plan, leftover_counts, address = [], Counter(), 0
    for pattern in sorted(pattern_counts, key=lambda pattern: (-sum(pattern), pattern)):
        padding = capacity - sum(pattern)
        n_bins = (
            min(pattern_counts[pattern], padding_budget // padding)
            if padding
            else pattern_counts[pattern]
        )
        padding_budget -= n_bins * padding
        offset = 0
        for length, chunks_per_bin in Counter(pattern).items():
            plan.append(
                Slots(
                    length,
                    address + offset,
                    n_bins * chunks_per_bin,
                    chunks_per_bin,
                    capacity,
                )
            )
            leftover_counts[length] += (
                pattern_counts[pattern] - n_bins
            ) * chunks_per_bin
            offset += length * chunks_per_bin
        address += n_bins * capacity
    for length, count in sorted(leftover_counts.items()):
        plan.append(Slots(length, address, count, 1, length))
        address += count * length
    return sorted(slots for slots in plan if slots.pieces)


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | None, capacity: int, end_id: int
) -> DataFrame:
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    broadcast_tokenizer = broadcast_by_value(
        docs.sparkSession, WordCachingTokenizer(path.read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in slice_batches(batches):
            token_ids, token_counts = broadcast_tokenizer.value.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4"
            )
            token_counts = token_counts + 1
            chunks_per_doc = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunks_per_doc)
            starts = capacity * concat_ranges(
                np.zeros_like(token_counts), chunks_per_doc
            )
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            byte_offsets = (ID_BYTES * offsets(lengths)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), buffers
                    ),
                }
            )

    texts_df = select_texts(docs, F.col("doc_id").cast("bigint"))
    return texts_df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def _split_at_sequence_boundaries(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Split each chunk, starting at global token offset ``at``, into one row per sequence it spans."""
    sequence_ids = F.expr(
        f"sequence(at div {capacity}, (at + length - 1) div {capacity})"
    )
    sequence_start = F.col("sequence_id") * capacity
    slice_start = F.greatest("at", sequence_start)
    length = (
        F.least(F.col("at") + F.col("length"), sequence_start + capacity) - slice_start
    )
    offset_in_chunk = slice_start - F.col("at")
    token_ids = F.substring(
        "ids",
        (offset_in_chunk * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    return chunks_df.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (F.col("start") + offset_in_chunk).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (slice_start - sequence_start).alias("offset"),
        token_ids.alias("ids"),
    )
