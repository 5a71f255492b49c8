"""Assign word IDs by corpus frequency and encode texts as blocks of those IDs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.kernels.ragged import to_lists
from termwarp.llm.frames import written
from termwarp.llm.kernels.words import hash_lowercase_words, slice_batches
from termwarp.plans.joins import broadcast_if_small, stage_with_size
from termwarp.plans.ranking import with_global_index

# Number of most frequent words to broadcast, at 12 bytes each. Rarer words are resolved by a join.
COMMON_WORDS = 1 << 21
BLOCK_BYTES = 4 << 20
COUNT_BUFFER_TOKENS = 1 << 22
# Sentinel that marks the end of a text in a sequence of word hashes.
END_TOKEN_ID = 0

_BLOCKS_SCHEMA = (
    "block bigint, doc_id array<bigint>, train array<boolean>, n_tokens array<bigint>,"
    " ids array<int>, rare array<bigint>"
)


@dataclass(frozen=True)
class WordFrequencies:
    """Run-length encoded counts for all word IDs.

    IDs are ordered by descending count, and N tokens have fewer than sqrt(2N) distinct counts, so
    this stays small for any corpus. The last run is the ID shared by all out-of-vocabulary words.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordFrequencies:
        """Summarize a vocabulary returned by :func:`assign_word_ids`."""
        runs = vocabulary.groupBy("uses").agg(
            F.min("id").alias("first"),
            F.count("*").alias("words"),
            F.max(F.when(F.col("word") == END_TOKEN_ID, F.col("id"))).alias("end"),
        )
        runs = sorted(runs.collect(), key=lambda run: run.first)
        vocab_size = sum(run.words for run in runs)
        return cls(
            np.array([*(run.first for run in runs), vocab_size]),
            np.array([*(run.uses for run in runs), 0]),
            next((run.end for run in runs if run.end is not None), vocab_size),
        )

    @property
    def unknown(self) -> int:
        """The ID of out-of-vocabulary words, which equals the vocabulary size."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The total token count."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray | int) -> np.ndarray:
        """Return the occurrence count for each word ID."""
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        """Convert word counts to unigram probabilities with additive smoothing of 0.5."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.unknown + 1))


@dataclass(frozen=True)
class DocumentBlock:
    """Consecutive documents encoded as word IDs, with row numbers starting at ``first_row``."""

    first_row: int
    doc_ids: pa.Array
    train: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row number of each document."""
        return self.first_row + np.arange(len(self.lengths))


def assign_word_ids(texts: DataFrame) -> DataFrame:
    """Build a vocabulary from the ``text`` column, including the end-of-text token.

    Returns each hashed ``word`` with its count (``uses``) and its ``id``, in descending count order.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, uses bigint"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return with_global_index(counts, [F.desc("uses"), "word"], "id", save=written)


def encode(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode (``doc_id``, ``train``, ``text``) rows as blocks of IDs for :func:`read_blocks`."""
    common_vocab = vocabulary.where(F.col("id") < COMMON_WORDS).select(
        "word", F.col("id").cast("int")
    )
    common_vocab = common_vocab.toArrow().sort_by("word")
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in common_vocab.columns]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_BYTES):
            yield _encode_block(batch, *broadcast_vocab.value)

    numbered_df = texts.withColumn("row", F.monotonically_increasing_id())
    blocks = written(numbered_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA))
    rare_ids_df = (
        blocks.select("block", F.posexplode("rare").alias("place", "word"))
        .join(vocabulary.where(F.col("id") >= COMMON_WORDS), "word")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "id")).alias("resolved"))
    )
    return blocks.drop("rare").join(
        broadcast_if_small(stage_with_size(rare_ids_df)), "block", "left"
    )


def read_blocks(
    batches: Iterator[pa.RecordBatch], unknown_id: int
) -> Iterator[DocumentBlock]:
    """Yield the document blocks in one partition of the output of :func:`encode`."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids = row["ids"].values.to_numpy().astype(np.int64)
        rare_positions = np.flatnonzero(ids >= COMMON_WORDS)
        rare_ids = np.full(len(rare_positions), unknown_id)
        if resolved := row["resolved"].values:
            rare_ids[resolved.field("place").to_numpy()] = resolved.field(
                "id"
            ).to_numpy()
        ids[rare_positions] = rare_ids[ids[rare_positions] - COMMON_WORDS]
        is_train = row["train"].values.to_numpy(zero_copy_only=False)
        lengths = row["n_tokens"].values.to_numpy()
        yield DocumentBlock(
            row["block"].as_py(), row["doc_id"].values, is_train, lengths, ids
        )


def _hash_words_with_end_token(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_lowercase_words(texts)
    hashes = np.insert(
        words.values.view(np.int64), words.starts + words.lengths, END_TOKEN_ID
    )
    return hashes, words.lengths + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush_counts() -> pa.RecordBatch:
        word_counts = pc.value_counts(pa.chunked_array(buffer, pa.int64()))
        buffer.clear()
        return pa.record_batch(word_counts.flatten(), ["word", "uses"])

    for batch in slice_batches(batches):
        buffer.append(_hash_words_with_end_token(batch["text"])[0])
        if sum(map(len, buffer)) >= COUNT_BUFFER_TOKENS:
            yield flush_counts()
    yield flush_counts()


def _encode_block(
    batch: pa.RecordBatch, common_hashes: np.ndarray, common_ids: np.ndarray
) -> pa.RecordBatch:
    """Encode a batch as a single row.

    Each rare word gets a placeholder ID: ``COMMON_WORDS`` plus its index in the ``rare`` list.
    """
    hashes, lengths = _hash_words_with_end_token(batch["text"])
    encoded = pc.dictionary_encode(hashes)
    words = encoded.dictionary.to_numpy()
    order = np.argsort(words)
    positions = np.searchsorted(common_hashes, words[order])
    is_common = positions < len(common_hashes)
    is_common[is_common] = (
        common_hashes[positions[is_common]] == words[order[is_common]]
    )
    ids = np.empty(len(words), np.int32)
    ids[order[is_common]] = common_ids[positions[is_common]]
    ids[order[~is_common]] = COMMON_WORDS + np.arange(np.count_nonzero(~is_common))

    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.ListArray:
        return to_lists(values, np.array([len(values)]))

    return pa.record_batch(
        {
            "block": batch["row"][:1],
            "doc_id": wrap_in_list(batch["doc_id"].cast(pa.int64())),
            "train": wrap_in_list(batch["train"]),
            "n_tokens": wrap_in_list(lengths),
            "ids": wrap_in_list(ids[encoded.indices.to_numpy()]),
            "rare": wrap_in_list(words[order[~is_common]]),
        }
    )
