"""Tokenize Arrow text columns into 64-bit word hashes without creating a Python string per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwarp.kernels.ragged import Ragged, offsets, concat_ranges

SLICE_BYTES = 1 << 20
ROW_BYTES = 32

# SplitMix64 constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITE_SPACE = b" \t\n\v\f\r"

# A token is a run of bytes of the same class; class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(byte not in _WHITE_SPACE for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    0 if byte in _WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        row_offsets = offsets(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES)[
            :-1
        ]
        for start, end in pairwise([*run_starts(row_offsets // size), len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + _GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map well-mixed hashes uniformly to bucket ids. Supports at most 2**32 buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, padded with eight spaces, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        b"".join((memoryview(data)[bounds[0] : bounds[-1]], b" " * 8)),
        bounds - bounds[0],
    )


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span of a buffer from :func:`text_bytes`, reading eight bytes at a time."""
    window = sliding_uint64_view(np.frombuffer(data, np.uint8))
    prefixes = window[starts] & _FIRST_BYTES.take(lengths, mode="clip")
    hashes = prefixes + lengths.view(np.uint64) * _GAMMA
    if len(long_spans := np.flatnonzero(lengths > 8)):
        chunk_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, chunk_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunks = window[starts[span_indices] + chunk_offsets]
        chunks &= _FIRST_BYTES.take(lengths[span_indices] - chunk_offsets, mode="clip")
        chunks += chunk_offsets.view(np.uint64) * _GAMMA
        hashes[long_spans] += np.add.reduceat(mix64(chunks), offsets(chunk_counts)[:-1])
    return mix64(hashes)


def tokens(texts: pa.Array, byte_classes: bytes = WORD_BYTE_CLASSES) -> Ragged:
    """Tokenize each text and return its token hashes in order."""
    data, bounds = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    class_ids = np.frombuffer(b"\0" + data.translate(byte_classes), np.uint8)
    transitions = np.flatnonzero(class_ids[1:] != class_ids[:-1])
    start_indices = np.flatnonzero(class_ids[1:][transitions] > 0)
    starts = transitions[start_indices]
    token_offsets = np.searchsorted(starts, bounds)
    hashes = span_hashes(data, starts, transitions[1:][start_indices] - starts)
    return Ragged(hashes, token_offsets[:-1], np.diff(token_offsets))


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    return tokens(pc.ascii_lower(texts))


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array, given its flattened values and row lengths."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, offsets(lengths)[:-1][lengths > 0])
    return sums


def hashed_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words yields a single shingle.
    """
    row_indices = words.owners()
    padded_size = len(row_indices) + width * len(words)
    padded = np.zeros(padded_size + width, np.uint64)
    padded[np.arange(len(row_indices)) + width * row_indices] = words.values
    window_hashes = padded[:padded_size].copy()
    for shift in range(1, width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= _GAMMA
        window_hashes += padded[shift : padded_size + shift]

    shingle_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    hashes = window_hashes[
        concat_ranges(words.starts + width * np.arange(len(words)), shingle_counts)
    ]
    bounds = offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_starts(
        hashes, np.repeat(np.arange(len(words)), shingle_counts)
    )
    bounds = np.searchsorted(distinct_indices, bounds)
    return Ragged(hashes[distinct_indices], bounds[:-1], np.diff(bounds))
