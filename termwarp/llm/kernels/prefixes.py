"""Count the byte prefixes of the terms in a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwarp.llm.kernels.words import (
    bucket,
    mix64,
    run_starts,
    span_hashes,
    text_bytes,
)

# Terms include their trailing space, so a prefix that ends in a space is a full term.
TERM_END = b" "
# A prefix width larger than any term.
FULL_TERM_WIDTH = 1 << 40

# Translation table that lowercases A-Z, keeps a-z and non-ASCII bytes, and maps the rest to spaces.
_TERM_BYTES = b"".join(
    bytes([byte]).lower() if byte > 127 or chr(byte).isalpha() else TERM_END
    for byte in range(256)
)


@dataclass(frozen=True)
class PrefixFilter:
    """A bitmap with the :func:`filter_bit_positions` of ``width``-byte prefixes or full terms."""

    bits: np.ndarray
    width: int

    def passes(self, parts: pa.Array, terms: TermSpans) -> np.ndarray:
        """Return the indices of terms whose prefix is in the filter, including false positives."""
        candidates = np.flatnonzero(
            terms.lengths > (0 if self.width == FULL_TERM_WIDTH else self.width)
        )
        lengths = np.minimum(terms.lengths[candidates], self.width)
        hashes = span_hashes(terms.data, terms.starts[candidates], lengths)
        bit_positions = _bit_positions_from_hashes(
            _hash_strings(parts)[terms.rows[candidates]], hashes, 8 * len(self.bits)
        )
        return candidates[
            self.bits[bit_positions >> 3] >> (bit_positions & 7).astype(np.uint8) & 1
            > 0
        ]


@dataclass(frozen=True)
class TermSpans:
    """The spans of terms in ``data``, including trailing spaces, and their source ``rows``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermSpans:
        """Tokenize the texts into terms, preserving order."""
        data, bounds = text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = data.translate(_TERM_BYTES)
        in_term = np.frombuffer(TERM_END + data, np.uint8) != ord(TERM_END)
        starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds))
        )
        return cls(data, starts, ends - starts + 1, rows)

    def take(self, indices: np.ndarray) -> TermSpans:
        """Return the terms at the given indices, which must be ascending."""
        return TermSpans(
            self.data, self.starts[indices], self.lengths[indices], self.rows[indices]
        )

    def prefixes(self, width: int) -> pa.Array:
        """Return the first ``width`` bytes of each term."""
        bounds = np.full(2 * len(self.starts) + 1, len(self.data))
        bounds[:-1:2], bounds[1::2] = self.starts, self.starts + np.minimum(
            self.lengths, width
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def filter_bit_positions(
    parts: pa.Array, prefixes: pa.Array, num_bits: int
) -> np.ndarray:
    """Hash each (part, prefix) pair to its bit position in a filter of ``num_bits`` bits."""
    return _bit_positions_from_hashes(
        _hash_strings(parts), _hash_strings(prefixes), num_bits
    )


def count_prefixes(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    width: int,
    prefix_filter: PrefixFilter | None,
) -> pa.RecordBatch:
    """Count rows (``documents``) and occurrences (``uses``), grouped by ``keys`` and ``prefix``.

    Only the terms in ``text`` that pass ``prefix_filter`` are counted. The first key is used as
    the part in filter lookups.
    """
    batch = batch.sort_by([(key, "ascending") for key in keys])
    terms = TermSpans.of(batch["text"])
    if prefix_filter is not None:
        terms = terms.take(prefix_filter.passes(batch[keys[0]], terms))
    prefixes = terms.prefixes(width).dictionary_encode()
    occurrences = np.sort(
        prefixes.indices.to_numpy().astype(np.int64) << 32 | terms.rows
    )
    distinct_starts = run_starts(occurrences)
    codes = occurrences[distinct_starts] >> 32
    rows = occurrences[distinct_starts] & 0xFFFFFFFF
    key_codes = (
        batch[key].dictionary_encode().indices.to_numpy()[rows] for key in keys
    )
    group_starts = run_starts(codes, *key_codes)
    return pa.record_batch(
        {
            **{key: batch[key].take(rows[group_starts]) for key in keys},
            "prefix": prefixes.dictionary.take(codes[group_starts]).cast(pa.binary()),
            "documents": np.diff(group_starts, append=len(distinct_starts)),
            "uses": np.diff(distinct_starts[group_starts], append=len(occurrences)),
        }
    )


def _hash_strings(values: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(values)
    return span_hashes(data, bounds[:-1], np.diff(bounds))


def _bit_positions_from_hashes(
    part_hashes: np.ndarray, prefix_hashes: np.ndarray, num_bits: int
) -> np.ndarray:
    return bucket(mix64(prefix_hashes ^ part_hashes >> np.uint64(1)), num_bits)
