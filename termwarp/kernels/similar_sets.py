"""Jaccard similarity join between two blocks of sets, using a signature index on one block.

Each index entry packs four fields into one word: the signature hash, the set size, the maximum size
of a match whose first shared signature is this one, and the set's position. Sorting the entries
makes candidates of compatible size contiguous. Hash collisions and quantized sizes only add false
positives, which are removed by computing exact intersection sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np

from termwarp.kernels.ragged import Ragged, offsets, concat_ranges
from termwarp.kernels.term_pairs import Signatures, TermPairSignatures

CANDIDATES_PER_STEP = 1 << 18
CODES_PER_SKETCH_WORD, MAX_SKETCH_WORDS = 8, 16

# Bit offsets of the fields in an entry; the set's position occupies the lowest bits.
_PARTNER, _SIZE, _HASH = 20, 28, 36
# Late entries have their hash bits inverted, since they only need to match early signatures.
_LATE = -1 << _HASH
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# The largest set size that is quantized to each byte value.
_SIZE_CLASS_UPPER_BOUNDS = np.array([*range(128), *range(143, 2160, 16), 1 << 40])

# Columns of (indexed set, query set, intersection size), with both sets identified by position.
OverlappingPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class SignatureIndex:
    """An index of a block of sorted, non-empty ``sets``, keyed by signature."""

    def __init__(self, sets: Ragged, scheme: TermPairSignatures):
        if len(sets) > 1 << _PARTNER:
            raise ValueError(f"an index holds at most {1 << _PARTNER} sets")
        self._sets, self._scheme = sets, scheme
        n_words = min(
            2 * ceil(sets.lengths.mean() / (2 * CODES_PER_SKETCH_WORD)),
            MAX_SKETCH_WORDS,
        )
        entries, sketches = [], []
        for span in sets.pieces():
            chunk = sets.take(span)
            packed, is_late = self._packed(chunk, scheme.of_probing(chunk))
            entries.append((packed ^ is_late * _LATE) + span.start)
            sketches.append(_sketches(chunk, n_words))
        self._entries = np.concatenate(entries)
        self._sketches = np.vstack(sketches)
        self._short = _fold_sketches(self._sketches)
        self._entries.sort()

    def similar(self, queries: Ragged) -> Iterator[OverlappingPairs]:
        """Yield each similar (indexed set, query set) pair once, in batches of bounded size."""
        numer = self._scheme.part
        denom = self._scheme.whole
        for span in queries.pieces():
            chunk = queries.take(span)
            for rows, columns in self._candidates(chunk):
                left, right = self._sets.take(rows), chunk.take(columns)
                overlap = np.hstack(
                    [
                        _intersection_sizes(left.take(idx), right.take(idx))
                        for idx in left.pieces()
                    ]
                )
                is_similar = (
                    overlap * denom >= (left.lengths + right.lengths - overlap) * numer
                )
                if is_similar.any():
                    yield rows[is_similar], columns[is_similar] + span.start, overlap[
                        is_similar
                    ]

    def _packed(
        self, sets: Ragged, signatures: Signatures
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed entries and a mask of late ones, which can only match smaller sets."""
        set_idx, term_pairs, missing = signatures
        numer = self._scheme.part
        denom = self._scheme.whole
        sizes = sets.lengths[set_idx]
        max_sizes = (sizes - missing) * (numer + denom) // numer - sizes
        hashes = term_pairs * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> _HASH
        packed = (
            hashes << _HASH
            | _rounded(sizes) << _SIZE
            | _rounded(max_sizes) << _PARTNER
            | set_idx
        )
        return packed, max_sizes < sizes

    def _candidates(self, queries: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct pairs that share a signature and pass the size and sketch filters."""
        numer = self._scheme.part
        denom = self._scheme.whole
        position_mask = (1 << _PARTNER) - 1
        probes, is_late = self._packed(queries, self._scheme.of_stored(queries))
        probes = np.sort(np.append(probes, probes[~is_late] ^ _LATE))
        set_idx = probes & position_mask
        hashes = probes >> _HASH << _HASH
        min_key = _rounded(-(-queries.lengths * numer // denom))[set_idx] << _SIZE
        max_key = ((probes >> _PARTNER & 255) + 1 << _SIZE) - 1
        starts = np.searchsorted(self._entries, hashes | min_key)
        counts = np.maximum(
            np.searchsorted(self._entries, hashes | max_key, "right") - starts, 0
        )
        sketches = _sketches(queries, self._sketches.shape[1])
        # Two-word sketches and the maximum size of a match are enough to prune most candidates.
        folded = _fold_sketches(sketches)[set_idx]
        size_sums = (
            _SIZE_CLASS_UPPER_BOUNDS[probes >> _PARTNER & 255]
            + queries.lengths[set_idx]
        )
        max_bits = np.minimum(
            size_sums * (denom - numer) // (denom + numer), 128
        ).astype(np.uint8)
        # Keep all signatures of a set in one batch, so that no pair is duplicated across batches.
        batches = (
            offsets(np.bincount(set_idx, counts).astype(int))[set_idx]
            // CANDIDATES_PER_STEP
        )
        order = np.argsort(
            batches.astype(np.min_scalar_type(batches.max())), kind="stable"
        )
        for idx in np.split(order, np.flatnonzero(np.diff(batches[order])) + 1):
            rows = (
                self._entries.take(concat_ranges(starts[idx], counts[idx]))
                & position_mask
            )
            bits = np.bitwise_count(
                self._short.take(rows, 0) ^ folded[idx].repeat(counts[idx], 0)
            )
            hits = np.flatnonzero(
                bits[:, 0] + bits[:, 1] <= max_bits[idx].repeat(counts[idx])
            )
            rows = rows[hits]
            columns = set_idx[idx][counts[idx].cumsum().searchsorted(hits + 1)]
            hamming = np.bitwise_count(self._sketches[rows] ^ sketches[columns]).sum(
                axis=1
            )
            size_sums = self._sets.lengths[rows] + queries.lengths[columns]
            mask = hamming <= size_sums * (denom - numer) // (denom + numer)
            if mask.any():
                yield np.divmod(
                    np.unique(rows[mask] * len(queries) + columns[mask]), len(queries)
                )


def _rounded(sizes: np.ndarray) -> np.ndarray:
    """Quantize sizes to one byte, monotonically. Small sizes stay exact."""
    return np.clip(np.minimum(sizes, (sizes >> 4) + 120), 0, 255)


def _sketches(sets: Ragged, n_words: int) -> np.ndarray:
    """Build an XOR sketch of ``n_words`` words for each set, in which each code flips one bit."""
    codes = sets.flat()
    sketches = np.zeros((len(sets), n_words), np.uint64)
    word_idx = sets.owners() * n_words + (codes >> 6) % n_words
    np.bitwise_xor.at(sketches.ravel(), word_idx, 1 << (codes & 63).astype(np.uint64))
    return sketches


def _fold_sketches(sketches: np.ndarray) -> np.ndarray:
    """XOR-fold sketches with an even number of words down to two words."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, 2), axis=1)


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the codes that each left set shares with the right set at the same position."""
    keys = np.sort(
        np.hstack([(side.owners() << 32) + side.flat() for side in (left, right)])
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(left))
