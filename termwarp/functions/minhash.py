"""MinHash signatures (Broder, 1997) and LSH banding."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from termwarp.kernels.memory import release_memory
from termwarp.kernels.ragged import list_lengths, offsets, to_lists

HASH_BITS = 52
EMPTY_SET_VALUE = 1 << HASH_BITS

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def _term_seeds(terms: pa.Array) -> np.ndarray:
    digests = (
        blake2b(term.encode(), digest_size=8).digest() for term in terms.to_pylist()
    )
    return np.frombuffer(b"".join(digests), "<u8")


def _position_hash(seeds: np.ndarray, position: int) -> np.ndarray:
    mixed = seeds + np.uint64(_GAMMA * (position + 1) % 2**64)
    mixed = (mixed ^ mixed >> 30) * _MIX_1
    mixed = (mixed ^ mixed >> 27) * _MIX_2
    return (mixed ^ mixed >> 31) >> (64 - HASH_BITS)


def minhash_signature(terms: Column | str, num_perm: int = 64) -> Column:
    """Compute the MinHash signature of a term set using ``num_perm`` hash functions.

    Hashes depend only on the term and position, so a shorter signature is a prefix of a longer
    one. An empty set gets a sentinel value greater than any hash at every position.
    """

    @F.arrow_udf("array<bigint>")
    def compute_signatures(term_sets: pa.Array) -> pa.Array:
        encoded = term_sets.flatten().dictionary_encode()
        release_memory()
        seeds = _term_seeds(encoded.dictionary)
        term_ids = encoded.indices.to_numpy().astype(np.intp)
        sizes = list_lengths(term_sets)
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]
        signatures = np.full((num_perm, len(term_sets)), EMPTY_SET_VALUE)
        for position, row in enumerate(signatures):
            row[non_empty] = np.minimum.reduceat(
                _position_hash(seeds, position)[term_ids], starts
            )
        return to_lists(signatures.T.ravel(), np.full(len(term_sets), num_perm))

    return compute_signatures(terms)


def estimated_similarity(
    left: Column | str, right: Column | str, length: int
) -> Column:
    """Estimate Jaccard similarity as the match rate of the first ``length`` signature values."""
    matches = F.zip_with(
        F.slice(left, 1, length), F.slice(right, 1, length), lambda a, b: a == b
    )
    return F.size(F.array_remove(matches, False)) / length


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if they match on any entire band."""

    bands: int
    band_size: int

    @classmethod
    def tuned(cls, num_perm: int = 64, threshold: float = 0.8) -> Banding:
        """Return the banding that minimizes the sum of false-positive and false-negative areas.

        The false-positive area is under the candidate probability curve below ``threshold``. The
        false-negative area is over the curve above ``threshold``.
        """
        _validate_lsh_params(num_perm, threshold)
        grid = (np.arange(1000) + 0.5) / 1000
        bandings = (
            cls(bands, size)
            for bands in range(1, num_perm + 1)
            for size in range(1, num_perm // bands + 1)
        )
        return min(
            bandings, key=lambda b: np.abs(b.chance(grid) - (grid >= threshold)).sum()
        )

    @classmethod
    def for_recall(cls, num_perm: int, threshold: float, recall: float) -> Banding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        _validate_lsh_params(num_perm, threshold)
        for size in range(num_perm, 0, -1):
            banding = cls(num_perm // size, size)
            if banding.chance(threshold) >= recall:
                return banding
        raise ValueError(
            f"{num_perm} values cannot reach recall {recall} at {threshold}"
        )

    @property
    def length(self) -> int:
        """Number of signature values covered by the bands."""
        return self.bands * self.band_size

    def chance(self, similarity):
        """Return the candidate probability for a similarity given as a scalar, array or column."""
        return 1 - (1 - similarity**self.band_size) ** self.bands

    def buckets(self, signature_col: str) -> Column:
        """Return one LSH bucket key per band: a 64-bit hash of the band's offset and values."""
        starts = f"sequence(1, {self.length}, {self.band_size})"
        bucket = f"xxhash64(start, slice({signature_col}, start, {self.band_size}))"
        return F.expr(f"transform({starts}, start -> {bucket})")


def _validate_lsh_params(num_perm: int, threshold: float) -> None:
    if num_perm < 1 or not 0 < threshold <= 1:
        raise ValueError("num_perm must be positive and threshold must lie in (0, 1]")
