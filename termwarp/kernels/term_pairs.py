"""Term-pair signatures, at least one of which any two similar sets share (after Wang et al., 2016).

Terms are partitioned into classes. By the pigeonhole principle, sets that share more terms than
there are classes share two from one class, and the first such pair lies in a prefix of their rarest
terms. Unrelated sets often share one rare term but seldom two, so these signatures produce far
fewer candidates than single terms do.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from termwarp.kernels.ragged import Ragged, offsets, concat_ranges

# The number of classes at each level. With zero classes, a signature is a single term.
_LEVELS = np.array([0, *(1 << power for power in range(31))])

# Columns of (set, signature, number of terms a match is missing if it shares no earlier signature).
# The high 32 bits of a signature hold its second term.
Signatures = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TermPairSignatures:
    """Signature scheme for sorted, non-empty sets at a similarity threshold of ``part / whole``.

    The number of classes is roughly the number of a stored set's terms that a match may be missing.
    At any set size, this produces two or three signatures per such term.
    """

    part: int
    whole: int

    def of_stored(self, sets: Ragged) -> Signatures:
        """Return the signatures of each stored set, in order."""
        n_classes = _LEVELS[
            np.searchsorted(self._least_sizes, sets.lengths, "right") - 1
        ]
        return _build_signatures(sets, n_classes, self._lacking(sets.lengths))

    def of_probing(self, sets: Ragged) -> Signatures:
        """Return each set's signatures for every class count that a stored match can have."""
        sizes = sets.lengths
        min_sizes = sizes - self._lacking(sizes)
        max_sizes = sizes * self.whole // self.part
        first, last = (
            np.searchsorted(self._least_sizes, [min_sizes, max_sizes], "right") - 1
        )
        counts = last - first + 1
        rows = np.repeat(np.arange(len(sets)), counts)
        levels = concat_ranges(first, counts)
        size_sums = sizes[rows] + np.maximum(min_sizes[rows], self._least_sizes[levels])
        min_overlap = -(-size_sums * self.part // (self.part + self.whole))
        idx, *rest = _build_signatures(
            sets.take(rows), _LEVELS[levels], sizes[rows] - min_overlap
        )
        return rows[idx], *rest

    def _lacking(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of a set's terms that a match may be missing."""
        return size * (self.whole - self.part) // self.whole

    @cached_property
    def _least_sizes(self) -> np.ndarray:
        """The minimum set size per level. A match must share more terms than there are classes."""

        def max_classes(size: int) -> int:
            max_missing = self._lacking(size)
            return min(max(max_missing, 1), size - max_missing - 1)

        return np.array(
            [bisect_left(range(1 << 60), level, key=max_classes) for level in _LEVELS]
        )


def _build_signatures(
    sets: Ragged, n_classes: np.ndarray, max_missing: np.ndarray
) -> Signatures:
    """Pair each term with the earlier terms of its class, until ``max_missing`` is exceeded.

    A match that shares none of the pairs so far has at most one of those terms from each class.
    """
    prefix = Ragged(
        sets.values, sets.starts, np.minimum(sets.lengths, max_missing + n_classes + 1)
    )
    set_idx = prefix.owners()
    codes = prefix.flat().astype(np.int64)
    groups = offsets(n_classes + 1)[set_idx] + codes % np.maximum(n_classes, 1)[set_idx]
    order = np.argsort(groups, kind="stable")
    ranks = np.empty_like(order)
    starts = offsets(np.bincount(groups))[groups]
    ranks[order] = np.arange(len(order))

    is_single = n_classes[set_idx] == 0
    n_pairs = np.where(is_single, 1, ranks - starts)
    starts = np.where(is_single, ranks, starts)
    cum_paired = offsets(n_pairs > 0)
    missing = cum_paired[:-1] - cum_paired[offsets(prefix.lengths)[set_idx]]
    n_pairs[missing > max_missing[set_idx]] = 0
    second = np.repeat(np.arange(len(codes)), n_pairs)
    # Terms in a class have the same low bits, so those bits of the XOR can encode the class count.
    levels = n_classes[set_idx[second]]
    xor = codes[order[concat_ranges(starts, n_pairs)]] ^ codes[second]
    return set_idx[second], codes[second] << 32 | xor << 1 | levels, missing[second]
