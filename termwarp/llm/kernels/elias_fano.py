"""An Elias-Fano encoded trie (Pibiri and Venturini, 2017) that is searched without decoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from termwarp.kernels.ragged import offsets
from termwarp.llm.kernels.words import sliding_uint64_view, run_starts

_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table of the position of the k-th set bit in each byte value.
_SET_BITS = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8)


@dataclass(frozen=True)
class BitPackedArray:
    """Integers stored as ``width``-bit offsets from their minimum, ``least``."""

    least: int
    width: int
    bits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> BitPackedArray:
        """Pack ``int64`` values whose range is less than 2**57."""
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        width = (max_value - min_value).bit_length()
        value_bytes = (values - min_value).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return cls(
            min_value, width, np.pad(np.packbits(bits, bitorder="little"), (0, 8))
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        words = sliding_uint64_view(self.bits)[bit_offsets >> 3].view(np.int64)
        return (words >> (bit_offsets & 7) & (1 << self.width) - 1) + self.least


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence, with each value's low ``shift`` bits packed and its high bits in unary."""

    shift: int
    low: BitPackedArray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, ascending array of non-negative values."""
        shift = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> shift) + np.arange(len(values)) + 1
        high = np.zeros(set_positions[-1] + 3, bool)
        high[set_positions] = True
        low = BitPackedArray.of(values & (1 << shift) - 1)
        return cls(shift, low, np.packbits(high, bitorder="little"))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, 1) - indices - 1) << self.shift | self.low[
            indices
        ]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each value, and whether it is an exact match."""
        buckets = np.minimum(values >> self.shift, self._ranks[0][-1] - 2)
        target_low = values & (1 << self.shift) - 1
        indices = self._select(buckets, 0) - buckets
        end = self._select(buckets + 1, 0) - buckets - 1
        active = np.flatnonzero(indices < end)
        lower, upper = indices[active], end[active]
        while len(active):
            middle = (lower + upper) >> 1
            is_below = self.low[middle] < target_low[active]
            lower = np.where(is_below, middle + 1, lower)
            upper = np.where(is_below, upper, middle)
            indices[active] = lower
            unfinished = np.flatnonzero(lower < upper)
            active = active[unfinished]
            lower = lower[unfinished]
            upper = upper[unfinished]
        return indices, (indices < end) & (self.low[indices] == target_low)

    @cached_property
    def _ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """The cumulative counts of zeros and of ones before each byte of the high bits."""
        popcounts = np.bitwise_count(self.high)
        return offsets(8 - popcounts), offsets(popcounts)

    def _select(self, target_ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the positions in the high bits of the zeros or ones with the given ranks."""
        ranks = self._ranks[bit]
        byte_indices = np.searchsorted(ranks, target_ranks, "right") - 1
        byte_values = self.high[byte_indices] if bit else ~self.high[byte_indices]
        return (
            8 * byte_indices
            + _SET_BITS[byte_values, target_ranks - ranks[byte_indices]]
        )


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth of a trie, each with an integer value.

    The children of parent ``p`` are the nodes ``pointers[p] .. pointers[p + 1]``. Their word IDs
    are offset by the entry preceding the first child, which keeps the whole level ascending.
    """

    pointers: EliasFano
    words: EliasFano
    values: BitPackedArray

    @classmethod
    def of(
        cls, pointers: np.ndarray, words: np.ndarray, values: np.ndarray
    ) -> TrieLevel:
        """Encode nodes that are sorted by parent, then by word."""
        deltas = np.diff(words, prepend=0)
        first_children = pointers[pointers < len(words)]
        deltas[first_children] = words[first_children] + 1
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(offsets(deltas)),
            BitPackedArray.of(values),
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        starts = run_starts(parents)
        run_lengths = np.diff(starts, append=len(parents))
        bases = np.repeat(self.words[self.pointers[parents[starts]]], run_lengths)
        ends = np.repeat(self.pointers[parents[starts] + 1], run_lengths)
        indices, is_match = self.words.successor(bases + words + 1)
        return np.where(is_match & (indices <= ends), indices - 1, -1)


def lexicographic_order(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows of non-negative integers lexicographically, using as few sorts as possible."""
    key = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + column
    return np.argsort(key)


def longest_prefix_values(
    levels: Sequence[TrieLevel], paths: np.ndarray, default: int
) -> np.ndarray:
    """Return the value of the longest prefix match for each column of ``paths``, or ``default``."""
    values = np.full(paths.shape[1], default)
    active = lexicographic_order(paths)
    nodes = np.zeros(len(active), np.int64)
    for level, words in zip(levels, paths):
        words = words[active]
        starts = run_starts(nodes, words)
        children = level.children(nodes[starts], words[starts])
        nodes = np.repeat(children, np.diff(starts, append=len(active)))
        active = active[nodes >= 0]
        nodes = nodes[nodes >= 0]
        values[active] = level.values[nodes]
    return values


def write_levels(levels: Sequence[TrieLevel], sink: pa.NativeFile) -> None:
    """Write a trie as an uncompressed Arrow file with one row per level."""

    def serialize(value):
        if isinstance(value, (int, np.ndarray)):
            return value if isinstance(value, int) else value.tobytes()
        return {
            name: serialize(getattr(value, name)) for name in value.__dataclass_fields__
        }

    table = pa.Table.from_pylist([serialize(level) for level in levels])
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)


def read_levels(source: pa.NativeFile) -> list[TrieLevel]:
    """Read a saved trie. Its arrays are zero-copy views if ``source`` is memory-mapped."""

    def view_bytes(data: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(data.as_buffer(), np.uint8)

    def read_bit_packed(struct: pa.StructScalar) -> BitPackedArray:
        return BitPackedArray(
            struct["least"].as_py(), struct["width"].as_py(), view_bytes(struct["bits"])
        )

    def read_elias_fano(struct: pa.StructScalar) -> EliasFano:
        return EliasFano(
            struct["shift"].as_py(),
            read_bit_packed(struct["low"]),
            view_bytes(struct["high"]),
        )

    return [
        TrieLevel(
            read_elias_fano(pointers), read_elias_fano(words), read_bit_packed(values)
        )
        for pointers, words, values in zip(*pa.ipc.open_file(source).read_all().columns)
    ]
