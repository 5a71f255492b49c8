"""Arrow list columns as flat NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate chunk size, in values, for operations that allocate several machine words per value.
PIECE_VALUES = 1 << 18


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in a contiguous buffer, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_struct_lists(fields: dict[str, np.ndarray], lengths: np.ndarray) -> pa.ListArray:
    """Split flat columns into lists of structs of the given lengths."""
    return to_lists(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), lengths
    )


def top_k_per_row(rows: np.ndarray, k: int, *order: np.ndarray) -> np.ndarray:
    """Return the indices of each row's first ``k`` entries, sorted by the keys in ``order``."""
    sorted_idx = np.lexsort((*reversed(order), rows))
    rows = rows[sorted_idx]
    return sorted_idx[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


@dataclass(frozen=True)
class Ragged:
    """Variable-length numeric lists backed by a shared buffer."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Wrap an Arrow list column, treating null lists as empty."""
        lengths = list_lengths(lists)
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return cls(values, offsets(lengths)[:-1], lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the list at ``index``."""
        return self.values[
            self.starts[index] : self.starts[index] + self.lengths[index]
        ]

    def take(self, rows: np.ndarray | slice) -> Ragged:
        """Select or repeat lists without copying their values."""
        return Ragged(self.values, self.starts[rows], self.lengths[rows])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter list elements with a boolean mask over the ``values`` buffer."""
        dropped = np.flatnonzero(~mask)
        bounds = (self.starts, self.starts + self.lengths)
        starts, ends = (bound - np.searchsorted(dropped, bound) for bound in bounds)
        return Ragged(self.values[mask], starts, ends - starts)

    def pieces(self) -> list[slice]:
        """Return slices that group whole lists into chunks of about ``PIECE_VALUES`` values."""
        if self.lengths.sum() <= PIECE_VALUES:
            return [slice(0, len(self))]
        splits = np.flatnonzero(np.diff(offsets(self.lengths)[:-1] // PIECE_VALUES)) + 1
        return list(map(slice, [0, *splits], [*splits, len(self)]))

    def flat(self) -> np.ndarray:
        """Concatenate all lists into one array."""
        parts = [
            self.values[concat_ranges(self.starts[rows], self.lengths[rows])]
            for rows in self.pieces()
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def distinct(self) -> np.ndarray:
        """Return the distinct values across all lists."""
        parts = [pc.unique(self.take(rows).flat()) for rows in self.pieces()]
        return pc.unique(pa.chunked_array(parts)).to_numpy()

    def places_in(self, vocab: np.ndarray) -> Ragged:
        """Encode each value as its index in ``vocab``, dropping values that are not in it.

        Indices use the narrowest signed dtype that fits.
        """
        dtype = np.min_scalar_type(-len(vocab) - 1)
        value_set = pa.array(vocab)
        parts = []
        sizes = []
        for chunk in map(self.take, self.pieces()):
            codes = (
                pc.index_in(chunk.flat(), value_set)
                .fill_null(-1)
                .to_numpy()
                .astype(dtype)
            )
            matched = Ragged(codes, offsets(chunk.lengths)[:-1], chunk.lengths).where(
                codes >= 0
            )
            parts.append(matched.values)
            sizes.append(matched.lengths)
        lengths = np.concatenate(sizes)
        return Ragged(np.concatenate(parts), offsets(lengths)[:-1], lengths)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value in :meth:`flat`."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def columns(self) -> np.ndarray:
        """Stack non-empty lists as matrix columns, padding short ones with their last value."""
        positions = np.arange(self.lengths.max())[:, None]
        return self.values[self.starts + np.minimum(positions, self.lengths - 1)]


def factorize_jointly(left: Ragged, right: Ragged) -> tuple[Ragged, Ragged]:
    """Dictionary-encode both sides into contiguous lists, with shared codes from 0, left first."""
    codes = (
        pa.array(np.concatenate((left.flat(), right.flat())))
        .dictionary_encode()
        .indices
    )
    sides = zip((left, right), np.split(codes.to_numpy(), [left.lengths.sum()]))
    return tuple(
        Ragged(values, offsets(side.lengths)[:-1], side.lengths)
        for side, values in sides
    )
