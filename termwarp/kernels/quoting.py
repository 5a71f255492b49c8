"""Distinguish CSV record delimiters from line breaks inside quoted fields."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _COMMA, _RETURN, _FEED = b'",\r\n'


class LineChunk:
    """Consecutive lines of a file whose initial quote state is unknown.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open
    quoted field, but opens one only at the start of a field. It therefore toggles the state after
    a comma or line break, and resets it to unquoted anywhere else.
    """

    def __init__(self, lines: pa.Array):
        terminated = pc.binary_join_element_wise(lines.cast(pa.string()), "", "\n")
        num_bytes = pc.sum(pc.binary_length(terminated)).as_py()
        self._data = data = np.frombuffer(terminated.buffers()[2], np.uint8, num_bytes)
        self._breaks = np.flatnonzero((data == _FEED) | (data == _RETURN))

        quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        odd_runs = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
        is_toggle = np.isin(data[odd_runs - 1], [_COMMA, _RETURN, _FEED])
        resets = np.append(0, np.where(is_toggle, 0, np.arange(len(odd_runs)) + 1))
        self._passed = np.searchsorted(odd_runs, self._breaks)
        self._settled = np.maximum.accumulate(resets)[self._passed]

    def quoted_breaks(self, starts_quoted: bool) -> np.ndarray:
        """Return a mask of line breaks inside quotes. The last entry is the end of the chunk."""
        return (
            self._passed - self._settled + (self._settled == 0) * starts_quoted
        ) % 2 == 1

    def pieces(self, break_idx: np.ndarray | slice = slice(None)) -> pa.Array:
        """Split the bytes at the selected line breaks, dropping the delimiters."""
        ends = self._breaks[break_idx]
        bounds = np.concatenate(
            [[0], np.column_stack([ends, ends + 1]).ravel(), [len(self._data)]]
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._data)]
        with_breaks = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return with_breaks.take(np.arange(0, len(bounds), 2)).cast(pa.binary())


def drop_blank_pieces(fragments: pa.Array) -> pa.Array:
    """Drop fragments that are empty or contain only spaces."""
    return fragments.filter(pc.match_substring_regex(fragments, "[^ ]"))
