"""Positional population counts using carry-save adders (Klarqvist et al., 2021)."""

from __future__ import annotations

import numpy as np

from termwarp.kernels.ragged import offsets, concat_ranges

WORD_BITS = 32
# A run of 31 words reduces to five. A length of 2**k - 1 gives every adder exactly three inputs.
RUN_LENGTH = 31


def positional_popcounts(words: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for consecutive groups of 32-bit words.

    Groups must not be empty. All bit positions are summed in parallel, so only the few words that
    hold the binary digits of each run's sums need to be unpacked.
    """
    runs_per_group = -(-group_sizes // RUN_LENGTH)
    first_runs = offsets(runs_per_group)[:-1]
    padded = np.zeros(runs_per_group.sum() * RUN_LENGTH, "<u4")
    padded[concat_ranges(first_runs * RUN_LENGTH, group_sizes)] = words

    counts = np.zeros((runs_per_group.sum(), WORD_BITS), np.uint8)
    addends = list(padded.reshape(-1, RUN_LENGTH).T)
    for digit in range(RUN_LENGTH.bit_length()):
        total, carries = addends.pop(), []
        while addends:
            total, carry = _carry_save_add(total, addends.pop(), addends.pop())
            carries.append(carry)
        bits = np.unpackbits(total.view(np.uint8), bitorder="little")
        counts |= bits.reshape(counts.shape) << digit
        addends = carries
    return np.add.reduceat(counts, first_runs, dtype=np.int64)


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum bit and the carry bit at every bit position."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c
