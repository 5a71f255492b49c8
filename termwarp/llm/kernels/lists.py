"""Convert between flat numeric columns and Arrow list columns.

A Spark row takes several times the space of a few integers. When there is a record for every word
in a corpus, each task therefore emits all its records for a shard as a single row of arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwarp.kernels.ragged import to_lists
from termwarp.llm.kernels.words import run_starts


def group_by_shard(
    block: int, shards: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Collect each column into one list per (``block``, ``shard``) row, preserving value order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = run_starts(shards[order])
    sizes = np.diff(starts, append=len(order))
    key_columns = {"block": np.full(len(starts), block), "shard": shards[order[starts]]}
    list_columns = {
        name: to_lists(column[order], sizes) for name, column in columns.items()
    }
    return pa.record_batch(key_columns | list_columns)


def flat(table: pa.RecordBatch | pa.Table, *column_names: str) -> np.ndarray:
    """Flatten equal-length list columns into a matrix, one row per column. Skips null lists."""
    return np.stack(
        [pc.list_flatten(table[name]).to_numpy() for name in column_names],
        dtype=np.int64,
    )
