"""Skew-resistant equi-joins, for inputs where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from termwarp.plans.staging import (
    CheckpointedFrame,
    ensure_materialized,
    checkpoint_with_metrics,
)
from termwarp.plans.tiling import JoinSide, tile_buckets

BROADCAST_BYTES = 32 << 20
LOOKUP_BLOCK = 1_000_000


def _value_size_sql(value: str, kind: DataType) -> str:
    """Build SQL for a value's size: 8 bytes per number, a 16-byte header per string or array."""
    if isinstance(kind, StructType):
        return " + ".join(
            _value_size_sql(f"{value}.`{field.name}`", field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"16 + 8L * coalesce(array_size({value}), 0)"
    if isinstance(kind, ArrayType):
        item_size = _value_size_sql("item", kind.elementType)
        return f"16 + coalesce(aggregate({value}, 0L, (so_far, item) -> so_far + {item_size}), 0)"
    if isinstance(kind, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    return "8L"


def total_bytes(frame: DataFrame, where: str = "true") -> Column:
    """Return an aggregate expression for the in-memory size of the rows matching ``where``."""
    row_size = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr(f"coalesce(sum(if({where}, {row_size}, 0)), 0)")


def stage_with_size(frame: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame and record its size as the ``bytes`` metric."""
    return checkpoint_with_metrics(frame, bytes=total_bytes(frame), **metrics)


def fits_broadcast(size: int) -> bool:
    """Return whether a table of ``size`` measured bytes is small enough to broadcast."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(checkpointed: CheckpointedFrame) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on measured size. Assumes low key skew."""
    return checkpointed.frame.hint(
        "broadcast" if fits_broadcast(checkpointed.facts["bytes"]) else "merge"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block: int,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that salts every key with more than ``block`` rows on either side.

    Join types other than ``inner`` require unique keys on the right side.
    """
    sides = (JoinSide(frame, frame.columns) for frame in (left, right))
    return tile_buckets(*sides, keys, block, keep_unmatched=how != "inner").join(
        keys, how
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small and using :func:`salted_join` otherwise.

    The table is measured first, unless ``size``, a measured upper bound in bytes, shows it fits.
    If ``rows`` is already materialized it is not written again, so it can be reused in a loop.
    """
    if size is None:
        checkpointed = stage_with_size(table)
        table = checkpointed.frame
        size = checkpointed.facts["bytes"]
    elif not fits_broadcast(size):
        table = ensure_materialized(table)
        (size,) = table.select(total_bytes(table)).first()
    if fits_broadcast(size):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(ensure_materialized(rows), table, keys, LOOKUP_BLOCK, how)
