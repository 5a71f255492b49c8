"""Ranking and row numbering that avoid shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwarp.functions.common import array_literal
from termwarp.plans.staging import checkpoint, cores

# monotonically_increasing_id() stores a row's position within its partition in this many bits.
_POSITION_BITS = 33
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    frame: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark pushes a small limit below the shuffle, so even a huge group shuffles few rows. For a
    larger limit, each group is salted and the limit is first applied per salt value.
    """
    if limit >= int(frame.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted_df = frame.withColumn(
            "_part", F.pmod(F.xxhash64("*"), F.lit(cores(frame)))
        )
        local_rank = F.row_number().over(
            Window.partitionBy(*group_by, "_part").orderBy(*order_by)
        )
        frame = (
            salted_df.withColumn("rank", local_rank)
            .where(F.col("rank") <= limit)
            .drop("_part")
        )
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return frame.withColumn("rank", rank).where(F.col("rank") <= limit)


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition, in the current row order."""
    return F.monotonically_increasing_id() % (1 << _POSITION_BITS)


def with_global_index(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add a 0-based row index in the given order, using a range sort and per-partition offsets."""
    sorted_df = save(
        frame.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS)
    offset = _partition_offsets(sorted_df.groupBy(partition_id).count())[partition_id]
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col) % (1 << _POSITION_BITS)
    )


def with_cumulative_offset(
    frame: DataFrame, order_by: Sequence[str], size: str, output_col: str
) -> DataFrame:
    """Add the sum of ``size`` over all preceding rows. The ordering must have no ties."""
    sorted_df = checkpoint(
        frame.orderBy(*order_by).withColumn("_partition", F.spark_partition_id())
    )
    offset = _partition_offsets(sorted_df.groupBy("_partition").sum(size))[
        F.col("_partition")
    ]
    running_total = F.sum(size).over(
        Window.partitionBy("_partition").orderBy(*order_by)
    )
    return sorted_df.withColumn(output_col, offset + running_total - F.col(size)).drop(
        "_partition"
    )


def _partition_offsets(sizes_df: DataFrame) -> Column:
    """Build an array of each partition's start offset from (partition ID, size) rows."""
    sizes = dict(sizes_df.collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return array_literal(offsets, "bigint")
