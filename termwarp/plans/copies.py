"""Deduplicate rows so that expensive work runs once per distinct value, then join results back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.plans.joins import stage_with_size, salted_join
from termwarp.plans.ranking import top_n_per_group
from termwarp.plans.staging import CheckpointedFrame, checkpoint

# Duplicate groups larger than these sizes are salted across tasks when results are joined back.
ATTACH_BLOCK = 1_000_000
EXPAND_BLOCK = 2_000


@dataclass(frozen=True)
class DuplicateGroups:
    """Rows with an ``id``, grouped by equal values.

    ``members`` is the input with a ``digest`` of each row's values. ``distinct`` has one row per
    digest, with the values, the smallest ``id`` and the row count in ``copies``.
    """

    members: DataFrame
    distinct: CheckpointedFrame

    @classmethod
    def of(
        cls, rows: DataFrame, value_cols: Sequence[str], **metrics: Column
    ) -> DuplicateGroups:
        """Group ``rows`` by ``value_cols`` and compute ``metrics`` over the deduplicated rows."""
        members = rows.withColumn("digest", compute_digest(value_cols))
        distinct = members.groupBy("digest", *value_cols).agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        return cls(
            members, stage_with_size(distinct, most_copies=F.max("copies"), **metrics)
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join all members to ``results``, which must have at most one row per ``digest``."""
        return self._join(self.members, results, "digest", ATTACH_BLOCK, "left").drop(
            "digest"
        )

    def expand(self, pairs: DataFrame, digest: str, id_col: str) -> DataFrame:
        """Replace the column ``digest`` with ``id_col``, repeating each row for every member's id."""
        ids = self.members.select(
            F.col("digest").alias(digest), F.col("id").alias(id_col)
        )
        return self._join(ids, pairs, digest, EXPAND_BLOCK, "inner").drop(digest)

    def _join(
        self, rows: DataFrame, other: DataFrame, key: str, block: int, how: str
    ) -> DataFrame:
        if (self.distinct.facts["most_copies"] or 0) <= block:
            return rows.join(other.hint("merge"), key, how)
        return salted_join(rows, checkpoint(other), [key], block, how)


def limit_duplicates(
    rows: DataFrame, value_cols: Sequence[str], limit: int
) -> DataFrame:
    """Keep the ``limit`` rows with the smallest ``id`` in each group of equal ``value_cols``.

    A search for ``limit`` neighbours that breaks ties by id can never return the dropped rows.
    """
    with_digest = rows.withColumn("digest", compute_digest(value_cols))
    return top_n_per_group(with_digest, ["digest"], ["id"], limit).drop(
        "digest", "rank"
    )


def compute_digest(value_cols: Sequence[str]) -> Column:
    """Return a non-null, 16-byte surrogate key built from two independent 64-bit hashes."""
    hashes = (
        f"lpad(hex(xxhash64({seed}, {', '.join(value_cols)})), 16, '0')"
        for seed in (1, 2)
    )
    return F.expr(f"coalesce(unhex({' || '.join(hashes)}), X'')")
