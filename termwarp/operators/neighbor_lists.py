"""Incremental maintenance of neighbour lists as the examples change.

Each list is an exact prefix of its query's ranking, overfetched beyond k. When examples change,
stale entries are removed and new examples that rank ahead of the previous last entry are merged in.
Only lists that become too short are recomputed with a full search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.operators.neighbors import NeighborSearch
from termwarp.plans.joins import lookup
from termwarp.plans.staging import checkpoint_with_metrics

OVERFETCH_FACTOR = 2


def build_neighbor_lists(queries: DataFrame, examples: DataFrame, k: int) -> DataFrame:
    """Return each query's unique ``id``, its ``codes`` and its ``neighbors``, overfetched beyond k.

    A list is ``complete`` if it contains every example.
    """
    neighbor_lists = _search_neighbors(queries.select("id", "codes"), examples, k)
    return neighbor_lists.withColumn(
        "complete", F.size("neighbors") < OVERFETCH_FACTOR * k
    )


def update_neighbor_lists(
    neighbor_lists: DataFrame,
    changed_ids: DataFrame,
    upserts: DataFrame,
    examples: DataFrame,
    k: int,
) -> tuple[DataFrame, int]:
    """Return the updated neighbour lists and the number that required a full search.

    ``changed_ids`` has the ``id`` of every inserted, updated or deleted example, ``upserts`` has
    the new versions, and ``examples`` has all current examples.
    """
    entries = neighbor_lists.select(
        F.col("id").alias("query"), F.explode("neighbors.id").alias("id")
    )
    stale_neighbors = (
        lookup(entries, changed_ids.select("id"), ["id"])
        .groupBy(F.col("query"))
        .agg(F.collect_list("id").alias("outdated"))
        .withColumnRenamed("query", "id")
    )
    retained_sql = "filter(earlier, entry -> NOT coalesce(array_contains(outdated, entry.id), false))"
    added_sql = (
        "filter(neighbors, entry -> complete OR entry <= try_element_at(earlier, -1))"
    )
    max_length = OVERFETCH_FACTOR * k
    needs_recompute = F.expr(f"NOT complete AND size(neighbors) < {k}")
    merged = checkpoint_with_metrics(
        _search_neighbors(
            neighbor_lists.withColumnRenamed("neighbors", "earlier"), upserts, k
        )
        .join(stale_neighbors, "id", "left")
        .withColumn("merged", F.expr(f"array_sort({retained_sql} || {added_sql})"))
        .selectExpr(
            "id",
            "codes",
            f"slice(merged, 1, {max_length}) AS neighbors",
            f"complete AND size(merged) < {max_length} AS complete",
        ),
        short=F.count_if(needs_recompute),
    )
    if not merged.facts["short"]:
        return merged.frame, 0
    recomputed = build_neighbor_lists(merged.frame.where(needs_recompute), examples, k)
    return (
        merged.frame.where(~needs_recompute).unionByName(recomputed),
        merged.facts["short"],
    )


def _search_neighbors(queries: DataFrame, examples: DataFrame, k: int) -> DataFrame:
    """Add ``neighbors`` to each query, preserving its ``codes`` column."""
    search = NeighborSearch(examples, OVERFETCH_FACTOR * k)
    return search.exact(queries.withColumn("own", F.col("codes"))).withColumnRenamed(
        "own", "codes"
    )
