"""Compute connected components by repeated graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import record
from termwarp.kernels.linking import merge_components
from termwarp.plans.joins import lookup, stage_with_size
from termwarp.plans.staging import checkpoint_with_metrics

# A graph with at most this many edges is solved in a single task.
FINAL_LINKS = 1_000_000


def connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to its ``component`` representative.

    Each round merges every node into the lowest-hashing node among itself and its neighbours
    (Bögeholz et al., 2020). This shrinks the graph by a constant fraction, so even a long chain
    takes a logarithmic number of rounds, and high-degree nodes need only a partial aggregation.
    """
    graph = checkpoint_with_metrics(
        links.where(F.col("left") != F.col("right")).select("left", "right")
    )
    if graph.rows <= FINAL_LINKS:
        return graph.frame.groupBy().applyInArrow(
            _compute_local_components, "node bigint, component bigint"
        )

    endpoints = F.array("left", "right")
    min_hash_endpoint = F.array_min(
        F.transform(
            endpoints,
            lambda node: record(order=F.xxhash64(F.lit(depth), node), end=node),
        )
    )
    parents = stage_with_size(
        graph.frame.select(
            F.explode(endpoints).alias("node"), min_hash_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice").end.alias("parent"))
    )
    edges = graph.frame
    for side in ("left", "right"):
        side_parents = parents.frame.toDF(side, f"{side}_parent")
        edges = lookup(edges, side_parents, [side], size=parents.facts["bytes"])
    contracted_edges = edges.select(
        F.least("left_parent", "right_parent").alias("left"),
        F.greatest("left_parent", "right_parent").alias("right"),
    )
    roots = connected_components(contracted_edges.distinct(), depth + 1).toDF(
        "parent", "component"
    )
    return lookup(parents.frame, roots, ["parent"], "left").select(
        "node", F.coalesce("component", "parent").alias("component")
    )


def _compute_local_components(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    roots = merge_components(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
