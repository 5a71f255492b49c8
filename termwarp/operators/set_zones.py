"""Partition term sets into zones that a query can prune without missing a neighbour.

No set in a zone shares more terms with a query than the union of the zone's sets does, and two sets
are never more similar than the ratio of their sizes. The zones are fitted on a bounded sample, which
affects only how much is pruned: each zone's terms and size range are computed from all sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import array_literal
from termwarp.kernels.ragged import Ragged, offsets, to_lists
from termwarp.kernels.zone_tree import ZoneStats, ZoneTree
from termwarp.plans.shipping import broadcast_by_value
from termwarp.plans.staging import CheckpointedFrame, checkpoint

SAMPLE_BYTES = 4 << 20
# The tree and the zone stats each take a byte per zone and slot. All slots fit in one Spark bitmap.
MAX_ZONES, SLOTS = 1 << 10, 1 << 15

# Maps (sets, distance limits, zone ids) to a mask of which sets may have a match in each zone.
ZonePredicate = Callable[[Ragged, np.ndarray, np.ndarray], np.ndarray]


class SetZones:
    """Non-empty sets of ``codes``, partitioned into zones of about ``sets_per_zone`` or more.

    The input must be checkpointed with its size in bytes. ``placed`` holds the sets with their
    ``zone``, an id below ``count``.
    """

    def __init__(self, sets: CheckpointedFrame, sets_per_zone: int):
        spark = sets.frame.sparkSession
        set_hash = F.xxhash64("codes")
        is_sampled = set_hash % (sets.facts["bytes"] // SAMPLE_BYTES + 1) == 0
        sample = (
            sets.frame.where(is_sampled)
            .select("codes", set_hash.alias("lot"))
            .toArrow()
        )
        num_zones = min(sets.rows // sets_per_zone, MAX_ZONES)
        tree = ZoneTree.fit(
            Ragged.of(sample.sort_by("lot")["codes"]), num_zones, SLOTS - 1
        )
        self._tree = broadcast_by_value(spark, tree)
        self.count = tree.zones
        self.placed = checkpoint(sets.frame.withColumn("zone", self.home()))
        self._extents = broadcast_by_value(spark, _extents(self.placed, tree))

    def home(self) -> Column:
        """Return the zone that a row's ``codes`` are assigned to."""
        tree = self._tree

        @F.arrow_udf("int")
        def assign_zone(codes: pa.Array) -> pa.Array:
            return pa.array(tree.value.homes(Ragged.of(codes)))

        return assign_zone("codes")

    def within(self, distance: Column | str) -> Column:
        """Return all zones that can contain a set within a Jaccard distance of a row's ``codes``."""
        tree, zone_stats = self._tree, self._extents

        @F.arrow_udf("array<int>")
        def find_candidate_zones(codes: pa.Array, limits: pa.Array) -> pa.Array:
            chunks = zone_stats.value.least_distances(
                tree.value.slots(Ragged.of(codes))
            )
            is_candidate = np.vstack(
                [bounds <= limits.to_numpy()[rows, None] for rows, bounds in chunks]
            )
            return to_lists(
                np.nonzero(is_candidate)[1].astype(np.int32), is_candidate.sum(axis=1)
            )

        return find_candidate_zones("codes", distance)

    def reach(self) -> ZonePredicate:
        """Return the pruning predicate of :meth:`within` as a function for use inside a task."""
        tree, zone_stats = self._tree, self._extents

        def may_match(
            sets: Ragged, limits: np.ndarray, zones: np.ndarray
        ) -> np.ndarray:
            stats = zone_stats.value
            selected_stats = ZoneStats(
                stats.holds[:, zones], stats.smallest[zones], stats.largest[zones]
            )
            chunks = selected_stats.least_distances(tree.value.slots(sets))
            return np.vstack([bounds <= limits[rows, None] for rows, bounds in chunks])

        return may_match

    def places(self) -> Column:
        """Return a position in [0, 1) for each row of ``placed``, uniform and ordered by zone."""
        zone_counts = dict(self.placed.groupBy("zone").count().collect())
        sizes = [zone_counts.get(zone, 0) for zone in range(self.count)]
        start, size = (
            array_literal(n, "bigint")[F.col("zone")] for n in (offsets(sizes), sizes)
        )
        return (start + F.pmod(F.xxhash64("id", "codes"), size)) / sum(sizes)


def _extents(placed: DataFrame, tree: ZoneTree) -> ZoneStats:
    slots = pa.table({"code": tree.terms, "slot": np.arange(len(tree.terms))})
    slot_bitmap = F.bitmap_construct_agg(F.coalesce("slot", F.lit(len(tree.terms))))
    # Bitmap aggregation is sort-based, so deduplicate each zone's codes with a hash aggregate first.
    per_zone = (
        placed.select("zone", F.size("codes").alias("size"), "codes")
        .select("zone", "size", F.explode("codes").alias("code"))
        .groupBy("zone", "code")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        .join(F.broadcast(placed.sparkSession.createDataFrame(slots)), "code", "left")
        .groupBy("zone")
        .agg(slot_bitmap, F.min("smallest"), F.max("largest"))
    )
    stats = ZoneStats(
        np.zeros((len(slots) + 1, tree.zones), bool), *np.ones((2, tree.zones), int)
    )
    for zone, bitmap, min_size, max_size in per_zone.collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        stats.holds[:, zone] = bits[: len(slots) + 1]
        stats.smallest[zone], stats.largest[zone] = min_size, max_size
    return stats
