"""Range-partition series by their mean, so that a search can prune most zones and stay exact.

A series of m points whose mean lies g outside a query's value range has a DTW distance of at least
m * g from it. Given a distance limit, only a narrow range of means can therefore contain a match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwarp.functions.common import array_literal
from termwarp.functions.series import series_mean
from termwarp.kernels.bounds import RELATIVE_MARGIN, widen_limits
from termwarp.plans.staging import CheckpointedFrame, evaluate_once
from termwarp.plans.tiling import JoinSide, TiledJoin, tile_buckets

SERIES_PER_BLOCK = 2_048
SERIES_PER_ZONE = 128
QUANTILES = 512
SHORT_SERIES_SHARE = 0.05


@dataclass(frozen=True)
class SeriesZones:
    """Range partitions (zones) of series means, each holding roughly the same number of series.

    ``cuts`` are quantiles of the means, from the minimum to the maximum. Each range between two cuts
    is split into ``parts`` equal-width zones, enough to keep a zone to about one block of series.

    The few series shorter than ``usual_length`` can match despite a larger gap in means. They get
    separate, coarser zones with negative ids, so that they do not widen the search in other zones.
    """

    cuts: list[float]
    parts: int
    usual_length: int

    @staticmethod
    def facts() -> dict[str, Column]:
        """Return the aggregate expressions for the collection metrics that :meth:`of` requires."""
        percentiles = array_literal(
            (i / QUANTILES for i in range(QUANTILES + 1)), "double"
        )
        return {
            "means": F.percentile_approx(
                series_mean(F.col("points")), percentiles, 8 * QUANTILES
            ),
            "usual_length": F.percentile_approx(
                F.size("points"), SHORT_SERIES_SHARE, 2 * QUANTILES
            ),
        }

    @classmethod
    def of(cls, collection: CheckpointedFrame) -> SeriesZones:
        """Build zones for a collection that was checkpointed with the :meth:`facts` metrics."""
        num_ranges = min(QUANTILES, collection.rows // SERIES_PER_ZONE + 1)
        means = collection.facts["means"] or [0.0] * (QUANTILES + 1)
        cuts = sorted(
            {means[i * QUANTILES // num_ranges] for i in range(num_ranges + 1)}
        )
        zones_per_range = collection.rows // (num_ranges * SERIES_PER_BLOCK) + 1
        return cls(cuts, zones_per_range, collection.facts["usual_length"] or 1)

    def likeliest(self) -> Column:
        """Return the zone most likely to contain a query's neighbours, as a one-element array."""
        return F.expr(f"array({self._zone('mean', False)})")

    def within_limit(self) -> Column:
        """Return all zones that can contain a series within a query's ``limit``."""

        def zone_range_sql(min_length: int, is_short: bool) -> str:
            radius = f"(wide_limit / {min_length} + {RELATIVE_MARGIN}D * greatest(abs(low), abs(high)))"
            zone_bounds = (
                self._zone(bound, is_short)
                for bound in (f"low - {radius}", f"high + {radius}")
            )
            return f"sequence({', '.join(zone_bounds)})"

        return F.expr(
            f"{zone_range_sql(self.usual_length, False)} || {zone_range_sql(1, True)}"
        )

    def tiles(
        self, queries: DataFrame, zone_ids: Column, collection: DataFrame
    ) -> TiledJoin:
        """Build a tiled join of each distinct query with the collection's series in ``zone_ids``."""
        mean = series_mean(F.col("points")).alias("mean")
        min_max = F.array_min("points").alias("low"), F.array_max("points").alias(
            "high"
        )
        with_stats = queries.select(
            "*", mean, *min_max, widen_limits(F.col("limit")).alias("wide_limit")
        )
        left = with_stats.select(*queries.columns, F.explode(zone_ids).alias("zone"))
        short_zone = self._zone("mean", True)
        regular_zone = self._zone("mean", False)
        zone_id = evaluate_once(
            F.expr(
                f"if(size(points) < {self.usual_length}, {short_zone}, {regular_zone})"
            )
        )
        right = collection.select("*", mean).select(
            *collection.columns, zone_id.alias("zone")
        )
        return tile_buckets(
            JoinSide(left, ["digest"]),
            JoinSide(right, ["id"]),
            ["zone"],
            SERIES_PER_BLOCK,
        )

    def _zone(self, mean_sql: str, is_short: bool) -> str:
        """Return SQL that maps a mean to its zone id. The mapping is monotonic in the mean."""
        cuts = "array({})".format(", ".join(f"double('{cut}')" for cut in self.cuts))
        max_index = max(len(self.cuts) - 2, 0)
        steps = ", ".join(
            str(1 << bit) for bit in range(max_index.bit_length(), -1, -1)
        )
        next_index = f"least(at + step, {max_index})"
        scaled_offset = f"try_divide(x / 2 - c[at] / 2, get(c, at + 1) / 2 - c[at] / 2) * {self.parts}"
        subrange = f"bigint(least(greatest({scaled_offset}, 0), {self.parts - 1}))"
        binary_search = (
            f"aggregate(array({steps}), 0, (at, step) -> if(c[{next_index}] <= x, {next_index}, at),"
            f" at -> at * {self.parts}L + {subrange})"
        )
        zone_id = (
            f"zip_with(array({mean_sql}), array({cuts}), (x, c) -> {binary_search})[0]"
        )
        return (
            f"-1 - {zone_id} div {round(1 / SHORT_SERIES_SHARE)}"
            if is_short
            else zone_id
        )
