"""Dynamic time warping between array columns.

The cost of matching two points is their absolute difference, and a distance is the least summed
cost of a monotone path through both series, with no root and no normalization. The recurrence has
no built-in form, so these are Arrow functions that sweep a whole batch of rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from termwarp.kernels.corridors import approximate_dtw_distances
from termwarp.kernels.point_costs import point_costs
from termwarp.kernels.ragged import Ragged, to_lists, to_struct_lists
from termwarp.kernels.warping import TIE_DECIMALS, warp_distances, dtw_paths

CORRIDOR_RADIUS = 64
COST_TOLERANCE = 1e-9


def _propagate_nulls(values: np.ndarray, a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.if_else(pc.and_(a.is_valid(), b.is_valid()), values, None)


def round_for_ranking(distance: Column) -> Column:
    """A distance rounded for ranking, so that arithmetic noise does not decide ties."""
    return F.round(distance, TIE_DECIMALS)


def dtw_distance(a: Column | str, b: Column | str) -> Column:
    """The exact distance: null if a side is null, 0 if both are empty, infinite if one is."""

    @F.arrow_udf("double")
    def warping_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        return _propagate_nulls(
            warp_distances(Ragged.of(left), Ragged.of(right)), left, right
        )

    return warping_distance(a, b)


def dtw_distances_to_anchors(
    points: Column | str, anchors: Sequence[Sequence[float]]
) -> Column:
    """The distances from each row's series to the ``anchors``, whose size must be checked."""
    fixed = Ragged.of(pa.array(anchors, pa.list_(pa.float64())))

    @F.arrow_udf("array<double>")
    def anchor_distances(series: pa.Array) -> pa.Array:
        rows, columns = np.indices((len(series), len(fixed))).reshape(2, -1)
        distances = warp_distances(Ragged.of(series).take(rows), fixed.take(columns))
        return to_lists(distances, np.full(len(series), len(fixed)))

    return anchor_distances(points)


def band_radius(a: Column | str, b: Column | str, percent: int = 10) -> Column:
    """The narrowest band that joins both corners and spans ``percent`` of the longer series."""
    n = F.array_size(a).cast("long")
    m = F.array_size(b).cast("long")
    radius = F.greatest(F.abs(n - m), F.ceil(F.greatest(n, m) * percent / 100))
    return F.when((n + m).isNotNull(), radius).cast("int")


def banded_dtw_distance(
    a: Column | str, b: Column | str, radius: Column | str
) -> Column:
    """The distance when matched positions differ by at most ``radius`` (Sakoe and Chiba, 1978).

    A radius below the difference of the lengths is widened to it, since no path would fit.
    """

    @F.arrow_udf("double")
    def banded_distance(left: pa.Array, right: pa.Array, radii: pa.Array) -> pa.Array:
        x, y = Ragged.of(left), Ragged.of(right)
        bands = np.maximum(radii.fill_null(0).to_numpy(), np.abs(x.lengths - y.lengths))
        return _propagate_nulls(warp_distances(x, y, bands), left, right)

    return banded_distance(a, b, radius)


def approximate_dtw_distance(
    a: Column | str, b: Column | str, reach: int = CORRIDOR_RADIUS
) -> Column:
    """An upper bound on the distance, with work linear in the lengths.

    The path between coarsened series is refined within ``reach`` points, after Salvador and Chan
    (2007). Below about a thousand points a side, the exact distance is cheaper.
    """
    if reach < 1:
        raise ValueError("reach must be positive")

    @F.arrow_udf("double")
    def corridor_cost(left: pa.Array, right: pa.Array) -> pa.Array:
        return _propagate_nulls(
            approximate_dtw_distances(Ragged.of(left), Ragged.of(right), reach),
            left,
            right,
        )

    return corridor_cost(a, b)


def dtw_path(a: Column | str, b: Column | str) -> Column:
    """The cheapest path as structs of ``i``, ``j`` (from 1) and ``cost``; empty without one."""

    @F.arrow_udf("array<struct<i: int, j: int, cost: double>>")
    def warping_path(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = Ragged.of(left), Ragged.of(right)
        pairs, i, j = dtw_paths(x, y)
        costs = np.abs(x.values[x.starts[pairs] + i] - y.values[y.starts[pairs] + j])
        cells = {
            "i": i.astype(np.int32) + 1,
            "j": j.astype(np.int32) + 1,
            "cost": costs,
        }
        return to_struct_lists(cells, np.bincount(pairs, minlength=len(x)))

    return warping_path(a, b)


def cost_profile(a: Column | str, b: Column | str) -> Column:
    """For each point of ``a``: the nearest position in ``b`` and its least, mean and top cost."""

    @F.arrow_udf(
        "array<struct<nearest_j: int, min_cost: double, mean_cost: double, max_cost: double>>"
    )
    def summaries(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = Ragged.of(left), Ragged.of(right)
        usable = y.lengths > 0
        nearest, *costs = point_costs(x.take(usable), y.take(usable), COST_TOLERANCE)
        fields = dict(zip(("min_cost", "mean_cost", "max_cost"), costs))
        nearest_j = nearest.astype(np.int32) + 1
        return to_struct_lists({"nearest_j": nearest_j, **fields}, x.lengths * usable)

    return summaries(a, b)
