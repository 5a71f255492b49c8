"""Parse and standardize numeric series with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwarp.functions.common import bind_once

# Match a flat array of numbers in strict JSON. Spark's JSON parser alone would also accept nulls,
# NaN, quoted values and trailing text.
_SPACE = r"[ \t\n\r]*+"
_NUMBER = rf"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+{_SPACE}"
_NUMBER_LIST = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_NUMBER}(?:,{_SPACE}{_NUMBER})*+)?+\]{_SPACE}\z"
)


def parse_points(text: Column | str) -> Column:
    """Parse a flat JSON array of finite numbers, returning null for any other input."""
    numbers = F.regexp_extract_all(text, F.lit(r"[-+.0-9eE]+"), 0).cast("array<double>")
    infinities = F.array(F.lit(float("inf")), F.lit(float("-inf")))
    return bind_once(
        F.when(F.rlike(text, F.lit(_NUMBER_LIST)), numbers),
        lambda points: F.when(~F.arrays_overlap(points, infinities), points),
    )


def series_status(points: Column) -> Column:
    """Classify the output of :func:`parse_points` as ``invalid``, ``empty`` or ``ok``."""
    return (
        F.when(points.isNull(), "invalid")
        .when(F.size(points) == 0, "empty")
        .otherwise("ok")
    )


def series_mean(points: Column) -> Column:
    """Compute the mean of a non-empty series, dividing before summing to avoid overflow."""
    return F.aggregate(points, F.lit(0.0), lambda acc, x: acc + x / F.size(points))


def standardize(points: Column) -> Column:
    """Z-normalize a series to zero mean and unit variance. A constant series becomes all zeros."""

    def center(values: Column) -> Column:
        return bind_once(
            series_mean(values), lambda mean: F.transform(values, lambda x: x - mean)
        )

    def divide(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor, lambda scale: F.transform(values, lambda x: x / scale)
        )

    def scale_to_unit_std(values: Column) -> Column:
        sum_squares = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
        return divide(values, F.sqrt(sum_squares / F.size(values)))

    def z_normalize(values: Column) -> Column:
        # Scale to [-1, 1] first so that squaring extreme values does not overflow or underflow.
        half_range = F.array_max(values) / 2 - F.array_min(values) / 2
        scaled = divide(
            F.transform(values, lambda x: x / 2 - values[0] / 2), half_range
        )
        zeros = F.transform(values, lambda _: F.lit(0.0))
        return F.when(
            half_range > 0, bind_once(bind_once(scaled, center), scale_to_unit_std)
        ).otherwise(zeros)

    return bind_once(points, z_normalize)
