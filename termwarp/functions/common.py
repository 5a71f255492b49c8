"""Column expression helpers shared across the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def record(**fields: Column) -> Column:
    """Build a named struct. Unlike aliases, the field names are preserved inside a lambda."""
    args = (arg for name, value in fields.items() for arg in (F.lit(name), value))
    return F.named_struct(*args)


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array, sent to the JVM as one literal rather than element by element."""
    elements = F.split(F.lit(",".join(map(str, values))), ",")
    return F.array_remove(elements, "").cast(f"array<{element_type}>")


def deterministic_sum(value: Column) -> Column:
    """Sum to 12 decimal places. Unlike a floating-point sum, this is independent of row order."""
    return F.sum(value.cast("decimal(28, 12)")).cast("double")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def elementwise_sum(values: Column, length: int) -> Column:
    """Sum fixed-length arrays element-wise across rows using :func:`total`."""
    return F.array(*(total(values[i]) for i in range(length)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / _MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC year and month of a timestamp, such as ``2024-03``."""
    return F.regexp_replace(utc_date(timestamp).cast("string"), r"-\d\d$", "")


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(timestamp), "week")
