"""Flag and statistics helpers with the null handling that the feature tables rely on."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    nanvl,
    struct,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it in averages."""
    return nanvl(value, lit(None))


def null_outside(value: Column, low: float, high: float) -> Column:
    """Replace values outside ``[low, high]`` with null."""
    return when(value.between(low, high), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def any_flagged(column_name: str) -> Column:
    """Aggregate: return whether the flag column is 1 in any row."""
    return F.max(column_name) == 1


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (isnotnull(name) for name in column_names))


def time_of_max(value: Column) -> Column:
    """Aggregate: return the earliest ``time`` of the maximum, or null if all values are null."""
    return min_by("time", when(value.isNotNull(), struct(-value, "time")))


def amplitude(value: Column) -> Column:
    """Aggregate: return the maximum minus the minimum."""
    return F.max(value) - F.min(value)


def coefficient_of_variation(
    stddev: Column, mean: Column, offset: float = 0.0
) -> Column:
    """Return the coefficient of variation, or null if ``mean + offset`` is zero."""
    return try_divide(stddev, mean + offset)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)
