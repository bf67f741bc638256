"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    last_day,
    lit,
    make_dt_interval,
    month,
    substring_index,
    trunc,
)


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. Unbounded by default."""

    first: datetime = datetime.min
    last: datetime = datetime.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"{self} ends before it starts")

    def overlaps(self, first: Column, last: Column) -> Column:
        """Return whether this range overlaps the closed interval ``[first, last]``."""
        return (first <= timestamp_ntz_literal(self.last)) & (
            last >= timestamp_ntz_literal(self.first)
        )


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime, or from a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_years(time: Column, years: Collection[int] | None) -> Column:
    """Return whether ``time`` falls in one of ``years``; always true if ``years`` is None.

    Supports Parquet predicate pushdown.
    """
    year_predicates = (
        (time >= timestamp_ntz_literal(date(year, 1, 1)))
        & (time < timestamp_ntz_literal(date(year + 1, 1, 1)))
        for year in years or ()
    )
    return reduce(or_, year_predicates, lit(years is None))


def month_start(time: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(time, "month").cast("timestamp_ntz")


def days_in_month(time: Column) -> Column:
    """Return the number of days in the calendar month (28 to 31)."""
    return dayofmonth(last_day(time))


def month_index(time: Column) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(time) * 12 + month(time)


def month_label(time: Column) -> Column:
    """Format the month as ``YYYY-MM``."""
    return substring_index(time.cast("date").cast("string"), "-", 2)


def shift_days(time: Column, days: int) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return time + make_dt_interval(lit(days))


def to_microseconds(time: Column) -> Column:
    """Convert a timestamp to integer microseconds since 0001-01-01 00:00."""
    return (
        (time - timestamp_ntz_literal(datetime.min)).cast("decimal(20, 6)") * 1_000_000
    ).cast("long")
