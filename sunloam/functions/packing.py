"""Decoders for packed values and time offsets in the Climate and Forecast (CF) conventions."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    make_dt_interval,
    regexp_extract,
    try_element_at,
    when,
    year,
)

from sunloam.functions.stats import nan_to_null

SECONDS_PER_UNIT = {"days": 86400, "hours": 3600, "minutes": 60, "seconds": 1}

_TIME_UNITS_PATTERN = r"\A\s*(\w+) since ([0-9].*)\z"


def unpack(packed: Column, packing: Column) -> Column:
    """Convert a packed value to its physical value. Fill values and NaN become null.

    ``packing`` is a struct of ``scale_factor``, ``add_offset`` and ``fill_value``. Null fields
    default to a scale of 1, an offset of 0 and no fill value.
    """
    scale = coalesce(packing["scale_factor"], lit(1.0))
    offset = coalesce(packing["add_offset"], lit(0.0))
    return when(
        ~packed.eqNullSafe(packing["fill_value"]), nan_to_null(packed * scale + offset)
    )


def decode_time(units: Column, amount: Column) -> Column:
    """Decode an offset in ``UNIT since DATE[ TIME]`` to a ``timestamp_ntz``, or null if invalid."""
    unit_to_seconds = create_map(
        *map(lit, chain.from_iterable(SECONDS_PER_UNIT.items()))
    )
    seconds_per_unit = try_element_at(
        unit_to_seconds, regexp_extract(units, _TIME_UNITS_PATTERN, 1)
    )
    epoch = regexp_extract(units, _TIME_UNITS_PATTERN, 2).try_cast("timestamp_ntz")
    seconds = (amount.cast("double") * seconds_per_unit).try_cast("decimal(18, 6)")
    time = epoch + make_dt_interval(secs=seconds)
    return when(year(time).between(1, 9999), time)
