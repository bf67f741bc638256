"""Bounding boxes and two rounding modes for snapping coordinates to the 0.1 degree grid."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, rint


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if self.lat_min > self.lat_max or self.lon_min > self.lon_max:
            raise ValueError(f"{self} has a minimum above its maximum")

    def holds(self, lat: Column, lon: Column) -> Column:
        """Return whether the box contains the point. Supports Parquet predicate pushdown."""
        return lat.between(self.lat_min, self.lat_max) & lon.between(
            self.lon_min, self.lon_max
        )


# Region covered by the output tables unless a job is given another bounding box.
DEFAULT_BBOX = Box(lat_min=47.0, lat_max=55.0, lon_min=5.0, lon_max=15.0)

UNBOUNDED_BBOX = Box(-math.inf, math.inf, -math.inf, math.inf)


def tenths_half_even(degrees: Column) -> Column:
    """Convert to integer tenths of a degree, rounding half to even: 47.15 and 47.25 give 472."""
    return rint(degrees * 10).cast("long")


def tenths_half_up(degrees: Column) -> Column:
    """Convert to integer tenths of a degree, rounding half up so values 0.1 apart never collide.

    Rounding to four decimal places first removes single-precision floating-point error.
    """
    return floor((rint(degrees * 10000) + 500) / 1000)
