"""Day length, daily light integral (DLI) and the classifications derived from them.

Solar geometry follows FAO Irrigation and Drainage Paper 56, equations 24, 25 and 34.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    dayofyear,
    element_at,
    lit,
    radians,
    sin,
    tan,
    when,
)

from sunloam.functions.stats import clamp

# Conversion factor from micromoles per second to moles per hour.
MOLES_PER_HOUR = 0.0036

# Solar regime labels for codes 1 to 4.
REGIMES = ("Bright_Stable", "Bright_Seasonal", "Moderate_Stable", "Low_Unstable")


def solar_declination(time: Column) -> Column:
    """Compute the solar declination for the day of year, in radians."""
    return 0.409 * sin(2 * math.pi * dayofyear(time) / 365 - 1.39)


def daylight_hours(lat: Column, time: Column) -> Column:
    """Compute the hours from sunrise to sunset: 0 during polar night and 24 during polar day."""
    cos_sunset_angle = -tan(radians(lat)) * tan(solar_declination(time))
    sunset_angle = acos(clamp(cos_sunset_angle, -1.0, 1.0))
    return when(lat.isNotNull() & time.isNotNull(), 24 / math.pi * sunset_angle)


def light_integral(par: Column, hours: Column) -> Column:
    """Compute DLI (mol/m2/day) from photosynthetically active radiation (micromol/m2/s)."""
    return par * hours * MOLES_PER_HOUR


def regime_label(code: Column) -> Column:
    """Map a solar regime code to its label."""
    return element_at(lit(list(REGIMES)), code)


@dataclass(frozen=True)
class LightThresholds:
    """Minimum DLI for shade, moderate-light and full-sun crops, and the solar regime thresholds."""

    low: float = 12.0
    mid: float = 20.0
    high: float = 30.0
    bright_mean: float = 20.0
    bright_cv: float = 0.2
    moderate_mean: float = 12.0
    moderate_cv: float = 0.3

    def suitability(self, dli: Column) -> dict[str, Column]:
        """Return whether ``dli`` meets the minimum for each crop class. There is no upper limit."""
        return {
            "low": dli >= self.low,
            "mid": dli >= self.mid,
            "high": dli >= self.high,
        }

    def regime_code(self, mean: Column, cv: Column) -> Column:
        """Classify a cell's solar regime.

        Code 4 is the fallback, which includes nulls and means between the two thresholds.
        """
        is_bright = mean > self.bright_mean
        return (
            when(is_bright & (cv < self.bright_cv), 1)
            .when(is_bright & (cv >= self.bright_cv), 2)
            .when((mean <= self.moderate_mean) & (cv < self.moderate_cv), 3)
            .otherwise(4)
        )


LIGHT_THRESHOLDS = LightThresholds()
