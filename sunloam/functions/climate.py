"""Temperature conversion, growing degree days (GDD), and heat, cold and drought predicates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

ZERO_CELSIUS = 273.15

# Epsilon added to the mean in the denominator of the coefficient of variation.
CV_OFFSET = 1e-6


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert a temperature from kelvin to degrees Celsius."""
    return kelvin - ZERO_CELSIUS


@dataclass(frozen=True)
class ClimateThresholds:
    """Thresholds for air temperature (Celsius) and root-zone moisture (fraction)."""

    growth_base: float = 10.0
    heat: float = 35.0
    cold: float = 5.0
    optimal_temp_min: float = 18.0
    optimal_temp_max: float = 30.0
    drought: float = 0.15
    optimal_moisture_min: float = 0.20
    optimal_moisture_max: float = 0.40
    # Rolling window size for drought persistence, and therefore also its maximum value.
    persistence_months: int = 2

    def is_growing(self, temp: Column) -> Column:
        return temp > self.growth_base

    def is_hot(self, temp: Column) -> Column:
        return temp > self.heat

    def is_cold(self, temp: Column) -> Column:
        return temp < self.cold

    def is_optimal_temp(self, temp: Column) -> Column:
        return temp.between(self.optimal_temp_min, self.optimal_temp_max)

    def is_dry(self, moisture: Column) -> Column:
        return moisture < self.drought

    def is_optimal_moisture(self, moisture: Column) -> Column:
        return moisture.between(self.optimal_moisture_min, self.optimal_moisture_max)

    def daily_gdd(self, temp: Column) -> Column:
        """Return the GDD for one day, or 0 if ``temp`` is null or at or below the base."""
        return greatest(temp - self.growth_base, lit(0.0))


CLIMATE_THRESHOLDS = ClimateThresholds()
