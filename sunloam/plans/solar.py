"""Derive daily light integral (DLI) and the solar feature table from monthly satellite pixels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, get, stddev_pop

from sunloam.functions.columns import array_literal, alias_columns
from sunloam.functions.coordinates import Box
from sunloam.functions.solar import (
    LIGHT_THRESHOLDS,
    LightThresholds,
    daylight_hours,
    light_integral,
    regime_label,
)
from sunloam.functions.stats import flag, time_of_max, coefficient_of_variation
from sunloam.operators.axes import POSITION_COLUMNS, GridAxes
from sunloam.operators.grid import regrid, filter_to_box
from sunloam.operators.series import (
    CELL_KEYS,
    GRID_KEYS,
    gradient,
    per_cell,
    with_cell_aggregates,
)
from sunloam.sources.schemas import SOLAR_FEATURES

# Number of 0.05 degree pixels along each side of a 0.1 degree cell.
PIXELS_PER_SIDE = 2


def compute_cell_axes(
    pixels: DataFrame, pixels_per_side: int = PIXELS_PER_SIDE
) -> GridAxes:
    """Coarsen the pixel axes into cell axes, starting from the south-west corner."""
    return GridAxes.scan(pixels, "par").coarsened(pixels_per_side, pixels_per_side)


def densify_pixels(pixels: DataFrame) -> DataFrame:
    """Return one row per time and pixel, averaging duplicates and adding missing rows as nulls."""
    dense = regrid(pixels, "par", GridAxes.scan(pixels, "par"))
    return dense.select(*GRID_KEYS, "par", "row_count")


def aggregate_pixels_to_cells(pixels: DataFrame) -> DataFrame:
    """Average radiation per time and cell, downsampling it to the land grid's resolution."""
    return regrid(pixels, "par", compute_cell_axes(pixels)).select(
        *GRID_KEYS, "par", "value_count"
    )


def compute_daily_light(
    pixels: DataFrame, bbox: Box | None = None, pixels_per_side: int = PIXELS_PER_SIDE
) -> DataFrame:
    """Compute ``Daylight_hours`` and ``DLI`` for every time and cell in the observed footprint.

    The bounding box is applied first, so it affects which pixels are grouped into a cell. Rows also
    include their indices within the footprint: ``step``, ``row`` and ``col``.
    """
    clipped = filter_to_box(pixels, bbox)
    return with_light_integral(
        regrid(clipped, "par", compute_cell_axes(clipped, pixels_per_side).cropped())
    )


def with_light_integral(cells: DataFrame) -> DataFrame:
    """Add ``Daylight_hours`` to regridded cells and convert their ``par`` to ``DLI``."""
    return (
        cells.withColumn("Daylight_hours", daylight_hours(F.col("lat"), F.col("time")))
        .withColumn("DLI", light_integral(F.col("par"), F.col("Daylight_hours")))
        .select(*GRID_KEYS, "Daylight_hours", "DLI", *POSITION_COLUMNS)
    )


def _annual_aggregates() -> dict[str, Column]:
    dli = F.col("DLI")
    return {
        "mean_dli": avg(dli),
        "std_dli": stddev_pop(dli),
        "brightest": F.max(dli),
        "darkest": F.min(dli),
        "peak_time": time_of_max(dli),
    }


def _with_regime(annual_stats: DataFrame, thresholds: LightThresholds) -> DataFrame:
    mean = F.col("mean_dli")
    cv = coefficient_of_variation(F.col("std_dli"), mean)
    regime_code = thresholds.regime_code(mean, cv)
    return annual_stats.withColumns(
        {
            "amplitude": F.col("brightest") - F.col("darkest"),
            "cv_dli": cv,
            "regime_code": regime_code,
            "regime": regime_label(regime_code),
        }
    )


def build_map_layers(
    daily_light: DataFrame, thresholds: LightThresholds = LIGHT_THRESHOLDS
) -> DataFrame:
    """Return each cell's DLI mean, variability, amplitude, peak time and solar regime."""
    group_keys = (*CELL_KEYS, "row", "col")
    return _with_regime(
        daily_light.groupBy(*group_keys).agg(*alias_columns(_annual_aggregates())),
        thresholds,
    ).select(
        *group_keys,
        "mean_dli",
        "std_dli",
        "cv_dli",
        "amplitude",
        "peak_time",
        "regime_code",
        "regime",
    )


def count_suitable_months(
    daily_light: DataFrame, thresholds: LightThresholds = LIGHT_THRESHOLDS
) -> DataFrame:
    """Count each cell's months with enough light for low-, mid- and high-light crops."""
    suitability = thresholds.suitability(F.col("DLI"))
    return per_cell(
        daily_light,
        {
            f"months_{level}": count_if(condition)
            for level, condition in suitability.items()
        },
    )


def build_solar_table(
    daily_light: DataFrame, thresholds: LightThresholds = LIGHT_THRESHOLDS
) -> DataFrame:
    """Build the 16-column solar feature table of monthly values and per-cell annual statistics.

    All window functions share one shuffle and one sort.
    """
    dli = F.col("DLI")
    suitability_flags = {
        level: flag(condition)
        for level, condition in thresholds.suitability(dli).items()
    }
    annual_stats = _with_regime(
        with_cell_aggregates(daily_light, _annual_aggregates()), thresholds
    )
    return annual_stats.withColumns(
        {
            "DLI_value": dli,
            "DLI_gradient": gradient(dli),
            "Above_Annual_Mean": flag(dli > F.col("mean_dli")),
            "Is_Peak_Month": flag(F.col("time") == F.col("peak_time")),
            "Suitable_Low": suitability_flags["low"],
            "Suitable_Mid": suitability_flags["mid"],
            "Suitable_High": suitability_flags["high"],
            "Optimal_hours": F.col("Daylight_hours") * suitability_flags["mid"],
            "Mean_Annual_DLI": F.col("mean_dli"),
            "Annual_Amplitude": F.col("amplitude"),
            "Radiation_Stability": F.col("cv_dli"),
            "Solar_Regime": F.col("regime"),
        }
    ).select(*SOLAR_FEATURES)


def build_observation_mask(pixels: DataFrame) -> DataFrame:
    """Flag, for each cell, whether the cell, its latitude and its longitude have any observations."""
    axes = compute_cell_axes(pixels)
    row_range, col_range = axes.footprint
    row, col = F.col("row"), F.col("col")
    return (
        regrid(pixels, "par", axes)
        .groupBy("row", "col", *CELL_KEYS)
        .agg(count("par").alias("observed_months"))
        .withColumns(
            {
                "cell_observed": F.col("observed_months") > 0,
                "lat_observed": get(array_literal(axes.observed_lats, "boolean"), row),
                "lon_observed": get(array_literal(axes.observed_lons, "boolean"), col),
                "in_footprint": row.between(row_range.start, row_range.stop - 1)
                & col.between(col_range.start, col_range.stop - 1),
            }
        )
        .drop("row", "col")
    )


def compute_photoperiods(pixels: DataFrame, bbox: Box | None = None) -> DataFrame:
    """Compute the mean, maximum and minimum day length for each cell latitude, observed or not."""
    axes = compute_cell_axes(filter_to_box(pixels, bbox))
    single_lon_axes = replace(axes, lons=axes.lons[:1])
    hours = F.col("hours")
    return (
        single_lon_axes.keys(pixels.sparkSession)
        .withColumn("hours", daylight_hours(F.col("lat"), F.col("time")))
        .groupBy("lat")
        .agg(
            avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
            F.min(hours).alias("min_hours"),
            time_of_max(hours).alias("peak_time"),
        )
    )


def select_maps_at_steps(daily_light: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Select the full DLI maps at the given zero-based time steps."""
    return daily_light.filter(F.col("step").isin(*steps)).select(
        "step", *GRID_KEYS, "DLI"
    )
