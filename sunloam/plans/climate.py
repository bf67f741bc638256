"""Build monthly means and the climate feature table from hourly air and soil readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
)

from sunloam.functions.climate import (
    CLIMATE_THRESHOLDS,
    CV_OFFSET,
    ClimateThresholds,
    kelvin_to_celsius,
)
from sunloam.functions.columns import alias_columns
from sunloam.functions.coordinates import Box
from sunloam.functions.dates import days_in_month
from sunloam.functions.stats import (
    amplitude,
    any_flagged,
    flag,
    coefficient_of_variation,
)
from sunloam.operators.grid import GapRule, drop_incomplete, filter_to_box
from sunloam.operators.series import (
    CELL_KEYS,
    GRID_KEYS,
    anomaly,
    gradient,
    per_cell,
    resample_monthly,
    rolling_sum,
    with_cell_aggregates,
)
from sunloam.sources.schemas import (
    CLIMATE_CELL_STATS,
    CLIMATE_FEATURES,
    CLIMATE_MONTHLY,
    LAND_VARIABLES,
)

# Map each monthly column to the land variable it is averaged from.
TEMPERATURE_VARIABLES = {"Temp": "t2m", "SoilTemp_L1": "stl1", "SoilTemp_L2": "stl2"}
MOISTURE_VARIABLES = {"SWVL1": "swvl1", "SWVL2": "swvl2"}

# Variables that get month-over-month gradient and anomaly features.
GRADIENT_VARIABLES = ("Temp", "SWVL1", "SWVL2")
GRADIENT_COLUMNS = tuple(f"{name}_Gradient" for name in GRADIENT_VARIABLES)


def monthly_means(readings: DataFrame, bbox: Box | None = None) -> DataFrame:
    """Average each variable per cell and calendar month. Readings are not deduplicated."""
    means = {name: avg(name) for name in LAND_VARIABLES}
    return resample_monthly(
        filter_to_box(readings, bbox), {**means, "row_count": count("*")}
    )


def monthly_features(
    means: DataFrame,
    gap_rule: GapRule = "cell",
    thresholds: ClimateThresholds = CLIMATE_THRESHOLDS,
) -> DataFrame:
    """Compute monthly values, gradients, anomalies and stress flags, dropping cells with gaps.

    With ``gap_rule="line"``, a gap drops its entire latitude, which keeps the grid rectangular.
    """
    return complete_cell_features(
        drop_incomplete(means, LAND_VARIABLES, gap_rule), thresholds
    )


def complete_cell_features(
    means: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Compute ``monthly_features`` for cells already known to have no gaps."""
    values = means.select(
        *GRID_KEYS,
        *(
            kelvin_to_celsius(col(source)).alias(name)
            for name, source in TEMPERATURE_VARIABLES.items()
        ),
        *(col(source).alias(name) for name, source in MOISTURE_VARIABLES.items()),
    )
    temp = col("Temp")
    deep_moisture = col("SWVL2")
    is_optimal_temp = thresholds.is_optimal_temp(temp)
    is_optimal_moisture = thresholds.is_optimal_moisture(deep_moisture)
    return values.withColumns(
        {
            **{f"{name}_Gradient": gradient(col(name)) for name in GRADIENT_VARIABLES},
            **{f"{name}_Anomaly": anomaly(col(name)) for name in GRADIENT_VARIABLES},
            "Heat_Stress": flag(thresholds.is_hot(temp)),
            "Cold_Stress": flag(thresholds.is_cold(temp)),
            "Optimal_Temp_Flag": flag(is_optimal_temp),
            "Vertical_Moisture_Gradient": col("SWVL1") - deep_moisture,
            "Deep_Drought_Flag": flag(thresholds.is_dry(deep_moisture)),
            "Optimal_Deep_Moisture_Flag": flag(is_optimal_moisture),
            "Joint_Suitability_Flag": flag(is_optimal_temp & is_optimal_moisture),
        }
    ).select(*CLIMATE_MONTHLY)


def total_gdd(thresholds: ClimateThresholds = CLIMATE_THRESHOLDS) -> Column:
    """Sum growing degree days, using the monthly mean ``Temp`` for every day of the month."""
    return F.sum(thresholds.daily_gdd(col("Temp")) * days_in_month(col("time")))


_STABILITY_VARIABLES = (*TEMPERATURE_VARIABLES, "SWVL2")


def _with_recent_drought(
    monthly: DataFrame, thresholds: ClimateThresholds
) -> DataFrame:
    drought_months = rolling_sum(
        col("Deep_Drought_Flag"), thresholds.persistence_months
    )
    return monthly.withColumn("recent_drought", drought_months.cast("double"))


def _annual_aggregates(thresholds: ClimateThresholds) -> dict[str, Column]:
    return {
        "GDD_Annual": total_gdd(thresholds),
        "Active_GDD_Months": count_if(thresholds.is_growing(col("Temp"))),
        "Deep_Drought_Persistence": F.max("recent_drought"),
        "warmest": F.max("Temp"),
        "coldest": F.min("Temp"),
        **{f"{name}_Mean": avg(name) for name in _STABILITY_VARIABLES},
        **{f"{name}_STD": stddev_pop(name) for name in _STABILITY_VARIABLES},
    }


def _with_stability(annual: DataFrame) -> DataFrame:
    return annual.withColumns(
        {
            "Temp_Amplitude": col("warmest") - col("coldest"),
            **{
                f"{name}_CV": coefficient_of_variation(
                    col(f"{name}_STD"), col(f"{name}_Mean"), CV_OFFSET
                )
                for name in _STABILITY_VARIABLES
            },
        }
    )


def cell_features(
    monthly: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Aggregate monthly features into per-cell degree days, drought persistence and stability."""
    annual = per_cell(
        _with_recent_drought(monthly, thresholds), _annual_aggregates(thresholds)
    )
    return _with_stability(annual).select(*CELL_KEYS, *CLIMATE_CELL_STATS)


def build_climate_table(
    monthly: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Build the 33-column climate feature table: monthly features plus per-cell aggregates.

    The aggregates are window functions that reuse the partitioning of the monthly features.
    """
    with_drought = _with_recent_drought(monthly, thresholds)
    annual = with_cell_aggregates(with_drought, _annual_aggregates(thresholds))
    return _with_stability(annual).select(*CLIMATE_FEATURES)


def annual_gdd(
    readings: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Return growing degree days and observed month counts per cell, including cells with gaps."""
    monthly = resample_monthly(readings, {"Temp": kelvin_to_celsius(avg("t2m"))})
    aggregates = {"GDD_Annual": total_gdd(thresholds), "observed_months": count("Temp")}
    return per_cell(monthly, aggregates)


def cell_statistics(monthly: DataFrame) -> DataFrame:
    """Return the mean and variability of the monthly values, one row per cell and variable."""

    def build_stats_struct(name: str) -> Column:
        mean, stddev = avg(name), stddev_pop(name)
        return struct(
            *alias_columns(
                {
                    "variable": lit(name),
                    "mean_value": mean,
                    "std_value": stddev,
                    "cv": coefficient_of_variation(stddev, mean, CV_OFFSET),
                    "amplitude": amplitude(col(name)),
                }
            )
        )

    variable_stats = array(
        *map(build_stats_struct, (*TEMPERATURE_VARIABLES, *MOISTURE_VARIABLES))
    )
    return per_cell(monthly, {"variables": variable_stats}).select(
        *CELL_KEYS, inline("variables")
    )


def month_counts(
    monthly: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Count growing, hot, cold and optimal-moisture months per cell, and flag any stress."""
    return per_cell(
        monthly,
        {
            "growing_months": count_if(thresholds.is_growing(col("Temp"))),
            "heat_months": F.sum("Heat_Stress"),
            "cold_months": F.sum("Cold_Stress"),
            "optimal_moisture_months": F.sum("Optimal_Deep_Moisture_Flag"),
            "ever_heat": any_flagged("Heat_Stress"),
            "ever_cold": any_flagged("Cold_Stress"),
            "ever_drought": any_flagged("Deep_Drought_Flag"),
        },
    )


def map_layers(
    monthly: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Return per-cell values for the degree day, root-zone moisture and drought risk maps."""
    return per_cell(
        monthly,
        {
            "GDD_Annual": total_gdd(thresholds),
            "SWVL2_Mean": avg("SWVL2"),
            "ever_drought": any_flagged("Deep_Drought_Flag"),
        },
    )


def drought_exposure(
    monthly: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Flag whether each cell has any drought, and whether one persists over consecutive months."""
    is_persistent = col("recent_drought").eqNullSafe(thresholds.persistence_months)
    return per_cell(
        _with_recent_drought(monthly, thresholds),
        {
            "ever_drought": any_flagged("Deep_Drought_Flag"),
            "persistent": bool_or(is_persistent),
        },
    )
