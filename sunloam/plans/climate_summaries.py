"""Regional climate statistics. Each summary is a single unrounded row, even for an empty grid."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, get, stddev_pop, try_divide

from sunloam.functions.stats import percent
from sunloam.operators.series import (
    JANUARY_STEP,
    JULY_STEP,
    collect_time_series,
    per_cell,
    regional_mean,
)


def temperature_curve(monthly: DataFrame) -> DataFrame:
    """Return the mean air temperature over all cells and the cell count for each month."""
    return regional_mean(monthly, "Temp", "mean_temp", "cell_count")


def temperature_regime(monthly: DataFrame) -> DataFrame:
    """Return the mean air temperature of the first month, the seventh month and the full period."""
    mean_temps = collect_time_series("mean_temp")
    cell_count = col("cell_count")
    return temperature_curve(monthly).agg(
        get(mean_temps, JANUARY_STEP).alias("january_mean_temp"),
        get(mean_temps, JULY_STEP).alias("july_mean_temp"),
        try_divide(F.sum(col("mean_temp") * cell_count), F.sum(cell_count)).alias(
            "annual_mean_temp"
        ),
    )


def growing_season(cell_features: DataFrame) -> DataFrame:
    """Return the mean and range of growing degree days, and the mean number of growing months."""
    return cell_features.agg(
        avg("GDD_Annual").alias("mean_gdd"),
        F.min("GDD_Annual").alias("min_gdd"),
        F.max("GDD_Annual").alias("max_gdd"),
        avg("Active_GDD_Months").alias("mean_growing_months"),
    )


def summarise_temperature_changes(monthly: DataFrame) -> DataFrame:
    """Return the fastest month-over-month warming and cooling in any single cell."""
    return monthly.agg(
        F.max("Temp_Gradient").alias("fastest_warming"),
        F.min("Temp_Gradient").alias("fastest_cooling"),
    )


def summarise_stress(
    month_counts: DataFrame, stress_type: Literal["heat", "cold"]
) -> DataFrame:
    """Count the cells ever affected by ``stress_type``, and average its duration over all cells."""
    cell_count = count("*")
    affected_count = count_if(f"ever_{stress_type}")
    return month_counts.agg(
        cell_count.alias("cell_count"),
        affected_count.alias(f"{stress_type}_cells"),
        percent(affected_count, cell_count).alias(f"{stress_type}_percent"),
        avg(f"{stress_type}_months").alias(f"mean_{stress_type}_months"),
    )


def summarise_soil_moisture(cell_features: DataFrame) -> DataFrame:
    """Return the mean and range of per-cell mean root-zone moisture, in percent."""
    moisture_percent = col("SWVL2_Mean") * 100
    return cell_features.agg(
        avg(moisture_percent).alias("mean_percent"),
        F.min(moisture_percent).alias("min_percent"),
        F.max(moisture_percent).alias("max_percent"),
    )


def drought(drought_exposure: DataFrame) -> DataFrame:
    """Count the cells with any root-zone drought and those with persistent drought."""
    cell_count = count("*")
    drought_count = count_if("ever_drought")
    persistent_count = count_if("persistent")
    return drought_exposure.agg(
        cell_count.alias("cell_count"),
        drought_count.alias("drought_cells"),
        percent(drought_count, cell_count).alias("drought_percent"),
        persistent_count.alias("persistent_cells"),
        percent(persistent_count, cell_count).alias("persistent_percent"),
    )


def summarise_soil_temperature(monthly: DataFrame) -> DataFrame:
    """Return the mean root-zone temperature and the mean of its per-cell standard deviations.

    All cells in the monthly features cover the same months, so their means need no weighting.
    """
    cell_stats = per_cell(
        monthly, {"mean": avg("SoilTemp_L2"), "std": stddev_pop("SoilTemp_L2")}
    )
    return cell_stats.agg(
        avg("mean").alias("mean_soil_temp"), avg("std").alias("mean_soil_temp_std")
    )


def summarise_stability(cell_features: DataFrame) -> DataFrame:
    """Average the per-cell coefficients of variation of air temperature and root-zone moisture."""
    return cell_features.agg(
        avg("Temp_CV").alias("mean_temp_cv"), avg("SWVL2_CV").alias("mean_swvl2_cv")
    )
