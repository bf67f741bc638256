"""Daily, hourly and full-length drought metrics that monthly means and capped features miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, last_day, year

from sunloam.functions.climate import (
    CLIMATE_THRESHOLDS,
    ClimateThresholds,
    kelvin_to_celsius,
)
from sunloam.functions.coordinates import tenths_half_even
from sunloam.operators.regions import label_connected_regions
from sunloam.operators.series import CELL_KEYS, GRID_KEYS, resample_monthly, run_id
from sunloam.runtime import GROUPED_ROWS_PER_TASK, compute_task_count


def daily_gdd(
    readings: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Compute growing degree days per cell and observed date, with a year-to-date running total."""
    ytd_window = (
        Window.partitionBy(*CELL_KEYS, year("valid_date"))
        .orderBy("valid_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        readings.filter(isnotnull("t2m"))
        .groupBy(*CELL_KEYS, col("time").cast("date").alias("valid_date"))
        .agg(kelvin_to_celsius(avg("t2m")).alias("mean_temp"))
        .withColumn("gdd", thresholds.daily_gdd(col("mean_temp")))
        .withColumns(
            {
                "gdd_to_date": F.sum("gdd").over(ytd_window),
                "days_to_date": count("*").over(ytd_window),
            }
        )
    )


def count_stress_hours(
    readings: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Count hot and cold hours per cell and month, flagging stress that the monthly mean masks.

    Hourly temperature is the mean over duplicates and ensemble members. Monthly temperature is the
    mean of all readings, as elsewhere, so the hourly aggregation keeps sums and counts.

    Most hours have one reading, so map-side aggregation would hold a whole file split in memory.
    Readings are therefore first repartitioned by cell and month, which has at most 744 hours.
    """
    hourly_totals = (
        readings.filter(isnotnull("t2m"))
        .withColumn("share", F.hash(last_day("time"), *CELL_KEYS))
        .repartition(compute_task_count(readings, GROUPED_ROWS_PER_TASK), "share")
        .groupBy(*GRID_KEYS, "share")
        .agg(F.sum("t2m").alias("total"), count("*").alias("readings"))
    )
    hourly_temp = kelvin_to_celsius(col("total") / col("readings"))
    monthly_temp = col("Temp")
    return resample_monthly(
        hourly_totals,
        {
            "Temp": kelvin_to_celsius(F.sum("total") / F.sum("readings")),
            "observed_hours": count("*"),
            "heat_hours": count_if(thresholds.is_hot(hourly_temp)),
            "cold_hours": count_if(thresholds.is_cold(hourly_temp)),
        },
    ).withColumns(
        {
            "hidden_heat": (col("heat_hours") > 0) & ~thresholds.is_hot(monthly_temp),
            "hidden_cold": (col("cold_hours") > 0) & ~thresholds.is_cold(monthly_temp),
        }
    )


def drought_spells(
    means: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Return one row per cell and run of consecutive drought months, with its uncapped length."""
    is_dry = thresholds.is_dry(col("swvl2"))
    return (
        means.filter(is_dry)
        .withColumn("spell", run_id(is_dry))
        .groupBy(*CELL_KEYS, "spell")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("month_count"),
            F.min("swvl2").alias("min_swvl2"),
        )
        .drop("spell")
    )


def label_drought_regions(
    means: DataFrame, thresholds: ClimateThresholds = CLIMATE_THRESHOLDS
) -> DataFrame:
    """Label each drought cell and month with the first cell and size of its connected region."""
    dry_cells = means.filter(thresholds.is_dry(col("swvl2"))).select(
        *GRID_KEYS,
        tenths_half_even(col("lat")).alias("row"),
        tenths_half_even(col("lon")).alias("col"),
    )
    return label_connected_regions(dry_cells, layer="time").select(
        *GRID_KEYS, "region_lat", "region_lon", "region_cells"
    )
