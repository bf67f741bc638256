"""Sowing calendar: how much of each area is viable for a crop, by sowing month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    lit,
    sequence,
    when,
)

from sunloam.functions.climate import CLIMATE_THRESHOLDS, ClimateThresholds
from sunloam.functions.stats import clamp
from sunloam.operators.series import per_cell
from sunloam.plans.areas import build_candidate_pairs

MONTHS_PER_YEAR = 12
DAYS_PER_MONTH = 30


def build_sowing_calendar(
    areas: DataFrame,
    area_crops: DataFrame,
    crops: DataFrame,
    aligned_matrix: DataFrame,
    thresholds: ClimateThresholds = CLIMATE_THRESHOLDS,
) -> DataFrame:
    """Count cold, hot, dry, viable and optimal cells per area, candidate crop and sowing month.

    ``crops`` provides the four temperature limits and ``gmin``, the minimum growing cycle in days.
    The season length is ``gmin`` rounded up to whole months, and seasons wrap from December to
    January. Each cell is aggregated to one row before the join with the crops.
    """
    whole_months = ceil(clamp(col("gmin") / DAYS_PER_MONTH, 1.0, MONTHS_PER_YEAR)).cast(
        "int"
    )
    cycle_months = when(isnotnull("gmin"), whole_months)
    climatology = per_cell(
        aligned_matrix, {name: _monthly_climatology(name) for name in ("Temp", "SWVL2")}
    )
    candidates = build_candidate_pairs(
        areas, area_crops, crops.withColumn("cycle_months", cycle_months), climatology
    )
    seasons = candidates.withColumn(
        "sowing_month", explode(sequence(lit(1), lit(MONTHS_PER_YEAR)))
    )

    season_temps = _slice_growing_season("Temp")
    min_temp = array_min(season_temps)
    max_temp = array_max(season_temps)
    stress_conditions = {
        "cold_cells": min_temp < col("tmin"),
        "hot_cells": max_temp > col("tmax"),
        "dry_cells": thresholds.is_dry(array_min(_slice_growing_season("SWVL2"))),
    }
    is_cold, is_hot, is_dry = stress_conditions.values()
    is_viable = forall(season_temps, isnotnull) & ~(is_cold | is_hot | is_dry)
    is_optimal = is_viable & (min_temp >= col("topmn")) & (max_temp <= col("topmx"))
    conditions = {
        **stress_conditions,
        "viable_cells": is_viable,
        "optimal_cells": is_optimal,
    }
    has_cycle = isnotnull("cycle_months")
    return seasons.groupBy("area_id", "crop_id", "sowing_month", "cycle_months").agg(
        count("*").alias("cell_count"),
        *(
            when(has_cycle, count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _monthly_climatology(name: str) -> Column:
    """Aggregate a column into an array of 12 calendar-month means over the available years."""
    months = range(1, MONTHS_PER_YEAR + 1)
    return array(*(avg(when(F.month("time") == month, col(name))) for month in months))


def _slice_growing_season(climatology_col: str) -> Column:
    return F.slice(
        concat(climatology_col, climatology_col),
        col("sowing_month"),
        col("cycle_months"),
    )
