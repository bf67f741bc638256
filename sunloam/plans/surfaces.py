"""Regrid light and climate data to common grids and fit their annual harmonics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stack, when

from sunloam.functions.climate import kelvin_to_celsius
from sunloam.functions.dates import month_start
from sunloam.operators.harmonics import fit_annual_harmonics
from sunloam.operators.overlap import (
    TILE_KEYS,
    SquareGrid,
    repartition_by_tile,
    regrid_by_area,
)
from sunloam.operators.series import CELL_KEYS, GRID_KEYS
from sunloam.plans.climate import monthly_means
from sunloam.plans.matrix import ALIGNED_JOIN
from sunloam.plans.solar import compute_daily_light
from sunloam.runtime import GROUPED_ROWS_PER_TASK, compute_task_count
from sunloam.sources.schemas import LAND_VARIABLES

PIXEL_DEGREES, CELL_DEGREES = 0.05, 0.1

# Cells per degree: the land grid's native resolution, and the 0.25 degrees of most global climate data.
COMMON_GRID_RESOLUTIONS = (10, 4)


def regrid_to_common_grids(
    pixels: DataFrame,
    readings: DataFrame,
    cells_per_degree: Sequence[int] = COMMON_GRID_RESOLUTIONS,
) -> DataFrame:
    """Regrid monthly radiation and the five land means to each target grid, weighted by overlap area."""
    solar_partitions, land_partitions = (
        compute_task_count(df, GROUPED_ROWS_PER_TASK) for df in (pixels, readings)
    )
    monthly_pixels = pixels.withColumn("time", month_start(col("time")))
    grouped_pixels = repartition_by_tile(monthly_pixels, solar_partitions).groupBy(
        *GRID_KEYS, *TILE_KEYS
    )
    solar_grid = SquareGrid(
        grouped_pixels.agg(avg("par").alias("par")), PIXEL_DEGREES, ["par"]
    )
    means = monthly_means(readings).withColumns(ALIGNED_JOIN.climate_keys())
    land_grid = SquareGrid(
        repartition_by_tile(means, land_partitions), CELL_DEGREES, LAND_VARIABLES
    )
    return regrid_by_area([solar_grid, land_grid], cells_per_degree)


def fit_seasonal_harmonics(pixels: DataFrame, readings: DataFrame) -> DataFrame:
    """Fit per-cell annual harmonics to monthly ``DLI`` and to daily mean ``Temp`` and ``SWVL2``."""
    daily_means = readings.groupBy(
        col("time").cast("date").alias("time"), *CELL_KEYS
    ).agg(
        kelvin_to_celsius(_stable_mean("t2m")).alias("Temp"),
        _stable_mean("swvl2").alias("SWVL2"),
    )
    daily_light = compute_daily_light(pixels).withColumn(
        "time", col("time").cast("date")
    )
    return _fit_cell_harmonics(daily_means, ["Temp", "SWVL2"]).union(
        _fit_cell_harmonics(daily_light, ["DLI"])
    )


def _fit_cell_harmonics(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Fit annual harmonics to ``variables`` in a table with one row per cell and day or month.

    A cell's rows are spread across partitions and a partial aggregate is much wider than an input
    row, so the data is repartitioned by cell first. ``unpivot`` would trigger another shuffle.
    """
    by_cell = df.select(*GRID_KEYS, *variables).repartition(*CELL_KEYS)
    stack_args = (arg for name in variables for arg in (lit(name), name))
    stacked = stack(lit(len(variables)), *stack_args).alias("variable", "value")
    return fit_annual_harmonics(
        by_cell.select(*GRID_KEYS, stacked), ["variable", *CELL_KEYS], "value"
    )


def _stable_mean(name: str) -> Column:
    """Return the mean, exact for constant input so floating-point error cannot create a false peak."""
    return when(F.min(name) == F.max(name), F.min(name)).otherwise(avg(name))
