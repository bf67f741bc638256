"""Data quality checks for the land archive: gaps, coverage and value distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    last_day,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sunloam.functions.dates import month_label, month_index
from sunloam.functions.stats import all_not_null
from sunloam.operators.grid import expected_grid_size
from sunloam.operators.series import CELL_KEYS, GRID_KEYS, backfill, gradient, per_cell
from sunloam.plans.climate import (
    MOISTURE_VARIABLES,
    TEMPERATURE_VARIABLES,
    GRADIENT_VARIABLES,
)
from sunloam.sources.schemas import LAND_VARIABLES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A KLL sketch of this size has a rank error of about 0.0015.
_QUANTILE_SKETCH_SIZE = 2000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


def incomplete_latitudes(means: DataFrame) -> DataFrame:
    """Count, per latitude, the complete cells lost if any gap causes the latitude to be dropped."""
    cells = per_cell(means, {"filled_months": count_if(all_not_null(LAND_VARIABLES))})
    expected_months, expected_cells = (
        expected_grid_size(means, [axis], LAND_VARIABLES) for axis in ("time", "lon")
    )
    complete_cells = col("complete_cells")
    return (
        cells.withColumn("complete", col("filled_months") == expected_months)
        .groupBy("lat")
        .agg(count_if("complete").alias("complete_cells"))
        .withColumn("incomplete_cells", expected_cells - complete_cells)
        .withColumn("line_kept", col("incomplete_cells") == 0)
        .withColumn(
            "complete_cells_lost", when(col("line_kept"), 0).otherwise(complete_cells)
        )
    )


def compute_backfilled_gradients(means: DataFrame) -> DataFrame:
    """Compute month-over-month changes for all cells, backfilling gaps with the next known change."""
    source_columns = TEMPERATURE_VARIABLES | MOISTURE_VARIABLES
    is_consecutive = gradient(month_index(col("time"))) == 1
    raw_gradients = {
        name: when(is_consecutive, gradient(col(source_columns[name])))
        for name in GRADIENT_VARIABLES
    }
    backfilled = {
        f"{name}_Gradient": backfill(col(name)) for name in GRADIENT_VARIABLES
    }
    backfill_flags = (
        isnull(name) & isnotnull(f"{name}_Gradient") for name in GRADIENT_VARIABLES
    )
    return (
        means.withColumns(raw_gradients)
        .withColumns(backfilled)
        .withColumn("filled_count", sum(flag.cast("int") for flag in backfill_flags))
        .select(*GRID_KEYS, *backfilled, "filled_count")
    )


def estimate_reading_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of the raw readings per month and variable using KLL sketches."""

    def summarize_variable(name: str) -> Column:
        return struct(
            lit(name).alias("variable"),
            count(name).alias("value_count"),
            kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )

    return (
        readings.groupBy(last_day("time").alias("month"))
        .agg(array(*map(summarize_variable, LAND_VARIABLES)).alias("variables"))
        .select(month_label(col("month")).alias("year_month"), inline("variables"))
        .filter(col("value_count") > 0)
        .withColumns(
            {
                name: kll_sketch_get_quantile_double("sketch", lit(rank))
                for name, rank in QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def coverage(readings: DataFrame) -> DataFrame:
    """Count rows and approximate distinct cells and cell-hours per month, plus an ``all`` total.

    The total merges the monthly sketches, so the readings are scanned only once.
    """
    distinct_keys = {"approx_cells": CELL_KEYS, "approx_cell_hours": GRID_KEYS}
    is_usable = all_not_null(LAND_VARIABLES)
    monthly_sketches = readings.groupBy(last_day("time").alias("month")).agg(
        count("*").alias("row_count"),
        count_if(is_usable).alias("usable_rows"),
        *(
            hll_sketch_agg(
                when(is_usable, xxhash64(*keys)), _SKETCH_PRECISION_BITS
            ).alias(name)
            for name, keys in distinct_keys.items()
        ),
    )
    aggregates = [
        *(zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "usable_rows")),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ),
    ]
    by_month = monthly_sketches.groupBy(
        month_label(col("month")).alias("year_month")
    ).agg(*aggregates)
    return by_month.union(monthly_sketches.agg(lit("all"), *aggregates))
