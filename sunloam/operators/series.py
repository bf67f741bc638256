"""Per-cell time series operators.

The operators expect one row per cell and month. Hourly readings are resampled first, so a window
partition has one row per month regardless of how many readings the cell has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lag,
    last,
    last_day,
    sort_array,
    struct,
    when,
)

from sunloam.functions.columns import alias_columns
from sunloam.functions.dates import month_index

CELL_KEYS = ("lat", "lon")
GRID_KEYS = ("time", *CELL_KEYS)

# Time series indices used for winter and summer, regardless of the month the series starts in.
JANUARY_STEP, JULY_STEP = 0, 6


def resample_monthly(
    readings: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate per cell and calendar month. ``time`` becomes the month's last day at 00:00.

    Partial aggregation runs before the shuffle, so a cell with many readings is not a hot key.
    """
    monthly = readings.groupBy(last_day("time").alias("time"), *CELL_KEYS).agg(
        *alias_columns(aggregates)
    )
    return monthly.withColumn("time", col("time").cast("timestamp_ntz"))


def per_cell(monthly: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Aggregate over all months, returning one row per cell."""
    return monthly.groupBy(*CELL_KEYS).agg(*alias_columns(aggregates))


def _cell_time_window() -> WindowSpec:
    return Window.partitionBy(*CELL_KEYS).orderBy("time")


def _full_cell_window() -> WindowSpec:
    return _cell_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_cell_aggregates(
    monthly: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-cell aggregates to every row, using a window instead of a join."""
    window = _full_cell_window()
    return monthly.withColumns(
        {name: column.over(window) for name, column in aggregates.items()}
    )


def previous_value(value: Column) -> Column:
    """Return the value from the cell's previous row."""
    return lag(value).over(_cell_time_window())


def gradient(value: Column) -> Column:
    """Return the change from the cell's previous row, or null if either value is missing."""
    return value - previous_value(value)


def anomaly(value: Column) -> Column:
    """Return the deviation from the cell's mean."""
    return value - avg(value).over(_full_cell_window())


def rolling_sum(value: Column, window_size: int) -> Column:
    """Sum the cell's last ``window_size`` rows; null unless the window is full and has no nulls."""
    window = _cell_time_window().rowsBetween(1 - window_size, Window.currentRow)
    return when(count(value).over(window) == window_size, F.sum(value).over(window))


def backfill(
    value: Column, partition_cols: Sequence[str] = CELL_KEYS, age_col: str | None = None
) -> Column:
    """Fill nulls with the cell's next non-null value.

    Ordering by descending time lets Spark evaluate the window incrementally; a forward-looking
    frame would be rescanned for every row. If the rows are already sorted by a column that
    decreases over time, pass it as ``age_col`` to avoid another sort.
    """
    reverse_window = Window.partitionBy(*partition_cols).orderBy(
        age_col or desc("time")
    )
    running_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return last(value, ignorenulls=True).over(running_window)


def run_id(condition: Column) -> Column:
    """Return an ID for each of a cell's runs of consecutive calendar months meeting ``condition``.

    The ID is null for all other months. A missing month also ends a run.
    """
    running_window = _cell_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return when(
        condition, month_index(col("time")) - count_if(condition).over(running_window)
    )


def regional_mean(
    monthly: DataFrame, value_col: str, mean_col: str, count_col: str
) -> DataFrame:
    """Return the unweighted mean over all cells and the non-null count for each time step."""
    return monthly.groupBy("time").agg(
        avg(value_col).alias(mean_col), count(value_col).alias(count_col)
    )


def collect_time_series(value_col: str) -> Column:
    """Aggregate a regional series with one row per month into an array ordered by time."""
    return sort_array(collect_list(struct("time", value_col)))[value_col]
