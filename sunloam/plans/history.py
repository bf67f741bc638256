"""Point-in-time weather features for each field trial, as of the time the trial was rated.

A version of a reading is valid from the later of its event time and arrival time until it is
superseded or leaves the lookback window. Each trial's features are therefore aggregates over the
validity intervals that contain its timestamp. A regular cell is processed in one task, after one
shuffle of its readings. A hot (skewed) cell is split across tasks, without cross-joining its trials
and readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from sunloam.functions.climate import kelvin_to_celsius
from sunloam.functions.columns import alias_columns
from sunloam.functions.coordinates import tenths_half_up
from sunloam.functions.dates import to_microseconds
from sunloam.operators.intervals import (
    aggregate_intervals_at_points,
    aggregate_intervals_at_few_points,
)
from sunloam.operators.lookup import MAX_BROADCAST_KEYS, broadcast_if_small, salted_join
from sunloam.runtime import SORTED_ROWS_PER_TASK, checkpoint, compute_task_count
from sunloam.sources.schemas import LAND_VARIABLES

HISTORY_HOURS = 720

# A cell that exceeds either threshold is treated as a hot key.
HOT_CELL_TRIALS = 1_000
HOT_CELL_READINGS = 200_000

_MICROSECONDS_PER_HOUR = 3_600_000_000
_CELL_JOIN_KEYS = ("lat_tenths", "lon_tenths")


def weather_history(
    trials: DataFrame, deliveries: DataFrame, hours: int = HISTORY_HOURS
) -> DataFrame:
    """Aggregate each trial's cell readings over the ``hours`` before it was rated.

    Returns one row per trial. For each hour and ensemble member, the latest version as of
    ``observed_at`` is used; later arrivals are ignored. A trial with no timestamp, coordinates or
    readings gets a count of 0 and null statistics.
    """
    agg_specs = {
        "reading_count": (F.sum, lit(1)),
        "last_time": (F.max, col("valid_time")),
        "t2m_max": (F.max, col("t2m")),
    }
    for name in ("t2m", "swvl2"):
        agg_specs[f"{name}_min"], agg_specs[f"{name}_sum"] = (F.min, col(name)), (
            F.sum,
            col(name),
        )
        agg_specs[f"{name}_count"] = F.sum, isnotnull(name).cast("int")
    as_of_time = to_microseconds(col("observed_at")).alias("moment")
    keyed_trials = trials.select(
        "trial_id", *alias_columns(_cell_key_columns("lat", "lon")), as_of_time
    )
    agg_funcs = {name: agg_func for name, (agg_func, _) in agg_specs.items()}
    agg_inputs = {name: value for name, (_, value) in agg_specs.items()}

    def build_intervals(readings: DataFrame) -> DataFrame:
        return _with_validity_interval(readings, hours).withColumns(agg_inputs)

    inputs = keyed_trials.select(
        *_CELL_JOIN_KEYS, "moment"
    ).dropna(), _filter_to_trial_cells(deliveries, keyed_trials)
    hot_cells, hot_cell_count = _find_hot_cells(*inputs)
    num_partitions = compute_task_count(deliveries, SORTED_ROWS_PER_TASK)
    points, readings = (
        df.join(hot_cells, list(_CELL_JOIN_KEYS), "left_anti").repartition(
            num_partitions, *_CELL_JOIN_KEYS
        )
        for df in inputs
    )
    stats = aggregate_intervals_at_few_points(
        points, build_intervals(readings), _CELL_JOIN_KEYS, agg_funcs
    )
    if hot_cell_count:
        points, readings = (
            df.join(hot_cells, list(_CELL_JOIN_KEYS), "left_semi") for df in inputs
        )
        stats = stats.unionByName(
            aggregate_intervals_at_points(
                points, build_intervals(readings), _CELL_JOIN_KEYS, agg_funcs
            )
        )
    joined = salted_join(
        keyed_trials.distinct(),
        stats,
        [*_CELL_JOIN_KEYS, "moment"],
        ["trial_id"],
        "left",
        keyed_trials,
    )
    return joined.select(
        "trial_id",
        *alias_columns(
            {
                "reading_count": zeroifnull("reading_count"),
                "last_time": col("last_time"),
                "mean_temp": kelvin_to_celsius(try_divide("t2m_sum", "t2m_count")),
                "min_temp": kelvin_to_celsius(col("t2m_min")),
                "max_temp": kelvin_to_celsius(col("t2m_max")),
                "mean_swvl2": try_divide("swvl2_sum", "swvl2_count"),
                "min_swvl2": col("swvl2_min"),
            }
        ),
    )


def _filter_to_trial_cells(deliveries: DataFrame, trials: DataFrame) -> DataFrame:
    """Add cell keys to the readings and, if the trial cells can be broadcast, filter to them.

    The broadcast semi join drops readings from other cells before any shuffle.
    """
    keyed_readings = deliveries.withColumns(_cell_key_columns("latitude", "longitude"))
    trial_cells = checkpoint(trials.select(*_CELL_JOIN_KEYS).distinct())
    if trial_cells.count() > MAX_BROADCAST_KEYS:
        return keyed_readings
    return keyed_readings.join(
        broadcast(trial_cells), list(_CELL_JOIN_KEYS), "left_semi"
    )


def _find_hot_cells(trials: DataFrame, readings: DataFrame) -> tuple[DataFrame, int]:
    """Return the cells with too many trials or readings for one task, and their count."""
    hot_trial_cells, hot_reading_cells = (
        df.groupBy(*_CELL_JOIN_KEYS)
        .count()
        .filter(col("count") > threshold)
        .select(*_CELL_JOIN_KEYS)
        for df, threshold in ((trials, HOT_CELL_TRIALS), (readings, HOT_CELL_READINGS))
    )
    hot_cells = checkpoint(hot_trial_cells.union(hot_reading_cells).distinct())
    count = hot_cells.count()
    return broadcast_if_small(hot_cells, count), count


def _with_validity_interval(deliveries: DataFrame, hours: int) -> DataFrame:
    """Add each version's inclusive validity interval as ``first`` and ``last``, in microseconds.

    A version that loses the tie-break between equal ``received_at`` values gets an empty interval.
    """
    version_window = Window.partitionBy(*_CELL_JOIN_KEYS, "valid_time", "number")
    valid_us, received_us = (
        to_microseconds(col(name)) for name in ("valid_time", "received_at")
    )
    superseded_at = lead("received_at").over(
        version_window.orderBy("received_at", *LAND_VARIABLES)
    )
    expiry_us = valid_us + hours * _MICROSECONDS_PER_HOUR
    return (
        deliveries.dropna(subset=["valid_time", "received_at"])
        .fillna(0, "number")
        .withColumn("first", greatest(valid_us, received_us))
        .withColumn("last", least(expiry_us, to_microseconds(superseded_at)) - 1)
    )


def _cell_key_columns(*axes: str) -> dict[str, Column]:
    return {key: tenths_half_up(col(axis)) for key, axis in zip(_CELL_JOIN_KEYS, axes)}
