"""Streaming jobs over hourly land readings: monthly means, daily alerts and per-cell soil state.

Readings can arrive months late and must still be included, so no watermark could finalize a month
or a day. Those aggregates are therefore kept in the output tables, where the cost of a batch is
roughly proportional to its size, rather than in a state store that would grow without bound. The
soil state has only one row per cell, so it uses Spark's state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from sunloam.functions.climate import (
    CLIMATE_THRESHOLDS,
    ClimateThresholds,
    kelvin_to_celsius,
)
from sunloam.functions.dates import shift_days
from sunloam.jobs import updates
from sunloam.operators.series import CELL_KEYS
from sunloam.runtime import run_concurrently
from sunloam.sources.inputs import LAND_AXES
from sunloam.sources.schemas import LAND_DELIVERIES
from sunloam.sources.versioned import Delivery, VersionedTable
from sunloam.streaming.landing import with_materialized_batch, create_batch_writer

MONTHLY_MEANS_TABLE = "monthly_means"
DAILY_ALERTS_TABLE = "daily_alerts"
LATE_READINGS_TABLE = "too_late_readings"
SOIL_STATE_TABLE = "soil_state"

MAX_DELAY_DAYS = 30

# Input columns required by the soil state job.
SOIL_READINGS_SCHEMA = {
    name: LAND_DELIVERIES[name] for name in (*LAND_AXES, "swvl2", "received_at")
}


def keep_monthly_means(readings: DataFrame, output: str) -> DataStreamWriter:
    """Maintain monthly means per cell. A late reading updates the month it was observed in."""
    table = VersionedTable(readings.sparkSession, f"{output}/{MONTHLY_MEANS_TABLE}")
    return create_batch_writer(
        readings, output, [table], partial(updates.merge_monthly_sums, table)
    )


def read_monthly_means(spark: SparkSession, output: str) -> DataFrame:
    """Return the current monthly means."""
    table = VersionedTable(spark, f"{output}/{MONTHLY_MEANS_TABLE}")
    return updates.compute_means_from_sums(table.read()).drop("refresh_action")


def keep_daily_alerts(
    deliveries: DataFrame,
    output: str,
    max_delay_days: int = MAX_DELAY_DAYS,
    thresholds: ClimateThresholds = CLIMATE_THRESHOLDS,
) -> DataStreamWriter:
    """Maintain daily extremes and alerts per cell, and quarantine readings that arrive too late.

    Days without alerts are stored too: a later reading may raise an alert that needs their extremes.
    """
    spark = deliveries.sparkSession
    alerts_table = VersionedTable(spark, f"{output}/{DAILY_ALERTS_TABLE}")
    late_table = VersionedTable(spark, f"{output}/{LATE_READINGS_TABLE}")
    is_too_late = col("received_at") > shift_days(col("valid_time"), max_delay_days)
    temp = kelvin_to_celsius(col("t2m"))
    daily_columns = {
        "valid_date": col("time").cast("date"),
        "max_temp": temp,
        "min_temp": temp,
        "min_swvl2": col("swvl2"),
        "heat_alert": thresholds.is_hot(temp).eqNullSafe(True),
        "cold_alert": thresholds.is_cold(temp).eqNullSafe(True),
        "drought_alert": thresholds.is_dry(col("swvl2")).eqNullSafe(True),
    }

    def write_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        on_time_df = batch_df.filter(~is_too_late).withColumnsRenamed(LAND_AXES)
        run_concurrently(
            spark,
            lambda: alerts_table.append(
                delivery, _merge_daily_aggregates(on_time_df.withColumns(daily_columns))
            ),
            lambda: late_table.append(delivery, batch_df.filter(is_too_late)),
        )

    return create_batch_writer(
        deliveries, output, [alerts_table, late_table], write_batch
    )


def read_daily_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the daily aggregates for each cell and date with at least one alert."""
    daily_df = _merge_daily_aggregates(
        VersionedTable(spark, f"{output}/{DAILY_ALERTS_TABLE}").read()
    )
    return daily_df.filter("heat_alert OR cold_alert OR drought_alert")


def keep_soil_state(
    deliveries: DataFrame,
    output: str,
    thresholds: ClimateThresholds = CLIMATE_THRESHOLDS,
) -> DataStreamWriter:
    """Maintain each cell's current root-zone moisture and its most recent drought hour.

    The current reading is the one with the latest event time. Ties are broken by latest arrival,
    then by lowest moisture.
    """
    table = VersionedTable(deliveries.sparkSession, f"{output}/{SOIL_STATE_TABLE}")
    readings = deliveries.filter(isnotnull("swvl2")).withColumns(
        {
            "lat": col("latitude"),
            "lon": col("longitude"),
            "last_drought_time": when(
                thresholds.is_dry(col("swvl2")), col("valid_time")
            ),
        }
    )

    def write_batch(delivery: Delivery, updated_df: DataFrame) -> None:
        table.append(
            delivery, updated_df.withColumn("batch", lit(len(table.deliveries())))
        )

    state_df = _get_latest_state(readings, thresholds)
    return create_batch_writer(
        state_df, output, [table], with_materialized_batch(write_batch)
    ).outputMode("update")


def read_soil_state(spark: SparkSession, output: str) -> DataFrame:
    """Return each cell's current state, taken from the last batch that updated it."""
    changelog_df = VersionedTable(spark, f"{output}/{SOIL_STATE_TABLE}").read()
    return updates.get_top_row_per_key(changelog_df, CELL_KEYS, ["batch"]).drop(
        "received_at", "batch"
    )


def _merge_daily_aggregates(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(*CELL_KEYS, "valid_date").agg(
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.min("min_swvl2").alias("min_swvl2"),
        *(
            bool_or(name).alias(name)
            for name in ("heat_alert", "cold_alert", "drought_alert")
        ),
    )


def _get_latest_state(readings: DataFrame, thresholds: ClimateThresholds) -> DataFrame:
    sort_key = struct("valid_time", "received_at", (-col("swvl2")).alias("dryness"))
    moisture = -col("current.dryness")
    latest_df = readings.groupBy(*CELL_KEYS).agg(
        F.max(sort_key).alias("current"),
        F.max("last_drought_time").alias("last_drought_time"),
    )
    return latest_df.select(
        *CELL_KEYS,
        "current.valid_time",
        moisture.alias("swvl2"),
        thresholds.is_dry(moisture).alias("in_drought"),
        "last_drought_time",
        "current.received_at",
    )
