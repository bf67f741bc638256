"""Queries that backfill a streaming job by replaying an input table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from sunloam.plans.crops import select_temperature_limits
from sunloam.plans.matrix import build_aligned_matrix
from sunloam.runtime import resolve_output_folder
from sunloam.sources import schemas
from sunloam.sources.inputs import Inputs
from sunloam.streaming import land, light, trials
from sunloam.streaming.landing import (
    run_available_now,
    read_downloads,
    replay_as_stream,
)


def stream_land_monthly_means(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly air and soil means from a stream of readings."""
    stream_dir = f"{resolve_output_folder(spark, output)}/monthly_means_stream"
    readings = replay_as_stream(
        Inputs(spark, folder), "land_grid", schemas.LAND_GRID, stream_dir
    )
    run_available_now(land.keep_monthly_means(readings, stream_dir))
    return land.read_monthly_means(spark, stream_dir)


def stream_daily_stress_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute daily heat, cold and drought alerts per cell, quarantining very late readings."""
    stream_dir = f"{resolve_output_folder(spark, output)}/alerts_stream"
    readings = replay_as_stream(
        Inputs(spark, folder), "land_grid", schemas.LAND_DELIVERIES, stream_dir
    )
    run_available_now(land.keep_daily_alerts(readings, stream_dir))
    return land.read_daily_alerts(spark, stream_dir)


def stream_latest_soil_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each cell's latest root-zone moisture and drought hour from out-of-order readings."""
    stream_dir = f"{resolve_output_folder(spark, output)}/soil_state_stream"
    readings = replay_as_stream(
        Inputs(spark, folder), "land_grid", land.SOIL_READINGS_SCHEMA, stream_dir
    )
    run_available_now(land.keep_soil_state(readings, stream_dir))
    return land.read_soil_state(spark, stream_dir)


def stream_light_files_dli(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the regional light curve as satellite files arrive."""
    inputs = Inputs(spark, folder)
    stream_dir = f"{resolve_output_folder(spark, output)}/light_files_stream"
    if inputs.has("grid_files"):
        files = replay_as_stream(inputs, "grid_files", schemas.FILES, stream_dir)
    else:
        files = read_downloads(spark, folder)
    run_available_now(light.keep_light_curve(files, stream_dir))
    return light.read_light_curve(spark, stream_dir)


def stream_trial_conditions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate field reports and enrich each with its cell and month's growing conditions."""
    inputs = Inputs(spark, folder)
    stream_dir = f"{resolve_output_folder(spark, output)}/trials_stream"
    reports = replay_as_stream(inputs, "crop_trials", schemas.CROP_TRIALS, stream_dir)
    crop_limits = select_temperature_limits(inputs.catalogue())
    aligned_matrix = build_aligned_matrix(inputs.light(), inputs.land())
    run_available_now(
        trials.create_trial_conditions_writer(
            reports, crop_limits, aligned_matrix, stream_dir
        )
    )
    return trials.read_trial_conditions(spark, stream_dir)
