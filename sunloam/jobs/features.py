"""Feature table writers. Each overwrites a table with a fixed name in the output directory."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from sunloam.functions.coordinates import DEFAULT_BBOX, Box
from sunloam.operators.grid import GapRule
from sunloam.operators.profile import shape
from sunloam.plans import climate, crops, matrix, solar
from sunloam.sources import schemas
from sunloam.sources.tables import (
    read_table,
    get_table_folder,
    write_monthly_grid,
    write_table,
)

DLI_GRID_TABLE = "dli_grid_export"
SOLAR_TABLE = "solar_features"
CLIMATE_TABLE = "climate_features"
MATRIX_TABLE = "agro_climate_matrix"
CROPS_TABLE = "crop_features"

# Sidecar file with the matrix's row, column and null counts.
SHAPE_METADATA_FILE = "_sunloam_shape.json"

log = logging.getLogger(__name__)


def write_dli_grid(daily_light: DataFrame, output: str) -> DataFrame:
    """Write the daily light integral (DLI) grid, compressed and partitioned by month."""
    return write_monthly_grid(
        daily_light.select(*schemas.DLI_GRID), f"{output}/{DLI_GRID_TABLE}"
    )


def write_solar_features(
    pixels: DataFrame, output: str, box: Box | None = DEFAULT_BBOX
) -> DataFrame:
    """Write the solar feature table for the bounding box."""
    return write_table(
        solar.build_solar_table(solar.compute_daily_light(pixels, box)),
        f"{output}/{SOLAR_TABLE}",
    )


def write_dli_grid_from_solar(solar_table: DataFrame, output: str) -> DataFrame:
    """Write the DLI grid from a solar feature table, without rescanning the pixels."""
    return write_dli_grid(solar_table.withColumnRenamed("DLI_value", "DLI"), output)


def write_climate_features(
    readings: DataFrame,
    output: str,
    box: Box | None = DEFAULT_BBOX,
    gaps: GapRule = "line",
) -> DataFrame:
    """Write the climate feature table for the bounding box, ignoring data gaps outside it."""
    return write_climate_from_means(climate.monthly_means(readings, box), output, gaps)


def write_climate_from_means(
    monthly_means: DataFrame, output: str, gaps: GapRule = "line"
) -> DataFrame:
    """Build the climate feature table from monthly means and write it."""
    table = climate.build_climate_table(climate.monthly_features(monthly_means, gaps))
    return write_table(table, f"{output}/{CLIMATE_TABLE}")


def write_crop_features(catalogue: DataFrame, output: str) -> DataFrame:
    """Write the crop feature table."""
    return write_table(crops.build_crop_table(catalogue), f"{output}/{CROPS_TABLE}")


def merge_stored_tables(
    spark: SparkSession, output: str, join_spec: matrix.JoinSpec = matrix.SHIFTED_JOIN
) -> DataFrame:
    """Validate the schemas of the solar and climate tables in ``output`` and write their join."""
    solar_table = read_table(spark, f"{output}/{SOLAR_TABLE}", schemas.SOLAR_FEATURES)
    climate_table = read_table(
        spark, f"{output}/{CLIMATE_TABLE}", schemas.CLIMATE_FEATURES
    )
    return write_matrix(solar_table, climate_table, output, join_spec)


def write_matrix(
    solar_table: DataFrame,
    climate_table: DataFrame,
    output: str,
    join_spec: matrix.JoinSpec,
) -> DataFrame:
    """Join the solar and climate tables and write the matrix, sorted by latitude, longitude and time.

    Row, column and null counts are collected during the write, logged and saved to a sidecar file.
    """
    if join_spec.has_unique_keys:
        sorted_df = matrix.sort_merge_align(solar_table, climate_table, join_spec)
    else:
        sorted_df = matrix.fill_and_sort(
            matrix.join_solar_climate(solar_table, climate_table, join_spec)
        )
    observation = Observation()
    path = f"{output}/{MATRIX_TABLE}"
    written_df = write_table(sorted_df.observe(observation, *shape(sorted_df)), path)
    get_table_folder(written_df.sparkSession, path).write_json(
        SHAPE_METADATA_FILE, observation.get
    )
    log.info("stored the matrix in %s: %s", output, observation.get)
    return written_df
