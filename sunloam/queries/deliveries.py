"""Queries that ingest files, tiles and incremental deliveries."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunloam.functions.dates import Period
from sunloam.jobs import extracts, features, ingest, updates
from sunloam.jobs.propagation import Feed, refresh_matrix
from sunloam.operators.grid import union_with_label
from sunloam.plans import matrix
from sunloam.runtime import resolve_output_folder, run_concurrently
from sunloam.sources.archive import TableSnapshot
from sunloam.sources.discovery import build_inventory
from sunloam.sources.inputs import Inputs
from sunloam.sources.products import LAND, LIGHT
from sunloam.sources.schemas import (
    LAND_DELIVERIES,
    LIGHT_GRID,
    LIGHT_TILES,
    MEASUREMENTS,
)
from sunloam.sources.sheet_parts import build_record_index
from sunloam.sources.tables import write_clustered
from sunloam.sources.tiles import unpack_tile_pixels
from sunloam.sources.versioned import VersionedTable

# Land readings received before this cutoff make up a table's initial load.
INITIAL_LOAD_CUTOFF = datetime(2025, 10, 1)

# Two months after year end, only late-arriving readings and revisions are still expected.
YEAR_END_CUTOFF = datetime(2026, 3, 1)


def grid_files_validate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report which downloaded files can be ingested, and write a quarantine list."""
    files = Inputs(spark, folder).grid_files()
    return ingest.validate_grid_files(files, resolve_output_folder(spark, output)).drop(
        "reason"
    )


def grid_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the variables the gridded files declare, their sizes and differences between files."""
    return build_inventory(Inputs(spark, folder).grid_files())


def light_files_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode the monthly satellite files and write a long-format table of light values."""
    files = Inputs(spark, folder).grid_files()
    return ingest.ingest_grid_files(files, LIGHT, resolve_output_folder(spark, output))


def land_files_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode the hourly air and soil files and write a long-format table of readings."""
    files = Inputs(spark, folder).grid_files()
    return ingest.ingest_grid_files(files, LAND, resolve_output_folder(spark, output))


def area_file_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = Period(),
    variables: Collection[str] = MEASUREMENTS,
) -> DataFrame:
    """Write each planning area's subset of the gridded files, and summarise the extracts."""
    inputs = Inputs(spark, folder)
    output = resolve_output_folder(spark, output)
    written_extracts = extracts.write_extracts(
        inputs.grid_files(), inputs.areas(), output, period, variables
    )
    return extracts.summarize_extracts(written_extracts)


def clustered_land_grid(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the land grid in Z-order, so that jobs on a small bounding box skip most of it."""
    path = f"{resolve_output_folder(spark, output)}/land_grid.parquet"
    readings = Inputs(spark, folder).land_deliveries()
    return write_clustered(readings, path, LAND.axes, across_tasks=True)


def solar_features_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the home region's solar table and light grid directly from the satellite files."""
    return ingest.build_solar_from_files(
        Inputs(spark, folder).grid_files(), resolve_output_folder(spark, output)
    )


def climate_features_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the home region's climate table directly from the hourly files."""
    files = Inputs(spark, folder).grid_files()
    return ingest.build_climate_from_files(files, resolve_output_folder(spark, output))


def agro_climate_matrix_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the home region's solar table, climate table and matrix directly from the files."""
    files, output = Inputs(spark, folder).grid_files(), resolve_output_folder(
        spark, output
    )
    run_concurrently(
        spark,
        lambda: ingest.build_solar_from_files(files, output),
        lambda: ingest.build_climate_from_files(files, output),
    )
    return features.merge_stored_tables(spark, output)


def downloads_to_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert gridded files and catalogue sheets into input tables for all other jobs."""
    return ingest.ingest_downloads(
        Inputs(spark, folder), resolve_output_folder(spark, output)
    )


def crop_csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest catalogue sheets with inconsistent headers and write them as one typed table."""
    files = Inputs(spark, folder).crop_files()
    return ingest.ingest_crop_sheets(files, resolve_output_folder(spark, output))


def crop_sheet_index(
    spark: SparkSession, folder: str, span_bytes: int = 4096
) -> DataFrame:
    """Build a byte-range index of each sheet's records, for lookup by record number."""
    return build_record_index(Inputs(spark, folder).crop_files(), span_bytes)


def crop_features_from_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the crop table directly from the catalogue sheets."""
    files = Inputs(spark, folder).crop_files()
    return ingest.build_crops_from_sheets(files, resolve_output_folder(spark, output))


def flatten_light_tiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten the light tiles to one row per pixel, and write a list of the rejected tiles."""
    tiles = Inputs(spark, folder).light_tiles()
    return ingest.ingest_light_tiles(tiles, resolve_output_folder(spark, output)).drop(
        "received_at"
    )


def concat_light_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Union the light grid with the tile pixels, without deduplicating."""
    inputs = Inputs(spark, folder)
    grids = {
        "grid": inputs.light(),
        "tiles": unpack_tile_pixels(inputs.light_tiles()).select(*LIGHT_GRID),
    }
    return union_with_label(grids, "source").select(*LIGHT_GRID, "source")


def light_grid_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the light grid, then upsert the reprocessed and newer tiles into it."""
    return updates.read_light(
        _update_light_table(Inputs(spark, folder), resolve_output_folder(spark, output))
    )


def land_grid_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Write the latest version of each reading received before ``cut``, then upsert the rest."""
    table = _update_readings_table(
        Inputs(spark, folder), resolve_output_folder(spark, output), cut, None
    )
    return updates.read_land_readings(table)


def land_monthly_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = INITIAL_LOAD_CUTOFF,
    keep_expired: bool = False,
) -> DataFrame:
    """Write the monthly means of readings received before ``cut``, then merge in the rest."""
    snapshot = TableSnapshot(Inputs(spark, folder), "land_grid", LAND_DELIVERIES)
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/monthly_means"
    )
    return updates.refresh_monthly_means(table, snapshot, cut, keep_expired)


def delivery_change_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Propagate later readings and tiles to the stored matrix, and return a row-level diff."""
    inputs, output = Inputs(spark, folder), resolve_output_folder(spark, output)
    # A delivery must not span the cutoff, so each cutoff has its own readings table.
    baseline_dir = f"{output}/before_{cut:%Y%m%dT%H%M%S}"
    light_feed, land_feed = run_concurrently(
        spark,
        lambda: Feed.of(_update_light_table(inputs, output)),
        lambda: Feed.of(_update_readings_table(inputs, baseline_dir, cut, None)),
    )
    baseline_pixels = updates.average_duplicate_pixels(inputs.light())
    baseline_light_feed = Feed(
        [inputs.fingerprint("light_grid")],
        lambda deliveries: _empty_unless_delivered(deliveries, baseline_pixels),
    )
    baseline_land_feed = Feed(
        land_feed.deliveries,
        lambda deliveries: land_feed.read(deliveries).filter(
            updates.received_before(cut)
        ),
    )
    baseline, current = run_concurrently(
        spark,
        lambda: refresh_matrix(
            spark, baseline_light_feed, baseline_land_feed, baseline_dir
        ),
        lambda: refresh_matrix(spark, light_feed, land_feed, f"{output}/current"),
    )
    return matrix.diff_matrices(baseline.matrix, current.matrix)


def matrix_late_revisions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = YEAR_END_CUTOFF,
) -> DataFrame:
    """Write the matrix as of ``cut``, then recompute only the cells affected by later readings."""
    inputs = Inputs(spark, folder)
    output = resolve_output_folder(spark, output)
    light_feed = Feed.of(_update_light_table(inputs, output))
    for cutoff in (cut, None):
        land_feed = Feed.of(_update_readings_table(inputs, output, cutoff))
        refresh_result = refresh_matrix(
            spark, light_feed, land_feed, f"{output}/revised"
        )
    return refresh_result.marked()


def _empty_unless_delivered(deliveries: Collection[str], rows: DataFrame) -> DataFrame:
    return rows if deliveries else rows.limit(0)


def _update_light_table(inputs: Inputs, output: str) -> VersionedTable:
    table = VersionedTable(inputs.spark, f"{output}/current_light")
    updates.merge_light_grid(table, TableSnapshot(inputs, "light_grid", LIGHT_GRID))
    tiles_snapshot = TableSnapshot(inputs, "light_tiles", LIGHT_TILES)
    updates.merge_new_records(table, updates.merge_light_tiles, tiles_snapshot)
    return table


def _update_readings_table(
    inputs: Inputs, output: str, *cutoffs: datetime | None
) -> VersionedTable:
    """Upsert the readings received before each cutoff in turn, and return the table."""
    table = VersionedTable(inputs.spark, f"{output}/current_readings")
    snapshot = TableSnapshot(inputs, "land_grid", LAND_DELIVERIES)
    for cutoff in cutoffs:
        updates.upsert_land_readings(table, snapshot, cutoff)
    return table
