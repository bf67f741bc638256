"""Incremental refresh of the aligned matrix, recomputing only the cells that new batches affect.

A reading affects one monthly mean, and a mean or a pixel affects the rows of one cell. Only two
changes affect all cells: a new month, which every cell must have to be complete, and a change to
the light grid's lines or footprint, which determine how pixels map to cells. Both trigger a full
rebuild from the stored means, so the hourly readings of unaffected months are never reread.

Each table records the batches it has processed, so an interrupted refresh is safe to rerun.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct

from sunloam.functions.columns import alias_columns
from sunloam.functions.coordinates import tenths_half_up
from sunloam.functions.stats import all_not_null
from sunloam.jobs import updates
from sunloam.jobs.features import MATRIX_TABLE
from sunloam.operators.axes import GridAxes
from sunloam.operators.grid import regrid
from sunloam.operators.lookup import broadcast_if_small
from sunloam.operators.series import CELL_KEYS, GRID_KEYS, with_cell_aggregates
from sunloam.plans import climate, matrix, solar
from sunloam.runtime import checkpoint, run_concurrently
from sunloam.sources.inputs import LAND_AXES, land_readings
from sunloam.sources.schemas import LAND_VARIABLES
from sunloam.sources.tables import read_table, get_table_folder, write_table
from sunloam.sources.versioned import VersionedTable

MEANS_TABLE = "current_means"
PROCESSED_METADATA_FILE = "_sunloam_included.json"

# If a feed has more batches than this, assume that every month contains revisions.
MAX_COMPARED_BATCHES = 32

_CELL_KEY = ("_lat_tenths", "_lon_tenths")


class Feed(NamedTuple):
    """A grid's batches (``deliveries``), oldest first, and a function to read any subset."""

    deliveries: list[str]
    read: Callable[[Sequence[str]], DataFrame]

    @classmethod
    def of(cls, table: VersionedTable) -> "Feed":
        return cls(table.folders(), table.read)

    def whole(self) -> DataFrame:
        return self.read(self.deliveries)

    def since(self, processed: list[str] | None) -> list[str] | None:
        """Return the batches after ``processed``, or ``None`` if it is not a prefix of the feed."""
        if processed is None or self.deliveries[: len(processed)] != processed:
            return None
        return self.deliveries[len(processed) :]


class RefreshResult(NamedTuple):
    """The stored matrix and the recomputed cells. ``cells`` is ``None`` after a full rebuild."""

    matrix: DataFrame
    cells: DataFrame | None

    def marked(self) -> DataFrame:
        """Return the matrix with a boolean ``recomputed`` column."""
        if self.cells is None:
            return self.matrix.withColumn("recomputed", lit(True))
        joined_df = _join_cells(self.matrix, self.cells, "left")
        return joined_df.withColumn("recomputed", isnotnull(_CELL_KEY[0])).drop(
            *_CELL_KEY
        )


def refresh_matrix(
    spark: SparkSession, light: Feed, land: Feed, output: str
) -> RefreshResult:
    """Update the matrix in ``output`` to match a full rebuild from the latest pixels and readings.

    The feeds contain the rows that ``updates`` writes for the two grids.
    """
    path = f"{output}/{MATRIX_TABLE}"
    metadata = _read_processed_metadata(spark, path)
    new_light = light.since(metadata.get("light"))
    new_land = land.since(metadata.get("land"))
    if new_light == new_land == []:
        matrix_df = read_table(spark, path)
        return RefreshResult(
            matrix_df, matrix_df.limit(0).select(*alias_columns(_cell_key_columns()))
        )

    previous_axes = None if new_light is None else GridAxes.from_note(metadata["axes"])
    new_pixels_df = light.whole() if previous_axes is None else light.read(new_light)
    scanned_axes, means_df = run_concurrently(
        spark,
        lambda: GridAxes.scan(new_pixels_df, "par"),
        lambda: refresh_means(spark, land, f"{output}/{MEANS_TABLE}"),
    )
    axes = scanned_axes if previous_axes is None else previous_axes.merged(scanned_axes)
    cells = _get_cell_footprint(axes)
    months = means_df.select("time").distinct().count()
    processed_batches = {"light": light.deliveries, "land": land.deliveries}
    metadata_files = {
        PROCESSED_METADATA_FILE: processed_batches
        | {"months": months, "axes": axes.as_note()}
    }

    is_same_grid = previous_axes is not None and cells.has_lines_of(
        _get_cell_footprint(previous_axes)
    )
    if new_land is None or months != metadata["months"] or not is_same_grid:
        rebuilt_df = _matrix_rows(
            light.whole(), means_df, cells, months, lambda rows: rows
        )
        return RefreshResult(write_table(rebuilt_df, path, metadata_files), None)

    light_cells_df = (
        cells.locate(new_pixels_df).withColumns(cells.coordinates()).select(*CELL_KEYS)
    )
    coords_df = light_cells_df.union(
        land.read(new_land).withColumnsRenamed(LAND_AXES).select(*CELL_KEYS)
    )
    affected_df = checkpoint(
        coords_df.select(*alias_columns(_cell_key_columns())).distinct()
    )
    matrix_df = read_table(spark, path)
    affected_count = affected_df.count()
    if affected_count:
        affected_df = broadcast_if_small(affected_df, affected_count)
        recomputed_df = _matrix_rows(
            light.whole(),
            means_df,
            cells,
            months,
            lambda rows: _join_cells(rows, affected_df, "semi"),
        )
        matrix_df = write_table(
            _join_cells(matrix_df, affected_df, "anti").union(recomputed_df),
            path,
            metadata_files,
        )
    return RefreshResult(matrix_df, affected_df)


def refresh_means(spark: SparkSession, land: Feed, path: str) -> DataFrame:
    """Recompute affected cell-months from the latest readings; return the stored monthly means."""

    def compute_means(latest_df: DataFrame) -> DataFrame:
        return climate.monthly_means(land_readings(latest_df))

    new_batches = land.since(_read_processed_metadata(spark, path).get("land"))
    metadata = {"land": land.deliveries}
    if new_batches is None:
        return write_table(
            compute_means(_get_latest_readings(land)),
            path,
            {PROCESSED_METADATA_FILE: metadata},
        )
    join_keys = [updates.MONTH, "latitude", "longitude"]
    means_df = read_table(spark, path)
    affected_df = checkpoint(land.read(new_batches).select(*join_keys).distinct())
    month_counts = dict(affected_df.groupBy(updates.MONTH).count().collect())
    if not month_counts:
        return means_df
    affected_df = broadcast_if_small(affected_df, sum(month_counts.values()))
    readings_df = (
        land.whole()
        .filter(col(updates.MONTH).isin(*month_counts))
        .join(affected_df, join_keys, "semi")
    )
    stale_keys_df = affected_df.toDF(*GRID_KEYS).withColumn(
        "time", col("time").cast("timestamp_ntz")
    )
    unchanged_df = means_df.join(stale_keys_df, list(GRID_KEYS), "anti")
    recomputed_df = compute_means(updates.latest_readings(readings_df))
    return write_table(
        unchanged_df.unionByName(recomputed_df),
        path,
        {PROCESSED_METADATA_FILE: metadata},
    )


def _get_latest_readings(land: Feed) -> DataFrame:
    """Return the latest version of every reading in a feed.

    Each stored batch is already deduplicated, so only months that appear in multiple batches need
    to be shuffled and deduplicated.
    """
    readings_df = land.whole()
    if len(land.deliveries) < 2:
        return readings_df
    if len(land.deliveries) > MAX_COMPARED_BATCHES:
        return updates.latest_readings(readings_df)
    month = col(updates.MONTH)
    batch_month_dfs = (
        land.read([batch]).select(month).distinct() for batch in land.deliveries
    )
    batch_counts_df = (
        reduce(lambda left, right: left.union(right), batch_month_dfs)
        .groupBy(month)
        .count()
    )
    overlapping_months = [
        row[0] for row in batch_counts_df.filter("count > 1").dropna().collect()
    ]
    needs_deduplication = month.isNull() | month.isin(overlapping_months)
    deduplicated_df = updates.latest_readings(readings_df.filter(needs_deduplication))
    return deduplicated_df.union(
        readings_df.filter(~needs_deduplication).select(*deduplicated_df.columns)
    )


def _matrix_rows(
    pixels: DataFrame,
    means: DataFrame,
    cells: GridAxes,
    months: int,
    cell_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the matrix rows for the cells selected by ``cell_filter``.

    ``cells`` and ``months`` are the axes and month count of the full, unfiltered grids.
    """

    def filter_by_position(located_df: DataFrame) -> DataFrame:
        row_struct = struct(*located_df.columns).alias("_row")
        return cell_filter(
            located_df.select(row_struct, *alias_columns(cells.coordinates()))
        ).select("_row.*")

    latest_df = updates.get_latest_pixels(
        filter_by_position(cells.locate(pixels)).select(*pixels.columns)
    )
    dense_df = regrid(
        latest_df,
        "par",
        cells,
        filter_by_position(cells.positions(pixels.sparkSession)),
    )
    complete_month_count = count_if(all_not_null(LAND_VARIABLES))
    counted_df = with_cell_aggregates(
        cell_filter(means), {"filled": complete_month_count}
    )
    monthly_df = climate.complete_cell_features(
        counted_df.filter(col("filled") == months)
    )
    tables = solar.build_solar_table(
        solar.with_light_integral(dense_df)
    ), climate.build_climate_table(monthly_df)
    return matrix.sort_merge_align(*tables, matrix.ALIGNED_JOIN)


def _get_cell_footprint(pixel_axes: GridAxes) -> GridAxes:
    return pixel_axes.coarsened(solar.PIXELS_PER_SIDE, solar.PIXELS_PER_SIDE).cropped()


def _read_processed_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    return get_table_folder(spark, path).read_json(PROCESSED_METADATA_FILE) or {}


def _cell_key_columns() -> dict[str, Column]:
    return {key: tenths_half_up(col(axis)) for key, axis in zip(_CELL_KEY, CELL_KEYS)}


def _join_cells(rows: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    return rows.join(
        cells,
        [key_expr == col(key) for key, key_expr in _cell_key_columns().items()],
        how,
    )
