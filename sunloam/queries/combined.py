"""Queries that combine the light grid and the land grid."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from sunloam.functions.coordinates import Box
from sunloam.jobs import attach, build, features, reports, updates, yearly
from sunloam.models import similarity
from sunloam.operators import profile
from sunloam.operators.grid import union_with_label
from sunloam.plans import areas, climate, crops, matrix, solar, sowing, surfaces, trials
from sunloam.runtime import resolve_output_folder, run_concurrently
from sunloam.sources.inputs import Inputs, Source


def _load_grids(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs.of(spark, source)
    return inputs.light(), inputs.land()


def _load_aligned_matrix(
    spark: SparkSession, source: Source, by_cell: bool = False
) -> DataFrame:
    return matrix.build_aligned_matrix(*_load_grids(spark, source), by_cell)


def _build_trial_result_tables(
    spark: SparkSession, source: Source
) -> dict[str, dict[str, DataFrame]]:
    trials_df = Inputs.of(spark, source).trials()
    return {
        "monthly": {"monthly_results": trials.aggregate_monthly_results(trials_df)},
        "per_cell": {"cell_results": trials.aggregate_cell_results(trials_df)},
    }


def agro_climate_matrix(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the home region's 46-column matrix, joining light to the previous month's climate."""
    inputs, output = Inputs.of(spark, source), resolve_output_folder(spark, output)
    run_concurrently(
        spark,
        lambda: features.write_solar_features(inputs.light(), output, inputs.home_box),
        lambda: features.write_climate_features(inputs.land(), output, inputs.home_box),
    )
    return features.merge_stored_tables(
        spark, output, matrix.shifted_join_for_year(inputs.year)
    )


def agro_climate_matrix_aligned(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the full-extent matrix, with one row per cell and calendar month."""
    tables = matrix.build_full_extent_tables(*_load_grids(spark, source))
    return features.write_matrix(
        *tables, resolve_output_folder(spark, output), matrix.ALIGNED_JOIN
    )


def attach_user_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the aligned matrix joined with the monthly and per-cell field trial results."""
    output = resolve_output_folder(spark, output)
    return attach.extend_matrix(
        _load_aligned_matrix(spark, source),
        output,
        **_build_trial_result_tables(spark, source),
    )


def user_feature_coverage(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the unmatched trial results and the aligned matrix rows that the results populate."""
    output = resolve_output_folder(spark, output)
    return attach.write_coverage(
        _load_aligned_matrix(spark, source),
        output,
        **_build_trial_result_tables(spark, source),
    )


def regrid_by_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Regrid monthly light and climate to 0.1 and 0.25 degrees, weighted by overlap area."""
    return surfaces.regrid_to_common_grids(*_load_grids(spark, source))


def seasonal_harmonics(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each cell's annual harmonic of light, temperature and moisture.

    Each harmonic is described by its mean level, amplitude and peak day.
    """
    return surfaces.fit_seasonal_harmonics(*_load_grids(spark, source))


def build_feature_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the home region's five output tables, skipping those completed by an earlier run."""
    inputs = Inputs.of(spark, source)
    output = resolve_output_folder(spark, output)
    join_spec = matrix.shifted_join_for_year(inputs.year)
    return build.build_tables(inputs, output, inputs.home_box, pairing=join_spec)


def yearly_feature_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    box: Box | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write the solar, climate and matrix tables for each year, and return per-cell metrics."""
    inputs = Inputs.of(spark, source)
    if years is None and inputs.year is not None:
        years = [inputs.year]
    unfiltered_inputs = Inputs(spark, inputs.folder)
    pixels = updates.current_light(
        unfiltered_inputs.light(), unfiltered_inputs.light_tiles()
    )
    folder = f"{resolve_output_folder(spark, output)}/years"
    return yearly.build_yearly_tables(
        pixels, unfiltered_inputs.land(), folder, box or inputs.box, years
    )


def home_region_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the home region's map layers, curves and summary metrics, and return the metrics."""
    box = Inputs.of(spark, source).home_box
    return reports.write_report(
        *_load_grids(spark, source), resolve_output_folder(spark, output), box
    )


def merge_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows the join drops or duplicates due to the month shift and half-even rounding."""
    join_spec = matrix.shifted_join_for_year(Inputs.of(spark, source).year)
    return matrix.audit_join_keys(
        *matrix.build_full_extent_tables(*_load_grids(spark, source)), join_spec
    )


def null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the remaining nulls in the aligned matrix, per column and in total."""
    column_profile = profile.profile_columns(
        _load_aligned_matrix(spark, source, by_cell=True)
    )
    return column_profile.select(
        "column_name", "null_count", "total_null_count", "row_count"
    )


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the shape, column types and non-null counts of the solar, climate and crop tables."""
    (solar_table, climate_table), crop_table = run_concurrently(
        spark,
        lambda: matrix.build_full_extent_tables(*_load_grids(spark, source)),
        lambda: crops.build_crop_table(Inputs.of(spark, source).catalogue()),
    )
    tables = {
        "solar_features_full_extent": solar_table,
        "climate_features_full_extent": climate_table,
        "crop_features": crop_table,
    }
    profiles = {name: profile.profile_columns(table) for name, table in tables.items()}
    return union_with_label(profiles, "table_name").drop(
        "null_count", "total_null_count"
    )


def grid_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each grid's size and extent before and after coarsening, cropping and cleaning."""
    pixels, readings = _load_grids(spark, source)
    cell_axes = solar.compute_cell_axes(pixels)
    grids = {
        "light_grid": pixels,
        "coarsen_light_grid": cell_axes.keys(spark),
        "daily_light_integral": cell_axes.cropped().keys(spark),
        "land_grid": readings,
        "climate_monthly_features": climate.monthly_features(
            climate.monthly_means(readings)
        ),
    }
    return union_with_label(
        {name: profile.grid_profile(grid) for name, grid in grids.items()}, "grid_name"
    )


def growing_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Find each cell's longest season with suitable temperature, moisture and light."""
    return matrix.growing_windows(_load_aligned_matrix(spark, source))


def area_climate_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the key light, heat and drought metrics for each planning area."""
    return areas.summarise_areas(
        Inputs.of(spark, source).areas(), _load_aligned_matrix(spark, source)
    )


def crop_sowing_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Report the cells supporting a full crop cycle, by area, candidate crop and sowing month."""
    inputs = Inputs.of(spark, source)
    crop_limits = crops.select_temperature_limits(inputs.catalogue(), also=["gmin"])
    aligned_matrix = _load_aligned_matrix(spark, source)
    return sowing.build_sowing_calendar(
        inputs.areas(), inputs.area_crops(), crop_limits, aligned_matrix
    )


def climate_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster cells into six agro-climate zones by heat, seasonality, moisture and light."""
    return similarity.climate_zones(_load_aligned_matrix(spark, source))


def climate_analogues(spark: SparkSession, source: Source) -> DataFrame:
    """For each cell, find the five cells with the most similar growing climate."""
    return similarity.climate_analogues(_load_aligned_matrix(spark, source))
