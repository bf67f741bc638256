"""Queries on the light grid."""

from pyspark.sql import DataFrame, SparkSession

from sunloam.jobs import features
from sunloam.operators.axes import POSITION_COLUMNS
from sunloam.operators.profile import first_rows
from sunloam.operators.series import GRID_KEYS, JANUARY_STEP, JULY_STEP
from sunloam.plans import maps, solar, solar_summaries
from sunloam.runtime import resolve_output_folder
from sunloam.sources.inputs import Inputs, Source


def _load_daily_light(spark: SparkSession, source: Source) -> DataFrame:
    return solar.compute_daily_light(Inputs.of(spark, source).light())


def solar_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the 16-column solar feature table for the home region."""
    inputs = Inputs.of(spark, source)
    return features.write_solar_features(
        inputs.light(), resolve_output_folder(spark, output), inputs.home_box
    )


def solar_features_full_extent(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the solar feature table for the full extent of the light grid."""
    pixels = Inputs.of(spark, source).light()
    return features.write_solar_features(
        pixels, resolve_output_folder(spark, output), box=None
    )


def dli_grid_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the home region's daily light integral grid, compressed and without empty borders."""
    inputs = Inputs.of(spark, source)
    daily_light = solar.compute_daily_light(inputs.light(), inputs.home_box)
    return features.write_dli_grid(daily_light, resolve_output_folder(spark, output))


def expand_light_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Densify the light grid to exactly one row per time step and pixel."""
    return solar.densify_pixels(Inputs.of(spark, source).light())


def coarsen_light_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Downsample the light grid by averaging 2x2 pixel blocks."""
    return solar.aggregate_pixels_to_cells(Inputs.of(spark, source).light())


def light_valid_mask(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the cells, latitudes and longitudes ever observed, and the cells in the footprint."""
    return solar.build_observation_mask(Inputs.of(spark, source).light())


def daily_light_integral(spark: SparkSession, source: Source) -> DataFrame:
    """Compute day length and daily light integral per cell and month in the observed footprint."""
    return _load_daily_light(spark, source).drop(*POSITION_COLUMNS)


def nth_time_step(spark: SparkSession, source: Source) -> DataFrame:
    """Return the light maps for the first and seventh months on the time axis."""
    return solar.select_maps_at_steps(
        _load_daily_light(spark, source), [JANUARY_STEP, JULY_STEP]
    )


def preview_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five rows of the solar feature table, ordered by the grid keys."""
    return first_rows(
        solar.build_solar_table(_load_daily_light(spark, source)), GRID_KEYS, 5
    )


def light_month_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each cell's months with enough light for low-, moderate- and high-light crops."""
    return solar.count_suitable_months(_load_daily_light(spark, source))


def solar_map_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Build per-cell map layers for light level, variability, seasonality, peak and regime."""
    return solar.build_map_layers(_load_daily_light(spark, source)).drop(
        *POSITION_COLUMNS
    )


def solar_regime_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contiguous zones of the solar regime map, with their size and mean light."""
    return maps.regime_zones(solar.build_map_layers(_load_daily_light(spark, source)))


def fill_light_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Impute gaps in the monthly light maps, working inward from the edges of each gap."""
    return maps.filled_light(_load_daily_light(spark, source))


def photoperiod_by_latitude(spark: SparkSession, source: Source) -> DataFrame:
    """Return each latitude's mean, maximum and minimum day length, and the month of the maximum."""
    return solar.compute_photoperiods(Inputs.of(spark, source).light())


def photoperiod_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the region's mean, maximum and minimum day length, and the month of the maximum."""
    return solar_summaries.summarize_day_lengths(photoperiod_by_latitude(spark, source))


def regional_monthly_dli(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seasonal light curve: the mean daily light integral for each month."""
    return solar_summaries.compute_light_curve(_load_daily_light(spark, source))


def dli_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the region's mean daily light integral for the first and seventh months."""
    return solar_summaries.summarize_winter_and_summer(
        regional_monthly_dli(spark, source)
    )


def radiation_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the region's brightest and darkest months, and the light difference between them."""
    return solar_summaries.summarize_seasonality(regional_monthly_dli(spark, source))


def seasonal_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the light curve's rates of rise and fall, and the length of the main light season."""
    return solar_summaries.summarize_curve_gradients(
        regional_monthly_dli(spark, source)
    )


def peak_structure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the light curve's peak and the number of months that reach half of it."""
    return solar_summaries.compute_peak_width(regional_monthly_dli(spark, source))


def light_suitability_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of months suitable for low-, moderate- and high-light crops."""
    return solar_summaries.summarize_suitable_months(light_month_counts(spark, source))


def solar_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranges of mean annual light and light stability across cells."""
    return solar_summaries.summarize_dli_ranges(solar_map_layers(spark, source))
