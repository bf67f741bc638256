"""Queries on the land grid."""

from pyspark.sql import DataFrame, SparkSession

from sunloam.jobs import features
from sunloam.plans import climate, climate_summaries, quality, stress
from sunloam.runtime import resolve_output_folder
from sunloam.sources.inputs import Inputs, Source


def climate_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the 33-column climate feature table for the home region's complete latitudes."""
    inputs = Inputs.of(spark, source)
    return features.write_climate_features(
        inputs.land(), resolve_output_folder(spark, output), inputs.home_box
    )


def climate_features_full_extent(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the climate feature table for all complete cells, with no bounding box filter."""
    readings = Inputs.of(spark, source).land()
    return features.write_climate_features(
        readings, resolve_output_folder(spark, output), box=None, gaps="cell"
    )


def land_monthly_means(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate hourly air and soil readings to calendar-month means per cell."""
    return climate.monthly_means(Inputs.of(spark, source).land())


def climate_monthly_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly values, changes, anomalies and stress flags for each complete cell."""
    return climate.monthly_features(land_monthly_means(spark, source))


def climate_cell_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute growing degree days, drought persistence and stability for each complete cell."""
    return climate.cell_features(climate_monthly_features(spark, source))


def cell_climate_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the baseline and variability of all five variables for each complete cell."""
    return climate.cell_statistics(climate_monthly_features(spark, source))


def climate_month_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each complete cell's growing, heat-stress, cold-stress and adequate-moisture months."""
    return climate.month_counts(climate_monthly_features(spark, source))


def climate_map_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Build per-cell map layers for growing degree days, root-zone moisture and drought risk."""
    return climate.map_layers(climate_monthly_features(spark, source))


def gdd_annual(spark: SparkSession, source: Source) -> DataFrame:
    """Compute accumulated growing degree days per cell, including incomplete cells."""
    return climate.annual_gdd(Inputs.of(spark, source).land())


def daily_gdd_accumulation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute growing degree days from daily means, so that warm days in a cold month count."""
    return stress.daily_gdd(Inputs.of(spark, source).land())


def hidden_stress_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count hot and cold hours per cell and month, flagging stress masked by the monthly mean."""
    return stress.count_stress_hours(Inputs.of(spark, source).land())


def drought_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cell's root-zone drought spells with their full duration."""
    return stress.drought_spells(land_monthly_means(spark, source))


def drought_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Group each month's drought cells into connected regions."""
    return stress.label_drought_regions(land_monthly_means(spark, source))


def climate_gradients_backfilled(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-over-month changes for all cells, backfilling gaps with the next change."""
    return quality.compute_backfilled_gradients(land_monthly_means(spark, source))


def incomplete_latitudes(spark: SparkSession, source: Source) -> DataFrame:
    """Report the complete cells lost per latitude when any gap drops the entire latitude."""
    return quality.incomplete_latitudes(land_monthly_means(spark, source))


def approx_land_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate monthly percentiles of the raw readings for plausibility checks."""
    return quality.estimate_reading_quantiles(Inputs.of(spark, source).land())


def approx_grid_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct cells and cell-hours in the archive, per month and overall."""
    return quality.coverage(Inputs.of(spark, source).land())


def regional_monthly_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seasonal temperature curve: each month's mean over all complete cells."""
    return climate_summaries.temperature_curve(climate_monthly_features(spark, source))


def temperature_regime(spark: SparkSession, source: Source) -> DataFrame:
    """Return the regional mean air temperature for the first month, the seventh and overall."""
    return climate_summaries.temperature_regime(climate_monthly_features(spark, source))


def growing_season(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and range of growing degree days, and the mean growing season length."""
    return climate_summaries.growing_season(climate_cell_features(spark, source))


def seasonal_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fastest month-over-month warming and cooling in any cell."""
    return climate_summaries.summarise_temperature_changes(
        climate_monthly_features(spark, source)
    )


def heat_stress_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of cells with any heat stress, and its mean duration."""
    return climate_summaries.summarise_stress(
        climate_month_counts(spark, source), "heat"
    )


def cold_stress_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of cells with any cold stress, and its mean duration."""
    return climate_summaries.summarise_stress(
        climate_month_counts(spark, source), "cold"
    )


def soil_moisture_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and range of root-zone soil moisture across cells, in percent."""
    return climate_summaries.summarise_soil_moisture(
        climate_cell_features(spark, source)
    )


def drought_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cells with any root-zone drought, and those with consecutive drought months."""
    exposure = climate.drought_exposure(climate_monthly_features(spark, source))
    return climate_summaries.drought(exposure)


def soil_temperature_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean root-zone soil temperature and its mean variability over the year."""
    return climate_summaries.summarise_soil_temperature(
        climate_monthly_features(spark, source)
    )


def climate_stability(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean relative variability of air temperature and of root-zone moisture."""
    return climate_summaries.summarise_stability(climate_cell_features(spark, source))
