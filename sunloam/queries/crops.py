"""Queries on the crop catalogue, alone or combined with the land grid."""

from pyspark.sql import DataFrame, SparkSession

from sunloam.jobs import features
from sunloam.plans import crop_fit, crops
from sunloam.queries.land import climate_monthly_features
from sunloam.runtime import checkpoint, resolve_output_folder
from sunloam.sources.inputs import Inputs, Source


def _load_climate_and_crop_limits(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    crop_limits = checkpoint(
        crops.select_temperature_limits(Inputs.of(spark, source).catalogue())
    )
    return climate_monthly_features(spark, source), crop_limits


def crop_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the cleaned and encoded table of crop tolerances."""
    return features.write_crop_features(
        Inputs.of(spark, source).catalogue(), resolve_output_folder(spark, output)
    )


def crop_category_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookup table that maps the crop table's category codes to their labels."""
    return crops.category_codes(Inputs.of(spark, source).catalogue())


def crop_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """List the values that caused crops to be rejected, for catalogue maintainers to correct."""
    return crops.find_rejected_values(Inputs.of(spark, source).catalogue())


def cell_crop_options(spark: SparkSession, source: Source) -> DataFrame:
    """Count the crops for which the temperature is optimal or tolerable, per cell and month."""
    return crop_fit.count_suitable_crops(*_load_climate_and_crop_limits(spark, source))


def crop_suitable_extent(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much of the grid and the year has suitable temperatures for each crop."""
    return crop_fit.suitable_extent(*_load_climate_and_crop_limits(spark, source))


def best_crops_per_cell(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cell's top three crops, ranked by drought-free months of optimal temperature."""
    return crop_fit.rank_best_crops(*_load_climate_and_crop_limits(spark, source))
