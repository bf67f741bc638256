"""Build the feature tables for every calendar year of an archive in a single run."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from sunloam.functions.coordinates import Box
from sunloam.functions.dates import in_years
from sunloam.jobs import features
from sunloam.operators.grid import filter_to_box
from sunloam.operators.series import CELL_KEYS
from sunloam.plans import climate, solar
from sunloam.plans.matrix import ALIGNED_JOIN
from sunloam.runtime import checkpoint, resolve_output_folder, run_concurrently
from sunloam.sources import schemas
from sunloam.sources.tables import get_table_folder, write_table

ANNUAL_SOLAR_METRICS = (
    "Mean_Annual_DLI",
    "Annual_Amplitude",
    "Radiation_Stability",
    "Solar_Regime",
)


def build_yearly_tables(
    pixels: DataFrame,
    readings: DataFrame,
    output: str,
    bbox: Box | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Write each year's solar table, climate table and aligned matrix to ``<output>/<year>``.

    Returns the annual metrics for every cell and year. Pixels are aggregated into cells once, so
    cells are consistent across years; everything else is computed per year. Each grid is aggregated
    by month in one pass and staged by year. Output for years that are not built is left unchanged.
    """
    spark = pixels.sparkSession
    year_filter = in_years(col("time"), years)
    cells_df, means_df = run_concurrently(
        spark,
        lambda: _stage_by_year(
            solar.aggregate_pixels_to_cells(
                checkpoint(filter_to_box(pixels, bbox))
            ).filter(year_filter)
        ),
        lambda: _stage_by_year(
            climate.monthly_means(readings.filter(year_filter), bbox)
        ),
    )
    if years is None:
        years_df = cells_df.select("year").union(means_df.select("year")).distinct()
        years = [row.year for row in years_df.collect()]
    folders = {year: f"{output}/{year}" for year in years}

    def build_year(year: int) -> None:
        folder = folders[year]
        in_year = col("year") == year
        daily_df = solar.compute_daily_light(
            cells_df.filter(in_year), pixels_per_side=1
        )
        run_concurrently(
            spark,
            lambda: write_table(
                solar.build_solar_table(daily_df), f"{folder}/{features.SOLAR_TABLE}"
            ),
            lambda: features.write_climate_from_means(
                means_df.filter(in_year), folder, gaps="cell"
            ),
        )
        features.merge_stored_tables(spark, folder, ALIGNED_JOIN)

    def read_yearly_tables(name: str, schema: schemas.Schema) -> DataFrame:
        paths = (
            get_table_folder(spark, f"{folder}/{name}").path
            for folder in folders.values()
        )
        return spark.read.schema(schemas.to_ddl(schema)).parquet(*paths)

    run_concurrently(spark, *(partial(build_year, year) for year in folders))
    solar_df = read_yearly_tables(features.SOLAR_TABLE, schemas.SOLAR_FEATURES).filter(
        isnotnull("DLI_value")
    )
    climate_df = read_yearly_tables(features.CLIMATE_TABLE, schemas.CLIMATE_FEATURES)
    solar_metrics_df = _aggregate_annual(solar_df, "light_months", ANNUAL_SOLAR_METRICS)
    climate_metrics_df = _aggregate_annual(
        climate_df, "climate_months", schemas.CLIMATE_CELL_STATS
    )
    joined_df = solar_metrics_df.join(climate_metrics_df, ["year", *CELL_KEYS], "full")
    return joined_df.fillna(0, ["light_months", "climate_months"])


def _stage_by_year(monthly_df: DataFrame) -> DataFrame:
    """Stage monthly rows in the shared folder, partitioned so each year can be read separately."""
    with_year_df = monthly_df.withColumn("year", F.year("time"))
    path = resolve_output_folder(monthly_df.sparkSession)
    with_year_df.write.partitionBy("year").parquet(path)
    return monthly_df.sparkSession.read.schema(with_year_df.schema).parquet(path)


def _aggregate_annual(
    monthly_df: DataFrame, count_name: str, metrics: Collection[str]
) -> DataFrame:
    year = F.year("time").alias("year")
    grouped = monthly_df.withColumns(ALIGNED_JOIN.solar_keys()).groupBy(
        year, *CELL_KEYS
    )
    return grouped.agg(
        count("*").alias(count_name), *(F.max(name).alias(name) for name in metrics)
    )
