"""Ingest satellite files as they land and maintain the regional light curve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from sunloam.functions.solar import daylight_hours, light_integral
from sunloam.runtime import cached, get_parallelism, run_concurrently
from sunloam.sources import grid_files
from sunloam.sources.products import LIGHT, Product
from sunloam.sources.versioned import Delivery, VersionedTable
from sunloam.streaming.landing import create_batch_writer

PIXELS_TABLE = "light_pixels"
REJECTED_FILES_TABLE = "rejected_light_files"
LIGHT_CURVE_TABLE = "light_curve"

_TOTAL_COLUMNS = ("file_count", "value_count", "dli_sum")


def keep_light_curve(
    files: DataFrame, output: str, product: Product = LIGHT
) -> DataStreamWriter:
    """Append each valid file's pixels once, record rejected files, and update the light curve."""
    spark = files.sparkSession
    pixels_table, rejected_table, curve_table = (
        VersionedTable(spark, f"{output}/{name}")
        for name in (PIXELS_TABLE, REJECTED_FILES_TABLE, LIGHT_CURVE_TABLE)
    )

    def write_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        # A batch may be a single large file, so repartition its blocks across all cores.
        blocks_df = grid_files.read_packed_blocks(batch_df, product).repartition(
            get_parallelism(batch_df)
        )
        pixels_df = grid_files.explode_blocks(blocks_df, product)
        dli = light_integral(col("par"), daylight_hours(col("lat"), col("time")))
        file_totals_df = pixels_df.groupBy("time", "path").agg(
            lit(1).cast("long").alias("file_count"),
            count("par").alias("value_count"),
            F.sum(dli).alias("dli_sum"),
        )
        with cached(blocks_df):
            run_concurrently(
                spark,
                lambda: pixels_table.append(delivery, pixels_df),
                lambda: rejected_table.append(
                    delivery, grid_files.get_rejected_files(blocks_df)
                ),
                lambda: curve_table.append(delivery, _sum_totals(file_totals_df)),
            )

    return create_batch_writer(
        files, output, [pixels_table, rejected_table, curve_table], write_batch
    )


def read_light_curve(spark: SparkSession, output: str) -> DataFrame:
    """Return the file count, observed pixel count and mean DLI for each month."""
    totals_df = _sum_totals(
        VersionedTable(spark, f"{output}/{LIGHT_CURVE_TABLE}").read()
    )
    return totals_df.withColumn("mean_dli", try_divide("dli_sum", "value_count")).drop(
        "dli_sum"
    )


def _sum_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("time").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
