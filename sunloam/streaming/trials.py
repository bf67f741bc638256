"""Deduplicate field reports and enrich them with the growing conditions of their month and cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from sunloam.operators.lookup import join_lookups
from sunloam.operators.series import GRID_KEYS
from sunloam.plans.trials import with_matrix_keys
from sunloam.runtime import checkpoint, run_concurrently
from sunloam.sources.versioned import Delivery, VersionedTable
from sunloam.streaming.landing import with_materialized_batch, create_batch_writer

CONDITIONS_TABLE = "trial_conditions"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_CONDITION_COLUMNS = ("Temp", "DLI_value", "SWVL2")


def create_trial_conditions_writer(
    reports: DataFrame, crops: DataFrame, aligned: DataFrame, output: str
) -> DataStreamWriter:
    """Append each new trial with its conditions and whether the temperature is optimal for its crop.

    A report may be re-sent at any time, so Spark deduplicates on ``trial_id`` without a watermark.
    To keep that state off the heap, the session is switched to RocksDB if no state store provider
    is configured; streams with an existing checkpoint keep their original provider. Both lookup
    tables are computed once, when the stream starts.
    """
    spark = reports.sparkSession
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    table = VersionedTable(spark, f"{output}/{CONDITIONS_TABLE}")
    conditions_df, temp_ranges_df = run_concurrently(
        spark,
        lambda: checkpoint(aligned.select(*GRID_KEYS, *_CONDITION_COLUMNS)),
        lambda: checkpoint(crops.select("crop_id", "topmn", "topmx")),
    )

    def write_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        enriched_df = join_lookups(
            batch_df,
            {GRID_KEYS: conditions_df, ("crop_id",): temp_ranges_df},
            ["trial_id"],
        )
        is_optimal = (
            col("Temp").between(col("topmn"), col("topmx")).alias("temp_optimal")
        )
        table.append(
            delivery,
            enriched_df.select(
                "trial_id", "crop_id", "score", *_CONDITION_COLUMNS, is_optimal
            ),
        )

    deduplicated_df = with_matrix_keys(reports).dropDuplicates(["trial_id"])
    return create_batch_writer(
        deduplicated_df, output, [table], with_materialized_batch(write_batch)
    )


def read_trial_conditions(spark: SparkSession, output: str) -> DataFrame:
    """Return all stored trials with their growing conditions."""
    return VersionedTable(spark, f"{output}/{CONDITIONS_TABLE}").read()
