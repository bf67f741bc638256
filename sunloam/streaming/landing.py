"""Read a landing folder as a stream, and replay a stored table through one."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from sunloam.runtime import cached
from sunloam.sources.archive import TableSnapshot
from sunloam.sources.folder import Folder
from sunloam.sources.grid_files import to_file_rows
from sunloam.sources.inputs import Inputs
from sunloam.sources.schemas import Schema, conform_to_schema, to_ddl
from sunloam.sources.versioned import Delivery, VersionedTable

BatchHandler = Callable[[Delivery, DataFrame], None]

REPLAY_BATCHES = 3

# Micro-batches consist of whole files. With fewer files per batch, they can't be split evenly.
_MIN_FILES_PER_BATCH = 2


class ForeignCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint, source and output tables are inconsistent."""


def read_landing(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using an explicit schema."""
    reader = _create_stream_reader(spark, files_per_batch).schema(to_ddl(schema))
    return conform_to_schema(reader.parquet(folder), schema, folder)


def read_downloads(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in a download folder, one row per file."""
    return to_file_rows(
        Folder(spark, folder).files(
            reader=_create_stream_reader(spark, files_per_batch)
        )
    )


def replay_as_stream(
    inputs: Inputs,
    table: str,
    schema: Schema,
    output: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an input table in about ``num_batches`` micro-batches. Each run ingests only new files.

    Files may be added to the table, but ingested files must remain: a rewritten file would be
    double-counted, so it raises an error. Micro-batches consist of whole files, so a table that
    starts as a single file is split into a landing folder. Any other table is streamed in place.
    """
    snapshot = TableSnapshot(inputs, table, schema)
    output_dir = Folder(inputs.spark, output)
    landing_dir, manifest_dir = (
        Folder(inputs.spark, f"{output}/{name}") for name in ("replayed", "taken")
    )
    manifests = [manifest_dir.read_json(name) for name in manifest_dir.note_names()]
    ingested_files = {file for manifest in manifests for file in manifest["sources"]}
    landed_files = {name for manifest in manifests for name in manifest["landed"]}
    if not ingested_files <= snapshot.files:
        raise ForeignCheckpointError(
            f"{output} does not belong to {snapshot.path}, which lacks files that it has taken in: "
            "start the stream in a new output folder"
        )
    use_landing = output_dir.has("replayed") or (
        len(snapshot.files) == 1 and not manifests
    )
    if new_files := snapshot.files - ingested_files:
        if use_landing:
            _append_new_rows(
                snapshot.rows(new_files), landing_dir, landed_files, num_batches
            )
        manifest = {
            "sources": sorted(new_files),
            "landed": sorted(_list_data_files(landing_dir) - landed_files),
        }
        manifest_dir.write_json(f"{len(manifests) + 1:010d}.json", manifest)
    source, files = (
        (landing_dir, _list_data_files(landing_dir))
        if use_landing
        else (snapshot, snapshot.files)
    )
    return read_landing(
        inputs.spark, source.path, schema, math.ceil(len(files) / num_batches)
    )


def _append_new_rows(
    df: DataFrame, landing_dir: Folder, committed_files: set[str], num_batches: int
) -> None:
    """Append rows to the landing folder, skipping those already written by an interrupted run."""
    if uncommitted_paths := [
        f"{landing_dir.path}/{name}"
        for name in _list_data_files(landing_dir) - committed_files
    ]:
        df = df.exceptAll(
            df.sparkSession.read.schema(df.schema).parquet(*uncommitted_paths)
        )
    rows_per_file = math.ceil(df.count() / (num_batches * _MIN_FILES_PER_BATCH))
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        landing_dir.path
    )


def _list_data_files(folder: Folder) -> set[str]:
    return {name for name in folder.names() if name.startswith("part-")}


def create_batch_writer(
    stream: DataFrame,
    output: str,
    tables: Sequence[VersionedTable],
    handler: BatchHandler,
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer whose ``handler`` writes each batch to all of ``tables``.

    The delivery name is derived from the stream ID and batch ID, which makes retries idempotent.
    """
    checkpoint = Folder(stream.sparkSession, f"{output}/checkpoint")

    def get_delivery_name(batch_id: int) -> str:
        stream_id = (checkpoint.read_json("metadata") or {}).get("id")
        return f"stream {stream_id} batch {batch_id}"

    def validate_table_versions(batch_id: int) -> None:
        """Check that each table is at the previous batch, or at this one after an interrupted run."""
        allowed = [get_delivery_name(batch_id - 1)] if batch_id else [], [
            get_delivery_name(batch_id)
        ]
        for table in tables:
            if table.deliveries()[-1:] not in allowed:
                raise ForeignCheckpointError(
                    f"{checkpoint.path} does not belong to {table.path}: restore whichever of them "
                    "was lost or replaced, or start the stream in a new output folder"
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validate_table_versions(batch_id)
        handler(Delivery(get_delivery_name(batch_id)), batch_df)

    commits = Folder(stream.sparkSession, f"{checkpoint.path}/commits").names()
    validate_table_versions(
        max((int(name) + 1 for name in commits if name.isdigit()), default=0)
    )
    return stream.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(process_batch)


def with_materialized_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so each batch is computed exactly once, even if it is re-read or skipped.

    Stateful streams need this because Spark commits state as a side effect of computing the batch.
    """

    def materialize_and_handle(delivery: Delivery, batch_df: DataFrame) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(delivery, batch_df)

    return materialize_and_handle


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files last modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
