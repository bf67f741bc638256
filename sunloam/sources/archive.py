"""File-level snapshots of input tables, so that jobs can ingest only new files."""

import re
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    unix_millis,
)

from sunloam.operators.lookup import broadcast_if_small
from sunloam.sources.inputs import Inputs
from sunloam.sources.schemas import Schema, conform_to_schema

# A file ID or URI takes about as much memory as this many numeric keys.
_KEYS_PER_NAME = 10


def create_file_table(spark: SparkSession, **columns: Sequence[str]) -> DataFrame:
    """Create a DataFrame from columns of file IDs or URIs, broadcast only if it is small."""
    table = pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    return broadcast_if_small(
        spark.createDataFrame(table), _KEYS_PER_NAME * len(columns) * len(table)
    )


class TableSnapshot:
    """A point-in-time listing of a table's files.

    A file ID combines the path, size and modification time, so a rewritten file counts as new.
    """

    def __init__(self, inputs: Inputs, table: str, schema: Schema) -> None:
        self.spark = inputs.spark
        self.path = inputs.path(table)
        self.schema = schema
        listing = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        file_id = concat_ws(" ", "path", "length", unix_millis("modificationTime"))
        file_rows = listing.select(
            file_id.alias("id"), "path", "_metadata.file_path"
        ).collect()
        self._files = {row.id: row for row in file_rows}
        self._stored_schema = inputs.raw(table).schema

    @staticmethod
    def path_of(file_id: str) -> str:
        """Extract the path from a file ID."""
        return file_id.rsplit(" ", 2)[0]

    @property
    def files(self) -> set[str]:
        return set(self._files)

    def only_rewrote(self, known_ids: Collection[str]) -> bool:
        """Return whether some known files are missing and all of those were rewritten in place."""
        stale_paths = {
            self.path_of(file_id) for file_id in known_ids if file_id not in self._files
        }
        return bool(stale_paths) and stale_paths <= set(map(self.path_of, self._files))

    def rows(self, file_ids: Collection[str]) -> DataFrame:
        """Read the given files and conform their rows to the schema."""
        return conform_to_schema(self._scan(file_ids), self.schema, self.path)

    def traced_rows(self, file_ids: Collection[str]) -> DataFrame:
        """Read the files like ``rows``, adding a ``file`` column with each row's source file ID."""
        raw_df = self._scan(file_ids).withColumn("uri", col("_metadata.file_path"))
        conformed_df = conform_to_schema(
            raw_df, {**self.schema, "uri": "string"}, self.path
        )
        lookup_columns = {
            "uri": [self._files[file_id].file_path for file_id in file_ids],
            "file": list(file_ids),
        }
        joined_df = conformed_df.join(
            create_file_table(self.spark, **lookup_columns), "uri", "left"
        )
        unlisted_error = raise_error(
            concat("uri", lit(" is not in the archive's listing"))
        )
        return joined_df.select(
            *self.schema, coalesce("file", unlisted_error).alias("file")
        )

    def _scan(self, file_ids: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema)
        paths = [self._files[file_id].path for file_id in sorted(file_ids)]
        if any("=" in path.rsplit("/", 2)[-2] for path in paths):
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
        )
