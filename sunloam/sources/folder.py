"""File listings and small JSON metadata files on any file system that Spark is configured for."""

import json
import uuid
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from sunloam.sources.byte_ranges import supports_range_reads

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def child_uri(folder_uri: str, path: str) -> str:
    """Return the URI of the file at ``path``, relative to ``folder_uri``."""
    return f"{folder_uri.rstrip('/')}/{quote(path)}"


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting any URI that Spark can read."""

    spark: SparkSession
    path: str

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    @property
    def uri(self) -> str:
        """The ``location`` as a percent-encoded URI."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        fs, path = self._resolve(f"{self.path}/{name}")
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        fs, path = self._resolve(self.path)
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def note_names(self) -> list[str]:
        """Return the sorted names of the committed JSON metadata files."""
        return [name for name in self.names() if name.endswith(".json")]

    def fingerprint(self) -> str:
        """Return a digest that changes when a file under the folder is added, removed or rewritten."""
        file_hash = xxhash64(self._relative(col("uri")), "length", "modificationTime")
        count, digest = self._listing().agg(F.count("*"), bit_xor(file_hash)).first()
        return f"{count} files, digest {digest}"

    def files(
        self, name_pattern: str = "*", reader: DataStreamReader | None = None
    ) -> DataFrame:
        """Return the relative ``path`` and ``content`` of each non-empty file under the folder.

        If the file system supports range reads, rows also include ``uri`` and ``length``. Files are
        opened only if the query selects ``content``. With a streaming ``reader``, the result is a
        stream of files as they arrive.
        """
        return self._described(self._listing(name_pattern, reader))

    def all_files(self, name_pattern: str = "*") -> DataFrame:
        """Like ``files``, but include empty files, which Spark lists but returns no rows for."""
        non_empty_df = self.files(name_pattern)
        uris = pa.array(non_empty_df.inputFiles(), pa.string())
        listing_df = self.spark.createDataFrame(pa.table({"uri": uris}))
        placeholder_df = self._described(
            listing_df.withColumns({"length": lit(0), "content": lit(b"")})
        )
        return non_empty_df.union(
            placeholder_df.join(non_empty_df.select("path"), "path", "left_anti")
        )

    def read_json(self, name: str) -> Any:
        """Return the parsed content of a JSON file, or ``None`` if it doesn't exist."""
        fs, path = self._resolve(f"{self.path}/{name}")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a new JSON file. An existing file is never overwritten."""
        fs, path = self._resolve(f"{self.path}/{name}")
        _, temp_path = self._resolve(f"{self.path}/.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, sort_keys=True).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"another writer has published {self.path}/{name}")

    def _listing(
        self, pattern: str = "*", reader: DataStreamReader | None = None
    ) -> DataFrame:
        files_df = (reader or self.spark.read).load(
            self.path,
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
        )
        # Spark pushes filters on this metadata column down to the listing, so pruned files aren't opened.
        return files_df.withColumn("uri", col("_metadata.file_path"))

    def _described(self, files: DataFrame) -> DataFrame:
        range_read_columns = ("uri", "length") if supports_range_reads(self.uri) else ()
        return files.select(
            self._relative(col("uri")).alias("path"), *range_read_columns, "content"
        )

    def _relative(self, uri: Column) -> Column:
        fs, path = self._resolve(self.path)
        prefix = fs.makeQualified(path).toUri().getPath().rstrip("/")
        encoded_path = regexp_replace(uri, "^[^:]+:(//[^/]*)?", "")
        decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return substr(decoded_path, lit(len(prefix) + 2))

    def _resolve(self, location: str) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )
