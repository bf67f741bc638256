"""An append-only table of deliveries: Parquet folders, each committed by a JSON log entry.

Nothing is modified in place, so an interrupted or retried delivery neither loses nor duplicates
rows, and the cost of a write depends only on the rows it adds. Readers load all folders in one
scan and resolve rows with the same key using their job's own merge logic.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunloam.sources.folder import Folder


@dataclass(frozen=True)
class Delivery:
    """A named write, with ``sources`` metadata recorded in the same commit as its rows.

    If ``starts_afresh`` is set, the delivery replaces all earlier ones.
    """

    name: str
    sources: Mapping[str, Any] = field(default_factory=dict)
    starts_afresh: bool = False


class VersionedTable:
    """A versioned table stored at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._notes = Folder(spark, f"{path}/versions")
        self._deliveries: list[str] = []
        self._folders: list[str] = []
        self._sources: dict[str, Any] = {}
        self._schema: StructType | None = None

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        self._follow_notes()
        return list(self._deliveries)

    def folders(self) -> list[str]:
        """Return the names of the active data folders, oldest first. Names are never reused."""
        self._follow_notes()
        return list(self._folders)

    def sources(self) -> dict[str, Any]:
        """Return the latest metadata recorded for each source."""
        self._follow_notes()
        return dict(self._sources)

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``folders``, or the whole table by default."""
        if not self.deliveries():
            raise FileNotFoundError(f"nothing has been delivered to {self.path}")
        data_path = f"{self.path}/data"
        selected = self._folders if folders is None else folders
        reader = self.spark.read.schema(self._schema).option("basePath", data_path)
        return reader.parquet(*(f"{data_path}/{name}" for name in selected)).select(
            *self._schema.names
        )

    def append(
        self,
        delivery: Delivery,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Append ``df``, unless the delivery has already been committed.

        Set ``rebalance`` to False if ``df`` is already distributed by the partition columns.
        """
        if delivery.name in self.deliveries():
            return
        folder = f"delivery={len(self._deliveries) + 1}_{uuid.uuid4().hex}"
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and rebalance else df
        )
        output_df.write.partitionBy(*partition_by).parquet(f"{self.path}/data/{folder}")
        commit = vars(delivery) | {"folder": folder, "schema": df.schema.jsonValue()}
        self._notes.write_json(self._next_note(), commit)

    def _next_note(self) -> str:
        return f"{len(self._deliveries) + 1:010d}.json"

    def _follow_notes(self) -> None:
        while commit := self._notes.read_json(self._next_note()):
            if "folder" not in commit:
                raise FileExistsError(
                    f"{self.path} has an older layout: rebuild it elsewhere"
                )
            if commit["starts_afresh"]:
                self._folders, self._sources = [], {}
            self._folders.append(commit["folder"])
            self._deliveries.append(commit["name"])
            self._sources |= commit["sources"]
            self._schema = StructType.fromJson(commit["schema"])
