"""Read and write versioned Parquet tables.

A table's first version is a plain Parquet folder at the table path. Each replacement is written to
a new subfolder, then committed by writing a small JSON commit file that points to it. No data is
moved or deleted, so an interrupted write leaves either the old version or the new one, and running
queries on the old version can finish. The table's owner is responsible for expiring old versions.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunloam.functions.curves import z_order
from sunloam.functions.dates import month_label
from sunloam.operators.series import GRID_KEYS
from sunloam.sources.folder import Folder
from sunloam.sources.schemas import Schema, conform_to_schema

# Readers ignore folders whose names start with an underscore.
VERSIONS_DIR = "_versions"

# The commit log is named like a partition directory, so a plain Parquet reader pointed at a
# replaced table fails on the commit files instead of silently returning the stale first version.
REPLACEMENTS_DIR = "replaced=see_last_note"

# A row group is the smallest unit that a scan can skip. This many grid rows take about 4 MB.
ROW_GROUP_ROWS = 1 << 17
_ROW_GROUP_ROWS_OPTION = "parquet.block.row.count.limit"


def get_table_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder of a table's current version, which any Parquet reader can open."""
    commit_log = Folder(spark, f"{path}/{REPLACEMENTS_DIR}")
    commits = commit_log.note_names()
    return Folder(
        spark,
        f"{path}/{commit_log.read_json(commits[-1])['current']}" if commits else path,
    )


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Folder]:
    """Yield an empty folder that becomes the table's current version if the block succeeds."""
    table_folder = Folder(spark, path)
    commit_log = Folder(spark, f"{path}/{REPLACEMENTS_DIR}")
    names = table_folder.names()
    if not names:
        yield table_folder
        return
    _require_spark_files_only(path, names)
    commit_number = len(commit_log.note_names()) + 1
    version_dir = (
        f"{VERSIONS_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    yield Folder(spark, f"{path}/{version_dir}")
    commit_log.write_json(f"{commit_number:010d}.json", {"current": version_dir})


def write_table(
    frame: DataFrame,
    path: str,
    notes: Mapping[str, Any] | None = None,
    partition_by: Sequence[str] = (),
    **options: str | int,
) -> DataFrame:
    """Write ``frame`` as the table's new version and return a DataFrame that reads it back.

    Any ``notes`` are written alongside the data as JSON metadata files.
    """
    writer = frame.write.options(**options).partitionBy(*partition_by)
    with new_version(frame.sparkSession, path) as folder:
        # Unlike the default save mode, append accepts an existing empty folder.
        writer.mode("append").parquet(folder.path)
        for name, content in (notes or {}).items():
            folder.write_json(name, content)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def write_clustered(
    grid: DataFrame,
    path: str,
    axes: Sequence[str] = GRID_KEYS,
    first_by: Sequence[str] = (),
    across_tasks: bool = False,
    group_rows: int = ROW_GROUP_ROWS,
    **options: Any,
) -> DataFrame:
    """Write a grid clustered by Z-order, so scans of a small bounding box skip most row groups.

    Rows are sorted within partitions by any ``first_by`` columns, then by Z-order. With
    ``across_tasks``, they are range-partitioned on the sort keys first, so scans can skip entire
    files. Time is the last sort key, so a skewed cell can span several partitions.
    """
    time, lat, lon = axes
    sort_keys = *first_by, "_curve", time
    keyed_df = grid.withColumn("_curve", z_order(col(lat), col(lon)))
    partitioned_df = (
        keyed_df.repartitionByRange(*sort_keys) if across_tasks else keyed_df
    )
    options[_ROW_GROUP_ROWS_OPTION] = group_rows
    return write_table(
        partitioned_df.sortWithinPartitions(*sort_keys).drop("_curve"), path, **options
    )


def write_monthly_grid(
    grid: DataFrame, path: str, group_rows: int = ROW_GROUP_ROWS
) -> DataFrame:
    """Write a compressed, clustered grid partitioned by month, and return the stored table.

    Rebalancing by month splits a large month across tasks and writes a small one as a single file.
    """
    rebalanced_df = grid.withColumn("month", month_label(col("time"))).hint(
        "rebalance", "month"
    )
    layout = {
        "first_by": ["month"],
        "partition_by": ["month"],
        "group_rows": group_rows,
    }
    return write_clustered(rebalanced_df, path, compression="gzip", **layout).drop(
        "month"
    )


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a report as CSV with a header, replacing any previous version."""
    with new_version(frame.sparkSession, path) as folder:
        frame.write.csv(folder.path, mode="append", header=True)


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a table's current version, selecting and validating the ``schema`` columns if given."""
    df = spark.read.parquet(get_table_folder(spark, path).path)
    return df if schema is None else conform_to_schema(df, schema, path)


def _require_spark_files_only(path: str, names: list[str]) -> None:
    """Raise unless the folder holds only table files, so a mistyped path can't hide other data."""
    allowed_prefixes = (
        "part-",
        "month=",
        "_SUCCESS",
        "_temporary",
        "_sunloam",
        ".spark-staging",
    )
    unexpected_names = [
        name
        for name in names
        if not name.startswith((*allowed_prefixes, VERSIONS_DIR, REPLACEMENTS_DIR))
        and not name.endswith(".draft")
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is no part of a table"
        )
