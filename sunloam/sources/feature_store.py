"""Feature tables bucketed and sorted by grid cell, so that they can be joined without a shuffle.

Each table is shuffled once, on write. A cell's rows then have the same bucket and sort order in
every table, so any number of tables can be sort-merge joined in a single stage.
"""

import uuid
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    isnull,
    lit,
    rint,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from sunloam.functions.columns import alias_columns, quoted
from sunloam.operators.series import CELL_KEYS, GRID_KEYS
from sunloam.sources.folder import Folder
from sunloam.sources.schemas import MATRIX, conformed_columns
from sunloam.sources.tables import new_version, get_table_folder

# Sidecar metadata file that lets later sessions register a table in their catalog.
LAYOUT_METADATA_FILE = "_sunloam_layout.json"
_STORE_METADATA_FILE = "_sunloam_store.json"

# Spark normalises floating-point join keys, which prevents it from using their bucketing. Cells are
# therefore keyed by integer ten-thousandths of a degree, which also tolerates float32 rounding.
_KEYS_PER_DEGREE = 10_000
CELL_KEY = ("_lat_key", "_lon_key")
MONTH_KEY = (*CELL_KEY, "_month_key")

_BUCKETING_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    # Allow tables bucketed by cell to be joined on cell and month without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Allow bucketed scans to report their sort order.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class RefusedTableError(ValueError):
    """Raised when joining a table would duplicate rows or cause column name conflicts."""


class FeatureStore:
    """A store of named monthly and per-cell feature tables in ``folder``.

    All tables have the same number of ``buckets``, which is fixed when the folder is first used and
    defaults to the session's number of shuffle partitions. The store uses a separate Spark session,
    so its configuration doesn't affect the caller's.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._spark = spark.newSession()
        self._folder = folder
        parent_conf = spark.conf.getAll.items()
        modifiable_conf = {
            name: value for name, value in parent_conf if spark.conf.isModifiable(name)
        }
        for name, value in (modifiable_conf | _BUCKETING_SETTINGS).items():
            self._spark.conf.set(name, value)
        self._spark.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
        root = Folder(spark, folder)
        if not root.has(_STORE_METADATA_FILE):
            default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            root.write_json(
                _STORE_METADATA_FILE, {"buckets": buckets or default_buckets}
            )
        self.buckets = root.read_json(_STORE_METADATA_FILE)["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(f"the tables in {folder} have {self.buckets} buckets")

    def put_base(self, name: str, table: DataFrame) -> None:
        """Store a monthly table that may have duplicate keys, for use only as the base of a join."""
        self._put(name, table, GRID_KEYS, unique=False)

    def put_monthly(self, name: str, table: DataFrame) -> None:
        """Store a table with one row per ``lat``, ``lon`` and calendar month of ``time``."""
        self._put(name, table, GRID_KEYS)

    def put_per_cell(self, name: str, table: DataFrame) -> None:
        """Store a table with one row per ``lat`` and ``lon``."""
        self._put(name, table, CELL_KEYS)

    def attach(self, base_name: str, table_names: Sequence[str]) -> DataFrame:
        """Left join the feature tables in ``table_names`` to ``base_name``, keeping each row once.

        Per-cell features are repeated for every month. Unmatched rows get null features, and null
        keys never match. Feature names must be unique, ignoring case.
        """
        joined_df, feature_dfs = self._read(base_name), []
        output_columns = joined_df.drop(*MONTH_KEY).columns
        for table_name in table_names:
            table = self._attachable(table_name, base_name, _get_join_key(joined_df))
            feature_dfs.append(
                table.drop(
                    *(GRID_KEYS if _get_join_key(table) == MONTH_KEY else CELL_KEYS)
                )
            )
            output_columns = [
                *output_columns,
                *feature_dfs[-1].drop(*MONTH_KEY).columns,
            ]
            if conflicts := [
                name
                for name, count in Counter(map(str.lower, output_columns)).items()
                if count > 1
            ]:
                raise RefusedTableError(
                    f"{table_name} has names that are in use: {', '.join(conflicts)}"
                )
        # Join per-cell tables last, because Spark loses the month ordering after a join on cell alone.
        for table in sorted(feature_dfs, key=_get_join_key, reverse=True):
            joined_df = joined_df.join(
                table.hint("merge"), list(_get_join_key(table)), "left"
            )
        return joined_df.select(*map(quoted, output_columns))

    def coverage(self, base_name: str, table_names: Sequence[str]) -> DataFrame:
        """Return join coverage against ``base_name``, with one row per table in ``table_names``.

        Of a table's ``row_count``, ``keyless_rows`` lack a coordinate or time, and
        ``unmatched_rows`` have a key missing from the base; on a misaligned grid, all are unmatched.
        Of the ``base_rows``, ``filled_base_rows`` have a match. Only these counts are shuffled.
        """
        base_df = self._read(base_name)
        is_stored = col("stored")
        base_count = col("count")
        has_null_key = isnull(CELL_KEY[0])
        metrics = {
            "row_count": F.count(is_stored),
            "keyless_rows": count_if(is_stored & has_null_key),
            "unmatched_rows": count_if(is_stored & ~has_null_key & base_count.isNull()),
            "base_rows": zeroifnull(F.sum(base_count)),
            "filled_base_rows": zeroifnull(F.sum(when(is_stored, base_count))),
        }

        def compute_coverage(table_name: str) -> DataFrame:
            table = self._attachable(table_name, base_name, _get_join_key(base_df))
            join_key = list(_get_join_key(table))
            feature_keys_df = table.select(*join_key, lit(True).alias("stored")).hint(
                "merge"
            )
            joined_df = (
                base_df.groupBy(*join_key)
                .count()
                .join(feature_keys_df, join_key, "full")
            )
            return joined_df.agg(
                lit(table_name).alias("table_name"), *alias_columns(metrics)
            )

        if not table_names:
            raise ValueError("name at least one table to report on")
        return reduce(
            lambda left, right: left.union(right), map(compute_coverage, table_names)
        )

    def _attachable(
        self, name: str, base_name: str, base_key: Sequence[str]
    ) -> DataFrame:
        table = self._read(name, unique=True)
        if _get_join_key(table) == MONTH_KEY != base_key:
            raise RefusedTableError(
                f"{name} is monthly, but {base_name} has one row per cell"
            )
        return table

    def _put(
        self, name: str, table: DataFrame, axes: Sequence[str], unique: bool = True
    ) -> None:
        """Write a new table version. If ``unique``, reject duplicate keys before committing it."""
        axis_columns = conformed_columns(
            table, {axis: MATRIX[axis] for axis in axes}, name
        )
        keys = _keys(axes)
        feature_columns = (
            quoted(column) for column in table.columns if column.lower() not in axes
        )
        keyed_df = table.select(*axis_columns, *feature_columns).withColumns(keys)
        # Use one task per bucket so that each bucket is written as a single sorted file.
        writer = keyed_df.repartition(self.buckets, *CELL_KEY).write.format("parquet")
        writer.bucketBy(self.buckets, *CELL_KEY).sortBy(*keys)
        layout = {
            "table": f"sunloam_features_{uuid.uuid4().hex}",
            "columns": keyed_df.schema.toNullable().toDDL(),
            "key": list(keys),
            "unique": unique,
        }
        with new_version(self._spark, f"{self._folder}/{name}") as version:
            writer.saveAsTable(layout["table"], path=version.location)
            grouped = (
                self._spark.table(layout["table"])
                .dropna(subset=list(keys))
                .groupBy(*keys)
            )
            example = struct(*(first(axis).alias(axis) for axis in axes)).alias(
                "example"
            )
            key_counts_df = grouped.agg(example, F.count("*").alias("uses"))
            if unique and (duplicate := key_counts_df.filter("uses > 1").first()):
                raise RefusedTableError(
                    f"{name} repeats the key {duplicate.example.asDict()}"
                )
            version.write_json(
                LAYOUT_METADATA_FILE, layout | {"location": version.location}
            )

    def _read(self, name: str, unique: bool = False) -> DataFrame:
        """Read a table through the catalog, registering it first if it is unknown or has moved."""
        version = get_table_folder(self._spark, f"{self._folder}/{name}")
        layout = version.read_json(LAYOUT_METADATA_FILE)
        if layout is None:
            raise FileNotFoundError(
                f"no feature table {name} is stored in {self._folder}"
            )
        if unique and not layout.get("unique", True):
            raise RefusedTableError(f"{name} was stored as a base, and may repeat keys")
        table = layout["table"]
        location = version.location
        if location != layout["location"]:
            table += f"_{zlib.crc32(location.encode()):x}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({layout['columns']}) USING parquet"
            f" CLUSTERED BY ({', '.join(CELL_KEY)}) SORTED BY ({', '.join(layout['key'])})"
            f" INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        return self._spark.table(table)


def _keys(axes: Sequence[str]) -> dict[str, Column]:
    """Build the join key columns, salting rows without coordinates to avoid bucket skew.

    Those rows get a null latitude key, so they never match, and a row hash as their longitude key.
    """
    lat, lon = (
        rint(col(axis) * _KEYS_PER_DEGREE).try_cast("long") for axis in CELL_KEYS
    )
    month = [trunc("time", "month")] if "time" in axes else []
    has_coordinates = lat.isNotNull() & lon.isNotNull()
    salt = xxhash64(struct("*").cast("string"))
    keys = (
        when(has_coordinates, lat),
        when(has_coordinates, lon).otherwise(salt),
        *month,
    )
    return dict(zip(MONTH_KEY, keys))


def _get_join_key(table: DataFrame) -> tuple[str, ...]:
    return MONTH_KEY if MONTH_KEY[-1] in table.columns else CELL_KEY
