"""Incremental table updates that handle late-arriving, duplicate and revised data.

Each table tracks the input files it has processed, so rows may arrive out of order. Every merge
rule is associative and commutative, so the order of batches does not matter either.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    last_day,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sunloam.functions.columns import alias_columns
from sunloam.functions.dates import timestamp_ntz_literal, month_index
from sunloam.operators.series import CELL_KEYS, GRID_KEYS
from sunloam.runtime import GROUPED_ROWS_PER_TASK, SORTED_ROWS_PER_TASK, get_parallelism
from sunloam.sources.archive import TableSnapshot, create_file_table
from sunloam.sources.inputs import LAND_AXES
from sunloam.sources.schemas import LAND_VARIABLES
from sunloam.sources.tiles import unpack_tile_pixels
from sunloam.sources.versioned import Delivery, VersionedTable

# Partition column for stored readings: the last day of the reading's month.
MONTH = "month"

_READING_KEY = ("valid_time", "latitude", "longitude", "number")
_READING_COLUMNS = (*_READING_KEY, *LAND_VARIABLES, "received_at")
_READING_RANK_COLUMNS = ("received_at", *LAND_VARIABLES)

MergeFn = Callable[[VersionedTable, Delivery, DataFrame], None]


def merge_new_records(
    table: VersionedTable,
    merge_fn: MergeFn,
    archive: TableSnapshot,
    before: datetime | None = None,
    traced: bool = False,
    afresh: bool = False,
) -> None:
    """Merge the archive's unprocessed rows into the table as a single batch.

    With ``before``, only rows received earlier are merged. The batch metadata records a watermark
    per file, so an interrupted or repeated run neither skips nor duplicates rows. With ``traced``,
    ``merge_fn`` also receives each row's source ``file``. With ``afresh``, the batch replaces all
    existing data.
    """
    processed = {} if afresh else table.sources()
    limit = before or datetime.max
    read_files = archive.traced_rows if traced else archive.rows
    pending_by_watermark = defaultdict(list)
    for file in archive.files:
        watermark = (
            datetime.fromisoformat(processed[file]["before"])
            if file in processed
            else datetime.min
        )
        if watermark < limit:
            pending_by_watermark[watermark].append(file)
    if table.deliveries() and not pending_by_watermark and not afresh:
        return
    rows = read_files(pending_by_watermark[datetime.min])
    sources = {}
    for watermark, files in pending_by_watermark.items():
        if watermark > datetime.min:
            rows = rows.union(read_files(files).filter(~received_before(watermark)))
        sources |= {
            file: {**processed.get(file, {}), "before": limit.isoformat()}
            for file in files
        }
    delivery = Delivery(f"arrivals {len(table.deliveries()) + 1}", sources, afresh)
    merge_fn(table, delivery, rows.filter(received_before(before)) if before else rows)


def received_before(limit: datetime) -> Column:
    """Return whether ``received_at`` is before ``limit``. A null timestamp evaluates to false."""
    return isnotnull("received_at") & (
        col("received_at") < timestamp_ntz_literal(limit)
    )


def get_top_row_per_key(
    rows: DataFrame, key: Sequence[str], rank_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ordered by ``rank_by`` descending with nulls last.

    Each task keeps only its local top row per key.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, rank_by))
    return (
        rows.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def latest_readings(readings: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Return the latest version of every reading. A null ensemble member is treated as member 0.

    With ``rows_per_task``, the rows are counted eagerly and sorted only after repartitioning.
    """
    if rows_per_task:
        return _deduplicate_by_month(readings, rows_per_task).drop(MONTH)
    return get_top_row_per_key(_versions(readings), _READING_KEY, _READING_RANK_COLUMNS)


def _versions(readings: DataFrame) -> DataFrame:
    return readings.fillna(0, "number").select(*_READING_COLUMNS)


def _deduplicate_by_month(readings: DataFrame, rows_per_task: int) -> DataFrame:
    """Return the latest versions, sorted by ``MONTH`` in partitions of up to ~``rows_per_task``.

    Each month is split into equal buckets by cell and ensemble member, and the buckets are assigned
    to partitions round-robin. Hash partitioning would cause skew: several buckets of a large month
    would land in one partition while others stayed empty.
    """
    num_buckets = max(math.ceil(readings.count() / rows_per_task), 1)
    num_partitions = max(num_buckets, get_parallelism(readings))
    time_key, *series_keys = _READING_KEY
    month = zeroifnull(month_index(col(time_key))).cast("long")
    bucket_id = month * num_buckets + pmod(xxhash64(*series_keys), num_buckets)
    partition_columns = {
        MONTH: last_day(time_key),
        "task": pmod(bucket_id, num_partitions).cast("int"),
    }
    partitioned_df = (
        _versions(readings)
        .withColumns(partition_columns)
        .repartitionById(num_partitions, "task")
    )
    return get_top_row_per_key(
        partitioned_df,
        [*partition_columns, *series_keys, time_key],
        _READING_RANK_COLUMNS,
    ).drop("task")


def merge_land_readings(
    table: VersionedTable, delivery: Delivery, readings: DataFrame
) -> None:
    """Append new and revised readings without rewriting existing data.

    A single shuffle and sort covers both deduplication and the write partitioned by month. Large
    batches are bucketed within each month by cell and ensemble member; small batches produce one
    file per month.
    """
    latest_df = _deduplicate_by_month(readings, SORTED_ROWS_PER_TASK)
    table.append(delivery, latest_df, [MONTH], rebalance=False)


def upsert_land_readings(
    table: VersionedTable, archive: TableSnapshot, before: datetime | None
) -> None:
    """Upsert the archive's new readings into the table.

    Rows from a file corrected in place might not outrank the old ones, so this triggers a rebuild.
    The rebuild is skipped if files have also expired, as their readings exist only in the table.
    """
    afresh = archive.only_rewrote(table.sources())
    merge_new_records(table, merge_land_readings, archive, before, afresh=afresh)


def read_land_readings(table: VersionedTable) -> DataFrame:
    """Read the latest stored version of every reading.

    Each batch is already deduplicated, so ranking rows before the shuffle would sort entire files
    while removing almost nothing.
    """
    return latest_readings(table.read(), GROUPED_ROWS_PER_TASK)


def average_duplicate_pixels(pixels: DataFrame) -> DataFrame:
    """Average duplicate pixels in the base light grid, with null tile metadata columns."""
    return pixels.groupBy(*GRID_KEYS).agg(
        avg("par").alias("par"),
        lit(None).cast("long").alias("tile_id"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
    )


def _get_observed_pixels(light_tiles: DataFrame) -> DataFrame:
    observed_df = unpack_tile_pixels(light_tiles).filter(isnotnull("par"))
    return observed_df.select(*GRID_KEYS, "par", "tile_id", "received_at")


def get_latest_pixels(rows: DataFrame) -> DataFrame:
    """Return each pixel's value from its latest tile, falling back to the base grid."""
    return get_top_row_per_key(rows, GRID_KEYS, ("received_at", "tile_id"))


def current_light(pixels: DataFrame, light_tiles: DataFrame) -> DataFrame:
    """Return the light table as it would be after merging these tiles, without writing anything."""
    return get_latest_pixels(
        average_duplicate_pixels(pixels).union(_get_observed_pixels(light_tiles))
    )


def merge_light_grid(table: VersionedTable, grid: TableSnapshot) -> None:
    """Merge the base light grid if it is new or its files changed. Stored tiles take precedence."""
    sources = table.sources() | {"light grid": sorted(grid.files)}
    deliveries = table.deliveries()
    if sources != table.sources():
        rows = average_duplicate_pixels(grid.rows(grid.files))
        if deliveries:
            rows = get_latest_pixels(
                rows.union(table.read().filter(isnotnull("tile_id")))
            )
        table.append(Delivery(f"light grid {len(deliveries) + 1}", sources, True), rows)


def merge_light_tiles(
    table: VersionedTable, delivery: Delivery, light_tiles: DataFrame
) -> None:
    """Upsert the tiles' non-null pixels into the light table."""
    table.append(delivery, get_latest_pixels(_get_observed_pixels(light_tiles)))


def read_light(table: VersionedTable) -> DataFrame:
    """Read the latest stored value of every pixel."""
    return get_latest_pixels(table.read()).drop("received_at")


def _partial_aggregates(cut: datetime | None = None) -> dict[str, Column]:
    return {
        **{f"{name}_sum": F.sum(name) for name in LAND_VARIABLES},
        **{f"{name}_count": count(name) for name in LAND_VARIABLES},
        "row_count": count("*"),
        "first_load_count": count_if(received_before(cut) if cut else lit(False)),
    }


def merge_monthly_sums(
    table: VersionedTable,
    delivery: Delivery,
    readings: DataFrame,
    cut: datetime | None = None,
    also_by: Sequence[str] = (),
) -> None:
    """Append partial sums and counts per cell and month, to avoid rereading the raw readings.

    Readings received before the cutoff ``cut`` are also counted separately as the initial load.
    """
    month = last_day("time").cast("timestamp_ntz").alias("time")
    grouped = readings.withColumnsRenamed(LAND_AXES).groupBy(
        month, *CELL_KEYS, *also_by
    )
    table.append(delivery, grouped.agg(*alias_columns(_partial_aggregates(cut))))


def refresh_monthly_means(
    table: VersionedTable,
    archive: TableSnapshot,
    cut: datetime,
    keep_expired: bool = False,
) -> DataFrame:
    """Merge the archive's new files, rows before ``cut`` first, and return means over all files.

    Sums are stored per file, so a file's previous contribution is retracted when it is corrected,
    extended or compacted into another. With ``keep_expired``, a deleted file is still counted
    unless another file replaces it at the same path. Do not use this with a compacted archive.
    """
    merge_fn = partial(merge_monthly_sums, cut=cut, also_by=["file"])
    merge_new_records(table, merge_fn, archive, before=cut, traced=True)
    merge_new_records(table, merge_fn, archive, traced=True)
    processed_files, active_files = list(table.sources()), archive.files
    if keep_expired:
        active_files = set(
            {
                TableSnapshot.path_of(file): file
                for file in [*processed_files, *active_files]
            }.values()
        )
    retracted_df = create_file_table(
        table.spark, file=[file for file in processed_files if file not in active_files]
    )
    return compute_means_from_sums(table.read().join(retracted_df, "file", "left_anti"))


def compute_means_from_sums(sums: DataFrame) -> DataFrame:
    """Compute monthly means. ``refresh_action`` shows how each changed since the initial load."""
    mean_columns = {
        name: try_divide(f"{name}_sum", f"{name}_count") for name in LAND_VARIABLES
    }
    action = (
        when(col("first_load_count") == col("row_count"), "unchanged")
        .when(col("first_load_count") == 0, "inserted")
        .otherwise("updated")
    )
    totals_df = sums.groupBy(*GRID_KEYS).agg(
        *alias_columns({name: F.sum(name) for name in _partial_aggregates()})
    )
    return totals_df.select(
        *GRID_KEYS,
        *alias_columns(mean_columns),
        "row_count",
        action.alias("refresh_action"),
    )
