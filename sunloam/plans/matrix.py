"""Build the agro-climate matrix by joining solar and climate features on cell and month."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from sunloam.functions.coordinates import tenths_half_even, tenths_half_up
from sunloam.functions.dates import (
    timestamp_ntz_literal,
    month_index,
    month_start,
    shift_days,
)
from sunloam.operators.series import CELL_KEYS, GRID_KEYS, backfill, run_id
from sunloam.plans.climate import (
    GRADIENT_COLUMNS,
    build_climate_table,
    monthly_features,
    monthly_means,
)
from sunloam.plans.solar import compute_daily_light, build_solar_table
from sunloam.runtime import run_concurrently
from sunloam.sources.schemas import CLIMATE_FEATURES, MATRIX

_ROUNDING_FUNCTIONS = {"half_even": tenths_half_even, "half_up": tenths_half_up}
_CELL_JOIN_KEYS = ("lat_tenths", "lon_tenths")
_HASHED_CELL_KEYS = ("cell_hash", *CELL_KEYS)


@dataclass(frozen=True)
class JoinSpec:
    """Defines the join keys for the solar and climate tables.

    Climate rows are timestamped on the last day of the month and solar rows on the first.
    ``next_month`` shifts climate forward one day, so each solar month joins to the previous month's
    climate; ``same_month`` joins on calendar month. ``ties`` is the mode for rounding coordinates
    to tenths of a degree. Solar rows before ``start`` are excluded.
    """

    months: Literal["next_month", "same_month"]
    ties: Literal["half_even", "half_up"]
    start: date | None = None

    def __post_init__(self) -> None:
        if (
            self.months not in ("next_month", "same_month")
            or self.ties not in _ROUNDING_FUNCTIONS
        ):
            raise ValueError(f"unknown choice in {self}")

    @property
    def has_unique_keys(self) -> bool:
        """Whether cells a tenth of a degree apart are guaranteed distinct join keys."""
        return self.ties == "half_up"

    def solar_keys(self) -> dict[str, Column]:
        return self._keys(col("time"))

    def climate_keys(self) -> dict[str, Column]:
        time = col("time")
        return self._keys(shift_days(time, 1) if self.months == "next_month" else time)

    def in_period(self) -> Column:
        if self.start is None:
            return lit(True)
        return col("time") >= timestamp_ntz_literal(self.start)

    def _keys(self, time: Column) -> dict[str, Column]:
        rounded_coords = {
            axis: _ROUNDING_FUNCTIONS[self.ties](col(axis)) / 10 for axis in CELL_KEYS
        }
        return {
            "time": month_start(time) if self.months == "same_month" else time,
            **rounded_coords,
        }


# The established join. It drops one month, and adjacent solar cells can round to the same key.
SHIFTED_JOIN = JoinSpec("next_month", "half_even", date(2025, 1, 31))

# Keeps every month and gives every cell a unique key.
ALIGNED_JOIN = JoinSpec("same_month", "half_up")

# Columns whose old and new values are included in the change report.
REPORT_COLUMNS = (
    "DLI_value",
    "Temp",
    "SWVL2",
    "Joint_Suitability_Flag",
    "Mean_Annual_DLI",
    "GDD_Annual",
)


def shifted_join_for_year(year: int | None) -> JoinSpec:
    """Return ``SHIFTED_JOIN`` with its start date moved to ``year``, if given."""
    return replace(
        SHIFTED_JOIN,
        start=SHIFTED_JOIN.start.replace(year=year or SHIFTED_JOIN.start.year),
    )


def join_solar_climate(
    solar: DataFrame, climate: DataFrame, join_spec: JoinSpec, by_cell: bool = False
) -> DataFrame:
    """Inner join the solar and climate tables on the keys defined by ``join_spec``.

    With ``by_cell``, each cell is joined within one partition, latest month first. The result then
    also includes the partition key ``cell_hash`` and the sort key ``age``.
    """
    keyed_solar = solar.withColumns(join_spec.solar_keys()).filter(
        join_spec.in_period()
    )
    # For a nullable join key, Spark pushes a not-null filter down to the land scan. That would
    # prevent reuse of the scan by the month count that identifies complete cells.
    non_null_keys = {axis: coalesce(axis, lit(math.inf)) for axis in CELL_KEYS}
    keyed_climate = climate.withColumns(join_spec.climate_keys()).withColumns(
        non_null_keys
    )
    if by_cell:
        return _repartition_by_cell(keyed_solar).join(
            _repartition_by_cell(keyed_climate), [*_HASHED_CELL_KEYS, "age", "time"]
        )
    return keyed_solar.join(keyed_climate, list(GRID_KEYS))


def _repartition_by_cell(df: DataFrame) -> DataFrame:
    """Repartition by cell into ``spark.sql.shuffle.partitions`` partitions.

    A join preserves partitioning by id, whereas hash-partitioned input would be reshuffled on the
    full join key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_columns = {"cell_hash": F.hash(*CELL_KEYS), "age": -month_index(col("time"))}
    return df.withColumns(key_columns).repartitionById(num_partitions, "cell_hash")


def fill_gradients(
    joined: DataFrame, cell_keys: Sequence[str] = CELL_KEYS, age_col: str | None = None
) -> DataFrame:
    """Backfill null climate gradients, such as those of a cell's first month, from the next month."""
    backfilled = {
        name: backfill(col(name), cell_keys, age_col) for name in GRADIENT_COLUMNS
    }
    return joined.withColumns(backfilled).select(*MATRIX)


def fill_and_sort(joined: DataFrame) -> DataFrame:
    """Backfill the gradients and sort by latitude, longitude and time in a single shuffle.

    Range partitioning uses integer tenths of a degree, because a window partitioned by doubles
    would trigger an extra hash shuffle.
    """
    return fill_gradients(
        _repartition_by_coordinate_range(joined), _CELL_JOIN_KEYS
    ).sortWithinPartitions(*CELL_KEYS, "time")


def sort_merge_align(
    solar: DataFrame, climate: DataFrame, join_spec: JoinSpec
) -> DataFrame:
    """Do the work of ``join_solar_climate`` and ``fill_and_sort`` in one shuffle, for unique keys.

    The tables are unioned, range partitioned and sorted so that each solar row is followed by its
    climate row. The query fails if a matched month and cell has a duplicate in either table.
    """
    climate_columns = [name for name in CLIMATE_FEATURES if name not in GRID_KEYS]
    keyed_solar = solar.withColumns(join_spec.solar_keys()).filter(
        join_spec.in_period()
    )
    climate_struct = struct(*climate_columns).alias("land")
    keyed_climate = climate.withColumns(join_spec.climate_keys()).select(
        *GRID_KEYS, climate_struct
    )
    cell_window = Window.partitionBy(*_CELL_JOIN_KEYS).orderBy(desc("time"), "is_land")
    matches_prev, matches_next, matches_second_next = (
        lead("time", offset).over(cell_window).eqNullSafe(col("time"))
        for offset in (-1, 1, 2)
    )
    matched_climate = when(
        matches_next & ~col("is_land"), lead("land").over(cell_window)
    )
    merged = (
        _repartition_by_coordinate_range(
            keyed_solar.unionByName(keyed_climate, allowMissingColumns=True)
        )
        .withColumn("is_land", isnotnull("land"))
        .withColumns(
            {"land": matched_climate, "more": matches_prev | matches_second_next}
        )
    )
    error_message = concat_ws(
        " ", lit("the matrix repeats the month and cell"), *GRID_KEYS
    )
    is_matched = when(
        isnotnull("land"), assert_true(~col("more"), error_message).isNull()
    )
    joined = merged.filter(is_matched).select("*", "land.*")
    return fill_gradients(joined, _CELL_JOIN_KEYS).sortWithinPartitions(
        *CELL_KEYS, "time"
    )


def _repartition_by_coordinate_range(df: DataFrame) -> DataFrame:
    range_keys = {
        name: tenths_half_even(col(axis))
        for name, axis in zip(_CELL_JOIN_KEYS, CELL_KEYS)
    }
    return df.withColumns(range_keys).repartitionByRange(*range_keys)


def build_full_extent_tables(pixels: DataFrame, readings: DataFrame) -> list[DataFrame]:
    """Build the solar and climate feature tables over the full extent of their grids."""
    return run_concurrently(
        pixels.sparkSession,
        lambda: build_solar_table(compute_daily_light(pixels)),
        lambda: build_climate_table(monthly_features(monthly_means(readings))),
    )


def build_aligned_matrix(
    pixels: DataFrame, readings: DataFrame, by_cell: bool = False
) -> DataFrame:
    """Build the aligned matrix as a lazy plan, so Spark can prune the columns a query does not use.

    ``by_cell`` returns the same rows, but the join and gradient backfill share one shuffle and one
    sort. This only helps if the gradients are read, since the backfill is otherwise pruned.
    """
    joined = join_solar_climate(
        *build_full_extent_tables(pixels, readings), ALIGNED_JOIN, by_cell
    )
    return (
        fill_gradients(joined, _HASHED_CELL_KEYS, "age")
        if by_cell
        else fill_gradients(joined)
    )


def diff_matrices(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the refresh action and old and new values for each month and cell in either matrix."""
    before, after = (
        matrix.select(*GRID_KEYS, struct(*REPORT_COLUMNS).alias(version))
        for matrix, version in ((old, "old"), (new, "new"))
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    value_columns = (
        col(version)[name].alias(f"{version}_{name}")
        for name in REPORT_COLUMNS
        for version in ("old", "new")
    )
    joined = before.join(after, list(GRID_KEYS), "full")
    return joined.select(*GRID_KEYS, action.alias("refresh_action"), *value_columns)


def audit_join_keys(
    solar: DataFrame, climate: DataFrame, join_spec: JoinSpec = SHIFTED_JOIN
) -> DataFrame:
    """Count joined rows, unmatched rows and duplicate solar keys per month, from per-key counts."""

    def select_join_keys(
        df: DataFrame, key_columns: dict[str, Column], is_solar: bool
    ) -> DataFrame:
        return df.withColumns(key_columns).select(
            *GRID_KEYS, lit(is_solar).alias("is_solar")
        )

    key_counts = (
        select_join_keys(solar, join_spec.solar_keys(), True)
        .union(select_join_keys(climate, join_spec.climate_keys(), False))
        .groupBy(*GRID_KEYS)
        .agg(
            count_if("is_solar").alias("solar"),
            count_if(~col("is_solar")).alias("climate"),
        )
    )
    solar_rows = col("solar")
    climate_rows = col("climate")
    joined_rows = when(join_spec.in_period(), solar_rows * climate_rows).otherwise(0)
    return key_counts.groupBy("time").agg(
        F.sum(solar_rows).alias("solar_rows"),
        F.sum(climate_rows).alias("climate_rows"),
        F.sum(joined_rows).alias("joined_rows"),
        F.sum(when(joined_rows == 0, solar_rows).otherwise(0)).alias(
            "unmatched_solar_rows"
        ),
        F.sum(when(joined_rows == 0, climate_rows).otherwise(0)).alias(
            "unmatched_climate_rows"
        ),
        count_if(solar_rows > 1).alias("repeated_solar_keys"),
    )


def growing_windows(aligned_matrix: DataFrame) -> DataFrame:
    """Find each cell's longest run of months with suitable temperature, moisture and light."""
    is_suitable = (col("Joint_Suitability_Flag") == 1) & (col("Suitable_Mid") == 1)
    suitable_time = when(isnotnull("run"), col("time"))
    runs = (
        aligned_matrix.withColumn("run", run_id(is_suitable))
        .groupBy(*CELL_KEYS, "run")
        .agg(
            count("run").alias("months"),
            F.min(suitable_time).alias("first_time"),
            F.max(suitable_time).alias("last_time"),
        )
    )
    longest_run = F.min(struct(-col("months"), "first_time", "last_time"))
    return runs.groupBy(*CELL_KEYS).agg(
        F.sum("months").alias("suitable_months"),
        F.max("months").alias("window_months"),
        longest_run["first_time"].alias("first_time"),
        longest_run["last_time"].alias("last_time"),
    )
