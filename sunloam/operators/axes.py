"""Discover the axes of a rectangular grid and map rows to axis indexes.

A long-format table has no array indexes, but they are needed to pair pixels, find neighbours and
fill in missing rows. A single aggregation finds the distinct times, latitudes and longitudes. Their
count scales with the grid's side length rather than its area: a global grid at 0.05 degrees has
10,800 grid lines. The count is checked before the values are collected or broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    get,
    isnotnull,
    lit,
    rint,
    when,
)

from sunloam.functions.columns import array_literal
from sunloam.operators.series import CELL_KEYS

# A row's zero-based indexes on the time, latitude and longitude axes.
POSITION_COLUMNS = ("step", "row", "col")

# Enough for a global grid at 0.005 degrees. More distinct values suggest scattered points instead.
# For finer grids, raise the limit with the session setting, provided the axes fit in memory.
MAX_AXIS_VALUES = 200_000
MAX_AXIS_VALUES_SETTING = "spark.sunloam.maxAxisValues"


class GridLine(NamedTuple):
    """A single latitude or longitude line of a grid.

    ``members`` holds the source coordinates it represents, in ascending order. ``first_observed``
    is the lowest coordinate on the other axis with a non-null value, or infinity if there is none.
    """

    members: tuple[float, ...]
    first_observed: float

    @property
    def centre(self) -> float:
        return sum(self.members) / len(self.members)


@dataclass(frozen=True)
class GridAxes:
    """The time, latitude and longitude axes of a grid, each sorted in ascending order."""

    times: Sequence[datetime]
    lats: Sequence[GridLine]
    lons: Sequence[GridLine]

    @classmethod
    def scan(
        cls, grid_df: DataFrame, value_column: str, max_values: int | None = None
    ) -> "GridAxes":
        """Find the grid's axes and where ``value_column`` is non-null on them, in a single pass."""
        if max_values is None:
            configured_limit = grid_df.sparkSession.conf.get(
                MAX_AXIS_VALUES_SETTING, None
            )
            max_values = int(configured_limit or MAX_AXIS_VALUES)
        is_observed = isnotnull(value_column)
        axis_rows = (
            grid_df.withColumns(
                {f"seen_{axis}": when(is_observed, col(axis)) for axis in CELL_KEYS}
            )
            .groupingSets([["time"], ["lat"], ["lon"]], "time", "lat", "lon")
            .agg(
                F.min("seen_lat").alias("seen_lat"), F.min("seen_lon").alias("seen_lon")
            )
            .limit(max_values + 1)
            .collect()
        )
        if len(axis_rows) > max_values:
            raise ValueError(
                f"not a rectangular grid: over {max_values} distinct axis values; "
                f"if it is one, raise {MAX_AXIS_VALUES_SETTING}"
            )

        def build_lines(axis: str, observed_column: str) -> list[GridLine]:
            return sorted(
                GridLine(
                    (row[axis],),
                    math.inf if row[observed_column] is None else row[observed_column],
                )
                for row in axis_rows
                if row[axis] is not None
            )

        times = sorted(row.time for row in axis_rows if row.time is not None)
        return cls(
            times, build_lines("lat", "seen_lon"), build_lines("lon", "seen_lat")
        )

    @classmethod
    def from_note(cls, serialised: Sequence[Any]) -> "GridAxes":
        """Deserialise axes from the output of ``as_note``."""
        times, *axes = serialised
        lats, lons = (
            [
                GridLine(tuple(members), first_observed)
                for members, first_observed in axis
            ]
            for axis in axes
        )
        return cls(list(map(datetime.fromisoformat, times)), lats, lons)

    def as_note(self) -> Sequence[Any]:
        """Return the axes as JSON-serialisable values."""
        return [time.isoformat() for time in self.times], self.lats, self.lons

    def merged(self, other: "GridAxes") -> "GridAxes":
        """Merge two sets of axes, equivalent to scanning the union of both grids."""

        def merge_lines(*lines: GridLine) -> list[GridLine]:
            descending_lines = sorted(lines, reverse=True)
            return sorted(map(GridLine._make, dict(descending_lines).items()))

        times = sorted({*self.times, *other.times})
        return GridAxes(
            times,
            merge_lines(*self.lats, *other.lats),
            merge_lines(*self.lons, *other.lons),
        )

    def has_lines_of(self, other: "GridAxes") -> bool:
        """Return whether both grids have the same times and lines, ignoring ``first_observed``."""
        self_coords, other_coords = (
            [[line.members for line in axis] for axis in (axes.lats, axes.lons)]
            for axes in (self, other)
        )
        return self_coords == other_coords and list(self.times) == list(other.times)

    def coarsened(self, lat_factor: int, lon_factor: int) -> "GridAxes":
        """Merge consecutive lines into blocks in ascending order, dropping a partial last block."""
        return GridAxes(
            self.times, _blocks(self.lats, lat_factor), _blocks(self.lons, lon_factor)
        )

    @property
    def observed_lats(self) -> list[bool]:
        """For each latitude, whether any of its cells has a non-null value at any time."""
        return _flag_observed_lines(self.lats, self.lons)

    @property
    def observed_lons(self) -> list[bool]:
        """For each longitude, whether any of its cells has a non-null value at any time."""
        return _flag_observed_lines(self.lons, self.lats)

    @property
    def footprint(self) -> tuple[range, range]:
        """The row and column index ranges of the bounding box of all observed cells."""
        return _observed_index_range(self.observed_lats), _observed_index_range(
            self.observed_lons
        )

    def cropped(self) -> "GridAxes":
        """Crop the axes to the footprint, removing empty borders but keeping interior gaps."""
        rows, cols = self.footprint
        return replace(
            self, lats=[self.lats[i] for i in rows], lons=[self.lons[i] for i in cols]
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """Generate every ``time``, ``row`` and ``col`` combination in parallel from a range."""
        num_steps = len(self.times)
        num_cols = len(self.lons)
        indexes_df = spark.range(num_steps * len(self.lats) * num_cols).selectExpr(
            f"int(id % {num_steps or 1}) AS step",
            f"int(id div {num_steps * num_cols or 1}) AS row",
            f"int(id div {num_steps or 1} % {num_cols or 1}) AS col",
        )
        return indexes_df.select(
            get(self._time_axis(), "step").alias("time"), "row", "col"
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return every grid position with its coordinates."""
        return self.positions(spark).withColumns(self.coordinates())

    def locate(self, grid_df: DataFrame) -> DataFrame:
        """Add ``row`` and ``col`` indexes to the scanned grid, dropping rows on trimmed lines."""
        return _with_axis_position(
            _with_axis_position(grid_df, self.lats, "lat", "row"),
            self.lons,
            "lon",
            "col",
        )

    def coordinates(self) -> dict[str, Column]:
        """Return ``lat``, ``lon`` and ``step`` expressions based on ``row``, ``col`` and ``time``."""
        return {
            "lat": get(
                array_literal([line.centre for line in self.lats], "double"), "row"
            ),
            "lon": get(
                array_literal([line.centre for line in self.lons], "double"), "col"
            ),
            "step": (array_position(self._time_axis(), col("time")) - 1).cast("int"),
        }

    def _time_axis(self) -> Column:
        return array_literal([time.isoformat() for time in self.times], "timestamp_ntz")


def _with_axis_position(
    grid_df: DataFrame, lines: Sequence[GridLine], axis: str, index_column: str
) -> DataFrame:
    """Add the axis index, using arithmetic for evenly spaced axes and a broadcast join otherwise."""
    if not lines:
        return grid_df.limit(0).withColumn(index_column, lit(0))
    coords = [coord for line in lines for coord in line.members]
    first = coords[0]
    last = coords[-1]
    coords_per_line = len(lines[0].members)
    in_range_df = grid_df.filter(col(axis).between(first, last))
    spacing = (last - first) / (len(coords) - 1) if last > first else 1.0
    if all(
        round((coord - first) / spacing) == index for index, coord in enumerate(coords)
    ):
        coord_index = rint((col(axis) - first) / spacing)
        return in_range_df.withColumn(
            index_column, (coord_index / coords_per_line).cast("int")
        )
    lookup_table = pa.table(
        {axis: coords, index_column: [i // coords_per_line for i in range(len(coords))]}
    )
    lookup_df = grid_df.sparkSession.createDataFrame(
        lookup_table, f"{axis} double, {index_column} int"
    )
    return in_range_df.join(broadcast(lookup_df), axis)


def _blocks(lines: Sequence[GridLine], size: int) -> list[GridLine]:
    if size < 1:
        raise ValueError(f"a block needs at least one line, not {size}")
    blocks = (
        lines[start : start + size] for start in range(0, len(lines) - size + 1, size)
    )
    return [
        GridLine(
            tuple(coord for line in block for coord in line.members),
            min(line.first_observed for line in block),
        )
        for block in blocks
    ]


def _flag_observed_lines(
    lines: Sequence[GridLine], other_axis: Sequence[GridLine]
) -> list[bool]:
    # Ignore values on lines that coarsening trimmed from the end of the other axis.
    max_coord = other_axis[-1].members[-1] if other_axis else -math.inf
    return [line.first_observed <= max_coord for line in lines]


def _observed_index_range(observed_flags: Sequence[bool]) -> range:
    indexes = [index for index, is_observed in enumerate(observed_flags) if is_observed]
    return range(indexes[0], indexes[-1] + 1) if indexes else range(0)
