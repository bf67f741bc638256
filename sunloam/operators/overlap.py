"""Conservative regridding: each source cell is distributed over the target cells that it overlaps.

Weights are areas on the sphere, so each variable's area-weighted total is conserved. Both grids are
regular, so a source cell's few targets are computed arithmetically. The sparse weight matrix is
never materialized or joined, and all sources and targets are handled in a single aggregation.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    sin,
    try_divide,
    when,
)

from sunloam.functions.columns import array_literal
from sunloam.operators.series import CELL_KEYS

# Edges are compared in integer microdegrees, so cells that only touch have exactly zero overlap.
_STEPS_PER_DEGREE = 1_000_000
_POLE_STEPS = 90 * _STEPS_PER_DEGREE

# A row's latitude and longitude, floored to whole degrees.
TILE_KEYS = ("lat_tile", "lon_tile")


class SquareGrid(NamedTuple):
    """A grid of square cells, ``side`` degrees wide, with one row per ``time``, ``lat``, ``lon``."""

    grid: DataFrame
    side: float
    variables: Sequence[str]


def repartition_by_tile(grid_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add the ``TILE_KEYS`` columns and repartition by ``time`` and tile.

    Neighbouring cells share target cells. A partition of whole tiles therefore holds partial
    aggregates for few targets, whereas one of scattered cells would hold several per input row.
    """
    tiled_df = grid_df.withColumns(
        {name: floor(axis) for name, axis in zip(TILE_KEYS, CELL_KEYS)}
    )
    return tiled_df.repartition(num_partitions, "time", *TILE_KEYS)


def regrid_by_area(
    sources: Sequence[SquareGrid], cells_per_degree: Sequence[int]
) -> DataFrame:
    """Regrid the sources onto each target grid, whose centres are multiples of its cell size.

    Returns one row per ``cells_per_degree``, ``time``, ``lat`` and ``lon`` that overlaps a source
    cell with any non-null value. Each variable is an area-weighted mean, and its ``_cover`` column
    is the fraction of the cell covered by non-null values. Longitude doesn't wrap, and cells are
    clipped at the poles. Large sources should first go through ``repartition_by_tile``.
    """
    if not cells_per_degree or min(cells_per_degree) < 1:
        raise ValueError("a target grid has at least one cell per degree")
    resolutions = array_literal(sorted(set(cells_per_degree)), "int")
    variables = list(
        dict.fromkeys(name for source in sources for name in source.variables)
    )
    overlap_dfs = (_compute_overlap_weights(source, resolutions) for source in sources)
    combined_df = reduce(lambda left, right: left.unionByName(right, True), overlap_dfs)
    weight = col("weight")
    resolution = col("cells_per_degree")
    coverages = {
        name: F.sum(when(isnotnull(name), weight).otherwise(0.0)) for name in variables
    }
    weighted_sums = {name: F.sum(weight * col(name)) for name in variables}
    return (
        combined_df.groupBy(resolution, "time", *CELL_KEYS)
        .agg(
            *(
                try_divide(total, coverages[name]).alias(name)
                for name, total in weighted_sums.items()
            ),
            *(coverage.alias(f"{name}_cover") for name, coverage in coverages.items()),
        )
        .withColumns({axis: col(axis) / resolution for axis in CELL_KEYS})
    )


def _compute_overlap_weights(source: SquareGrid, resolutions: Column) -> DataFrame:
    """Return one row per overlapping source and target cell, with target indices in ``lat``/``lon``.

    ``weight`` is the fraction of the target cell's area that the source cell covers.
    """
    half_side = round(source.side * _STEPS_PER_DEGREE / 2)
    # In scaled units, target cell k spans 2k - 1 to 2k + 1 times _STEPS_PER_DEGREE.
    scale = 2 * col("cells_per_degree").cast("long")
    cell_width = 2 * _STEPS_PER_DEGREE
    df = source.grid.dropna(how="all", subset=list(source.variables))
    df = df.withColumn("cells_per_degree", explode(resolutions))
    weight = lit(1.0)
    for axis in CELL_KEYS:
        centre = rint(col(axis) * _STEPS_PER_DEGREE).try_cast("long")
        low, high = centre - half_side, centre + half_side
        if axis == "lat":
            low, high = greatest(low, lit(-_POLE_STEPS)), least(high, lit(_POLE_STEPS))
        df = df.filter(centre.isNotNull() & (low < high))
        df = df.withColumns({f"{axis}_low": low * scale, f"{axis}_high": high * scale})
        low, high = col(f"{axis}_low"), col(f"{axis}_high")
        first, last = (
            floor((edge + _STEPS_PER_DEGREE) / cell_width) for edge in (low, high - 1)
        )
        df = df.withColumn(axis, explode(sequence(first, last)))
        start, end = (
            col(axis) * cell_width + sign * _STEPS_PER_DEGREE for sign in (-1, 1)
        )
        overlap_bounds = greatest(low, start), least(high, end)
        if axis == "lat":
            target_bounds = greatest(start, -_POLE_STEPS * scale), least(
                end, _POLE_STEPS * scale
            )
            weight *= _latitude_band_area(*overlap_bounds, scale) / _latitude_band_area(
                *target_bounds, scale
            )
        else:
            weight *= (overlap_bounds[1] - overlap_bounds[0]) / cell_width
    return df.select(
        "cells_per_degree",
        "time",
        *CELL_KEYS,
        weight.alias("weight"),
        *source.variables,
    )


def _latitude_band_area(south: Column, north: Column, scale: Column) -> Column:
    """Compute ``sin(north) - sin(south)`` as a product, for accuracy on thin bands near a pole."""
    half_radians = math.pi / 360 / _STEPS_PER_DEGREE / scale
    return 2 * cos((north + south) * half_radians) * sin((north - south) * half_radians)
