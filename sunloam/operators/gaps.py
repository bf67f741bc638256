"""Iterative gap filling for a dense grid, from the edges of each gap inward, in a single shuffle.

After ``n`` passes a cell depends only on cells at most ``n`` steps away. Each tile is therefore
shuffled together with a halo of that width, and all passes run locally in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, greatest, lit, sequence
from pyspark.sql.types import IntegerType, StructType

TILE_SIDE = 256


def fill_from_neighbours(
    grid_df: DataFrame,
    value_col: str,
    num_passes: int,
    fill_pass_col: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """In each pass, fill nulls in ``value_col`` with the mean of their non-null edge neighbours.

    ``grid_df`` has one row per ``time``, ``row`` and ``col``. The added column ``fill_pass_col`` is
    0 for an observed value, the pass number for a filled one, and null for one still missing.
    """
    columns = grid_df.columns

    def explode_tile_indices(axis: str) -> Column:
        first, last = (
            floor((F.col(axis) + offset) / tile_side)
            for offset in (-num_passes, num_passes)
        )
        return explode(sequence(greatest(first, lit(0)), last))

    def fill_tile(tile: pa.Table) -> pa.Table:
        row = tile["row"].to_numpy()
        col = tile["col"].to_numpy()
        indices = (row - row.min(), col - col.min())
        values = np.full((indices[0].max() + 1, indices[1].max() + 1), np.nan)
        values[indices] = tile[value_col].to_numpy()
        fill_pass = _fill_in_place(values, num_passes)[indices]
        in_tile = (row // tile_side == tile["tile_row"][0].as_py()) & (
            col // tile_side == tile["tile_col"][0].as_py()
        )
        return pa.table(
            {
                **{name: tile[name] for name in columns},
                value_col: pa.array(values[indices], mask=fill_pass < 0),
                fill_pass_col: pa.array(fill_pass, mask=fill_pass < 0),
            }
        ).filter(in_tile)

    return (
        grid_df.withColumn("tile_row", explode_tile_indices("row"))
        .withColumn("tile_col", explode_tile_indices("col"))
        .groupBy("time", "tile_row", "tile_col")
        .applyInArrow(
            fill_tile,
            StructType(grid_df.schema.fields[:]).add(fill_pass_col, IntegerType()),
        )
    )


def _fill_in_place(values: np.ndarray, num_passes: int) -> np.ndarray:
    """Fill ``values`` in place and return each cell's pass number: 0 if observed, -1 if unfilled."""

    def sum_neighbours(array: np.ndarray) -> np.ndarray:
        padded = np.pad(array, 1)
        return (
            padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
        )

    fill_pass = np.where(np.isnan(values), -1, 0).astype(np.int32)
    for pass_number in range(1, num_passes + 1):
        has_value = fill_pass >= 0
        neighbour_counts = sum_neighbours(has_value.astype(np.int8))
        fillable = ~has_value & (neighbour_counts > 0)
        if not fillable.any():
            break
        values[fillable] = (
            sum_neighbours(np.where(has_value, values, 0.0))[fillable]
            / neighbour_counts[fillable]
        )
        fill_pass[fillable] = pass_number
    return fill_pass
