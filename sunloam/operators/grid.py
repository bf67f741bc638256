"""Operators on long-format grid tables, keyed by ``time``, ``lat`` and ``lon``."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
)

from sunloam.functions.coordinates import Box
from sunloam.functions.stats import all_not_null
from sunloam.operators.axes import GridAxes
from sunloam.operators.series import CELL_KEYS

GapRule = Literal["cell", "line"]

# Keys of the group that each rule drops when it contains a gap: a cell, or a whole latitude.
_GAP_RULE_KEYS = {"cell": CELL_KEYS, "line": ("lat",)}


def filter_to_box(grid_df: DataFrame, bbox: Box | None) -> DataFrame:
    """Return the rows inside the bounding box, or all rows if it is None."""
    return (
        grid_df if bbox is None else grid_df.filter(bbox.holds(col("lat"), col("lon")))
    )


def regrid(
    grid_df: DataFrame,
    value_col: str,
    axes: GridAxes,
    positions_df: DataFrame | None = None,
) -> DataFrame:
    """Average ``value_col`` onto ``axes``, returning exactly one row per grid position.

    ``row_count`` is the number of input rows at a position, and ``value_count`` the number of those
    with a non-null value. A placeholder row per position is added before aggregating, so averaging
    and densifying share one shuffle. Pass ``positions_df`` to densify only part of the grid.
    """
    position_keys = ("time", "row", "col")
    target_df = (
        axes.positions(grid_df.sparkSession) if positions_df is None else positions_df
    )
    located_df = axes.locate(grid_df).select(
        *position_keys, value_col, lit(True).alias("from_input")
    )
    return (
        located_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(*position_keys)
        .agg(
            avg(value_col).alias(value_col),
            count(value_col).alias("value_count"),
            count("from_input").alias("row_count"),
        )
        .withColumns(axes.coordinates())
    )


def expected_grid_size(
    monthly_df: DataFrame, axes: Sequence[str], value_cols: Sequence[str]
) -> Column:
    """Return a scalar subquery for the product of the lengths of ``axes`` over the whole grid.

    An axis has at most a few thousand distinct values, so each is collected as a set. The subquery
    also references ``value_cols``, which cannot change its result. This lets Spark reuse the shuffle
    that aggregated them; if they were pruned, it would scan the readings a second time.
    """
    size = math.prod(F.size(collect_set(axis)).cast("long") for axis in axes)
    return monthly_df.agg(
        greatest(size, bool_or(all_not_null(value_cols)).cast("long"))
    ).scalar()


def drop_incomplete(
    monthly_df: DataFrame, value_cols: Sequence[str], rule: GapRule
) -> DataFrame:
    """Drop every cell or latitude, depending on ``rule``, that has a null value or a missing row."""
    if rule not in _GAP_RULE_KEYS:
        raise ValueError(f"the gap rule is 'cell' or 'line', not {rule!r}")
    group_keys = _GAP_RULE_KEYS[rule]
    other_axes = [axis for axis in (*CELL_KEYS, "time") if axis not in group_keys]
    group_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*other_axes)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        monthly_df.withColumn(
            "filled_rows", count_if(all_not_null(value_cols)).over(group_window)
        )
        .filter(
            col("filled_rows") == expected_grid_size(monthly_df, other_axes, value_cols)
        )
        .drop("filled_rows")
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, keeping duplicates and recording each row's source in ``label_col``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(lambda left, right: left.unionByName(right), labelled_dfs)
