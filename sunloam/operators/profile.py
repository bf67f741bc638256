"""Table profiling: shapes and null counts. Each profile takes a single pass over its table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    posexplode,
    size,
)

from sunloam.functions.columns import array_literal, quoted
from sunloam.operators.series import CELL_KEYS, GRID_KEYS


def _non_null_count_exprs(df: DataFrame) -> list[str]:
    return [f"count({quoted(name)})" for name in df.columns]


def shape(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row, column and null counts of ``df``."""
    num_columns = len(df.columns)
    # Chained additions nest one level per column, and would overflow a task's stack on wide tables.
    non_null_total = f"aggregate(array({', '.join(_non_null_count_exprs(df))}), 0L, (sum, one) -> sum + one)"
    return [
        count("*").alias("row_count"),
        lit(num_columns).alias("column_count"),
        expr(f"count(*) * {num_columns} - {non_null_total}").alias("null_count"),
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null and non-null counts, and table totals."""
    names, types = (array_literal(values, "string") for values in zip(*df.dtypes))
    non_null_counts = expr(f"array({', '.join(_non_null_count_exprs(df))})").alias(
        "filled"
    )
    return (
        df.agg(non_null_counts, *shape(df))
        .select(
            "row_count",
            "null_count",
            posexplode("filled").alias("index", "non_null_count"),
        )
        .select(
            get(names, "index").alias("column_name"),
            (col("index") + 1).alias("column_no"),
            get(types, "index").alias("type_name"),
            "row_count",
            "non_null_count",
            (col("row_count") - col("non_null_count")).alias("null_count"),
            col("null_count").alias("total_null_count"),
        )
    )


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in order, numbered from 1. Each task emits only its own top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("row_no"), "*")


def grid_profile(grid_df: DataFrame) -> DataFrame:
    """Return a single row with the grid's size, axis lengths and spatial extent.

    An axis has only a few thousand distinct values whatever the row count, so it is collected as a set.
    """
    axis_lengths = {axis: size(collect_set(axis)).cast("long") for axis in GRID_KEYS}
    return grid_df.agg(
        count("*").alias("row_count"),
        *(length.alias(f"{axis}_count") for axis, length in axis_lengths.items()),
        (axis_lengths["lat"] * axis_lengths["lon"]).alias("cell_count"),
        *(
            agg_fn(axis).alias(f"{axis}_{agg_fn.__name__}")
            for axis in CELL_KEYS
            for agg_fn in (F.min, F.max)
        ),
    )
