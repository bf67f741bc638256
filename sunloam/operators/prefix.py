"""Distributed running aggregates (prefix scans) for sequences that are too long for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, lit, shiftright, xxhash64

from sunloam.functions.columns import alias_columns

# Maps each column to an aggregate that can also merge its own partial results: sum, min or max.
Aggregators = Mapping[str, Callable[[str], Column]]

_SHUFFLE_SLICE_BITS = 12


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_id: Column,
    aggregators: Aggregators,
) -> DataFrame:
    """Replace each column in ``aggregators`` with its inclusive running aggregate per key.

    ``slice_id`` must be non-decreasing along ``order_by``, and should have at most a few thousand
    distinct values. Each slice is scanned independently, starting from a carry-in row that holds
    the aggregate of all preceding slices.
    """
    sliced_df = df.withColumn("_slice", slice_id)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            *alias_columns({name: agg_fn(name) for name, agg_fn in aggregators.items()})
        )
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregators.items()
            }
        )
        .withColumn("_carried", lit(True))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        desc("_carried"), *order_by
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregators.items()
            }
        )
        .filter(isnull("_carried"))
        .drop("_slice", "_carried")
    )


def with_random_row_number(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1, in a pseudorandom order determined only by keys and seed."""
    hashed_df = df.withColumns(
        {"_draw": xxhash64(lit(seed), *keys, *row_key), output_col: lit(1)}
    )
    slice_id = shiftright("_draw", 64 - _SHUFFLE_SLICE_BITS)
    return running_totals(
        hashed_df, keys, ["_draw", *row_key], slice_id, {output_col: F.sum}
    ).drop("_draw")
