"""Aggregate over the intervals that contain each point in time, without a range join.

The axis is divided into blocks at every power of two. Each interval has one level at which its
endpoints lie in adjacent blocks, where it splits into a suffix of the first and a prefix of the
second. All segments in a block touch the same boundary, so those containing a point form a prefix
in sort order. A point thus needs one running aggregate per level, however many intervals contain it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    length,
)

from sunloam.functions.columns import array_literal, alias_columns
from sunloam.operators.prefix import Aggregators, running_totals
from sunloam.runtime import checkpoint

# A block is scanned in up to 2**_SLICE_BITS slices, which spreads a hot key over many tasks.
_SLICE_BITS = 6


def aggregate_intervals_at_points(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    aggregators: Aggregators,
) -> DataFrame:
    """Aggregate the intervals containing each distinct key and ``moment`` in ``points_df``.

    ``intervals_df`` has the keys, ``first``, ``last`` and the columns in ``aggregators``. Moments
    are non-negative integers. Both endpoints are inclusive, and an interval that ends before it
    starts is empty. Aggregates are null where no interval contains the point.
    """
    first, last = col("first"), col("last")
    agg_exprs = alias_columns(
        {name: agg_fn(name) for name, agg_fn in aggregators.items()}
    )
    segments_df = checkpoint(
        intervals_df.filter(first <= last)
        .withColumn("level", length(F.bin(first.bitwiseXOR(last))) - 1)
        .withColumn("moment", explode(array_distinct(array(first, last))))
        .withColumns(_block_position_columns())
        .groupBy(*keys, "level", "block", "position")
        .agg(*agg_exprs)
    )
    levels = [row.level for row in segments_df.select("level").distinct().collect()]
    probes_df = (
        points_df.select(*keys, "moment")
        .dropna()
        .distinct()
        .withColumn("level", explode(array_literal(levels or [0], "int")))
        .withColumns(_block_position_columns())
    )
    slice_id = expr(f"position >> greatest(level - {_SLICE_BITS}, 0)")
    # Segments have a null moment, so they sort before the probes at the same position.
    combined_df = segments_df.unionByName(probes_df, allowMissingColumns=True)
    order_by = ["position", "moment"]
    cumulative_df = running_totals(
        combined_df, [*keys, "level", "block"], order_by, slice_id, aggregators
    )
    return (
        cumulative_df.dropna(subset="moment").groupBy(*keys, "moment").agg(*agg_exprs)
    )


def aggregate_intervals_at_few_points(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    aggregators: Aggregators,
) -> DataFrame:
    """Like ``aggregate_intervals_at_points``, for keys with few points. Omits unmatched points.

    Each interval is compared with all the moments of its key. If both inputs are co-partitioned by
    the keys, no shuffle is needed.
    """
    moments_df = points_df.groupBy(*keys).agg(collect_set("moment").alias("moments"))
    return (
        intervals_df.join(moments_df, list(keys))
        .select(
            *keys, "first", "last", *aggregators, explode("moments").alias("moment")
        )
        .filter(col("moment").between(col("first"), col("last")))
        .groupBy(*keys, "moment")
        .agg(
            *alias_columns({name: agg_fn(name) for name, agg_fn in aggregators.items()})
        )
    )


def _block_position_columns() -> dict[str, Column]:
    """Return a moment's block at a level and its position within it, reversed for odd blocks."""
    return {
        "block": expr("moment >> level"),
        "position": expr("(moment ^ -((moment >> level) & 1)) & ((1L << level) - 1)"),
    }
