"""Encode real values as small integers, preserving their order relative to a set of limits."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    zeroifnull,
)

from sunloam.functions.columns import array_literal, quoted
from sunloam.operators.lookup import salted_join
from sunloam.runtime import checkpoint

# Maximum number of limits kept in driver memory. Above this, quantile split points divide the
# limits into blocks.
MAX_SPLIT_POINTS = 8192

# A lookup table keyed by positions is broadcast only if it cannot exceed this row count.
MAX_BROADCAST_ROWS = 500_000


class OrdinalScale:
    """Map values to integer positions that preserve every comparison with a set of limits.

    Each distinct limit has its own position, and all values between two adjacent limits share one.
    Positions are in the range ``[0, size)``.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], max_fences: int = MAX_SPLIT_POINTS
    ):
        # Adding zero normalises -0.0 to 0.0; a binary search would treat them as different.
        values = array(*(col(name) + 0.0 for name in columns))
        limits = df.select(explode(values).alias("limit")).dropna().distinct()
        collected_limits = [row.limit for row in limits.limit(max_fences + 1).collect()]
        self._spark, self._blocks = df.sparkSession, None
        if len(collected_limits) <= max_fences:
            self.size = 2 * len(collected_limits) + 1
            self._fences = {
                *collected_limits,
                *(math.nextafter(limit, math.inf) for limit in collected_limits),
            }
        else:
            limits = checkpoint(limits)
            probabilities = [index / max_fences for index in range(max_fences)]
            self.size = 2 * limits.count() + 1
            self._fences = set(
                limits.approxQuantile("limit", probabilities, 0.5 / max_fences)
            )
            self._blocks = checkpoint(self._blocks_of(limits))

    def positions(self) -> DataFrame:
        """Return one row per ``position`` on the scale."""
        return self._spark.range(self.size).toDF("position")

    def place(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add position columns. ``columns`` maps each output column to its input value column."""
        for position_col, value_col in columns.items():
            df = self._count_fences(df, value_col, position_col)
        return df if self._blocks is None else self._place_in_blocks(df, columns)

    def attach(
        self, df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Left-join a lookup table that is unique on the position columns ``join_keys``."""
        if self._blocks is None and self.size ** len(join_keys) <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(lookup), list(join_keys), "left")
        return salted_join(df, lookup, join_keys, df.columns, "left")

    def _count_fences(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the number of split points at or below ``value_col``, found by binary search."""
        if not self._fences:
            return df.withColumn(output_col, lit(0).cast("long"))
        splits = sorted({-math.inf, *self._fences, math.inf})
        bucketizer = Bucketizer(splits=splits, inputCol="sought", outputCol="fences")
        bucketed = bucketizer.transform(df.withColumn("sought", col(value_col) + 0.0))
        return bucketed.withColumn(output_col, col("fences").cast("long")).drop(
            "sought", "fences"
        )

    def _blocks_of(self, limits: DataFrame) -> DataFrame:
        """Return one row per block, with its limits and the number of limits in earlier blocks."""
        blocks = self._count_fences(limits, "limit", "block").groupBy("block")
        block_sizes = dict(blocks.count().collect())
        offsets = accumulate(
            (block_sizes.get(block, 0) for block in range(len(self._fences))), initial=0
        )
        return blocks.agg(collect_list("limit").alias("block_limits")).withColumn(
            "limits_before",
            array_literal(list(offsets), "bigint")[col("block").cast("int")],
        )

    def _place_in_blocks(
        self, bucketed: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        """Convert block indices to positions by comparing each value with its block's limits."""
        encoded = bucketed = checkpoint(bucketed)
        for position_col, value_col in columns.items():
            blocks = self._blocks.withColumnRenamed("block", position_col)
            num_below = expr(
                f"size(filter(block_limits, one -> one < {quoted(value_col)}))"
            )
            equals_limit = array_contains("block_limits", col(value_col)).cast("int")
            position = zeroifnull(2 * (col("limits_before") + num_below) + equals_limit)
            joined = salted_join(
                encoded, blocks, [position_col], bucketed.columns, "left", bucketed
            )
            encoded = joined.withColumn(position_col, position).select(
                *bucketed.columns
            )
        return checkpoint(encoded)
