"""Pairwise Pearson correlations for wide tables, using pairwise deletion of nulls.

Thousands of aggregate expressions would be too many for one generated plan. Instead, each partition
is reduced with NumPy to centred moments per pair, and Spark merges the partial results (Chan, Golub
and LeVeque 1979).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, sqrt, try_divide, when

from sunloam.functions.columns import array_literal, quoted
from sunloam.functions.stats import clamp, nan_to_null

# One square matrix per statistic. Entry [a, b] describes column a on rows where b is also non-null.
Moments = dict[str, np.ndarray]

_PER_COLUMN_STATS = ("mean", "squares", "least", "most")
_PARTIAL_MOMENTS_SCHEMA = ", ".join(
    [
        "a long, b long, rows double, products double",
        *(f"{name}_{side} double" for name in _PER_COLUMN_STATS for side in "ab"),
    ]
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``row_count`` and ``correlation`` for each column pair.

    ``feature_a`` sorts before ``feature_b``. The correlation is null if the pair has no complete
    rows, or if either column is constant on those rows.
    """
    names = sorted(columns)
    values_df = df.selectExpr(*(f"double({quoted(name)})" for name in names))
    # An all-null row doesn't affect the statistics, but ensures that every pair is in the output.
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(names)
    )
    partial_df = values_df.union(null_row_df).mapInArrow(
        _compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA
    )

    row_count = col("rows")
    pair_window = Window.partitionBy("a", "b")
    mean_offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(row_count * col(f"mean_{side}")).over(pair_window),
            F.sum(row_count).over(pair_window),
        )
        for side in "ab"
    }
    norm_a, norm_b = (
        when(
            F.min(f"least_{side}") < F.max(f"most_{side}"),
            sqrt(
                F.sum(col(f"squares_{side}") + row_count * col(f"offset_{side}") ** 2)
            ),
        )
        for side in "ab"
    )
    co_moment = F.sum(col("products") + row_count * col("offset_a") * col("offset_b"))
    raw_correlation = nan_to_null(try_divide(co_moment, norm_a * norm_b))
    merged_df = (
        partial_df.withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(row_count).cast("long").alias("row_count"),
            raw_correlation.alias("ratio"),
        )
    )
    correlation = when(isnotnull("ratio"), clamp(col("ratio"), -1.0, 1.0))
    names_array = array_literal(names, "string")
    feature_cols = (
        names_array[col(side).cast("int")].alias(f"feature_{side}") for side in "ab"
    )
    return merged_df.select(
        *feature_cols, "row_count", correlation.alias("correlation")
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for batch in batches
    )
    batch_moments = map(_compute_moments, matrices)
    if first := next(batch_moments, None):
        merged = reduce(_merge_moments, batch_moments, first)
        a, b = np.triu_indices(len(merged["rows"]), 1)
        indices = {"a": (a, b), "b": (b, a)}
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                **{name: merged[name][a, b] for name in ("rows", "products")},
                **{
                    f"{name}_{side}": merged[name][indices[side]]
                    for name in _PER_COLUMN_STATS
                    for side in indices
                },
            }
        )


def _compute_moments(values: np.ndarray) -> Moments:
    """Compute pairwise moments for a batch, processing columns with the same null mask together."""
    not_null = ~np.isnan(values)
    columns_by_mask = defaultdict(list)
    for column in np.flatnonzero(not_null.any(axis=0)):
        columns_by_mask[not_null[:, column].tobytes()].append(column)
    num_columns = values.shape[1]
    moments = {
        name: np.zeros((num_columns, num_columns))
        for name in ("rows", "products", *_PER_COLUMN_STATS)
    }
    moments["least"][:], moments["most"][:] = np.inf, -np.inf
    for group in columns_by_mask.values():
        subset = values[not_null[:, group[0]]]
        valid = not_null[not_null[:, group[0]]]
        mean = subset.sum(axis=0, where=valid) / np.maximum(valid.sum(axis=0), 1)
        centred = np.where(valid, subset - mean, 0)
        column_stats = {
            "rows": valid.sum(axis=0),
            "mean": mean,
            "squares": (centred**2).sum(axis=0),
            "least": subset.min(axis=0, where=valid, initial=np.inf),
            "most": subset.max(axis=0, where=valid, initial=-np.inf),
        }
        for name, stat in column_stats.items():
            moments[name][:, group] = stat[:, None]
        # Centred values sum to 0, so the other column can be shifted by any constant near its values.
        shifted = subset[:, group] - np.median(subset[:, group], axis=0)
        moments["products"][:, group] = centred.T @ shifted
    return moments


def _merge_moments(one: Moments, other: Moments) -> Moments:
    row_count = one["rows"] + other["rows"]
    weight = other["rows"] / np.maximum(row_count, 1)
    delta = other["mean"] - one["mean"]
    return {
        "rows": row_count,
        "products": one["products"]
        + other["products"]
        + one["rows"] * weight * delta * delta.T,
        "mean": one["mean"] + weight * delta,
        "squares": one["squares"] + other["squares"] + one["rows"] * weight * delta**2,
        "least": np.minimum(one["least"], other["least"]),
        "most": np.maximum(one["most"], other["most"]),
    }
