"""Permutation importance: the increase in a fitted model's error when a feature is permuted.

Unlike gain-based importance, it is measured on held-out data, so it does not reward a feature just
for having many candidate split points. Correlated features can mask each other's importance, so
they can also be permuted together as a group.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, expr, lit, sequence, struct

from sunloam.functions.columns import quoted
from sunloam.operators.prefix import with_random_row_number
from sunloam.runtime import checkpoint, get_parallelism

# Keep partitions small, because each row expands to one prediction per feature.
_ROWS_PER_TASK = 50_000


class FeatureImportance(NamedTuple):
    """A model's baseline RMSE and the increase caused by permuting each feature."""

    base_rmse: float
    increases: dict[str, float]


def with_permuted_values(
    df: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
    repeats: int,
    seed: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Replicate each row per ``repeat`` and add a random row's ``columns`` as a ``donor`` struct.

    Each row is used as a donor exactly once per repeat. Rows are numbered in two random orders and
    joined on row number, so the permutation is global but each task processes only a subset.
    ``num_partitions`` sets the parallelism of the join and of any expensive work downstream.
    """
    replicated_df = df.withColumn("repeat", explode(sequence(lit(1), lit(repeats))))
    values_df = replicated_df.select(
        "repeat", *key_columns, struct(*map(quoted, columns)).alias("donor")
    )
    recipients_df = with_random_row_number(
        replicated_df, ["repeat"], key_columns, 2 * seed, "_place"
    )
    donors_df = with_random_row_number(
        values_df, ["repeat"], key_columns, 2 * seed + 1, "_place"
    ).drop(*key_columns)
    join_keys = ["repeat", "_place"]
    if num_partitions:
        recipients_df, donors_df = (
            side.repartition(num_partitions, *join_keys)
            for side in (recipients_df, donors_df)
        )
    return recipients_df.join(donors_df, join_keys).drop("_place")


def permutation_importance(
    holdout_df: DataFrame,
    key_columns: Sequence[str],
    features: Sequence[str] | Mapping[str, Sequence[str]],
    with_error: Callable[[DataFrame], DataFrame],
    repeats: int = 3,
    seed: int = 0,
) -> FeatureImportance | None:
    """Return each feature's importance averaged over ``repeats``, or ``None`` for empty input.

    ``with_error`` must add the model's ``error`` column to rows like those of ``holdout_df``,
    recomputing anything derived from the features. ``key_columns`` uniquely identify a row. All
    features are permuted in a single pass, each in its own copy of the row. A feature that affects
    no prediction scores exactly 0.

    ``features`` may also map names to possibly overlapping groups of columns. All columns in a
    group take their values from the same donor row, so they remain mutually consistent.
    """
    groups = (
        dict(features)
        if isinstance(features, Mapping)
        else {name: [name] for name in features}
    )
    group_names = [name for name in groups if groups[name]]
    group_ids_by_column = defaultdict(list)
    for group_id, name in enumerate(group_names):
        for column in groups[name]:
            group_ids_by_column[column].append(group_id)
    squared_error = col("error") * col("error")
    baseline_columns = *map(quoted, holdout_df.columns), squared_error.alias("_base")
    scored_df = checkpoint(with_error(holdout_df).select(*baseline_columns))
    row_count, base_mse = scored_df.agg(count("*"), avg("_base")).first()
    if not row_count:
        return None
    increases = dict.fromkeys(groups, 0.0)
    if group_ids_by_column:
        num_partitions = max(
            get_parallelism(scored_df), math.ceil(row_count * repeats / _ROWS_PER_TASK)
        )
        paired_df = with_permuted_values(
            scored_df,
            key_columns,
            list(group_ids_by_column),
            repeats,
            seed,
            num_partitions,
        )
        permuted_df = _expand_by_feature_group(
            paired_df, len(group_names), group_ids_by_column
        )
        grouped_errors = with_error(permuted_df).groupBy("_group", "repeat")
        for group_id, _, mse_delta in sorted(
            grouped_errors.agg(avg(squared_error - col("_base"))).collect()
        ):
            rmse_increase = math.sqrt(max(base_mse + mse_delta, 0)) - math.sqrt(
                base_mse
            )
            increases[group_names[group_id]] += rmse_increase / repeats
    return FeatureImportance(math.sqrt(base_mse), increases)


def _expand_by_feature_group(
    paired_df: DataFrame,
    num_groups: int,
    group_ids_by_column: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Replicate each row per ``_group``, replacing that group's columns with the donor's values."""
    replicated_df = paired_df.withColumn(
        "_group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    sql_id_lists = {
        name: ", ".join(map(str, group_ids))
        for name, group_ids in group_ids_by_column.items()
    }
    return replicated_df.withColumns(
        {
            name: expr(
                f"if(_group IN ({id_list}), donor.{quoted(name)}, {quoted(name)})"
            )
            for name, id_list in sql_id_lists.items()
        }
    )
