"""Skew-aware joins of large tables to lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_TASK = 500_000

# Maximum number of keys to salt. This bounds the broadcast; any other keys are joined unsalted.
MAX_HOT_KEYS = 10_000

# Up to this many rows, the join keys are broadcast to pre-filter the lookup table.
MAX_BROADCAST_KEYS = 1_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left equi-join that salts hot keys into groups of about ``rows_per_task`` rows.

    Keys are counted eagerly, from ``counted`` if given: a DataFrame that is cheaper to read than
    ``df`` and has a similar key distribution. The salt is a hash of ``salt_columns``, so it is
    deterministic across task retries. Only the lookup rows of hot keys are replicated.
    """
    hot_keys = (
        (df if counted is None else counted)
        .groupBy(xxhash64(*keys).alias("_key"))
        .agg(ceil(count("*") / rows_per_task).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if len(hot_keys) == 0:
        return df.join(lookup_df, list(keys), how)
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(hot_keys_df, xxhash64(*keys) == col("_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(df, pmod(F.hash(*salt_columns), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to ``keys_df`` if ``key_count`` is at most ``MAX_BROADCAST_KEYS``."""
    return broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df


def join_lookups(
    df: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    salt_columns: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Left-join narrow lookup tables, each unique on the join keys it is listed under.

    If ``df`` is small, each lookup is pre-filtered with a broadcast semi-join, which avoids a large
    shuffle and leaves it with at most as many rows as ``df``. Otherwise salted joins are used.
    """
    use_broadcast = df.count() <= max_broadcast_keys
    joined_df = df
    for keys, lookup_df in lookups.items():
        if use_broadcast:
            filtered_df = lookup_df.join(
                broadcast(df.select(*keys)), list(keys), "left_semi"
            )
            joined_df = joined_df.join(broadcast(filtered_df), list(keys), "left")
        else:
            joined_df = salted_join(
                joined_df, lookup_df, keys, salt_columns, "left", counted=df
            )
    return joined_df
