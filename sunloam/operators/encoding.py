"""Label encoding: replace each category with its index in the column's sorted distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    isnotnull,
    length,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from sunloam.functions.columns import array_literal, alias_columns, quoted
from sunloam.operators.lookup import salted_join
from sunloam.runtime import checkpoint

MISSING_CODE = -1

# A dictionary up to this size is sorted by one task per column and broadcast.
SMALL_DICTIONARY_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64

# A dictionary of at most this many short categories is inlined in the query plan as literals.
MAX_CONSTANT_ENTRIES = 4096
_MAX_CONSTANT_CHARS = 1000


def encode_categories(
    df: DataFrame,
    columns: Sequence[str],
    reference_df: DataFrame,
    max_constant_entries: int = MAX_CONSTANT_ENTRIES,
) -> DataFrame:
    """Label-encode ``df`` using the categories in ``reference_df``.

    A dictionary small enough to inline takes a single pass and no join.
    """
    categories_df = _explode_column_values(reference_df, columns).select(
        "_name", "_text"
    )
    code_exprs = _build_constant_lookups(
        categories_df.toDF("column_name", "category"), columns, max_constant_entries
    )
    return (
        CategoryDictionary(reference_df, columns).encode(df)
        if code_exprs is None
        else df.withColumns(code_exprs)
    )


def apply_codes(
    df: DataFrame,
    columns: Sequence[str],
    entries_df: DataFrame,
    max_constant_entries: int = MAX_CONSTANT_ENTRIES,
) -> DataFrame:
    """Label-encode ``df`` using the entries of a previously built dictionary."""
    if (
        code_exprs := _build_constant_lookups(entries_df, columns, max_constant_entries)
    ) is not None:
        return df.withColumns(code_exprs)
    return _join_codes(
        df,
        columns,
        entries_df,
        _estimate_size_bytes(entries_df) <= SMALL_DICTIONARY_BYTES,
    )


class CategoryDictionary:
    """A mapping from categories to integer codes for a set of string columns.

    ``entries`` has ``column_name``, ``category``, ``code`` and any per-category ``aggregates``.
    Codes start at 0 and follow code point order; null is an entry with code -1.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        aggregates: Mapping[str, Column] | None = None,
        max_broadcast_bytes: int = SMALL_DICTIONARY_BYTES,
    ) -> None:
        self.columns = tuple(columns)
        categories_df = checkpoint(
            _explode_column_values(df, columns)
            .groupBy(col("_name").alias("column_name"), col("_text").alias("category"))
            .agg(*alias_columns(aggregates or {"row_count": count("*")}))
        )
        self.is_small = _estimate_size_bytes(categories_df) <= max_broadcast_bytes
        ranked_df = (
            _rank_per_column(categories_df)
            if self.is_small
            else _rank_by_range(categories_df)
        )
        self.entries = ranked_df.withColumn("code", (col("rank") - 1).cast("int")).drop(
            "rank"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace categories with their codes. Unseen categories are encoded as missing."""
        return _join_codes(df, self.columns, self.entries, self.is_small)


def _estimate_size_bytes(categories_df: DataFrame) -> int:
    return (
        categories_df.agg(F.sum(octet_length("category") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )


def _build_constant_lookups(
    categories_df: DataFrame, columns: Sequence[str], max_entries: int
) -> dict[str, Column] | None:
    """Build an array-literal lookup per column, or return None if categories are too many or long."""
    short_category = when(
        length("category") <= _MAX_CONSTANT_CHARS, col("category")
    ).alias("category")
    distinct_df = (
        categories_df.dropna(subset="category")
        .select("column_name", short_category)
        .distinct()
    )
    rows = distinct_df.limit(max_entries + 1).collect()
    if len(rows) > max_entries or any(row.category is None for row in rows):
        return None

    def build_code_expr(name: str) -> Column:
        categories = array_literal(
            sorted(category for col_name, category in rows if col_name == name),
            "string",
        )
        return coalesce(
            array_position(categories, col(name)) - 1, lit(MISSING_CODE)
        ).cast("int")

    return {name: build_code_expr(name) for name in columns}


def _join_codes(
    df: DataFrame, columns: Sequence[str], entries_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    # A single join key for all columns lets their joins reuse one broadcast.
    non_null_df = entries_df.filter(isnotnull("category"))
    codes_df = non_null_df.selectExpr(
        "concat(column_name, '=', category) AS _entry", "code AS _code"
    )
    encoded_df, salt_columns = df, list(map(quoted, df.columns))
    for name in columns:
        join_key = concat(lit(f"{name}="), name)
        if use_broadcast:
            joined_df = encoded_df.join(
                broadcast(codes_df), join_key == col("_entry"), "left"
            )
        else:
            keyed_df, key_source_df = (
                source_df.withColumn("_entry", join_key)
                for source_df in (encoded_df, df)
            )
            joined_df = salted_join(
                keyed_df, codes_df, ["_entry"], salt_columns, "left", key_source_df
            )
        code = coalesce("_code", lit(MISSING_CODE))
        encoded_df = joined_df.withColumn(name, code).drop("_entry", "_code")
    return encoded_df


def _explode_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_by_name = create_map(
        *(item for name in columns for item in (lit(name), name))
    )
    return df.select("*", explode(values_by_name).alias("_name", "_text"))


def _running_count(*partition_by: str) -> Column:
    window = Window.partitionBy(*partition_by).orderBy("category")
    return count("category").over(window.rowsBetween(Window.unboundedPreceding, 0))


def _rank_per_column(categories_df: DataFrame) -> DataFrame:
    return categories_df.withColumn("rank", _running_count("column_name"))


def _rank_by_range(categories_df: DataFrame) -> DataFrame:
    """Rank within range partitions, then offset by the category count of preceding partitions."""
    partitioned_df = checkpoint(
        categories_df.repartitionByRange("column_name", "category").withColumn(
            "range", spark_partition_id()
        )
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("range")
    offsets_df = (
        partitioned_df.groupBy("column_name", "range")
        .agg(count("category").alias("size"))
        .withColumn("offset", F.sum("size").over(cumulative_window) - col("size"))
        .drop("size")
    )
    return (
        partitioned_df.join(offsets_df, ["column_name", "range"])
        .withColumn("rank", col("offset") + _running_count("column_name", "range"))
        .drop("range", "offset")
    )
