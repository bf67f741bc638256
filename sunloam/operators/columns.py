"""Column-level transformations for wide, manually maintained tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from sunloam.functions.columns import quoted


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, keeping the first of any resulting duplicates."""
    first_index_by_name: dict[str, int] = {}
    for index, name in enumerate(df.columns):
        first_index_by_name.setdefault(name.strip().lower(), index)
    if list(first_index_by_name) == df.columns:
        return df
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return positional_df.select(
        *(col(f"_{index}").alias(name) for name, index in first_index_by_name.items())
    )


def map_columns(
    df: DataFrame, columns_by_func: Mapping[Callable[[Column], Column], Sequence[str]]
) -> DataFrame:
    """Cast each group of columns to string and apply its function, preserving column order.

    Each group is transformed as a single array. Repeating the expression for dozens of columns
    would generate a method too large for the JVM to compile, and run several times slower.
    """
    array_columns, output_exprs = {}, {}
    for group_id, (func, names) in enumerate(columns_by_func.items()):
        if names:
            cast_exprs = ", ".join(f"string({quoted(name)})" for name in names)
            array_columns[f"_group{group_id}"] = transform(
                expr(f"array({cast_exprs})"), func
            )
            output_exprs |= {
                name: f"_group{group_id}[{index}]" for index, name in enumerate(names)
            }
    return df.withColumns(array_columns).selectExpr(
        *(
            f"{output_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )
