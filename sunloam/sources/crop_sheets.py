"""Parse crop catalogue sheets: Latin-1 CSV files with inconsistent headers.

Spark's CSV reader applies one header to all files and doesn't number records. Sheets are therefore
read as binary, with large files divided into splits, and parsed with Spark's regex functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    desc,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)

from sunloam.functions.columns import array_literal, quoted
from sunloam.functions.text import missing_to_null, parse_number
from sunloam.operators.columns import map_columns
from sunloam.sources.catalogue import (
    CATALOGUE_COLUMNS,
    NUMERIC_COLUMNS,
    TEMPERATURE_COLUMNS,
)
from sunloam.sources.sheet_parts import (
    ENCODING,
    FIELD_PATTERN,
    RANGE_BYTES,
    RECORD_PATTERN,
    split_sheet_files,
)

# Maximum number of unknown columns to add to a table. ``extract_extra_fields`` returns the rest.
MAX_UNKNOWN_COLUMNS = 500

# Records are repartitioned in blocks of this size to avoid skew from sheets of different lengths.
RECORDS_PER_BLOCK = 256


def parse_sheet_records(
    files: DataFrame,
    columns: Sequence[str] = CATALOGUE_COLUMNS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one row per record: ``path``, ``record_no`` and the string ``values`` of ``columns``.

    ``reason`` is null for accepted records. A rejected sheet yields one row with a null
    ``record_no``. Sheets larger than ``range_bytes`` are parsed in parallel, with the same result.
    """
    ordered_values = transform(
        "places", lambda index: missing_to_null(get("fields", index))
    )
    extra_fields_reason = when(
        size("fields") > col("width"), "more fields than the header"
    )
    return (
        _explode_records(_match_headers(_read_sheets(files, range_bytes), columns))
        .withColumn("fields", _fields(col("record")))
        .withColumns(
            {
                "values": ordered_values,
                "reason": coalesce("reason", extra_fields_reason),
            }
        )
        .select("path", "record_no", "values", "reason")
    )


def get_accepted_records(
    records: DataFrame, columns: Sequence[str] = CATALOGUE_COLUMNS
) -> DataFrame:
    """Expand accepted records into the ``columns`` they were parsed with, with numbers as doubles."""
    value_exprs = (
        f"values[{index}] AS {quoted(name)}" for index, name in enumerate(columns)
    )
    accepted_df = records.filter(isnull("reason")).selectExpr(
        "path", "record_no", *value_exprs
    )
    return map_columns(accepted_df, {parse_number: NUMERIC_COLUMNS})


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected sheets and records with their rejection reasons."""
    return records.filter(isnotnull("reason")).select("path", "record_no", "reason")


def find_unknown_columns(
    files: DataFrame, limit: int = MAX_UNKNOWN_COLUMNS
) -> list[str]:
    """Return up to ``limit`` non-catalogue column names in accepted sheets, most frequent first."""
    reserved_names = array_literal(
        [*CATALOGUE_COLUMNS, "crop_id", "path", "record_no", ""], "string"
    )
    unknown_names = when(
        isnull("reason") & col("is_first"), array_except("header", reserved_names)
    )
    names_df = _match_headers(_read_sheets(files), ()).select(
        explode(unknown_names).alias("name")
    )
    top_names_df = (
        names_df.groupBy("name").count().orderBy(desc("count"), "name").limit(limit)
    )
    return [row.name for row in top_names_df.collect()]


def extract_extra_fields(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot accepted records' non-null fields outside ``columns`` to ``column_name`` and ``value``."""
    extra_names = array_except("header", array_literal([*columns, ""], "string"))

    def to_field_struct(name: Column) -> Column:
        value = get("fields", (array_position("header", name) - 1).cast("int"))
        return struct(name.alias("column_name"), missing_to_null(value).alias("value"))

    return (
        _explode_records(_match_headers(_read_sheets(files), ()))
        .withColumn("fields", explode(array(_fields(col("record")))))
        .filter(isnull("reason") & (size("fields") <= col("width")))
        .select("path", "record_no", inline(transform(extra_names, to_field_struct)))
        .dropna(subset="value")
    )


def _read_sheets(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    records = regexp_extract_all(decode("content", ENCODING), lit(RECORD_PATTERN), 0)
    header = transform(_fields(get("records", 0)), lambda name: lower(trim(name)))
    splits_df = split_sheet_files(files, range_bytes)
    return (
        splits_df.withColumn("records", records)
        .drop("content")
        .withColumn("header", header)
    )


def _match_headers(sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the header ``width``, the indices of ``columns`` (``places``) and any rejection ``reason``."""
    column_indices = transform(
        array_literal(columns, "string"),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    missing_columns = array_except(
        array_literal(TEMPERATURE_COLUMNS, "string"), "header"
    )
    reason = when(size("records") == 0, "the file is empty").when(
        size(missing_columns) > 0,
        concat(lit("the header lacks "), array_join(missing_columns, ", ")),
    )
    return sheets.withColumns(
        {"width": size("header"), "places": column_indices, "reason": reason}
    )


def _explode_records(sheets: DataFrame) -> DataFrame:
    """Return one row per data ``record`` in accepted sheets, and one row per rejected sheet."""
    is_accepted = isnull("reason")
    block_starts = when(
        is_accepted, sequence(lit(1), size("records"), lit(RECORDS_PER_BLOCK))
    )
    return (
        sheets.withColumn("first_no", explode_outer(block_starts))
        .withColumn(
            "records", F.slice("records", col("first_no") + 1, RECORDS_PER_BLOCK)
        )
        .repartition("path", "records_before", "first_no")
        .select("*", posexplode_outer("records").alias("offset", "record"))
        .filter(isnotnull("record") | (~is_accepted & col("is_first")))
        .withColumn(
            "record_no", col("records_before") + col("first_no") + col("offset")
        )
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})")
    )
    return transform(raw_fields, unquote)
