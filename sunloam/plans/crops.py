"""Clean the manually entered crop catalogue and build a table of numeric tolerances."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from sunloam.functions.stats import null_outside
from sunloam.functions.text import light_level, missing_to_null, parse_number
from sunloam.operators.columns import map_columns, normalise_column_names
from sunloam.operators.encoding import CategoryDictionary, encode_categories
from sunloam.sources.catalogue import (
    CATEGORY_COLUMNS,
    LIGHT_COLUMNS,
    METADATA_COLUMNS,
    NUMERIC_COLUMNS,
    TEMPERATURE_COLUMNS,
    UNUSED_COLUMNS,
)
from sunloam.sources.schemas import SchemaError

# A crop is kept only if all of these columns have valid values.
REQUIRED_COLUMNS = (*TEMPERATURE_COLUMNS, *LIGHT_COLUMNS)

# Minimum and maximum plausible values; anything outside is treated as missing.
VALID_RANGES = {
    "latmn": (-90.0, 90.0),
    "latmx": (-90.0, 90.0),
    "tmin": (-50.0, float("inf")),
    "tmax": (float("-inf"), 60.0),
}

# Map each derived feature to its lower and upper limit columns. Despite their names, photo_range
# and photo_center describe soil pH, and growth_duration is the range of growing cycle lengths.
RANGE_WIDTH_COLUMNS = {
    "temp_opt_range": ("topmn", "topmx"),
    "temp_abs_range": ("tmin", "tmax"),
    "rain_opt_range": ("ropmn", "ropmx"),
    "rain_abs_range": ("rmin", "rmax"),
    "photo_range": ("phopmn", "phopmx"),
    "lat_range": ("latmn", "latmx"),
    "light_opt_range": ("liopmn", "liopmx"),
    "light_abs_range": ("limn", "limx"),
    "growth_duration": ("gmin", "gmax"),
}
MIDPOINT_COLUMNS = {
    "temp_opt_center": ("topmn", "topmx"),
    "rain_opt_center": ("ropmn", "ropmx"),
    "photo_center": ("phopmn", "phopmx"),
    "light_center": ("liopmn", "liopmx"),
}

_LIMIT_COLUMNS = tuple(
    dict.fromkeys(name for limits in RANGE_WIDTH_COLUMNS.values() for name in limits)
)


def validate_catalogue(catalogue: DataFrame) -> DataFrame:
    """Normalise the column names, raising ``SchemaError`` if a required column is missing."""
    normalised = normalise_column_names(catalogue)
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in normalised.columns]
    if missing_cols:
        raise SchemaError(
            f"crop_catalogue: columns {', '.join(missing_cols)} are absent"
        )
    return normalised


def _clean_catalogue(catalogue: DataFrame) -> DataFrame:
    """Parse columns into typed values, setting missing, unparseable or out-of-range ones to null."""
    numeric_cols = _existing_columns(catalogue, NUMERIC_COLUMNS)
    string_cols = [name for name, dtype in catalogue.dtypes if dtype == "string"]
    parsed = map_columns(
        catalogue,
        {
            parse_number: numeric_cols,
            light_level: LIGHT_COLUMNS,
            missing_to_null: [
                name
                for name in string_cols
                if name not in (*numeric_cols, *LIGHT_COLUMNS)
            ],
        },
    )
    return parsed.withColumns(
        {
            name: _null_if_out_of_range(name, col(name))
            for name in _existing_columns(catalogue, VALID_RANGES)
        }
    )


def _null_if_out_of_range(name: str, value: Column) -> Column:
    return null_outside(value, *VALID_RANGES[name]) if name in VALID_RANGES else value


def _is_valid_value(name: str) -> Column:
    """Check whether a required column's raw value is non-null after cleaning."""
    raw_value = col(name).cast("string")
    cleaned_value = (
        light_level(raw_value)
        if name in LIGHT_COLUMNS
        else _null_if_out_of_range(name, parse_number(raw_value))
    )
    return cleaned_value.isNotNull()


def _is_valid_crop() -> Column:
    return reduce(and_, map(_is_valid_value, REQUIRED_COLUMNS))


def _existing_columns(catalogue: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name in catalogue.columns]


def build_crop_table(
    catalogue: DataFrame, coded: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Build the crop feature table: valid crops with encoded categories, range widths and midpoints.

    Unknown columns pass through. Categories are ranked over all entries, valid or not, so
    correcting one crop's temperatures never changes the codes of the others.
    """
    selected = validate_catalogue(catalogue).drop(*METADATA_COLUMNS, *UNUSED_COLUMNS)
    missing_cols = [name for name in _LIMIT_COLUMNS if name not in selected.columns]
    crops = _clean_catalogue(selected.filter(_is_valid_crop()))
    crops = crops.withColumns(dict.fromkeys(missing_cols, lit(None).cast("double")))
    if category_cols := _existing_columns(selected, coded):
        all_entries = map_columns(selected, {missing_to_null: category_cols})
        crops = encode_categories(crops, category_cols, all_entries)
    return crops.selectExpr(
        "*",
        *(
            f"double({high} - {low}) AS {name}"
            for name, (low, high) in RANGE_WIDTH_COLUMNS.items()
        ),
        *(
            f"({low} + {high}) / 2 AS {name}"
            for name, (low, high) in MIDPOINT_COLUMNS.items()
        ),
    )


def select_categories(catalogue: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select category columns from all entries, valid or not, converting missing values to null."""
    return map_columns(
        validate_catalogue(catalogue).select(*columns), {missing_to_null: columns}
    )


def select_temperature_limits(
    catalogue: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Select valid crops' ``crop_id``, four temperature limits and ``also`` columns, unencoded."""
    entries = validate_catalogue(catalogue).select("crop_id", *REQUIRED_COLUMNS, *also)
    return _clean_catalogue(entries.filter(_is_valid_crop())).drop(*LIGHT_COLUMNS)


def category_codes(catalogue: DataFrame) -> DataFrame:
    """Return the crop table's code-to-category mapping, with total and valid crop counts."""
    validated = validate_catalogue(catalogue)
    category_cols = _existing_columns(validated, CATEGORY_COLUMNS)
    counts = {"crop_count": count("*"), "kept_count": count_if("kept")}
    flagged = validated.withColumn("kept", _is_valid_crop())
    entries = map_columns(flagged, {missing_to_null: category_cols})
    dictionary = CategoryDictionary(entries, category_cols, counts)
    return dictionary.entries.select("column_name", "code", "category", *counts)


def find_rejected_values(
    catalogue: DataFrame, id_cols: Sequence[str] = ("crop_id",)
) -> DataFrame:
    """Return one row per invalid required value, with the reason its crop is rejected."""
    validation_results = array(
        *(
            struct(
                lit(name).alias("column_name"),
                col(name).cast("string").alias("raw_value"),
                _is_valid_value(name).alias("usable"),
            )
            for name in REQUIRED_COLUMNS
        )
    )
    raw_value = col("raw_value")
    reason = (
        when(missing_to_null(raw_value).isNull(), "missing")
        .when(col("column_name").isin(*LIGHT_COLUMNS), "unknown_light_class")
        .when(parse_number(raw_value).isNull(), "not_a_number")
        .otherwise("out_of_range")
    )
    return (
        validate_catalogue(catalogue)
        .select(*id_cols, inline(validation_results))
        .filter("NOT usable")
        .select(*id_cols, "column_name", "raw_value", reason.alias("reason"))
    )
