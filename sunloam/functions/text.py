"""Parsers for manually entered catalogue fields: missing values, numbers and light classes."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import btrim, find_in_set, lit, nullifzero, when

from sunloam.functions.stats import nan_to_null

# Missing-value tokens from spreadsheets and data tools. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Catalogue light classes for levels 1 to 5.
LIGHT_CLASSES = (
    "heavy shade",
    "light shade",
    "cloudy skies",
    "very bright",
    "clear skies",
)

_DECIMAL_CHARACTERS = "0123456789.+-eE "


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal or return null. A plain cast would also accept ``1d`` or ``inf``."""
    has_valid_chars = btrim(text, lit(_DECIMAL_CHARACTERS)) == ""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return when(has_valid_chars, nan_to_null(text.try_cast("double") % math.inf))


def light_level(text: Column) -> Column:
    """Map a light class to its level, or null if there is no exact match."""
    return nullifzero(find_in_set(text, lit(",".join(LIGHT_CLASSES))))
