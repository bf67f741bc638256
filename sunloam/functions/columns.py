"""Helpers for building column lists and large literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def codegen_barrier(value: Column) -> Column:
    """Evaluate ``value`` in a separate operator. Use the result as a top-level column.

    Spark fuses consecutive projections into one generated method, and the JVM does not JIT-compile
    very large methods.
    """
    return explode(array(value))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array as a single plan constant; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
