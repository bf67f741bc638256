"""Helpers for comparing results, inspecting query plans and injecting failures."""

import itertools
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from sunloam.queries import sql

INPUT_TABLES = (
    "land_grid",
    "light_grid",
    "light_tiles",
    "grid_files",
    "crop_catalogue",
    "crop_files",
    "crop_trials",
    "planning_areas",
    "area_crops",
)


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or ``after``) a function's first call, and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def fail_first_call(*args):
        if next(call_counter):
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError("a crash made up for the test")

    with patch.object(owner, name, fail_first_call), pytest.raises(
        Exception, match="a crash made up"
    ):
        yield


def _walk_executed_plan(df):
    def walk(node):
        yield node
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        for subplans in (node.children(), node.subqueries()):
            for i in range(subplans.size()):
                yield from walk(subplans.apply(i))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def get_executed_operators(df):
    """Return the first line of each executed operator, including subqueries but not reused stages."""
    return [node.simpleString(100) for node in _walk_executed_plan(df)]


def count_scanned_rows(df):
    """Count the rows output by scans, before post-scan filters. ``df`` must not have run yet."""
    scans = (node for node in _walk_executed_plan(df) if "Scan" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df):
    """Count the rows written by each shuffle, last shuffle first. ``df`` must not have run yet."""
    shuffles = (
        node for node in _walk_executed_plan(df) if node.nodeName() == "Exchange"
    )
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]


def count(operators, pattern):
    return sum(bool(re.match(pattern, operator)) for operator in operators)


def run_sql_statement(
    name: str, folder: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run a query's SQL in DuckDB on the tables in ``folder``, overridden by any given ``tables``."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES if folder else ():
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        for table_name, table in tables.items():
            conn.sql(f"DROP VIEW IF EXISTS {table_name}")
            conn.register(table_name, table)
        return conn.sql(sql.get_statement(name)).to_arrow_table()


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), f"nulls of {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values of {name}"


def _to_sorted_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_keys = pa.table(
        {
            name: (
                column.cast(pa.float32(), safe=False)
                if pa.types.is_floating(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices)
