"""Join user-supplied feature tables to the feature matrix."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from sunloam.jobs.features import MATRIX_TABLE
from sunloam.runtime import run_concurrently
from sunloam.sources.feature_store import FeatureStore, RefusedTableError
from sunloam.sources.tables import read_table, write_table

FEATURE_STORE_DIR = "feature_store"
EXTENDED_MATRIX_TABLE = "extended_matrix"
COVERAGE_TABLE = "feature_coverage"


def extend_matrix(
    matrix: DataFrame,
    output: str,
    monthly: Mapping[str, DataFrame],
    per_cell: Mapping[str, DataFrame],
    buckets: int | None = None,
) -> DataFrame:
    """Load the matrix and feature tables into a feature store, then write the joined matrix.

    The join keys are ``time``, ``lat`` and ``lon`` for monthly tables, and ``lat`` and ``lon`` for
    per-cell tables. If a feature table has duplicate keys or a conflicting feature name, any
    existing extended matrix is left unchanged. The matrix itself may have duplicate keys; features
    are joined to each of its rows.
    """
    store = _populate_feature_store(matrix, output, monthly, per_cell, buckets)
    write_table(
        store.attach(MATRIX_TABLE, [*monthly, *per_cell]),
        f"{output}/{EXTENDED_MATRIX_TABLE}",
    )
    return read_table(matrix.sparkSession, f"{output}/{EXTENDED_MATRIX_TABLE}")


def write_coverage(
    matrix: DataFrame,
    output: str,
    monthly: Mapping[str, DataFrame],
    per_cell: Mapping[str, DataFrame],
    buckets: int | None = None,
) -> DataFrame:
    """Populate the feature store as in ``extend_matrix`` and write each table's join coverage."""
    store = _populate_feature_store(matrix, output, monthly, per_cell, buckets)
    write_table(
        store.coverage(MATRIX_TABLE, [*monthly, *per_cell]),
        f"{output}/{COVERAGE_TABLE}",
    )
    return read_table(matrix.sparkSession, f"{output}/{COVERAGE_TABLE}")


def _populate_feature_store(
    matrix: DataFrame,
    output: str,
    monthly: Mapping[str, DataFrame],
    per_cell: Mapping[str, DataFrame],
    buckets: int | None,
) -> FeatureStore:
    table_names = [*monthly, *per_cell]
    if len({MATRIX_TABLE, *table_names}) <= len(table_names):
        raise RefusedTableError(
            f"the tables need different names, and none may be {MATRIX_TABLE}"
        )
    store = FeatureStore(matrix.sparkSession, f"{output}/{FEATURE_STORE_DIR}", buckets)
    run_concurrently(
        matrix.sparkSession,
        partial(store.put_base, MATRIX_TABLE, matrix),
        *(partial(store.put_monthly, *table) for table in monthly.items()),
        *(partial(store.put_per_cell, *table) for table in per_cell.items()),
    )
    return store
