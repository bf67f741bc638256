from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sunloam.llm import sql
from tests.llm.corpus import DOCS_SCHEMA

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row_hash",
    "row",
    "node",
    "start",
    "end",
    "bucket",
    "spans",
    "places",
    "words",
    "ids",
    "N_WORDS",
    "n_removed",
    "kept",
    "rule",
    "host",
    "leaks",
    "token_ids",
    "id",
    "dotted.name",
)


@pytest.fixture(scope="session")
def cluttered(frame) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition DataFrames with extra, conflicting column names."""

    def create_df(rows: Iterable[tuple], schema: str = DOCS_SCHEMA) -> DataFrame:
        return (
            frame(schema, rows)
            .coalesce(2)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        )

    return create_df


@pytest.fixture(scope="session")
def stated() -> Callable[[str, str], pa.Table]:
    """Return a function that runs a query's reference SQL in DuckDB on a folder of tables."""

    def run_sql(name: str, folder: str) -> pa.Table:
        with duckdb.connect() as conn:
            conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
            return conn.sql(sql.get_statement(name)).to_arrow_table()

    return run_sql
