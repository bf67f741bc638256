import os
from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunloam.runtime import start_session
from tests import samples

settings.register_profile("spark", deadline=None, derandomize=True, database=None)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Start a session in a time zone where DST begins at midnight. No result may depend on the zone."""
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds a small DataFrame from a DDL schema and tuples."""

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        struct = StructType.fromDDL(schema)
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture(scope="session")
def sample_folders() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_folders: str) -> str:
    return f"{sample_folders}/sf0.001"


@pytest.fixture(scope="session")
def tables(sample_folders: str) -> str:
    return f"{sample_folders}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_edge_case_tables(
        small_tables, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(small_tables, tmp_path_factory.mktemp("empty"), {})
