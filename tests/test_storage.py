"""Tests for input validation, table overwrites and versioned tables."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, last_day

from sunloam import runtime
from sunloam.sources.folder import Folder
from sunloam.sources.inputs import Inputs, land_readings, to_light_pixels
from sunloam.sources.schemas import LAND_DELIVERIES, SchemaError, conform_to_schema
from sunloam.sources.tables import (
    read_table,
    get_table_folder,
    write_monthly_grid,
    write_table,
)
from sunloam.sources.versioned import Delivery, VersionedTable
from tests.compare import count, get_executed_operators, settings_of, stopped_at


def test_schema_error_reports_all_mismatches(frame):
    with pytest.raises(
        SchemaError, match="lat is string, not double; column par is absent"
    ):
        to_light_pixels(frame("time timestamp_ntz, lat string, lon double", []))


def test_normalizes_column_names_types_and_nans(frame):
    row = (datetime(2025, 3, 1, tzinfo=UTC), 47.5, 5, float("nan"))
    pixels_df = to_light_pixels(
        frame("Time timestamp, lat float, lon int, PAR float", [row])
    )
    assert pixels_df.collect() == [(datetime(2025, 3, 1), 47.5, 5.0, None)]


def test_ensemble_member_column_is_optional(spark, small_tables):
    land_df = Inputs(spark, small_tables).raw("land_grid").drop("number")
    assert "number" not in land_readings(land_df).columns
    assert (
        conform_to_schema(land_df, LAND_DELIVERIES, "land_grid").first().number is None
    )


def test_inputs_are_filtered_by_year(spark, awkward_tables):
    inputs = Inputs(spark, awkward_tables, year=2024)
    for grid_df in (inputs.light(), inputs.land()):
        assert (
            grid_df.agg(F.max(last_day("time")).cast("string")).first()[0]
            == "2024-12-31"
        )


def test_write_table_overwrites_existing_table(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    assert write_table(spark.range(2), f"{tmp_path}/table").count() == 2


def test_overwrite_retains_previous_version_and_can_read_from_it(spark, tmp_path):
    versions = [write_table(spark.range(5), f"{tmp_path}/table")]
    for limit in (3, 2):
        files_before = set(tmp_path.rglob("part-*"))
        versions.append(
            write_table(versions[-1].filter(f"id < {limit}"), f"{tmp_path}/table/")
        )
        assert files_before < set(tmp_path.rglob("part-*"))
    assert [version.count() for version in versions] == [5, 3, 2]
    assert sorted(read_table(spark, f"{tmp_path}/table").collect()) == [(0,), (1,)]
    assert len(pq.read_table(get_table_folder(spark, f"{tmp_path}/table").path)) == 2


def test_direct_parquet_read_fails_after_overwrite(spark, tmp_path):
    for num_rows in (5, 2):
        write_table(spark.range(num_rows), f"{tmp_path}/table")
    with pytest.raises(Exception, match="replaced=see_last_note"):
        spark.read.parquet(f"{tmp_path}/table").count()
    with pytest.raises(pa.ArrowInvalid, match="replaced=see_last_note"):
        pq.read_table(tmp_path / "table")


@pytest.mark.parametrize("earlier_versions", [1, 2])
def test_interrupted_overwrite_is_atomic(spark, tmp_path, earlier_versions):
    path = f"{tmp_path}/table"
    steps = [(DataFrameWriter, "parquet"), (Folder, "write_json")]
    for _ in range(earlier_versions):
        write_table(spark.range(5), path)
    row_counts = []
    for step in steps:
        for fail_after in (False, True):
            with stopped_at(*step, fail_after):
                write_table(spark.range(2), path)
            row_counts.append(read_table(spark, path).count())
    assert row_counts == [5, 5, 5, 2]
    assert (
        write_table(spark.range(7), path).count()
        == read_table(spark, path).count()
        == 7
    )


def test_inputs_read_latest_table_version(spark, tmp_path):
    for num_rows in (5, 2):
        write_table(spark.range(num_rows), f"{tmp_path}/table.parquet")
    assert Inputs(spark, str(tmp_path)).raw("table").count() == 2


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(5), f"{tmp_path}/table")
    failing_df = spark.range(5).filter(assert_true(col("id") < 4, "a bad row").isNull())
    with pytest.raises(Exception, match="a bad row"):
        write_table(failing_df, f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 5


def test_write_table_accepts_empty_folder(spark, tmp_path):
    assert write_table(spark.range(3), str(tmp_path)).count() == 3


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_monthly_grid_is_compressed_and_has_no_stale_partitions(spark, frame, tmp_path):
    def make_grid(*months):
        rows = [(datetime(2025, month, 1), 47.0, 5.0) for month in months]
        return frame("time timestamp_ntz, lat double, lon double", rows)

    with settings_of(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_monthly_grid(make_grid(1, 2), f"{tmp_path}/grid")
        stored_df = write_monthly_grid(make_grid(2, 3), f"{tmp_path}/grid")
    assert sorted(stored_df.collect()) == make_grid(2, 3).collect()
    files = sorted(
        Path(get_table_folder(spark, f"{tmp_path}/grid").path).glob("*/*.gz.parquet")
    )
    assert [file.parent.name for file in files] == ["month=2025-02", "month=2025-03"]


def test_write_json_refuses_to_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("note.json", {"first": True})
    with pytest.raises(FileExistsError):
        folder.write_json("note.json", {"first": False})
    assert folder.read_json("note.json") == {"first": True}


def sum_amount_by_key(df):
    return df.groupBy("key").agg(F.sum("amount").alias("amount"))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, f"{tmp_path}/totals")

    @pytest.fixture
    def add(self, table, frame):
        def append(delivery_id, afresh=False, **amounts):
            df = frame("key string, amount long", amounts.items())
            table.append(Delivery(delivery_id, starts_afresh=afresh), df, ["key"])
            return dict(sum_amount_by_key(table.read()).collect())

        return append

    def test_append_is_idempotent(self, add):
        assert add("nothing") == {}
        assert add("first", a=1, b=2) == {"a": 1, "b": 2}
        assert (
            add("second", b=5, c=1)
            == add("first", a=1, b=2)
            == {"a": 1, "b": 7, "c": 1}
        )

    def test_append_keeps_existing_files_and_read_uses_single_scan(self, table, add):
        add("first", a=1, b=2)
        files_before = set(table.read().inputFiles())
        add("second", b=5)
        assert files_before < set(table.read().inputFiles())
        assert count(get_executed_operators(table.read()), "FileScan") == 1
        assert table.read(table.folders()[1:]).collect() == [("b", 5)]
        assert table.read([]).collect() == []

    def test_full_refresh_supersedes_previous_deliveries(self, table, add):
        add("first", a=1, b=2)
        assert add("second", afresh=True, b=5) == {"b": 5}
        assert (len(table.deliveries()), len(table.folders())) == (2, 1)

    def test_commit_file_size_does_not_grow_with_history(self, table, add):
        for name in "abc":
            add(name, **{name: 1})
        assert (
            len(
                {
                    file.stat().st_size
                    for file in Path(table.path).glob("versions/*.json")
                }
            )
            == 1
        )

    def test_interrupted_append_leaves_table_unchanged(self, table, add):
        add("first", a=1)
        with stopped_at(Folder, "write_json"):
            add("second", a=10)
        assert dict(table.read().collect()) == {"a": 1}
        assert add("second", a=10) == {"a": 11}


class TestSharedFolder:
    @staticmethod
    def session(master, conf_value):
        spark = MagicMock()
        spark.conf.get.return_value, spark.sparkContext.master = conf_value, master
        spark.sparkContext.getCheckpointDir.return_value = None
        return spark

    def test_uses_configured_folder(self):
        folder = runtime.resolve_output_folder(self.session("yarn", "hdfs:///shared/"))
        assert folder.startswith("hdfs:///shared/run-")

    def test_cluster_requires_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_folder(self.session("yarn", None))

    def test_local_mode_sets_default_checkpoint_dir(self):
        spark = self.session("local[2]", None)
        runtime.get_shared_folder(spark)
        spark.sparkContext.setCheckpointDir.assert_called_once()
