"""Tests for the five-table build, the regional report and the CLI."""

import json
import re
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sunloam import cli
from sunloam.jobs import features
from sunloam.jobs.build import build_tables
from sunloam.jobs.reports import write_report
from sunloam.operators.profile import shape
from sunloam.plans.matrix import ALIGNED_JOIN, sort_merge_align
from sunloam.queries import combined, deliveries
from sunloam.sources.inputs import Inputs
from sunloam.sources.schemas import SchemaError
from tests.compare import assert_results_equal, settings_of, run_sql_statement
from tests.samples import write_downloads

TABLES = (
    features.DLI_GRID_TABLE,
    features.SOLAR_TABLE,
    features.CLIMATE_TABLE,
    features.MATRIX_TABLE,
    features.CROPS_TABLE,
)


def get_shape_and_null_count(table):
    return (
        len(table),
        table.num_columns,
        sum(column.null_count for column in table.columns),
    )


def list_part_files(output_dir):
    return {name: sorted(Path(output_dir, name).rglob("part-*")) for name in TABLES}


def test_invalid_input_schema_writes_no_output(spark, small_tables, tmp_path):
    for name, dropped_columns in {
        "light_grid": [],
        "land_grid": [],
        "crop_catalogue": ["tmax"],
    }.items():
        table = pq.read_table(f"{small_tables}/{name}.parquet").drop_columns(
            dropped_columns
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    with pytest.raises(SchemaError, match="tmax"):
        build_tables(Inputs(spark, str(tmp_path)), f"{tmp_path}/output")
    assert not (tmp_path / "output").exists()


class TestStoredMatrix:
    @pytest.fixture(scope="class")
    @staticmethod
    def output(spark, tables, tmp_path_factory):
        folder = tmp_path_factory.mktemp("matrix")
        with settings_of(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            combined.agro_climate_matrix(spark, tables, str(folder))
        return folder

    def test_is_sorted_and_has_shape_metadata(self, output):
        files = list_part_files(output)[features.MATRIX_TABLE]
        matrix = pa.concat_tables(map(pq.read_table, files))
        keys = list(zip(*(matrix[name].to_pylist() for name in ("lat", "lon", "time"))))
        assert len(files) > 1 and keys == sorted(keys)
        metadata = json.loads(
            (output / features.MATRIX_TABLE / features.SHAPE_METADATA_FILE).read_text()
        )
        assert (
            metadata["row_count"],
            metadata["column_count"],
            metadata["null_count"],
        ) == get_shape_and_null_count(matrix)

    def test_duplicate_key_fails_before_overwriting_existing_matrix(
        self, spark, output
    ):
        solar_df, climate_df = (
            spark.read.parquet(f"{output}/{name}")
            for name in (features.SOLAR_TABLE, features.CLIMATE_TABLE)
        )
        files_before = list_part_files(output)
        with pytest.raises(Exception, match="repeats the month and cell"):
            features.write_matrix(
                solar_df.union(solar_df), climate_df, str(output), ALIGNED_JOIN
            )
        assert list_part_files(output) == files_before
        assert sort_merge_align(
            solar_df.limit(0), climate_df.union(climate_df), ALIGNED_JOIN
        ).isEmpty()


def test_table_profile(spark, awkward_tables):
    type_names = {"int64": "bigint", "int32": "int", "timestamp[us]": "timestamp_ntz"}
    expected = []
    for name in (
        "solar_features_full_extent",
        "climate_features_full_extent",
        "crop_features",
    ):
        table = run_sql_statement(name, awkward_tables)
        for position, (field, values) in enumerate(zip(table.schema, table.columns), 1):
            data_type = type_names.get(str(field.type), str(field.type))
            expected.append(
                (
                    name,
                    field.name,
                    position,
                    data_type,
                    len(table),
                    len(values.drop_null()),
                )
            )
    assert sorted(combined.table_profile(spark, awkward_tables).collect()) == sorted(
        expected
    )


def test_shape_handles_very_wide_table(spark):
    columns = ["sum", "one", *(f"column_{i}" for i in range(998))]
    wide_df = (
        spark.range(3)
        .coalesce(1)
        .selectExpr(*(f"if(id = 0, NULL, id) {name}" for name in columns))
    )
    assert wide_df.agg(*shape(wide_df)).first() == (3, 1000, 1000)


def test_full_extent_report_matches_summary_queries(spark, tables, tmp_path):
    inputs = Inputs(spark, tables)
    report_rows = write_report(
        inputs.light(), inputs.land(), str(tmp_path), None, "cell"
    ).collect()
    summaries = {row.summary for row in report_rows}
    assert len(summaries) == 16
    for summary in summaries:
        (expected,) = run_sql_statement(summary, tables).to_pylist()
        actual = {
            row.figure: row.month or row.value
            for row in report_rows
            if row.summary == summary
        }
        assert actual == pytest.approx(expected)


def test_cli_builds_matrix_from_download_folder(spark, small_tables, tmp_path, capsys):
    download_dir, input_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("down loads", "in", "out")
    )
    write_downloads(small_tables, Path(download_dir))

    cli.main(["ingest", "--input", download_dir, "--output", input_dir])
    cli.main(["build", "--input", input_dir, "--output", output_dir])
    assert features.CROPS_TABLE in capsys.readouterr().out
    matrix_df = spark.read.parquet(f"{output_dir}/{features.MATRIX_TABLE}")
    assert matrix_df.agg({"time": "min"}).first()[0] == datetime(2025, 2, 1)
    assert_results_equal(
        matrix_df, deliveries.agro_climate_matrix_from_files(spark, small_tables)
    )

    options = [
        "--box",
        "47.1,47.3,5,5.3",
        "--aligned",
        "--gaps",
        "cell",
        "--year",
        "2025",
    ]
    cli.main(["build", "--input", input_dir, "--output", output_dir, *options])
    cli.main(["locate", f"{output_dir}/{features.MATRIX_TABLE}"])
    matrix_df = spark.read.parquet(capsys.readouterr().out.splitlines()[-1])
    assert matrix_df.select("time").distinct().count() == 12
    assert matrix_df.filter("lat NOT BETWEEN 47.1 AND 47.3").isEmpty()


def test_cli_lists_runs_and_saves_named_query(spark, small_tables, tmp_path, capsys):
    cli.main(["list"])
    assert "gdd_annual" in capsys.readouterr().out
    cli.main(
        ["run", "gdd_annual", "--input", small_tables, "--save", f"{tmp_path}/gdd"]
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/gdd"),
        run_sql_statement("gdd_annual", small_tables),
    )


def test_cli_filters_named_query_by_bounding_box_and_year(
    spark, awkward_tables, tmp_path
):
    options = ["--input", awkward_tables, "--box=-1,1,-1,6", "--year", "2024"]
    readings = pq.read_table(f"{awkward_tables}/land_grid.parquet")
    lat = pc.field("latitude")
    lon = pc.field("longitude")
    in_year = pc.year(pc.field("valid_time")) == 2024
    in_scope = (pc.abs(lat) <= 1) & (lon >= -1) & (lon <= 6) & in_year
    cli.main(["run", "gdd_annual", *options, "--save", f"{tmp_path}/gdd"])
    expected = run_sql_statement("gdd_annual", land_grid=readings.filter(in_scope))
    assert_results_equal(spark.read.parquet(f"{tmp_path}/gdd"), expected)

    cli.main(["run", "solar_features", *options, "--output", str(tmp_path)])
    solar_rows = spark.read.parquet(f"{tmp_path}/{features.SOLAR_TABLE}").collect()
    assert {(row.time.year, abs(row.lat) < 1) for row in solar_rows} == {(2024, True)}
    with pytest.raises(SystemExit, match="takes in everything"):
        cli.main(["run", "land_grid_upsert", *options])


def test_ingested_table_shapes_match_written_files(spark, small_tables, tmp_path):
    shapes = deliveries.downloads_to_tables(
        spark, small_tables, str(tmp_path)
    ).collect()
    assert len(shapes) == 3
    for name, *counts in shapes:
        assert (
            tuple(counts)
            == get_shape_and_null_count(pq.read_table(tmp_path / f"{name}.parquet"))
            > (1,)
        )


def test_cli_reports_missing_input_as_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="sunloam: error: .*light_grid.parquet"):
        cli.main(["run", "dli_summary", "--input", str(tmp_path)])


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^- \*\*`(\w+)`", text, re.MULTILINE) == list(cli.get_queries())
