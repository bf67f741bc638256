"""Test gridded file decoding. The corrupt files used here are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sunloam.functions.coordinates import Box
from sunloam.jobs import ingest
from sunloam.queries import deliveries
from sunloam.sources import grid_files
from sunloam.sources.byte_ranges import RangeFile
from sunloam.sources.netcdf import RejectedFileError, read_variables
from sunloam.sources.products import LAND, LIGHT
from sunloam.sources.schemas import LAND_VARIABLES
from tests.compare import assert_results_equal, settings_of
from tests.samples import make_light_variables, build_netcdf_file, write_downloads

FILES_SCHEMA = "path string, content binary"
DAYS = [31, 0, 59.5]
LATS = [47.5, 47.25, 47.0]
LONS = [-1.0, 0.0, 1.0, 2.0, 3.0]
VARIABLES = make_light_variables(DAYS, LATS, LONS)
LAYOUTS = list(product([1, 2], ["", "time"]))


def expected_light_rows(path):
    return [
        (
            path,
            datetime(2025, 1, 1) + timedelta(day),
            lat,
            lon,
            100 + n / 2 if n >= 0 else None,
        )
        for n, (day, lat, lon) in enumerate(product(DAYS, LATS, LONS), -1)
    ]


@pytest.mark.parametrize(("version", "records"), LAYOUTS)
def test_variables_round_trip(version, records):
    file = RangeFile.of(build_netcdf_file(VARIABLES, version, records))
    actual = read_variables(file)
    for name, (dimensions, values, _) in VARIABLES.items():
        assert actual[name].dimensions == dimensions
        np.testing.assert_array_equal(actual[name].read(file), values)


def test_infers_record_count_when_missing_from_header():
    content = build_netcdf_file(VARIABLES, records="time")
    file = RangeFile.of(content[:4] + b"\xff" * 4 + content[8:])
    assert list(read_variables(file)["time"].read(file)) == DAYS


@pytest.mark.parametrize(("version", "records"), LAYOUTS)
def test_rejects_truncated_files(version, records):
    content = build_netcdf_file(VARIABLES, version, records)
    trailing_padding = 2
    for length in range(len(content) - trailing_padding):
        with pytest.raises(RejectedFileError):
            read_variables(RangeFile.of(content[:length]))


def test_corrupt_files_do_not_fail_job(frame):
    rng, files = random.Random(9), []
    for i in range(3000):
        content = bytearray(build_netcdf_file(VARIABLES, *rng.choice(LAYOUTS)))
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.choice([0, 1, 2, 6, 127, 255])
        files.append((f"PARmm2025_{i}.nc", bytes(content)))
    files_df = frame(FILES_SCHEMA, files)
    validation_rows = grid_files.inspect_files(files_df, [LIGHT]).collect()
    rows = grid_files.explode_blocks(
        grid_files.read_packed_blocks(files_df, LIGHT), LIGHT
    ).toArrow()
    assert {row.status for row in validation_rows} == {"ok", "unreadable", "incomplete"}
    row_counts = [
        row.time_count * row.lat_count * row.lon_count
        for row in validation_rows
        if row.time_count
    ]
    assert len(rows) == sum(row_counts)


@pytest.mark.parametrize("block_values", [2**16, 30, 10, 1])
def test_light_rows_are_independent_of_layout_and_block_size(frame, block_values):
    files = [
        (f"PARmm2025{n}.nc", build_netcdf_file(VARIABLES, *layout))
        for n, layout in enumerate(LAYOUTS)
    ]
    blocks_df = grid_files.read_packed_blocks(
        frame(FILES_SCHEMA, files), LIGHT, block_values=block_values
    )
    expected = [row for path, _ in files for row in expected_light_rows(path)]
    assert sorted(grid_files.explode_blocks(blocks_df, LIGHT).collect()) == sorted(
        expected
    )


def test_bounding_box_filter_is_applied_during_decoding(frame):
    files_df = frame(FILES_SCHEMA, [("PARmm2025.nc", build_netcdf_file(VARIABLES))])
    blocks_df = grid_files.read_packed_blocks(
        files_df, LIGHT, Box(47.0, 47.25, 0.0, 2.5), block_values=3
    )
    expected = [
        row
        for row in expected_light_rows("PARmm2025.nc")
        if row[2] <= 47.25 and 0 <= row[3] <= 2.5
    ]
    assert sorted(grid_files.explode_blocks(blocks_df, LIGHT).collect()) == sorted(
        expected
    )
    assert grid_files.read_packed_blocks(files_df, LIGHT, Box(0, 1, 0, 1)).isEmpty()


def test_packing_attributes_are_applied_per_land_variable(frame, tmp_path):
    packed_values = np.array([[[2.0, np.nan]], [[-9.0, 4.0]]], "float32")
    variables = {
        "number": ((), np.array(0, "int32"), {}),
        "valid_time": (
            ("t",),
            np.array([0, 1], "int32"),
            {"units": "hours since 2025-09-07"},
        ),
        "latitude": (("y",), np.array([47.1]), {}),
        "longitude": (("x",), np.array([5.0, 5.1]), {}),
        **{name: (("t", "y", "x"), packed_values, {}) for name in LAND_VARIABLES},
    }
    variables["t2m"][2].update(_FillValue=np.float32(-9), add_offset=np.float64(280))
    files_df = frame(FILES_SCHEMA, [("ST/a.nc", build_netcdf_file(variables, 2, "t"))])
    rows = sorted(ingest.ingest_grid_files(files_df, LAND, str(tmp_path)).collect())
    assert [
        (row.valid_time.hour, row.longitude, row.t2m, row.swvl2) for row in rows
    ] == [
        (0, 5.0, 282, 2),
        (0, 5.1, None, None),
        (1, 5.0, None, -9),
        (1, 5.1, 284, 4),
    ]


def test_large_file_is_split_across_tasks(spark, frame, tmp_path):
    axis = list(np.arange(256) / 20)
    files_df = frame(
        FILES_SCHEMA,
        [
            (
                "PARmm2025.nc",
                build_netcdf_file(make_light_variables(range(8), axis, axis)),
            )
        ],
    )
    ingested_df = ingest.ingest_grid_files(files_df, LIGHT, str(tmp_path))
    assert ingested_df.count() == 8 * 256 * 256
    assert len(ingested_df.inputFiles()) >= min(
        8, spark.sparkContext.defaultParallelism
    )


def test_validation_reports_status_and_quarantines_invalid_files(
    spark, frame, tmp_path
):
    valid_content = build_netcdf_file(VARIABLES)
    without_par = {name: spec for name, spec in VARIABLES.items() if name != "PAR"}
    without_time_units = {**VARIABLES, "time": (*VARIABLES["time"][:2], {})}
    cases = {
        "PARmm202501 (1).nc": (valid_content, "light", "ok"),
        "old/PARmm202501.nc": (valid_content, None, "ignored"),
        "parmm202501.nc": (valid_content, None, "ignored"),
        "PARmm202501.nc\n": (valid_content, None, "ignored"),
        "PARmm202501xnc": (valid_content, None, "ignored"),
        "ST/old/a.nc": (valid_content, None, "ignored"),
        "ST/a.nc": (valid_content, "land", "incomplete"),
        "ST/b.nc": (b"\x89HDF\r\n", "land", "unsupported"),
        "ST/c.nc": (b"", "land", "unreadable"),
        "ST/d.nc": (b"<html>Not found</html>", "land", "unreadable"),
        "PARmm2025a.nc": (b"CDF\x05" + valid_content[4:], "light", "unreadable"),
        "PARmm2025b.nc": (build_netcdf_file(without_par), "light", "incomplete"),
        "PARmm2025c.nc": (build_netcdf_file(without_time_units), "light", "unreadable"),
    }
    files_df = frame(FILES_SCHEMA, [(path, case[0]) for path, case in cases.items()])
    validation_rows = (
        ingest.validate_grid_files(files_df, str(tmp_path)).drop("reason").collect()
    )
    assert {row.path: row[1:] for row in validation_rows} == {
        path: (product_name, status, *((3, 3, 5) if status == "ok" else [None] * 3))
        for path, (_, product_name, status) in cases.items()
    }
    quarantined_paths = {
        row.path for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    }
    assert quarantined_paths == {
        path for path, case in cases.items() if case[2] not in ("ok", "ignored")
    }


def test_folder_and_table_inputs_give_same_validation_results(spark, tables, tmp_path):
    downloads_dir = write_downloads(tables, tmp_path / "down loads+100%")
    from_folder_df, from_table_df = (
        deliveries.grid_files_validate(spark, folder, f"{tmp_path}/{name}")
        for name, folder in (("files", downloads_dir), ("table", tables))
    )
    assert_results_equal(
        from_folder_df.filter("lower(path) NOT LIKE '%.csv'"), from_table_df
    )
    quarantine_paths = (f"{tmp_path}/{name}/quarantine" for name in ("files", "table"))
    assert_results_equal(*map(spark.read.parquet, quarantine_paths))


def test_only_files_matching_product_pattern_are_opened(spark, tmp_path):
    for name in ("PARmm2025.nc", "stray.bin"):
        (tmp_path / name).write_bytes(
            build_netcdf_file(VARIABLES) * (1 if name.endswith(".nc") else 9)
        )
    with settings_of(spark, {"spark.sql.sources.binaryFile.maxLength": "2000"}):
        validation_rows = deliveries.grid_files_validate(spark, str(tmp_path)).collect()
    assert sorted(row.status for row in validation_rows) == ["ignored", "ok"]


def test_files_are_scanned_once_for_headers_and_once_for_values(
    spark, frame, tmp_path, monkeypatch
):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = frame(
        FILES_SCHEMA,
        [("PARmm2025a.nc", build_netcdf_file(VARIABLES)), ("PARmm2025b.nc", b"")],
    )
    monkeypatch.setattr(
        type(files_df), "persist", lambda *_: pytest.fail("the archive was cached")
    )
    ingested_df = ingest.ingest_grid_files(
        files_df.mapInArrow(count_reads, FILES_SCHEMA), LIGHT, str(tmp_path)
    )
    assert (read_count.value, ingested_df.count()) == (
        2 * 2,
        len(expected_light_rows("")),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rejected_light_files").first().path
        == "PARmm2025b.nc"
    )


class TestDeliveredFiles:
    @pytest.fixture(scope="class")
    @staticmethod
    def grids(spark, tables):
        light = deliveries.light_files_ingest(spark, tables).toArrow()
        land = deliveries.land_files_ingest(spark, tables).toArrow()
        land = land.append_column("number", pa.nulls(len(land), pa.int64()))
        return {
            "light_grid": light,
            "land_grid": land.append_column("received_at", land[1]),
        }

    def test_valid_files_are_fully_ingested(self, spark, tables, grids):
        valid_files = (
            deliveries.grid_files_validate(spark, tables)
            .filter("status = 'ok'")
            .collect()
        )
        path_counts = [
            entry
            for grid in grids.values()
            for entry in grid["path"].value_counts().to_pylist()
        ]
        assert {entry["values"]: entry["counts"] for entry in path_counts} == {
            row.path: row.time_count * row.lat_count * row.lon_count
            for row in valid_files
        }
        temps_kelvin = grids["land_grid"]["t2m"]
        assert 230 < np.nanmin(temps_kelvin) < np.nanmax(temps_kelvin) < 330
