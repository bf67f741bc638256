"""Tests for byte-range reads of gridded files. All files used here are synthetic."""

import struct
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, spark_partition_id

from sunloam import cli
from sunloam.functions.coordinates import Box
from sunloam.functions.dates import Period
from sunloam.jobs import extracts
from sunloam.queries import deliveries, streams
from sunloam.sources import grid_files
from sunloam.sources.byte_ranges import RangeFile
from sunloam.sources.folder import Folder
from sunloam.sources.netcdf import RejectedFileError
from sunloam.sources.netcdf_source import scan_netcdf
from sunloam.sources.products import LAND, LIGHT, GridFile, FileSplit
from sunloam.sources.tables import read_table
from tests.compare import assert_results_equal, count_scanned_rows, settings_of
from tests.samples import make_light_variables, build_netcdf_file, write_downloads

AREA_SUMMARY_SQL = """
    SELECT area_id, variable, date_trunc('month', time)::TIMESTAMP AS time, count(*) AS row_count,
        count(DISTINCT path) AS file_count, count(DISTINCT (lat, lon)) AS point_count,
        count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
        avg(value) AS mean_value
    FROM (
        FROM light UNPIVOT INCLUDE NULLS (value FOR variable IN (par)) UNION ALL
        FROM land UNPIVOT INCLUDE NULLS (value FOR variable IN (t2m, stl1, stl2, swvl1, swvl2))
    ) JOIN areas ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
    WHERE {} GROUP BY ALL
"""


def write_areas(folder, *bounds):
    rows = [
        dict(zip(grid_files.BOUND_COLUMNS, bbox), area_id=i)
        for i, bbox in enumerate(bounds)
    ]
    pq.write_table(pa.Table.from_pylist(rows), folder / "planning_areas.parquet")


@given(
    st.tuples(*[st.lists(st.integers(-1, 8), min_size=2, max_size=2).map(sorted)] * 3),
    st.sampled_from(["", "time"]),
    st.integers(1, 100),
    st.integers(1, 5),
    st.sampled_from([0, 20, 4096]),
)
def test_splits_cover_slice_exactly_once(
    bounds, record_dim, max_block_size, num_splits, max_gap
):
    days = [3, 0, 7, 4, 5]
    lats = [6, 5, 4, 3, 2, 1]
    lons = [0, 1, 2, 3, 4, 5, 6]
    source = RangeFile.of(
        build_netcdf_file(make_light_variables(days, lats, lons), 2, record_dim)
    )
    source.max_gap = max_gap
    file = GridFile(source, LIGHT)
    origin = datetime(2025, 1, 1)
    actual = []
    time_range = Period(*(origin + timedelta(day) for day in bounds[0]))
    bbox = Box(*bounds[1], *bounds[2])
    for split_index in range(num_splits):
        for block in file.blocks(
            bbox, time_range, max_block_size, FileSplit(split_index, num_splits)
        ):
            assert len(file.stored("par", block)) <= max_block_size
            actual += file.stored("par", block).tolist()
    assert sorted(actual) == [
        packed_value
        for packed_value, point in enumerate(product(days, lats, lons), -1)
        if all(low <= coord <= high for coord, (low, high) in zip(point, bounds))
    ]


@pytest.mark.parametrize("records", ["", "time"])
def test_bounding_box_and_time_range_limit_bytes_read(records):
    variables = make_light_variables(range(9), range(99), range(3000))
    source = RangeFile.of(build_netcdf_file(variables, 2, records))
    file = GridFile(source, LIGHT)
    bytes_read_on_open = source.bytes_read
    for block in file.blocks(
        Box(10, 19, 50, 79), Period(last=datetime(2025, 1, 2)), 1000
    ):
        file.stored("par", block)
    assert source.bytes_read - bytes_read_on_open == 2 * 10 * 30 * 2
    assert bytes_read_on_open < source.size / 200


@pytest.mark.parametrize(
    ("units", "amount", "expected"),
    [
        ("hours since 1900-01-01 00:00:00.0", 1095744, datetime(2025, 1, 1)),
        (
            "seconds since 1970-1-1T00:00:00Z",
            1.5,
            datetime(1970, 1, 1, 0, 0, 1, 500000),
        ),
        ("minutes since 2024-02-28 23:30", 1470, datetime(2024, 3, 1)),
        ("days since 0001-01-01", 739251, datetime(2025, 1, 1)),
        ("days since 0001-01-01", -1, None),
        ("days since 2025-02-30", 0, None),
        ("months since 2025-01-01", 0, None),
        ("days since 2025-01-01", float("nan"), None),
    ],
)
def test_time_decoding(units, amount, expected):
    variables = make_light_variables([amount], [0], [0])
    variables["time"][2]["units"] = units
    try:
        assert GridFile(
            RangeFile.of(build_netcdf_file(variables)), LIGHT
        ).times.tolist() == [expected]
    except RejectedFileError:
        assert expected is None


class TestDataSource:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(spark, tmp_path_factory):
        path = tmp_path_factory.mktemp("grüne files+100%")
        content = build_netcdf_file(
            make_light_variables(range(6), range(40, 0, -1), range(100)), 2, "time"
        )
        (path / "PARmm2025 #1?.nc").write_bytes(content)
        (path / "PARmm2025 cut.nc").write_bytes(content[:-500])
        return Folder(spark, str(path))

    def test_splits_single_file_across_partitions(self, spark, tmp_path):
        axis = np.arange(500) / 20
        (tmp_path / "PARmm2025.nc").write_bytes(
            build_netcdf_file(make_light_variables(range(6), axis, axis))
        )
        df = scan_netcdf(
            Folder(spark, str(tmp_path)), LIGHT, max_partition_bytes=400_000
        )
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        assert [size for _, size in partition_counts] == [500 * 500] * 6

        corner_filter = expr("lat < 1 AND lon < 1")
        filtered_df = scan_netcdf(
            Folder(spark, str(tmp_path)),
            LIGHT,
            corner_filter,
            max_partition_bytes=400_000,
        )
        assert (filtered_df.rdd.getNumPartitions(), filtered_df.count()) == (
            1,
            6 * 20 * 20,
        )

    def test_stream_does_not_load_whole_files(self, spark, folder, monkeypatch):
        monkeypatch.setattr(grid_files, "SHARE_BYTES", 10_000)
        with settings_of(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
            dli_df = streams.stream_light_files_dli(spark, folder.path)
        assert dli_df.agg(F.sum("value_count"), F.max("file_count")).first() == (
            24_000 - 1,
            1,
        )

    @pytest.mark.parametrize(
        ("condition", "rows_read"),
        [
            (
                "lat BETWEEN 3 AND 4 AND lon > 96 AND time < TIMESTAMP_NTZ '2025-01-02 12:00'",
                16,
            ),
            ("lat = 7 AND lon IN (2, 4) AND par > 2000", 18),
            ("lat > 5 AND lat < 3", 0),
            ("(lat < 2 OR lon < 1) AND lat != 1 AND lon < double('NaN')", 24_000),
        ],
    )
    def test_bounds_are_pushed_down(self, folder, condition, rows_read):
        df = scan_netcdf(folder, LIGHT, expr(condition))
        full_scan_df = grid_files.explode_blocks(
            grid_files.read_packed_blocks(folder.files(), LIGHT), LIGHT
        )
        assert count_scanned_rows(df) == rows_read
        assert_results_equal(df, full_scan_df.filter(condition))

    @pytest.mark.parametrize(
        ("condition", "files"),
        [
            ("path = 'PARmm202502.nc'", 1),
            ("path IN ('PARmm202501.nc', 'PARmm202511.nc', NULL)", 2),
            ("path LIKE 'PARmm20250%' AND path LIKE '%1.nc'", 1),
            ("contains(path, '13')", 0),
        ],
    )
    def test_path_predicate_prunes_files(self, spark, tmp_path, condition, files):
        for month in ("01", "02", "11"):
            content = build_netcdf_file(make_light_variables([0], [1, 2], [3, 4]))
            (tmp_path / f"PARmm2025{month}.nc").write_bytes(content)
        df = scan_netcdf(Folder(spark, str(tmp_path)), LIGHT, expr(condition))
        assert count_scanned_rows(df) == df.count() == 4 * files

    def test_filters_do_not_leak_between_uses_of_same_scan(self, folder):
        df = scan_netcdf(folder, LIGHT, col("lon") < 10, columns=[])
        assert df.filter("lat <= 1").union(df.filter("lat >= 39")).count() == 6 * 3 * 10
        assert (df.count(), df.columns) == (6 * 40 * 10, ["path", "time", "lat", "lon"])


def test_folder_ingest_matches_table_ingest(spark, small_tables, tmp_path):
    download_dir = write_downloads(small_tables, tmp_path)
    assert_results_equal(
        *(
            deliveries.land_files_ingest(spark, path)
            for path in (download_dir, small_tables)
        )
    )


def test_reads_slice_from_5gb_file(spark, tmp_path):
    """The file is sparse: only the first record, times and last value are written; the rest is 0."""
    num_records, axis = 2600, np.arange(1000) / 20
    variables = make_light_variables([0], axis, axis)
    del variables["record_status"]
    single_record_file = build_netcdf_file(variables, 2, "time")
    record_size = 8 + 2 * 1000 * 1000
    with (tmp_path / "PARmm2025.nc").open("wb") as file:
        file.write(
            single_record_file[:4]
            + struct.pack(">I", num_records)
            + single_record_file[8:]
        )
        for day in range(1, num_records):
            file.seek(len(single_record_file) + (day - 1) * record_size)
            file.write(struct.pack(">d", day))
        file.seek(record_size - 10, 1)
        assert file.write(struct.pack(">h", 42)) and file.tell() > 5e9
    write_areas(tmp_path, (49.87, 60.0, 49.87, 60.0))
    last_day = Period(datetime(2025, 1, 1) + timedelta(num_records - 1))
    (row,) = deliveries.area_file_extracts(
        spark, str(tmp_path), None, last_day, ["par"]
    ).collect()
    assert row[3:] == (4, 1, 4, 4, 100.0, 121.0, 105.25)
    corner_filter = expr("lat > 49.92 AND lon > 49.92")
    pixel_df = scan_netcdf(Folder(spark, str(tmp_path)), LIGHT, corner_filter)
    assert pixel_df.agg(count("*"), max_by("par", "time")).first() == (
        num_records,
        121.0,
    )


class TestExtracts:
    @pytest.fixture(scope="class")
    @staticmethod
    def described(spark, tables):
        conn = duckdb.connect()
        conn.register("light", deliveries.light_files_ingest(spark, tables).toArrow())
        conn.register("land", deliveries.land_files_ingest(spark, tables).toArrow())

        def summarize_areas(folder, condition="true"):
            conn.register("areas", pq.read_table(f"{folder}/planning_areas.parquet"))
            return conn.sql(AREA_SUMMARY_SQL.format(condition)).to_arrow_table()

        return summarize_areas

    def test_extracts_match_ingested_rows_per_area(
        self, spark, tables, described, tmp_path
    ):
        expected = described(tables)
        assert_results_equal(
            deliveries.area_file_extracts(spark, tables, str(tmp_path)), expected
        )
        validation_df = deliveries.grid_files_validate(spark, tables)
        rejected_df = validation_df.filter("status NOT IN ('ok', 'ignored')").select(
            "path", "status"
        )
        assert_results_equal(
            read_table(spark, f"{tmp_path}/{extracts.REJECTED_FILES_TABLE}").drop(
                "reason"
            ),
            rejected_df,
        )

        row_counts = Counter()
        for row in expected.to_pylist():
            row_counts[row["area_id"]] += row["row_count"] * (row["variable"] == "t2m")
        smallest_area_id = min(+row_counts, key=row_counts.get)
        area_df = extracts.read_extract(spark, str(tmp_path), LAND, smallest_area_id)
        assert (
            area_df.count() == row_counts[smallest_area_id]
            and count_scanned_rows(area_df) < row_counts.total() / 4
        )

    def test_cli_extracts_time_range_and_variables_from_folder(
        self, spark, tables, described, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(extracts, "ROWS_PER_SHARE", 50)
        input_dir = write_downloads(tables, tmp_path / "in")
        output_dir = f"{tmp_path}/out"
        bboxes = [
            (-99.0, 99.0, 0.0, 9.0),
            (47.0, 47.5, 5.0, 5.5),
            (48.0, 47.0, 5.0, 6.0),
        ]
        write_areas(tmp_path / "in", *bboxes, (None, 50.0, 5.0, 6.0))
        options = [
            "--first",
            "2025-03-01",
            "--last",
            "2025-06-15",
            "--variables",
            "swvl2",
            "par",
        ]
        cli.main(["extract", "--input", input_dir, "--output", output_dir, *options])
        extract_dfs = [
            read_table(spark, f"{output_dir}/area_extracts/{name}")
            for name in ("light", "land")
        ]
        condition = "time BETWEEN '2025-03-01' AND '2025-06-15' AND variable IN ('swvl2', 'par')"
        assert_results_equal(
            extracts.summarize_extracts(extract_dfs), described(input_dir, condition)
        )
        with pytest.raises(ValueError, match="choose"):
            deliveries.area_file_extracts(spark, input_dir, variables=["rain"])
