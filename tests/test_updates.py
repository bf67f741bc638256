"""Tests that incremental updates are idempotent and independent of batch boundaries and order."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from sunloam.jobs import updates
from sunloam.queries import deliveries
from sunloam.sources.archive import TableSnapshot
from sunloam.sources.folder import Folder
from sunloam.sources.inputs import Inputs
from sunloam.sources.schemas import LAND_VARIABLES, LIGHT_GRID
from sunloam.sources.tiles import get_rejected_tiles
from sunloam.sources.versioned import Delivery, VersionedTable
from tests.compare import (
    assert_results_equal,
    count,
    get_executed_operators,
    run_sql_statement,
    stopped_at,
)
from tests.samples import IncrementalInputs


@pytest.fixture
def inputs(spark, awkward_tables):
    return Inputs(spark, awkward_tables)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table")


def test_land_merge_handles_out_of_order_and_repeated_batches(inputs, table):
    readings_df = inputs.land_deliveries()
    for delivery_id, bucket in enumerate([1, 0, 1]):
        batch_df = readings_df.filter(
            pmod(F.hash("received_at", "stl1"), lit(2)) == bucket
        )
        updates.merge_land_readings(table, Delivery(str(delivery_id)), batch_df)
    assert_results_equal(
        updates.read_land_readings(table),
        run_sql_statement("land_grid_upsert", inputs.folder),
    )


@pytest.mark.parametrize("rows_per_task", [1_000, 1_000_000])
def test_land_merge_uses_one_shuffle_and_one_sort(
    inputs, table, monkeypatch, rows_per_task
):
    readings_df = inputs.land_deliveries()
    written_dfs = []
    original_write = type(readings_df).write.fget
    write_spy = property(lambda df: written_dfs.append(df) or original_write(df))
    monkeypatch.setattr(type(readings_df), "write", write_spy)
    monkeypatch.setattr(updates, "SORTED_ROWS_PER_TASK", rows_per_task)
    updates.merge_land_readings(table, Delivery("all"), readings_df)
    operators = get_executed_operators(*written_dfs)
    assert (count(operators, "Exchange"), count(operators, "Sort ")) == (1, 1)
    month_dirs = [file.parent for file in Path(table.path).rglob("*.parquet")]
    assert (len(month_dirs) > len(set(month_dirs))) == (
        readings_df.count() > rows_per_task
    )
    assert_results_equal(
        updates.read_land_readings(table),
        run_sql_statement("land_grid_upsert", inputs.folder),
    )


def make_monthly_readings(spark, num_rows):
    """Generate synthetic readings for ``num_rows`` grid cells at a single timestamp."""
    return spark.range(num_rows).selectExpr(
        "TIMESTAMP_NTZ '2025-03-01' AS valid_time",
        "(id div 100) / 10 AS latitude",
        "(id % 100) / 10 AS longitude",
        "0L AS number",
        *(f"1D AS {name}" for name in LAND_VARIABLES),
        "TIMESTAMP_NTZ '2025-03-06' AS received_at",
    )


def test_large_month_is_split_evenly_across_write_tasks(spark, table, monkeypatch):
    monkeypatch.setattr(updates, "SORTED_ROWS_PER_TASK", 1_000)
    updates.merge_land_readings(
        table, Delivery("march"), make_monthly_readings(spark, 20_000)
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    ]
    assert sum(row_counts) == 20_000
    assert max(row_counts) < 1_200


def test_land_read_sorts_once_with_bounded_partition_size(spark, table, monkeypatch):
    monkeypatch.setattr(updates, "GROUPED_ROWS_PER_TASK", 1_000)
    for delivery_id in ("march", "march again"):
        updates.merge_land_readings(
            table, Delivery(delivery_id), make_monthly_readings(spark, 10_000)
        )
    latest_df = updates.read_land_readings(table)
    operators = get_executed_operators(latest_df)
    assert (count(operators, "Exchange"), count(operators, "Sort ")) == (1, 1)
    row_counts = [
        row["count"]
        for row in latest_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 10_000
    assert max(row_counts) < 600


@pytest.mark.parametrize("rows_per_task", [1, 1_000])
def test_deduplicates_readings_with_null_nan_and_negative_zero_keys(
    frame, table, monkeypatch, rows_per_task
):
    monkeypatch.setattr(updates, "SORTED_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(updates, "GROUPED_ROWS_PER_TASK", rows_per_task)
    hour = datetime(2025, 3, 1)
    revised_at = datetime(2025, 3, 6)
    schema = "valid_time timestamp_ntz, latitude double, number long, received_at timestamp_ntz"
    original = [
        (None, 1.0, 0),
        (hour, None, 0),
        (hour, 0.0, None),
        (hour, float("nan"), 1),
    ]
    revised = [
        (None, 1.0, None),
        (hour, None, 0),
        (hour, -0.0, 0),
        (hour, float("nan"), 1),
    ]
    batches = [
        ([], hour),
        (2 * revised, revised_at),
        (original, hour),
        (original, None),
    ]
    constant_columns = dict.fromkeys(("longitude", *LAND_VARIABLES), lit(5.0))
    for delivery_id, (keys, received_at) in enumerate(batches):
        batch_df = frame(schema, [(*key, received_at) for key in keys]).withColumns(
            constant_columns
        )
        updates.merge_land_readings(table, Delivery(str(delivery_id)), batch_df)
    latest_rows = (
        updates.read_land_readings(table).select("number", "received_at").collect()
    )
    assert sorted(latest_rows) == [
        (0, revised_at),
        (0, revised_at),
        (0, revised_at),
        (1, revised_at),
    ]


def test_light_merge_handles_out_of_order_and_repeated_batches(inputs, table):
    tiles_df = inputs.light_tiles()
    updates.merge_light_grid(table, TableSnapshot(inputs, "light_grid", LIGHT_GRID))
    updates.merge_light_tiles(
        table, Delivery("odd"), tiles_df.filter("tile_id % 2 = 1")
    )
    updates.merge_light_grid(table, TableSnapshot(inputs, "light_grid", LIGHT_GRID))
    updates.merge_light_tiles(table, Delivery("all"), tiles_df)
    updates.merge_light_tiles(
        table, Delivery("even"), tiles_df.filter("tile_id % 2 = 0")
    )
    assert_results_equal(
        updates.read_light(table), run_sql_statement("light_grid_upsert", inputs.folder)
    )


def test_rejected_tiles_include_rejection_reason(inputs):
    reasons = dict(get_rejected_tiles(inputs.light_tiles()).collect())
    assert reasons == {
        6: "the number of values doesn't fit the axes",
        **dict.fromkeys([7, 8], "a list is null"),
        **dict.fromkeys(range(9, 19), "the time can't be read"),
    }


def test_incremental_refresh_counts_each_reading_once(spark, inputs, tmp_path):
    def refresh(received_before):
        archive_dir = f"{tmp_path}/{received_before}"
        received_df = inputs.raw("land_grid").filter(
            f"received_at < '{received_before}'"
        )
        received_df.write.parquet(f"{archive_dir}/land_grid.parquet")
        return deliveries.land_monthly_refresh(spark, archive_dir, f"{tmp_path}/output")

    assert {row.refresh_action for row in refresh("2025-10-01").collect()} == {
        "unchanged"
    }
    refresh("2026-01-15")
    for received_before in ("2030-01-01", "2031-01-01"):
        assert_results_equal(
            refresh(received_before),
            run_sql_statement("land_monthly_refresh", inputs.folder),
        )


@pytest.mark.parametrize("halves", [(0, 1), (1, 0)])
@pytest.mark.parametrize(
    ("name", "growing"),
    [
        ("land_grid_upsert", "land_grid"),
        ("land_monthly_refresh", "land_grid"),
        ("light_grid_upsert", "light_tiles"),
        ("light_grid_upsert", "light_grid"),
    ],
)
def test_incremental_load_with_retry_matches_full_load(
    spark, awkward_tables, tmp_path, name, growing, halves
):
    archive = IncrementalInputs(awkward_tables, tmp_path / "inputs", growing, parts=2)

    def run_query():
        return getattr(deliveries, name)(spark, archive.folder, f"{tmp_path}/output")

    archive.deliver(halves[0])
    run_query()
    archive.deliver(halves[1])
    with stopped_at(Folder, "write_json", after=bool(halves[0])):
        run_query()
    run_query()
    version_files = sorted(tmp_path.glob("output/*/versions/*.json"))
    assert_results_equal(run_query(), run_sql_statement(name, awkward_tables))
    assert sorted(tmp_path.glob("output/*/versions/*.json")) == version_files


def test_keep_expired_retains_readings_from_removed_files(
    spark, awkward_tables, tmp_path
):
    for batch_index in range(2):
        archive = IncrementalInputs(
            awkward_tables, tmp_path / str(batch_index), "land_grid", parts=2
        )
        archive.deliver(batch_index)
        output_dir = f"{tmp_path}/output"
        means_df = deliveries.land_monthly_refresh(
            spark, archive.folder, output_dir, keep_expired=True
        )
    assert_results_equal(
        means_df, run_sql_statement("land_monthly_refresh", awkward_tables)
    )


def test_monthly_means_reflect_corrected_extended_and_compacted_files(
    spark, small_tables, tmp_path
):
    archive_dir = tmp_path / "land_grid.parquet"
    output_dir = f"{tmp_path}/output"
    readings = pq.read_table(f"{small_tables}/land_grid.parquet")
    t2m_index = readings.column_names.index("t2m")
    corrected = readings.set_column(t2m_index, "t2m", pc.add(readings["t2m"], 1.5))
    archive_dir.mkdir()

    def write_and_verify_refresh(**files):
        for name, rows in files.items():
            pq.write_table(rows, archive_dir / f"{name}.parquet")
        expected = run_sql_statement(
            "land_monthly_refresh", land_grid=pq.read_table(archive_dir)
        )
        for keep_expired in (False, True):
            means_df = deliveries.land_monthly_refresh(
                spark, str(tmp_path), output_dir, keep_expired=keep_expired
            )
            assert_results_equal(means_df, expected)

    write_and_verify_refresh(one=readings[:3000], other=readings[3000:4000])
    stored_row_count = sum(
        pq.read_metadata(file).num_rows for file in Path(output_dir).rglob("part-*")
    )
    assert stored_row_count < 4000 / 4
    pq.write_table(corrected[:3000], archive_dir / "one.parquet")
    with stopped_at(Folder, "write_json", after=True):
        write_and_verify_refresh()
    write_and_verify_refresh(
        other=pa.concat_tables([readings[3000:], readings[3500:3600]])
    )
    write_and_verify_refresh(one=pq.read_table(archive_dir), other=readings[:0])


def test_overwritten_source_file_replaces_its_readings(spark, small_tables, tmp_path):
    readings = pq.read_table(f"{small_tables}/land_grid.parquet")
    t2m_index = readings.column_names.index("t2m")
    for rows in (
        readings,
        readings.set_column(t2m_index, "t2m", pc.add(readings["t2m"], -1.5))[9:],
    ):
        pq.write_table(rows, tmp_path / "land_grid.parquet")
        latest_df = deliveries.land_grid_upsert(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_results_equal(
        latest_df, run_sql_statement("land_grid_upsert", land_grid=rows)
    )


def test_single_day_upsert_writes_only_delivered_rows(spark, small_tables, tmp_path):
    def upsert_and_count_rows():
        deliveries.land_grid_upsert(spark, archive.folder, f"{tmp_path}/output")
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("output/**/part-*")
        )

    archive = IncrementalInputs(small_tables, tmp_path / "inputs", "land_grid", parts=1)
    readings = archive.deliver(0)
    initial_count = upsert_and_count_rows()
    dates = readings["valid_time"].cast("date32")
    daily_batch = readings.filter(pc.equal(dates, dates[0]))
    pq.write_table(
        daily_batch, Path(archive.folder, "land_grid.parquet", "revised.parquet")
    )
    assert (
        0
        < upsert_and_count_rows() - initial_count
        <= len(daily_batch)
        < initial_count / 20
    )


@pytest.mark.parametrize(
    ("tables_of", "stopped"), [("awkward_tables", False), ("tables", True)]
)
def test_change_report_matches_diff_of_full_rebuilds(
    spark, request, tmp_path, tables_of, stopped
):
    input_dir = request.getfixturevalue(tables_of)

    def build_matrix(**table_overrides):
        grids = {
            f"{name}_grid": run_sql_statement(
                f"{name}_grid_upsert", input_dir, **table_overrides
            )
            for name in ("light", "land")
        }
        rows = run_sql_statement("agro_climate_matrix_aligned", **grids).to_pylist()
        return {(row["time"], row["lat"], row["lon"]): row for row in rows}

    readings, tiles = (
        pq.read_table(f"{input_dir}/{name}.parquet")
        for name in ("land_grid", "light_tiles")
    )
    baseline = readings.filter(
        pc.less(readings["received_at"].cast("date32"), date(2025, 10, 1))
    )
    versions = {
        "old": build_matrix(land_grid=baseline, light_tiles=tiles[:0]),
        "new": build_matrix(),
    }
    if stopped:
        with stopped_at(Folder, "write_json"):
            deliveries.delivery_change_report(spark, input_dir, str(tmp_path))
    report = deliveries.delivery_change_report(
        spark, input_dir, str(tmp_path)
    ).collect()

    assert sorted(row[:3] for row in report) == sorted(
        {*versions["old"], *versions["new"]}
    )
    actions = {
        (True, True): "updated",
        (True, False): "deleted",
        (False, True): "inserted",
    }
    for row in report:
        assert (
            row.refresh_action
            == actions[tuple(row[:3] in matrix for matrix in versions.values())]
        )
        for column in row.__fields__[4:]:
            expected = versions[column[:3]].get(row[:3], {}).get(column[4:])
            assert row[column] == pytest.approx(expected)
