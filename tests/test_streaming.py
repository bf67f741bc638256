"""Tests for streaming jobs with out-of-order input, mid-batch failures and restarts."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, count, count_distinct

from sunloam.functions.solar import daylight_hours
from sunloam.plans.crops import select_temperature_limits
from sunloam.queries import deliveries, streams
from sunloam.sources import schemas
from sunloam.sources.folder import Folder
from sunloam.sources.inputs import Inputs
from sunloam.sources.versioned import VersionedTable
from sunloam.streaming import land, light, trials
from sunloam.streaming.landing import (
    ForeignCheckpointError,
    run_available_now,
    read_landing,
)
from tests.compare import assert_results_equal, run_sql_statement, stopped_at
from tests.samples import IncrementalInputs, make_light_variables, build_netcdf_file


@pytest.fixture
def feed(spark, tmp_path):
    """Stream a table in random row order as three files, crashing the job just after it commits the second."""

    def run(path, schema, create_writer):
        table = pq.read_table(path)
        landing_dir = tmp_path / "landing"
        output = f"{tmp_path}/output"
        shuffled_indices = random.Random(10).sample(range(len(table)), len(table))
        writer = create_writer(
            read_landing(spark, f"{landing_dir}/*.parquet", schema, 1), output
        )
        landing_dir.mkdir()
        for part in range(3):
            pq.write_table(
                table.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )
            if part == 1:
                with stopped_at(Folder, "write_json", after=True):
                    run_available_now(writer)
            else:
                run_available_now(writer)
        return output

    return run


def test_monthly_means(spark, feed, awkward_tables):
    output = feed(
        f"{awkward_tables}/land_grid.parquet",
        schemas.LAND_GRID,
        land.keep_monthly_means,
    )
    assert_results_equal(
        land.read_monthly_means(spark, output),
        run_sql_statement("land_monthly_means", awkward_tables),
    )


def test_daily_alerts(spark, feed, awkward_tables):
    path = f"{awkward_tables}/land_grid.parquet"
    output = feed(path, schemas.LAND_DELIVERIES, land.keep_daily_alerts)
    expected = run_sql_statement("stream_daily_stress_alerts", awkward_tables)
    assert_results_equal(land.read_daily_alerts(spark, output), expected)
    readings_df = Inputs(spark, awkward_tables).land_deliveries()
    late_df = readings_df.filter("received_at - valid_time > INTERVAL 720 HOURS")
    assert_results_equal(
        VersionedTable(spark, f"{output}/{land.LATE_READINGS_TABLE}").read(), late_df
    )


def test_soil_state(spark, feed, awkward_tables):
    output = feed(
        f"{awkward_tables}/land_grid.parquet",
        land.SOIL_READINGS_SCHEMA,
        land.keep_soil_state,
    )
    assert_results_equal(
        land.read_soil_state(spark, output),
        run_sql_statement("stream_latest_soil_state", awkward_tables),
    )


def test_trial_conditions(spark, feed, awkward_tables):
    crops_df = select_temperature_limits(Inputs(spark, awkward_tables).catalogue())
    matrix = run_sql_statement("agro_climate_matrix_aligned", awkward_tables)
    matrix_df = spark.createDataFrame(matrix, schemas.to_ddl(schemas.MATRIX))
    output = feed(
        f"{awkward_tables}/crop_trials.parquet",
        schemas.CROP_TRIALS,
        lambda reports_df, output_dir: trials.create_trial_conditions_writer(
            reports_df, crops_df, matrix_df, output_dir
        ),
    )
    expected = run_sql_statement("stream_trial_conditions", awkward_tables)
    assert_results_equal(trials.read_trial_conditions(spark, output), expected)
    assert (
        trials.ROCKSDB_PROVIDER
        in Path(output, "checkpoint", "offsets", "0").read_text()
    )


def test_light_files(spark, feed, tables):
    output = feed(f"{tables}/grid_files.parquet", schemas.FILES, light.keep_light_curve)
    pixels_df = deliveries.light_files_ingest(spark, tables)
    assert_results_equal(
        VersionedTable(spark, f"{output}/{light.PIXELS_TABLE}").read(), pixels_df
    )

    dli = col("par") * daylight_hours(col("lat"), col("time")) * 0.0036
    expected_curve_df = pixels_df.groupBy("time").agg(
        count_distinct("path").alias("file_count"),
        count("par").alias("value_count"),
        avg(dli).alias("mean_dli"),
    )
    assert_results_equal(light.read_light_curve(spark, output), expected_curve_df)
    assert_results_equal(
        streams.stream_light_files_dli(spark, tables), expected_curve_df
    )

    validation_df = deliveries.grid_files_validate(spark, tables)
    invalid_df = validation_df.filter("product = 'light' AND status != 'ok'")
    rejected_rows = (
        VersionedTable(spark, f"{output}/{light.REJECTED_FILES_TABLE}").read().collect()
    )
    assert (
        Counter(row.path for row in rejected_rows)
        == Counter(row.path for row in invalid_df.collect())
        != {}
    )


def test_late_arriving_file_updates_its_month(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    for file_index, days in enumerate([[0, 31], [0]]):
        content = build_netcdf_file(make_light_variables(days, [0.0], [5.0, 5.05]))
        (downloads_dir / f"PARmm2025_{file_index}.nc").write_bytes(content)
        curve_df = streams.stream_light_files_dli(
            spark, str(downloads_dir), f"{tmp_path}/output"
        )
    january, february = sorted(curve_df.collect())
    assert january[1:] == pytest.approx((2, 2, 100 * 12 * 0.0036))
    assert february[1:] == pytest.approx((1, 2, 100.75 * 12 * 0.0036))


@pytest.mark.parametrize("files", [1, 9])
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, small_tables, tmp_path, files
):
    archive = f"{tmp_path}/archive"
    output = f"{tmp_path}/output"
    readings_df = Inputs(spark, small_tables).raw("land_grid")
    readings_df.repartition(files).write.parquet(f"{archive}/land_grid.parquet")
    for _ in range(2):
        means_df = streams.stream_land_monthly_means(spark, archive, output)
        assert_results_equal(
            means_df, run_sql_statement("land_monthly_means", small_tables)
        )
    stream_dir = f"{output}/monthly_means_stream"
    assert (
        len(
            VersionedTable(
                spark, f"{stream_dir}/{land.MONTHLY_MEANS_TABLE}"
            ).deliveries()
        )
        == 3
    )
    assert Folder(spark, stream_dir).has("replayed") == (files == 1)


@pytest.mark.parametrize(
    ("name", "growing"),
    [
        ("stream_land_monthly_means", "land_grid"),
        ("stream_daily_stress_alerts", "land_grid"),
        ("stream_latest_soil_state", "land_grid"),
        ("stream_trial_conditions", "crop_trials"),
        ("stream_light_files_dli", "grid_files"),
    ],
)
def test_source_table_can_grow_from_one_file_to_seven(
    spark, small_tables, tmp_path, name, growing
):
    archive = IncrementalInputs(small_tables, tmp_path / "inputs", growing, parts=7)
    for parts in ([0], [1, 2], [3, 4, 5, 6]):
        delivered_rows = archive.deliver(*parts)
        result_df = getattr(streams, name)(spark, archive.folder, f"{tmp_path}/output")
        if growing == "grid_files":
            pixels_df = deliveries.light_files_ingest(spark, archive.folder)
            file_count = count_distinct("path").alias("file_count")
            count_exprs = file_count, count("par").alias("value_count")
            assert_results_equal(
                result_df.drop("mean_dli"), pixels_df.groupBy("time").agg(*count_exprs)
            )
        else:
            assert_results_equal(
                result_df,
                run_sql_statement(name, small_tables, **{growing: delivered_rows}),
            )


def test_restart_does_not_duplicate_already_landed_rows(spark, small_tables, tmp_path):
    readings = pq.read_table(f"{small_tables}/land_grid.parquet")
    pq.write_table(readings[:2000], tmp_path / "land_grid.parquet")
    with stopped_at(Folder, "write_json"):
        streams.stream_land_monthly_means(spark, str(tmp_path), f"{tmp_path}/output")
    pq.write_table(readings, tmp_path / "land_grid.parquet")
    means_df = streams.stream_land_monthly_means(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert_results_equal(
        means_df, run_sql_statement("land_monthly_means", small_tables)
    )


def test_rejects_mismatched_table_and_checkpoint(spark, small_tables, tmp_path):
    streams.stream_land_monthly_means(spark, small_tables, f"{tmp_path}/whole")
    for missing_dir in ("checkpoint", land.MONTHLY_MEANS_TABLE):
        shutil.copytree(
            tmp_path / "whole",
            tmp_path / missing_dir,
            ignore=shutil.ignore_patterns(missing_dir),
        )
        with pytest.raises(ForeignCheckpointError, match="does not belong"):
            streams.stream_land_monthly_means(
                spark, small_tables, f"{tmp_path}/{missing_dir}"
            )


@pytest.mark.parametrize("first_files", [1, 2])
def test_source_table_must_be_append_only(spark, small_tables, tmp_path, first_files):
    archive = IncrementalInputs(small_tables, tmp_path / "inputs", "land_grid", parts=3)

    def deliver_and_run(*parts):
        archive.deliver(*parts)
        return streams.stream_land_monthly_means(
            spark, archive.folder, f"{tmp_path}/output"
        )

    deliver_and_run(*range(first_files))
    assert_results_equal(
        deliver_and_run(*range(first_files, 3)),
        run_sql_statement("land_monthly_means", small_tables),
    )
    with pytest.raises(ForeignCheckpointError, match="lacks files"):
        deliver_and_run(0)
