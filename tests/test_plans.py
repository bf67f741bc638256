"""Tests for the physical plan properties that determine job cost at scale."""

import math
from itertools import takewhile

import pytest
from pyspark.sql.functions import col, lit, month

from sunloam.cli import get_queries
from sunloam.functions.coordinates import DEFAULT_BBOX
from sunloam.operators.lookup import join_lookups
from sunloam.plans import climate, crops, matrix, solar, stress, surfaces
from sunloam.sources.inputs import Inputs
from tests.compare import (
    assert_results_equal,
    count,
    get_executed_operators,
    settings_of,
    run_sql_statement,
)

QUERIES = get_queries()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so small inputs don't hide the shuffles of a real run."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings_of(spark, settings):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "climate_cell_features",
        "drought_summary",
        "incomplete_latitudes",
        "approx_grid_coverage",
        "cell_crop_options",
        "merge_key_audit",
        "null_audit",
        "growing_windows",
        "area_climate_summary",
    ],
)
def test_readings_are_scanned_once_without_python_udfs_or_nested_loops(
    spark, small_tables, name
):
    operators = get_executed_operators(QUERIES[name](spark, small_tables))
    assert count(operators, "FileScan.*land_grid") == 1
    assert count(operators, r"\w*(Cartesian|NestedLoop|Python|InArrow|InPandas)") == 0


def test_solar_table_uses_two_shuffles_and_no_join(spark, small_tables):
    daily_df = solar.compute_daily_light(
        Inputs(spark, small_tables).light(), DEFAULT_BBOX
    )
    operators = get_executed_operators(solar.build_solar_table(daily_df))
    assert (count(operators, "Exchange"), count(operators, "Sort ")) == (2, 1)
    assert count(operators, r"\w*Join") == 0
    assert (
        count(operators, r"FileScan.*PushedFilters.*GreaterThanOrEqual\(lat,47.0\)")
        == 1
    )


@pytest.mark.parametrize("gaps", ["cell", "line"])
def test_climate_table_uses_two_shuffles_and_no_join(spark, small_tables, gaps):
    means_df = climate.monthly_means(Inputs(spark, small_tables).land(), DEFAULT_BBOX)
    operators = get_executed_operators(
        climate.build_climate_table(climate.monthly_features(means_df, gaps))
    )
    assert count(operators, "Exchange hashpartitioning") == 2
    assert count(operators, r"\w*Join") == 0
    assert count(operators, "FileScan") == 1
    assert (
        count(operators, r"FileScan.*PushedFilters.*LessThanOrEqual\(longitude,15.0\)")
        == 1
    )


def test_matrix_fill_and_sort_share_one_shuffle(spark, small_tables):
    matrix_df = QUERIES["agro_climate_matrix"](spark, small_tables)
    operators = get_executed_operators(matrix.fill_and_sort(matrix_df))
    assert (
        count(operators, "Exchange")
        == count(operators, "Exchange rangepartitioning")
        == 1
    )


def test_stored_aligned_matrix_uses_five_shuffles_and_no_join(spark, small_tables):
    inputs = Inputs(spark, small_tables)
    tables = matrix.build_full_extent_tables(inputs.light(), inputs.land())
    operators = get_executed_operators(
        matrix.sort_merge_align(*tables, matrix.ALIGNED_JOIN)
    )
    assert count(operators, "Exchange (hash|range)partitioning") == 5
    assert count(operators, r"\w*Join") == 0


def test_null_audit_does_not_shuffle_or_sort_joined_rows(spark, small_tables):
    result_df = QUERIES["null_audit"](spark, small_tables)
    after_join = list(
        takewhile(
            lambda op: not op.startswith("SortMergeJoin"),
            get_executed_operators(result_df),
        )
    )
    assert count(after_join, "Window") == 1
    assert count(after_join, "Sort |Exchange (?!SinglePartition)") == 0
    assert_results_equal(result_df, run_sql_statement("null_audit", small_tables))


@pytest.mark.parametrize("folder", ["awkward_tables", "empty_tables"])
def test_aligning_by_cell_produces_same_matrix(spark, request, folder):
    inputs = Inputs(spark, request.getfixturevalue(folder))
    pixels_df = inputs.light()
    readings_df = inputs.land()
    # Add synthetic cells: an extra one within each 0.1-degree step, and some with a null longitude.
    shifted_df = readings_df.withColumn("lat", col("lat") + 0.01)
    null_lon_df = readings_df.withColumn("lon", lit(None).cast("double"))
    grids = pixels_df.where(month("time") != 2), readings_df.union(shifted_df).union(
        null_lon_df
    )
    expected = matrix.build_aligned_matrix(*grids).toArrow()
    assert bool(len(expected)) == (folder == "awkward_tables")
    assert_results_equal(matrix.build_aligned_matrix(*grids, by_cell=True), expected)


@pytest.mark.parametrize(("limit", "shuffled"), [(3, False), (2, True)])
def test_lookup_join_avoids_shuffle_within_broadcast_limit(
    spark, frame, limit, shuffled
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    batch_df = frame("key long", [(7,), (7,), (None,)])
    joined_df = join_lookups(
        batch_df, {("key",): lookup_df}, ["key"], max_broadcast_keys=limit
    )
    assert bool(count(get_executed_operators(joined_df), "Exchange")) == shuffled
    assert sorted(joined_df.collect(), key=str) == [(7, -7), (7, -7), (None, None)]


def test_crop_table_uses_no_join(spark, small_tables):
    operators = get_executed_operators(
        crops.build_crop_table(Inputs(spark, small_tables).catalogue())
    )
    assert count(operators, r"\w*Join") == 0


def test_scan_prunes_unused_columns(spark, small_tables):
    operators = get_executed_operators(QUERIES["gdd_annual"](spark, small_tables))
    assert count(operators, "FileScan.*longitude:double,t2m:double>") == 1


def test_regridding_scales_tile_partitions_with_row_count(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(surfaces, "GROUPED_ROWS_PER_TASK", 500)
    inputs = Inputs(spark, small_tables)
    result_df = QUERIES["regrid_by_overlap"](spark, small_tables)
    operators = get_executed_operators(result_df)
    for grid_df in (inputs.light(), inputs.land()):
        num_partitions = math.ceil(grid_df.count() / 500)
        assert (
            count(
                operators,
                rf"Exchange hashpartitioning.*lon_tile\S+, {num_partitions}\)",
            )
            == 1
        )
    assert_results_equal(
        result_df, run_sql_statement("regrid_by_overlap", small_tables)
    )


def test_stress_hours_repartitions_by_row_count_before_aggregating(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(stress, "GROUPED_ROWS_PER_TASK", 500)
    num_partitions = math.ceil(Inputs(spark, small_tables).land().count() / 500)
    result_df = QUERIES["hidden_stress_hours"](spark, small_tables)
    *_, first_op = (
        op
        for op in get_executed_operators(result_df)
        if op.startswith(("Exchange", "HashAggregate"))
    )
    assert count([first_op], rf"Exchange hashpartitioning.*, {num_partitions}\)") == 1
    assert_results_equal(
        result_df, run_sql_statement("hidden_stress_hours", small_tables)
    )
