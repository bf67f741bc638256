"""Tests that a multi-year build matches building each year separately."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from sunloam.functions.coordinates import DEFAULT_BBOX
from sunloam.jobs import features
from sunloam.jobs.yearly import ANNUAL_SOLAR_METRICS
from sunloam.queries import combined
from sunloam.sources.schemas import CLIMATE_CELL_STATS
from sunloam.sources.tables import read_table
from tests.compare import assert_results_equal, run_sql_statement

QUERY_NAMES_BY_TABLE = {
    features.SOLAR_TABLE: "solar_features_full_extent",
    features.CLIMATE_TABLE: "climate_features_full_extent",
    features.MATRIX_TABLE: "agro_climate_matrix_aligned",
}


@pytest.fixture(scope="module")
def alone(awkward_tables):
    """Build the expected tables for each year from only that year's rows.

    The light grid is densified first so that pixels are paired as in the multi-year build.
    """
    light_grid = run_sql_statement(
        "expand_light_grid",
        light_grid=run_sql_statement("light_grid_upsert", awkward_tables),
    )
    land_grid = pq.read_table(f"{awkward_tables}/land_grid.parquet")
    return {
        (year, table_name): run_sql_statement(
            query_name,
            light_grid=light_grid.filter(pc.year(pc.field("time")) == year),
            land_grid=land_grid.filter(pc.year(pc.field("valid_time")) == year),
        )
        for year in (2024, 2025)
        for table_name, query_name in QUERY_NAMES_BY_TABLE.items()
    }


@pytest.fixture(scope="module")
def built(spark, awkward_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("yearly")
    return (
        output_dir,
        combined.yearly_feature_tables(
            spark, awkward_tables, str(output_dir)
        ).collect(),
    )


def test_output_tables_match_single_year_builds(spark, built, alone):
    for (year, table_name), expected in alone.items():
        assert len(expected) > 0
        assert_results_equal(
            spark.read.parquet(f"{built[0]}/years/{year}/{table_name}"), expected
        )


def test_summary_metrics_match_feature_tables(built, alone):
    columns_by_table = {
        features.SOLAR_TABLE: ("light_months", "DLI_value", ANNUAL_SOLAR_METRICS),
        features.CLIMATE_TABLE: ("climate_months", "Temp", CLIMATE_CELL_STATS),
    }
    null_metrics = dict.fromkeys([*ANNUAL_SOLAR_METRICS, *CLIMATE_CELL_STATS])
    expected = {}
    for table_name, (count_col, value_col, metrics) in columns_by_table.items():
        for row in (
            row for year in (2024, 2025) for row in alone[year, table_name].to_pylist()
        ):
            if row[value_col] is not None:
                cell = (
                    (round(row[axis] * 10_000) + 500) // 1000 / 10
                    for axis in ("lat", "lon")
                )
                defaults = {**null_metrics, "light_months": 0, "climate_months": 0}
                summary = expected.setdefault((row["time"].year, *cell), defaults)
                summary |= {
                    count_col: summary[count_col] + 1,
                    **{metric: row[metric] for metric in metrics},
                }
    assert len(built[1]) == len(expected)
    for row in built[1]:
        assert dict(zip(row.__fields__[3:], row[3:])) == pytest.approx(
            expected[row[:3]]
        )


def test_rebuilding_one_year_leaves_other_years_unchanged(
    spark, awkward_tables, tmp_path
):
    def list_data_files(year):
        dfs = (
            read_table(spark, str(path)) for path in tmp_path.glob(f"years/{year}/*")
        )
        return sorted(file for df in dfs for file in df.inputFiles())

    combined.yearly_feature_tables(spark, awkward_tables, str(tmp_path), DEFAULT_BBOX)
    files_before = list_data_files(2024), list_data_files(2025)
    rebuilt_df = combined.yearly_feature_tables(
        spark, awkward_tables, str(tmp_path), DEFAULT_BBOX, [2025]
    )
    assert {(row.year, 47 <= row.lat <= 55) for row in rebuilt_df.collect()} == {
        (2025, True)
    }
    assert list_data_files(2024) == files_before[0] != [] and set(
        list_data_files(2025)
    ).isdisjoint(files_before[1])
