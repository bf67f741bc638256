"""Tests that an incremental matrix refresh matches a full rebuild and recomputes only affected cells."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from sunloam.functions.dates import timestamp_ntz_literal
from sunloam.jobs import propagation, updates
from sunloam.jobs.propagation import Feed, refresh_matrix
from sunloam.queries import deliveries
from sunloam.sources.inputs import Inputs
from sunloam.sources.versioned import Delivery, VersionedTable
from tests.compare import assert_results_equal, run_sql_statement, stopped_at


class GridStore:
    """Versioned light and land tables that tests append synthetic deliveries to."""

    def __init__(self, inputs, output):
        self.spark, self.output = inputs.spark, output
        self.light, self.land = (
            VersionedTable(self.spark, f"{output}/{i}") for i in range(2)
        )
        self.light.append(
            Delivery("first"), updates.average_duplicate_pixels(inputs.light())
        )
        updates.merge_land_readings(
            self.land, Delivery("first"), inputs.land_deliveries()
        )

    def revise(self, table, condition, **column_exprs):
        num_deliveries = len(table.deliveries())
        overrides = {name: F.expr(expr) for name, expr in column_exprs.items()}
        overrides["received_at"] = timestamp_ntz_literal(
            datetime(2030, 1, num_deliveries)
        )
        revised_df = (
            table.read(table.folders()[:1]).filter(condition).withColumns(overrides)
        )
        if table is self.land:
            updates.merge_land_readings(
                table, Delivery(str(num_deliveries)), revised_df
            )
        else:
            table.append(Delivery(str(num_deliveries)), revised_df)

    def refresh(self):
        """Refresh the matrix, check it against the SQL reference, and return (all cells, recomputed cells)."""
        result = refresh_matrix(
            self.spark, Feed.of(self.light), Feed.of(self.land), self.output
        )
        light_df = updates.read_light(self.light)
        land_df = updates.read_land_readings(self.land)
        latest_tables = {
            "light_grid": light_df.toArrow(),
            "land_grid": land_df.toArrow(),
        }
        assert_results_equal(
            result.matrix,
            run_sql_statement("agro_climate_matrix_aligned", **latest_tables),
        )
        cells = result.matrix.selectExpr(
            "int(rint(lat * 10))", "int(rint(lon * 10))"
        ).collect()
        return sorted(set(cells)), (
            None if result.cells is None else sorted(result.cells.collect())
        )


def near_cell_predicate(cell, lat_col="latitude", lon_col="longitude"):
    return f"abs({lat_col} * 10 - {cell[0]}) < 0.3 AND abs({lon_col} * 10 - {cell[1]}) < 0.3"


@pytest.fixture
def grids(spark, small_tables, tmp_path):
    return GridStore(Inputs(spark, small_tables), str(tmp_path))


def test_revisions_to_existing_months_recompute_only_affected_cells(grids):
    cells, recomputed = grids.refresh()
    warmer_cell, nulled_cell, brighter_cell = cells[:3]
    assert recomputed is None

    grids.revise(
        grids.land,
        f"{near_cell_predicate(warmer_cell)} AND month(valid_time) = 7",
        t2m="t2m + 9",
    )
    grids.revise(
        grids.land,
        f"{near_cell_predicate(nulled_cell)} AND month(valid_time) = 2",
        stl2="double(NULL)",
    )
    with stopped_at(propagation, "_matrix_rows"):
        grids.refresh()
    assert grids.refresh() == (
        [cell for cell in cells if cell != nulled_cell],
        [warmer_cell, nulled_cell],
    )

    pixel_predicate = near_cell_predicate(
        (brighter_cell[0] - 0.25, brighter_cell[1] - 0.25), "lat", "lon"
    )
    grids.revise(grids.light, f"{pixel_predicate} AND month(time) = 5", par="900d")
    grids.revise(grids.land, near_cell_predicate(nulled_cell))
    assert grids.refresh() == (cells, [nulled_cell, brighter_cell])
    assert grids.refresh() == (cells, [])


def test_new_latitude_or_month_triggers_full_rebuild(grids):
    cells, _ = grids.refresh()
    min_lat = grids.light.read().agg(F.min("lat")).first()[0]
    grids.revise(
        grids.light, f"lat = {min_lat}d", lat=f"{min_lat - 0.05:.3f}d", par="100d"
    )
    assert grids.refresh()[1] is None
    next_year_expr = "valid_time + INTERVAL 1 YEAR"
    grids.revise(
        grids.land,
        f"{near_cell_predicate(cells[5])} AND month(valid_time) = 1",
        valid_time=next_year_expr,
    )
    assert grids.refresh() == ([cells[5]], None)


def test_deduplicates_only_months_present_in_multiple_deliveries(grids, monkeypatch):
    grids.revise(
        grids.land, "month(valid_time) = 7 AND hour(valid_time) < 12", t2m="t2m + 9"
    )
    latest_land = updates.read_land_readings(grids.land).toArrow()
    original_latest_readings = updates.latest_readings
    deduplicated_months = set()

    def spy_latest_readings(readings_df):
        deduplicated_months.update(
            row[0] for row in readings_df.select(month("valid_time")).collect()
        )
        return original_latest_readings(readings_df)

    monkeypatch.setattr(updates, "latest_readings", spy_latest_readings)
    means_df = propagation.refresh_means(
        grids.spark, Feed.of(grids.land), f"{grids.output}/means"
    )
    assert deduplicated_months == {7}
    assert_results_equal(
        means_df, run_sql_statement("land_monthly_means", land_grid=latest_land)
    )


def test_change_report_writes_nothing_without_new_deliveries(
    spark, small_tables, tmp_path
):
    first_report_df = deliveries.delivery_change_report(
        spark, small_tables, str(tmp_path)
    )
    files_before = sorted(Path(tmp_path).rglob("*"))
    assert_results_equal(
        deliveries.delivery_change_report(spark, small_tables, str(tmp_path)),
        first_report_df,
    )
    assert sorted(Path(tmp_path).rglob("*")) == files_before
