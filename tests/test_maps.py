"""Test connected-component labelling and gap filling against pure-Python implementations."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import product
from statistics import fmean

import pytest

from sunloam.operators.gaps import fill_from_neighbours
from sunloam.operators.regions import label_connected_regions
from sunloam.queries import land, light
from tests.compare import run_sql_statement


def get_neighbors(cell):
    layer, row, col = cell
    return [
        (layer, row + d_row, col + d_col)
        for d_row, d_col in ((-1, 0), (1, 0), (0, -1), (0, 1))
    ]


def find_connected_regions(cells):
    """Map each (layer, row, col) to the sorted cells of its connected region."""
    regions = {}
    for seed in cells:
        if seed not in regions:
            members = regions[seed] = [seed]
            for cell in members:
                for neighbour in get_neighbors(cell):
                    if neighbour in cells and neighbour not in regions:
                        regions[neighbour] = members
                        members.append(neighbour)
            members.sort()
    return regions


def reference_fill_gaps(values, passes):
    """Map each (layer, row, col) to its value and the pass that filled it (0 if observed)."""
    known = {cell: (value, 0) for cell, value in values.items() if value is not None}
    for pass_no in range(1, passes + 1):
        neighbour_values = {
            cell: [known[n][0] for n in get_neighbors(cell) if n in known]
            for cell in values
        }
        known = {
            cell: (fmean(samples), pass_no)
            for cell, samples in neighbour_values.items()
            if samples
        } | known
    return {cell: known.get(cell, (None, None)) for cell in values}


def index_by_position(rows, layer_col):
    lats, lons = (sorted({row[axis] for row in rows}) for axis in ("lat", "lon"))
    return {
        (row[layer_col], lats.index(row["lat"]), lons.index(row["lon"])): row
        for row in rows
    }


@pytest.mark.parametrize(("tile_side", "block_side"), [(256, 32), (3, 4), (1, 64)])
def test_regions_merge_across_tile_and_block_boundaries(frame, tile_side, block_side):
    rng = random.Random(1)
    positions = list(product(range(-9, 16), repeat=2))
    cells = {("patchy", *cell) for cell in positions if rng.random() < 0.6}
    cells |= {("solid", *cell) for cell in positions} | {("lone", 40, -40)}
    cells |= {
        ("winding", r, c) for r, c in positions if r % 2 or c == (15 if r % 4 else -9)
    }
    rows = [(*cell, cell[1] / 10, cell[2] / 10) for cell in cells]
    cells_df = frame("kind string, row int, col int, lat double, lon double", rows)
    actual = label_connected_regions(cells_df, "kind", tile_side, block_side).collect()
    assert len(actual) == len(cells)
    assert {row[:3]: row[5:] for row in actual} == {
        cell: (members[0][1] / 10, members[0][2] / 10, len(members))
        for cell, members in find_connected_regions(cells).items()
    }


@pytest.mark.parametrize("tile_side", [256, 10, 3])
def test_gap_filling_is_independent_of_tile_size(frame, tile_side):
    rng = random.Random(2)
    values = {
        (datetime(2025, month, 1), row, col): (
            rng.random() if rng.random() < non_null_fraction else None
        )
        for month, non_null_fraction in {1: 0.0, 2: 0.01, 3: 0.5}.items()
        for row, col in product(range(23), range(31))
    }
    rows = [(*cell, value) for cell, value in values.items()]
    grid_df = frame("time timestamp_ntz, row int, col int, value double", rows)
    actual = fill_from_neighbours(grid_df, "value", 4, "filled_in", tile_side).collect()
    expected = reference_fill_gaps(values, 4)
    assert sorted(row[:3] for row in actual) == sorted(values)
    assert all(row[3:] == pytest.approx(expected[row[:3]]) for row in actual)


@pytest.mark.parametrize("inputs", ["tables", "awkward_tables"])
class TestQueries:
    @pytest.fixture
    def folder(self, request, inputs):
        return request.getfixturevalue(inputs)

    def test_drought_regions(self, spark, folder):
        dry_cells = {
            (row["time"], round(row["lat"] * 10), round(row["lon"] * 10)): (
                row["lat"],
                row["lon"],
            )
            for row in run_sql_statement("land_monthly_means", folder).to_pylist()
            if row["swvl2"] is not None and row["swvl2"] < 0.15
        }
        expected = [
            (cell[0], *dry_cells[cell], *dry_cells[members[0]], len(members))
            for cell, members in find_connected_regions(dry_cells).items()
        ]
        assert (
            sorted(land.drought_regions(spark, folder).collect())
            == sorted(expected)
            != []
        )

    def test_regime_zones(self, spark, folder):
        cells = index_by_position(
            run_sql_statement("solar_map_layers", folder).to_pylist(), "regime"
        )
        zones = defaultdict(list)
        for cell, members in find_connected_regions(cells).items():
            first_cell = cells[members[0]]
            zones[first_cell["lat"], first_cell["lon"], first_cell["regime"]].append(
                cells[cell]["mean_dli"]
            )
        actual = light.solar_regime_zones(spark, folder).collect()
        assert sorted(row[:3] for row in actual) == sorted(zones)
        for row in actual:
            means = [mean for mean in zones[row[:3]] if mean is not None]
            assert row[3:] == pytest.approx(
                (len(zones[row[:3]]), fmean(means) if means else None)
            )

    def test_fill_light_gaps(self, spark, folder):
        cells = index_by_position(
            run_sql_statement("daily_light_integral", folder).to_pylist(), "time"
        )
        expected = reference_fill_gaps(
            {cell: row["DLI"] for cell, row in cells.items()}, 8
        )
        rows = light.fill_light_gaps(spark, folder).collect()
        actual = index_by_position(rows, "time")
        assert len(rows) == len(actual) == len(expected)
        assert all(
            row[3:] == pytest.approx(expected[cell]) for cell, row in actual.items()
        )
