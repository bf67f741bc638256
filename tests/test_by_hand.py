"""Test summaries of a small synthetic region against hand-calculated values.

The region covers seven months and two cells on the equator, where day length is always 12 hours.
"""

import math
from datetime import date, datetime
from itertools import product
from statistics import fmean, pstdev

import pytest

from sunloam.cli import get_queries
from tests.samples import write_tables

QUERIES = get_queries()

# Monthly values from January to July, as (western cell, eastern cell).
DLI = [10, 14, 22, 32, 22, 14, 12.5], [2, 6, 10, 16, 26, 6, 3.5]
TEMP = [0, 4, 12, 20, 20, 36, 13], [6, 8, 10, 20, 24, 20, 17]
MOISTURE = [0.1, 0.1, 0.3, 0.3, 0.3, 0.5, 0.5], [0.3, 0.1, 0.3, 0.1, 0.3, 0.1, 0.2]

# A crop with a two-month growing cycle, and a tile with one value and one null.
CROP_OVERRIDES = {"tmin": "5", "topmn": "18", "topmx": "22", "tmax": "30", "gmin": "45"}
CROP_OVERRIDES |= dict.fromkeys(("liopmn", "liopmx", "limn", "limx"), "clear skies")
TILE = {
    "tile_id": 1,
    "received_at": datetime(2025, 9, 1),
    "lats": [0.025],
    "lons": [4.975, 5.025],
}
TILE |= {"time_units": "days since 2025-01-01", "time_value": 31, "packed": [70, None]}

# The regional mean DLI by month is 6, 10, 16, 24, 24, 10, 8, which averages to 14.
EXPECTED_RESULTS = {
    "dli_summary": (6, 8),
    "radiation_seasonality": ("2025-04", "2025-01", 18),
    "seasonal_curve": (8, -14, 3),
    "peak_structure": (24, 3),
    "light_suitability_summary": (4, 2, 0.5, 4, 2, 0),
    "solar_ranges": (
        69.5 / 7,
        126.5 / 7,
        *(pstdev(cell) / fmean(cell) for cell in DLI),
    ),
    "photoperiod_summary": (12, 12, 12, "2025-01"),
    "temperature_regime": (3, 15, 15),
    # Growing degree days, west: 2 * 31 + 10 * 30 + 10 * 31 + 26 * 30 + 3 * 31.
    # East: 10 * 30 + 14 * 31 + 10 * 30 + 7 * 31.
    "growing_season": (1398, 1251, 1545, 4.5),
    "seasonal_transitions": (16, -23),
    "heat_stress_summary": (2, 1, 50, 0.5),
    "cold_stress_summary": (2, 1, 50, 1),
    "soil_moisture_summary": (25, 20, 30),
    "drought_summary": (2, 2, 100, 1, 50),
    "soil_temperature_summary": (9, 2),
    "climate_stability": (
        fmean(pstdev(cell) / 15.000001 for cell in TEMP),
        fmean([pstdev(MOISTURE[0]) / 0.300001, pstdev(MOISTURE[1]) / 0.200001]),
    ),
}


def make_land_reading(time, lat, lon, temp, moisture=0.3):
    soil_temp = 278.15 + time.month
    values = {
        "t2m": 273.15 + temp,
        "stl1": soil_temp,
        "stl2": soil_temp,
        "swvl1": 0.25,
        "swvl2": moisture,
    }
    return {
        "valid_time": time,
        "latitude": lat,
        "longitude": lon,
        "received_at": time,
        **values,
    }


def make_region_grids(lat, lons, day_length_fn=lambda time: 12):
    light_rows, land_rows = [], []
    for (cell, lon), month in product(enumerate(lons), range(7)):
        time = datetime(2025, month + 1, 1)
        # Add an epsilon to April so that floating-point rounding cannot break its tie with May.
        par = (DLI[cell][month] + 1e-9 * (month == 3)) / day_length_fn(time) / 0.0036
        for lat_offset, lon_offset in product((-0.025, 0.025), repeat=2):
            light_rows.append(
                {
                    "time": time,
                    "lat": lat + lat_offset,
                    "lon": lon + lon_offset,
                    "par": par,
                }
            )
        land_rows.append(
            make_land_reading(time, lat, lon, TEMP[cell][month], MOISTURE[cell][month])
        )
    return {"light_grid": light_rows, "land_grid": land_rows}


@pytest.fixture(scope="module")
def equator(small_tables, tmp_path_factory):
    rows = make_region_grids(0.0, [5.0, 5.1]) | {
        "planning_areas": [
            {
                "area_id": area_id,
                "lat_min": -1,
                "lat_max": 0,
                "lon_min": lon_min,
                "lon_max": 5.1,
            }
            for area_id, lon_min in enumerate([5.0, 5.1, 5.2])
        ],
        "area_crops": [{"area_id": 0, "crop_id": crop_id} for crop_id in (1, 1, 2)],
        "crop_catalogue": [
            CROP_OVERRIDES | {"crop_id": 1},
            CROP_OVERRIDES
            | {
                "crop_id": 2,
                "topmn": "NA",
                "topmx": "2,5",
                "tmax": "61",
                "limn": "Shade",
            },
        ],
        "light_tiles": [TILE, TILE],
    }
    return write_tables(small_tables, tmp_path_factory.mktemp("equator"), rows)


@pytest.fixture(scope="module")
def with_gaps(small_tables, tmp_path_factory):
    """The region plus a northern latitude with null PAR and no March land reading in the west."""
    grids = make_region_grids(0.0, [5.0, 5.1])
    north_grids = make_region_grids(0.1, [5.0, 5.1])
    grids["light_grid"] += [
        pixel | {"par": None} for pixel in north_grids["light_grid"]
    ]
    grids["land_grid"] += north_grids["land_grid"][:2] + north_grids["land_grid"][3:]
    return write_tables(small_tables, tmp_path_factory.mktemp("gaps"), grids)


def collect_normalized_rows(df, *columns):
    """Collect sorted rows, converting timestamps to month numbers and rounding floats."""

    def normalize(value):
        return (
            round(value, 6)
            if isinstance(value, float)
            else getattr(value, "month", value)
        )

    return sorted(
        tuple(map(normalize, row)) for row in df.select(*columns or "*").collect()
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_summaries(spark, equator, name):
    assert tuple(QUERIES[name](spark, equator).first()) == pytest.approx(
        EXPECTED_RESULTS[name]
    )


def test_light_flags_and_maps(spark, equator):
    west_df = QUERIES["solar_features_full_extent"](spark, equator).filter("lon < 5.05")
    assert collect_normalized_rows(
        west_df, "time", "Above_Annual_Mean", "Optimal_hours"
    ) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 12),
        (4, 1, 12),
        (5, 1, 12),
        (6, 0, 0),
        (7, 0, 0),
    ]
    assert collect_normalized_rows(
        QUERIES["preview_rows"](spark, equator), "row_no", "time", "DLI_value"
    ) == [
        (1, 1, 10),
        (2, 1, 2),
        (3, 2, 14),
        (4, 2, 6),
        (5, 3, 22),
    ]
    assert collect_normalized_rows(QUERIES["nth_time_step"](spark, equator)) == [
        (0, 1, 0, 5.0, 10),
        (0, 1, 0, 5.1, 2),
        (6, 7, 0, 5.0, 12.5),
        (6, 7, 0, 5.1, 3.5),
    ]


def test_concat_deduplicates_tiles_and_keeps_overlapping_grid_pixels(spark, equator):
    combined_df = QUERIES["concat_light_grids"](spark, equator)
    assert combined_df.filter("source = 'grid'").count() == 2 * 4 * 7
    tiles_df = combined_df.filter("source = 'tiles'")
    assert collect_normalized_rows(tiles_df, "time", "lon", "par") == [
        (2, 4.975, 70),
        (2, 5.025, None),
    ]


def test_grid_profile_and_null_audit(spark, equator):
    assert collect_normalized_rows(QUERIES["grid_profile"](spark, equator)) == [
        ("climate_monthly_features", 14, 7, 1, 2, 2, 0, 0, 5.0, 5.1),
        ("coarsen_light_grid", 14, 7, 1, 2, 2, 0, 0, 5.0, 5.1),
        ("daily_light_integral", 14, 7, 1, 2, 2, 0, 0, 5.0, 5.1),
        ("land_grid", 14, 7, 1, 2, 2, 0, 0, 5.0, 5.1),
        ("light_grid", 56, 7, 2, 4, 8, -0.025, 0.025, 4.975, 5.125),
    ]
    audit_df = QUERIES["null_audit"](spark, equator).filter("null_count > 0")
    assert collect_normalized_rows(audit_df) == [("DLI_gradient", 2, 2, 14)]


def test_per_cell_climate_metrics(spark, equator):
    assert collect_normalized_rows(QUERIES["climate_map_layers"](spark, equator)) == [
        (0, 5.0, 1545, 0.3, True),
        (0, 5.1, 1251, 0.2, True),
    ]
    west_df = QUERIES["climate_monthly_features"](spark, equator).filter("lon = 5")
    gradients = [
        value
        for _, value in collect_normalized_rows(
            west_df, "time", "Vertical_Moisture_Gradient"
        )
    ]
    assert gradients == [0.15, 0.15, -0.05, -0.05, -0.05, -0.25, -0.25]
    statistics = (
        QUERIES["cell_climate_statistics"](spark, equator).filter("lon = 5").collect()
    )
    stddev = {"Temp": pstdev(TEMP[0]), "SWVL2": pstdev(MOISTURE[0])}
    assert {row.variable: row[3:] for row in statistics} == {
        "Temp": pytest.approx((15, stddev["Temp"], stddev["Temp"] / 15.000001, 36)),
        "SoilTemp_L1": pytest.approx((9, 2, 2 / 9.000001, 6)),
        "SoilTemp_L2": pytest.approx((9, 2, 2 / 9.000001, 6)),
        "SWVL1": (0.25, 0, 0, 0),
        "SWVL2": pytest.approx((0.3, stddev["SWVL2"], stddev["SWVL2"] / 0.300001, 0.4)),
    }


def test_area_summary_sowing_calendar_and_crop_rejects(spark, equator):
    assert collect_normalized_rows(QUERIES["area_climate_summary"](spark, equator)) == [
        (0, 2, 1398, 4.5, 0.25, 14, 1, 1, 2),
        (1, 1, 1251, 4, 0.2, round(69.5 / 7, 6), 0, 0, 1),
        (2, 0, None, None, None, None, 0, 0, 0),
    ]
    # Cold, hot, dry, viable and optimal cell counts over each sowing month and the following month.
    cell_counts = {
        1: (1, 0, 2, 0, 0),
        2: (1, 0, 2, 0, 0),
        3: (0, 0, 1, 1, 0),
        4: (0, 0, 1, 1, 1),
    }
    cell_counts |= {5: (0, 1, 1, 0, 0), 6: (0, 1, 1, 0, 0), 12: (1, 0, 1, 0, 0)}
    assert collect_normalized_rows(QUERIES["crop_sowing_calendar"](spark, equator)) == [
        (0, 1, month, 2, 2, *cell_counts.get(month, [0] * 5)) for month in range(1, 13)
    ]
    assert collect_normalized_rows(QUERIES["crop_rejects"](spark, equator)) == [
        (2, "limn", "Shade", "unknown_light_class"),
        (2, "tmax", "61", "out_of_range"),
        (2, "topmn", "NA", "missing"),
        (2, "topmx", "2,5", "not_a_number"),
    ]


def test_missing_data_handling(spark, with_gaps):
    assert collect_normalized_rows(QUERIES["light_valid_mask"](spark, with_gaps)) == [
        *((0, lon, 7, True, True, True, True) for lon in (5.0, 5.1)),
        *((0.1, lon, 0, False, False, True, False) for lon in (5.0, 5.1)),
    ]
    latitudes_df = QUERIES["incomplete_latitudes"](spark, with_gaps)
    assert collect_normalized_rows(latitudes_df) == [
        (0, 2, 0, True, 0),
        (0.1, 1, 1, False, 1),
    ]
    backfilled_df = QUERIES["climate_gradients_backfilled"](spark, with_gaps).filter(
        "lat > 0 AND lon = 5"
    )
    assert collect_normalized_rows(
        backfilled_df, "time", "Temp_Gradient", "filled_count"
    ) == [
        (1, 4, 3),
        (2, 4, 0),
        (4, 0, 3),
        (5, 0, 0),
        (6, 16, 0),
        (7, -23, 0),
    ]
    assert collect_normalized_rows(
        QUERIES["drought_spells"](spark, with_gaps).filter("lat > 0").drop("lat")
    ) == [
        (5.0, 1, 2, 2, 0.1),
        *((5.1, month, month, 1, 0.1) for month in (2, 4, 6)),
    ]


def test_growing_windows(spark, equator):
    april = datetime(2025, 4, 1)
    may = datetime(2025, 5, 1)
    windows = sorted(QUERIES["growing_windows"](spark, equator).collect())
    assert windows == [(0, 5.0, 2, 2, april, may), (0, 5.1, 1, 1, may, may)]


def test_month_shift_leaves_first_light_and_last_climate_month_unmatched(
    spark, equator
):
    audit_rows = QUERIES["merge_key_audit"](spark, equator).collect()
    counts_by_month = {row.time.month: row[1:] for row in audit_rows}
    matched_months = dict.fromkeys(range(2, 8), (2, 2, 2, 0, 0, 0))
    assert counts_by_month == {
        1: (2, 0, 0, 2, 0, 0),
        **matched_months,
        8: (0, 2, 0, 0, 2, 0),
    }


def test_home_report_includes_only_complete_latitudes_in_bounding_box(
    spark, small_tables, tmp_path
):
    def day_length_hours(time):
        declination = 0.409 * math.sin(
            2 * math.pi * time.timetuple().tm_yday / 365 - 1.39
        )
        return (
            24
            / math.pi
            * math.acos(-math.tan(math.radians(50)) * math.tan(declination))
        )

    grids = make_region_grids(50.0, [6.0, 6.1], day_length_hours)
    for name, out_of_bounds_rows in make_region_grids(40.0, [6.0]).items():
        grids[name] += out_of_bounds_rows
    grids["land_grid"] += make_region_grids(50.1, [6.0, 6.1])["land_grid"][1:]
    folder = write_tables(small_tables, tmp_path, grids)

    day_lengths = [day_length_hours(datetime(2025, month, 1)) for month in range(1, 8)]
    expected = EXPECTED_RESULTS | {
        "photoperiod_summary": (
            fmean(day_lengths),
            day_lengths[6],
            day_lengths[0],
            "2025-07",
        )
    }
    report = QUERIES["home_region_report"](spark, folder).collect()
    assert {row.summary for row in report} == set(expected)
    for name, metrics in expected.items():
        rows = [row for row in report if row.summary == name]
        months = sorted(metric for metric in metrics if isinstance(metric, str))
        values = sorted(metric for metric in metrics if not isinstance(metric, str))
        assert sorted(row.month for row in rows if row.month) == months
        assert sorted(row.value for row in rows if not row.month) == pytest.approx(
            values
        )


def test_daily_gdd_and_stress_hours_masked_by_monthly_mean(
    spark, small_tables, tmp_path
):
    temps = [(1, 0, 0), (1, 12, 30), (1, 12, 42), (2, 0, 2), (2, 12, 8), (3, 0, 14)]
    land_rows = [
        make_land_reading(datetime(2025, 3, day, hour), 1.0, 2.0, temp)
        for day, hour, temp in temps
    ]
    folder = write_tables(small_tables, tmp_path, {"land_grid": land_rows})

    daily_rows = sorted(QUERIES["daily_gdd_accumulation"](spark, folder).collect())
    assert [row.valid_date for row in daily_rows] == [
        date(2025, 3, day) for day in (1, 2, 3)
    ]
    for row, expected in zip(
        daily_rows, [(24, 14, 14, 1), (5, 0, 14, 2), (14, 4, 18, 3)]
    ):
        assert row[3:] == pytest.approx(expected)
    (monthly_row,) = QUERIES["hidden_stress_hours"](spark, folder).collect()
    assert monthly_row[3:] == (pytest.approx(16), 5, 1, 2, True, True)
