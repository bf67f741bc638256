"""Tests for area-weighted regridding, annual harmonics and interval aggregation against brute-force results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sunloam.operators.harmonics import fit_annual_harmonics
from sunloam.operators.intervals import aggregate_intervals_at_points
from sunloam.operators.overlap import SquareGrid, regrid_by_area
from sunloam.plans.history import weather_history
from sunloam.plans.surfaces import fit_seasonal_harmonics
from sunloam.queries import combined
from sunloam.sources.schemas import CROP_TRIALS, LAND_DELIVERIES, to_ddl
from tests.compare import count, get_executed_operators, run_sql_statement

MAY = datetime(2025, 5, 1)


def square_bounds(lat, lon, side):
    return (
        max(lat - side / 2, -90),
        min(lat + side / 2, 90),
        lon - side / 2,
        lon + side / 2,
    )


def intersection_area(*squares):
    south, north, west, east = (
        agg_fn(edges) for agg_fn, edges in zip([max, min] * 2, zip(*squares))
    )
    band_height = math.sin(math.radians(north)) - math.sin(math.radians(south))
    return band_height * (east - west) if south < north and west < east else 0


@pytest.mark.parametrize(
    ("side", "shift"), [("0.05", "0.025"), ("0.1", "0"), ("0.7", "0.13")]
)
def test_regridding_matches_brute_force_and_conserves_total(frame, side, shift):
    rng, side, shift = random.Random(3), Fraction(side), Fraction(shift)
    lats = [
        base + shift + step * side for base in (-90, 0, 47, 89) for step in range(-1, 2)
    ]
    source_values = {
        (lat, shift + step * side): rng.choice([None, 0.0, rng.random(), rng.random()])
        for lat, step in product(lats, range(-2, 2))
    }
    rows = [
        (MAY, float(lat), float(lon), value)
        for (lat, lon), value in source_values.items()
    ]
    grid_df = frame("time timestamp_ntz, lat double, lon double, x double", rows)
    result_rows = regrid_by_area(
        [SquareGrid(grid_df, float(side), ["x"])], [10, 4, 3]
    ).collect()

    overlaps = defaultdict(list)
    offsets = range(-5, 6)
    for ((lat, lon), value), cells_per_deg, dy, dx in product(
        source_values.items(), [10, 4, 3], offsets, offsets
    ):
        centre = Fraction(round(lat * cells_per_deg) + dy, cells_per_deg), Fraction(
            round(lon * cells_per_deg) + dx, cells_per_deg
        )
        target = square_bounds(*centre, Fraction(1, cells_per_deg))
        if value is not None and (
            area := intersection_area(square_bounds(lat, lon, side), target)
        ):
            overlaps[cells_per_deg, *map(float, centre)].append(
                (value, area / intersection_area(target))
            )
    assert sorted((row[0], row.lat, row.lon) for row in result_rows) == sorted(overlaps)
    totals = defaultdict(float)
    for cells_per_deg, _, lat, lon, value, coverage in result_rows:
        values, weights = zip(*overlaps[cells_per_deg, lat, lon])
        assert (value, coverage) == pytest.approx(
            (np.average(values, weights=weights), sum(weights))
        )
        totals[cells_per_deg] += (
            value
            * coverage
            * intersection_area(square_bounds(lat, lon, 1 / cells_per_deg))
        )
    expected_total = sum(
        (value or 0) * intersection_area(square_bounds(*coords, side))
        for coords, value in source_values.items()
    )
    assert list(totals.values()) == pytest.approx([expected_total] * 3)


def test_recovers_known_harmonics_despite_missing_months(frame):
    harmonics = {
        "summer": (280, 9, 201.5),
        "winter": (0.3, 0.05, 364.75),
        "weak": (1e6, 0.01, 0.25),
    }
    days = [
        datetime(year, 1, 1) + timedelta(n)
        for year in (2024, 2025)
        for n in range(3, 365, 11)
    ]
    observed_days = [day for day in days if day.month not in (1, 6, 7, 8, 12)]
    rows = [
        (
            name,
            day,
            level
            + amplitude * math.cos(math.tau * (day.timetuple().tm_yday - peak) / 365),
        )
        for (name, (level, amplitude, peak)), day in product(
            harmonics.items(), observed_days
        )
    ]
    rows += [("flat", day, 0.1) for day in days] + [("none", MAY, None)]
    rows += [("short", day, day.day * 1.0 if day.month < 6 else None) for day in days]
    fitted_df = fit_annual_harmonics(
        frame("name string, time timestamp_ntz, x double", rows), ["name"], "x"
    )
    operators = get_executed_operators(fitted_df)
    assert (
        count(operators, "Exchange"),
        count(operators, r"\w*(Python|Arrow|Join)"),
    ) == (1, 0)
    fits = {row.name: row[2:] for row in fitted_df.collect()}
    assert fits.pop("flat") == (12, 0.1, 0.0, None, 0.0)
    assert fits.pop("short") == (5, None, None, None, None)
    assert fits == {
        name: pytest.approx((7, *params, 0), abs=1e-5)
        for name, params in harmonics.items()
    }


@pytest.mark.parametrize("inputs", ["small_tables", "awkward_tables"])
def test_seasonal_harmonics_match_least_squares_fit_per_series(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    readings = pd.read_parquet(f"{folder}/land_grid.parquet")
    readings = readings.assign(Temp=readings.t2m - 273.15, SWVL2=readings.swvl2)
    by_day = readings.groupby(
        ["latitude", "longitude", readings.valid_time.dt.normalize()]
    )
    land = (
        by_day[["Temp", "SWVL2"]]
        .mean()
        .rename_axis(["lat", "lon", "time"])
        .reset_index()
    )
    light = (
        run_sql_statement("daily_light_integral", folder)
        .to_pandas()
        .drop(columns="Daylight_hours")
    )
    points = pd.concat(
        pdf.melt(["lat", "lon", "time"]) for pdf in (land, light)
    ).dropna()
    fits = {
        row[:3]: row for row in combined.seasonal_harmonics(spark, folder).collect()
    }
    for key, group in points.groupby(["variable", "lat", "lon"]):
        row, angle = fits.pop(key), math.tau * group.time.dt.dayofyear.to_numpy() / 365
        assert (row.point_count, row.month_count) == (
            len(group),
            group.time.dt.month.nunique(),
        )
        assert (row.level is None) == (row.month_count < 6)
        if row.level is not None:
            design_matrix = np.column_stack([angle**0, np.cos(angle), np.sin(angle)])
            expected_curve = (
                design_matrix @ np.linalg.lstsq(design_matrix, group.value)[0]
            )
            curve = row.level + row.amplitude * np.cos(
                angle - math.tau * (row.peak_day or 0) / 365
            )
            assert (
                curve == pytest.approx(expected_curve)
                and 0 <= (row.peak_day or 0) < 365
            )
            assert row.rmse == pytest.approx(
                np.sqrt(np.mean((group.value - expected_curve) ** 2)), abs=1e-7
            )
    assert not fits


def test_seasonal_harmonics_shuffle_points_instead_of_partial_aggregates(
    spark, small_tables
):
    operators = get_executed_operators(combined.seasonal_harmonics(spark, small_tables))
    assert count(operators, "Exchange.*variable") == 0
    assert count(operators, r"Exchange hashpartitioning\(lat#\d+, lon#\d+, \d+\)") == 2


def test_null_nan_and_signed_zero_keys_get_one_fit_each(frame):
    # Synthetic readings: each cell appears twice, the zero and NaN latitudes once with each sign.
    lats = (None, None, 0.0, -0.0, math.nan, -math.nan)
    times = [None, *(datetime(2025, month, 1) for month in range(1, 13))]
    rows = [(time, lat, 5.0, None, 0.25) for time, lat in product(times, lats)]
    grid_schema = "time timestamp_ntz, lat double, lon double"
    pixels_df = frame(f"{grid_schema}, par double", [])
    readings_df = frame(f"{grid_schema}, t2m double, swvl2 double", rows).repartition(3)
    fits = fit_seasonal_harmonics(pixels_df, readings_df).collect()
    assert sorted(str(row.lat) for row in fits) == ["0.0", "None", "nan"]
    assert {(row.variable, *row[3:]) for row in fits} == {
        ("SWVL2", 13, 12, 0.25, 0, None, 0)
    }
    assert not fit_seasonal_harmonics(pixels_df, readings_df.limit(0)).collect()


def test_interval_aggregates_match_brute_force_at_each_point(frame):
    rng = random.Random(5)
    timestamps = [
        *range(40),
        *(rng.randrange(2**bits) for bits in range(6, 62) for _ in range(3)),
    ]
    intervals = [
        (rng.choice("ab"), *rng.choices(timestamps, k=2), n) for n in range(500)
    ]
    intervals += [("a", ts, ts + n % 3, n) for n, ts in enumerate(timestamps)]
    points = [(key, ts + step) for key, ts, step in product("abc", timestamps, (0, 1))]
    intervals_df = frame("key string, first long, last long, n long", intervals)
    points_df = frame("key string, moment long", [*points, ("a", None)])
    aggregations = {"n": F.sum, "top": F.max}
    result_rows = aggregate_intervals_at_points(
        points_df, intervals_df.withColumn("top", col("n")), ["key"], aggregations
    ).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(set(points))
    for key, ts, total, max_value in result_rows:
        matches = [
            n
            for interval_key, start, end, n in intervals
            if interval_key == key and start <= ts <= end
        ]
        assert (total, max_value) == (
            (sum(matches), max(matches)) if matches else (None, None)
        )


def test_weather_history_is_point_in_time_correct(frame):
    def at_hour(offset):
        return datetime(2025, 9, 1) + timedelta(hours=offset)

    def make_reading(valid_hour, received_hour, celsius, member=None):
        return (
            at_hour(valid_hour),
            47.200001,
            5.2,
            273.15 + celsius,
            *[None] * 4,
            member,
            at_hour(received_hour),
        )

    readings = [
        make_reading(0, 10, 5),
        make_reading(0, 10, 5),
        make_reading(0, 20, 7, member=0),
        make_reading(0, 20, 6),
        make_reading(0, 15, 1, member=1),
        make_reading(30, 25, 10),
    ]
    expected = {
        9: (0, None),
        10: (1, 5),
        19: (2, 3),
        20: (2, 4),
        29: (2, 4),
        30: (3, 6),
    }
    expected |= {719: (3, 6), 720: (1, 10), 750: (0, None)}
    trials = [(hour, None, 47.15, 5.24, at_hour(hour), None) for hour in expected] * 2
    trials += [
        (-1, None, 47.2, 5.2, None, None),
        (-2, None, None, None, at_hour(30), None),
    ]
    history_df = weather_history(
        frame(to_ddl(CROP_TRIALS), trials), frame(to_ddl(LAND_DELIVERIES), readings)
    )
    assert sorted(
        history_df.select(
            "trial_id", "reading_count", F.round("mean_temp", 9)
        ).collect()
    ) == [
        (-2, 0, None),
        (-1, 0, None),
        *((hour, *stats) for hour, stats in expected.items()),
    ]
