"""Test column functions on boundary values and nulls."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from sunloam.functions import coordinates, dates, packing, solar, stats, text
from sunloam.functions.climate import CLIMATE_THRESHOLDS
from sunloam.functions.solar import LIGHT_THRESHOLDS


@pytest.fixture(scope="module")
def apply(frame):
    """Return a helper that evaluates a column function on argument tuples of the given types."""

    def evaluate(function, types, arguments):
        schema = ", ".join(f"a{i} {dtype}" for i, dtype in enumerate(types))
        df = frame(
            schema, [args if isinstance(args, tuple) else (args,) for args in arguments]
        )
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return evaluate


def day(day_of_year):
    return datetime(2025, 1, 1) + timedelta(days=day_of_year - 1)


def test_daylight_hours_across_latitudes(apply):
    cases = {
        (0.0, day(1)): 12,
        (50.0, day(1)): 7.9533,
        (50.0, day(182)): 16.0709,
        (-20.0, day(246)): 11.6656,
        (80.0, day(1)): 0,
        (80.0, day(182)): 24,
        (None, day(1)): None,
        (10.0, None): None,
    }
    hours = apply(solar.daylight_hours, ["double", "timestamp_ntz"], cases)
    assert hours == pytest.approx(list(cases.values()), abs=1e-4)


@settings(max_examples=10)
@given(
    st.lists(
        st.tuples(st.floats(-90, 90), st.integers(1, 365)), min_size=1, max_size=50
    )
)
def test_daylight_hours_at_opposite_latitudes_sum_to_24(apply, lat_day_pairs):
    def daylight_in_both_hemispheres(lat, time):
        return array(solar.daylight_hours(lat, time), solar.daylight_hours(-lat, time))

    arguments = [(lat, day(day_of_year)) for lat, day_of_year in lat_day_pairs]
    for north, south in apply(
        daylight_in_both_hemispheres, ["double", "timestamp_ntz"], arguments
    ):
        assert 0 <= north <= 24
        assert north + south == pytest.approx(24)


def test_light_integral_and_suitability(apply):
    assert apply(solar.light_integral, ["double"] * 2, [(500.0, 12.0)]) == [
        pytest.approx(21.6)
    ]

    def suitability_flags(dli):
        return array(*map(stats.flag, LIGHT_THRESHOLDS.suitability(dli).values()))

    expected = [[0, 0, 0], [1, 0, 0], [1, 1, 0], [1, 1, 1], [0, 0, 0]]
    assert (
        apply(suitability_flags, ["double"], [11.9, 12.0, 20.0, 30.0, None]) == expected
    )


def test_regime_labels_at_boundary_values(apply):
    cases = {
        (21.0, 0.19): "Bright_Stable",
        (21.0, 0.2): "Bright_Seasonal",
        (12.0, 0.29): "Moderate_Stable",
        (12.0, 0.3): "Low_Unstable",
        (20.0, 0.1): "Low_Unstable",
        (0.0, None): "Low_Unstable",
        (None, None): "Low_Unstable",
    }

    def classify_regime(mean, cv):
        return solar.regime_label(LIGHT_THRESHOLDS.regime_code(mean, cv))

    assert apply(classify_regime, ["double"] * 2, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("test", "holds", "fails"),
    [
        (CLIMATE_THRESHOLDS.is_cold, [4.99], [5.0]),
        (CLIMATE_THRESHOLDS.is_growing, [10.01], [10.0]),
        (CLIMATE_THRESHOLDS.is_hot, [35.01], [35.0]),
        (CLIMATE_THRESHOLDS.is_optimal_temp, [18.0, 30.0], [17.99, 30.01]),
        (CLIMATE_THRESHOLDS.is_dry, [0.149], [0.15]),
        (CLIMATE_THRESHOLDS.is_optimal_moisture, [0.2, 0.4], [0.199, 0.401]),
    ],
)
def test_climate_thresholds(apply, test, holds, fails):
    flags = apply(
        lambda value: stats.flag(test(value)), ["double"], [*holds, *fails, None]
    )
    assert flags == [1] * len(holds) + [0] * (len(fails) + 1)


def test_degree_days_scale_with_days_in_month(apply):
    def monthly_gdd(temp, time):
        return CLIMATE_THRESHOLDS.daily_gdd(temp) * dates.days_in_month(time)

    arguments = [
        (10.0, day(1)),
        (11.0, day(1)),
        (15.0, day(40)),
        (15.0, day(-320)),
        (None, day(1)),
    ]
    assert apply(monthly_gdd, ["double", "timestamp_ntz"], arguments) == [
        0,
        31,
        140,
        145,
        0,
    ]


def test_half_even_and_half_up_rounding(apply):
    midpoints = [47.05, 47.15, 47.25, 47.35, -0.15, -0.05]
    assert apply(coordinates.tenths_half_even, ["double"], midpoints) == [
        470,
        472,
        472,
        474,
        -2,
        0,
    ]
    assert apply(coordinates.tenths_half_up, ["double"], midpoints) == [
        471,
        472,
        473,
        474,
        -1,
        0,
    ]
    assert apply(coordinates.tenths_half_up, ["double"], [47.04999923706055]) == [471]


def test_bounding_box_rejects_inverted_bounds():
    with pytest.raises(ValueError):
        coordinates.Box(55, 47, 5, 15)


def test_parse_number_accepts_only_finite_decimals(apply):
    valid = {" 12 ": 12, ".5": 0.5, "5.": 5, "+1.2e+01": 12, "-7": -7}
    invalid = [
        "12,5",
        "10-15",
        "1d",
        "1_0",
        "0x1A",
        "inf",
        "NaN",
        "1e999",
        ".",
        "",
        "1\n",
        "٣",
    ]
    assert apply(text.parse_number, ["string"], valid) == list(valid.values())
    assert apply(text.parse_number, ["string"], invalid) == [None] * len(invalid)


def test_missing_tokens_and_light_classes_are_case_and_whitespace_sensitive(apply):
    tokens = ["NA", "", "na", " NA"]
    assert apply(text.missing_to_null, ["string"], tokens) == [None, None, "na", " NA"]
    classes = [
        *text.LIGHT_CLASSES,
        "Very bright",
        "very bright ",
        "very bright,clear skies",
        "",
    ]
    assert apply(text.light_level, ["string"], classes) == [
        1,
        2,
        3,
        4,
        5,
        None,
        None,
        None,
        None,
    ]


def test_decodes_relative_times(apply):
    cases = {
        ("hours since 1900-01-01 00:00:00.0", 1095744.0): datetime(2025, 1, 1),
        ("days since 2025-9-6", 1.0): datetime(2025, 9, 7),
        ("days since 1990-01-01", 12784 + 1 / 24): datetime(2025, 1, 1, 1),
        ("minutes since 2025-01-01T00:30", -30.0): datetime(2025, 1, 1),
        ("months since 2025-01-01", 1.0): None,
        ("days since 2025-13-01", 1.0): None,
        ("days since 2025-01-01", 1e18): None,
        ("days since 2025-01-01", float("nan")): None,
    }
    assert apply(packing.decode_time, ["string", "double"], cases) == list(
        cases.values()
    )
