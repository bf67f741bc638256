"""Test crop temperature matching against a brute-force comparison of every crop and cell."""

import random
from datetime import datetime

import pytest

from sunloam.plans import crop_fit

MONTHLY_CLIMATE_SCHEMA = (
    "time timestamp_ntz, lat double, lon double, Temp double, Deep_Drought_Flag long"
)
CROPS_SCHEMA = "crop_id long, topmn double, topmx double, tmin double, tmax double"

# max_fences=4 forces the code path used when the temperature limits do not fit in memory.
pytestmark = pytest.mark.parametrize("max_fences", [8192, 4])


def random_temperature(rng):
    """Return a random temperature, biased toward ties with crop limits, including -0.0 and 0.0."""
    return rng.choice([-0.0, 0.0, float(rng.randrange(-3, 12)), rng.uniform(-5, 14)])


@pytest.fixture(scope="module")
def crops():
    rng = random.Random(3)
    limits = [[random_temperature(rng) for _ in range(4)] for _ in range(60)]
    return [
        (crop_id, *rng.choice([limits[0], *limits[crop_id:][:2]]))
        for crop_id in range(58)
    ]


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(4)
    random_cells = [
        [(random_temperature(rng), rng.random() < 0.2) for _ in range(7)]
        for _ in range(40)
    ]
    return dict(
        enumerate(
            [*random_cells, [(99.0, False)] * 7, [(5.0, True)] * 7, [(5.0, False)] * 7]
        )
    )


@pytest.fixture
def frames(frame, cells, crops):
    climate_rows = [
        (datetime(2025, month, 1), lat, 0, temp, int(is_dry))
        for lat, readings in cells.items()
        for month, (temp, is_dry) in enumerate(readings, 1)
    ]
    return frame(MONTHLY_CLIMATE_SCHEMA, climate_rows), frame(CROPS_SCHEMA, crops)


def test_count_suitable_crops(frames, crops, max_fences):
    actual = crop_fit.count_suitable_crops(*frames, max_fences=max_fences).collect()
    assert len(actual) == frames[0].count()
    for row in actual:
        assert row.optimal_crops == sum(
            crop[1] <= row.Temp <= crop[2] for crop in crops
        )
        assert row.tolerable_crops == sum(
            crop[3] <= row.Temp <= crop[4] for crop in crops
        )


def test_suitable_extent(frames, cells, crops, max_fences):
    def count_months_in_range(low, high):
        return [
            sum(low <= temp <= high for temp, _ in readings)
            for readings in cells.values()
        ]

    expected = []
    for crop_id, *limits in crops:
        optimal = count_months_in_range(*limits[:2])
        tolerable = count_months_in_range(*limits[2:])
        optimal_cell_count = len(cells) - optimal.count(0)
        expected.append(
            (
                crop_id,
                sum(optimal),
                sum(tolerable),
                optimal_cell_count,
                tolerable.count(7),
            )
        )
    assert (
        sorted(crop_fit.suitable_extent(*frames, max_fences=max_fences).collect())
        == expected
    )


@pytest.mark.parametrize("count", [3, 40])
def test_rank_best_crops(frames, cells, crops, max_fences, count):
    expected = []
    for lat, readings in cells.items():
        ranking = sorted(
            (
                -sum(low <= temp <= high and not is_dry for temp, is_dry in readings),
                tmin - tmax,
                crop_id,
            )
            for crop_id, low, high, tmin, tmax in crops
        )
        expected += [
            (lat, 0, rank, crop_id, -neg_month_count)
            for rank, (neg_month_count, _, crop_id) in enumerate(ranking[:count], 1)
            if neg_month_count
        ]
    assert (
        sorted(crop_fit.rank_best_crops(*frames, count, max_fences).collect())
        == expected
    )
