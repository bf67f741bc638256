"""Test feature table invariants that must hold for any input data and session configuration."""

from datetime import datetime
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunloam.functions.climate import CLIMATE_THRESHOLDS, ClimateThresholds
from sunloam.plans import climate, matrix, solar
from sunloam.sources.inputs import Inputs, land_readings
from sunloam.sources.schemas import LAND_GRID, LIGHT_GRID, to_ddl
from tests.compare import assert_results_equal, settings_of, run_sql_statement


@pytest.fixture(scope="module")
def solar_of(frame):
    """Return a factory that builds a single-cell solar table from monthly radiation values."""

    def build(radiation):
        points = list(product([49.975, 50.025], [9.975, 10.025]))
        monthly_par = [
            (datetime(2025, month, 1), par) for month, par in enumerate(radiation, 1)
        ]
        rows = [
            (time, *point, par) for (time, par), point in product(monthly_par, points)
        ]
        return solar.build_solar_table(
            solar.compute_daily_light(frame(to_ddl(LIGHT_GRID), rows))
        )

    return build


@pytest.fixture(scope="module")
def climate_of(frame):
    """Return a factory that builds a single-cell climate table from monthly moisture values.

    The temperature in month n is n degrees Celsius.
    """

    def build(moisture, thresholds=CLIMATE_THRESHOLDS):
        rows = [
            (
                datetime(2025, month, 15),
                50,
                10,
                *[273.15 + month] * 3,
                soil_water,
                soil_water,
            )
            for month, soil_water in enumerate(moisture, 1)
        ]
        means_df = climate.monthly_means(land_readings(frame(to_ddl(LAND_GRID), rows)))
        features_df = climate.monthly_features(means_df, "line", thresholds)
        return climate.build_climate_table(features_df, thresholds)

    return build


@settings(max_examples=6)
@given(st.lists(st.none() | st.integers(0, 1500), min_size=11, max_size=11))
def test_cell_has_one_peak_month_and_nested_suitability_classes(solar_of, radiation):
    solar_pdf = solar_of([*radiation, 300]).toArrow().to_pandas()
    assert list(solar_pdf.DLI_value[solar_pdf.Is_Peak_Month == 1]) == [
        solar_pdf.DLI_value.max()
    ]
    assert solar_pdf.Suitable_Mid.between(
        solar_pdf.Suitable_High, solar_pdf.Suitable_Low
    ).all()


@settings(max_examples=6)
@given(st.lists(st.floats(0, 0.6), min_size=1, max_size=12))
def test_anomalies_sum_to_zero_and_gradients_sum_to_net_change(climate_of, moisture):
    climate_pdf = climate_of(moisture).toArrow().to_pandas()
    assert np.isclose(climate_pdf.SWVL2_Anomaly.sum(), 0)
    assert np.isclose(climate_pdf.SWVL2_Gradient.sum(), moisture[-1] - moisture[0])


@pytest.mark.parametrize(
    ("moisture", "months", "persistence"),
    [
        ([0.1, 0.3, 0.1], 2, 1),
        ([0.1, 0.1, 0.1], 2, 2),
        ([0.1, 0.1, 0.1], 3, 3),
        ([0.1], 2, None),
    ],
)
def test_drought_persistence_is_capped_by_window_size(
    climate_of, moisture, months, persistence
):
    climate_df = climate_of(moisture, ClimateThresholds(persistence_months=months))
    assert climate_df.first().Deep_Drought_Persistence == persistence


@pytest.mark.parametrize(
    ("pairing", "shift"), [(matrix.SHIFTED_JOIN, 1), (matrix.ALIGNED_JOIN, 0)]
)
def test_solar_climate_join_applies_month_offset(solar_of, climate_of, pairing, shift):
    joined_df = matrix.join_solar_climate(
        solar_of([500] * 12), climate_of([0.3] * 12), pairing
    )
    rows = sorted(matrix.fill_gradients(joined_df).collect())
    assert [row.time.month for row in rows] == list(range(1 + shift, 13))
    for row in rows:
        assert (row.Temp, row.Temp_Gradient) == pytest.approx(
            (row.time.month - shift, 1)
        )


def test_matrix_is_independent_of_row_order_and_session_config(spark, awkward_tables):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings_of(spark, conf_overrides):
        inputs = Inputs(spark, awkward_tables)
        grid_dfs = (df.repartition(5) for df in (inputs.light(), inputs.land()))
        expected = run_sql_statement("agro_climate_matrix_aligned", awkward_tables)
        assert_results_equal(matrix.build_aligned_matrix(*grid_dfs), expected)
