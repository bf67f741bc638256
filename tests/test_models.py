"""Tests for ML and approximate queries, checked by held-out accuracy and against exact values."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sunloam.models import similarity
from sunloam.models.similarity import CLIMATE_FEATURES
from sunloam.operators.correlation import pairwise_correlations
from sunloam.queries import combined, land
from sunloam.runtime import checkpoint
from sunloam.sources.schemas import LAND_VARIABLES
from tests.compare import settings_of, run_sql_statement

TEMPERATURE_FEATURES = {"Temp", "Temp_Anomaly", "SoilTemp_L1", "SoilTemp_L2"}
CROP_TEMPERATURE_FEATURES = {"tmin", "topmn", "topmx", "tmax", "temp_opt_center"}


def to_pandas(df):
    return df.toArrow().to_pandas()


def error_ratio(predictions):
    errors = predictions[["predicted_score", "baseline_score"]].sub(
        predictions.score, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    return model_rmse / baseline_rmse


def test_correlations_are_stable_with_large_offsets_and_unpaired_outliers(spark, frame):
    steps = np.arange(60) % 7
    rows = [(1e9 + step, float(step**2), 0.1) for step in steps.tolist()] + [
        (1e18, None, 5.0)
    ]
    input_df = frame("a double, b double, c double", rows).repartition(3)
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        correlations = {
            row[:2]: row[2:] for row in pairwise_correlations(input_df, "abc").collect()
        }
    assert correlations["a", "b"] == (
        60,
        pytest.approx(np.corrcoef(steps, steps**2)[0, 1], abs=1e-6),
    )
    assert correlations["b", "c"] == (60, None)


@pytest.mark.parametrize("warmth", [[1.0], [0.1, 0.1, 0.1], [1.0, 2.0, 2.0, 9.0]])
def test_zones_and_analogues_handle_very_few_cells(frame, warmth):
    schema = ", ".join(f"{name} double" for name in ("lat", "lon", *CLIMATE_FEATURES))
    rows = [(lat, 0, gdd, 0.1, 0.3, 20) for lat, gdd in enumerate(warmth)]
    cells_df = frame(schema, [*rows, (-1, 0, 5, 0.1, 0.3, None)])
    zones = to_pandas(similarity.climate_zones(cells_df))
    assert len(zones) == len(warmth) and zones.zone.between(1, 6).all()
    assert zones.groupby(["GDD_Annual", "zone"]).ngroups == len(set(warmth))
    analogues = to_pandas(similarity.climate_analogues(cells_df))
    assert len(analogues) == len(warmth) * (len(warmth) - 1)


@pytest.mark.parametrize("inputs", ["tables", "awkward_tables"])
class TestOnGrids:
    @pytest.fixture
    def folder(self, request, inputs):
        return request.getfixturevalue(inputs)

    @pytest.fixture
    def scaled(self, folder):
        matrix = run_sql_statement("agro_climate_matrix_aligned", folder).to_pandas()
        cells = matrix.groupby(["lat", "lon"])[list(CLIMATE_FEATURES)].first().dropna()
        return (cells - cells.mean()) / cells.std(ddof=0)

    @pytest.fixture
    def readings(self, folder):
        rows = run_sql_statement("land_readings", folder).to_pandas()
        return rows.assign(month=rows.valid_time.dt.strftime("%Y-%m"))

    def test_zone_clusters_are_compact_and_converged(self, spark, folder, scaled):
        zones = (
            to_pandas(combined.climate_zones(spark, folder))
            .set_index(["lat", "lon"])
            .sort_index()
        )
        assert zones.index.equals(scaled.index) and set(zones.zone) == {
            1,
            2,
            3,
            4,
            5,
            6,
        }
        centroids = scaled.groupby(zones.zone).mean().to_numpy()
        sq_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(zones)), zones.zone - 1]
        assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
        assert assigned_sq_distances.sum() <= 0.6 * scaled.size

    def test_analogues_match_exact_nearest_neighbours(self, spark, folder, scaled):
        analogues = to_pandas(combined.climate_analogues(spark, folder))
        analogues = analogues.sort_values(["lat", "lon", "analogue_rank"])
        distances = np.linalg.norm(
            scaled.to_numpy()[:, None] - scaled.to_numpy(), axis=2
        )
        assert np.allclose(analogues.distance, np.sort(distances)[:, 1:6].ravel())
        analogue_features = scaled.loc[
            list(zip(analogues.analogue_lat, analogues.analogue_lon))
        ].to_numpy()
        cell_features = scaled.to_numpy().repeat(5, axis=0)
        assert np.allclose(
            analogues.distance,
            np.linalg.norm(analogue_features - cell_features, axis=1),
        )

    def test_approx_quantiles_are_within_rank_tolerance(self, spark, folder, readings):
        rows = land.approx_land_quantiles(spark, folder).collect()
        assert len(rows) == 5 * readings.month.nunique()
        for row in rows:
            values = readings[readings.month == row.year_month][row.variable].dropna()
            assert row.value_count == len(values)
            for rank, estimate in zip((0.05, 0.5, 0.95), row[3:]):
                assert (
                    (values < estimate).mean() - 0.005
                    <= rank
                    <= (values <= estimate).mean() + 0.005
                )

    def test_approx_coverage_is_close_to_exact_counts(self, spark, folder, readings):
        groups = {"all": readings, **dict(list(readings.groupby("month")))}
        rows = land.approx_grid_coverage(spark, folder).collect()
        assert sorted(row.year_month for row in rows) == sorted(groups)
        for row in rows:
            usable = groups[row.year_month].dropna(subset=list(LAND_VARIABLES))
            assert (row.row_count, row.usable_rows) == (
                len(groups[row.year_month]),
                len(usable),
            )
            exact_counts = [
                usable.groupby(["lat", "lon", *extra_keys]).ngroups
                for extra_keys in ([], ["valid_time"])
            ]
            assert list(row[3:]) == pytest.approx(exact_counts, rel=0.03)
