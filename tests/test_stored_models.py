"""Tests for held-out permutation importance and for persisting category codes with saved models."""

import shutil
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, col, expr
from sunloam.models.categories import CategoryEncoder
from sunloam.models.permutation import permutation_importance, with_permuted_values
from sunloam.models.trees import BoostedTrees
from sunloam.operators.encoding import apply_codes
from sunloam.queries import deliveries
from tests.compare import assert_results_equal

TEMPERATURE_FEATURES = {"Temp", "Temp_Anomaly", "SoilTemp_L1", "SoilTemp_L2"}


def test_values_are_permuted_across_partitions(spark):
    def collect_permuted(num_partitions):
        df = spark.range(0, 2000, 1, num_partitions).selectExpr(
            "id", "nullif(id, 7) AS x"
        )
        permuted_df = with_permuted_values(df, ["id"], ["x"], repeats=2)
        return sorted(permuted_df.select("repeat", "id", "donor.x").collect())

    permuted_rows = collect_permuted(4)
    first, second = (
        [row.x for row in permuted_rows if row.repeat == repeat] for repeat in (1, 2)
    )
    assert (
        Counter(first)
        == Counter(second)
        == Counter(n if n != 7 else None for n in range(2000))
    )
    assert first != second and permuted_rows == collect_permuted(3)
    assert 90 < sum((x or 0) < 500 for x in first[:500]) < 160


def test_permutation_importance_matches_manual_calculation(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 7 a", "id % 11 b", "4 flat", "-id idle"
    )
    df = df.withColumn("y", expr("3 * a + b + 4 + id % 2"))
    features = ["a", "b", "flat", "idle"]
    error = expr("3 * a + b + flat - y")
    baseline_rmse, increases = permutation_importance(
        df, ["id"], features, lambda input_df: input_df.withColumn("error", error)
    )
    permuted_rows = with_permuted_values(df, ["id"], features, 3).collect()
    assert (baseline_rmse, increases["flat"], increases["idle"]) == (
        pytest.approx(0.5**0.5),
        0,
        0,
    )
    for name, slope in (("a", 3), ("b", 1)):
        errors = pd.Series(
            slope * (row.donor[name] - row[name]) - row.id % 2 for row in permuted_rows
        )
        rmse = (
            errors.pow(2)
            .groupby([row.repeat for row in permuted_rows])
            .mean()
            .pow(0.5)
            .mean()
        )
        assert increases[name] == pytest.approx(rmse - baseline_rmse)


def test_grouped_features_are_permuted_together(spark):
    df = spark.range(300).selectExpr("id", "id % 7 a", "id % 7 twin", "id % 11 b")
    groups = {"a": ["a"], "twins": ["a", "twin"], "all": ["a", "twin", "b"], "none": []}
    error = expr("a - twin + b - id % 11")
    baseline_rmse, increases = permutation_importance(
        df,
        ["id"],
        groups,
        lambda input_df: input_df.withColumn("error", error),
        repeats=1,
    )
    permuted_rows = with_permuted_values(df, ["id"], ["a", "b"], 1).collect()
    assert (baseline_rmse, increases["twins"], increases["none"]) == (0, 0, 0)
    for group, name in (("a", "a"), ("all", "b")):
        errors = pd.Series(row.donor[name] - row[name] for row in permuted_rows)
        assert increases[group] == pytest.approx(errors.pow(2).mean() ** 0.5)


@pytest.mark.parametrize(
    ("label", "used"), [("a * 1e5 + sign(b)", [0, 2]), ("0.25d", [])]
)
def test_tree_expression_matches_gbt_model_predictions(spark, label, used):
    feature_exprs = {
        "a": "(id % 7 - 3) * 1e-5",
        "flat": "4",
        "b": "if(id % 3 = 0, -1e12, id / 7)",
    }
    df = spark.range(0, 200, 1, 2).selectExpr(
        *(f"{sql} {name}" for name, sql in feature_exprs.items())
    )
    df = df.withColumns(
        {"label": expr(label), "features": array_to_vector(array(*feature_exprs))}
    )
    model = GBTRegressor(maxIter=3, maxDepth=3, stepSize=0.3).fit(df)
    trees = BoostedTrees(model)
    predictions_df = trees.transform(df.select("a", "b"), list(map(col, feature_exprs)))
    assert trees.used == used
    assert_results_equal(
        predictions_df, model.transform(df).select("a", "b", "prediction")
    )


def test_empty_feature_group_skips_prediction(spark):
    scored_row_counts = []

    def with_error(input_df):
        scored_row_counts.append(input_df.count())
        return input_df.withColumn("error", expr("a - id"))

    df = spark.range(20).selectExpr("id", "id a")
    result = permutation_importance(
        df, ["id"], {"none": [], "a": ["a"]}, with_error, repeats=1
    )
    assert (
        scored_row_counts == [20, 20]
        and result.increases["a"] > result.increases["none"] == 0
    )


def test_category_codes_persist_across_save_and_load(frame, tmp_path):
    schema = "kind string, use string"
    train_df = frame(schema, [("tree", "oil"), ("herb", None), ("é", "oil")])
    Pipeline(stages=[CategoryEncoder(["kind", "use"])]).fit(train_df).save(
        f"{tmp_path}/model"
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    test_df = frame(
        schema, [("tree", "oil"), ("bush", "Oil"), ("é", None), (None, "oil ")]
    )
    expected = [(-1, -1, 1), (-1, -1, 2), (1, 0, 0), (2, -1, 0)]
    assert sorted(model.transform(test_df).collect()) == expected
    joined_df = apply_codes(
        test_df, test_df.columns, model.stages[0].entries, max_constant_entries=1
    )
    assert sorted(joined_df.collect()) == [row[:2] for row in expected]
