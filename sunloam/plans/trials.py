"""Enrich field trials with crop attributes and growing conditions, and aggregate their scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from sunloam.operators.lookup import salted_join
from sunloam.operators.series import CELL_KEYS, GRID_KEYS
from sunloam.plans.matrix import ALIGNED_JOIN


def with_matrix_keys(trials: DataFrame) -> DataFrame:
    """Derive each trial's ``time``, ``lat`` and ``lon`` join keys for the aligned matrix."""
    return trials.withColumnRenamed("observed_at", "time").withColumns(
        ALIGNED_JOIN.solar_keys()
    )


def build_trial_features(
    trials: DataFrame, crops: DataFrame, aligned_matrix: DataFrame
) -> DataFrame:
    """Deduplicate trials and inner join them to their matrix row and crop features.

    Popular crops and cells with many trials are hot keys, so both joins are salted.
    """
    keyed_trials = with_matrix_keys(trials)
    deduplicated = keyed_trials.dropDuplicates(["trial_id"])
    with_conditions = salted_join(
        deduplicated, aligned_matrix, GRID_KEYS, ["trial_id"], counted=keyed_trials
    )
    with_crops = salted_join(
        with_conditions, crops, ["crop_id"], ["trial_id"], counted=keyed_trials
    )
    return with_crops.select(
        "trial_id", "score", *crops.columns, *aligned_matrix.columns
    )


def aggregate_monthly_results(trials: DataFrame) -> DataFrame:
    """Return the count and mean score of rated trials per cell and month."""
    grouped_trials = _get_rated_trials(trials).dropna(subset="time").groupBy(*GRID_KEYS)
    return grouped_trials.agg(
        count("*").alias("month_trials"), avg("score").alias("month_score")
    )


def aggregate_cell_results(trials: DataFrame) -> DataFrame:
    """Return the count, mean score and distinct crop count of rated trials per cell, dated or not."""
    return (
        _get_rated_trials(trials)
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("cell_trials"),
            avg("score").alias("cell_score"),
            count_distinct("crop_id").alias("cell_crops"),
        )
    )


def _get_rated_trials(trials: DataFrame) -> DataFrame:
    valid_trials = trials.dropna(subset=list(CELL_KEYS)).filter(
        col("score").between(0, 1)
    )
    return with_matrix_keys(valid_trials).distinct()
