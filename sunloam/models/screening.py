"""Score untested crop varieties with a saved model against a region's mean monthly conditions."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, collect_list, inline, struct

from sunloam.functions.coordinates import Box
from sunloam.models.categories import UNKNOWN_COUNT_COLUMN
from sunloam.models.crop_scores import CODED_COLUMNS, CONDITIONS, predict
from sunloam.operators.grid import filter_to_box
from sunloam.plans.crops import build_crop_table
from sunloam.runtime import checkpoint


def monthly_conditions(aligned_df: DataFrame, box: Box | None) -> DataFrame:
    """Return the unweighted monthly mean of each ``CONDITIONS`` column across cells in ``box``."""
    grouped_by_month = filter_to_box(aligned_df, box).groupBy("time")
    return grouped_by_month.agg(*(avg(name).alias(name) for name in CONDITIONS))


def score_catalogue(
    catalogue_df: DataFrame,
    key_columns: Sequence[str],
    conditions_df: DataFrame,
    model_path: str,
) -> DataFrame:
    """Return the category codes and ``predicted_score`` for each valid catalogue entry and month.

    Entries are cleaned independently and encoded with the model's saved codes, so adding entries
    does not affect the results for others. The conditions (one row per month) are passed to every
    task as a scalar subquery.
    """
    months_array = (
        checkpoint(conditions_df)
        .agg(collect_list(struct("time", *CONDITIONS)))
        .scalar()
    )
    varieties_df = build_crop_table(catalogue_df, coded=()).withColumn(
        "_months", months_array
    )
    variety_months_df = varieties_df.select("*", inline("_months")).drop("_months")
    scored_df = predict(PipelineModel.load(model_path), variety_months_df)
    return scored_df.select(
        *key_columns,
        "time",
        *CODED_COLUMNS,
        UNKNOWN_COUNT_COLUMN,
        "Temp",
        "predicted_score"
    )
