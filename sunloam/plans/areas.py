"""Climate summaries and candidate crop-cell pairs for planning areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from sunloam.operators.boxes import join_points_to_boxes
from sunloam.operators.lookup import salted_join
from sunloam.operators.series import per_cell
from sunloam.runtime import checkpoint

# Map each summary column to the matrix column that is averaged or counted over cells.
_MEAN_COLUMNS = {
    "mean_gdd": "GDD_Annual",
    "mean_growing_months": "Active_GDD_Months",
    "mean_swvl2": "SWVL2_Mean",
    "mean_dli": "Mean_Annual_DLI",
}
_COUNT_COLUMNS = {
    "heat_cells": "Heat_Stress",
    "cold_cells": "Cold_Stress",
    "drought_cells": "Deep_Drought_Flag",
}


def summarise_areas(areas: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return one row per area with the main light, heat and drought metrics of its matrix cells."""
    cells = per_cell(
        aligned,
        {name: F.max(name) for name in (_MEAN_COLUMNS | _COUNT_COLUMNS).values()},
    )
    area_metrics = (
        join_points_to_boxes(cells, areas, ["area_id"])
        .groupBy("area_id")
        .agg(
            count("*").alias("cell_count"),
            *(avg(source).alias(name) for name, source in _MEAN_COLUMNS.items()),
            *(F.sum(source).alias(name) for name, source in _COUNT_COLUMNS.items()),
        )
    )
    all_areas = areas.select("area_id").join(area_metrics, "area_id", "left")
    return all_areas.fillna(0, ["cell_count", *_COUNT_COLUMNS])


def build_candidate_pairs(
    areas: DataFrame, area_crops: DataFrame, crops: DataFrame, aligned: DataFrame
) -> DataFrame:
    """Join each area's candidate crops to the matrix rows inside that area, keeping all features.

    Only listed candidates are joined, and the tile join distributes a large area across many tasks.
    """
    with_bounds = salted_join(
        area_crops.distinct(), areas, ["area_id"], ["crop_id"], counted=area_crops
    )
    candidates = checkpoint(
        salted_join(with_bounds, crops, ["crop_id"], ["area_id"], counted=area_crops)
    )
    pairs = join_points_to_boxes(aligned, candidates, ["area_id", "crop_id"])
    return pairs.select("area_id", *crops.columns, *aligned.columns)
