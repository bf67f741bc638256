"""Temperature-based crop suitability, computed without cross-joining crops and cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    element_at,
    explode,
    first,
    lead,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from sunloam.operators.ranges import (
    RANGE_COLUMNS,
    SPAN_COLUMNS,
    smallest_in_containing_ranges,
    sum_containing_ranges,
    sum_contained_spans,
)
from sunloam.operators.scale import MAX_SPLIT_POINTS, OrdinalScale
from sunloam.operators.series import CELL_KEYS, GRID_KEYS, with_cell_aggregates
from sunloam.runtime import checkpoint
from sunloam.sources.catalogue import TEMPERATURE_COLUMNS

_OPTIMAL_LIMITS = {"optimal_low": "topmn", "optimal_high": "topmx"}
_TOLERABLE_LIMITS = {"tolerable_low": "tmin", "tolerable_high": "tmax"}


def _explode_temperature_ranges(encoded_crops: DataFrame) -> DataFrame:
    """Unpivot each crop into two ranges, marked by 0/1 weights ``optimal`` and ``tolerable``."""
    return encoded_crops.selectExpr(
        "stack(2, optimal_low, optimal_high, 1, 0, tolerable_low, tolerable_high, 0, 1)"
        " AS (low, high, optimal, tolerable)"
    )


def _single_position_spans(scale: OrdinalScale) -> DataFrame:
    """Return one span per position. Precomputing all positions avoids a scan of the cells."""
    return scale.positions().selectExpr("position AS start", "position AS end")


def count_suitable_crops(
    monthly: DataFrame, crops: DataFrame, max_fences: int = MAX_SPLIT_POINTS
) -> DataFrame:
    """Count, per cell and month, the crops for which the temperature is optimal or tolerable."""
    scale = OrdinalScale(crops, TEMPERATURE_COLUMNS, max_fences)
    ranges = _explode_temperature_ranges(
        scale.place(crops, _OPTIMAL_LIMITS | _TOLERABLE_LIMITS)
    )
    crop_counts = sum_containing_ranges(
        _single_position_spans(scale), ranges, ["optimal", "tolerable"], scale
    )
    encoded_months = scale.place(monthly.select(*GRID_KEYS, "Temp"), {"start": "Temp"})
    return scale.attach(encoded_months, crop_counts, ["start"]).select(
        *GRID_KEYS,
        "Temp",
        zeroifnull("optimal").alias("optimal_crops"),
        zeroifnull("tolerable").alias("tolerable_crops"),
    )


def suitable_extent(
    monthly: DataFrame, crops: DataFrame, max_fences: int = MAX_SPLIT_POINTS
) -> DataFrame:
    """Count, per crop, the cell-months and cells with optimal or tolerable temperatures.

    With a cell's months sorted by temperature, a range that contains ``n > 0`` of them also contains
    ``n - 1`` of the intervals between adjacent months, so months minus intervals counts each matching
    cell once. A range covers the whole year if it contains the span from the coldest month to the
    warmest.
    """
    scale = OrdinalScale(crops, TEMPERATURE_COLUMNS, max_fences)
    encoded_crops = scale.place(crops, _OPTIMAL_LIMITS | _TOLERABLE_LIMITS)
    temp_window = Window.partitionBy(*CELL_KEYS).orderBy("this")
    # Each month emits its own span and the interval to the next; the warmest emits the annual span.
    spans = (
        scale.place(monthly.select(*CELL_KEYS, "Temp"), {"this": "Temp"})
        .withColumns(
            {
                "low": first("this").over(temp_window),
                "next": lead("this").over(temp_window),
            }
        )
        .selectExpr("""stack(3,
                this, this,                   1,  1, 0,
                this, next,                   0, -1, 0,
                low,  nvl2(next, NULL, this), 0,  0, 1
            ) AS (start, end, months, cells, whole_years)""")
        .dropna(subset="end")
    )
    range_totals = checkpoint(
        sum_contained_spans(
            _explode_temperature_ranges(encoded_crops),
            spans,
            ["months", "cells", "whole_years"],
            scale,
        )
    )
    for limit_cols, count_aliases in (
        (_OPTIMAL_LIMITS, {"months": "optimal_cell_months", "cells": "optimal_cells"}),
        (
            _TOLERABLE_LIMITS,
            {"months": "tolerable_cell_months", "whole_years": "year_round_cells"},
        ),
    ):
        lookup = range_totals.select(*RANGE_COLUMNS, *count_aliases).toDF(
            *limit_cols, *count_aliases.values()
        )
        encoded_crops = scale.attach(encoded_crops, lookup, list(limit_cols)).fillna(
            0, list(count_aliases.values())
        )
    return encoded_crops.select(
        "crop_id",
        "optimal_cell_months",
        "tolerable_cell_months",
        "optimal_cells",
        "year_round_cells",
    )


def rank_best_crops(
    monthly: DataFrame,
    crops: DataFrame,
    top_n: int = 3,
    max_fences: int = MAX_SPLIT_POINTS,
) -> DataFrame:
    """Return each cell's ``top_n`` crops by number of drought-free months of optimal temperature.

    Ties are broken by the wider absolute temperature range, then by the lower ID.

    A crop's suitable months form a span of the cell's temperatures. For a top-ranked crop, fewer
    than ``top_n`` crops extend further from the start of that span, and fewer than ``top_n`` that
    contain the span beat it on the tie-break. It is therefore enough to look up the highest upper
    bounds among the ranges containing each month, then the top crops for each resulting span.
    """
    scale = OrdinalScale(crops, ["topmn", "topmx"], max_fences)
    ranges = scale.place(crops, {"low": "topmn", "high": "topmx"})
    drought_free = monthly.filter(col("Deep_Drought_Flag") == 0).select(
        *GRID_KEYS, "Temp"
    )
    spans = checkpoint(
        _longest_spans(
            scale.place(drought_free, {"start": "Temp"}), ranges, top_n, scale
        )
    )
    tie_breaker = struct(
        (col("tmin") - col("tmax")).alias("minus_abs_range"), "crop_id"
    )
    candidates = smallest_in_containing_ranges(
        spans, ranges.withColumn("crops", tie_breaker), "crops", top_n, scale
    )
    return _select_top_crops(scale.attach(spans, candidates, SPAN_COLUMNS), top_n)


def _longest_spans(
    encoded_months: DataFrame, ranges: DataFrame, top_n: int, scale: OrdinalScale
) -> DataFrame:
    """Return the spans from each cell-month covered by the ``top_n`` ranges extending highest."""
    with_sort_key = ranges.withColumn("minus_high", -col("high"))
    upper_bounds = smallest_in_containing_ranges(
        _single_position_spans(scale), with_sort_key, "minus_high", top_n, scale
    ).drop("end")
    with_year = with_cell_aggregates(encoded_months, {"year": collect_list("start")})
    months_in_range = F.filter(
        "year", lambda month: month.between(col("start"), -col("minus_high"))
    )
    return (
        scale.attach(with_year, upper_bounds, ["start"])
        .withColumn("minus_high", explode(array_distinct("minus_high")))
        .withColumn("good", months_in_range)
        .selectExpr(
            *CELL_KEYS, "start", "array_max(good) AS end", "size(good) AS good_months"
        )
        .distinct()
    )


def _select_top_crops(spans: DataFrame, top_n: int) -> DataFrame:
    """Rank the candidate ``crops`` of each cell's spans and keep the first ``top_n``.

    A crop can appear under every span it contains. Deduplication keeps its first entry, which has
    its full count of suitable months.
    """
    entry = struct((-col("good_months")).alias("minus_months"), "crop")
    ranking = (
        spans.withColumn("crop", explode("crops"))
        .groupBy(*CELL_KEYS)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *CELL_KEYS, col("entries.crop.crop_id").alias("ids"), "entries.minus_months"
        )
    )
    top_ids = posexplode(F.slice(array_distinct("ids"), 1, top_n)).alias(
        "index", "crop_id"
    )
    first_position = array_position("ids", col("crop_id")).cast("int")
    return ranking.select("*", top_ids).select(
        *CELL_KEYS,
        (col("index") + 1).alias("crop_rank"),
        "crop_id",
        (-element_at("minus_months", first_position)).cast("long").alias("good_months"),
    )
