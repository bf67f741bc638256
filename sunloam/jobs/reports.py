"""Regional report: the tables behind its maps and curves, and its summary metrics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sunloam.functions.coordinates import DEFAULT_BBOX, Box
from sunloam.operators.axes import POSITION_COLUMNS
from sunloam.operators.grid import GapRule, union_with_label
from sunloam.plans import climate, climate_summaries, solar, solar_summaries
from sunloam.runtime import checkpoint, run_concurrently
from sunloam.sources.tables import write_table


def write_report(
    pixels: DataFrame,
    readings: DataFrame,
    output: str,
    bbox: Box | None = DEFAULT_BBOX,
    gap_rule: GapRule = "line",
) -> DataFrame:
    """Write the report for a bounding box to ``<output>/report`` and return its summary metrics.

    The report covers the same cells as the feature tables for that bounding box. Each grid is
    aggregated by month once and reused throughout the report. Each metric is a row with
    ``summary``, ``figure`` and either a numeric ``value`` or, for month-valued metrics, ``month``.
    """
    spark = pixels.sparkSession
    folder = f"{output}/report"
    light_summaries, land_summaries = run_concurrently(
        spark,
        lambda: _build_light_report(pixels, bbox, folder),
        lambda: _build_land_report(readings, bbox, gap_rule, folder),
    )
    metrics = {
        name: _unpivot_summary(df)
        for name, df in (light_summaries | land_summaries).items()
    }
    return write_table(
        union_with_label(metrics, "summary").hint("rebalance"), f"{folder}/figures"
    )


def _build_light_report(
    pixels: DataFrame, bbox: Box | None, folder: str
) -> dict[str, DataFrame]:
    daily_df = checkpoint(solar.compute_daily_light(pixels, bbox))
    layers_df, curve_df, photoperiods_df = _write_tables(
        folder,
        {
            "solar_map_layers": solar.build_map_layers(daily_df).drop(
                *POSITION_COLUMNS
            ),
            "light_curve": solar_summaries.compute_light_curve(daily_df),
            "photoperiods": solar.compute_photoperiods(pixels, bbox),
        },
    )
    return {
        "dli_summary": solar_summaries.summarize_winter_and_summer(curve_df),
        "photoperiod_summary": solar_summaries.summarize_day_lengths(photoperiods_df),
        "radiation_seasonality": solar_summaries.summarize_seasonality(curve_df),
        "light_suitability_summary": solar_summaries.summarize_suitable_months(
            solar.count_suitable_months(daily_df)
        ),
        "seasonal_curve": solar_summaries.summarize_curve_gradients(curve_df),
        "peak_structure": solar_summaries.compute_peak_width(curve_df),
        "solar_ranges": solar_summaries.summarize_dli_ranges(layers_df),
    }


def _build_land_report(
    readings: DataFrame, bbox: Box | None, gap_rule: GapRule, folder: str
) -> dict[str, DataFrame]:
    monthly_df = checkpoint(
        climate.monthly_features(climate.monthly_means(readings, bbox), gap_rule)
    )
    cell_features_df, month_counts_df, _, _ = _write_tables(
        folder,
        {
            "climate_cell_features": climate.cell_features(monthly_df),
            "climate_month_counts": climate.month_counts(monthly_df),
            "climate_map_layers": climate.map_layers(monthly_df),
            "temperature_curve": climate_summaries.temperature_curve(monthly_df),
        },
    )
    return {
        "temperature_regime": climate_summaries.temperature_regime(monthly_df),
        "growing_season": climate_summaries.growing_season(cell_features_df),
        "seasonal_transitions": climate_summaries.summarise_temperature_changes(
            monthly_df
        ),
        "heat_stress_summary": climate_summaries.summarise_stress(
            month_counts_df, "heat"
        ),
        "cold_stress_summary": climate_summaries.summarise_stress(
            month_counts_df, "cold"
        ),
        "soil_moisture_summary": climate_summaries.summarise_soil_moisture(
            cell_features_df
        ),
        "drought_summary": climate_summaries.drought(
            climate.drought_exposure(monthly_df)
        ),
        "soil_temperature_summary": climate_summaries.summarise_soil_temperature(
            monthly_df
        ),
        "climate_stability": climate_summaries.summarise_stability(cell_features_df),
    }


def _write_tables(folder: str, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def _unpivot_summary(summary: DataFrame) -> DataFrame:
    stack_args = (
        (
            f"'{name}', double(NULL), {name}"
            if dtype == "string"
            else f"'{name}', double({name}), NULL"
        )
        for name, dtype in summary.dtypes
    )
    stack_expr = expr(f"stack({len(summary.columns)}, {', '.join(stack_args)})")
    return summary.select(stack_expr.alias("figure", "value", "month"))
