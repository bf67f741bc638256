"""Regional light statistics. Each summary returns one unrounded row, even for an empty grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    get,
    min_by,
    rint,
    size,
    transform,
)

from sunloam.functions.dates import month_label
from sunloam.functions.stats import amplitude, time_of_max
from sunloam.operators.series import (
    CELL_KEYS,
    JANUARY_STEP,
    JULY_STEP,
    collect_time_series,
    regional_mean,
)


def compute_light_curve(daily_light: DataFrame) -> DataFrame:
    """Compute the mean DLI across cells and the number of observed cells for each month."""
    return regional_mean(daily_light, "DLI", "mean_dli", "observed_cells")


def summarize_winter_and_summer(monthly_curve: DataFrame) -> DataFrame:
    """Return the mean DLI for the first and seventh months of the light curve."""
    dli_series = collect_time_series("mean_dli")
    return monthly_curve.agg(
        get(dli_series, JANUARY_STEP).alias("january_mean_dli"),
        get(dli_series, JULY_STEP).alias("july_mean_dli"),
    )


def summarize_seasonality(monthly_curve: DataFrame) -> DataFrame:
    """Return the brightest and darkest months of the light curve and their difference in DLI."""
    mean = col("mean_dli")
    return monthly_curve.agg(
        month_label(time_of_max(mean)).alias("brightest_month"),
        month_label(time_of_max(-mean)).alias("darkest_month"),
        amplitude(mean).alias("dli_range"),
    )


def summarize_curve_gradients(monthly_curve: DataFrame) -> DataFrame:
    """Return the light curve's steepest rise and fall, and the number of months above its mean."""
    dli_series = col("values")
    deltas = transform(
        dli_series, lambda value, step: value - get(dli_series, step - 1)
    )
    curve_stats = monthly_curve.agg(
        collect_time_series("mean_dli").alias("values"), avg("mean_dli").alias("mean")
    )
    return curve_stats.select(
        array_max(deltas).alias("fastest_increase"),
        array_min(deltas).alias("fastest_decline"),
        size(F.filter(dli_series, lambda v: v > col("mean")))
        .cast("long")
        .alias("season_months"),
    )


def compute_peak_width(monthly_curve: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Return the light curve's peak and the number of months at or above ``fraction`` of it."""
    peak = F.max("mean_dli").alias("peak_dli")
    curve_stats = monthly_curve.agg(
        collect_time_series("mean_dli").alias("values"), peak
    )
    near_peak = F.filter("values", lambda value: value >= fraction * col("peak_dli"))
    return curve_stats.select(
        "peak_dli", size(near_peak).cast("long").alias("broad_peak_months")
    )


def summarize_day_lengths(photoperiods: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum day length, and the southernmost latitude's peak month."""
    return photoperiods.agg(
        avg("mean_hours").alias("mean_hours"),
        F.max("max_hours").alias("longest_hours"),
        F.min("min_hours").alias("shortest_hours"),
        month_label(min_by("peak_time", "lat")).alias("peak_month"),
    )


def summarize_suitable_months(month_counts: DataFrame) -> DataFrame:
    """Average each suitable-month count across cells, both unrounded and rounded to whole months."""
    count_columns = [name for name in month_counts.columns if name not in CELL_KEYS]
    return month_counts.agg(
        *(avg(name).alias(f"mean_{name}") for name in count_columns),
        *(
            rint(avg(name)).cast("long").alias(f"rounded_{name}")
            for name in count_columns
        ),
    )


def summarize_dli_ranges(map_layers: DataFrame) -> DataFrame:
    """Return the min and max across cells of mean annual DLI and its coefficient of variation."""
    return map_layers.agg(
        F.min("mean_dli").alias("min_mean_dli"),
        F.max("mean_dli").alias("max_mean_dli"),
        F.min("cv_dli").alias("min_cv"),
        F.max("cv_dli").alias("max_cv"),
    )
