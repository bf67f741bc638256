"""Least-squares fit of an annual harmonic to each series, in a single aggregation.

The model is linear in the cosine and sine of the day-of-year angle. After centring, the normal
equations form a 2x2 system that needs only variances and covariances, which are partially
aggregated before the shuffle. Gaps only remove points from the fit, whereas they would bias a peak
month or a range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    dayofyear,
    greatest,
    hypot,
    isnotnull,
    isnull,
    lit,
    sin,
    sqrt,
    try_divide,
    when,
)

from sunloam.functions.columns import alias_columns

DAYS_PER_YEAR = 365

# With data in fewer calendar months, the fit is too poorly constrained to report.
MIN_MONTHS = 6


def fit_annual_harmonics(
    points_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_months: int = MIN_MONTHS,
) -> DataFrame:
    """Fit ``level + amplitude * cos(2 pi (day - peak_day) / 365)``, returning one row per key.

    ``day`` is the day of the year of ``time``, so years are pooled. Null values are skipped. The
    result also has ``point_count``, ``month_count`` and ``rmse``. The fitted columns are null with
    fewer than ``min_months`` months. A constant series has zero amplitude and error, and a null peak.
    """
    if min_months < 4:
        raise ValueError("a wave needs points in at least four months")
    angle = dayofyear("time") * (2 * math.pi / DAYS_PER_YEAR)
    terms = {"c": cos(angle), "s": sin(angle), "y": col(value_col)}
    covariance_pairs = ("cc", "cs", "ss", "cy", "sy", "yy")
    moments_df = (
        points_df.filter(isnotnull(value_col))
        .select(
            *keys, F.expr("1 << month(time)").alias("month_bit"), *alias_columns(terms)
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("point_count"),
            bit_count(bit_or("month_bit")).cast("long").alias("month_count"),
            when(F.min("y") == F.max("y"), F.min("y")).alias("constant"),
            *(avg(term).alias(term) for term in terms),
            *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
    )
    c, s, y, cc, cs, ss, cy, sy, yy = map(col, (*terms, *covariance_pairs))
    determinant = cc * ss - cs * cs
    is_varying = isnull("constant")
    coefficients_df = moments_df.withColumns(
        {
            "a": when(is_varying, try_divide(cy * ss - sy * cs, determinant)).otherwise(
                0.0
            ),
            "b": when(is_varying, try_divide(sy * cc - cy * cs, determinant)).otherwise(
                0.0
            ),
        }
    )
    a, b = col("a"), col("b")
    fit_exprs = {
        "level": coalesce("constant", y - a * c - b * s),
        "amplitude": hypot(a, b),
        "peak_day": when(
            is_varying,
            (atan2(b, a) / (2 * math.pi) + 1) * DAYS_PER_YEAR % DAYS_PER_YEAR,
        ),
        "rmse": when(
            is_varying, sqrt(greatest(yy - a * cy - b * sy, lit(0.0)))
        ).otherwise(0.0),
    }
    has_enough_months = col("month_count") >= min_months
    fit_cols = alias_columns(
        {name: when(has_enough_months, expr) for name, expr in fit_exprs.items()}
    )
    return coefficients_df.select(*keys, "point_count", "month_count", *fit_cols)
