"""Aggregate over range containment without a cross join.

A *range* has ``low`` and ``high``, a *span* has ``start`` and ``end``, and the range contains the
span if ``low <= start`` and ``end <= high``. A single value is a span with equal endpoints.

An ``OrdinalScale`` first encodes all four as small integers. Each inequality is then decomposed
into binary prefixes, as in a Fenwick tree, producing join keys such that a range and a span share
exactly one key if the range contains the span, and none otherwise. One side is pre-aggregated per
key and equi-joined to the other, so the cost is the sum of the two input sizes times a logarithmic
factor, not their product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array

from sunloam.operators.scale import OrdinalScale

RANGE_COLUMNS = ("low", "high")
SPAN_COLUMNS = ("start", "end")
_JOIN_KEYS = ("low_key", "high_key")


def sum_contained_spans(
    ranges: DataFrame, spans: DataFrame, weight_cols: Sequence[str], scale: OrdinalScale
) -> DataFrame:
    """Sum ``weight_cols`` over the spans in each distinct range, omitting unmatched ranges."""
    sums_by_key = _sum_by(
        _with_span_keys(_sum_by(spans, SPAN_COLUMNS, weight_cols), scale),
        _JOIN_KEYS,
        weight_cols,
    )
    keyed_ranges = _with_range_keys(ranges.select(*RANGE_COLUMNS).distinct(), scale)
    return _sum_by(
        keyed_ranges.join(sums_by_key, list(_JOIN_KEYS)), RANGE_COLUMNS, weight_cols
    )


def sum_containing_ranges(
    spans: DataFrame, ranges: DataFrame, weight_cols: Sequence[str], scale: OrdinalScale
) -> DataFrame:
    """Sum ``weight_cols`` over the ranges containing each distinct span, omitting unmatched spans."""
    sums_by_key = _sum_by(
        _with_range_keys(_sum_by(ranges, RANGE_COLUMNS, weight_cols), scale),
        _JOIN_KEYS,
        weight_cols,
    )
    keyed_spans = _with_span_keys(spans.select(*SPAN_COLUMNS).distinct(), scale)
    return _sum_by(
        keyed_spans.join(sums_by_key, list(_JOIN_KEYS)), SPAN_COLUMNS, weight_cols
    )


def smallest_in_containing_ranges(
    spans: DataFrame, ranges: DataFrame, value_col: str, n: int, scale: OrdinalScale
) -> DataFrame:
    """Return, per distinct span, the sorted ``n`` smallest values among its containing ranges."""
    candidates = _smallest_n_by(ranges, RANGE_COLUMNS, value_col, n)
    smallest_by_key = _smallest_n_by(
        _with_range_keys(candidates, scale), _JOIN_KEYS, value_col, n
    )
    keyed_spans = _with_span_keys(spans.select(*SPAN_COLUMNS).distinct(), scale)
    # The collected list stays small: a span has few join keys, each with at most ``n`` values.
    smallest_values = F.slice(sort_array(collect_list(value_col)), 1, n)
    return (
        keyed_spans.join(smallest_by_key, list(_JOIN_KEYS))
        .groupBy(*SPAN_COLUMNS)
        .agg(smallest_values.alias(value_col))
    )


def _sum_by(
    df: DataFrame, group_cols: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def _smallest_n_by(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(value_col))
    ranked = df.select(*group_cols, value_col, row_number.alias("place"))
    return ranked.filter(col("place") <= n).drop("place")


def _with_range_keys(ranges: DataFrame, scale: OrdinalScale) -> DataFrame:
    with_low_key = ranges.withColumn("low_key", _explode_prefix_keys("low", 0, scale))
    return with_low_key.withColumn(
        "high_key", _explode_prefix_keys("high + 1", 1, scale)
    )


def _with_span_keys(spans: DataFrame, scale: OrdinalScale) -> DataFrame:
    with_low_key = spans.withColumn(
        "low_key", _explode_prefix_keys("start + 1", 1, scale)
    )
    return with_low_key.withColumn("high_key", _explode_prefix_keys("`end`", 0, scale))


def _explode_prefix_keys(value_expr: str, bit: int, scale: OrdinalScale) -> Column:
    """Emit one row per bit of ``value_expr`` that equals ``bit``, keyed by the higher-order bits.

    ``x <= y`` if and only if ``x`` has a 0 at the most significant bit where ``x`` and ``y + 1``
    differ. The 0 bits of ``x`` and the 1 bits of ``y + 1`` therefore share exactly one key when
    ``x <= y``, and none otherwise.
    """
    bit_positions = f"sequence(0, {scale.size.bit_length() - 1})"
    matching_positions = (
        f"filter({bit_positions}, place -> getbit({value_expr}, place) = {bit})"
    )
    key_expr = f"shiftleft(shiftright({value_expr}, place) | 1, place)"
    return explode(expr(f"transform({matching_positions}, place -> {key_expr})"))
