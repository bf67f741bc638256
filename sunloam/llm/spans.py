"""Join spans back to their documents and remove them from the text."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, struct

from sunloam.llm.arrays import lengths_to_offsets
from sunloam.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    kernel_column,
    to_struct_array,
    temp_column_name,
    with_struct_fields,
)


class SpanRemoval(NamedTuple):
    """The result of removing spans from a batch of concatenated texts."""

    kept: np.ndarray
    kept_bounds: np.ndarray
    n_removed: np.ndarray
    runs: pa.Array


def compute_span_removal(spans: pa.Array, bounds: np.ndarray) -> SpanRemoval:
    """Merge each text's overlapping or adjacent spans and mask out the elements they cover."""
    rows, flat_spans = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
    starts, ends = (
        bounds[rows] + flat_spans.field(field).to_numpy() for field in ("start", "end")
    )
    order = np.argsort(starts)
    rows, starts, ends = rows[order], starts[order], np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    interval_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=bounds[-1]
    )
    run_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    cumulative_removed = lengths_to_offsets(ends - starts)[run_bounds]
    relative_offsets = {"start": starts - bounds[rows], "end": ends - bounds[rows]}
    runs = to_struct_array(
        **{
            field: offsets.astype(np.int32)
            for field, offsets in relative_offsets.items()
        }
    )
    return SpanRemoval(
        kept=np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths),
        kept_bounds=bounds - cumulative_removed,
        n_removed=np.diff(cumulative_removed),
        runs=pa.ListArray.from_arrays(run_bounds.astype(np.int32), runs),
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    key: list[Column],
    text: Column,
    cut: Callable[[pa.Array, pa.Array], pa.Array],
    result_schema: str,
) -> DataFrame:
    """Apply ``cut`` to each text and its (``start``, ``end``) spans, adding the result as columns.

    Each document's spans are collected into one row; their count is bounded by the document length.
    """
    doc_spans_df = spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    temp_column = temp_column_name()
    joined_df = join_on_row_key(docs, doc_spans_df, key, temp_column, "left")
    result = kernel_column(lambda: cut, result_schema, text, col(temp_column)["spans"])
    return with_struct_fields(joined_df, result).drop(temp_column)
