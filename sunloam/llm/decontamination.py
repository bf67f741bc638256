"""Detect documents that contain benchmark text, either verbatim or with a few edits.

The benchmark is sent to the executors in bounded-size blocks, so documents are never shuffled. Most
benchmarks fit in one block. Each additional block requires another pass over the documents, and
only its few matches are staged, keyed by row key.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sunloam.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    kernel_column,
    row_key,
    staged,
    to_struct_array,
    summary,
    sanitize_text,
    temp_column_name,
)
from sunloam.llm.qgram_search import ItemIndex, Tolerance

BLOCK_CHARS = 1_000_000

_MATCH_FIELDS = ("leaks", "short")


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    text_column: str = "text",
    leaks_column: str = "leaks",
    block_chars: int = BLOCK_CHARS,
    short_column: str = "short_matches",
) -> DataFrame:
    """Add ``leaks``, a sorted array with the ``item_id`` and minimum ``edits`` per matched item.

    Items too short or repetitive to have a passage are also searched for, and all their matches are
    listed in ``short_matches``. They match exactly on word boundaries or, if long enough, with
    edits. Such matches may be coincidental, so ``Tolerance`` controls which of them count as leaks.

    ``benchmark`` has the columns ``item_id`` and ``text``, and ``Tolerance`` defines what counts as
    a match. The search is exhaustive and covers the full text. A null or empty text produces an
    empty array, as does every text if the benchmark is empty. Benchmark rows are deduplicated, and
    null benchmark texts are ignored. Documents are processed independently, including duplicates.
    Existing columns with an output name are overwritten, and empty input produces empty output.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType
    first_col = temp_column_name()
    extra_col = temp_column_name()
    text = sanitize_text(text_column)
    key = row_key(text_column, text_column)
    searches = (
        _search_block(text, block, id_type, tolerance)
        for block in _blocks(items, block_chars)
    )
    marked = docs.withColumn(first_col, next(searches))
    arrays = [col(first_col)[name] for name in _MATCH_FIELDS]
    if extra_dfs := [_stage_matches(docs, key, search) for search in searches]:
        agg_exprs = (flatten(collect_list(name)).alias(name) for name in _MATCH_FIELDS)
        grouped = reduce(lambda acc, df: acc.union(df), extra_dfs).groupBy(*ROW_KEY)
        extra_matches = summary(grouped.agg(*agg_exprs), sum(map(size, _MATCH_FIELDS)))
        marked = join_on_row_key(marked, extra_matches, key, extra_col, "left")
        extra_arrays = (
            coalesce(col(extra_col)[name], array()) for name in _MATCH_FIELDS
        )
        arrays = list(map(concat, arrays, extra_arrays))
    results = dict(zip((leaks_column, short_column), map(sort_array, arrays)))
    return marked.withColumns(results).drop(first_col, extra_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents in which ``mark_leaks`` finds a leak, preserving the input columns."""
    leaks_column = temp_column_name()
    short_column = temp_column_name()
    marked = mark_leaks(
        docs, benchmark, tolerance, text_column, leaks_column, short_column=short_column
    )
    return marked.where(size(leaks_column) == 0).drop(leaks_column, short_column)


def _stage_matches(docs: DataFrame, key: list[Column], search: Column) -> DataFrame:
    """Stage one row per distinct text that has at least one match in a block."""
    matches = docs.select(*key, search.alias("found")).select(*ROW_KEY, "found.*")
    return staged(matches.where(sum(map(size, _MATCH_FIELDS)) > 0).distinct())


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Hash-partition the items into one or more blocks and collect them one at a time."""
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    n_blocks = -(-total_chars // block_chars)
    for block in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).collect()


def _search_block(
    text: Column, block: list[Row], id_type: DataType, tolerance: Tolerance
) -> Column:
    item_ids = pa.array([item.item_id for item in block], to_arrow_type(id_type))
    item_texts = pa.array([item.text for item in block], pa.string())

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        index = ItemIndex(item_texts, tolerance)

        def to_list_array(matches: np.ndarray, n_rows: int) -> pa.Array:
            row_idx, item_idx, edits = matches.T
            structs = to_struct_array(
                item_id=item_ids.take(item_idx), edits=edits.astype(np.int32)
            )
            offsets = np.searchsorted(row_idx, np.arange(n_rows + 1))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)

        return lambda texts: pa.StructArray.from_arrays(
            [to_list_array(matches, len(texts)) for matches in index.search(texts)],
            _MATCH_FIELDS,
        )

    field_type = f"array<struct<item_id {id_type.simpleString()}, edits int>>"
    return kernel_column(
        make_kernel, ", ".join(f"{name} {field_type}" for name in _MATCH_FIELDS), text
    )
