"""Split large CSV files on record boundaries without any task reading an entire file.

Whether a line break is inside a quoted field depends on all the preceding text. Each byte range is
therefore extended to whole lines and summarized twice: once assuming it starts outside quotes, and
once assuming it starts inside. A prefix scan over the summaries then resolves each range's actual
quote state, the offset of its first record, and the number of preceding records.

An unclosed quote is treated as a literal character. Only an odd-length run of quotes can close a
field, so an unclosed quote must be in the last range containing such a run, and all later ranges
start outside quotes.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    explode,
    expr,
    greatest,
    inline_outer,
    last,
    lead,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from sunloam.runtime import checkpoint, get_parallelism
from sunloam.sources.byte_ranges import FileOpener, RangeFile

# A single-byte encoding, so character offsets equal byte offsets.
ENCODING = "ISO-8859-1"

RANGE_BYTES = 1 << 22
_TASK_BYTES = 1 << 26
_LINE_END = b"\r\n"

# Possessive quantifiers prevent backtracking, regardless of field length.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}")?+{_UNQUOTED_PATTERN}'
RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

# These variants also match a quoted field that is still open at the end of a range.
_RANGE_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RANGE_RECORD_PATTERN = (
    rf"(?!\r?\n|\z){_RANGE_FIELD_PATTERN}(?:,{_RANGE_FIELD_PATTERN})*+"
)

_ODD_QUOTE_RUN_PATTERN = r'\A(?:[^"]++|"")*+"'


def split_sheet_files(files_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split each file into parts of about ``range_bytes`` whose ``content`` starts with the header.

    ``records_before`` counts the data records in the file's earlier parts, and ``is_first`` flags
    its first part. The input needs a ``content`` column. If it also has ``uri`` and ``length``,
    files may be of any size, since large ones are read by byte range.
    """
    single_part_cols = lit(0).cast("long").alias("records_before"), lit(True).alias(
        "is_first"
    )
    small_df = files_df.filter(_length(files_df) <= range_bytes).select(
        "path", "content", *single_part_cols
    )
    large_df = files_df.filter(_length(files_df) > range_bytes)
    if not (num_tasks := _compute_file_task_count(large_df)):
        return small_df
    splits_df = checkpoint(
        _scan(_summarize_ranges(_read_line_ranges(large_df, range_bytes, num_tasks)))
    )
    return small_df.unionByName(
        _parts(large_df, splits_df, num_tasks).select(*small_df.columns)
    )


def build_record_index(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Index each file as spans of about ``range_bytes``, aligned to record boundaries.

    A span covers bytes ``[start, end)`` and contains ``record_count`` records starting at
    ``first_record_no``. The header is record 0, and a file with no records has no spans.
    """
    ranges_df = _read_line_ranges(
        files_df, range_bytes, _compute_file_task_count(files_df) or 1
    )
    first_record_no = when(col("is_first"), 0).otherwise(col("records_before") + 1)
    spans_df = _scan(_summarize_ranges(ranges_df)).withColumn(
        "first_record_no", first_record_no
    )
    return spans_df.select("path", "first_record_no", "record_count", "start", "end")


def _length(files_df: DataFrame) -> Column:
    return col("length") if "uri" in files_df.columns else zeroifnull(length("content"))


def _compute_file_task_count(files_df: DataFrame) -> int:
    """Return the number of tasks to read the files with, or 0 if there are no bytes to read."""
    total_bytes = files_df.agg(F.sum(_length(files_df))).first()[0]
    return (
        max(get_parallelism(files_df), math.ceil(total_bytes / _TASK_BYTES))
        if total_bytes
        else 0
    )


def _read_line_ranges(
    files_df: DataFrame, range_bytes: int, num_tasks: int
) -> DataFrame:
    """Read each file's ``text`` as numbered, line-aligned ranges in ``num_tasks`` partitions."""
    if "uri" not in files_df.columns:
        lines = lit(rf"(?s)(?=.).{{0,{range_bytes - 1}}}+[^\n]*+\n?")
        chunks = regexp_extract_all(decode("content", ENCODING), lines, 0)
        ranges_df = files_df.select(
            "path", posexplode(chunks).alias("range_no", "text")
        )
        return ranges_df.repartition(num_tasks, "path", "range_no")
    range_numbers = sequence(lit(0), expr(f"(length - 1) div {range_bytes}"))
    lines = _fetched(
        RangeFile.read_lines, (col("range_no") * range_bytes, lit(range_bytes))
    )
    return (
        files_df.select("path", "uri", explode(range_numbers).alias("range_no"))
        .repartition(num_tasks, "path", "range_no")
        .withColumn("text", decode(lines, ENCODING))
        .filter(col("text") != "")
    )


def _summarize_ranges(ranges_df: DataFrame) -> DataFrame:
    """Compute each range's ``size`` and a summary for starting ``outside`` and ``inside`` quotes.

    A summary holds the number of records that ``begin`` in the range, whether the range ends inside
    quotes, and the offset of the first record end. The ``_if_last`` variants apply when no later
    range ``can_close`` a quoted field.
    """
    ranges_df = ranges_df.withColumn(
        "can_close", col("text").rlike(_ODD_QUOTE_RUN_PATTERN)
    )
    for state, prefix in (("outside", ""), ("inside", '"')):
        text = concat(lit(prefix), "text")
        records = col("records")
        # A range ends with a line feed, which is part of a record only if it is inside quotes.
        ends_quoted = try_element_at(records, lit(-1)).endswith("\n").eqNullSafe(True)
        has_record_end = F.size(records) > ends_quoted.cast("int")
        summary = struct(
            (F.size(records) - len(prefix)).alias("begin"),
            ends_quoted.alias("ends_quoted"),
            when(
                has_record_end, _first_record_end(prefix, _RANGE_RECORD_PATTERN)
            ).alias("first_end"),
        )
        parsed_df = ranges_df.withColumn(
            "records", regexp_extract_all(text, lit(_RANGE_RECORD_PATTERN), 0)
        )
        unclosed_summary = struct(
            (regexp_count(text, lit(RECORD_PATTERN)) - len(prefix)).alias("begin"),
            lit(False).alias("ends_quoted"),
            _first_record_end(prefix, RECORD_PATTERN).alias("first_end"),
        )
        may_be_unclosed = col("can_close") & (
            col(state)["ends_quoted"] | ~text.endswith("\n")
        )
        summary_if_last = when(may_be_unclosed, unclosed_summary).otherwise(col(state))
        ranges_df = parsed_df.withColumn(state, summary).withColumn(
            f"{state}_if_last", summary_if_last
        )
    return ranges_df.withColumn("size", length("text")).drop("text", "records")


def _first_record_end(prefix: str, record_pattern: str) -> Column:
    first_record = regexp_extract(
        concat(lit(prefix), "text"), rf"\A(?:\r?\n)*+{record_pattern}", 0
    )
    return length(first_record) - len(prefix)


def _scan(summaries_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` offsets of the records that begin in each range, if any.

    A range either preserves the quote state, flips it, or sets it unconditionally. The state before
    a range is therefore the last value set, toggled by each flip since then, and running aggregates
    can compute both. The windows hold only one small row per range.
    """
    file_window = Window.partitionBy("path").orderBy("range_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    from_outside = col("outside.ends_quoted")
    from_inside = col("inside.ends_quoted")
    flipped = col("flipped")
    quoted = col("quoted")
    offset = col("offset")
    flip_count = count_if(from_outside & ~from_inside)
    last_set_state = last(
        when(from_outside == from_inside, from_inside != flipped), True
    )
    prior_records = zeroifnull(F.sum("entered.begin").over(preceding_window))
    range_no = col("range_no")
    last_closing = F.max(when(col("can_close"), range_no).otherwise(-1))
    inside_summary, outside_summary = (
        when(range_no == col("last_closing"), col(f"{state}_if_last")).otherwise(
            col(state)
        )
        for state in ("inside", "outside")
    )
    return (
        summaries_df.withColumn("flipped", flip_count.over(preceding_window) % 2 > 0)
        .withColumn("offset", zeroifnull(F.sum("size").over(preceding_window)))
        .withColumn("last_closing", last_closing.over(full_window))
        .withColumn(
            "quoted", last_set_state.over(preceding_window).eqNullSafe(True) != flipped
        )
        .withColumn("quoted", quoted & (range_no <= col("last_closing")))
        .withColumn("entered", when(quoted, inside_summary).otherwise(outside_summary))
        .withColumns(
            {
                "start": offset + when(quoted, col("entered.first_end")).otherwise(0),
                "header_end": F.min(offset + col("entered.first_end")).over(
                    full_window
                ),
                "end": F.sum("size").over(full_window),
                "is_first": prior_records == 0,
                "record_count": col("entered.begin").cast("long"),
                "records_before": greatest(prior_records - 1, lit(0)),
            }
        )
        .filter(col("record_count") > 0)
        .withColumn("end", coalesce(lead("start").over(file_window), "end"))
        .select(
            "path",
            "start",
            "end",
            "header_end",
            "records_before",
            "record_count",
            "is_first",
        )
    )


def _parts(files_df: DataFrame, splits_df: DataFrame, num_tasks: int) -> DataFrame:
    """Read the content of each split. A file with no records produces one empty part."""
    header_size = when(col("is_first"), 0).otherwise(col("header_end"))
    spans = (lit(0), header_size), (col("start"), col("end") - col("start"))
    defaults = {"start": 0, "end": 0, "records_before": 0, "is_first": True}
    if "uri" in files_df.columns:
        joined_df = (
            files_df.select("path", "uri")
            .join(splits_df, "path", "left")
            .fillna(defaults)
        )
        repartitioned_df = joined_df.repartition(num_tasks, "path", "start")
        return repartitioned_df.withColumn("content", _fetched(RangeFile.read, *spans))
    header, records = (substring("content", start + 1, size) for start, size in spans)
    grouped_df = splits_df.groupBy("path").agg(
        collect_list(struct(*splits_df.columns[1:])).alias("cuts")
    )
    return (
        files_df.join(grouped_df, "path", "left")
        .select("path", "content", inline_outer("cuts"))
        .fillna(defaults)
        .withColumn("content", concat(header, lit(_LINE_END), records))
        .repartition(num_tasks, "path", "start")
    )


def _fetched(
    read_fn: Callable[[RangeFile, int, int], bytes], *spans: tuple[Column, Column]
) -> Column:
    """Read each (start, size) span of a row's ``uri`` with ``read_fn``, joined by CRLF."""

    @arrow_udf("binary")
    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        opener = FileOpener()
        for batch in batches:
            for request in batch.to_pylist():
                file = opener.open(request["uri"])
                yield pa.array(
                    [_LINE_END.join(read_fn(file, *span) for span in request["spans"])]
                )

    spans_col = array(*(array(*span) for span in spans)).alias("spans")
    # The read is deterministic. The flag only stops a downstream filter from re-evaluating the UDF.
    return fetch.asNondeterministic()(struct("uri", spans_col))
