"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

Each text is split into segments: runs of consecutive substrings that share a minimiser. Equal
substrings have equal minimisers, so sharding segments by minimiser never separates a match. Each
shard builds a suffix array by external induced sorting, and adjacent suffixes with a long enough
common prefix (LCP) are the repeats.

Two optimisations keep shards small. Segments with a unique minimiser cannot match and are filtered
out before sharding. Identical segments are deduplicated and shuffled once with their count, so
heavily duplicated content does not cause skew.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from sunloam.functions.columns import quoted
from sunloam.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    find_row_indices,
    window_hashes,
)
from sunloam.llm.frames import (
    ROW_KEY,
    iter_chunks,
    group_round_robin,
    join_on_row_key,
    row_key,
    staged,
    to_struct_array,
    temp_column_name,
)
from sunloam.llm.minimisers import MinimiserSplitter, find_frequent_ngrams
from sunloam.llm.spans import remove_spans, compute_span_removal
from sunloam.llm.spill import SpillContext, AppendOnlyArray
from sunloam.llm.suffix_sort import MAX_LCP, PADDING_BYTES, sort_suffixes
from sunloam.runtime import get_parallelism, get_shared_folder

MATCH_BYTES = 200

# Target segment bytes per shard (including duplicates), and the memory budget for sorting a shard.
SHARD_BYTES = 8 << 20
MEMORY_BYTES = 160 << 20

# Config key for a mounted spill directory, for clusters whose shared folder only Spark can access.
SPILL_DIR_SETTING = "spark.sunloam.spill.dir"

_CHUNK_BYTES = 1 << 17
_DIGEST_DTYPE = np.dtype("V16")
_LOCATION_SCHEMA = "row_hash long, row_check int, minimiser long, start int, length int, recurs boolean"
_REPEAT_SCHEMA = "digest binary, first int, last int"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start int, end int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    spill_folder: str | None = None,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    Matching runs on the original input, and all occurrences are removed, including the first. Adds
    ``n_bytes``, ``n_removed``, ``removed`` (maximal spans as zero-based, end-exclusive offsets) and
    ``kept`` (the remaining bytes). ``kept`` is binary because a span may split a character.

    Null and empty texts have zero bytes, and texts shorter than ``length`` are left intact. Each
    row is treated as a document, so duplicate rows match each other; ids may be null or non-unique.
    Long texts are never truncated. Input columns with the same name as an output column are
    overwritten, and an empty input produces an empty output.

    Shards that exceed ``memory_bytes`` spill to ``spill_folder``, which must be accessible from
    every executor. It defaults to ``spark.sunloam.spill.dir``, falling back to the shared folder if
    that is mounted as a file system.
    """
    if not 8 <= length <= MAX_LCP:
        raise ValueError(f"the length must be between 8 and {MAX_LCP} bytes")
    spill_context = SpillContext(
        spill_folder or _default_spill_dir(docs.sparkSession), memory_bytes
    )
    key = row_key(id_column, text_column)
    text = coalesce(col(quoted(text_column)).cast("binary"), lit(b""))
    locations_df = staged(
        _find_candidate_locations(docs.select(*key, text.alias("text")), length)
    )
    total_bytes = locations_df.agg(F.sum("bytes")).first()[0] or 0
    n_shards = max(
        total_bytes // shard_bytes,
        min(total_bytes // (shard_bytes // 16 + 1), 8 * get_parallelism(docs)),
        1,
    )

    def find_repeats(segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_repeats_in_shard(segments, length, spill_context)

    occurrences_df = _extract_segments(
        docs, locations_df.drop("bytes"), key, text
    ).drop("bytes")
    distinct_df = _extract_segments(
        docs, _deduplicate_segments(occurrences_df), key, text
    ).select(
        pmod(xxhash64("minimiser"), n_shards).cast("int").alias("shard"),
        "bytes",
        "copies",
        "digest",
    )
    repeats_df = group_round_robin(distinct_df, "shard", n_shards).applyInArrow(
        find_repeats, _REPEAT_SCHEMA
    )
    spans = occurrences_df.join(repeats_df, "digest").select(
        *ROW_KEY,
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last") + length).alias("end"),
    )
    return remove_spans(docs, spans, key, text, _remove_byte_spans, _RESULT_SCHEMA)


def find_repeats_in_shard(
    segments: Iterator[pa.RecordBatch], length: int, spill_context: SpillContext
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of offsets at which repeated substrings start in each segment.

    ``segments`` must have the columns ``bytes``, ``copies`` and ``digest``.
    """
    text, copies, starts, digests = _materialise_shard(segments, length, spill_context)
    positions = np.empty(0, np.int64)
    group_ids = np.empty(0, np.int64)
    last_group_id = 0
    for suffixes in sort_suffixes(text, length, spill_context):
        batch_group_ids = last_group_id + np.cumsum(suffixes.shared < length)
        valid_indices = np.flatnonzero(copies[suffixes.positions])
        last_group_id = batch_group_ids[-1]
        positions = np.append(positions[-1:], suffixes.positions[valid_indices])
        group_ids = np.append(group_ids[-1:], batch_group_ids[valid_indices])
        match_indices = np.flatnonzero(group_ids[1:] == group_ids[:-1])
        copies[positions[match_indices]] = copies[positions[match_indices + 1]] = 2

    for block in spill_context.blocks(len(copies)):
        is_boundary = np.diff(copies[block] > 1, prepend=False, append=False)
        boundaries = block.start + np.flatnonzero(is_boundary)
        rows = find_row_indices(starts, boundaries[::2])
        yield pa.record_batch(
            {
                "digest": pa.array(digests[rows].tolist(), pa.binary()),
                "first": (boundaries[::2] - starts[rows]).astype(np.int32),
                "last": (boundaries[1::2] - 1 - starts[rows]).astype(np.int32),
            }
        )


def _materialise_shard(
    segments: Iterator[pa.RecordBatch], length: int, spill_context: SpillContext
) -> list[np.ndarray]:
    """Return the concatenated segments, per-byte copy counts, segment offsets and digests.

    Each count is for the substring starting at that byte. It is capped at 2, and is 0 if the
    substring would extend past the end of its segment.
    """
    buffers = [
        AppendOnlyArray(spill_context, dtype)
        for dtype in (np.uint8, np.uint8, np.int64, _DIGEST_DTYPE)
    ]
    offset = 0
    for batch in segments:
        for chunk in iter_chunks(batch, "bytes"):
            segment_bytes = Ragged.of_bytes(chunk["bytes"])
            n_windows = segment_bytes.lengths - length + 1
            counts = np.column_stack(
                [np.minimum(chunk["copies"].to_numpy(), 2), 0 * n_windows]
            )
            run_lengths = np.column_stack(
                [n_windows, segment_bytes.lengths - n_windows]
            )
            copies = np.repeat(counts.ravel().astype(np.uint8), run_lengths.ravel())
            digests = Ragged.of_bytes(chunk["digest"]).values.view(_DIGEST_DTYPE)
            starts = offset + segment_bytes.bounds[:-1]
            for buffer, items in zip(
                buffers, (segment_bytes.values, copies, starts, digests)
            ):
                buffer.append(items)
            offset += len(segment_bytes.values)
    buffers[0].append(np.zeros(PADDING_BYTES))
    return [buffer.finish() for buffer in buffers]


def _hash_qgrams(texts: pa.Array, gram: int) -> np.ndarray:
    return window_hashes(
        sliding_uint64_view(Ragged.of_bytes(texts).values).copy(), gram, covered=8
    )


def _find_candidate_locations(texts: DataFrame, length: int) -> DataFrame:
    """Collect each document's locations (``places``) of segments with a non-unique minimiser."""
    # Longer q-grams produce fewer chance matches but split the texts into more segments.
    gram = max(length // 24 * 8, 8)
    frequent_ngrams = find_frequent_ngrams(texts, partial(_hash_qgrams, gram=gram))

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = MinimiserSplitter(length, gram, 2 * length, frequent_ngrams)
        for batch in batches:
            chunks = iter_chunks(batch, "text", _CHUNK_BYTES)
            yield pa.concat_batches(
                [_places(chunk, splitter, length, gram) for chunk in chunks]
            )

    # Salt frequent minimisers to avoid skew. Their segments are always kept, so need no exact count.
    is_frequent = col("minimiser") < 0
    salt = when(is_frequent, F.hash("row_hash", spark_partition_id()))
    return (
        texts.mapInArrow(locate_segments, _LOCATION_SCHEMA)
        .withColumn("salt", salt)
        .withColumn("peers", count("*").over(Window.partitionBy("minimiser", "salt")))
        .filter(is_frequent | col("recurs") | (col("peers") > 1))
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(struct("minimiser", "start", "length")).alias("places"),
            F.sum("length").alias("bytes"),
        )
    )


def _places(
    chunk: pa.RecordBatch, splitter: MinimiserSplitter, length: int, gram: int
) -> pa.RecordBatch:
    """Return segment locations. A segment whose minimiser ``recurs`` nearby may match itself."""
    bounds = Ragged.of_bytes(chunk["text"]).bounds
    hashes = _hash_qgrams(chunk["text"], gram)
    runs = splitter.runs(hashes, bounds)
    return pa.record_batch(
        {
            **{field: chunk[field].take(runs.rows) for field in ROW_KEY},
            "minimiser": runs.minimisers,
            "start": (runs.starts - bounds[runs.rows]).astype(np.int32),
            "length": (runs.windows + length - 1).astype(np.int32),
            "recurs": runs.recur_in(hashes),
        }
    )


def _extract_segments(
    docs: DataFrame, locations_df: DataFrame, key: list[Column], text: Column
) -> DataFrame:
    """Return one row per location, with the segment's ``bytes`` and ``digest``.

    Within a query plan, all joins to the documents reuse a single shuffle of them.
    """
    temp_column = temp_column_name()
    locations = col(temp_column)

    def slice_segments(full_text: Column) -> Column:
        return transform(
            locations["places"],
            lambda loc: loc.withField(
                "bytes", substring(full_text, loc["start"] + 1, loc["length"])
            ),
        )

    # Bind the text to a lambda argument so it is cast once per document, not once per segment.
    segments = inline(transform(array(text), slice_segments)[0])
    key_columns = (locations[field].alias(field) for field in ROW_KEY)
    digest = substring(unhex(sha2("bytes", 256)), 1, _DIGEST_DTYPE.itemsize)
    joined_df = join_on_row_key(docs, locations_df, key, temp_column, "inner")
    # Make the digest non-nullable so it is not recomputed for a join's null check.
    return joined_df.select(*key_columns, segments).withColumn(
        "digest", coalesce(digest, lit(b""))
    )


def _deduplicate_segments(occurrences_df: DataFrame) -> DataFrame:
    """Keep one location per distinct segment, with its ``copies`` count, grouped by document."""
    first_location = F.min(struct(*ROW_KEY, "minimiser", "start", "length")).alias(
        "first"
    )
    distinct_df = occurrences_df.groupBy("digest").agg(
        first_location, count("*").alias("copies")
    )
    locations = collect_list(struct("minimiser", "start", "length", "copies")).alias(
        "places"
    )
    return distinct_df.select("first.*", "copies").groupBy(*ROW_KEY).agg(locations)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    text_bytes = Ragged.of_bytes(texts)
    removal = compute_span_removal(spans, text_bytes.bounds)
    kept_bytes = Ragged(text_bytes.values[removal.kept], removal.kept_bounds).binaries()
    return to_struct_array(
        n_bytes=text_bytes.lengths,
        n_removed=removal.n_removed,
        removed=removal.runs,
        kept=kept_bytes,
    )


def _default_spill_dir(spark: SparkSession) -> str:
    location = spark.conf.get(SPILL_DIR_SETTING, None) or get_shared_folder(spark)
    parsed_url = urlsplit(location)
    if parsed_url.scheme not in ("", "file"):
        raise ValueError(
            f"{location} is not a mounted path: give a spill_folder or set {SPILL_DIR_SETTING}"
        )
    return unquote(parsed_url.path) if parsed_url.scheme else location
