"""Remove repeated word windows using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string, a super-k-mer, and shuffled
to that minimiser's bucket (Li et al. 2013). This shuffles about three times the text size, whereas
shuffling individual windows would multiply it by the window length. Each bucket then sorts its
windows to count them exactly.

Three measures limit bucket skew. Frequent n-grams are avoided as minimisers. Duplicate super-k-mers
within a task are resolved map-side, so their words are shuffled only once. Buckets that are still
too large are processed in slices, whose distinct windows are compared in a second shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from sunloam.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    run_start_mask,
    split_space_terminated,
    split_words,
    window_hashes,
)
from sunloam.llm.frames import (
    ROW_KEY,
    iter_chunks,
    group_round_robin,
    row_key,
    staged,
    to_struct_array,
    sanitize_text,
)
from sunloam.llm.minimisers import MinimiserSplitter, find_frequent_ngrams
from sunloam.llm.spans import remove_spans, compute_span_removal
from sunloam.runtime import get_parallelism

WINDOW_WORDS = 35
MINIMISER_WORDS = 4

# Target super-k-mer bytes per bucket, and the size limit for a slice processed at once.
BUCKET_BYTES = 6 << 20
SLICE_BYTES = 16 << 20

_CHUNK_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 20_000

# Metadata shuffled with each super-k-mer. Duplicates of one already sent omit their words.
_ORIGIN_DTYPE = np.dtype(
    [
        ("row_hash", "<i8"),
        ("row_check", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("repeats", "?"),
        ("has_words", "?"),
    ]
)
_SHUFFLE_BLOCK_SCHEMA = "bucket int, origins binary, words binary"
_MATCH_SCHEMA = "row_hash long, row_check int, start int, end int, unsettled binary"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start int, end int>>, kept_text string"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences may be in
    the same document. Matching runs on the original input, and all occurrences are removed,
    including the first. Adds ``n_words``, ``n_removed``, ``removed`` (maximal spans as zero-based,
    end-exclusive word indices) and ``kept_text`` (the remaining words joined by single spaces).

    Null and empty texts have zero words, and texts shorter than a window keep all their words. Each
    row is treated as a document, so duplicate rows match each other; ids may be null or non-unique.
    Long texts are never truncated. Input columns with the same name as an output column are
    overwritten, and an empty input produces an empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    key = row_key(id_column, text_column)
    text = sanitize_text(text_column)
    texts = docs.select(*key, text.alias("text"))
    ngram_size = min(MINIMISER_WORDS, window)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    expansion_factor = 1 + 2 * (window - 1) / (window - ngram_size + 2)
    buckets = max(
        round(text_bytes * expansion_factor / bucket_bytes), 8 * get_parallelism(docs)
    )

    def hash_ngrams(batch: pa.Array) -> np.ndarray:
        return window_hashes(split_words(batch)[0].hashes(), ngram_size)

    def find_repeats(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeats_in_bucket(blocks, window, slice_bytes)

    packer = _SuperKmerPacker(
        window, ngram_size, buckets, find_frequent_ngrams(texts, hash_ngrams)
    )
    blocks_df = texts.mapInArrow(
        partial(_SuperKmerPacker.pack, packer), _SHUFFLE_BLOCK_SCHEMA
    )
    matches_df = staged(
        group_round_robin(blocks_df, "bucket", buckets).applyInArrow(
            find_repeats, _MATCH_SCHEMA
        )
    )
    unsettled = col("unsettled")
    cross_slice_df = (
        matches_df.filter(unsettled.isNotNull())
        .withColumn("slices", count("*").over(Window.partitionBy(unsettled)))
        .filter(col("slices") > 1)
        .drop("slices")
    )
    spans = matches_df.filter(unsettled.isNull()).union(cross_slice_df)
    return remove_spans(docs, spans, key, text, _remove_word_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SuperKmerPacker:
    """Packs texts into shuffle blocks of compressed super-k-mers, one per chunk and bucket."""

    window: int
    gram: int
    buckets: int
    frequent: np.ndarray

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = MinimiserSplitter(self.window, self.gram, self.window, self.frequent)
        sent_repeats: set[bytes] = set()
        for batch in batches:
            for chunk in iter_chunks(batch, "text", _CHUNK_BYTES):
                if len(sent_repeats) > _MAX_CACHE_ENTRIES:
                    sent_repeats.clear()
                yield self._parcels(*self._super_kmers(chunk, splitter, sent_repeats))

    def _super_kmers(
        self,
        chunk: pa.RecordBatch,
        splitter: MinimiserSplitter,
        sent_repeats: set[bytes],
    ) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Return the bucket id, origin and packed words of each super-k-mer in the chunk.

        ``sent_repeats`` caches the super-k-mers already emitted as repeats and is updated in place.
        """
        words, text_bounds = split_words(chunk["text"])
        runs = splitter.runs(window_hashes(words.hashes(), self.gram), text_bounds)
        word_bytes = words.values.tobytes()
        ends = words.bounds[runs.starts + runs.windows + self.window - 1].tolist()
        packed = [
            word_bytes[start:end]
            for start, end in zip(words.bounds[runs.starts].tolist(), ends)
        ]

        origins = np.zeros(len(packed), _ORIGIN_DTYPE)
        for field in ROW_KEY:
            origins[field] = chunk[field].to_numpy()[runs.rows]
        origins["start"], origins["windows"] = (
            runs.starts - text_bounds[runs.rows],
            runs.windows,
        )
        counts = Counter(packed)
        origins["repeats"] = [
            counts[super_kmer] > 1 or super_kmer in sent_repeats
            for super_kmer in packed
        ]
        for i in np.flatnonzero(origins["repeats"]).tolist():
            if packed[i] in sent_repeats:
                packed[i] = b""
            else:
                sent_repeats.add(packed[i])
        origins["has_words"] = list(map(bool, packed))
        salt = origins["row_hash"] + runs.starts
        partition_keys = np.where(origins["has_words"], runs.minimisers, salt)
        return (
            (mix64(partition_keys.view(np.uint64)) % self.buckets).astype(np.int32),
            origins,
            packed,
        )

    @staticmethod
    def _parcels(
        buckets: np.ndarray, origins: np.ndarray, packed: list[bytes]
    ) -> pa.RecordBatch:
        order = np.argsort(buckets, kind="stable")
        bounds = run_offsets(buckets[order])
        origins, packed = origins[order], [packed[i] for i in order.tolist()]
        bucket_ranges = [slice(*pair) for pair in pairwise(bounds.tolist())]
        compress = zstandard.ZstdCompressor().compress
        return pa.record_batch(
            {
                "bucket": buckets[order[bounds[:-1]]],
                "origins": pa.array(
                    [origins[rows].tobytes() for rows in bucket_ranges], pa.binary()
                ),
                "words": pa.array(
                    [compress(b"".join(packed[rows])) for rows in bucket_ranges],
                    pa.binary(),
                ),
            }
        )


def _find_repeats_in_bucket(
    blocks: Iterator[pa.RecordBatch], window: int, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    origins = bytearray()
    words = bytearray()
    is_only_slice = True
    rows = (
        zip(batch["origins"].to_pylist(), batch["words"].to_pylist())
        for batch in blocks
    )
    for block_origins, block_words in chain.from_iterable(rows):
        if len(origins) + len(words) > slice_bytes:
            is_only_slice = False
            yield from _find_repeats_in_slice(origins, words, window, is_only_slice)
            origins, words = bytearray(), bytearray()
        origins += block_origins
        words += decompress(block_words)
    yield from _find_repeats_in_slice(origins, words, window, is_only_slice)


def _find_repeats_in_slice(
    origin_bytes: bytearray, word_bytes: bytearray, window: int, is_only_slice: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one slice of a bucket.

    If the bucket has several slices, also yield each distinct window for cross-slice matching.
    """
    origins = np.frombuffer(origin_bytes, _ORIGIN_DTYPE)
    known_repeats = origins[origins["repeats"]]
    yield _build_match_batch(known_repeats, 0, known_repeats["windows"] + window - 1)

    origins = origins[origins["has_words"]]
    words = split_space_terminated(np.frombuffer(word_bytes, np.uint8))
    origin_indices = np.repeat(np.arange(len(origins)), origins["windows"])
    offsets = concat_ranges(0, origins["windows"])
    window_starts = (
        lengths_to_offsets(origins["windows"] + window - 1)[origin_indices] + offsets
    )
    word_ids = words.binaries().dictionary_encode().indices.to_numpy()
    order, is_group_start = sort_windows(word_ids, window_starts, window)

    is_repeat = np.zeros(len(order), bool)
    is_repeat[order] = ~(is_group_start & np.append(is_group_start, True)[1:])
    repeat_indices = np.flatnonzero(is_repeat)
    bounds = run_offsets(
        repeat_indices - np.arange(len(repeat_indices)) + origin_indices[repeat_indices]
    )
    run_starts = repeat_indices[bounds[:-1]]
    yield _build_match_batch(
        origins[origin_indices[run_starts]],
        offsets[run_starts],
        np.diff(bounds) + window - 1,
    )

    if not is_only_slice:
        for indices in np.array_split(order[is_group_start], window):
            byte_ranges = zip(
                words.bounds[window_starts[indices]],
                words.bounds[window_starts[indices] + window],
            )
            window_texts = [word_bytes[start:end] for start, end in byte_ranges]
            yield _build_match_batch(
                origins[origin_indices[indices]], offsets[indices], window, window_texts
            )


def sort_windows(
    word_ids: np.ndarray, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal windows, and a mask marking the start of each group.

    Windows are sorted by hash and then compared word by word. On a hash collision, they are
    re-sorted lexicographically by word id.
    """

    def windows_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        has_mismatch = np.zeros(len(left), bool)
        for offset in range(window):
            has_mismatch |= word_ids[offset:][left] != word_ids[offset:][right]
        return has_mismatch

    hashes = window_hashes(mix64(word_ids.astype(np.uint64) + 1), window)[window_starts]
    order = np.argsort(hashes)
    is_group_start = run_start_mask(hashes[order])
    tie_indices = np.flatnonzero(~is_group_start)
    if windows_differ(
        window_starts[order[tie_indices - 1]], window_starts[order[tie_indices]]
    ).any():
        for offset in reversed(range(window)):
            order = order[
                np.argsort(word_ids[window_starts[order] + offset], kind="stable")
            ]
        is_group_start[1:] = windows_differ(
            window_starts[order[:-1]], window_starts[order[1:]]
        )
    return order, is_group_start


def _build_match_batch(
    origins: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray | int,
    unsettled: list[bytearray] | None = None,
) -> pa.RecordBatch:
    starts = (origins["start"] + offsets).astype(np.int32)
    return pa.record_batch(
        {
            **{field: origins[field].copy() for field in ROW_KEY},
            "start": starts,
            "end": (starts + lengths).astype(np.int32),
            "unsettled": pa.array(unsettled or [None] * len(starts), pa.binary()),
        }
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, text_bounds = split_words(texts)
    removal = compute_span_removal(spans, text_bounds)
    kept_words = Ragged.of_bytes(words.binaries().filter(removal.kept))
    untrimmed_texts = (
        Ragged(kept_words.values, kept_words.bounds[removal.kept_bounds])
        .binaries()
        .view(pa.large_string())
    )
    return to_struct_array(
        n_words=np.diff(text_bounds),
        n_removed=removal.n_removed,
        removed=removal.runs,
        kept_text=pc.ascii_rtrim(untrimmed_texts, " "),
    )
