"""Term statistics using the stripes pattern: one row per language and term, with per-source counts.

Each task pre-aggregates whole documents into a hash table of stripes and spills it to the shuffle
whenever it fills up. A task emits each stripe once per spill regardless of term frequency, so
frequent terms and large sources do not cause skew. The spilled stripes are then sort-merged by key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunloam.llm.arrays import (
    lengths_to_offsets,
    build_byte_mask,
    extract_lowercase_runs,
    slice_by_size,
    run_offsets,
)
from sunloam.llm.frames import iter_chunks

STRIPE_SCHEMA = (
    "lang string, term string, n_docs long, sources array<string>, counts array<long>"
)

# Sentinel term counted once per document, so its stripe lists every source for a language.
ALL_DOCUMENTS_TERM = ""

# Per-task spill thresholds: distinct (language, term, source) keys, and dictionary size in bytes.
MAX_CELLS = 1 << 21
MAX_NAME_BYTES = 1 << 26

_TERM_BYTES = build_byte_mask(rb"[a-z\x80-\xff]")
_AGGREGATION_CHUNK_BYTES = 1 << 22
_CELLS_PER_BATCH = 1 << 16
_KEY_COLUMNS = ("term", "lang", "source")


def build_term_stripes(
    docs: DataFrame, min_documents: int, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Build stripes for terms that occur in at least ``min_documents`` documents of a language.

    ``docs`` must have non-null ``lang``, ``source`` and ``text`` columns. A term is a maximal run
    of ASCII letters (lowercased) and non-ASCII characters. ``counts`` holds the term frequency for
    each entry in ``sources``. The ``ALL_DOCUMENTS_TERM`` stripe is always kept.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = StripeTable()
        for batch in batches:
            for chunk in iter_chunks(batch, "text", _AGGREGATION_CHUNK_BYTES):
                table.fold(chunk)
                if table.is_full(max_cells):
                    yield from table.stripes()
                    table = StripeTable()
        yield from table.stripes()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in merge_sorted_stripes(batches):
            is_frequent = pc.greater_equal(merged["n_docs"], min_documents)
            yield merged.filter(
                pc.or_(is_frequent, pc.equal(merged["term"], ALL_DOCUMENTS_TERM))
            )

    partial_df = docs.select("lang", "source", "text").mapInArrow(
        aggregate_partition, STRIPE_SCHEMA
    )
    sorted_df = partial_df.repartition("term", "lang").sortWithinPartitions(
        "term", "lang"
    )
    return sorted_df.mapInArrow(merge_partition, STRIPE_SCHEMA)


class StripeTable:
    """Per-task hash aggregation table, keyed by dictionary-encoded term, language and source."""

    def __init__(self) -> None:
        self._names = dict.fromkeys(_KEY_COLUMNS, pa.array([], pa.large_binary()))
        fields = {
            **dict.fromkeys(_KEY_COLUMNS, pa.int32()),
            "n_docs": pa.int64(),
            "count": pa.int64(),
        }
        self._cells = pa.schema(fields).empty_table()

    def is_full(self, max_cells: int) -> bool:
        dictionary_bytes = sum(dictionary.nbytes for dictionary in self._names.values())
        return len(self._cells) >= max_cells or dictionary_bytes >= MAX_NAME_BYTES

    def fold(self, docs: pa.RecordBatch) -> None:
        """Add the term counts from a batch of whole documents to the table."""
        terms, offsets = extract_lowercase_runs(docs["text"], _TERM_BYTES)
        sentinels = pa.repeat(pa.scalar(ALL_DOCUMENTS_TERM, terms.type), len(docs))
        rows = np.arange(len(docs))
        doc_indices = np.append(np.repeat(rows, np.diff(offsets)), rows)
        term_ids = self._numbered("term", pa.concat_arrays([terms, sentinels])).astype(
            np.int64
        )
        pair_keys, counts = np.unique(
            term_ids * len(docs) + doc_indices, return_counts=True
        )
        term, doc_idx = np.divmod(pair_keys, len(docs))
        lang, source = (
            self._numbered(name, docs[name])[doc_idx] for name in ("lang", "source")
        )
        new_cells = pa.table(
            [term, lang, source, np.ones_like(counts), counts], self._cells.schema
        )
        grouped = pa.concat_tables([self._cells, new_cells]).group_by(
            _KEY_COLUMNS, use_threads=False
        )
        aggregated = grouped.aggregate([("n_docs", "sum"), ("count", "sum")])
        self._cells = aggregated.rename_columns(
            {"n_docs_sum": "n_docs", "count_sum": "count"}
        )

    def stripes(self) -> Iterator[pa.RecordBatch]:
        """Yield the table's contents as record batches matching ``STRIPE_SCHEMA``."""
        term, lang = (
            self._cells[name].to_numpy().astype(np.int64) for name in ("term", "lang")
        )
        keys = term * len(self._names["lang"]) + lang
        order = np.argsort(keys)
        stripe_offsets = run_offsets(keys[order])
        for batch_slice in slice_by_size(np.diff(stripe_offsets), _CELLS_PER_BATCH):
            offsets = stripe_offsets[batch_slice.start : batch_slice.stop + 1]
            cells = self._cells.take(order[offsets[0] : offsets[-1]])
            offsets = offsets - offsets[0]
            first_cells = cells.take(offsets[:-1])
            yield _build_stripe_batch(
                self._spelled("lang", first_cells),
                self._spelled("term", first_cells),
                np.add.reduceat(cells["n_docs"].to_numpy(), offsets[:-1]),
                offsets,
                self._spelled("source", cells),
                cells["count"].to_numpy(),
            )

    def _numbered(self, column: str, values: pa.Array) -> np.ndarray:
        dictionary = self._names[column]
        encoded = pa.concat_arrays(
            [dictionary, values.cast(dictionary.type)]
        ).dictionary_encode()
        self._names[column] = encoded.dictionary
        return encoded.indices.to_numpy()[len(dictionary) :]

    def _spelled(self, column: str, cells: pa.Table) -> pa.Array:
        return self._names[column].take(cells[column].to_numpy()).cast(pa.string())


def merge_sorted_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum adjacent stripes with the same key, buffering only one stripe between batches."""
    pending = []
    for batch in filter(len, batches):
        merged = _sum_adjacent_stripes(pa.concat_batches([*pending, batch]))
        yield merged[:-1]
        pending = [merged[-1:].cast(batch.schema)]
    yield from map(_sum_adjacent_stripes, pending)


def _sum_adjacent_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    lang, term = stripes["lang"], stripes["term"]
    key_changed = pc.or_(
        pc.not_equal(term[1:], term[:-1]), pc.not_equal(lang[1:], lang[:-1])
    )
    group_ids = lengths_to_offsets(key_changed.to_numpy(zero_copy_only=False))
    group_starts = run_offsets(group_ids)[:-1]
    sources = stripes["sources"].flatten().dictionary_encode()
    n_sources = len(sources.dictionary)
    keys = (
        np.repeat(group_ids, stripes["sources"].value_lengths()) * n_sources
        + sources.indices.to_numpy()
    )
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    counts = np.zeros(len(unique_keys), np.int64)
    np.add.at(counts, key_indices, stripes["counts"].flatten().to_numpy())
    return _build_stripe_batch(
        lang.take(group_starts),
        term.take(group_starts),
        np.add.reduceat(stripes["n_docs"].to_numpy(), group_starts),
        run_offsets(unique_keys // n_sources),
        sources.dictionary.take(unique_keys % n_sources),
        counts,
    )


def _build_stripe_batch(
    lang: pa.Array,
    term: pa.Array,
    n_docs: np.ndarray,
    stripe_offsets: np.ndarray,
    sources: pa.Array,
    counts: np.ndarray,
) -> pa.RecordBatch:
    offsets = pa.array(stripe_offsets, pa.int32())
    return pa.record_batch(
        {
            "lang": lang,
            "term": term,
            "n_docs": n_docs,
            "sources": pa.ListArray.from_arrays(offsets, sources),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )
