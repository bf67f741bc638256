"""Measure vocabulary divergence between corpus sources and find each source's distinctive terms.

Each merged stripe from ``stripes.py`` already holds a term's counts for all sources, so its
contribution to every pairwise distance is computed in one pass, without a self-join on sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from sunloam.llm.frames import staged, summary, sanitize_text
from sunloam.llm.stripes import ALL_DOCUMENTS_TERM, MAX_CELLS, build_term_stripes

PAIR, TERM = "pair", "term"

# Approximate number of terms per shard when comparing a language's stripes.
TERMS_PER_SHARD = 1024

_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value long"


@dataclass(frozen=True)
class AuditConfig:
    """Minimum document frequency, additive smoothing, and number of terms reported per source."""

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50

    def __post_init__(self) -> None:
        if min(self.min_documents, self.smoothing) < 1 or self.top_terms < 0:
            raise ValueError(f"{self} has a number that is too small")

    def shares(
        self, counts: np.ndarray, totals: np.ndarray, n_terms: int
    ) -> np.ndarray:
        """Return smoothed relative frequencies in parts per billion, rounded down, plus one.

        Long division, three digits at a time, keeps this exact for totals up to nine quadrillion.
        """
        denominator = totals + self.smoothing * n_terms
        quotient = np.zeros_like(counts)
        remainder = counts + self.smoothing
        for _ in range(3):
            digits, remainder = np.divmod(remainder * 1000, denominator)
            quotient = quotient * 1000 + digits
        return quotient + 1


def audit_sources(
    docs: DataFrame,
    config: AuditConfig = AuditConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    max_cells: int = MAX_CELLS,
    shard_terms: int = TERMS_PER_SHARD,
) -> DataFrame:
    """Report ``part``, ``item``, ``value`` and ``rank`` for each ``lang`` and ``source``.

    In ``pair`` rows, the item is another source in the same language, and the value is the L1
    distance between the two sources' relative frequencies over all retained terms, in parts per
    billion. In ``term`` rows, the item is one of the source's terms, and the value is its relative
    frequency in the source minus that in the whole language. Rows are ranked by descending value,
    with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string, and duplicate rows are all
    counted. A source with no retained terms is still compared; a language with none has distances
    of 0. Other columns are ignored, and empty input produces an empty report. ``max_cells`` and
    ``shard_terms`` do not affect the result.
    """
    column_map = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(
        *(sanitize_text(column).alias(name) for name, column in column_map.items())
    )
    stripes = staged(build_term_stripes(texts, config.min_documents, max_cells))
    shard_results = _compare_shards(stripes, config, shard_terms)
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        desc("value"), "item"
    )
    return (
        shard_results.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", row_number().over(rank_window))
        .filter((col("part") == PAIR) | (col("rank") <= config.top_terms))
    )


def _compare_shards(
    stripes: DataFrame, config: AuditConfig, shard_terms: int
) -> DataFrame:
    """Compute each shard's partial pairwise distances and its top terms per source."""
    is_term = col("term") != ALL_DOCUMENTS_TERM
    n_terms = count_if(is_term)
    n_shards = ceil(count("*") / shard_terms)
    lang_stats = summary(
        stripes.groupBy("lang").agg(
            n_terms.alias("n_terms"), n_shards.alias("n_shards")
        )
    )
    shards = (
        stripes.filter(is_term)
        .join(lang_stats, "lang")
        .withColumn("shard", pmod(xxhash64("term"), col("n_shards")))
        .select("lang", "shard", "term", "sources", "counts")
    )
    totals = (
        stripes.select("lang", "term", inline(arrays_zip("sources", "counts")))
        .groupBy("lang", col("sources").alias("source"))
        .agg(F.sum(when(is_term, col("counts")).otherwise(0)).alias("total"))
        .join(lang_stats, "lang")
        .withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))
        .drop("n_shards")
    )

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        is_stripe = pc.field("term").is_valid()
        yield from _findings(
            table.filter(is_stripe).sort_by("term"), table.filter(~is_stripe), config
        )

    combined = shards.unionByName(totals, allowMissingColumns=True)
    return combined.groupBy("lang", "shard").applyInArrow(
        compare_sources, _FINDINGS_SCHEMA
    )


def _findings(
    shard: pa.Table, sources: pa.Table, config: AuditConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one result batch per source, so a task never holds all pairs in memory."""
    names = sources["source"].combine_chunks()
    totals = sources["total"].to_numpy()
    terms = shard["term"].combine_chunks()
    term_sources = shard["sources"].combine_chunks()
    counts = np.zeros((len(names), len(terms)), np.int64)
    n_terms = sources["n_terms"][0].as_py()
    indices = (
        pc.index_in(term_sources.flatten(), names),
        term_sources.value_parent_indices(),
    )
    counts[tuple(map(np.asarray, indices))] = shard["counts"].combine_chunks().flatten()
    freqs = config.shares(counts, totals[:, None], n_terms)
    lang_freqs = config.shares(counts.sum(axis=0), totals.sum(), n_terms)
    for source_idx, source_freqs in enumerate(freqs):
        other_idx = np.delete(np.arange(len(names)), source_idx)
        distances = np.abs(freqs - source_freqs).sum(axis=1)
        excess = (source_freqs - lang_freqs) * (counts[source_idx] > 0)
        # Terms are already sorted, so a stable sort breaks ties the same way as the final ranking.
        top_idx = np.argsort(-excess, kind="stable")[
            : min(config.top_terms, np.sum(excess > 0))
        ]
        parts = [PAIR] * len(other_idx) + [TERM] * len(top_idx)
        yield pa.record_batch(
            {
                "lang": pa.repeat(sources["lang"][0], len(parts)),
                "source": pa.repeat(names[source_idx], len(parts)),
                "part": pa.array(parts, names.type),
                "item": pa.concat_arrays([names.take(other_idx), terms.take(top_idx)]),
                "value": np.append(distances[other_idx], excess[top_idx]),
            }
        )
