"""Test the source audit against a pure-Python reference, using synthetic documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sunloam.llm import queries
from sunloam.llm.divergence import AuditConfig, audit_sources
from sunloam.llm.stripes import StripeTable, merge_sorted_stripes, build_term_stripes
from tests.compare import assert_results_equal, settings_of
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, generate_text

SOURCED_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
SMALL_AUDIT = AuditConfig(min_documents=3, top_terms=7)


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_report(rows, config):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, sources in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= config.min_documents
        ]

        def compute_shares(counts):
            total = sum(counts[term] + config.smoothing for term in vocab)
            return {
                term: 1 + 10**9 * (counts[term] + config.smoothing) // total
                for term in vocab
            }

        p = {source: compute_shares(counts) for source, counts in sources.items()}
        q = compute_shares(sum(sources.values(), Counter()))
        for source, shares in p.items():
            pairs = {
                other: sum(abs(shares[t] - p[other][t]) for t in vocab)
                for other in p
                if other != source
            }
            terms = {
                t: shares[t] - q[t]
                for t in vocab
                if sources[source][t] and shares[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda kv: (-kv[1], kv[0].encode())
                )[:limit]
                report += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sorted(report)


def corpus():
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 40).title() + " Ｚ 𝒳 É é a1b") for n in range(150)),
    ]
    lang_source_pairs = [("en", "big")] * 5 + [
        ("en", "a"),
        ("en", None),
        ("en", ""),
        (None, "a"),
        ("", "b"),
    ]
    return [
        *((*row, *rng.choice(lang_source_pairs)) for row in texts),
        (900, "123 ...", "en", "wordless"),
        (901, "alone", "rare", "a"),
        (902, None, "rare", "b"),
        *[(903, "one source only", "single", "a")] * 3,
    ]


@pytest.mark.parametrize(
    ("max_cells", "shard_terms"), [(1 << 21, 1024), (1, 20), (300, 1)]
)
def test_report_matches_reference(spark, cluttered, max_cells, shard_terms):
    docs = cluttered(corpus(), SOURCED_DOCS_SCHEMA).withColumnsRenamed(
        {"rule": "term", "host": "value"}
    )
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        report = audit_sources(
            docs, SMALL_AUDIT, max_cells=max_cells, shard_terms=shard_terms
        ).collect()
    assert sorted(report) == reference_report(corpus(), SMALL_AUDIT)
    assert ("rare", "a", "pair", "b", 0, 1) in report


def test_text_longer_than_chunk_counts_as_one_document(frame):
    rows = [(1, "tick tock " * 600_000, "en", "a"), (2, "tick", "en", "b")]
    config = AuditConfig(min_documents=2)
    assert sorted(
        audit_sources(frame(SOURCED_DOCS_SCHEMA, rows), config).collect()
    ) == reference_report(rows, config)
    stripes = build_term_stripes(frame(SOURCED_DOCS_SCHEMA, rows), 1).collect()
    assert {row.term: (row.n_docs, sum(row.counts)) for row in stripes} == {
        "": (2, 2),
        "tick": (2, 600_001),
        "tock": (1, 600_000),
    }


def test_frequent_term_is_emitted_once_per_task():
    table = StripeTable()
    for source in "abab":
        doc = {"lang": "en", "source": source, "text": "x x"}
        table.fold(pa.RecordBatch.from_pylist([doc] * 9))
    (batch,) = table.stripes()
    (stripe,) = (row for row in batch.to_pylist() if row["term"] == "x")
    assert stripe["n_docs"] == 36
    assert dict(zip(stripe["sources"], stripe["counts"])) == {"a": 36, "b": 36}


def test_merges_stripe_spanning_multiple_batches():
    row = {
        "lang": "en",
        "term": "x",
        "n_docs": 1,
        "sources": ["a", "b"],
        "counts": [1, 2],
    }
    merged = merge_sorted_stripes(
        pa.RecordBatch.from_pylist([row] * 3) for _ in range(5)
    )
    assert [stripe for batch in merged for stripe in batch.to_pylist()] == [
        {**row, "n_docs": 15, "counts": [15, 30]}
    ]


def test_shares_stay_exact_for_trillions_of_words():
    counts = [0, 7, 3 * 10**13 + 1]
    total = 9 * 10**14 + 7
    n_terms = 10**9
    expected = [1 + 10**9 * (count + 5) // (total + 5 * n_terms) for count in counts]
    assert (
        AuditConfig().shares(np.array(counts), np.int64(total), n_terms).tolist()
        == expected
    )


def test_empty_table_returns_empty_report(frame):
    assert audit_sources(frame(SOURCED_DOCS_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, tables, stated):
    expected = stated("source_divergences", tables)
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_results_equal(queries.source_divergences(spark, tables), expected)
