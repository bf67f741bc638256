"""Test licence scanning against brute-force search, using synthetic documents."""

import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sunloam.llm import queries
from sunloam.llm.chaining import Anchor, find_best_chains
from sunloam.llm.licence_texts import LICENCE_NAMES, TEMPLATES, Template, read_templates
from sunloam.llm.licences import MatchConfig, scan_licences
from sunloam.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    ascii_lower,
    generate_text,
)

LICENCE_TEXTS = {
    template.name: " ".join(template.text.split()) for template in TEMPLATES
}
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text):
    return re.findall(WORD_PATTERN, ascii_lower(text))


def reference_mentions(text):
    words = extract_words(text)
    return sorted(
        (pos, label)
        for name, label in LICENCE_NAMES.items()
        for pos, word in enumerate(words)
        if name.startswith(word)
        and words[pos : pos + len(name.split())] == name.split()
    )


def find_match_ends(sequence, pattern):
    ends = range(len(pattern), len(sequence) + 1)
    return [end for end in ends if sequence[end - len(pattern) : end] == pattern]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4),
    st.lists(st.integers(-1, 2), max_size=30),
    st.integers(0, 30),
)
def test_matching_statistics_match_brute_force_suffix_search(
    sequences, text, second_start
):
    sequences = [*sequences, [2, 1, 0]]
    automaton = SuffixAutomaton(sequences)
    assert len(automaton) <= 2 * sum(map(len, sequences))
    stats = automaton.matching_statistics(
        np.array(text, np.int32), np.array([0, second_start])
    )
    for pos, (length, state) in enumerate(zip(*stats)):
        doc_start = second_start if pos >= second_start else 0
        expected = {}
        for start in range(pos, doc_start - 1, -1):
            for seq_id, sequence in enumerate(sequences):
                if ends := find_match_ends(sequence, text[start : pos + 1]):
                    expected[seq_id] = pos + 1 - start, ends
        occurrences = automaton.occurrences(state).items()
        assert {
            seq_id: (min(length, max_length), ends)
            for seq_id, (max_length, ends) in occurrences
        } == expected


@given(
    st.sets(
        st.tuples(st.integers(4, 25), st.integers(4, 25), st.integers(1, 4)), max_size=7
    )
)
def test_best_chain_matches_exhaustive_subset_search(anchors):
    anchors, max_gap = sorted(map(Anchor._make, anchors)), 5

    def compute_coverage(chain):
        steps = [
            (b.end - a.end, b.template_end - a.template_end, b.length)
            for a, b in pairwise(chain)
        ]
        if any(min(step) <= 0 or max(step) - step[2] > max_gap for step in steps):
            return 0
        return chain[0].length + sum(map(min, steps))

    subsets = (
        subset
        for size in range(len(anchors))
        for subset in combinations(anchors, size + 1)
    )
    chains = find_best_chains(anchors, max_gap)
    assert max((chain.covered for chain in chains), default=0) == max(
        map(compute_coverage, subsets), default=0
    )
    assert all(
        a[1] < b[0] for chain in chains for a, b in pairwise(chain.template_spans)
    )


def test_distinguishes_each_template_from_similar_licences(frame):
    commented = (
        "\n# ".join(template.text.upper().splitlines()) for template in TEMPLATES
    )
    rows = [
        (n, f"{generate_text(n, 30)}\n# {text}\n{generate_text(n, 9)}")
        for n, text in enumerate(commented)
    ]
    for row in scan_licences(frame(DOCS_SCHEMA, rows)).collect():
        label, name, text = TEMPLATES[row.doc_id]
        n_words = len(extract_words(text))
        words = list(re.finditer(WORD_PATTERN, ascii_lower(row.text)))
        char_span = words[30].start(), words[29 + n_words].end()
        assert row.notices == [
            (label, name, 30, 30 + n_words, 1.0, [(0, n_words)], *char_span)
        ]
        assert row.score == 1 and label in row.labels


def test_notice_matching_tolerates_edits_but_rejects_fragments(frame):
    mit = LICENCE_TEXTS["MIT terms"]
    bsd = LICENCE_TEXTS["BSD terms, three clauses"]
    first_half = " ".join(mit.split()[:43])
    second_half = " ".join(mit.split()[43:])
    cases = [
        (replace_random_words(mit, 1, 4), ["mit"]),
        (
            bsd.replace("the copyright holder", "Made Up Farms and Sons"),
            ["bsd-3-clause"],
        ),
        (f"{first_half} {generate_text(1, 20)} {second_half}", ["mit"]),
        (f"{mit} {mit} {bsd} {mit}", ["mit", "mit", "bsd-3-clause", "mit"]),
        (f"{first_half} {generate_text(1, 21)} {second_half}", []),
        (f"{second_half} {first_half}", []),
        (first_half, []),
        ("He may obtain a copy of the report, subject to the terms of the lease.", []),
    ]
    rows = (
        scan_licences(frame(DOCS_SCHEMA, enumerate(text for text, _ in cases)))
        .sort("doc_id")
        .collect()
    )
    assert [[notice.label for notice in row.notices] for row in rows] == [
        labels for _, labels in cases
    ]
    assert all(
        (row.score >= 0.8) == bool(row.notices) and row.score > 0 for row in rows
    )
    assert len(rows[1].notices[0].template_spans) == 2


def test_character_offsets_extract_notice_text(frame):
    texts = [
        "ALL rights\n# reserved",
        "🌾 Größe 大麦: (CC BY 4.0) é\x00 under the MIT License.",
    ]
    substr_expr = "transform(notices, n -> substr(text, n.start_char + 1, n.end_char - n.start_char))"
    actual = (
        scan_licences(frame(DOCS_SCHEMA, enumerate(texts)))
        .selectExpr("doc_id", substr_expr)
        .collect()
    )
    assert dict(actual) == {0: [texts[0]], 1: ["CC BY 4.0", "under the MIT License"]}


def test_spdx_tag_matches_only_its_own_licence(frame):
    cases = {
        "GPL-2.0-or-later": ["gpl"],
        "LGPL-2.1-only": ["lgpl"],
        "Apache-2.0 WITH LLVM-exception": ["apache"],
        "BSD-3-Clause": ["bsd-3-clause"],
        "CC-BY-SA-4.0": ["cc-by-sa"],
        "BSD-4-Clause": [],
        "LicenseRef-Farm, not MIT": [],
    }
    docs = frame(
        DOCS_SCHEMA,
        enumerate(f"// SPDX-License-Identifier: {tag}\nint x;" for tag in cases),
    )
    actual = scan_licences(docs).select("doc_id", "labels").collect()
    assert dict(actual) == dict(enumerate(cases.values()))


def test_edge_case_rows(cluttered):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "MIT"),
        (
            2,
            "License: mit_license, MIT MIT\n\nLICENSE; émit license, mit licenses, mit 2 license",
        ),
        (3, "general public license " * 50_000 + "apache-license"),
    ]
    docs = cluttered(rows).withColumn("labels", lit(1))
    scanned_df = scan_licences(docs)
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((mention.start, mention.label) for mention in row.mentions),
        )
        for row in scanned_df.collect()
    ]
    expected = [
        (doc_id, len(extract_words(text)), tuple(reference_mentions(text)))
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert scanned_df.filter("doc_id = -1").select(
        "labels", "score", "`dotted.name`"
    ).first() == (
        [],
        0.0,
        "extra",
    )
    assert scan_licences(docs.limit(0)).collect() == []


def test_custom_templates(frame, tmp_path):
    terms = generate_text(3, 4000)
    (tmp_path / "Farm-1.0.txt").write_text(terms, "utf-8")
    (tmp_path / "blank").write_text("...")
    docs = frame(
        DOCS_SCHEMA, [(1, replace_random_words(terms, 2, 150)), (2, "the MIT License")]
    )
    scanned_df = scan_licences(
        docs, read_templates(str(tmp_path)), {}, MatchConfig(min_words=5)
    )
    assert dict(scanned_df.select("doc_id", "labels").collect()) == {
        1: ["farm-1.0"],
        2: [],
    }
    assert scan_licences(docs, [], {}).agg(F.max("score")).first()[0] == 0
    with pytest.raises(ValueError, match="at most"):
        scan_licences(docs, [Template("huge", "huge", "x " * 2_000_001)])


def test_query_matches_brute_force_search(spark, tables):
    docs = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    findings = {
        row.doc_id: row for row in queries.licence_findings(spark, tables).collect()
    }
    assert len(findings) == len(docs["doc_id"]) and any(
        row.n_base for row in findings.values()
    )
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        mentions, normalized = (
            reference_mentions(text),
            f" {' '.join(extract_words(text))} ",
        )
        starts = [pos for pos, _ in mentions]
        base_labels = {label for _, label in mentions}
        template_labels = {
            t.label
            for t in TEMPLATES
            if f" {' '.join(extract_words(t.text))} " in normalized
        }
        assert findings[doc_id][1:-1] == (
            len(extract_words(text)),
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base_labels)),
            ",".join(sorted(base_labels | template_labels)),
        )
        assert (findings[doc_id].score == 1) == bool(template_labels)
