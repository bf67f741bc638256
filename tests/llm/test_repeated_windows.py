"""Test removal of repeated word windows against brute-force window counts."""

from collections import Counter

import numpy as np
import pytest

from sunloam.llm import queries, repeated_windows
from sunloam.llm.arrays import mix64
from sunloam.llm.minimisers import MinimiserSplitter
from sunloam.llm.repeated_windows import remove_repeated_windows, sort_windows
from tests.compare import assert_results_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    find_repeated_positions,
    positions_to_spans,
    words_of,
)

PASSAGE = generate_text(1, 60)

TEXTS = [
    *(
        f"{generate_text(seed, seed % 50)} {PASSAGE}\n{generate_text(seed + 500, 9)}"
        for seed in range(100, 140)
    ),
    *(replace_random_words(generate_text(2, 200), seed, 3) for seed in range(5)),
    PASSAGE.replace(" ", "\t \n"),
    PASSAGE.upper(),
    *(f"{generate_text(seed, 9)} {generate_text(3, 34)} {seed}" for seed in (201, 202)),
    *(f"{seed} {generate_text(4, 35)} {seed}" for seed in (203, 204)),
    f"{generate_text(6, 40)} once more {generate_text(6, 40)}",
    "la " * 35,
    "lo " * 36,
    "li lu " * 300,
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


@pytest.mark.parametrize(
    ("rows", "options"),
    [(ROWS, {}), (ROWS, {"slice_bytes": 1}), (ROWS[-20:], {"window": 2}), ([], {})],
    ids=["odd", "oversized buckets", "short window", "empty"],
)
def test_removed_windows_match_reference(cluttered, rows, options):
    actual = remove_repeated_windows(cluttered(rows), **options).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    doc_words = [words_of(row.text) for row in actual]
    for row, words, repeated in zip(
        actual, doc_words, find_repeated_positions(doc_words, options.get("window", 35))
    ):
        assert (row.n_words, row.n_removed, row.removed) == (
            len(words),
            len(repeated),
            positions_to_spans(repeated),
        )
        assert row.kept_text == " ".join(
            word for i, word in enumerate(words) if i not in repeated
        )
        assert row.start == row.row_hash == "extra"


def test_hash_collisions_do_not_merge_windows(monkeypatch):
    monkeypatch.setattr(repeated_windows, "window_hashes", lambda hashes, _: hashes * 0)
    ids = np.array([1, 2, 1, 2, 1, 3])
    order, is_group_start = sort_windows(ids, np.arange(5), 2)
    groups = np.split(order, np.flatnonzero(is_group_start)[1:])
    assert sorted(sorted(group.tolist()) for group in groups) == [[0, 2], [1, 3], [4]]


def test_frequent_ngram_is_only_used_as_fallback_minimiser():
    hashes = mix64(np.arange(1, 41, dtype=np.uint64))
    hashes[5] = hashes[20:] = 2
    offsets = np.array([0, 20, 40])
    baseline_runs = MinimiserSplitter(10, 1, 99, np.array([], np.uint64)).runs(
        hashes, offsets
    )
    skew_aware_runs = MinimiserSplitter(10, 1, 99, np.array([2], np.uint64)).runs(
        hashes, offsets
    )
    assert baseline_runs.minimisers[0] == baseline_runs.minimisers[-1]
    assert (skew_aware_runs.minimisers < 0).tolist() == (
        skew_aware_runs.rows == 1
    ).tolist()
    assert baseline_runs.windows.sum() == skew_aware_runs.windows.sum() == 22


def test_query_matches_reference_sql(spark, small_tables, stated):
    expected = stated("repeated_word_windows", small_tables)
    assert_results_equal(queries.repeated_word_windows(spark, small_tables), expected)
