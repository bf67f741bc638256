"""Test the q-gram search against full edit-distance alignment, using synthetic corrupted text."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunloam.llm import decontamination, qgram_search, queries
from sunloam.llm.decontamination import decontaminate, mark_leaks
from sunloam.llm.qgram_search import ItemIndex, Tolerance
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, words_of

BENCHMARK_SCHEMA = "item_id long, text string"


def get_diverse_passages(item, width, q):
    grams = [item[i : i + q] for i in range(len(item) - q + 1)]
    starts = range(len(item) - width + 1)
    count = width - q + 1
    return [
        item[i : i + width]
        for i in starts
        if 2 * len(set(grams[i : i + count])) >= count
    ]


def min_edit_distance(passages, text):
    """Return the minimum edit distance from any passage to any substring of text, by full DP."""
    passages = np.array(list(map(list, passages)))
    chars = np.array(list(text), str)
    steps = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), int)
    for column in passages.T:
        row = costs + 1
        row[:, 1:] = np.minimum(costs[:, :-1] + (chars != column[:, None]), row[:, 1:])
        costs = np.minimum.accumulate(row - steps, axis=1) + steps
    return costs.min()


def expected_matches(texts, items, tolerance):
    texts, items = (
        [" ".join(words_of(s.lower())) for s in strings] for strings in (texts, items)
    )
    for row, text in enumerate(texts):
        for item_idx, item in enumerate(items):
            widths = [min(w, len(item)) for w in tolerance.widths]
            widths = widths if len(item) >= tolerance.min_chars else []
            passages = {
                width: get_diverse_passages(item, width, tolerance.q)
                for width in widths
            }
            if not any(passages.values()) and re.search(
                rf"\b{re.escape(item)}\b", text
            ):
                yield [row, item_idx, 0]
            for width, candidates in passages.items():
                if candidates and (
                    edits := min_edit_distance(candidates, text)
                ) <= tolerance.edits(width):
                    yield [row, item_idx, edits]
                    break


def corrupt_text(text, edits, rng):
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "a"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 150])
@pytest.mark.parametrize("tolerance", [Tolerance(), Tolerance(20, 40, 15, 3)])
def test_qgram_filter_has_no_false_negatives(monkeypatch, tolerance, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    items = [
        generate_text(1, 6),
        generate_text(2, 14),
        generate_text(3, 30),
        "ab " * 20,
        "too short, surely",
    ]
    items.append(f"{generate_text(4, 7)} {'_' * 70}")
    texts = ["", items[1][:40], items[1][40:]]
    for seed in range(60):
        item = rng.choice(items)
        corrupted = corrupt_text(item, rng.randrange(len(item) // 3), rng)
        texts.append(
            generate_text(seed + 9, rng.randint(0, 6))
            + corrupted
            + generate_text(seed + 99, seed % 3)
        )
    expected = list(expected_matches(texts, items, tolerance))
    assert 15 < len(expected) < len(texts)
    assert (
        ItemIndex(pa.array(items), tolerance).matches(pa.array(texts)).tolist()
        == expected
    )


def test_matches_when_all_edits_shift_diagonal_in_same_direction():
    item = generate_text(4, 30).replace(" ", "-")[:100]
    for edited, edits in (
        (item[:50] + "#" * 10 + item[50:], 10),
        (item[:45] + item[55:], 10),
    ):
        texts = pa.array([f"{'.' * shift}{edited}" for shift in range(70)])
        actual = ItemIndex(pa.array([item]), Tolerance()).matches(texts)
        assert actual.tolist() == [[row, 0, edits] for row in range(70)]


@pytest.mark.parametrize("count", [13, 15, 18, 20])
def test_finds_excerpt_at_any_offset(count):
    words = generate_text(6, 70).split()
    excerpts = [" ".join(words[i : i + count]) for i in range(len(words) - count + 1)]
    texts = pa.array(
        [
            f"{generate_text(7, 9)} {excerpt} {generate_text(8, 9)}"
            for excerpt in excerpts
        ]
    )
    actual = ItemIndex(
        pa.array([generate_text(5, 9), " ".join(words)]), Tolerance()
    ).matches(texts)
    assert actual[:, :2].tolist() == [[row, 1] for row in range(len(texts))]


def test_edited_excerpts_match_full_alignment_at_any_offset():
    rng = random.Random(0)
    items = [generate_text(31, 36), generate_text(32, 13), generate_text(33, 28)]
    texts = []
    for seed in range(60):
        words = " ".join(items).split()[rng.randrange(64) :][: rng.randint(13, 20)]
        excerpt = corrupt_text(" ".join(words), rng.randrange(30), rng)
        texts.append(
            generate_text(seed + 40, seed % 4)
            + excerpt
            + generate_text(seed + 140, seed % 3)
        )
    expected = list(expected_matches(texts, items, Tolerance()))
    assert 15 < len(expected) < len(texts)
    assert (
        ItemIndex(pa.array(items), Tolerance()).matches(pa.array(texts)).tolist()
        == expected
    )


def test_matches_whole_item_with_all_edits_in_middle():
    item = generate_text(4, 30).replace(" ", "-")[:80]
    texts = pa.array([item[:36] + "#" * 8 + item[44:]])
    assert ItemIndex(pa.array([item]), Tolerance()).matches(texts).tolist() == [
        [0, 0, 8]
    ]


def test_short_items_require_exact_whole_word_match():
    items = ["Who wrote Faust?", "red oak", "RED  oak", "oak", "", None, "谁写了红楼梦"]
    item_ids_by_text = {
        "Quiz: who\nwrote FAUST?Goethe": [0],
        "who wrote Faost?": [],
        "a sacred oak and red oaks": [],
        "a sacred oak (red oak)": [1, 2],
        "red oak": [1, 2],
        "red": [],
        "oak": [],
        "请问谁写了红楼梦呢": [6],
    }
    actual = ItemIndex(pa.array(items), Tolerance()).matches(
        pa.array(list(item_ids_by_text))
    )
    expected = [
        [row, item, 0]
        for row, item_ids in enumerate(item_ids_by_text.values())
        for item in item_ids
    ]
    assert actual.tolist() == expected


def test_searches_all_short_items_and_reports_matches_separately():
    key = "madeupkey" + "x9" * 10
    question = "which river flows through rom"
    index = ItemIndex(pa.array([key, question, "oak", "?"]), Tolerance())
    texts = [f"use {key}.", question.replace("flows", "flow"), "An oak?", "oaks"]
    leaks, short_matches = (
        matches.tolist() for matches in index.search(pa.array(texts))
    )
    assert leaks == [[0, 0, 0]]
    assert short_matches == [[0, 0, 0], [1, 1, 1], [2, 2, 0], [2, 3, 0]]


def test_short_item_search_matches_full_alignment():
    rng = random.Random(2)
    items = [generate_text(size, 30)[:size].strip() for size in range(11, 30)]
    texts = [
        f"{generate_text(n, 3)} {corrupt_text(items[n % 19], n % 5, rng)}"
        for n in range(100, 170)
    ]
    normalized = [" ".join(text.split()) for text in texts]
    distances = np.array(
        [[min_edit_distance([item], text) for item in items] for text in normalized]
    )
    close_pairs = np.argwhere(distances <= [len(item) // 10 for item in items])
    _, short_matches = ItemIndex(pa.array(items), Tolerance()).search(pa.array(texts))
    assert (
        short_matches.tolist() == [[*pair, distances[*pair]] for pair in close_pairs]
        and len(close_pairs) > 40
    )


def test_underscore_runs_do_not_match():
    item = f"{generate_text(1, 12)} {'_' * 60} {generate_text(2, 12)}"
    texts = pa.array([f"Sign here {'_' * 50}", "_" * 500, item[40:]])
    index = ItemIndex(pa.array([item, "_" * 50]), Tolerance())
    assert index.matches(texts).tolist() == [[2, 0, 0]]


def test_additional_blocks_do_not_stage_text_columns(cluttered, frame, monkeypatch):
    staged_dfs = []
    original_staged = decontamination.staged
    monkeypatch.setattr(
        decontamination,
        "staged",
        lambda df: staged_dfs.append(df) or original_staged(df),
    )
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(30, 36)]
    docs = cluttered(
        [*EDGE_CASE_ROWS, *items, (99, generate_text(50, 2000) * 100 + items[0][1])]
    )
    marked_df = mark_leaks(docs, frame(BENCHMARK_SCHEMA, items), block_chars=300)
    assert marked_df.filter("size(leaks) = 1").count() == 7 and len(staged_dfs) == 2
    assert not any("string" in df.schema.simpleString() for df in staged_dfs)


def test_rejects_tolerance_that_could_miss_matches():
    with pytest.raises(ValueError, match="no q-gram"):
        Tolerance(edit_percent=20, q=7)


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_edge_case_rows(cluttered, frame, block_chars):
    first = generate_text(21, 40)
    second = generate_text(22, 40)
    items = [(1, first), (1, first), (2, second), (3, None), (4, ""), (5, "word")]
    leaks_by_text = {
        f"{generate_text(23, 20_000)} {first}": [(1, 0)],
        first.upper().replace(" ", " \n"): [(1, 0)],
        f"{second[30:190]} and {first}": [(1, 0), (2, 0)],
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(leaks_by_text)]
    marked_rows = mark_leaks(
        cluttered(rows), frame(BENCHMARK_SCHEMA, items), block_chars=block_chars
    ).collect()
    assert len(marked_rows) == len(rows)
    assert all(row.leaks == leaks_by_text.get(row.text, []) for row in marked_rows)


def test_empty_tables(cluttered, frame):
    docs = cluttered(EDGE_CASE_ROWS)
    assert decontaminate(docs, frame(BENCHMARK_SCHEMA, [])).collect() == docs.collect()
    assert (
        decontaminate(
            cluttered([]), frame(BENCHMARK_SCHEMA, [(1, generate_text(1, 30))])
        ).collect()
        == []
    )


def test_query_matches_full_alignment(spark, tmp_path):
    rng = random.Random(5)
    items = [generate_text(seed, 5 * seed) for seed in range(2, 6)]
    texts = [
        f"{generate_text(n, 4)} {corrupt_text(items[n % 4], n, rng)}" for n in range(40)
    ]
    pq.write_table(
        pa.table({"item_id": range(4), "text": items}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(40), "text": texts}), tmp_path / "documents.parquet"
    )
    rows = sorted(queries.benchmark_leaks(spark, str(tmp_path)).collect())
    expected = list(expected_matches(texts, items, Tolerance()))
    assert [[row.doc_id, *leak] for row in rows for leak in row.leaks] == expected
    assert {row.contaminated for row in rows} == {True, False}


def test_query_flags_exactly_the_contaminated_documents(spark, tables):
    items = pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(words_of(item.lower())) for item in items]
    is_contaminated = dict(
        queries.benchmark_leaks(spark, tables)
        .select("doc_id", "contaminated")
        .collect()
    )
    for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        text = " ".join(words_of(doc["text"].lower()))
        if is_contaminated[doc["doc_id"]]:
            assert any(
                item[i : i + 40] in text
                for item in items
                for i in range(len(item) - 40)
            )
        else:
            assert not any(item in text for item in items)
    assert any(is_contaminated.values())
