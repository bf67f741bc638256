"""Test fill-in-the-middle examples against a pure-Python reference, using synthetic documents."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sunloam.llm import queries
from sunloam.llm.arrays import Ragged
from sunloam.llm.content_chunks import (
    CHARACTERS,
    LINES,
    TOKENS,
    ChunkingConfig,
    ChunkCache,
    UnitIndex,
)
from sunloam.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from tests.compare import assert_results_equal
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text

UNIT_PATTERNS = {
    TOKENS: r"[A-Za-z]+|[^A-Za-z]",
    LINES: r"[^\n]*\n|[^\n]+",
    CHARACTERS: r"(?s).",
}


def reference_example(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or fim_draw % 100 >= config.percent
    ):
        return text, "plain", len(units), None, None
    low, high = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [config.prefix + prefix, config.suffix + suffix]
    form = "spm" if spm_draw % 100 < config.spm_percent else "psm"
    example = "".join(context[:: 1 if form == "psm" else -1]) + config.middle + middle
    return example, form, len(units), len(prefix), len(middle)


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(seed=7, percent=100, spm_percent=50, unit=CHARACTERS),
        InfillingConfig(unit=LINES, prefix="⟦pre⟧", suffix="⟦suffix⟧", middle="\0"),
    ],
)
def test_examples_match_reference_and_round_trip(cluttered, how):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 5 * n).replace(" ba", "\n<")) for n in range(60)),
        *enumerate(["<", "<M", "P><S", "a <P> b", "<S>", "x<M>"] * 6, 100),
        (200, generate_text(1, 1000) * 200),
        (201, "z" * 50_000),
    ]
    docs = cluttered(rows).withColumn("form", lit(3))
    examples_df = fill_in_middle(docs, how)
    restored_text = restore_text(col("example"), col("form"), how)
    output_cols = "example", "form", "n_units", "prefix_chars", "middle_chars"
    actual_df = examples_df.select("doc_id", restored_text, *output_cols)
    expected = [
        (doc_id, text or "", *reference_example(doc_id, text, how))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
    assert examples_df.columns == [
        *docs.columns,
        "example",
        "n_units",
        "prefix_chars",
        "middle_chars",
    ]


@given(
    st.lists(st.text("abZ \né日🌾", max_size=40), max_size=6),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.sampled_from(
        [
            ChunkingConfig(1, 1, 1),
            ChunkingConfig(1, 3, 5),
            ChunkingConfig(2, 8, 64),
            ChunkingConfig(),
        ]
    ),
    st.sampled_from([0, 1 << 20]),
)
def test_unit_offsets_are_independent_of_chunking(texts, unit, chunking, cache_bytes):
    cache = ChunkCache(unit, cache_bytes)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    for _ in range(2):
        index = UnitIndex(pa.array(texts, pa.string()), chunking, cache)
        assert index.n_units.tolist() == list(map(len, units_per_text))
        for count in range(41):
            actual = index.characters_in(np.minimum(count, index.n_units))
            assert actual.tolist() == [
                len("".join(units[:count])) for units in units_per_text
            ]


def test_shared_passage_is_scanned_once_regardless_of_offset():
    passage = generate_text(1, 5000)
    cache = ChunkCache(TOKENS)
    for batch in range(4):
        texts = [f"{generate_text(10 * batch + n, n)} {passage}" for n in range(10)]
        UnitIndex(pa.array(texts), ChunkingConfig(), cache)
    assert cache.scanned_bytes < 2 * len(passage.encode())


def test_chunk_sizes_stay_within_bounds():
    chunks, _ = ChunkingConfig().cut(
        Ragged.of_bytes(pa.array([generate_text(2, 50_000) + "." * 9000]))
    )
    assert 150 < chunks.lengths.mean() < 500 and chunks.lengths.max() == 2048


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("<P>", "<P>>", "m"), ("@@", "s", "m")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillingConfig(**dict(zip(("prefix", "suffix", "middle"), sentinels)))


def test_empty_table_returns_no_examples(frame):
    assert fill_in_middle(frame(DOCS_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, tables, stated):
    assert_results_equal(
        queries.infilling_examples(spark, tables), stated("infilling_examples", tables)
    )
