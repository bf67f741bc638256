"""Test suffix sorting against sorted() and repeat removal against brute-force substring counts."""

import os
import random
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from unittest.mock import MagicMock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunloam.llm import queries
from sunloam.llm.frames import staged
from sunloam.llm.repeated_bytes import SPILL_DIR_SETTING, remove_repeated_bytes
from sunloam.llm.spill import SpillContext, SpillingQueue
from sunloam.llm.suffix_sort import PADDING_BYTES, sort_suffixes
from tests.compare import count, get_executed_operators, settings_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    find_repeated_positions,
    positions_to_spans,
)

PASSAGE = generate_text(1, 90)
ASCII_TEXT = generate_text(2, 200).encode("ascii", "ignore").decode()

TEXTS = [
    *(
        f"{generate_text(seed, seed % 50)} {PASSAGE}\n{generate_text(seed + 500, 9)}"
        for seed in range(100, 130)
    ),
    *(replace_random_words(generate_text(3, 200), seed, 3) for seed in range(5)),
    *(f"{marker}{ASCII_TEXT[:199]}{marker}" for marker in "12"),
    *(f"{marker}{ASCII_TEXT[300:500]}{marker}" for marker in "34"),
    ASCII_TEXT[600:700],
    ASCII_TEXT[700:800],
    ASCII_TEXT[600:800],
    *(f"{generate_text(4, 40)}{ending}" for ending in "éè"),
    "y" * 200,
    "z" * 201,
    "\x00\x01" * 101,
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]

BYTE_FRAGMENT_STRATEGY = st.sampled_from(
    [b"a", b"b", b"ab", b"abaab" * 3, b"\0", b"\xff"]
)
REPETITIVE_FRAGMENTS_STRATEGY = st.lists(BYTE_FRAGMENT_STRATEGY, max_size=30)


def padded(text):
    return np.frombuffer(text + bytes(PADDING_BYTES), np.uint8)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(max_examples=60)
@given(
    text=REPETITIVE_FRAGMENTS_STRATEGY.map(b"".join) | st.binary(max_size=60),
    limit=st.sampled_from([1, 9, 200]),
    memory=st.sampled_from([64, 16_000, 1 << 20]),
)
def test_suffix_order_and_lcp_lengths_match_reference(folder, text, limit, memory):
    blocks = list(sort_suffixes(padded(text), limit, SpillContext(folder, memory)))
    suffixes = [text[offset:] for block in blocks for offset in block.positions]
    assert suffixes == sorted(
        (text[offset:] for offset in range(len(text))), reverse=True
    )
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in pairwise([b"", *suffixes])
    ]
    assert [length for block in blocks for length in block.shared] == expected_lcp


def test_sorts_oversized_shard_within_memory_limit(folder):
    words = [bytes(range(length)) * 20 for length in (10, 11, 12)]
    text = padded(b"".join(random.Random(1).choices(words, k=15_000)))
    memory_limit = 1 << 20
    n_suffixes, previous_prefix = 0, b"\xff"
    tracemalloc.start()
    try:
        for positions, _ in sort_suffixes(
            text, 200, SpillContext(folder, memory_limit)
        ):
            prefix = text[positions[0] :][:50].tobytes()
            assert prefix <= previous_prefix
            n_suffixes, previous_prefix = n_suffixes + len(positions), prefix
        _, peak_memory = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_suffixes == len(text) - PADDING_BYTES > 3 * memory_limit
    assert peak_memory < memory_limit
    assert os.listdir(folder) == []


@pytest.mark.parametrize("memory", [1, 4000, 1 << 20])
@pytest.mark.parametrize("stacked", [False, True])
def test_queue_preserves_order_when_spilling(folder, stacked, memory):
    queue = SpillingQueue(SpillContext(folder, memory), stacked)
    batches = np.arange(30).reshape(5, 6)
    for batch in batches:
        queue.push(np.array([2, 2, 2, 2, 2, 1]), batch)
    expected = batches[::-1] if stacked else batches
    assert queue.pop(1).tolist() == expected[:, 5].tolist()
    assert [*queue.pop(2, enough=1), *queue.pop(2)] == expected[:, :5].ravel().tolist()
    assert 2 not in queue


@pytest.mark.parametrize(
    ("rows", "options"),
    [
        (ROWS, {}),
        (ROWS, {"shard_bytes": 200_000, "memory_bytes": 100_000}),
        (ROWS[-20:], {"length": 12}),
        ([], {}),
    ],
    ids=["odd", "spilling shards", "short strings", "empty"],
)
def test_removed_bytes_match_reference(cluttered, rows, options):
    actual = remove_repeated_bytes(cluttered(rows), **options).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    texts = [(row.text or "").encode() for row in actual]
    for row, text, repeated in zip(
        actual, texts, find_repeated_positions(texts, options.get("length", 200))
    ):
        assert (row.n_bytes, row.n_removed, row.removed) == (
            len(text),
            len(repeated),
            positions_to_spans(repeated),
        )
        assert row.kept == bytes(
            byte for i, byte in enumerate(text) if i not in repeated
        )
        assert row.places == row.row_hash == "extra"


def test_removes_frequent_passage_with_single_document_shuffle(spark, frame):
    rows = [(doc_id, f"{doc_id} {PASSAGE} {doc_id}") for doc_id in range(2000)]
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeated_bytes(staged(frame(DOCS_SCHEMA, rows)))
        operators = get_executed_operators(result_df)
    assert (
        min(row.n_removed for row in result_df.collect()) >= len(PASSAGE.encode()) + 2
    )
    assert count(operators, r"Exchange hashpartitioning\(xxhash64\(doc_id") == 1
    assert count(operators, r"Exchange \w+\((direct_shuffle_partition_id\()?shard") == 1


def test_remote_shared_dir_requires_spill_dir():
    docs_df = MagicMock()
    docs_df.sparkSession.conf.get.return_value = "hdfs:///shared"
    with pytest.raises(ValueError, match="spill_folder"):
        remove_repeated_bytes(docs_df)


def test_spill_dir_is_read_from_spark_conf(spark, frame, tmp_path):
    spill_dir, docs_df = tmp_path / "spills #1", frame(
        DOCS_SCHEMA, [(1, PASSAGE), (2, PASSAGE)]
    )
    with settings_of(spark, {SPILL_DIR_SETTING: str(spill_dir)}):
        actual = remove_repeated_bytes(docs_df, memory_bytes=4000).collect()
    assert [row.kept for row in actual] == [b"", b""]
    assert os.listdir(spill_dir) == []


def test_query_reports_counts_and_digests(spark, small_tables):
    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    texts = [text.encode() for text in docs["text"]]
    expected = []
    for doc_id, text, repeated in zip(
        docs["doc_id"], texts, find_repeated_positions(texts, 200)
    ):
        digest = sha256(
            bytes(byte for i, byte in enumerate(text) if i not in repeated)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                len(repeated),
                len(positions_to_spans(repeated)),
                digest,
            )
        )
    assert sorted(
        queries.repeated_byte_strings(spark, small_tables).collect()
    ) == sorted(expected)
