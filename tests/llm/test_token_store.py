"""Test Huffman coding, per-word tokenisation and the token store."""

import heapq
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunloam.llm import queries
from sunloam.llm.arrays import Ragged
from sunloam.llm.huffman import HuffmanCode
from sunloam.llm.token_store import SHARDS, read_tokens, write_tokens
from sunloam.llm.tokenizing import WordEncoder, load_encoder_factory
from tests.compare import settings_of
from tests.llm.corpus import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = [
    *" \n\xa0\x85\x1c\x00\xad'!.aJΣİß7²\u030c\u0301\u037e",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "日本",
]
SIMPLE_TEXT_STRATEGY = st.text(st.characters(max_codepoint=0x540), max_size=4)
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | SIMPLE_TEXT_STRATEGY | st.text(max_size=2),
    max_size=20,
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return load_encoder_factory(tokenizer)()


@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_word_encoder_matches_reference_tokenizer(library, encoder, texts):
    assert isinstance(encoder, WordEncoder)
    expected = [library.encode(text).ids for text in texts]
    assert encoder.encode(pa.array(texts)).lists().to_pylist() == expected


def test_all_fast_path_characters_match_reference_tokenizer(library, encoder):
    for codepoint in range(0x540):
        text = f"A{chr(codepoint)}b {chr(codepoint)}1 !{chr(codepoint)}"
        assert (
            encoder.encode(pa.array([text])).values.tolist() == library.encode(text).ids
        )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    text = "two  words\n"
    actual = load_encoder_factory(path)().encode(pa.array([text])).values.tolist()
    assert actual == Tokenizer.from_file(path).encode(text).ids


@given(st.lists(st.integers(1, 500), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_huffman_code_is_optimal(counts, max_length):
    lengths = HuffmanCode.for_counts(np.array(counts), max_length).lengths
    assert (
        lengths.max() <= max_length
        and sum(0.5**length for length in lengths.tolist()) == 1
    )
    candidates = combinations_with_replacement(range(1, max_length + 1), len(counts))
    costs = [
        np.dot(candidate, sorted(counts)[::-1])
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert np.dot(lengths, counts) == min(costs)


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(0, 1000, 500)
    heap = sorted(counts[counts > 0].tolist())
    cost = 0
    while len(heap) > 1:
        merged_weight = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged_weight)
        cost += merged_weight
    assert np.dot(HuffmanCode.for_counts(counts, 25).lengths, counts) == cost


def test_huffman_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    payloads, offsets = code.encode(Ragged.of_lists(pa.array([[1, 4, 0, 3]])), 2)
    assert payloads.values.tolist() == [0b0_10_110_11, 0b1_0000000]
    assert offsets.values.tolist() == [0, 3]
    second_block = code.decode_blocks(payloads.values, np.array([3]), np.array([2]))
    assert second_block.values.tolist() == [0, 3]


@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), max_size=6), st.integers(1, 9)
)
def test_huffman_encode_decode_round_trip(rows, block_size):
    code = HuffmanCode.for_counts(2 ** np.arange(30), 14)
    ids = Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))
    assert (
        code.decode(*code.encode(ids, block_size), ids.lengths, block_size)
        .lists()
        .to_pylist()
        == rows
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "one id", "empty"]
)
def test_edge_case_rows_are_stored_in_doc_id_order(
    spark, cluttered, tokenizer, library, tmp_path, rows
):
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            cluttered(rows), f"{tmp_path}/store", tokenizer, end_id=1, block=16
        )
    actual = sorted(
        read_tokens(spark, f"{tmp_path}/store").collect(), key=lambda row: row.start
    )
    expected = [(doc_id, *library.encode(text or "").ids, 1) for doc_id, text in rows]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(expected)
    offsets = list(accumulate((len(row.ids) for row in actual), initial=0))
    assert [row.start for row in actual] == offsets[:-1]

    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    files = sorted(Path(tmp_path, "store", SHARDS).glob("part-*"))
    assert [row.doc_id for row in actual] == sorted_doc_ids
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted_doc_ids


def test_reading_incomplete_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a complete token store"):
        read_tokens(spark, str(tmp_path))


def test_query_reports_offsets_and_checksums(spark, small_tables, library):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*library.encode(doc["text"]).ids, 1], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.stored_tokens(spark, small_tables).collect()) == expected
