"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunloam.llm import bpe, queries
from sunloam.llm.arrays import Ragged
from sunloam.llm.piece_cache import PieceCache
from tests.llm.corpus import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u3000\x85\x1c'!.aZé7²",
    "  ",
    "s",
    "t",
    "re",
    "ve",
    "m",
    "ll",
    "d",
    "aaaa",
    "====",
    "<|endoftext|>",
    "<|endof",
    "🌾",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer(library, encoder, texts):
    expected = [library.encode(text).ids for text in texts]
    assert encoder.encode(pa.array(texts)).lists().to_pylist() == expected


@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(library, vocabulary, ids):
    decoded = vocabulary.decode(Ragged.of_lists(pa.array([ids], pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_forced_cuts_split_words_but_not_tokens(vocabulary):
    assert vocabulary.forced_cuts(np.frombuffer("zqxjqzñé".encode(), np.uint8)).any()
    within_token = np.diff(vocabulary.tokens.owners()) == 0
    assert not vocabulary.forced_cuts(vocabulary.tokens.values)[within_token].any()


def test_cache_is_cleared_when_full():
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        piece_bytes = Ragged.of_bytes(pieces)
        return Ragged(piece_bytes.values.astype(np.int32), piece_bytes.bounds)

    cache = PieceCache(encode, max_bytes=200)
    for pieces in ([b"a", b"b", b"a"], [b"b", b"c" * 99], [b"b"]):
        assert cache.ids(pa.array(pieces)).lists().to_pylist() == list(
            map(list, pieces)
        )
    assert cache_misses == [b"a", b"b", b"c" * 99, b"b"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        bpe.Vocabulary.load(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_preserves_edge_case_rows(cluttered, library, vocabulary, rows):
    actual = bpe.decode(bpe.encode(cluttered(rows), vocabulary), vocabulary).collect()
    assert [row[:2] for row in actual] == rows
    for row in actual:
        assert row.token_ids == library.encode(row.text or "").ids
        assert (row.decoded, row["dotted.name"]) == (row.text or "", "extra")


def test_round_trip_query_returns_digests(spark, small_tables, library):
    expected = []
    for doc in pq.read_table(f"{small_tables}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"]).ids
        texts = ",".join(map(str, ids)), doc["text"]
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, small_tables).collect()) == sorted(
        expected
    )
