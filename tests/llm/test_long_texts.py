"""Test queries on a synthetic text that exceeds every kernel's chunk size, between short texts."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sunloam.llm import queries
from tests.llm.corpus import generate_text, find_repeated_positions, words_of

LONG_TEXT = " ".join(
    f"{word}-{'long' * 12}" for word in generate_text(1, 80_000).split()
)
TEXTS = [
    generate_text(2, 60),
    f"{LONG_TEXT} {generate_text(2, 60)}",
    generate_text(3, 60),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer_name):
    hf_tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    return [hf_tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    assert len(LONG_TEXT) > 1 << 22
    path = tmp_path_factory.mktemp("long")
    pq.write_table(
        pa.table({"doc_id": range(3), "text": TEXTS}), path / "documents.parquet"
    )
    pq.write_table(pa.table({"doc_id": [0], "quality": [1]}), path / "labels.parquet")
    return str(path)


def test_byte_pair_encoding(spark, folder):
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(TEXTS[doc_id]))
        for doc_id, ids in enumerate(reference_token_ids(queries.BYTE_TOKENIZER))
    ]


def test_stored_tokens(spark, folder):
    ids_per_doc = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(queries.WORD_TOKENIZER)
    ]
    assert sorted(queries.stored_tokens(spark, folder).collect()) == [
        (doc_id, sum(map(len, ids_per_doc[:doc_id])), len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(ids_per_doc)
    ]


def test_repeated_windows(spark, folder):
    words_per_doc = list(map(words_of, TEXTS))
    expected = [
        (
            len(words),
            len(removed),
            sha256(" ".join(w for i, w in enumerate(words) if i not in removed)),
        )
        for words, removed in zip(
            words_per_doc, find_repeated_positions(words_per_doc, 35)
        )
    ]
    actual = sorted(queries.repeated_word_windows(spark, folder).collect())
    assert [row[1:] for row in actual] == expected and actual[1].n_removed == 60


def test_shingle_sets(spark, folder):
    sizes = [
        len(set(zip(*(words_of(text)[start:] for start in range(4))))) for text in TEXTS
    ]
    actual = sorted(queries.near_duplicate_groups(spark, folder).collect())
    assert actual == [(doc_id, size, doc_id, True) for doc_id, size in enumerate(sizes)]


def test_quality_statistics(spark, folder):
    words = words_of(TEXTS[1])
    row = queries.quality_verdicts(spark, folder).filter("doc_id = 1").first()
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_repeat_words == len(find_repeated_positions([words], 3)[0])
