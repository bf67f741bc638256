"""End-to-end pipeline tests. The low-quality text, card number and key are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from sunloam.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_text

CARD_NUMBER = "4111111111111111"
BENCHMARK_ITEM = generate_text(500, 40)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100 + 7 * doc_id) for doc_id in range(20)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 50 + 3 * doc_id).replace(" ", "### ")
    for doc_id in range(20, 32)
}
DROPPED_DOCS = {
    **LOW_QUALITY_DOCS,
    40: None,
    41: "too short",
    42: CLEAN_DOCS[1],
    43: replace_random_words(CLEAN_DOCS[19], 1, 2),
    44: f"{generate_text(44, 90)} {replace_random_words(BENCHMARK_ITEM, 1, 1)}",
}
PII_DOCS = {doc_id: f"{generate_text(doc_id, 70)} {CARD_NUMBER}" for doc_id in (50, 51)}


@pytest.fixture
def inputs(small_tables, tmp_path):
    def write_tables(**tables):
        for name in ("documents", "labels", "benchmark"):
            schema = pq.read_schema(f"{small_tables}/{name}.parquet")
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_pipeline_applies_every_stage(spark, inputs, tmp_path):
    input_dir = inputs(
        documents=[
            *CLEAN_DOCS.items(),
            (2, CLEAN_DOCS[2]),
            *DROPPED_DOCS.items(),
            *PII_DOCS.items(),
        ],
        labels=[
            *((doc_id, 1) for doc_id in CLEAN_DOCS),
            *((doc_id, 0) for doc_id in range(20, 29)),
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    rows = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/stages").collect()
    assert sorted(row.doc_id for row in rows) == [*CLEAN_DOCS, *PII_DOCS]
    texts = {row.doc_id: row.text for row in rows}
    assert CLEAN_DOCS.items() <= texts.items()
    assert texts[50][-16:] == texts[51][-16:] != CARD_NUMBER

    reference_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    for row in rows:
        assert (row.token_ids, row.n_chars) == (
            reference_tokenizer.encode(row.text).ids,
            len(row.text),
        )
    input_dtypes = spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{tmp_path}/stages/{name}").dtypes == input_dtypes


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", 10),
        ("near_duplicates", 2),
        ("decontamination", 0),
        ("pseudonyms", 0),
        ("bpe_encoding", 0),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, cluttered, inputs, name, dropped):
    docs_df = cluttered(EDGE_CASE_ROWS).withColumn("n_chars", lit(None).cast("long"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, inputs())
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert [row.kept for row in result_df.collect()] == ["extra"] * (
        len(EDGE_CASE_ROWS) - dropped
    )


def test_empty_input_returns_no_rows(spark, inputs):
    assert corpus_pipeline.run(spark, inputs()).collect() == []
