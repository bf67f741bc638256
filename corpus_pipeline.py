"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenize.

Each stage takes a session, the previous stage's output and the input table directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the document schema.
Every stage processes the full text, passes extra columns through, accepts null and duplicate ids,
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from sunloam.llm import (
    bpe,
    decontamination,
    near_duplicates,
    pseudonyms,
    quality,
    queries,
)
from sunloam.runtime import resolve_output_folder
from sunloam.sources.inputs import Inputs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from the labels.

    Null and empty texts are dropped. If there are no usable labels, only the base rules apply.
    """
    rules = quality.learn_rules(docs, Inputs(spark, sf_dir).raw("labels"))
    return quality.filter_by_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each cluster keeps a single row with the lowest id, even if that row is duplicated. Documents
    with no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, Inputs(spark, sf_dir).raw("benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. Nulls are preserved."""
    masked = pseudonyms.pseudonymise(
        docs, queries.get_pseudonym_key(spark), spans_column=None
    )
    return masked.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens.

    Null text has no tokens, so it decodes to an empty string. Existing columns with these names
    are overwritten.
    """
    vocabulary = bpe.Vocabulary.load(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    encoded = bpe.round_trip(docs, vocabulary, decoded_column="text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymise),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a new subdirectory of ``output``."""
    output = resolve_output_folder(spark, output)
    docs = Inputs(spark, sf_dir).raw("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
