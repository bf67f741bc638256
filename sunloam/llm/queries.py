"""Named corpus queries, each a function of a Spark session and a folder of input tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality). Where an operator returns full
texts or lists of ids, its query reports counts and digests instead, which are easier to compare.
"""

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    sha2,
    size,
)

from sunloam.llm import bpe, pseudonyms, quality, token_store, urls
from sunloam.llm.decontamination import mark_leaks
from sunloam.llm.divergence import audit_sources
from sunloam.llm.extraction import extract_main_text
from sunloam.llm.infilling import fill_in_middle, restore_text
from sunloam.llm.licences import scan_licences
from sunloam.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from sunloam.llm.repeated_bytes import remove_repeated_bytes
from sunloam.llm.repeated_windows import remove_repeated_windows
from sunloam.llm.urls import ALLOW, BLOCK, UrlRule
from sunloam.runtime import resolve_output_folder
from sunloam.sources.inputs import Inputs

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Spark redacts config keys containing "secret" from its logs.
PSEUDONYM_KEY_SETTING = "spark.sunloam.pseudonyms.secret"

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

log = logging.getLogger(__name__)


def resolve_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizers``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured secret key, or log a warning and return an ephemeral random key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    log.warning(
        "%s is not set, so no other run will give these pseudonyms",
        PSEUDONYM_KEY_SETTING,
    )
    return secrets.token_bytes(32)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    token_ids = col("token_ids")
    return bpe.round_trip(_read_documents(spark, folder), vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and their positions."""
    masked_df = pseudonyms.pseudonymise(
        _read_documents(spark, folder), get_pseudonym_key(spark)
    )
    n_pseudonyms = size("pseudonyms").cast("long").alias("n_pseudonyms")
    return masked_df.select("doc_id", "text", n_pseudonyms, "pseudonyms")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using the site rules, falling back to vocabulary matching."""
    classified_df = urls.classify_urls(
        Inputs(spark, folder).raw("pages").select("page_id", "url"), URL_RULES
    )
    evidence_columns = "n_strict_hits", "n_soft_hits", "soft_score", "terms"
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", *evidence_columns
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    store_path = f"{resolve_output_folder(spark, output)}/tokens"
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    token_store.write_tokens(
        _read_documents(spark, folder), store_path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    tokens_df = token_store.read_tokens(spark, store_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated by the benchmark, with the matched items and edit distances."""
    leaks_df = mark_leaks(
        _read_documents(spark, folder), Inputs(spark, folder).raw("benchmark")
    )
    contaminated = (size("leaks") > 0).alias("contaminated")
    return leaks_df.select("doc_id", contaminated, "leaks", "short_matches")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_windows(_read_documents(spark, folder))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted main text of each page and its length."""
    texts_df = extract_main_text(Inputs(spark, folder).raw("pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (4-word shingles) and whether it is kept."""
    return group_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = _read_documents(spark, folder)
    rules = quality.learn_rules(docs, Inputs(spark, folder).raw("labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from the others and its distinctive terms, per language."""
    return audit_sources(Inputs(spark, folder).raw("documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points.

    Also includes digests of the generated example and of the text restored from it.
    """
    return fill_in_middle(_read_documents(spark, folder)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("example", 256).alias("output_sha256"),
        sha2(restore_text(col("example"), col("form")), 256).alias("restored_sha256"),
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of licence mentions in each document and the licence texts matched."""
    return scan_licences(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        array_join(array_sort(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).raw("documents").select("doc_id", "text")
