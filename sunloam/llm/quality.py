"""Document quality filtering with fixed base rules and a learned decision list.

Statistics and predictions use built-in Spark expressions, so no Python runs on the executors and no
text is shuffled. Training collects only the statistics of a bounded sample of labelled rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    greatest,
    lit,
    when,
    xxhash64,
)

from sunloam.functions.columns import alias_columns, quoted
from sunloam.llm import decision_list
from sunloam.llm.decision_list import DecisionList
from sunloam.llm.frames import temp_column_name, with_struct_fields
from sunloam.llm.text_statistics import with_statistics

MAX_LABELLED_ROWS = 20_000

# Ratio features available to rules in addition to word count, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds that reject short or repetitive texts regardless of the learned rules."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, stats: Column) -> Column:
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def learn_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = MAX_LABELLED_ROWS,
    base_rules: BaseRules = BaseRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rules: int = decision_list.MAX_RULES,
) -> DecisionList:
    """Fit a decision list that rejects documents labelled 0, using those that pass the base rules.

    At most ``max_labelled`` rows are sampled by id hash, so the rules do not depend on input order
    or partitioning. Null, conflicting and unmatched labels are ignored. The result has at most
    ``max_rules`` rules, and none if there are no usable labels.
    """
    join_key = col(quoted(id_column)).alias("id")
    label = col(quoted(label_column)).cast("boolean")
    texts_df = docs_df.select(join_key, col(quoted(text_column)).alias("text"))
    sampled_labels_df = (
        labels_df.groupBy(join_key)
        .agg(bool_and(label).alias("good"), bool_or(label).alias("ever_good"))
        .filter(col("good") == col("ever_good"))
        .join(texts_df, "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_labelled)
    )
    stats = col("counts")
    features = _build_features(stats)
    training_rows = (
        with_statistics(texts_df.join(broadcast(sampled_labels_df), "id"), "counts")
        .filter(~base_rules.failed(stats))
        .select(xxhash64("id").alias("draw"), "good", *alias_columns(features))
        .orderBy("draw", *features)
        .limit(max_labelled)
        .collect()
    )
    return decision_list.fit_decision_list(
        {
            name: np.array([row[name] for row in training_rows], float)
            for name in features
        },
        np.array([row.good for row in training_rows], bool),
        max_rules,
    )


def evaluate_quality(
    docs_df: DataFrame,
    rules: DecisionList,
    base_rules: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add the ``with_statistics`` counts, ``base_failed``, ``kept`` and the matching ``rule``.

    ``rule`` is null when the base rules fail or the decision list's default applies. Null and empty
    texts have no words and therefore fail the base rules. Rows are processed independently,
    including duplicates, and texts are never truncated. Existing columns with an output column's
    name are overwritten. Empty input produces empty output.
    """
    temp_column = temp_column_name()
    stats = col(temp_column)
    base_failed = base_rules.failed(stats)
    features = _build_features(stats)
    evaluated_df = with_struct_fields(
        with_statistics(docs_df, temp_column, text_column), stats
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(features),
            "rule": when(~base_failed, rules.reason(features)),
        }
    )
    return evaluated_df.drop(temp_column)


def filter_by_quality(
    docs_df: DataFrame,
    rules: DecisionList,
    base_rules: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``evaluate_quality`` marks as kept, with the schema unchanged."""
    temp_column = temp_column_name()
    stats = col(temp_column)
    passes_rules = ~base_rules.failed(stats) & rules.verdict(_build_features(stats))
    return (
        with_statistics(docs_df, temp_column, text_column)
        .filter(passes_rules)
        .drop(temp_column)
    )


def _build_features(stats: Column) -> dict[str, Column]:
    ratios = {
        name: stats[numerator] / greatest(stats[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": stats["n_words"].cast("double")}
