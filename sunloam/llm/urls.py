"""Classify URLs using host/path rules and a weighted term vocabulary.

A single Aho-Corasick automaton matches all terms in one pass over a URL, regardless of vocabulary
size. Rules are matched natively in Spark: a short list is inlined as a literal in the query plan,
while a table of any size is matched with equi-joins on host suffixes and path prefixes.
"""

import math
import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from sunloam.functions.columns import array_literal
from sunloam.llm.frames import (
    kernel_column,
    staged,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"

# Terms that indicate pornography, gambling, pharmaceutical spam or piracy anywhere in a URL.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "sexcam",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "levitra",
    "warez",
    "keygen",
)

# Weights of terms that are harmless on their own. A total weight of 1 or more blocks a URL.
SOFT_TERMS = {
    "adult": 0.6,
    "sex": 0.6,
    "nude": 0.6,
    "erotic": 0.7,
    "escort": 0.6,
    "webcam": 0.4,
    "dating": 0.4,
    "girls": 0.3,
    "hot": 0.3,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "poker": 0.6,
    "slots": 0.6,
    "jackpot": 0.7,
    "roulette": 0.6,
    "bonus": 0.4,
    "win": 0.3,
    "pills": 0.7,
    "pharmacy": 0.5,
    "replica": 0.6,
    "payday": 0.6,
    "loans": 0.4,
    "torrent": 0.6,
    "crack": 0.6,
    "spam": 0.6,
    "ads": 0.5,
    "popup": 0.5,
    "click": 0.3,
    "cheap": 0.4,
    "free": 0.3,
    "buy": 0.3,
}

# Rule lists up to this size are evaluated against every URL. Longer lists are matched with a join.
MAX_CONSTANT_RULES = 64

# Size limit for a table of terms, because the vocabulary is serialised to every task.
MAX_TERM_BYTES = 1 << 25

_RULE_SCHEMA = "verdict string, host string, path string"
_RESULT_SCHEMA = "verdict string, n_strict_hits int, n_soft_hits int, soft_score double, terms array<string>"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "verdict": pa.string(),
        "n_strict_hits": pa.int32(),
        "n_soft_hits": pa.int32(),
        "soft_score": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the path prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")
        if not self.host or self.host != self.host.lower():
            raise ValueError("a rule needs a host in lower case")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by distinct soft terms that reach both
    ``min_soft_terms`` and ``min_soft_score``.
    """

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_score: float = 1.0

    @classmethod
    def of_table(cls, terms_df: DataFrame, **thresholds: float) -> "UrlVocabulary":
        """Build a vocabulary from ``term`` and ``weight`` columns. A null weight means strict.

        Null and empty terms are ignored. Duplicate terms keep their highest weight.
        """
        term = lower("term").alias("term")
        max_weight = F.max(coalesce(col("weight").cast("double"), lit(math.inf)))
        deduped_df = terms_df.filter(col("term") != "").groupBy(term).agg(max_weight)
        if (
            deduped_df.agg(F.sum(octet_length("term"))).first()[0] or 0
        ) > MAX_TERM_BYTES:
            raise ValueError(f"the terms take more than {MAX_TERM_BYTES} bytes")
        weights = dict(deduped_df.collect())
        soft_weights = {
            term: weight for term, weight in weights.items() if weight < math.inf
        }
        return cls(weights.keys() - soft_weights.keys(), soft_weights, **thresholds)


class _UrlScorer:
    def __init__(self, vocabulary: UrlVocabulary):
        self._vocabulary = vocabulary
        self._strict = {term.lower() for term in vocabulary.strict}
        self._weights = {
            term.lower(): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in {*self._strict, *self._weights}:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, urls: pa.Array) -> pa.Array:
        return pa.array(map(self._judge, urls.to_pylist()), _ARROW_RESULT_TYPE)

    def _judge(self, url: str) -> tuple:
        hits = self._hits(url)
        n_strict_hits = sum(term in self._strict for term in hits)
        soft_terms = set(hits) - self._strict
        score = round(math.fsum(self._weights[term] for term in soft_terms), 9)
        vocab = self._vocabulary
        is_suspect = (
            len(soft_terms) >= vocab.min_soft_terms and score >= vocab.min_soft_score
        )
        verdict = BLOCK if n_strict_hits or is_suspect else ALLOW
        return (
            verdict,
            n_strict_hits,
            len(hits) - n_strict_hits,
            score,
            sorted(set(hits)),
        )

    def _hits(self, url: str) -> list[str]:
        """Return every term occurrence that is not directly preceded or followed by a letter."""
        if not len(self._automaton):
            return []
        text = f" {unquote(url).lower()} "
        return [
            term
            for end_index, term in self._automaton.iter(text, 1, len(text) - 1)
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        ]


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the URL path: the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and an allow or block ``verdict``.

    The longest matching rule takes precedence, with ties resolved in favour of block. If no rule
    matches, the vocabulary determines the verdict. Terms are matched case-insensitively as whole
    words against the entire percent-decoded URL. Match details are added as ``n_strict_hits``,
    ``n_soft_hits``, ``soft_score`` and the distinct ``terms``.

    A rules DataFrame must have the fields of ``UrlRule`` as columns. Null paths are treated as
    empty, and rules with a missing host or an unknown verdict are ignored.

    A URL that is null or lacks ``://`` has an empty host and path, so it matches no rule. Rows are
    classified independently, including duplicates, and long URLs are never truncated. Input columns
    with the same name as an output column are overwritten. Empty input produces empty output.
    """
    url = sanitize_text(url_column)
    site_col = temp_column_name()
    best_rule_col = temp_column_name()
    url_parts = extract_host(url).alias("host"), path_of(url).alias("path")
    parsed_df = pages_df.withColumn(site_col, struct(*url_parts))
    if isinstance(rules, DataFrame) or len(rules) > MAX_CONSTANT_RULES:
        if not isinstance(rules, DataFrame):
            rules = pages_df.sparkSession.createDataFrame(
                list(map(astuple, rules)), _RULE_SCHEMA
            )
        matches_df = staged(
            _match_rules_by_join(parsed_df.select(f"{site_col}.*"), rules)
        )
        with_rule_df = parsed_df.join(
            matches_df.toDF(site_col, best_rule_col), site_col, "left"
        )
    else:
        with_rule_df = parsed_df.withColumn(
            best_rule_col, _match_constant_rules(col(site_col), rules)
        )
    scored_df = with_struct_fields(
        with_rule_df, kernel_column(lambda: _UrlScorer(vocabulary), _RESULT_SCHEMA, url)
    )
    return scored_df.withColumns(
        {
            "verdict": coalesce(col(best_rule_col)["verdict"], "verdict"),
            "rule": col(best_rule_col)["name"],
            "host": col(site_col)["host"],
            "path": col(site_col)["path"],
        }
    ).drop(site_col, best_rule_col)


def _rule_priority(host: Column, path: Column, verdict: Column) -> Column:
    """Build a sort key that ranks longer rules higher, then block above allow."""
    name = concat(host, path)
    return struct(
        length(name).alias("length"), verdict.alias("verdict"), name.alias("name")
    )


def _match_constant_rules(site: Column, rules: Sequence[UrlRule]) -> Column:
    def priority_if_matched(rule: Column) -> Column:
        host_matches = concat(lit("."), site["host"]).endswith(
            concat(lit("."), rule["host"])
        )
        is_match = host_matches & site["path"].startswith(rule["path"])
        return when(
            is_match, _rule_priority(rule["host"], rule["path"], rule["verdict"])
        )

    rules_array = array_literal(list(map(vars, rules)), f"struct<{_RULE_SCHEMA}>")
    return array_max(transform(rules_array, priority_if_matched))


def _match_rules_by_join(sites_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each distinct site that matches at least one rule.

    Each site is looked up once per host suffix and per rule path length for that suffix. This
    avoids a Cartesian product of pages and rules on hosts that have many of either.
    """
    valid_rules_df = rules_df.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    join_keys = lower("host").alias("suffix"), sanitize_text("path").alias("prefix")
    lookup_df = staged(valid_rules_df.select(*join_keys, "verdict"))
    max_labels = lookup_df.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = expr(
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    prefix_lengths_df = staged(
        lookup_df.select("suffix", length("prefix").alias("length")).distinct()
    )
    return (
        sites_df.withColumn("suffix", explode(array_distinct(suffixes)))
        .join(prefix_lengths_df, "suffix")
        .withColumn("prefix", left("path", "length"))
        .join(lookup_df, ["suffix", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.max(_rule_priority(*map(col, ("suffix", "prefix", "verdict")))).alias(
                "best"
            )
        )
        .select(struct("host", "path").alias("site"), "best")
    )
