"""Test URL classification by rules and vocabulary. All URLs are synthetic test data."""

import random
import re
from dataclasses import astuple
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from sunloam.llm import queries
from sunloam.llm.urls import ALLOW, BLOCK, UrlRule, UrlVocabulary, classify_urls
from tests.llm.corpus import ascii_lower

PAGES_SCHEMA = "page_id long, url string"

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "http://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "http://org/": ("org", "/", "org/", ALLOW),
    "http://casino.org/": ("casino.org", "/", "org/", ALLOW),
    "http://casino.org?a=/b": ("casino.org", "", None, BLOCK),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
    "http://a.com/de/\n://b.org/": ("a.com", "/de/\n://b.org/", "com/de/", BLOCK),
    "http://a.net/%43ASINO24": ("a.net", "/%43ASINO24", None, BLOCK),
    "http://essex.net/specialist/alphabets": (
        "essex.net",
        "/specialist/alphabets",
        None,
        ALLOW,
    ),
    "http://poker.net/poker/poker": ("poker.net", "/poker/poker", None, ALLOW),
    "http://poker.net/bonus": ("poker.net", "/bonus", None, BLOCK),
    "http://free.net/buy": ("free.net", "/buy", None, ALLOW),
    "http://free.net/buy-cheap": ("free.net", "/buy-cheap", None, BLOCK),
    f"http://{'a.' * 50_000}com/fr/xxx": (
        f"{'a.' * 50_000}com",
        "/fr/xxx",
        "com/fr/",
        ALLOW,
    ),
}


def reference_verdict(url, rules, vocabulary):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule.name), rule.verdict == BLOCK, rule.name, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    words = set(re.findall(r"[^\W\d_]+", unquote(url or "").lower()))
    soft_weights = [weight for term, weight in vocabulary.soft.items() if term in words]
    blocked = words & set(vocabulary.strict) or (
        len(soft_weights) > 1 and round(sum(soft_weights), 6) >= 1
    )
    return (
        host,
        path,
        *max(matching_rules, default=(0, 0, None, BLOCK if blocked else ALLOW))[2:],
    )


def create_rules_df(frame, rules):
    invalid_rules = [
        (None, "org", ""),
        ("maybe", "org", "/e"),
        (BLOCK, None, ""),
        (BLOCK, "", None),
    ]
    return frame(
        "verdict string, host string, path string",
        [*map(astuple, rules * 2), *invalid_rules],
    )


@pytest.mark.parametrize("joined", [False, True])
def test_rules_take_precedence_over_vocabulary(cluttered, frame, joined):
    rules = create_rules_df(frame, queries.URL_RULES) if joined else queries.URL_RULES
    rows = [(None, url) for url in CASES] * 2
    actual = classify_urls(cluttered(rows, PAGES_SCHEMA), rules).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        *CASES.values()
    ] * 2
    hits_by_url = {
        row.url: (row.n_strict_hits, row.n_soft_hits, row.terms) for row in actual
    }
    assert hits_by_url["http://poker.net/poker/poker"] == (0, 3, ["poker"])
    assert hits_by_url["http://casino.org/"] == (1, 0, ["casino"])


def test_block_rule_wins_ties_and_empty_vocabulary_is_supported(frame):
    rules = [
        UrlRule(ALLOW, "a.net", "/"),
        *(UrlRule(verdict, "net", "/ab") for verdict in (BLOCK, ALLOW)),
    ]
    pages_df = frame(PAGES_SCHEMA, [(1, "http://a.net/ab"), (2, "http://casino.com/")])
    actual = classify_urls(pages_df, rules, UrlVocabulary((), {})).collect()
    assert [row.verdict for row in actual] == [BLOCK, ALLOW]


def test_empty_input_returns_no_rows(cluttered):
    assert classify_urls(cluttered([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("n_rules", [20, 200])
def test_random_url_verdicts_match_reference(frame, n_rules):
    rng = random.Random(n_rules)
    words = ["a", "b", "ab", "ba", "aba", "bab", "c", "d", "e"]
    terms = [
        ("aba", None),
        ("ABA", 0.1),
        ("a", 0.3),
        ("ab", 0.7),
        ("ba", 0.2),
        (None, 1.0),
    ]
    vocabulary = UrlVocabulary.of_table(frame("term string, weight double", terms))
    assert (vocabulary.strict, len(vocabulary.soft)) == ({"aba"}, 3)

    def join_random_words(separator, min_words, max_words):
        return separator.join(rng.choices(words, k=rng.randint(min_words, max_words)))

    rules = [
        UrlRule(
            rng.choice([ALLOW, BLOCK]),
            join_random_words(".", 1, 3),
            f"/{join_random_words('/', 0, 2)}",
        )
        for _ in range(n_rules)
    ]
    urls = [
        f"x://{join_random_words('.', 1, 4)}/{join_random_words('/', 0, 3)}?{join_random_words('%2D', 0, 2)}"
        for _ in range(2000)
    ]
    classified_df = classify_urls(
        frame(PAGES_SCHEMA, enumerate(urls)), rules, vocabulary
    ).sort("page_id")
    actual = classified_df.select("host", "path", "rule", "verdict").collect()
    assert actual == [reference_verdict(url, rules, vocabulary) for url in urls]
    assert len({(row.rule is None, row.verdict) for row in actual}) == 4


def test_query_matches_reference(spark, tables):
    pages = pq.read_table(f"{tables}/pages.parquet").to_pylist()
    assert sorted(
        row[:5] for row in queries.url_verdicts(spark, tables).collect()
    ) == sorted(
        (
            page["page_id"],
            *reference_verdict(page["url"], queries.URL_RULES, UrlVocabulary()),
        )
        for page in pages
    )
