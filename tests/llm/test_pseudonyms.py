"""Test PII pseudonymisation. All keys, numbers, addresses and secrets are synthetic test data."""

import ipaddress
import random
import re
from contextlib import suppress
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from sunloam.llm import queries
from sunloam.llm.feistel import FeistelCipher
from sunloam.llm.personal_formats import (
    ENGLISH_MONTHS_SHORT,
    FRENCH_MONTHS,
    GERMAN_MONTHS,
    SPANISH_MONTHS,
)
from sunloam.llm.pseudonyms import PiiRewriter, pseudonymise, depseudonymise
from tests.compare import settings_of
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text

KEY = b"a key for the tests"

PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0123": "phone",
    "555-555-0123": "phone",
    "+44 20 7946 0958": "phone",
    "555 555 0123": "phone",
    "020 7946 0958": "phone",
    "123 45 6789": "ssn",
    "de89370400440532013000": "iban",
    "March 15th, 2020": "date",
    "2nd of March 2020": "date",
    "иван@example.com": "email",
    "Ζωη.7@δοκιμή.example": "email",
    "192.0.2.44": "ipv4",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "March 15, 2020": "date",
    "Ann.Lee7@mail.example.com": "email",
    "josé@example.com": "email",
    f'token = "{"0123abcd" * 5}': "secret",
}


def masked(text, key=KEY, inverse=False):
    return PiiRewriter(FeistelCipher(key, inverse)).rewrite(text)[0]


def passes_luhn(number):
    digits = list(map(int, number))
    return (
        sum(digits[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[::2])
    ) % 10 == 0


def to_format_mask(text):
    for char_range in ("0-9", "a-z", "A-Z", "а-я", "α-ω", "Α-Ω"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


@pytest.mark.parametrize("size", [2, 3, 10, 97, 256])
def test_cipher_is_invertible_with_no_fixed_points(size):
    permuted = [FeistelCipher(KEY).permute(value, size, "") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(after != before for before, after in enumerate(permuted))
    assert [
        FeistelCipher(KEY, inverse=True).permute(value, size, "") for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_TYPE_BY_VALUE.items())
def test_pseudonym_preserves_format(value, kind):
    text = f"né ({value})."
    result, spans = PiiRewriter(FeistelCipher(KEY)).rewrite(text)
    assert spans == [(kind, 4, len(result) - 2)]
    assert len({text, result, masked(text, b"another key")}) == 3
    assert masked(result, inverse=True) == text
    assert (
        to_format_mask(result) == to_format_mask(text)
        or kind == "secret"
        or "March" in value
    )


def test_pseudonyms_are_valid():
    for key in (bytes([number]) for number in range(40)):
        assert passes_luhn(masked("4111111111111111", key))
        iban = masked("DE89370400440532013000", key)
        assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
        ipaddress.IPv4Address(masked("203.0.113.9", key))
        assert not re.match(r"000|666|9|...-00|.*-0000", masked("123-45-6789", key))


def test_pseudonym_is_consistent_across_formats():
    assert masked("4111 1111 1111 1111").replace(" ", "") == masked("4111111111111111")
    assert masked("ANN@EXAMPLE.COM").lower() == masked("ann@example.com")
    assert masked("+1 (555) 555-0123")[-8:] == masked("555-555-0123")[-8:]
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    masked_dates = {
        datetime.strptime(masked(f"{datetime(2020, 3, 15):{fmt}}"), fmt)
        for fmt in date_formats
    }
    assert len(masked_dates) == 1


@pytest.mark.parametrize(
    ("notation", "months"),
    [
        ("{d}-{m}-{y}", ENGLISH_MONTHS_SHORT),
        ("{m}. {d}, {y}", ENGLISH_MONTHS_SHORT),
        ("{d}. {m} {y}", GERMAN_MONTHS),
        ("{d} {m} {y}", FRENCH_MONTHS),
        ("{d} de {m} de {y}", SPANISH_MONTHS),
    ],
)
def test_date_with_month_name_preserves_language_and_matches_iso_pseudonym(
    notation, months
):
    def format_date(day):
        return notation.format(d=day.day, m=months[day.month - 1], y=day.year)

    for day in (date(1984, month, 2 * month) for month in range(1, 13)):
        pseudonym = masked(format_date(day))
        assert pseudonym == format_date(date.fromisoformat(masked(day.isoformat())))
        assert masked(pseudonym, inverse=True) == format_date(day)


@pytest.mark.parametrize(
    "text", ["2001:db8::8a2e:370:7334", "fe80::1", "2001:db8:1:2:3:4:5:ab00"]
)
def test_ipv6_pseudonym_is_consistent_across_notations(text):
    address = ipaddress.IPv6Address(text)
    pseudonym = masked(text)
    assert pseudonym != text and len(pseudonym) == len(text)
    assert masked(f"[{text}]:443") == f"[{pseudonym}]:443"
    assert (
        masked(address.exploded.upper())
        == ipaddress.IPv6Address(pseudonym).exploded.upper()
    )
    assert masked(pseudonym, inverse=True) == text


def test_detects_adjacent_values():
    values = [
        "2020",
        "4111 1111 1111 1111",
        "+1 (555) 555-0123",
        "4111111111111111",
        "192.0.2.44",
    ]
    assert masked(" ".join(values)) == " ".join(map(masked, values))


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88370400440532013000",
        "666-45-6789",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "1850-01-01",
        "version 3.1",
        "id4111111111111111",
        "0.4111111111111111",
        "+5 apples",
        "a@b",
        "9" * 5000,
        "a." * 5000,
        "30. Februar 2020",
        "2020:12:31",
        "face::add",
        "2001::0",
        "2001:" * 5000,
    ],
    ids=lambda text: text[:24],
)
def test_invalid_values_are_unchanged(text):
    assert masked(text) == text


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *enumerate(PII_TYPE_BY_VALUE)], []], ids=["odd", "empty"]
)
def test_edge_case_rows_are_masked_and_restored(cluttered, rows):
    result_df = pseudonymise(cluttered(rows), KEY)
    actual = result_df.collect()
    assert [row.text for row in actual] == [text and masked(text) for _, text in rows]
    assert [len(row.pseudonyms) for row in actual] == [
        text in PII_TYPE_BY_VALUE for _, text in rows
    ]
    assert [row[:2] for row in depseudonymise(result_df, KEY).collect()] == rows


def plain_kind(word):
    """Return a word's PII type, or None, using stdlib parsers and range and checksum validation."""
    for kind, parse in (("ipv4", ipaddress.IPv4Address), ("date", date.fromisoformat)):
        with suppress(ValueError):
            value = parse(word)
            return kind if kind == "ipv4" or 1900 <= value.year < 2100 else None
    if to_format_mask(word) == "000-00-0000":
        area, group, serial = map(int, word.split("-"))
        return "ssn" if 0 < area < 900 and area != 666 and group and serial else None
    if to_format_mask(word) == "0" * 16:
        return "card" if word[0] in "23456" and passes_luhn(word) else None
    if word.startswith("DE") and int(f"{word[4:]}1314{word[2:4]}") % 97 == 1:
        return "iban" if 2 <= int(word[2:4]) <= 98 else None
    return None


def test_replaced_words_match_reference_detector(frame):
    rng = random.Random(6)
    templates = [
        "###-##-####",
        "#" * 16,
        "DE" + "#" * 20,
        "2##.1#.#.1##",
        "2###-0#-##",
        "19##-1#-2#",
    ]
    samples = rng.choices([*templates, *generate_text(1, 60).split()], k=150_000)
    words = [re.sub("#", lambda _: str(rng.randrange(10)), word) for word in samples]
    text = " | ".join(words)
    (row,) = pseudonymise(frame(DOCS_SCHEMA, [(1, text)]), KEY).collect()
    kinds = list(map(plain_kind, words))
    masked_words = row.text.split(" | ")
    assert [span.kind for span in row.pseudonyms] == list(filter(None, kinds))
    assert [old != new for old, new in zip(words, masked_words)] == list(
        map(bool, kinds)
    )
    assert (
        list(map(plain_kind, masked_words)) == kinds
        and len(set(kinds)) == 6
        and len(text) > 2**20
    )


def test_key_is_random_unless_configured(spark):
    assert queries.get_pseudonym_key(spark) != queries.get_pseudonym_key(spark)
    with settings_of(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        assert queries.get_pseudonym_key(spark) == KEY


def test_query_replaces_all_pii_and_preserves_other_text(spark, tables):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+\w|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\d+(?:\.\d+){3}|\b[0-9a-f]{40}\b"
    )
    results = {
        row.doc_id: row
        for row in queries.pseudonymised_documents(spark, tables).collect()
    }
    replacements = set()
    for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        result = results[doc["doc_id"]]
        assert pii_pattern.split(result.text) == pii_pattern.split(doc["text"])
        replacements |= set(
            zip(pii_pattern.findall(doc["text"]), pii_pattern.findall(result.text))
        )
    assert len(dict(replacements)) == len(replacements) > 20
    for before, after in replacements:
        assert (before == after) == (before.isdigit() and not passes_luhn(before))
