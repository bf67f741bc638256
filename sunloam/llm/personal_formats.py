"""PII formats: detection patterns, validation and format-preserving encryption.

Each rewrite function takes the matched text and a cipher. It returns a valid value with the same
layout, or ``None`` if the match fails validation. Separators and letter case are excluded from the
cipher input, so a value maps to the same pseudonym regardless of formatting.
"""

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from sunloam.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# Month names for the languages supported by date detection.
ENGLISH_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
ENGLISH_MONTHS_SHORT = tuple(name[:3] for name in ENGLISH_MONTHS)
GERMAN_MONTHS = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)
SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

# Valid IPv4 octet values, keyed by digit count.
_IPV4_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid IPv6 group values, keyed by digit count excluding leading zeros.
_IPV6_GROUP_RANGES = {
    digits: range(16 ** (digits - 1), 16**digits) for digits in range(1, 5)
}

_VALID_SSN_RE = re.compile(r"(?!000|666|9)\d{3}[ -](?!00)\d\d[ -](?!0000)\d{4}")

# Country calling codes: 1 and 7, then the two-digit codes. All others have three digits.
_CALLING_CODE_RE = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1[ .-]|"
)

_END_BOUNDARY = r"(?![A-Za-z0-9])"
_HEX_DIGIT = "[0-9A-Fa-f]"

# English ordinal suffixes, keyed by last digit. All other digits, and the teens, use "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd"}
_ORDINAL_SUFFIX_PATTERN = "(?:st|nd|rd|th)"

# Russian and Greek letters, which are never mapped to rarer letters of the same script.
_COMMON_LETTERS = "абвгдеёжзийклмнопрстуфхцчшщъыьэюяαβγδεζηθικλμνξοπρστυφχψω"

# A letter or digit above the Latin and combining diacritics Unicode blocks.
_NON_LATIN_CHAR = r"(?u:[^\W\x00-\u036f])"
_EMAIL_DOMAIN_PATTERN = rf"@(?:(?:[\wÀ-ɏ-]|{_NON_LATIN_CHAR}){{1,63}}\.)+(?:[A-Za-z]{{2,24}}|{_NON_LATIN_CHAR}{{2,24}})"

# First group of a public or local IPv6 address. Avoids matching times and code identifiers.
_IPV6_PREFIX_PATTERN = rf"(?:[23]{_HEX_DIGIT}|[Ff][C-Ec-e]){_HEX_DIGIT}{{2}}"


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    rewrite: Callable[[str, FeistelCipher], str | None]


def _get_alphabet(char: str) -> str:
    """Return the substitution alphabet for ``char``, or an empty string to leave it unchanged.

    Digits map to digits, and letters to lowercase letters of the same script and Unicode page.
    """
    if char.isascii():
        return (
            string.digits if char.isdigit() else string.ascii_lowercase * char.isalpha()
        )
    lower = char.lower()
    if (
        char < "\u0370"
        or not _is_plain_letter(lower)
        or char not in lower + lower.upper()
    ):
        return ""
    page_start = ord(lower) // 256 * 256
    letter_class = _classify_letter(lower)
    letters = filter(_is_plain_letter, map(chr, range(page_start, page_start + 256)))
    return "".join(
        letter for letter in letters if _classify_letter(letter) == letter_class
    )


def _is_plain_letter(char: str) -> bool:
    return len(char) == 1 and char.isalpha() and char.upper().lower() == char


def _classify_letter(letter: str) -> tuple[str, bool, bool]:
    script = unicodedata.name(letter, "").partition(" ")[0]
    return script, letter == letter.upper(), letter in _COMMON_LETTERS


def _encrypt_alphanumeric(text: str, cipher: FeistelCipher, tweak: str) -> str:
    """Encrypt digits and letters as one mixed-radix number, preserving alphabet and case."""
    alphabets = {
        pos: alphabet
        for pos, char in enumerate(text)
        if (alphabet := _get_alphabet(char))
    }
    digits = [alphabet.index(text[pos].lower()) for pos, alphabet in alphabets.items()]
    digits = cipher.permute_digits(digits, list(map(len, alphabets.values())), tweak)
    chars = list(text)
    for (pos, alphabet), digit in zip(alphabets.items(), digits):
        chars[pos] = alphabet[digit].upper() if text[pos].isupper() else alphabet[digit]
    return "".join(chars)


def _luhn_check_digit(payload: str) -> str:
    digits = [int(char) for char in reversed(payload) if char.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _pseudonymise_card(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt a card number, preserving the industry digit and recomputing the Luhn check digit."""
    if _luhn_check_digit(text[:-1]) != text[-1]:
        return None
    payload = text[0] + _encrypt_alphanumeric(text[1:-1], cipher, f"card {text[0]}")
    return payload + _luhn_check_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02}"


def _pseudonymise_iban(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt an IBAN, preserving the country code and recomputing the check digits."""
    country, account = text[:2], text[4:]
    if _iban_check_digits(country, account) != text[2:4]:
        return None
    account = _encrypt_alphanumeric(account, cipher, f"iban {country.upper()}")
    return country + _iban_check_digits(country, account) + account


def _pseudonymise_ssn(text: str, cipher: FeistelCipher) -> str | None:
    if not _VALID_SSN_RE.fullmatch(text):
        return None
    while True:
        text = _encrypt_alphanumeric(text, cipher, "ssn")
        if _VALID_SSN_RE.fullmatch(text):
            return text


def _pseudonymise_phone(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt a phone number, preserving the country calling code."""
    if not 8 <= sum(char.isdigit() for char in text) <= 15:
        return None
    calling_code = _CALLING_CODE_RE.match(text)[0]
    return calling_code + _encrypt_alphanumeric(
        text[len(calling_code) :], cipher, "phone"
    )


def _pseudonymise_national_phone(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt a national phone number, preserving the trunk prefix 0."""
    if not 10 <= sum(char.isdigit() for char in text) <= 12:
        return None
    start = text.index("0") + 1
    return text[:start] + _encrypt_alphanumeric(text[start:], cipher, "phone")


def _encrypt_within_ranges(
    fields: Sequence[tuple[int, range]], cipher: FeistelCipher, tweak: str
) -> list[int]:
    """Encrypt the values as one mixed-radix number, keeping each within its allowed range."""
    digits = [allowed.index(value) for value, allowed in fields]
    digits = cipher.permute_digits(
        digits, [len(allowed) for _, allowed in fields], tweak
    )
    return [allowed[digit] for digit, (_, allowed) in zip(digits, fields)]


def _pseudonymise_ipv4(text: str, cipher: FeistelCipher) -> str | None:
    octets = [(int(octet), _IPV4_OCTET_RANGES[len(octet)]) for octet in text.split(".")]
    if not all(value in allowed for value, allowed in octets):
        return None
    return ".".join(map(str, _encrypt_within_ranges(octets, cipher, "ipv4")))


def _pseudonymise_ipv6(text: str, cipher: FeistelCipher) -> str | None:
    """Encrypt an IPv6 address, preserving the first group and all leading zeros.

    This gives the compressed and expanded notations equivalent pseudonyms.
    """
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    parts = re.split(r"([^:0][^:]*)", text[4:])
    groups = [(int(group, 16), _IPV6_GROUP_RANGES[len(group)]) for group in parts[1::2]]
    if not groups:
        return None
    hex_format = "X" if text.isupper() else "x"
    parts[1::2] = [
        format(group, hex_format)
        for group in _encrypt_within_ranges(groups, cipher, "ipv6")
    ]
    return text[:4] + "".join(parts)


def _pseudonymise_email(text: str, cipher: FeistelCipher) -> str:
    """Encrypt the local part, preserving the domain and accented European Latin letters."""
    local_part, domain = text.split("@")
    return f"{_encrypt_alphanumeric(local_part, cipher, f'email {domain.lower()}')}@{domain}"


def _pseudonymise_secret(text: str, cipher: FeistelCipher) -> str:
    """Encrypt a hexadecimal secret, preserving the name it is assigned to."""
    prefix = text.rstrip(string.hexdigits)
    value = text[len(prefix) :]
    encrypted = (
        f"{cipher.permute(int(value, 16), 16 ** len(value), 'secret'):0{len(value)}x}"
    )
    return prefix + (encrypted.upper() if value.isupper() else encrypted)


def _make_date_rewriter(
    *field_orders: str, months: Sequence[str] = ()
) -> Callable[[str, FeistelCipher], str | None]:
    """Build a date rewrite function that uses the first field order yielding a valid date."""

    def rewrite(text: str, cipher: FeistelCipher) -> str | None:
        parts = re.split(r"(\d+|\w{3,})", text)
        for field_order in field_orders:
            fields = dict(zip(field_order, parts[1::2]))
            ordinal = _parse_date_ordinal(fields, months)
            if ordinal is None or not FIRST_DAY <= ordinal <= LAST_DAY:
                continue
            ordinal = FIRST_DAY + cipher.permute(
                ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"
            )
            formatted = _format_date_fields(date.fromordinal(ordinal), fields, months)
            parts[1::2] = [formatted[field] for field in field_order]
            return re.sub(
                rf"(\d+){_ORDINAL_SUFFIX_PATTERN}", _add_ordinal_suffix, "".join(parts)
            )
        return None

    return rewrite


def _add_ordinal_suffix(day: re.Match) -> str:
    number = int(day[1])
    return day[1] + (
        "th" if 10 < number < 20 else _ORDINAL_SUFFIXES.get(number % 10, "th")
    )


def _parse_date_ordinal(fields: dict[str, str], months: Sequence[str]) -> int | None:
    month = months.index(fields["m"]) + 1 if months else int(fields["m"])
    try:
        return date(int(fields["y"]), month, int(fields["d"])).toordinal()
    except ValueError:
        return None


def _format_date_fields(
    day: date, template: dict[str, str], months: Sequence[str]
) -> dict[str, str]:
    zero_padded = (
        template["d"].startswith("0")
        if months
        else len(template["d"]) == len(template["m"]) == 2
    )
    width = 2 if zero_padded else 1
    month = months[day.month - 1] if months else f"{day.month:0{width}}"
    return {"y": str(day.year), "m": month, "d": f"{day.day:0{width}}"}


def _make_month_name_format(
    template: str, field_order: str, months: Sequence[str]
) -> PiiFormat:
    """Build a date format whose ``MONTH`` placeholder matches any name in ``months``."""
    pattern = template.replace("MONTH", f"(?:{'|'.join(months)})")
    return PiiFormat(
        "date", pattern + _END_BOUNDARY, _make_date_rewriter(field_order, months=months)
    )


# Order matters: at each position, the first format that passes validation is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\wÀ-ɏ.%+-]{0,63}+" + _EMAIL_DOMAIN_PATTERN,
        _pseudonymise_email,
    ),
    PiiFormat(
        "email",
        rf"(?<!{_NON_LATIN_CHAR}){_NON_LATIN_CHAR}(?:{_NON_LATIN_CHAR}|[\d._-]){{0,63}}+{_EMAIL_DOMAIN_PATTERN}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "secret",
        r"""(?i:(?:token|secret|key|password)["']? ?[=:] ?["']?[0-9a-f]{32,128})"""
        + _END_BOUNDARY,
        _pseudonymise_secret,
    ),
    PiiFormat(
        "iban", r"(?i:[A-Z]{2}\d\d[A-Z0-9]{11,30})" + _END_BOUNDARY, _pseudonymise_iban
    ),
    PiiFormat(
        "iban",
        r"(?i:[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{0,3}\d)" + _END_BOUNDARY,
        _pseudonymise_iban,
    ),
    PiiFormat("card", r"[2-6]\d{12,18}" + _END_BOUNDARY, _pseudonymise_card),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})" + _END_BOUNDARY,
        _pseudonymise_card,
    ),
    PiiFormat("ssn", r"\d{3}(?:-\d\d-| \d\d )\d{4}" + _END_BOUNDARY, _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}" + _END_BOUNDARY,
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d(?![./-]\d)" + _END_BOUNDARY,
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone", r"(?:\(\d{3}\)|\d{3}) \d{3} \d{4}" + _END_BOUNDARY, _pseudonymise_phone
    ),
    PiiFormat(
        "phone",
        r"(?:\(0\d{1,4}\)|0\d{1,4})[ /-]\d{3,4}[ -]?\d{3,4}" + _END_BOUNDARY,
        _pseudonymise_national_phone,
    ),
    PiiFormat(
        "ipv4", r"(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)" + _END_BOUNDARY, _pseudonymise_ipv4
    ),
    PiiFormat(
        "ipv6",
        rf"(?<!{_HEX_DIGIT}{{4}}:){_IPV6_PREFIX_PATTERN}(?:::?{_HEX_DIGIT}{{1,4}}){{1,8}}+"
        + _END_BOUNDARY,
        _pseudonymise_ipv6,
    ),
    PiiFormat(
        "date",
        r"\d{4}[-/]\d\d[-/]\d\d(?:(?=T\d)|" + _END_BOUNDARY + ")",
        _make_date_rewriter("ymd"),
    ),
    PiiFormat(
        "date", r"\d\d?\.\d\d?\.\d{4}" + _END_BOUNDARY, _make_date_rewriter("dmy")
    ),
    PiiFormat(
        "date", r"\d\d?/\d\d?/\d{4}" + _END_BOUNDARY, _make_date_rewriter("mdy", "dmy")
    ),
    _make_month_name_format(
        rf"\d\d?(?:{_ORDINAL_SUFFIX_PATTERN}(?: of)?)? MONTH,? \d{{4}}",
        "dmy",
        ENGLISH_MONTHS,
    ),
    _make_month_name_format(
        rf"MONTH \d\d?{_ORDINAL_SUFFIX_PATTERN}?,? \d{{4}}", "mdy", ENGLISH_MONTHS
    ),
    _make_month_name_format(r"\d\d?[ /-]MONTH[ /-]\d{4}", "dmy", ENGLISH_MONTHS_SHORT),
    _make_month_name_format(
        rf"MONTH\.? \d\d?{_ORDINAL_SUFFIX_PATTERN}?,? \d{{4}}",
        "mdy",
        ENGLISH_MONTHS_SHORT,
    ),
    _make_month_name_format(r"\d\d?\. MONTH \d{4}", "dmy", GERMAN_MONTHS),
    _make_month_name_format(r"\d\d? MONTH \d{4}", "dmy", FRENCH_MONTHS),
    _make_month_name_format(r"\d\d? de MONTH de \d{4}", "dmy", SPANISH_MONTHS),
)
