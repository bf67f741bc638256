"""Replace PII with format-preserving pseudonyms.

A pseudonym depends only on the value and a secret key. Equal values therefore stay linkable across
documents and distinct values stay distinct, without a lookup table or a shuffle.
"""

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from sunloam.functions.columns import quoted
from sunloam.llm.feistel import FeistelCipher
from sunloam.llm.frames import kernel_column, sanitize_text, temp_column_name
from sunloam.llm.personal_formats import PII_FORMATS

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

_RESULT_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

# A match must not start inside a word or number, or after a decimal point.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?!(?<=\d\.)\d)"


class PiiRewriter:
    """Detects and encrypts valid PII values of the selected kinds."""

    def __init__(self, cipher: FeistelCipher, kinds: Collection[str] = PII_KINDS):
        if not kinds or not set(kinds) <= set(PII_KINDS):
            raise ValueError(f"choose kinds from {', '.join(PII_KINDS)}")
        formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
        self._cipher = cipher
        self._formats = [(fmt, re.compile(fmt.pattern, re.ASCII)) for fmt in formats]
        self._any = re.compile(
            f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)})", re.ASCII
        )

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the ``(kind, start, end)`` span of each pseudonym in it."""
        parts, spans, input_pos, output_pos = [], [], 0, 0
        for kind, start, end, pseudonym in self._values(text):
            parts += text[input_pos:start], pseudonym
            input_pos, output_pos = end, output_pos + start - input_pos + len(pseudonym)
            spans.append((kind, output_pos - len(pseudonym), output_pos))
        return "".join(parts) + text[input_pos:], spans

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Rewrite a batch. Unchanged texts are returned as null to avoid copying them."""
        results = [(None, [])] * len(texts)
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@=:]")
        ).to_pylist():
            text, spans = self.rewrite(texts[row_index].as_py())
            if spans:
                results[row_index] = text, spans
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
        )

    def _values(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        position = 0
        while candidate := self._any.search(text, position):
            position = candidate.start() + 1
            for fmt, pattern in self._formats:
                match = pattern.match(text, candidate.start())
                if match and (pseudonym := fmt.rewrite(match[0], self._cipher)):
                    yield fmt.kind, match.start(), match.end(), pseudonym
                    position = match.end()
                    break


def pseudonymise(
    docs_df: DataFrame,
    key: bytes,
    text_column: str = "text",
    kinds: Collection[str] = PII_KINDS,
    spans_column: str | None = "pseudonyms",
) -> DataFrame:
    """Replace the PII in each text and record the replacement spans in ``spans_column``.

    Card numbers, IBANs, social security numbers, phone numbers, IP addresses and dates from 1900
    to 2099 are replaced only if valid, and their pseudonyms are also valid. Email local parts and
    hexadecimal secrets are replaced as well. Each span has a ``kind``, plus ``start`` and ``end``
    as code point offsets into the rewritten text.

    Texts without PII, including null and empty ones, are unchanged and get an empty span list.
    Rows are processed independently, including duplicates, and texts are never truncated. Existing
    columns with an output column's name are overwritten. Empty input produces empty output.
    """
    return _apply_rewriter(
        docs_df, PiiRewriter(FeistelCipher(key), kinds), text_column, spans_column
    )


def depseudonymise(
    docs_df: DataFrame,
    key: bytes,
    text_column: str = "text",
    kinds: Collection[str] = PII_KINDS,
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and kinds.

    The round trip is exact wherever a pseudonym parses unambiguously. Dates may gain or lose
    leading zeros. Where possible, slash-separated dates are parsed month first and ``May`` is
    parsed as a full month name. Uppercase hexadecimal digits may become lowercase.
    """
    return _apply_rewriter(
        docs_df, PiiRewriter(FeistelCipher(key, inverse=True), kinds), text_column, None
    )


def _apply_rewriter(
    docs_df: DataFrame,
    rewriter: PiiRewriter,
    text_column: str,
    spans_column: str | None,
) -> DataFrame:
    temp_column = temp_column_name()
    result = kernel_column(lambda: rewriter, _RESULT_SCHEMA, sanitize_text(text_column))
    output_columns = {
        text_column: coalesce(col(temp_column)["text"], col(quoted(text_column)))
    }
    if spans_column:
        output_columns[spans_column] = col(temp_column)["spans"]
    return (
        docs_df.withColumn(temp_column, result)
        .withColumns(output_columns)
        .drop(temp_column)
    )
