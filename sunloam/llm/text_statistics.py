"""Per-document text statistics, computed row by row using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from sunloam.functions.columns import alias_columns
from sunloam.llm.frames import sanitize_text, temp_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 3

_START_BITS = 31


def with_statistics(
    docs: DataFrame, output_column: str, text_column: str = "text"
) -> DataFrame:
    """Add a struct of counts as ``output_column``. All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: total and distinct words, where words are delimited by
      ASCII whitespace.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals``, ``n_marks``: uppercase letters; Unicode punctuation and symbols.
    - ``n_lines``, ``n_dup_lines``: non-blank lines; those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    temp_columns = [temp_column_name() for _ in range(6)]
    text, residual_chars, lines, words, window_hashes, candidates = map(
        col, temp_columns
    )
    exprs = (
        sanitize_text(text_column),
        regexp_replace(text, "[a-z ]+", ""),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        _hash_windows(words),
        _find_candidate_windows(words, window_hashes),
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_matching_chars(residual_chars, SYMBOL_PATTERN),
        "n_capitals": _count_matching_chars(residual_chars, r"\p{Lu}+"),
        "n_marks": _count_matching_chars(residual_chars, r"[\p{P}\p{S}]+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(candidates),
    }
    struct = F.struct(
        *alias_columns({field: count.cast("long") for field, count in counts.items()})
    )
    for column, expr in zip([*temp_columns, output_column], [*exprs, struct]):
        # Explode a one-element array to evaluate it once; Spark would inline a plain column into later filters.
        docs = docs.withColumn(column, explode(array(expr)))
    return docs.drop(*temp_columns)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _hash_windows(words: Column) -> Column:
    """Pack each window's hash (high bits) and start into a long and sort. Longs sort faster than strings."""

    def pack_window(word: Column, index: Column) -> Column:
        next_words = (get(words, index + offset) for offset in range(1, REPEAT_WINDOW))
        return shiftleft(xxhash64(word, *next_words), _START_BITS).bitwiseOR(index)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return sort_array(transform(first_words, pack_window))


def _find_candidate_windows(words: Column, window_hashes: Column) -> Column:
    """Return the words and start index of each window with a duplicate hash, sorted by words."""

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        window = concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("words"), start.alias("start"))

    duplicates = _filter_adjacent_duplicates(
        window_hashes, lambda packed: shiftright(packed, _START_BITS)
    )
    return sort_array(transform(duplicates, unpack_window))


def _count_repeated_words(windows: Column) -> Column:
    def get_word_positions(window: Column) -> Column:
        return array(*(window["start"] + offset for offset in range(REPEAT_WINDOW)))

    repeated = _filter_adjacent_duplicates(windows, lambda window: window["words"])
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array whose key equals that of an adjacent element."""

    def is_duplicate(item: Column, index: Column) -> Column:
        prev_key, next_key = (key(get(items, index + offset)) for offset in (-1, 1))
        return (key(item) == prev_key) | (key(item) == next_key)

    return F.filter(items, is_duplicate)
