"""Synthetic test documents and pure-Python helpers for computing expected results."""

import random
import re
from collections import Counter
from collections.abc import Sequence

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ké di fo gu la me ni po ru sa te vi wo zü".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random syllables."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = rng.choice(_SYLLABLES)
    return " ".join(words)


# Null, empty, blank and very long texts; special characters; null and duplicate IDs; duplicate rows.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "word"),
    (-5, generate_text(5, 30_000)),
    (-6, "x" * 3000),
    (
        -7,
        "no\xa0break\u2003space\x1cnul\x00 e\u0301 İß 𝒳 日本語 🌾 it's <|endoftext|> end",
    ),
    (None, generate_text(8, 90)),
    (None, generate_text(9, 90)),
    (None, None),
    (-10, generate_text(10, 90)),
    (-10, generate_text(11, 90)),
    *[(-12, generate_text(12, 90))] * 3,
    *[(-13, "")] * 2,
    (2**62 + 1, "far"),
]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def find_repeated_positions(
    texts: Sequence[Sequence], ngram_size: int
) -> list[set[int]]:
    """For each text, return the positions covered by n-grams that occur more than once in ``texts``."""
    ngrams_by_text = [
        [text[i : i + ngram_size] for i in range(len(text) - ngram_size + 1)]
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
        for ngrams in ngrams_by_text
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
