"""Exact whole-word matching for items too short or repetitive for edit-distance matching."""

from collections import defaultdict

import ahocorasick
import numpy as np
import regex

from sunloam.llm.arrays import Ragged

# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_LETTER = rf"[^\W{_UNSPACED_SCRIPTS}]"
_WORD = regex.compile(rf"[{_UNSPACED_SCRIPTS}]|{_LETTER}+")
_INSIDE_WORD = regex.compile(rf"(?<={_LETTER}){_LETTER}")

# A single word at least this long is treated as a key or code, unlikely to match by chance.
KEY_CHARS = 20


def is_distinctive(items: Ragged, item_index: int) -> bool:
    """Return whether an exact match of the item indicates a leak. One ordinary word does not."""
    item = _decode_text(items, item_index)
    words = _WORD.findall(item)
    return len(words) > 1 or (len(item) >= KEY_CHARS and any(map(str.isalnum, item)))


class ShortItemMatcher:
    """Matches the items at ``item_indices`` using an Aho-Corasick automaton."""

    def __init__(self, items: Ragged, item_indices: np.ndarray):
        indices_by_item = defaultdict(list)
        for item_index in item_indices.tolist():
            indices_by_item[_decode_text(items, item_index)].append(item_index)
        self._automaton = ahocorasick.Automaton()
        for item, indices in indices_by_item.items():
            self._automaton.add_word(item, (len(item), indices))
        self._automaton.make_automaton()

    def matches(self, texts: Ragged) -> np.ndarray:
        """Return the distinct (text index, item index) pairs that match on word boundaries."""
        pairs = set()
        for row in range(len(texts) if len(self._automaton) else 0):
            text = _decode_text(texts, row)
            for last_pos, (length, item_indices) in self._automaton.iter(text):
                if not any(
                    _INSIDE_WORD.match(text, pos)
                    for pos in (last_pos + 1 - length, last_pos + 1)
                ):
                    pairs.update((row, item_index) for item_index in item_indices)
        return np.array(sorted(pairs), np.int64).reshape(-1, 2)


def _decode_text(code_points: Ragged, row: int) -> str:
    return str(
        code_points.values[code_points.bounds[row] : code_points.bounds[row + 1]],
        "utf-32-le",
    )
