r"""Vectorised pre-tokenization for byte-level BPE.

Split points are computed from character classes for a whole batch and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from sunloam.llm.arrays import SPACE

UNKNOWN, LETTER, DIGIT, SYMBOL, WHITE = range(5)

# Contraction suffixes that the pattern keeps attached to their apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PatternSplitter:
    """Finds the pre-tokenization split points in UTF-8 bytes.

    Regex engines support different Unicode versions, so each character's class is looked up through
    the tokenizers library on first use and cached.
    """

    def __init__(self) -> None:
        self._splitter = ByteLevel(add_prefix_space=False)
        self._classes = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
        self._learn(np.arange(0x80))

    def cuts(self, data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where a piece starts, including the end offset.

        ``text_boundaries`` is the equivalent mask for the starts of texts.
        """
        classes = self._classes_of(data)
        split_mask = text_boundaries.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        is_whitespace = classes == WHITE
        last_whitespace = np.flatnonzero(
            (is_whitespace[:-1] > is_whitespace[1:]) & ~text_boundaries[1:-1]
        )
        split_mask[last_whitespace[data[last_whitespace] == SPACE] + 1] = False
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        split_mask[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[~text_boundaries[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            split_mask[starts + 1] = False
            split_mask[starts + 1 + len(suffix)] = True
        return split_mask

    def _classes_of(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = self._classes[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        classes[non_ascii] = np.repeat(
            self._classes[code_points],
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in np.unique(
            code_points[self._classes[code_points] == UNKNOWN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, sample in ((LETTER, "a"), (DIGIT, "0"), (SYMBOL, "!"))
                if len(self._splitter.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, WHITE)
