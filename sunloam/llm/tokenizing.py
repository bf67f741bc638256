"""Encode text as token ids using any tokenizer file from the ``tokenizers`` library.

When a tokenizer handles each word independently, each task encodes a distinct word once and caches
the result. This is several times faster than encoding whole texts and produces the same ids.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from sunloam.llm.arrays import Ragged, lengths_to_offsets, split_words
from sunloam.llm.bpe import BYTE_TO_CODEPOINT
from sunloam.llm.frames import kernel_column
from sunloam.llm.piece_cache import PieceCache

# Configuration of tokenizers that lowercase the text, split on this pattern and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin, Greek and Cyrillic characters, which all regex engines classify the same way.
_PLAIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{52F}]+ $"

# Characters below U+0130 (dotted capital I) never compose and have no special lowercase mapping.
_BEYOND_SIMPLE_LATIN = re.compile(r"[^\x00-\u012F]")

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that passes whole texts to the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _to_ragged([encoding.ids for encoding in encodings])


class WordEncoder(TextEncoder):
    """Encoder that caches token ids for words and for their normalised, pre-tokenised pieces."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words, self._pieces = PieceCache(self._encode_words), PieceCache(
            self._encode_pieces
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._splitter = regex.compile(f"{WORD_PATTERN}| ")

    def encode(self, texts: pa.Array) -> Ragged:
        words, text_offsets = split_words(texts)
        ids = self._words.ids(words.binaries())
        return Ragged(ids.values, ids.bounds[text_offsets])

    def _encode_words(self, words: pa.Array) -> Ragged:
        words = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        fallback_ids = super().encode(words.filter(pc.invert(is_plain)))
        all_ids = pa.concat_arrays(
            [fallback_ids.lists(), self._encode_plain(words.filter(is_plain)).lists()]
        )
        order = pc.sort_indices(is_plain).cast(pa.int64())
        return Ragged.of_lists(all_ids.take(pc.inverse_permutation(order)))

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Normalise, split and encode words in batches, using each trailing space as a delimiter."""
        lines = map(
            "".join, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        matches = chain.from_iterable(
            map(self._splitter.findall, map(self._normalised, lines))
        )
        pieces = pa.array(list(matches), pa.large_string())
        ids = self._pieces.ids(pieces)
        word_ends = pc.indices_nonzero(pc.equal(pieces, " ")).to_numpy()
        return Ragged(ids.values, np.append(0, ids.bounds[word_ends]))

    def _normalised(self, line: str) -> str:
        if _BEYOND_SIMPLE_LATIN.search(line):
            return self._tokenizer.normalizer.normalize_str(line)
        return line.lower()

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        tokenize = self._tokenizer.model.tokenize
        byte_map = {**BYTE_TO_CODEPOINT, ord(" "): None}
        return _to_ragged(
            [
                [
                    token.id
                    for token in tokenize(piece.decode("latin-1").translate(byte_map))
                ]
                for piece in pieces.to_numpy(zero_copy_only=False)
            ]
        )


def load_encoder_factory(path: str) -> Callable[[], TextEncoder]:
    """Read a tokenizer file and return a serialisable factory that builds an encoder in each task."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    can_cache_words = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not any(map(_may_cross_word_boundary, config["added_tokens"]))
    )
    return lambda: (
        WordEncoder(tokenizer_json) if can_cache_words else TextEncoder(tokenizer_json)
    )


def encode_packed_ids(text: Column, path: str, end_id: int) -> tuple[Column, np.dtype]:
    """Return a binary column of token ids ending in ``end_id``, and the smallest dtype fitting any id."""
    if end_id < 0:
        raise ValueError("ids cannot be negative")
    make_encoder = load_encoder_factory(path)
    max_id = max(end_id, *Tokenizer.from_file(path).get_vocab().values())
    id_dtype = np.min_scalar_type(max_id).newbyteorder("<")

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        encoder = make_encoder()

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            terminated_ids = np.insert(
                ids.values.astype(id_dtype), ids.bounds[1:], end_id
            )
            return Ragged(
                terminated_ids, lengths_to_offsets(ids.lengths + 1)
            ).binaries()

        return kernel

    return (
        kernel_column(make_kernel, "binary", text, chunk_bytes=_CHUNK_BYTES),
        id_dtype,
    )


def _may_cross_word_boundary(added: dict) -> bool:
    return added["normalized"] or any(char.isspace() for char in added["content"])


def _to_ragged(rows: Sequence[Iterable[int]]) -> Ragged:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return Ragged(
        np.fromiter(chain.from_iterable(rows), np.int32), lengths_to_offsets(lengths)
    )
