"""Byte-level BPE encoding using forced-boundary splitting, and decoding.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so a text can be split
between them without changing its tokens. These boundaries, together with the pre-tokenizer's, split
a text into short fragments. Each distinct fragment is encoded once, independently, and the ids are
concatenated. Rows are encoded within their input partition, without a shuffle.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunloam.functions.columns import quoted
from sunloam.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from sunloam.llm.frames import (
    kernel_column,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from sunloam.llm.piece_cache import PieceCache
from sunloam.llm.pretokens import PatternSplitter

# Bytes that a vocabulary file stores as is. All others map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_TO_CODEPOINT = dict(
    zip((byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES), count(0x100))
)

_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model. Its size depends only on its file, so it fits in every task."""

    tokens: Ragged
    added: dict[bytes, int]
    byte_ids: np.ndarray
    merges: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without a normalizer"
            )
        ids = spec["model"]["vocab"]
        codepoint_to_byte = {
            codepoint: byte for byte, codepoint in BYTE_TO_CODEPOINT.items()
        }
        base = {
            token.translate(codepoint_to_byte).encode("latin-1"): idx
            for token, idx in ids.items()
        }
        added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        by_id = {idx: token for token, idx in [*base.items(), *added.items()]}
        tokens = Ragged.of_bytes(
            pa.array([by_id.get(idx, b"") for idx in range(max(by_id) + 1)])
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]

        joinable = np.zeros(1 << 16, bool)
        joinable[_pack_byte_pairs(tokens.values)[np.diff(tokens.owners()) == 0]] = True
        byte_ids = np.array([base[bytes([byte])] for byte in range(0x100)], np.int32)
        return cls(
            tokens, added, byte_ids, np.array(merges, np.int32).reshape(-1, 3), joinable
        )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any token."""
        return ~self.joinable[_pack_byte_pairs(data)]

    def decode(self, ids: Ragged) -> pa.Array:
        is_valid = (ids.values >= 0) & (ids.values < len(self.tokens))
        tokens = Ragged.of_bytes(
            self.tokens.binaries().take(pa.array(ids.values, mask=~is_valid))
        )
        texts = Ragged(tokens.values, tokens.bounds[ids.bounds]).binaries().to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class Encoder:
    """Encodes batches of texts within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._cutter = PatternSplitter()
        self._cache = PieceCache(self._merge)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        pairs = _pack_id_pairs(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = Ragged.of_bytes(texts)
        data = text_bytes.values
        added_spans = [
            match.span()
            for start, end in zip(
                text_bytes.bounds[:-1].tolist(), text_bytes.bounds[1:].tolist()
            )
            for match in self._added.finditer(data.data, start, end)
        ]
        starts, ends = np.array(added_spans, np.int64).reshape(-1, 2).T
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[np.concatenate([text_bytes.bounds, starts, ends])] = True
        split_mask = self._cutter.cuts(data, hard_boundaries)
        split_mask[1:-1] |= self._vocabulary.forced_cuts(data)
        split_mask[concat_ranges(starts + 1, ends - starts - 1)] = False

        fragments = Ragged(data, np.flatnonzero(split_mask))
        ids = self._cache.ids(fragments.binaries())
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(fragments.bounds, text_bytes.bounds)]
        )

    def _merge(self, fragments: pa.Array) -> Ragged:
        """Encode all fragments at once, applying each one's lowest-rank merge per iteration."""
        ids, fragment_idx = self._first_symbols(fragments)
        ranks = np.empty_like(ids)
        stale = np.ones(len(ids), bool)
        finished_ids, finished_fragment_idx = [], []
        while len(ids):
            offsets = run_offsets(fragment_idx)
            left = np.flatnonzero(stale[:-1])
            ranks[left] = self._ranks(ids[left], ids[left + 1])
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE
            finished_ids.append(ids[~active])
            finished_fragment_idx.append(fragment_idx[~active])

            pos = np.flatnonzero((ranks == min_ranks) & active)
            # For overlapping matches, as in "aaaa", merge every other pair starting from the left.
            pos = pos[
                concat_ranges(0, np.diff(run_offsets(pos - np.arange(len(pos))))) % 2
                == 0
            ]
            ids[pos] = self._vocabulary.merges[ranks[pos], 2]
            stale = np.zeros(len(ids), bool)
            stale[pos], stale[pos - 1], active[pos + 1] = True, True, False
            keep = np.flatnonzero(active)
            ids = ids[keep]
            fragment_idx = fragment_idx[keep]
            ranks = ranks[keep]
            stale = stale[keep]
        ids = np.concatenate(finished_ids)
        fragment_idx = np.concatenate(finished_fragment_idx)
        return Ragged(
            ids[stable_argsort(fragment_idx)],
            lengths_to_offsets(np.bincount(fragment_idx)),
        )

    def _first_symbols(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial ids (one per byte or added token) and their fragment indices."""
        fragment_bytes = Ragged.of_bytes(fragments)
        ids = self._vocabulary.byte_ids[fragment_bytes.values]
        keep_mask = np.ones(len(ids), bool)
        for token, token_id in self._vocabulary.added.items():
            if (row := fragments.index(token).as_py()) >= 0:
                start, end = fragment_bytes.bounds[row : row + 2]
                ids[start], keep_mask[start + 1 : end] = token_id, False
        return ids[keep_mask], fragment_bytes.owners()[keep_mask]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_id_pairs(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` library's output for the full text.

    No special tokens are added, but any that appear literally in a text are mapped to their ids.
    Null or empty texts produce no ids, and texts are never truncated. Rows are processed
    independently, including duplicates. An existing ``token_ids`` column is overwritten, and empty
    input produces empty output.
    """

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)
        return lambda texts: encoder.encode(texts).lists()

    ids = kernel_column(
        make_kernel, "array<int>", sanitize_text(text_column), chunk_bytes=_CHUNK_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ids, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array
    decodes to an empty string.
    """

    def kernel(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.of_lists(ids))

    ids = col(quoted(ids_column))
    return docs.withColumn("decoded", kernel_column(lambda: kernel, "string", ids))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    decoded_column: str = "decoded",
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` with one JVM-to-Python transfer instead of two."""

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return to_struct_array(
                token_ids=ids.lists(), **{decoded_column: vocabulary.decode(ids)}
            )

        return kernel

    schema = f"token_ids array<int>, {quoted(decoded_column)} string"
    result = kernel_column(
        make_kernel, schema, sanitize_text(text_column), chunk_bytes=_CHUNK_BYTES
    )
    return with_struct_fields(docs, result)


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _pack_id_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )
