"""Vectorised operations on text batches as flat NumPy arrays, avoiding per-word or per-byte loops."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _STIR, _SHAKE = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort unsigned keys of up to 32 bits."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a little-endian uint64."""
    return np.ndarray(max(len(padded) - 7, 0), "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that input bits avalanche across the output."""
    mixed = values * _STIR
    mixed ^= mixed >> 32
    mixed *= _SHAKE
    mixed ^= mixed >> 29
    return mixed


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items, given hashes of windows of ``covered`` items."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from numeric Arrow lists. Null lists become empty rows; null elements, -1."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def binaries(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row of bytes. All rows must be non-empty."""
        chunk_counts = (self.lengths + 7) >> 3
        starts = np.repeat(self.bounds[:-1], chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = np.repeat(self.bounds[1:], chunk_counts) - starts
        chunks = (
            sliding_uint64_view(np.pad(self.values, (0, 7)))[starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(chunks + remaining.view(np.uint64) * _GOLDEN)
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def split_space_terminated(data: np.ndarray) -> Ragged:
    """Split bytes into words that each end in a single space, keeping the trailing space."""
    return Ragged(data, np.append(0, np.flatnonzero(data == SPACE) + 1))


def split_words(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Split texts on ASCII whitespace; return the space-terminated words and per-text offsets.

    The offsets count words, not bytes. A null text has no words.
    """
    text_bytes = Ragged.of_bytes(texts)
    data = np.insert(text_bytes.values, text_bytes.bounds[1:], SPACE)
    in_word = (data != SPACE) & (data - 0x09 > 0x0D - 0x09)
    word_ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
    data[word_ends], in_word[word_ends] = SPACE, True
    text_starts = text_bytes.bounds + np.arange(len(text_bytes.bounds))
    return split_space_terminated(data[in_word]), np.searchsorted(
        word_ends, text_starts
    )


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match a regular expression."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([byte]), re.DOTALL)) for byte in range(256)]
    )


def extract_lowercase_runs(
    texts: pa.Array, byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """ASCII-lowercase texts; return the maximal runs of ``byte_mask`` bytes and per-text offsets.

    Create the mask with ``build_byte_mask``. The offsets count runs, not bytes. A null text has no
    runs.
    """
    text_bytes = Ragged.of_bytes(pc.ascii_lower(texts))
    in_run = byte_mask.take(text_bytes.values)
    is_run_start = in_run.copy()
    is_run_start[1:] &= ~in_run[:-1]
    text_starts = text_bytes.bounds[:-1][text_bytes.lengths > 0]
    is_run_start[text_starts] = in_run[text_starts]
    run_bytes = text_bytes.values[in_run]
    runs = Ragged(
        run_bytes, np.append(np.flatnonzero(is_run_start[in_run]), len(run_bytes))
    )
    return runs.binaries(), np.searchsorted(
        np.flatnonzero(is_run_start), text_bytes.bounds
    )
