"""Count and locate text units using content-defined chunking with a per-chunk cache.

A rolling hash determines chunk boundaries, so a passage shared by many texts produces the same
chunks regardless of its offset. Each distinct chunk is scanned once and its summary is cached. The
summaries of a text's chunks give its total unit count and identify the chunk containing any unit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sunloam.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    build_byte_mask,
    mix64,
    concat_ranges,
    find_row_indices,
)

# Per-task cache size limit. The cache is cleared once it exceeds this size.
MAX_CHUNK_CACHE_BYTES = 1 << 26

# Memory overhead per cache entry, excluding the chunk content.
_ENTRY_BYTES = 200

# The rolling hash adds one random value per byte and shifts left, giving a 16-byte window.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class TextUnit:
    """A text segmentation rule. Each character starts a unit unless it continues the previous one.

    A character continues a unit if its first byte matches ``follows`` and the preceding byte
    matches ``leads``.
    """

    leads: bytes
    follows: bytes


# A token is a run of ASCII letters or any other single character. A line includes its line feed.
TOKENS = TextUnit(rb"[A-Za-z]", rb"[A-Za-z]")
LINES = TextUnit(rb"[^\n]", rb".")
CHARACTERS = TextUnit(rb"", rb"")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes: target ``mean_bytes``, soft limit ``min_bytes`` and hard limit ``max_bytes``."""

    min_bytes: int = 32
    mean_bytes: int = 256
    max_bytes: int = 2048

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= self.mean_bytes <= self.max_bytes:
            raise ValueError(f"the sizes of {self} must be positive and ascending")

    def cut(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return all chunks and each text's offsets into them. Empty texts have no chunks."""
        hashes, window = _GEAR_TABLE.take(texts.values), 1
        while window < _HASH_BITS:
            hashes[window:] += hashes[:-window] << window
            window *= 2
        candidates = (
            np.flatnonzero(hashes <= (2**_HASH_BITS - 1) // self.mean_bytes) + 1
        )
        cut_points = candidates[np.diff(candidates, prepend=0) >= self.min_bytes]
        boundaries = np.union1d(cut_points, texts.bounds)
        n_chunks = -(-np.diff(boundaries) // self.max_bytes)
        starts = np.repeat(boundaries[:-1], n_chunks) + self.max_bytes * concat_ranges(
            0, n_chunks
        )
        offsets = np.append(starts, len(texts.values))
        return Ragged(texts.values, offsets), np.searchsorted(offsets, texts.bounds)


class ChunkCache:
    """A per-task cache of chunk summaries.

    Entries are keyed by the full chunk content, so hash collisions cannot return a wrong summary.
    A summary holds the number of units and of characters that start in the chunk in isolation,
    whether its first byte matches ``follows``, and whether its last byte matches ``leads``.
    """

    def __init__(self, unit: TextUnit, max_bytes: int = MAX_CHUNK_CACHE_BYTES) -> None:
        self._leads = build_byte_mask(unit.leads)
        self._follows = build_byte_mask(unit.follows)
        self._opens_character = build_byte_mask(rb"[^\x80-\xbf]")
        self._follows &= self._opens_character
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._max_bytes, self._held_bytes = max_bytes, 0
        self.scanned_bytes = 0

    def summaries(self, chunks: Ragged) -> np.ndarray:
        """Return a four-value summary row per chunk, scanning only the cache misses."""
        if self._held_bytes > self._max_bytes:
            self._known, self._held_bytes = {}, 0
        contents = chunks.binaries().to_pylist()
        if misses := [
            content for content in dict.fromkeys(contents) if content not in self._known
        ]:
            scanned = Ragged.of_bytes(pa.array(misses, pa.large_binary()))
            first_idx = scanned.bounds[:-1]
            last_idx = scanned.bounds[1:] - 1
            counts = (
                np.add.reduceat(mask, first_idx, dtype=np.int32)
                for mask in self.starts(scanned)
            )
            edge_flags = (
                self._follows[scanned.values[first_idx]],
                self._leads[scanned.values[last_idx]],
            )
            self._known.update(
                zip(
                    misses, zip(*(column.tolist() for column in (*counts, *edge_flags)))
                )
            )
            self._held_bytes += len(scanned.values) + _ENTRY_BYTES * len(misses)
            self.scanned_bytes += len(scanned.values)
        return np.array(
            [self._known[content] for content in contents], np.int64
        ).reshape(-1, 4)

    def starts(self, chunks: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return byte masks of unit starts and character starts, treating chunks independently."""
        data = chunks.values
        is_char_start = self._opens_character.take(data)
        continues_unit = self._follows.take(data)
        continues_unit[1:] &= self._leads.take(data[:-1])
        continues_unit[chunks.bounds[:-1]] = False
        return is_char_start & ~continues_unit, is_char_start


class UnitIndex:
    """An index of unit positions in a batch of texts, built from chunk summaries."""

    def __init__(
        self, texts: pa.Array, chunking: ChunkingConfig, cache: ChunkCache
    ) -> None:
        self._memo = cache
        self._chunks, offsets = chunking.cut(Ragged.of_bytes(texts))
        unit_counts, char_counts, follows, leads = cache.summaries(self._chunks).T
        # If a unit spans a chunk boundary, don't count it again at the start of the next chunk.
        self._glued = follows & np.roll(leads, 1)
        self._glued[offsets[offsets < len(self._chunks)]] = 0
        self._units_before = lengths_to_offsets(unit_counts - self._glued)
        self._characters_before = lengths_to_offsets(char_counts)
        self._first_chunks = offsets[:-1]
        self.n_units = np.diff(self._units_before[offsets])
        self.n_characters = np.diff(self._characters_before[offsets])

    def characters_in(self, prefix_units: np.ndarray) -> np.ndarray:
        """Return the character length of each text's first ``prefix_units`` units.

        At most one chunk per text is scanned.
        """
        lengths = self.n_characters.copy()
        is_truncated = prefix_units < self.n_units
        first_chunk = self._first_chunks[is_truncated]
        target_unit = self._units_before[first_chunk] + prefix_units[is_truncated]
        chunk_idx = find_row_indices(self._units_before, target_unit)
        target_chunks = Ragged.of_bytes(self._chunks.binaries().take(chunk_idx))
        unit_starts, char_starts = map(np.flatnonzero, self._memo.starts(target_chunks))
        unit_offset = (
            target_unit - self._units_before[chunk_idx] + self._glued[chunk_idx]
        )
        chunk_start = target_chunks.bounds[:-1]
        prefix_end = unit_starts[
            np.searchsorted(unit_starts, chunk_start) + unit_offset
        ]
        char_offset = np.searchsorted(char_starts, prefix_end) - np.searchsorted(
            char_starts, chunk_start
        )
        lengths[is_truncated] = (
            self._characters_before[chunk_idx]
            - self._characters_before[first_chunk]
            + char_offset
        )
        return lengths
