"""Approximate passage search using a lossless q-gram filter followed by banded alignment.

One edit changes at most q of a passage's q-grams. A match of n characters with at most k edits
therefore shares at least n + 1 - q(k + 1) of them (Jokinen and Ukkonen 1991), and they lie on k + 1
adjacent diagonals. Diagonals are grouped into bands that overlap by k, so some band contains the
whole match (Rasmussen, Stoye and Myers 2006). A sliding window counts hits along each band, so
every start position is checked, and only passages that reach the threshold are aligned.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from sunloam.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    mix64,
    slice_by_size,
    concat_ranges,
    find_row_indices,
    run_start_mask,
    split_words,
    window_hashes,
)
from sunloam.llm.short_items import ShortItemMatcher, is_distinctive

# Sentinel inserted between texts. It lies outside the valid Unicode range.
_SEPARATOR_CODE_POINT = 0x110000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_TABLE_BITS = 23
_HITS_AT_ONCE = 1 << 20
_PASSAGE_BATCH_SIZE = 1 << 12
_PRUNE_INTERVAL = 8


@dataclass(frozen=True)
class Tolerance:
    """Thresholds for matching a text to an item, after case and whitespace normalisation.

    A passage is any substring of an item with length ``passage_chars`` or ``excerpt_chars``, or the
    whole item if it is shorter. A text matches the item if the edit distance between one of its
    substrings and a passage is at most ``edit_percent`` of the passage length. At least half of a
    passage's q-grams must be distinct, which excludes repetitive text such as runs of underscores.
    Fuzzy matching would give false positives for items under ``min_chars``, so these count as leaks
    only if they match exactly and are multi-word or key-like.
    """

    edit_percent: int = 10
    passage_chars: int = 100
    min_chars: int = 30
    q: int = 7
    excerpt_chars: int = 50

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError("a match might share no q-gram: lower q or edit_percent")

    @property
    def widths(self) -> list[int]:
        """Passage lengths in descending order, each at least ``min_chars``."""
        excerpt_width = min(max(self.excerpt_chars, self.min_chars), self.passage_chars)
        return sorted({self.passage_chars, excerpt_width}, reverse=True)

    def for_short_items(self) -> "Tolerance | None":
        """Return a tolerance with the same edit rate for whole items under ``min_chars``.

        Returns ``None`` if no such item is long enough to allow an edit.
        """
        lengths = np.arange(1, self.min_chars)
        if not len(lengths := lengths[self.edits(lengths) > 0]):
            return None
        q = int((lengths // (self.edits(lengths) + 1)).min())
        min_length = int(lengths[0])
        max_length = int(lengths[-1])
        return replace(
            self,
            passage_chars=max_length,
            excerpt_chars=max_length,
            min_chars=min_length,
            q=q,
        )

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        return length * self.edit_percent // 100

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        return length + 1 - self.q * (self.edits(length) + 1)


def normalise_texts(texts: pa.Array) -> Ragged:
    """Return the code points of each text after lowercasing and collapsing whitespace."""
    words, text_bounds = split_words(pc.utf8_lower(texts))
    single_spaced = (
        Ragged(words.values, words.bounds[text_bounds])
        .binaries()
        .view(pa.large_string())
    )
    trimmed = pc.ascii_rtrim(single_spaced, " ")
    code_points = np.frombuffer(
        str(Ragged.of_bytes(trimmed).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    return Ragged(code_points, lengths_to_offsets(pc.utf8_length(trimmed).to_numpy()))


class ItemIndex:
    """Index of non-empty items, matched fuzzily or exactly based on length and q-gram diversity."""

    def __init__(self, items: pa.Array, tolerance: Tolerance):
        code_points = normalise_texts(items)
        short_tolerance = tolerance.for_short_items()
        is_short = code_points.lengths < tolerance.min_chars
        self._passages = PassageIndex(code_points, tolerance, ~is_short)
        self._short = short_tolerance and PassageIndex(
            code_points, short_tolerance, is_short
        )
        unindexed = np.flatnonzero(~self._passages.indexed & (code_points.lengths > 0))
        self._exact = ShortItemMatcher(code_points, unindexed)
        self._distinctive = np.zeros(len(code_points), bool)
        self._distinctive[unindexed] = [
            is_distinctive(code_points, item_index) for item_index in unindexed
        ]

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return sorted (text index, item index, minimum edit distance) rows for all matches."""
        return self.search(texts)[0]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``matches``, plus equivalent rows for all hits on items with no full passage."""
        code_points = normalise_texts(texts)
        exact_matches = np.pad(self._exact.matches(code_points), ((0, 0), (0, 1)))
        leak_matches = [
            self._passages.matches(code_points),
            exact_matches[self._distinctive[exact_matches[:, 1]]],
        ]
        short_matches = (
            [exact_matches, self._short.matches(code_points)]
            if self._short
            else [exact_matches]
        )
        return _select_best_matches(np.concatenate(leak_matches)), _select_best_matches(
            np.concatenate(short_matches)
        )


class PassageIndex:
    """Hash index of the q-grams in valid passages of the items selected by ``item_mask``."""

    def __init__(
        self, code_points: Ragged, tolerance: Tolerance, item_mask: np.ndarray
    ):
        self._tolerance = tolerance
        self._width = tolerance.passage_chars
        self._overlap = tolerance.edits(self._width)
        self._stride = 3 * self._overlap + 2

        self._bounds = code_points.bounds
        self._owners = code_points.owners()
        self._points = np.pad(code_points.values, (0, self._width))
        self._lengths, self._ends = (
            code_points.lengths,
            code_points.bounds[1:][self._owners],
        )
        is_eligible = item_mask & (code_points.lengths >= tolerance.min_chars)
        positions = concat_ranges(
            code_points.bounds[:-1],
            (code_points.lengths - tolerance.q + 1) * is_eligible,
        )
        self._varied, positions = self._varied_passages(positions)
        self.indexed = (
            np.bincount(self._owners[positions], minlength=len(code_points)) > 0
        )

        self._bits = min(len(positions).bit_length() + 5, _MAX_TABLE_BITS)
        slots = self._slots(self._points)[positions]
        self._entries = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._used = np.diff(self._entries) > 0
        self._entry_positions = positions[np.argsort(slots)]

    def matches(self, code_points: Ragged) -> np.ndarray:
        """Return sorted (text index, item index, minimum edit distance) rows for passage matches.

        The edit distance is that of the best passage at the longest matching width.
        """
        if not self.indexed.any():
            return np.empty((0, 3), np.int64)
        gap = self._overlap + 1
        margin = 2 * (self._width + self._stride + self._overlap)
        delimited = np.insert(
            code_points.values,
            np.repeat(code_points.bounds[1:], gap),
            _SEPARATOR_CODE_POINT,
        )
        text = np.pad(delimited, margin, constant_values=_SEPARATOR_CODE_POINT)
        text_starts = (
            margin + code_points.bounds[:-1] + gap * np.arange(len(code_points))
        )

        slots = self._slots(text)
        text_positions = margin + np.flatnonzero(
            self._used[slots[margin : margin + len(delimited)]]
        )
        entry_starts = self._entries[slots[text_positions]]
        counts = self._entries[slots[text_positions] + 1] - entry_starts
        results = [np.empty((0, 4), np.int64)]
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            chunk = slice(chunk.start, chunk.stop + self._width + self._overlap)
            hits = self._hits(text_positions[chunk], entry_starts[chunk], counts[chunk])
            for rank, width in enumerate(self._tolerance.widths):
                passages = self._full_passages(hits, width)
                passages = passages[self._varied[width][passages % len(self._points)]]
                for batch_start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
                    batch = passages[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
                    ends, items, edits = self._align(text, batch, width).T
                    columns = (
                        find_row_indices(text_starts, ends - 1),
                        items,
                        np.full_like(items, rank),
                        edits,
                    )
                    results.append(_select_best_matches(np.column_stack(columns)))
        return _select_best_matches(np.concatenate(results))[:, [0, 1, 3]]

    def _varied_passages(
        self, positions: np.ndarray
    ) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Return a start mask of non-repetitive passages per width, and their q-gram positions."""
        q, size = self._tolerance.q, len(self._points)
        gram_hashes = window_hashes(mix64(self._points.astype(np.uint64)), q)
        sorted_positions = positions[np.argsort(gram_hashes[positions], kind="stable")]
        is_repeat = ~run_start_mask(gram_hashes[sorted_positions])
        repeats = sorted_positions[is_repeat]
        previous = sorted_positions[np.roll(is_repeat, -1)]
        start_masks, covered = {}, np.zeros(size, bool)
        for width in self._tolerance.widths:
            counts = np.minimum(self._lengths, width)[self._owners] - q + 1
            starts = positions[
                positions + counts[positions] + q - 1 <= self._ends[positions]
            ]
            # A q-gram counts as a repeat only in passages that also contain its previous occurrence.
            repeat_counts = _span_coverage(
                np.maximum(repeats - counts[repeats] + 1, 0), previous + 1, size
            )
            starts = starts[2 * repeat_counts[starts] <= counts[starts]]
            start_masks[width] = np.bincount(starts, minlength=size) > 0
            covered |= _span_coverage(starts, starts + counts[starts], size) > 0
        return start_masks, np.flatnonzero(covered)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash table slot. Collisions can only increase a band's hit count."""
        num_grams = len(code_points) - self._tolerance.q + 1
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self._tolerance.q):
            hashes += code_points[offset : offset + num_grams]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._bits)

    def _hits(
        self, places: np.ndarray, entry_starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return sorted, distinct q-gram hits as ``band * len(self._points) + position``."""
        positions = self._entry_positions[concat_ranges(entry_starts, counts)]
        diagonals = np.repeat(places, counts) - positions
        bands = diagonals // self._stride
        hits = bands * len(self._points) + positions
        overlap_hits = hits[diagonals - bands * self._stride < self._overlap]
        hits = np.concatenate([hits, overlap_hits - len(self._points)])
        hits.sort()
        return hits[run_start_mask(hits)]

    def _full_passages(self, hits: np.ndarray, width: int) -> np.ndarray:
        """Return ``band * len(self._points) + start`` for passages with enough hits in a band.

        Each hit generates the passages in which it is the first hit.
        """
        lengths = np.minimum(self._lengths, width)
        min_hits = self._tolerance.shared_grams(lengths)
        shifted_hits = hits[min_hits[self.indexed].min() - 1 :]
        first_hit = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)] <= width - self._tolerance.q
        )
        positions = hits[first_hit] % len(self._points)
        items = self._owners[positions]
        band_offsets = hits[first_hit] - positions
        last_hit = first_hit + min_hits[items] - 1
        min_starts = np.maximum.reduce(
            [
                hits.take(last_hit, mode="clip") + self._tolerance.q - lengths[items],
                np.where(first_hit > 0, hits[first_hit - 1] + 1, band_offsets),
                band_offsets + self._bounds[items],
            ]
        )
        max_starts = np.minimum(
            hits[first_hit], band_offsets + self._bounds[items + 1] - lengths[items]
        )
        return concat_ranges(
            min_starts,
            np.maximum(max_starts + 1 - min_starts, 0) * (last_hit < len(hits)),
        )

    def _align(self, text: np.ndarray, passages: np.ndarray, width: int) -> np.ndarray:
        """Run banded alignment and return (text end, item index, edit distance) for each match."""
        bands, starts = np.divmod(passages, len(self._points))
        text_positions = bands * self._stride + starts
        items = self._owners[starts]
        lengths = np.minimum(self._lengths[items], width)
        max_edits = self._tolerance.edits(lengths)
        num_diagonals = self._stride + self._overlap
        regions = sliding_window_view(text, width + num_diagonals)[
            text_positions
        ].T.copy()
        costs = np.zeros(
            (num_diagonals, len(starts)), np.min_scalar_type(width + num_diagonals)
        )
        shifts = [1 << power for power in range(int(max_edits.max()).bit_length())]
        active, results = np.arange(len(starts)), [np.empty((0, 3), np.int64)]
        for offset in range(width):
            row = costs + (
                regions[:num_diagonals] != self._points[starts[active] + offset]
            )
            np.minimum(row[:-1], costs[1:] + 1, out=row[:-1])
            # Power-of-two shifts combine to cover every insertion run within the edit budget.
            for shift in shifts:
                np.minimum(row[shift:], row[:-shift] + shift, out=row[shift:])
            costs, regions, is_complete = (
                row,
                regions[1:],
                lengths[active] == offset + 1,
            )
            if is_complete.any() or (offset + 1) % _PRUNE_INTERVAL == 0:
                min_costs = costs.min(axis=0)
                within_budget = min_costs <= max_edits[active]
                matched, pending = (
                    within_budget & is_complete,
                    within_budget & ~is_complete,
                )
                ends = (
                    text_positions[active[matched]]
                    + offset
                    + 1
                    + costs[:, matched].argmin(axis=0)
                )
                results.append(
                    np.column_stack([ends, items[active[matched]], min_costs[matched]])
                )
                active, costs, regions = (
                    array.compress(pending, -1) for array in (active, costs, regions)
                )
                if not len(active):
                    break
        return np.concatenate(results)


def _span_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the spans covering each position."""
    start_counts, end_counts = (
        np.bincount(endpoints[starts < ends], minlength=size)
        for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)


def _select_best_matches(rows: np.ndarray) -> np.ndarray:
    """Deduplicate on the first two columns (text, item), keeping the row that sorts first."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[run_start_mask(rows[:, 0]) | run_start_mask(rows[:, 1])]
