"""External-memory suffix sorting with longest common prefix (LCP) values, using induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with priority queues in place of the suffix array
and with induced LCP values, following Bingmann, Fischer and Osipov (2013).

An *LMS* (leftmost S-type) position is one whose suffix is smaller than both neighbouring suffixes.
Given the sorted LMS suffixes, two passes sort all suffixes. In the ascending pass, each suffix
enqueues the suffix one position earlier if that is larger (L-type). In the descending pass, it does
so if that is smaller (S-type). Running the same passes on unsorted LMS positions sorts the LMS
substrings, which span from one LMS position to the next. Their ranks form a reduced text of at most
half the length, whose suffixes are sorted recursively to give the order of the LMS suffixes.

Each queue entry packs a position and its LCP, in bytes, with the previous suffix in sort order.
That LCP is one symbol longer than the minimum LCP between the two inducing suffixes.

Queues are keyed by *pages*, symbol ranges with a bounded number of suffixes, so that NumPy can
process one page at a time. The suffix array is streamed from the final pass and never materialised.
Queues spill to disk and each level's text is memory-mapped, so heap usage is bounded for any shard.
The mapped texts are accessed randomly, which is fast only while they fit in the OS file cache. Runs
of a repeated symbol are induced one step at a time, so runs of millions of symbols are also slow.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sunloam.llm.arrays import (
    sliding_uint64_view,
    run_offsets,
    run_start_mask,
    stable_argsort,
)
from sunloam.llm.spill import SpillContext, SpillingQueue, AppendOnlyArray

# Texts are padded with this many elements so that an 8-byte read is safe at any position.
PADDING_BYTES = 8

_LCP_BITS = 16
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
MAX_LCP = _UNKNOWN_LCP - 1

_TARGET_PAGE_COUNT = 160
_MIN_PAGE_SIZE = 16_384


class Suffixes(NamedTuple):
    """Consecutive suffixes from one pass. ``shared`` is the byte LCP with the previous suffix."""

    positions: np.ndarray
    shared: np.ndarray

    @classmethod
    def unmeasured(cls, positions: np.ndarray) -> "Suffixes":
        return cls(
            positions.astype(np.int64), np.full(len(positions), _UNKNOWN_LCP, np.uint16)
        )

    @classmethod
    def of_tuples(cls, entries: np.ndarray) -> "Suffixes":
        return cls(entries >> _LCP_BITS, entries.astype(np.uint16))

    def tuples(self) -> np.ndarray:
        return self.positions << _LCP_BITS | self.shared

    def turned(self) -> "Suffixes":
        """Return the suffixes in reverse order, with LCP values realigned for the opposite pass."""
        lcp = np.append(self.shared, np.uint16(_UNKNOWN_LCP))[:0:-1]
        return Suffixes(self.positions[::-1], lcp)


def sort_suffixes(
    padded: np.ndarray, max_lcp: int, spill_context: SpillContext
) -> Iterator[Suffixes]:
    """Yield all suffixes of the text, excluding the padding, in descending order, block by block.

    LCP values are capped at ``max_lcp`` bytes.
    """
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(f"common prefixes can be measured up to {MAX_LCP} bytes")
    length = len(padded) - PADDING_BYTES
    if length:
        counts = sum(
            np.bincount(padded[block], minlength=256)
            for block in spill_context.blocks(length)
        )
        yield from _InducedSorter(padded, max_lcp, spill_context).sort(
            _RecursionLevel(padded, counts, None, spill_context)
        )


class _RecursionLevel:
    """The text at one recursion level. ``offsets`` maps its positions to original byte offsets."""

    def __init__(
        self,
        padded: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray | None,
        spill_context: SpillContext,
    ):
        self.padded = padded
        self.symbols = padded[:-PADDING_BYTES]
        self.offsets = offsets
        page_size = min(
            spill_context.block,
            max(len(self.symbols) // _TARGET_PAGE_COUNT, _MIN_PAGE_SIZE),
        )
        self.pages = range(len(self.symbols) // page_size + 1)
        self.page_of = spill_context.zeros(
            len(counts), np.min_scalar_type(len(self.pages))
        )
        # Assign each symbol to the page of its median suffix, so an oversized bucket gets its own page.
        self.crowded: set[int] = set()
        running_total = 0
        for block in spill_context.blocks(len(counts)):
            bucket_sizes = counts[block].astype(np.int64)
            bucket_ends = running_total + np.cumsum(bucket_sizes)
            self.page_of[block], running_total = (
                bucket_ends - (bucket_sizes + 1) // 2
            ) // page_size, bucket_ends[-1]
            self.crowded.update(
                self.page_of[block][bucket_sizes > 2 * page_size + 2].tolist()
            )

    def push(self, queue: SpillingQueue, suffixes: Suffixes) -> None:
        pages = self.page_of.take(self.symbols.take(suffixes.positions))
        queue.push(pages, suffixes.tuples())

    def preceding(
        self, positions: np.ndarray, is_seed: np.ndarray, descending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol before each position and whether this pass induces the suffix there."""
        symbols = self.symbols.take(positions)
        prev_symbols = self.symbols.take(positions - 1)
        in_later_bucket = (
            prev_symbols < symbols if descending else prev_symbols > symbols
        )
        return prev_symbols, (
            in_later_bucket | ((prev_symbols == symbols) & ~is_seed)
        ) & (positions > 0)

    def in_bytes(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions
            if self.offsets is None
            else self.offsets[positions].astype(np.int64)
        )


class _InducedSorter:
    def __init__(self, padded: np.ndarray, max_lcp: int, spill_context: SpillContext):
        self._bytes = padded
        self._length = len(padded) - PADDING_BYTES
        self._max_shared = max_lcp
        self._scratch = spill_context
        self._index_type = np.uint32 if len(padded) < 1 << 32 else np.int64

    def sort(self, level: _RecursionLevel) -> Iterator[Suffixes]:
        seeds = SpillingQueue(self._scratch, stacked=True)
        for lms_suffixes in self._sorted_valleys(level):
            level.push(seeds, lms_suffixes.turned())
        for suffixes, _ in self._induce(level, seeds, measured=True):
            yield suffixes

    def _sorted_valleys(self, level: _RecursionLevel) -> Iterator[Suffixes]:
        lms_positions = self._valleys(level)
        if not len(lms_positions):
            return
        order, is_new = self._sorted_stretches(level, lms_positions)
        n_ranks = np.count_nonzero(is_new)
        if n_ranks == len(lms_positions):
            for block in self._scratch.blocks(len(order)):
                yield Suffixes.unmeasured(lms_positions[order[block]])
            return
        reduced = self._reduced(level, lms_positions, order, is_new, n_ranks)
        del order, is_new
        for lms_indices, lcp in self.sort(reduced):
            yield Suffixes(lms_positions[lms_indices].astype(np.int64), lcp)

    def _valleys(self, level: _RecursionLevel) -> np.ndarray:
        """Find the LMS positions (local minima). The end of the text counts as a descent."""
        lms_positions = AppendOnlyArray(self._scratch, self._index_type)
        run_starts = np.empty(0, np.int64)
        is_descent = np.empty(0, bool)
        for block in self._scratch.blocks(len(level.symbols) - 1):
            symbols = level.symbols[block]
            next_symbols = level.symbols[1:][block]
            changes = np.flatnonzero(symbols != next_symbols)
            run_starts = np.append(run_starts[-1:], block.start + 1 + changes)
            is_descent = np.append(is_descent[-1:], (symbols > next_symbols)[changes])
            lms_positions.append(
                run_starts[np.flatnonzero(is_descent[:-1] > is_descent[1:])]
            )
        return lms_positions.finish()

    def _sorted_stretches(
        self, level: _RecursionLevel, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return LMS indices in descending substring order, and whether each starts a new rank."""
        seeds = SpillingQueue(self._scratch)
        lms_index_lookup = self._scratch.zeros(
            len(level.symbols) // 2 + 1, self._index_type
        )
        for block in self._scratch.blocks(len(lms_positions)):
            positions = lms_positions[block].astype(np.int64)
            lms_index_lookup[positions >> 1] = np.arange(block.start, block.stop)
            page_order = stable_argsort(level.page_of[level.symbols[positions]])
            level.push(seeds, Suffixes.unmeasured(positions[page_order]))

        order = AppendOnlyArray(self._scratch, self._index_type)
        is_new = AppendOnlyArray(self._scratch, bool)
        last_idx = len(lms_positions) - 1
        itemsize = level.padded.itemsize
        starts = lms_positions[last_idx:].astype(np.int64)
        for (positions, _), is_seed in self._induce(level, seeds, measured=False):
            s_positions = positions[~is_seed & (positions > 0)]
            is_lms = level.symbols.take(s_positions - 1) > level.symbols.take(
                s_positions
            )
            starts = np.append(starts[-1:], s_positions.compress(is_lms))
            lms_indices = lms_index_lookup[starts >> 1].astype(np.int64)
            # The last LMS substring runs to the end of the text and is unique. Only it has span 0.
            spans = lms_positions[np.minimum(lms_indices + 1, last_idx)] - starts
            same_length = (spans[1:] == spans[:-1]) & (spans[1:] > 0)
            sizes = np.where(same_length, itemsize * (spans[1:] + 1), 0)
            lcp = _common_prefix_lengths(
                level.padded, itemsize * starts[1:], itemsize * starts[:-1], sizes
            )
            order.append(lms_indices[1:])
            is_new.append((lcp < sizes) | (sizes == 0))
        return order.finish(), is_new.finish()

    def _reduced(
        self,
        level: _RecursionLevel,
        lms_positions: np.ndarray,
        order: np.ndarray,
        is_new: np.ndarray,
        n_ranks: int,
    ) -> _RecursionLevel:
        """Build the next level, whose symbols are the ranks of this level's LMS substrings."""
        padded = self._scratch.zeros(
            len(lms_positions) + PADDING_BYTES, np.min_scalar_type(n_ranks)
        )
        counts = self._scratch.zeros(n_ranks, self._index_type)
        offsets = self._scratch.zeros(len(lms_positions), self._index_type)
        for block in self._scratch.blocks(len(lms_positions)):
            ranks = n_ranks - np.cumsum(is_new[block])
            padded[order[block]], n_ranks = ranks, ranks[-1]
            rank_offsets = run_offsets(ranks)
            counts[ranks[rank_offsets[:-1]]] += np.diff(rank_offsets).astype(
                counts.dtype
            )
            offsets[block] = level.in_bytes(lms_positions[block])
        return _RecursionLevel(padded, counts, offsets, self._scratch)

    def _induce(
        self, level: _RecursionLevel, lms_seeds: SpillingQueue, measured: bool
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Induce L-type suffixes from the LMS seeds, then S-type suffixes from the L-type ones."""
        l_suffixes = SpillingQueue(self._scratch, stacked=True)
        for (positions, lcp), is_seed in self._sweep(level, lms_seeds, False, measured):
            lcp[run_start_mask(is_seed)] = _UNKNOWN_LCP
            level.push(
                l_suffixes, Suffixes(positions[~is_seed], lcp[~is_seed]).turned()
            )
        return self._sweep(level, l_suffixes, True, measured)

    def _sweep(
        self,
        level: _RecursionLevel,
        seeds: SpillingQueue,
        descending: bool,
        measured: bool,
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Run one pass, yielding the seeds and induced suffixes in order, with a mask of the seeds."""
        queue = SpillingQueue(self._scratch)
        prev_position = None
        if not descending:
            level.push(queue, Suffixes.unmeasured(np.array([len(level.symbols) - 1])))
        for page in reversed(level.pages) if descending else level.pages:
            for suffixes, is_seed in self._page(level, page, queue, seeds, descending):
                if measured:
                    self._measure(level, suffixes, is_seed, prev_position)
                    prev_position = suffixes.positions[-1]
                prev_symbols, induces = level.preceding(
                    suffixes.positions, is_seed, descending
                )
                if page not in level.crowded:
                    induces &= level.page_of.take(prev_symbols) != page
                inducers = np.flatnonzero(induces)
                inducers = inducers[stable_argsort(prev_symbols[inducers])]
                induced = Suffixes.unmeasured(suffixes.positions[inducers] - 1)
                symbols = prev_symbols[inducers]
                if measured:
                    self._carry(level, induced, symbols, suffixes.shared, inducers)
                queue.push(level.page_of.take(symbols), induced.tuples())
                yield suffixes, is_seed

    def _page(
        self,
        level: _RecursionLevel,
        page: int,
        queue: SpillingQueue,
        seeds: SpillingQueue,
        descending: bool,
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield a page's suffixes in order. In each symbol bucket, induced suffixes precede seeds."""
        if page in level.crowded:
            for source in (queue, seeds):
                while page in source:
                    entries = source.pop(page, self._scratch.block // 2)
                    yield Suffixes.of_tuples(entries), np.full(
                        len(entries), source is seeds
                    )
        elif page in queue or page in seeds:
            yield _sort_page_in_memory(
                level, page, queue.pop(page), seeds.pop(page), descending
            )

    def _measure(
        self,
        level: _RecursionLevel,
        suffixes: Suffixes,
        is_seed: np.ndarray,
        prev_position: int | None,
    ) -> None:
        """Compare bytes to fill in LCP values that were not induced, at bucket and batch boundaries."""
        positions, lcp = suffixes
        boundaries = np.flatnonzero((lcp == _UNKNOWN_LCP) | run_start_mask(is_seed))
        predecessors = positions[boundaries - 1]
        predecessors[0] = prev_position or 0
        left = level.in_bytes(predecessors)
        right = level.in_bytes(positions[boundaries])
        limits = np.minimum(self._length - np.maximum(left, right), self._max_shared)
        lcp[boundaries] = _common_prefix_lengths(self._bytes, left, right, limits)
        if prev_position is None:
            lcp[0] = 0

    def _carry(
        self,
        level: _RecursionLevel,
        induced: Suffixes,
        symbols: np.ndarray,
        lcp: np.ndarray,
        inducers: np.ndarray,
    ) -> None:
        """Propagate LCP values to induced suffixes. ``inducers`` holds indices into ``lcp``."""
        same_bucket = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        positions = induced.positions[same_bucket]
        first_symbol_bytes = level.in_bytes(positions + 1) - level.in_bytes(positions)
        inducer_lcp = _range_minima(
            lcp, inducers[same_bucket - 1] + 1, inducers[same_bucket] + 1
        )
        induced.shared[same_bucket] = np.minimum(
            first_symbol_bytes + inducer_lcp, self._max_shared
        )


def _sort_page_in_memory(
    level: _RecursionLevel,
    page: int,
    queued: np.ndarray,
    seeds: np.ndarray,
    descending: bool,
) -> tuple[Suffixes, np.ndarray]:
    """Sort a page that fits in memory, including the suffixes it induces within the same page."""
    entries = [queued, seeds]
    n_initial = len(queued) + len(seeds)
    frontier = np.concatenate(entries) >> _LCP_BITS
    is_seed = np.arange(n_initial) >= len(queued)
    inducers = [np.arange(n_initial)]
    n_total = n_initial
    while len(frontier):
        prev_symbols, induces = level.preceding(frontier, is_seed, descending)
        indices = np.flatnonzero(induces & (level.page_of.take(prev_symbols) == page))
        inducers.append(n_total - len(frontier) + indices)
        frontier = frontier[indices] - 1
        is_seed = np.False_
        n_total = n_total + len(indices)
        entries.append(Suffixes.unmeasured(frontier).tuples())

    entries = np.concatenate(entries)
    symbols = level.symbols.take(entries >> _LCP_BITS)
    order = np.r_[: len(queued), n_initial:n_total, len(queued) : n_initial]
    order = order[stable_argsort((~symbols if descending else symbols)[order])]
    if n_total > n_initial:
        _order_by_inducers(order, symbols, np.concatenate(inducers), n_initial)
    return Suffixes.of_tuples(entries[order]), (order >= len(queued)) & (
        order < n_initial
    )


def _order_by_inducers(
    order: np.ndarray, symbols: np.ndarray, inducers: np.ndarray, n_initial: int
) -> None:
    """Sort entries from ``n_initial`` onwards by inducer rank, in place, using pointer doubling."""
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    unresolved = np.flatnonzero(order >= n_initial)
    keys = symbols[order[unresolved]]
    while len(unresolved):
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        ranks[order[unresolved]] = np.repeat(
            unresolved[group_offsets[:-1]], group_sizes
        )
        unresolved = unresolved[np.repeat(group_sizes > 1, group_sizes)]
        tied = order[unresolved]
        keys = ranks[tied] * len(order) + ranks[inducers[tied]]
        inducers[tied] = inducers[inducers[tied]]
        key_order = np.argsort(keys)
        order[unresolved], keys = tied[key_order], keys[key_order]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]`` range, using a sparse table."""
    powers = np.frexp((ends - starts).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    flat = table.ravel()
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + ends - (1 << powers)]
    )


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP in bytes for each pair of byte offsets, capped at that pair's limit."""
    words = sliding_uint64_view(padded.view(np.uint8))
    first_xor = words[left] ^ words[right]
    lcp = np.minimum(np.bitwise_count(~first_xor & (first_xor - 1)) >> 3, limits)
    active, depth = np.flatnonzero((first_xor == 0) & (limits > 8)), 8
    while len(active):
        steps = depth + 8 * np.arange(
            min(depth // 2, (len(left) + 4096) // len(active))
        )
        left_idx, right_idx = (
            np.minimum(starts[active, None] + steps, len(words) - 1)
            for starts in (left, right)
        )
        mismatches = (words[left_idx] ^ words[right_idx]).view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        lcp[active] = np.minimum(
            np.where(has_mismatch, depth + first_mismatch, limits[active]),
            limits[active],
        )
        depth += 8 * len(steps)
        active = active[~has_mismatch & (limits[active] > depth)]
    return lcp
