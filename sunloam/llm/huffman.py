"""Length-limited canonical Huffman coding, vectorized over batches of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sunloam.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets

# A code must fit in 32 bits along with an offset of up to seven bits into its first byte.
MAX_CODE_LENGTH = 25


@dataclass(frozen=True)
class HuffmanCode:
    """A prefix code defined entirely by the code length of each id. Length 0 means no code.

    Codes are assigned in order of length and then id, and written most significant bit first.
    """

    lengths: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal code within ``max_bits`` by package-merge (Larmore and Hirschberg 1990)."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"cannot code {len(used_ids)} ids in at most {max_bits} bits"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        leaf_masks, packages = [], counts[:0]
        for _ in range(max_bits):
            weights = np.concatenate([counts[used_ids], packages])
            order = np.argsort(weights, kind="stable")
            leaf_masks.append(order < len(used_ids))
            packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(2 * len(used_ids) - 2, 1)
        for is_leaf in reversed(leaf_masks):
            num_leaves = np.count_nonzero(is_leaf[:num_selected])
            lengths[used_ids[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths)

    def encode(self, ids: Ragged, block_size: int) -> tuple[Ragged, Ragged]:
        """Return each row's encoded bytes and the bit offset of every ``block_size``-th id in it."""
        code_lengths = self.lengths[ids.values]
        if not code_lengths.all():
            raise ValueError("an id has no code")
        unpadded_offsets = lengths_to_offsets(code_lengths)
        bit_bounds = unpadded_offsets[ids.bounds]
        byte_bounds = lengths_to_offsets((np.diff(bit_bounds) + 7) >> 3)
        bit_starts = unpadded_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - bit_bounds[:-1], ids.lengths
        )

        # Each code fits in the 64-bit window that begins at the 32-bit word containing its first bit.
        shifted_codes = self._codes[ids.values] << (
            64 - code_lengths - (bit_starts.astype(np.uint8) & 31)
        )
        run_starts = run_offsets(bit_starts >> 5)[:-1]
        double_words = np.add.reduceat(shifted_codes, run_starts)
        word_indices = bit_starts[run_starts] >> 5
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint64)
        words[word_indices] = double_words >> 32
        words[word_indices + 1] |= double_words & 0xFFFFFFFF
        payloads = Ragged(
            words.astype(">u4").view(np.uint8)[: byte_bounds[-1]], byte_bounds
        )

        blocks_per_row = -(-ids.lengths // block_size)
        block_starts = np.repeat(
            ids.bounds[:-1], blocks_per_row
        ) + block_size * concat_ranges(0, blocks_per_row)
        offsets = unpadded_offsets[block_starts] - np.repeat(
            bit_bounds[:-1], blocks_per_row
        )
        return payloads, Ragged(offsets, lengths_to_offsets(blocks_per_row))

    def decode(
        self, payloads: Ragged, offsets: Ragged, counts: np.ndarray, block_size: int
    ) -> Ragged:
        """Decode the output of ``encode``, given the number of ids in each row."""
        bit_starts = offsets.values + 8 * np.repeat(
            payloads.bounds[:-1], offsets.lengths
        )
        remaining = np.repeat(counts, offsets.lengths) - block_size * concat_ranges(
            0, offsets.lengths
        )
        blocks = self.decode_blocks(
            payloads.values, bit_starts, np.minimum(remaining, block_size)
        )
        return Ragged(blocks.values, lengths_to_offsets(counts))

    def decode_blocks(
        self, data: np.ndarray, bit_starts: np.ndarray, counts: np.ndarray
    ) -> Ragged:
        """Decode ``counts`` ids from each bit offset, vectorized over blocks with one lookup per id."""
        num_steps = int(counts.max(initial=0))
        padded = np.pad(data, (0, 4 * num_steps + 4))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = bit_starts.astype(np.int64)
        ids = np.empty((num_steps, len(bit_starts)), np.int32)
        for step in range(num_steps):
            lookahead = windows[positions >> 3] << (positions.astype(np.uint32) & 7)
            ids[step] = self._table[lookahead >> (32 - self._longest)]
            positions += self.lengths[ids[step]]
        return Ragged(
            ids.T[np.arange(num_steps) < counts[:, None]], lengths_to_offsets(counts)
        )

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """The coded ids in canonical order, and how many bits shorter each code is than the longest."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, self._longest - self.lengths[ids].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        ids, padding_bits = self._canonical
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(1 << padding_bits)[:-1] >> padding_bits
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each bit string of the longest code length to the id that prefixes it."""
        ids, padding_bits = self._canonical
        return np.resize(
            np.repeat(ids.astype(np.int32), 1 << padding_bits), 1 << self._longest
        )
