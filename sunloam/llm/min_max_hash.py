"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two signature values per
permutation. The two events are negatively correlated, which also slightly reduces the variance.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunloam.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    split_words,
    window_hashes,
)


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text shorter than ``words_per_shingle`` yields one shingle; a text with no words yields none.
    """
    words, text_offsets = split_words(pc.ascii_lower(texts))
    padding = words_per_shingle - 1
    lengths = np.diff(text_offsets)
    padded = np.insert(words.hashes(), np.repeat(text_offsets[1:], padding), 0)
    counts = np.maximum(lengths - padding, lengths > 0)
    starts = concat_ranges(text_offsets[:-1] + padding * np.arange(len(texts)), counts)
    shingles = window_hashes(padded, words_per_shingle)[starts]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(distinct_mask)
    return Ragged(
        shingles[distinct_indices].view(np.int64),
        np.searchsorted(distinct_indices, offsets),
    )


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters. Every ``rows`` permutations yield a min band and a max band.

    With the defaults, the false negative rate at a similarity of 0.8 is about one in eight million.
    """

    permutations: int = 100
    rows: int = 5

    def __post_init__(self) -> None:
        if min(self.permutations, self.rows) < 1 or self.permutations % self.rows:
            raise ValueError("the permutations must fill whole bands")

    def miss_rate(self, similarity: float) -> float:
        """Return an upper bound on the probability that a pair this similar shares no band."""
        return (1 - similarity**self.rows) ** (2 * self.permutations // self.rows)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return a signature matrix with one column per non-empty set: minima, then maxima."""
        starts = sets.bounds[:-1][sets.lengths > 0]
        items = sets.values.astype(np.uint32)
        permuted = np.empty_like(items)
        extrema = np.empty((2, self.permutations, len(starts)), np.uint32)
        # The items are already hashed, so multiplying by an odd number is an adequate permutation.
        seeds = np.arange(1, self.permutations + 1, dtype=np.uint64)
        multipliers = mix64(mix64(seeds)).astype(np.uint32) | 1
        for i, multiplier in enumerate(multipliers):
            np.multiply(items, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        return extrema.reshape(2 * self.permutations, len(starts))

    def buckets(self, sets: Ragged) -> Ragged:
        """Return one bucket hash per band for each set. Empty sets have no buckets."""
        num_bands = 2 * self.permutations // self.rows
        signatures = self.signatures(sets)
        keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))[:, None]
        for row in range(self.rows):
            keys = mix64(keys + signatures[row :: self.rows])
        return Ragged(
            keys.T.ravel().view(np.int64),
            lengths_to_offsets(num_bands * (sets.lengths > 0)),
        )
