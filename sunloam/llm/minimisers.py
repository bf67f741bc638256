"""Partition windows by minimiser (their lowest-ranked n-gram) so identical windows are co-located.

Identical windows have the same minimiser under any n-gram ordering, and adjacent windows usually
share one. Frequent n-grams are ranked last so that common phrases do not cause partition skew. They
are estimated from a sample, which affects load balancing but not the results.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from sunloam.llm.arrays import concat_ranges, find_row_indices, run_start_mask
from sunloam.llm.frames import iter_chunks

SAMPLE_FRACTION = 1 / 256
MIN_SAMPLE_COUNT = 3
MAX_FREQUENT_NGRAMS = 1 << 16

_TABLE_SIZE = 1 << 20


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser. Frequent minimisers are negative."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    minimisers: np.ndarray

    def recur_in(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return a mask of non-frequent minimisers that occur at least twice in these n-grams."""
        ranks = (ngram_hashes >> 1).view(np.int64)
        candidates = np.sort(ranks[ranks <= self.minimisers.max(initial=0)])
        return np.isin(self.minimisers, candidates[~run_start_mask(candidates)])


def find_frequent_ngrams(
    texts: DataFrame, hash_ngrams: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return up to ``MAX_FREQUENT_NGRAMS`` frequent n-gram hashes from a sample of ``text``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, "text"):
                ngrams, counts = np.unique(
                    hash_ngrams(chunk["text"]), return_counts=True
                )
                yield pa.record_batch({"gram": ngrams.view(np.int64), "n": counts})

    frequent_ngrams = (
        texts.select("text")
        .sample(SAMPLE_FRACTION, seed=0)
        .mapInArrow(count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= MIN_SAMPLE_COUNT)
        .orderBy(desc("n"), "gram")
        .limit(MAX_FREQUENT_NGRAMS)
    )
    return np.array([row.gram for row in frequent_ngrams.collect()], np.int64).view(
        np.uint64
    )


class MinimiserSplitter:
    """Splits texts into runs of at most ``max_run`` windows, each ``window`` items long."""

    def __init__(
        self, window: int, gram: int, max_run: int, frequent_ngrams: np.ndarray
    ):
        self._window = window
        self._gram = gram
        self._max_run = max_run
        self._is_frequent = np.zeros(_TABLE_SIZE, bool)
        self._is_frequent[frequent_ngrams % _TABLE_SIZE] = True

    def runs(self, ngram_hashes: np.ndarray, offsets: np.ndarray) -> MinimiserRuns:
        """Return the runs of concatenated texts, with starts relative to the whole buffer."""
        minimisers = self._least(ngram_hashes)
        start_limits = offsets[1:] - self._window + 1
        has_window = start_limits > offsets[:-1]
        is_boundary = np.append(run_start_mask(minimisers), True)
        is_boundary[offsets[:-1][has_window]] = is_boundary[
            start_limits[has_window]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = find_row_indices(offsets, boundaries[:-1])
        run_counts = np.where(
            boundaries[:-1] < start_limits[rows],
            -(-np.diff(boundaries) // self._max_run),
            0,
        )
        starts = np.repeat(boundaries[:-1], run_counts) + self._max_run * concat_ranges(
            0, run_counts
        )
        window_counts = np.minimum(
            np.repeat(boundaries[1:], run_counts) - starts, self._max_run
        )
        return MinimiserRuns(
            np.repeat(rows, run_counts),
            starts,
            window_counts,
            minimisers[starts].view(np.int64),
        )

    def _least(self, ngram_hashes: np.ndarray) -> np.ndarray:
        min_ranks = ngram_hashes >> 1
        min_ranks[
            self._is_frequent[ngram_hashes.view(np.int64) & (_TABLE_SIZE - 1)]
        ] |= (1 << 63)
        covered = 1
        ngrams_per_window = self._window - self._gram + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            covered += step
        return min_ranks
