"""Detect licence names, notices and full texts in documents, tolerating edits and line rewrapping.

All templates are tokenised into a single suffix automaton, so each document is scanned once
regardless of the number of templates. Sufficiently long matches are then chained per template, and
a chain that covers enough of its template is reported as a notice.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, array_union
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sunloam.llm.arrays import (
    lengths_to_offsets,
    build_byte_mask,
    extract_lowercase_runs,
    find_row_indices,
    run_offsets,
)
from sunloam.llm.chaining import Anchor, Chain, find_best_chains
from sunloam.llm.frames import kernel_column, sanitize_text, with_struct_fields
from sunloam.llm.licence_texts import LICENCE_NAMES, TEMPLATES, Template
from sunloam.llm.suffix_automaton import SuffixAutomaton

# Each task builds its own automaton, which takes about 100 bytes per template character.
MAX_TEMPLATE_CHARS = 4_000_000

_WORD_BYTES = build_byte_mask(rb"[0-9a-z\x80-\xff]")
_UTF8_START_BYTES = build_byte_mask(rb"[^\x80-\xbf]")

_SCAN_RESULT_SCHEMA = (
    "mentions array<struct<label string, start long>>,"
    "notices array<struct<label string, template string, start long, end long, coverage double,"
    " template_spans array<struct<start long, end long>>, start_char long, end_char long>>,"
    "score double"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text against a template.

    A match must span at least ``min_words`` words, or the whole template if it is shorter. Up to
    ``max_gap`` words may be inserted, deleted or substituted between two matches, and a chain of
    matches must cover at least ``min_coverage`` of the template's words.
    """

    min_words: int = 3
    max_gap: int = 20
    min_coverage: float = 0.8

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.max_gap < 0 or not 0 < self.min_coverage <= 1:
            raise ValueError(f"{self} is out of range")


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    names: Mapping[str, str] = LICENCE_NAMES,
    match_config: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score`` columns.

    Words are case-insensitive runs of ASCII letters, digits and non-ASCII characters; word
    positions are zero-based. ``mentions`` lists every occurrence of one of ``names``, with its
    label. ``notices`` lists the spans that match a template, with the template ranges they cover;
    ``start_char`` (inclusive) and ``end_char`` (exclusive) are zero-based code point offsets.
    When notices mostly overlap, the one with the highest count of covered minus missing words is
    kept, and ties go to the earlier template. ``labels`` holds the sorted, distinct labels of both
    lists. ``score`` is the highest template coverage of any chain, even one below the threshold.

    Null or empty text yields no words, empty lists and a score of 0. Rows are scanned
    independently.
    """
    if (
        sum(map(len, [*names, *(template.text for template in templates)]))
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    result_type = to_arrow_type(StructType.fromDDL(_SCAN_RESULT_SCHEMA))
    scan_result = kernel_column(
        lambda: LicenceScanner(templates, names, match_config, result_type).scan,
        f"n_words long, {_SCAN_RESULT_SCHEMA}",
        sanitize_text(text_column),
    )
    labels = array_sort(array_union("mentions.label", "notices.label"))
    return with_struct_fields(docs, scan_result).withColumn("labels", labels)


class LicenceScanner:
    """Per-task scanner whose automaton indexes the templates, followed by the licence names."""

    def __init__(
        self,
        templates: Sequence[Template],
        names: Mapping[str, str],
        match_config: MatchConfig,
        result_type: pa.DataType,
    ) -> None:
        self._templates = templates
        self._matching = match_config
        self._found_type = result_type
        self._name_labels = dict(enumerate(names.values(), start=len(templates)))
        texts = pa.array(
            [*(template.text for template in templates), *names], pa.string()
        )
        words, offsets = extract_lowercase_runs(texts, _WORD_BYTES)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_pylist()
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in pairwise(offsets)]
        )
        self._sizes = np.diff(offsets).tolist()
        self._needed = [
            size if seq_id in self._name_labels else min(size, match_config.min_words)
            for seq_id, size in enumerate(self._sizes)
        ]
        self._shortest = min(filter(None, self._needed), default=1)
        self._long_occurrences: dict[int, list[tuple[int, int, list[int]]]] = {}

    def scan(self, texts: pa.Array) -> pa.Array:
        words, offsets = extract_lowercase_runs(texts, _WORD_BYTES)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        lengths, states = self._automaton.matching_statistics(tokens, offsets)
        positions = np.flatnonzero(lengths >= self._shortest)
        rows = find_row_indices(offsets, positions)
        matches = np.column_stack(
            [positions + 1 - offsets[rows], lengths[positions], states[positions]]
        )
        results = [self._findings([])]
        result_indices = np.zeros(len(texts), np.int64)
        for start, end in pairwise(run_offsets(rows).tolist()):
            result_indices[rows[start]] = len(results)
            results.append(self._findings(matches[start:end].tolist()))
            if notices := results[-1]["notices"]:
                _add_char_offsets(notices, texts[rows[start]].as_buffer().to_pybytes())
        fields = pa.array(results, self._found_type).take(result_indices).flatten()
        field_names = ["n_words", *self._found_type.names]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), *fields], field_names
        )

    def _findings(self, matches: Iterable[Sequence[int]]) -> dict[str, Any]:
        mentions, chains = [], []
        for seq_id, anchors in self._anchors(matches).items():
            if seq_id in self._name_labels:
                mentions += [
                    (anchor.end - anchor.length, self._name_labels[seq_id])
                    for anchor in anchors
                ]
            else:
                chains += [
                    (seq_id, chain)
                    for chain in find_best_chains(anchors, self._matching.max_gap)
                ]
        return {
            "mentions": [
                {"label": label, "start": start} for start, label in sorted(mentions)
            ],
            "notices": self._notices(chains),
            "score": max(
                (chain.covered / self._sizes[seq_id] for seq_id, chain in chains),
                default=0,
            ),
        }

    def _anchors(self, matches: Iterable[Sequence[int]]) -> dict[int, list[Anchor]]:
        """Return each sequence's longest matches that the next word does not extend."""
        lengths_by_seq = defaultdict(dict)
        for end, match_length, state in matches:
            for seq_id, max_length, template_ends in self._occurrences(state):
                length = min(match_length, max_length)
                if length >= self._needed[seq_id]:
                    for template_end in template_ends:
                        lengths_by_seq[seq_id][
                            end - length, template_end - length
                        ] = length
        return {
            seq_id: sorted(
                Anchor(start + size, seq_start + size, size)
                for (start, seq_start), size in lengths.items()
            )
            for seq_id, lengths in lengths_by_seq.items()
        }

    def _occurrences(self, state: int) -> list[tuple[int, int, list[int]]]:
        if state not in self._long_occurrences:
            self._long_occurrences[state] = [
                (seq_id, max_length, ends)
                for seq_id, (max_length, ends) in self._automaton.occurrences(
                    state
                ).items()
                if max_length >= self._needed[seq_id]
            ]
        return self._long_occurrences[state]

    def _notices(self, chains: list[tuple[int, Chain]]) -> list[dict[str, Any]]:
        """Return notices in text order for the chains that meet the coverage threshold.

        A chain is dropped if better-ranked notices already cover more than half of its span.
        """
        candidates = sorted(
            (self._sizes[seq_id] - 2 * chain.covered, seq_id, chain)
            for seq_id, chain in chains
            if chain.covered / self._sizes[seq_id] >= self._matching.min_coverage
        )
        notices, covered_positions = [], set()
        for _, seq_id, chain in candidates:
            span = range(chain.start, chain.end)
            if 2 * len(covered_positions.intersection(span)) <= len(span):
                covered_positions.update(span)
                label, name, _ = self._templates[seq_id]
                coverage = chain.covered / self._sizes[seq_id]
                notices.append(
                    dict(chain._asdict(), label=label, template=name, coverage=coverage)
                )
        return sorted(notices, key=lambda notice: notice["start"])


def _add_char_offsets(notices: Iterable[dict[str, Any]], text: bytes) -> None:
    """Add the code point offsets of each notice's word span, in place."""
    data = np.frombuffer(text.lower(), np.uint8)
    word_boundaries = np.flatnonzero(
        np.diff(_WORD_BYTES.take(data), prepend=False, append=False)
    )
    starts, ends = (
        lengths_to_offsets(_UTF8_START_BYTES.take(data))[word_boundaries]
        .reshape(-1, 2)
        .T
    )
    for notice in notices:
        notice.update(
            start_char=starts[notice["start"]], end_char=ends[notice["end"] - 1]
        )
