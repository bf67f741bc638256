"""Chain exact matches between a text and a template into spans that tolerate small edits."""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple


class Anchor(NamedTuple):
    """An exact match of ``length`` words, with exclusive ends ``end`` and ``template_end``."""

    end: int
    template_end: int
    length: int


class Chain(NamedTuple):
    """A text span and the ordered template spans covered by its anchors."""

    start: int
    end: int
    template_spans: list[tuple[int, int]]

    @property
    def covered(self) -> int:
        return sum(end - start for start, end in self.template_spans)


def find_best_chains(anchors: Sequence[Anchor], max_gap: int) -> list[Chain]:
    """Return the chain with the highest template coverage for each starting anchor.

    ``anchors`` must be sorted. Consecutive anchors in a chain advance in both the text and the
    template, skipping at most ``max_gap`` words in either. Overlapping words are counted once.
    """
    ends = [anchor.end for anchor in anchors]
    coverage = []
    predecessors = []
    chain_starts = []
    best_last = {}
    for i, (end, template_end, length) in enumerate(anchors):
        best_coverage, previous = length, None
        for j in range(bisect_left(ends, end - length - max_gap), i):
            advance = template_end - anchors[j].template_end
            gain = min(length, advance, end - ends[j])
            if (
                gain > 0
                and advance - length <= max_gap
                and coverage[j] + gain > best_coverage
            ):
                best_coverage, previous = coverage[j] + gain, j
        first = i if previous is None else chain_starts[previous]
        coverage.append(best_coverage)
        predecessors.append(previous)
        chain_starts.append(first)
        if first == i or best_coverage > coverage[best_last[first]]:
            best_last[first] = i

    def backtrack(first: int, last: int) -> Chain:
        spans, current = [], last
        while current is not None:
            previous = predecessors[current]
            end = anchors[current].template_end
            gain = coverage[current] - (0 if previous is None else coverage[previous])
            span_end = spans.pop()[1] if spans and spans[-1][0] == end else end
            spans.append((end - gain, span_end))
            current = previous
        return Chain(ends[first] - anchors[first].length, ends[last], spans[::-1])

    return [backtrack(first, last) for first, last in best_last.items()]
