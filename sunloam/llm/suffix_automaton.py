"""A generalised suffix automaton that accepts every substring of a set of token sequences.

It has at most two states per token (Blumer et al., "The smallest automaton recognizing the
subwords of a text", 1985). Streaming a text through it yields the matching statistics: for each
token, the length of the longest substring ending there that also occurs in one of the sequences.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over token sequences. Token ids must be contiguous and start at 0."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        self._prefix_ends = defaultdict(list)
        for seq_id, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                self._prefix_ends[state].append((seq_id, end))
        self._linked_from = defaultdict(list)
        for state, link in enumerate(self._link):
            self._linked_from[link].append(state)
        self._occurrences: dict[int, dict[int, tuple[int, list[int]]]] = {ROOT: {}}

        root_edges = self._edges[ROOT]
        # The last entry maps the out-of-vocabulary token (-1) to the root.
        self._after_one = np.array([*map(root_edges.get, range(len(root_edges))), ROOT])
        self._pairs = np.array(
            [
                self._pair(token, next_token)
                for token, state in root_edges.items()
                for next_token in self._edges[state]
            ]
        )

    def __len__(self) -> int:
        return len(self._edges)

    def matching_statistics(
        self, tokens: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each token.

        Unknown tokens are -1, and matches never cross the boundaries in ``text_starts``. Most
        tokens do not complete a bigram found in any sequence, so they match at most themselves.
        Those take a vectorised fast path, and only the rest are stepped through the automaton.
        """
        lengths = (tokens >= 0).astype(np.int64)
        states = self._after_one[tokens]
        bigram_ends = np.flatnonzero(lengths[1:] & lengths[:-1]) + 1
        bigram_ends = bigram_ends[
            np.isin(
                self._pair(tokens[bigram_ends - 1], tokens[bigram_ends]), self._pairs
            )
        ]
        bigram_ends = bigram_ends[~np.isin(bigram_ends, text_starts)]
        edges = self._edges
        link = self._link
        max_length = self._longest
        steps = zip(
            bigram_ends.tolist(),
            tokens[bigram_ends].tolist(),
            states[bigram_ends - 1].tolist(),
        )
        matches, prev_pos = [], -1
        for pos, token, prev_token_state in steps:
            if pos != prev_pos + 1:
                length, state = 1, prev_token_state
            while token not in edges[state]:
                state = link[state]
                length = max_length[state]
            length = length + 1
            state = edges[state][token]
            prev_pos = pos
            matches.append((length, state))
        lengths[bigram_ends], states[bigram_ends] = (
            np.array(matches, np.int64).reshape(-1, 2).T
        )
        return lengths, states

    def occurrences(self, state: int) -> dict[int, tuple[int, list[int]]]:
        """Map each sequence to the length and end positions of its longest match for ``state``.

        That match is the longest suffix of the state's substrings that occurs in the sequence. For
        a query match in this state, the overlap with the sequence is the minimum of both lengths.
        """
        uncached = []
        while state not in self._occurrences:
            uncached.append(state)
            state = self._link[state]
        matches = self._occurrences[state]
        for state in reversed(uncached):
            state_matches = {
                seq_id: (self._longest[state], ends)
                for seq_id, ends in self._ends(state)
            }
            matches = self._occurrences[state] = matches | state_matches
        return matches

    def _ends(self, state: int) -> list[tuple[int, list[int]]]:
        ends, stack = defaultdict(list), [state]
        while stack:
            state = stack.pop()
            stack += self._linked_from.get(state, ())
            for seq_id, end in self._prefix_ends.get(state, ()):
                ends[seq_id].append(end)
        return [(seq_id, sorted(positions)) for seq_id, positions in ends.items()]

    def _pair(
        self, first: np.ndarray | int, second: np.ndarray | int
    ) -> np.ndarray | int:
        return first * np.int64(len(self._after_one)) + second

    def _extend(self, last: int, token: int) -> int:
        """Append ``token`` to the longest substring of ``last`` and return the resulting state."""
        if token in self._edges[last]:
            return self._solid_target(last, token)
        new_state = self._add_state(self._longest[last] + 1, ROOT, {})
        state = last
        while state >= 0 and token not in self._edges[state]:
            self._edges[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return an edge's target, cloning it if it has longer substrings than the edge produces."""
        target = self._edges[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._edges[target]))
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(token) == target:
            self._edges[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, max_length: int, link: int, edges: dict[int, int]) -> int:
        self._longest.append(max_length)
        self._link.append(link)
        self._edges.append(edges)
        return len(self._edges) - 1
