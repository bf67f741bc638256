"""Wrapper induction: infer a union-free regular expression over tags and text from a site's pages.

The wrapper is initialised from the first page. Each subsequent page is aligned with it, and every
mismatch generalises the wrapper (Crescenzi, Mecca and Merialdo 2001):

- Text that differs at the same position becomes a *slot*.
- Consecutively repeated tags become a repeated group, ``( )+``.
- Tags present on only one side become an optional group, ``( )?``.

Alignment also binds each text node of the page to a wrapper field, so the wrapper matches every
page it was inferred from.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from sunloam.llm.html_blocks import TEXT_TAG, Block, Text

# Maximum number of siblings in a repeating group.
MAX_PERIOD = 4

Labels = tuple[str, ...]


@dataclass(eq=False)
class Field:
    """A text position in the wrapper: a ``constant`` that becomes a slot once its text varies."""

    constant: str | None

    def absorb(self, text: Text) -> list["Binding"]:
        if text.text != self.constant:
            self.constant = None
        return [Binding(self, text)]

    def names(self, _: Text, path: str) -> Iterator[str]:
        yield path

    def fields(self) -> Iterator["Field"]:
        yield self

    def outline(self) -> str:
        return TEXT_TAG

    def __str__(self) -> str:
        return "{slot}" if self.constant is None else repr(self.constant)


@dataclass
class SiblingGroup:
    """A sequence of sibling nodes that is matched, omitted or repeated as a unit."""

    labels: Labels
    members: list["Element | Field"]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        inner = "".join(map(str, self.members))
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


@dataclass
class Element:
    """An HTML element in the wrapper, with the expression that matches its children."""

    tag: str = "body"
    label: str = "body"
    sign: str = ""
    groups: list[SiblingGroup] = field(default_factory=list)
    seen: bool = False

    def absorb(self, block: Block) -> list["Binding"]:
        """Generalise the expression to match ``block`` and return its text bindings in order."""
        runs = self._runs_of(block)
        for labels in dict.fromkeys(run.labels for run in runs if run.labels[1:]):
            self.groups = list(_merge_repeating_groups(self.groups, labels))
        alignment = list(_align_groups(self.groups, runs))
        self.groups, bindings = [], []
        for group, run in alignment:
            group = group or SiblingGroup(
                run.labels,
                list(map(_to_wrapper_node, run.rounds[0])),
                optional=self.seen,
            )
            repetitions = run.rounds if run else ()
            group.optional |= not repetitions
            group.repeated |= len(repetitions) > 1
            self.groups.append(group)
            for nodes in repetitions:
                for member, node in zip(group.members, nodes):
                    bindings += member.absorb(node)
        self.seen = True
        return bindings

    def names(self, block: Block, path: str = "") -> Iterator[str]:
        """Yield the field name of each text node in ``block`` without modifying the expression.

        Nodes missing from the expression are named as an optional group of their parent element,
        so blocks aligned in different tasks get consistent names for that group.
        """
        occurrences = Counter()
        for group, run in _align_groups(self.groups, self._runs_of(block)):
            labels = (group or run).labels
            is_known = group is not None
            occurrences[labels, is_known] += 1
            for nodes in run.rounds if run else ():
                members = group.members if is_known else map(_to_wrapper_node, nodes)
                for index, (member, node) in enumerate(zip(members, nodes)):
                    segment = f"{node.label} {is_known:d} {occurrences[labels, is_known]} {index}"
                    yield from member.names(node, f"{path}/{segment}")

    def fields(self) -> Iterator[Field]:
        """Yield all fields in ``outline`` order."""
        for group in self.groups:
            for member in group.members:
                yield from member.fields()

    def outline(self) -> list:
        """Return the tag structure as nested lists, with each group listed once and no text."""
        children = (
            member.outline() for group in self.groups for member in group.members
        )
        return [self.tag, self.label, self.sign, *children]

    def _runs_of(self, block: Block) -> list["_Run"]:
        return list(
            _split_into_runs(
                block.children,
                [group.labels for group in self.groups if group.labels[1:]],
            )
        )

    def __str__(self) -> str:
        return f"<{self.label}>{''.join(map(str, self.groups))}</{self.tag}>"


class Binding(NamedTuple):
    """A page's text node paired with the wrapper field it maps to."""

    field: Field
    text: Text


def infer_wrapper(pages: Iterable[Block]) -> Element:
    """Infer a wrapper by aligning the pages sequentially."""
    wrapper = Element()
    for page in pages:
        wrapper.absorb(page)
    return wrapper


def outlined(outline: list | str) -> Block | Text:
    """Build a page tree from an outline, with an empty text node for each field."""
    return (
        Text()
        if outline == TEXT_TAG
        else Block(*outline[:3], list(map(outlined, outline[3:])))
    )


class _Run(NamedTuple):
    """Consecutive sibling nodes that form one or more repetitions of a label sequence."""

    labels: Labels
    rounds: list[list[Block | Text]]


def _to_wrapper_node(node: Block | Text) -> Element | Field:
    return (
        Field(node.text)
        if isinstance(node, Text)
        else Element(node.tag, node.label, node.sign)
    )


def _split_into_runs(
    nodes: list[Block | Text], known_patterns: list[Labels]
) -> Iterator[_Run]:
    """Split siblings into runs, preferring a known pattern over the shortest repeating one."""
    labels, pos = tuple(node.label for node in nodes), 0
    while pos < len(nodes):
        candidates = [labels[pos : pos + size] for size in range(1, MAX_PERIOD + 1)]
        repeating = (
            seq
            for seq in candidates
            if labels[pos + len(seq) : pos + 2 * len(seq)] == seq
        )
        pattern = next(
            (seq for seq in candidates if seq in known_patterns), None
        ) or next(repeating, candidates[0])
        repetitions = []
        while labels[pos : pos + len(pattern)] == pattern:
            repetitions.append(nodes[pos : pos + len(pattern)])
            pos += len(pattern)
        yield _Run(pattern, repetitions)


def _merge_repeating_groups(
    groups: list[SiblingGroup], labels: Labels
) -> Iterator[SiblingGroup]:
    """Merge adjacent single-node groups that match the repeating pattern ``labels``."""
    pos = 0
    unmerged_pattern = [((label,), False) for label in labels]
    while pos < len(groups):
        window = groups[pos : pos + len(labels)]
        if [
            (group.labels, group.repeated or group.optional) for group in window
        ] == unmerged_pattern:
            yield SiblingGroup(labels, [group.members[0] for group in window])
            pos += len(labels)
        else:
            yield groups[pos]
            pos += 1


def _align_groups(
    groups: list[SiblingGroup], runs: list[_Run]
) -> Iterator[tuple[SiblingGroup | None, _Run | None]]:
    """Align groups with runs in order, pairing items with ``None`` until the next match."""
    group_start = run_start = 0
    while group_start < len(groups) or run_start < len(runs):
        group_match, run_match = _find_next_match(groups, group_start, runs, run_start)
        yield from ((group, None) for group in groups[group_start:group_match])
        yield from ((None, run) for run in runs[run_start:run_match])
        if group_match < len(groups):
            yield groups[group_match], runs[run_match]
        group_start, run_start = group_match + 1, run_match + 1


def _find_next_match(
    groups: list[SiblingGroup], group_start: int, runs: list[_Run], run_start: int
) -> tuple[int, int]:
    """Return the indexes of the next matching group and run, or the list lengths if none match.

    Both lists are scanned in lockstep, so the cost is proportional to the number of items skipped.
    """
    seen_groups, seen_runs = {}, {}
    for offset in range(max(len(groups) - group_start, len(runs) - run_start)):
        for items, pos, seen in (
            (groups, group_start + offset, seen_groups),
            (runs, run_start + offset, seen_runs),
        ):
            if pos < len(items):
                labels = items[pos].labels
                seen.setdefault(labels, pos)
                if labels in seen_groups and labels in seen_runs:
                    return seen_groups[labels], seen_runs[labels]
    return len(groups), len(runs)
