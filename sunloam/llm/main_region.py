"""Select the wrapper fields that contain the article, using statistics across a host's pages.

The main region is the one containing the text that varies between pages. Boilerplate flags derived
from tags and names (``Block.sign``) are only heuristics: a flag is cleared if its block contains
the article, and a hint based on a single word within a name is ignored inside the main region.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile, islice, takewhile
from typing import NamedTuple

from sunloam.llm.html_blocks import (
    ARTICLE_TAGS,
    HEADINGS,
    HIDDEN,
    HINTED,
    PROSE_TAGS,
    TAGGED,
    Block,
)

# A field above this link density is treated as a menu, unless it is prose or a list item.
MAX_LINK_DENSITY = 0.8

# The main region search descends into a container with at least this share of the varying text.
DOMINANT_SHARE = 0.6

# One block dominates another if it has this many times as much text.
_DOMINANCE_RATIO = 4

# Length thresholds for labels (including names and dates) and for stray lines, respectively.
_LABEL_CHARS, _LINE_CHARS = 40, 200

_CONTAINER_TAGS = frozenset("main section div form center table tbody tr td".split())
_LISTING_TAGS = frozenset("ul ol dl table".split())
_RECORD_TAGS = frozenset("div article li".split())
_ARTICLE_PART_TAGS = _LISTING_TAGS | frozenset("h1 h2 h3 figure pre".split())
_COMMENT_THREAD_TAGS = frozenset("div section ol ul".split())


class FieldStats(NamedTuple):
    """Statistics for a field across a host's pages. Lengths are means over pages that have it."""

    varying_chars: float
    constant_chars: float
    link_share: float
    texts_per_page: float

    @property
    def chars(self) -> float:
        return self.varying_chars + self.constant_chars


@dataclass(eq=False)
class _Slot:
    """A field with its index, enclosing tag and statistics."""

    number: int
    tag: str
    facts: FieldStats

    @property
    def is_menu(self) -> bool:
        return self.tag not in PROSE_TAGS and self.facts.link_share > MAX_LINK_DENSITY

    @property
    def chars_per_text(self) -> float:
        return self.facts.chars / self.facts.texts_per_page


def select_article_fields(
    page: Block, field_stats: Sequence[FieldStats]
) -> dict[int, bool]:
    """Map the index of each article field in a page outline to whether to keep constant text."""
    _place_slots(page, iter(enumerate(field_stats)))
    _override_wrapper_flags(page)
    _mark_comment_threads(page, 0)
    if _is_constant_content(page):
        for slot in _slots(page):
            slot.facts = slot.facts._replace(
                varying_chars=slot.facts.chars, constant_chars=0
            )
    region = _find_main_region(page)
    _ignore_hints(region)
    selected = dict(
        _iter_selected_slots(
            region,
            _get_parts_between_prose(region) if region is page else region.children,
        )
    )
    is_constant = _is_constant_content(region)
    # Drop trailing constant headings: they belong to containers that are empty on this page.
    for slot in reversed(list(selected)):
        if is_constant or slot.tag not in HEADINGS or slot.facts.varying_chars:
            break
        del selected[slot]
    if region.tag != "article" and not _contains_tag(region, "h1"):
        selected = dict(_iter_lead_in_slots(page, selected)) | selected
    return {
        slot.number: keep_constants or is_constant or not slot.facts.constant_chars
        for slot, keep_constants in selected.items()
    }


def _place_slots(block: Block, indexed_stats: Iterator[tuple[int, FieldStats]]) -> None:
    for index, child in enumerate(block.children):
        if isinstance(child, Block):
            _place_slots(child, indexed_stats)
        else:
            field_index, stats = next(indexed_stats)
            block.children[index] = _Slot(field_index, block.tag, stats)


def _iter_unflagged_descendants(block: Block) -> Iterator[Block | _Slot]:
    """Yield descendants in document order. Flagged blocks are yielded but not traversed."""
    for child in block.children:
        yield child
        if isinstance(child, Block) and not child.sign:
            yield from _iter_unflagged_descendants(child)


def _slots(block: Block) -> Iterator[_Slot]:
    return (
        node for node in _iter_unflagged_descendants(block) if isinstance(node, _Slot)
    )


def _parts(block: Block, signed: bool = False) -> list[Block]:
    return [
        node
        for node in _iter_unflagged_descendants(block)
        if isinstance(node, Block) and bool(node.sign) == signed
    ]


def _contains_tag(block: Block, *tags: str) -> bool:
    return any(node.tag in tags for node in [block, *_parts(block)])


def _has_varying_text(block: Block, *tags: str) -> bool:
    return any(slot.tag in tags and slot.facts.varying_chars for slot in _slots(block))


def _has_headline_and_body(block: Block) -> bool:
    return _has_varying_text(block, "h1") and _has_varying_text(block, "p")


def _content_weight(block: Block) -> float:
    return sum(slot.facts.varying_chars for slot in _slots(block) if not slot.is_menu)


def _override_wrapper_flags(page: Block) -> None:
    """Some sites put the whole page in a form, or in a box that is named after its sidebar."""

    def iter_flagged_paths(
        block: Block, ancestors: list[Block]
    ) -> Iterator[list[Block]]:
        for part in _parts(block, signed=True):
            if part.sign != HIDDEN:
                yield [*ancestors, part]
                yield from iter_flagged_paths(part, [*ancestors, part])

    unflagged_weight = _content_weight(page)
    has_article = _contains_tag(page, "article")
    has_prose = _has_varying_text(page, "p")
    has_main_content = _has_headline_and_body(page) or _contains_tag(page, "main")

    def contains_article(path: list[Block]) -> bool:
        if _contains_tag(path[-1], "main"):
            return True
        if has_article or any(
            node.sign == TAGGED and node.tag != "form" for node in path
        ):
            return False
        if _contains_tag(path[-1], *ARTICLE_TAGS) and not has_main_content:
            return _DOMINANCE_RATIO * _content_weight(path[-1]) > unflagged_weight
        return not has_prose and _content_weight(path[-1]) > max(
            _DOMINANCE_RATIO * unflagged_weight, _LINE_CHARS
        )

    paths = filter(contains_article, iter_flagged_paths(page, []))
    for part in max(paths, key=lambda path: _content_weight(path[-1]), default=()):
        part.sign = ""


def _mark_comment_threads(block: Block, body_chars: float) -> float:
    """Flag comment threads as hidden and return the updated running count of prose characters.

    ``body_chars`` is the number of prose characters that precede ``block``.
    """
    for index, child in enumerate(block.children):
        if isinstance(child, _Slot):
            chars = child.facts.varying_chars
            body_chars += chars if child.tag == "p" or chars > _LINE_CHARS else 0
        elif body_chars and _is_comment_thread(
            child, body_chars, islice(block.children, index, None)
        ):
            child.sign = HIDDEN
        elif not child.sign:
            body_chars = _mark_comment_threads(child, body_chars)
    return body_chars


def _is_comment_thread(
    container: Block, body_chars: float, following: Iterable[Block | _Slot]
) -> bool:
    """Return whether a container has repeated comment records and no paragraphs of its own.

    A record qualifies if it starts with a short text, such as an author name. It also qualifies if
    it is much shorter than the article body, provided that the body does not continue with a
    heading inside the container or with prose after it.
    """
    child_prose_tags = {part.tag for part in container.children if _is_prose(part)}
    if container.tag not in _COMMENT_THREAD_TAGS or child_prose_tags - HEADINGS:
        return False
    for part in container.children:
        slots = (
            list(_slots(part))
            if isinstance(part, Block) and part.tag in _RECORD_TAGS
            else []
        )
        if (
            slots
            and slots[0].facts.texts_per_page > 1
            and not _contains_tag(part, *_ARTICLE_PART_TAGS)
        ):
            if len(slots) > 1 and slots[0].chars_per_text < _LABEL_CHARS:
                return True
            is_short = (
                part.tag != "li"
                and 2 * sum(slot.chars_per_text for slot in slots) < body_chars
            )
            return (
                is_short and not child_prose_tags and not any(map(_is_prose, following))
            )
    return False


def _is_prose(part: Block | _Slot) -> bool:
    return (
        isinstance(part, Block) and part.tag in PROSE_TAGS and _content_weight(part) > 0
    )


def _is_constant_content(block: Block) -> bool:
    """Return whether little except headings varies, meaning the constant text is the content."""
    body_stats = [
        slot.facts
        for slot in _slots(block)
        if slot.tag not in HEADINGS and not slot.is_menu
    ]
    varying_chars, constant_chars = (
        sum(stats[i] for stats in body_stats) for i in range(2)
    )
    return (
        varying_chars < _LABEL_CHARS
        and constant_chars > _DOMINANCE_RATIO * varying_chars
    )


def _find_main_region(page: Block) -> Block:
    """Return the ``<article>`` with the highest content weight, unless it is a teaser.

    Fall back to the innermost container that holds the main text without excluding any prose.
    """
    region = page
    article = max(
        (node for node in _parts(page) if node.tag == "article"),
        key=_content_weight,
        default=None,
    )
    if article and _is_full_article(article, page):
        return article
    while parts := [
        node for node in region.children if isinstance(node, Block) and not node.sign
    ]:
        weights = {part: _content_weight(part) for part in parts}
        candidate, story = max(parts, key=weights.get), next(
            filter(_has_headline_and_body, parts), None
        )
        if story and all(
            _is_stray_line(node, story) for node in parts if node is not story
        ):
            candidate = story
        elif not weights[candidate] or weights[
            candidate
        ] < DOMINANT_SHARE * _content_weight(region):
            break
        elif region is not page and any(
            _has_varying_text(node, "p") for node in parts[: parts.index(candidate)]
        ):
            break
        sibling_tags = (
            node.tag for node in parts if weights[node] and node is not candidate
        )
        if candidate.tag not in _CONTAINER_TAGS or not PROSE_TAGS.union(
            ["section"]
        ).isdisjoint(sibling_tags):
            break
        region = candidate
    return region


def _is_stray_line(part: Block, story: Block) -> bool:
    """Return whether a sibling of ``story`` is a short line rather than the body after its lead."""
    return _content_weight(part) < min(
        _LINE_CHARS,
        _content_weight(story) if _has_varying_text(part, "p") else _LINE_CHARS,
    )


def _is_full_article(article: Block, page: Block) -> bool:
    """Return whether ``article`` is a full article rather than a teaser.

    An article without a headline is a teaser if the rest of the page has more text. If the page
    has no headline and body of its own, the rest must exceed it by ``_DOMINANCE_RATIO``.
    """
    if not article.children or _contains_tag(article, "h1"):
        return True
    chars = sum(slot.facts.chars for slot in _slots(article))
    return chars * (
        1 if _has_headline_and_body(page) else _DOMINANCE_RATIO
    ) >= _content_weight(page) - _content_weight(article)


def _ignore_hints(region: Block) -> None:
    for part in _iter_unflagged_descendants(region):
        if isinstance(part, Block) and part.sign == HINTED:
            if region.tag != "body" or part.tag in PROSE_TAGS or part.tag == "section":
                part.sign = ""


def _get_parts_between_prose(page: Block) -> list[Block | _Slot]:
    prose_indices = [
        index for index, part in enumerate(page.children) if _is_prose(part)
    ]
    return page.children[prose_indices[0] : prose_indices[-1]] if prose_indices else []


def _iter_lead_in_slots(
    page: Block, selected: Collection[_Slot]
) -> Iterator[tuple[_Slot, bool]]:
    """Yield the varying prose slots from a preceding headline up to the first selected slot."""
    preceding = takewhile(lambda slot: slot not in selected, _slots(page))
    prose_slots = (
        slot
        for slot in preceding
        if slot.tag in PROSE_TAGS and slot.facts.varying_chars
    )
    return (
        (slot, True) for slot in dropwhile(lambda slot: slot.tag != "h1", prose_slots)
    )


def _iter_selected_slots(
    block: Block, article_children: Collection[Block | _Slot], in_listing: bool = False
) -> Iterator[tuple[_Slot, bool]]:
    """Yield each selected slot and whether to keep its constant text.

    The article's lists and tables are kept in full, even if their items are links or constant.
    """
    article_children = set(article_children)
    for child in block.children:
        if isinstance(child, _Slot):
            if in_listing or not child.is_menu:
                yield child, in_listing or child.tag in HEADINGS
        elif not child.sign and child in article_children:
            yield from _iter_selected_slots(
                child, child.children, in_listing or child.tag in _LISTING_TAGS
            )
        elif not child.sign:
            yield from _iter_selected_slots(child, ())
