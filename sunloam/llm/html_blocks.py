"""Parse possibly malformed HTML into a well-nested tree of block elements and text.

Inline markup is flattened into the surrounding text. Scripts, styles, comments, controls, icons and
inline adverts are skipped without splitting the surrounding text. Blocks that look like
boilerplate, such as menus or sidebars, are kept and given a boilerplate marker (``sign``).
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
ARTICLE_TAGS = frozenset("main article h1".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "main article section div center address hgroup figure figcaption details summary fieldset "
        "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
    )
)

# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TAGS = frozenset("script style title textarea iframe".split())

# Elements that can appear inline, but whose content is not part of the surrounding text.
EMBEDDED_TAGS = frozenset(
    "button select svg noscript template video audio canvas object".split()
)

# Elements that have neither content nor an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Document-level elements, whose attributes are ignored.
PAGE_TAGS = frozenset("html head body".split())

# Keywords in a class, id or role that indicate adverts, and boilerplate in general.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer "
    "contentinfo sidebar complementary related cookie cookies consent notice alert popup modal "
    "newsletter subscribe share social comment comments replies responses".split()
)

# Words that only describe an element's position or form, as in "cookie-bar" or "related-posts".
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container content entry form global inline inner "
    "item left links list main media page post posts primary right section signup site slot "
    "stories top unit widget wrap wrapper".split()
)

# Boilerplate markers: partial name match, full name match, boilerplate tag, and hidden element.
HINTED = "~"
NAMED = "!"
TAGGED = "!!"
HIDDEN = "!!!"

# Maps each start tag to the open elements that it implicitly closes.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Default nesting limit. Deeper elements still separate text blocks, but add no nesting level.
MAX_DEPTH = 100

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_END_TAG_RES = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_DISPLAY_NONE_RE = re.compile(r"display\s*+:\s*+none")

# Modifiers such as "has-sidebar" or "comments-open" only describe an element, so are not split.
_NAME_WORD_RE = re.compile(
    r"(?:has|no|with|tag|category)-\S*|[a-z]++(?:-(?:open|free|enabled|disabled)\b)?"
)


TEXT_TAG = "#text"


class Text(NamedTuple):
    """The whitespace-normalized text of a block and the number of its characters inside links."""

    text: str = ""
    link_chars: int = 0
    label: str = TEXT_TAG


@dataclass(eq=False)
class Block:
    """A block element and its children.

    ``label`` combines the tag, the first class, id or role word, and the boilerplate marker
    ``sign``. A bare ``div`` is not distinctive, so its label also includes its first child's tag.
    """

    tag: str
    label: str
    sign: str = ""
    children: list["Block | Text"] = field(default_factory=list)

    def add(self, child: "Block | Text") -> None:
        if self.label == "div":
            self.label = f"div>{getattr(child, 'tag', TEXT_TAG)}"
        self.children.append(child)


class _OpenElement(NamedTuple):
    tag: str
    block: Block


class _SkippedElement(NamedTuple):
    """An inline element being skipped, with counts of the tags open in it, including its own."""

    tag: str
    open_tags: Counter[str]


def read_blocks(page: str, max_depth: int = MAX_DEPTH) -> Block:
    """Parse a page into its root block, inferring missing end tags and ignoring unmatched ones."""
    parser, position = _BlockParser(max_depth), 0
    while markup := _MARKUP_RE.search(page, position):
        parser.text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in RAW_TAGS:
            position = _RAW_END_TAG_RES[tag].search(page, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.text(page[position:])
    parser.end_text()
    return parser.root


class _BlockParser:
    def __init__(self, max_depth: int) -> None:
        self.root = Block("body", "body")
        self._max_depth = max_depth
        self._open = [_OpenElement("body", self.root)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._skipped: _SkippedElement | None = None

    def text(self, raw_text: str) -> None:
        if raw_text and not self._skipped:
            self._pieces.append(_unescape_html(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if (
            self._skipped
            and self._skipped.tag not in EMBEDDED_TAGS
            and self._ends_block(tag)
        ):
            self._skipped = None
        if self._skipped:
            self._skipped.open_tags[tag] += _has_content(tag, attributes)
        elif tag in BLOCK_TAGS:
            self.end_text()
            while self._ends_block(tag):
                self._pop()
            self._push(tag, attributes)
        elif _has_content(tag, attributes) and _should_skip_inline(tag, attributes):
            self._skipped = _SkippedElement(tag, Counter([tag]))
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_text()

    def end(self, tag: str) -> None:
        if self._skipped and self._skips_end(tag):
            return
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        if tag in BLOCK_TAGS:
            self.end_text()
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].block.add(Text(text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def _ends_block(self, tag: str) -> bool:
        """Return whether a start tag implicitly closes the innermost open block."""
        current_tag = self._open[-1].tag
        return tag in BLOCK_TAGS and (
            current_tag == "p" or current_tag in _IMPLICIT_END_TAGS.get(tag, ())
        )

    def _skips_end(self, tag: str) -> bool:
        """Update the skip state and return whether to skip an end tag. Ancestors' are not skipped."""
        skipped_tag, open_tags = self._skipped
        closes_ancestor = not open_tags[tag] and self._open_tags[tag] > 0
        open_tags[tag] = max(open_tags[tag] - 1, 0)
        if closes_ancestor or not open_tags[skipped_tag]:
            self._skipped = None
        return not closes_ancestor

    def _push(self, tag: str, attributes: str) -> None:
        words, marker = _parse_attribute_hints(attributes)
        # A heading's id is usually generated from its text, so it is only a weak signal.
        if tag in HEADINGS and marker == NAMED and "class" not in attributes:
            marker = HINTED
        if tag in BOILERPLATE_TAGS and marker != HIDDEN:
            marker = TAGGED
        if (
            marker != HIDDEN
            and self._open_tags["article"]
            and _is_only_header(tag, words)
        ):
            marker = ""
        block = parent = self._open[-1].block
        if len(self._open) < self._max_depth or (marker and not parent.sign):
            block = Block(tag, ".".join([tag, *words[:1]]) + marker, marker)
            parent.add(block)
        self._open.append(_OpenElement(tag, block))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _parse_attribute_hints(attributes: str) -> tuple[list[str], str]:
    """Return the words in an element's class, id and role, and its attribute-based marker."""
    if not attributes:
        return [], ""
    attribute_map = dict(_ATTRIBUTE_RE.findall(attributes.lower()))
    names = " ".join(attribute_map.get(key, "") for key in ("class", "id", "role"))
    words = _NAME_WORD_RE.findall(names)
    if "hidden" in attribute_map or _DISPLAY_NONE_RE.search(
        attribute_map.get("style", "")
    ):
        return words, HIDDEN
    if BOILERPLATE_WORDS.isdisjoint(words):
        return words, ""
    keyword_sets = (
        set(_NAME_WORD_RE.findall(name)) - LAYOUT_WORDS for name in names.split()
    )
    return words, (
        NAMED
        if any(keywords and keywords <= BOILERPLATE_WORDS for keywords in keyword_sets)
        else HINTED
    )


def _is_only_header(tag: str, words: list[str]) -> bool:
    return BOILERPLATE_WORDS.intersection(words) | (BOILERPLATE_TAGS & {tag}) == {
        "header"
    }


def _has_content(tag: str, attributes: str) -> bool:
    return tag not in VOID_TAGS and not attributes.endswith("/")


def _should_skip_inline(tag: str, attributes: str) -> bool:
    """Return whether an inline element is embedded, hidden or an advert."""
    words, marker = _parse_attribute_hints("" if tag in PAGE_TAGS else attributes)
    return (
        tag in EMBEDDED_TAGS or marker == HIDDEN or not ADVERT_WORDS.isdisjoint(words)
    )


def _unescape_html(raw_text: str) -> str:
    """Decode character references, treating very long numbers (which ``int`` rejects) as invalid."""
    return (
        html.unescape(re.sub(r"&#\d{100,}", "&#0", raw_text))
        if "&" in raw_text
        else raw_text
    )
