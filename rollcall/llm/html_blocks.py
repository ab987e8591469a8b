"""Parse a web page into visible text blocks, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories: void elements, elements whose content is not rendered as text, and
# block-level elements, which end a text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes (besides <p>) when their end tags are omitted.
_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# int() rejects strings with thousands of digits. Keep eight, which already exceeds the maximum code point.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A DOM node. ``box`` is the nearest block-level ancestor or the node itself; counts cover the whole subtree."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    unshown: bool = False
    in_link: bool = False
    in_aside: bool = False
    n_chars: int = 0
    n_articles: int = 0
    holds_title: bool = False
    holds_main: bool = False


@dataclass
class Block:
    """A run of whitespace-normalized text, with its smallest enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


def parse_page(
    html: str, is_aside: Callable[[Element], bool]
) -> tuple[list[Element], list[Block]]:
    """Return all elements, parents first, and the text blocks in document order. Any string is accepted as HTML.

    Inline elements matching ``is_aside`` are excluded from the surrounding block.
    """
    parser = _BlockParser(is_aside)
    # The trailing newline flushes buffered text. An unterminated tag or comment is ignored, as in a browser.
    parser.feed(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", html) + "\n")
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_articles += element.n_articles + (element.tag == "article")
        element.parent.holds_title |= element.holds_title or element.tag == "h1"
        element.parent.holds_main |= element.holds_main or element.tag == "main"
    return parser.elements, parser.blocks


def common_ancestor(first: Element, second: Element) -> Element:
    while first is not second:
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
    return first


class _BlockParser(HTMLParser):
    def __init__(self, is_aside: Callable[[Element], bool]) -> None:
        super().__init__()
        self._is_aside = is_aside
        self._current = Element("", {})
        self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._around: Element | None = None
        # The innermost element that has stayed open since the block's first text.
        self._still_open: Element | None = None
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._current.unshown:
            if tag in _BLOCK_LEVEL_TAGS or tag == "br":
                self.end_block()
            while tag in _BLOCK_LEVEL_TAGS and self._current.box.tag in (
                "p",
                *_CLOSED_BY.get(tag, ()),
            ):
                self._close(self._current.box.tag)
        elif tag == self._current.tag and (tag == "p" or tag in _CLOSED_BY):
            self._close(tag)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._current, dict(attrs)
        element = Element(tag, attributes, parent, parent.box, parent.depth + 1)
        element.unshown = (
            parent.unshown or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        element.in_link = parent.in_link or tag == "a" and "href" in attributes
        if tag in _BLOCK_LEVEL_TAGS:
            element.box = element
        else:
            element.in_aside = parent.in_aside or self._is_aside(element)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            closed = self._close(tag)
            if tag in _BLOCK_LEVEL_TAGS and not closed.unshown:
                self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.unshown or element.in_aside:
            return
        self._pieces.append(data)
        if n_chars := len(data.strip()):
            element.n_chars += n_chars
            self._link_chars += n_chars * element.in_link
            self._around = self._still_open = self._still_open or element

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. The base class raises an error for most forms."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._around:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._around, min(self._link_chars / len(text), 1.0))
            )
        self._pieces, self._around, self._still_open, self._link_chars = (
            [],
            None,
            None,
            0,
        )

    def _close(self, tag: str) -> Element:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed is self._still_open:
                self._still_open = closed.parent
            if closed.tag == tag:
                return closed


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
