"""A lenient HTML parser that extracts the tree of block-level elements and their visible text."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements: their content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Controls and embedded media, whose text is not page content.
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Shorter blocks may just be labels, such as a byline with a date.
MIN_PROSE_CHARS = 50

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``start`` to ``end`` (exclusive).

    ``classes`` includes its role. Fields from ``suspect`` onward are populated during scoring.
    """

    tag: str
    parent: "Element | None"
    classes: str = ""
    id: str = ""
    hidden: bool = False
    start: int = 0
    end: int = 0
    n_links: int = 0
    suspect: bool = False
    names: frozenset[str] = frozenset()
    n_chars: int = 0
    n_linked_chars: int = 0
    n_headline_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.n_linked_chars / max(self.n_chars, 1)

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries.

    ``classes`` comes from the inline element that wraps the entire text, if there is one.
    """

    element: Element
    text: str
    n_linked_chars: int
    classes: str

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        return (
            not self.is_heading
            and len(self.text) - self.n_linked_chars >= MIN_PROSE_CHARS
        )


class Page:
    """A parsed page, with its block-level ``elements`` in pre-order and its text ``blocks``."""

    def __init__(self, markup: str):
        self.elements = [Element("html", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked_chars = 0
        self._in_link = self._after_break = self._has_text = False
        self._wrapper_tag = ""
        self._wrapper_depth = 0
        self._wrapper_classes = ""
        self._hidden_tag, self._hidden_depth, self._hidden_in = "", 0, self._current

        position = 0
        while match := _MARKUP.search(markup, position):
            self._add_text(markup[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["end"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                if not match["attributes"].endswith("/"):
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
                    )
            elif tag:
                self._start(tag, match["attributes"])
        self._add_text(markup[position:])
        self._end_block()
        for element in self._current.lineage():
            element.end = len(self.blocks)

    def _add_text(self, text: str) -> None:
        if text and not self._hidden_depth and not self._current.hidden:
            if "&" in text:
                text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self._parts.append(text)
            if not text.isspace():
                self._after_break, self._has_text = False, True
                if not self._wrapper_depth:
                    self._wrapper_classes = ""
            if self._in_link:
                self._n_linked_chars += sum(map(len, text.split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Block(
                self._current, text, self._n_linked_chars, self._wrapper_classes
            )
            self.blocks.append(block)
        self._parts, self._n_linked_chars, self._after_break, self._has_text = (
            [],
            0,
            False,
            False,
        )
        self._wrapper_depth, self._wrapper_classes = 0, ""

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            classes, element_id, invisible = _parse_attributes(attributes)
            hidden = (invisible or tag in _IGNORED_TAGS) and tag not in (
                "html",
                "body",
                "main",
            )
            if tag in _BLOCK_TAGS:
                self._start_block(tag, classes, element_id, hidden)
            elif not attributes.endswith("/") or tag == "a":
                self._start_inline(tag, classes, hidden)

    def _start_inline(self, tag: str, classes: str, hidden: bool) -> None:
        if self._hidden_depth:
            self._hidden_depth += tag == self._hidden_tag
        elif hidden:
            self._hidden_tag, self._hidden_depth, self._hidden_in = (
                tag,
                1,
                self._current,
            )
        else:
            if self._wrapper_depth:
                self._wrapper_depth += tag == self._wrapper_tag
            elif classes and not self._has_text:
                self._wrapper_tag, self._wrapper_depth, self._wrapper_classes = (
                    tag,
                    1,
                    classes,
                )
            if tag == "a":
                self._in_link = True
                self._current.n_links += 1

    def _start_block(
        self, tag: str, classes: str, element_id: str, hidden: bool
    ) -> None:
        self._end_block()
        tags_to_close = ("p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, ()))
        while self._current.tag in tags_to_close:
            self._close_current()
        hidden |= self._current.hidden
        self._current = Element(
            tag, self._current, classes, element_id, hidden, len(self.blocks)
        )
        self.elements.append(self._current)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._hidden_depth and tag == self._hidden_tag:
            self._hidden_depth -= 1
            return
        if self._wrapper_depth and tag == self._wrapper_tag:
            self._wrapper_depth -= 1
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS and (self._n_open[tag] or tag == "p"):
            self._end_block()
            while self._n_open[tag] and self._close_current() != tag:
                continue

    def _close_current(self) -> str:
        closed, self._current = self._current, self._current.parent
        closed.end = len(self.blocks)
        self._n_open[closed.tag] -= 1
        self._in_link &= not closed.n_links
        if closed is self._hidden_in:
            self._hidden_depth = 0
        return closed.tag


def _parse_attributes(attributes: str) -> tuple[str, str, bool]:
    """Return an element's classes (with itemprop and role), its id, and whether it is invisible."""
    if not attributes:
        return "", "", False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = " ".join(
        values[name] for name in ("class", "itemprop", "role") if name in values
    )
    invisible = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(values.get("style", "")))
    )
    return classes, values.get("id", ""), invisible
