"""Parse a web page into a sequence of visible leaf blocks, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that start a new text block. Custom elements (hyphenated tag names) are also treated as blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text content is not parsed as markup, while non-text content is. Neither counts as visible text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each block tag implicitly closes, in addition to <p>. Unlisted block tags close headings.
IMPLIED_END_TAGS = {
    "div": set(),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-comments do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:has|no|with|tag|category)-[\w-]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


class Element(NamedTuple):
    """A DOM element. ``names`` holds the tag followed by dot-prefixed tokens from its class, id and role."""

    tag: str
    names: tuple[str, ...]
    parent: int
    depth: int
    is_silent: bool


class Leaf(NamedTuple):
    """A block's text, element index, link density, and depth of its lowest common ancestor with the previous block."""

    text: str
    element: int
    linked: float
    fork: int


class Page:
    """A parsed page with its ``leaves`` in document order, their ancestor ``elements`` and its ``title``."""

    def __init__(self, html: str):
        self.title = ""
        self.leaves = []
        self.elements = [Element("", (), 0, 0, False)]
        self._current = self._fork = self._linked = 0
        self._runs = []
        self._open = Counter()
        self._in_link = False
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        pos = 0
        after_br = False
        while markup := _MARKUP_PATTERN.search(html, pos):
            text = html[pos : markup.start()]
            self._add_text(text)
            pos, (closing_slash, tag, raw_attrs) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
                if after_br and not text.strip():
                    self._end_block()
            elif closing_slash:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not raw_attrs.endswith("/"):
                start = pos
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                if tag == "title" and not self.title:
                    self.title = " ".join(_unescape_html(html[start:pos]).split())
            elif tag:
                self._start(tag, raw_attrs)
            after_br = tag == "br"
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self.elements[self._current].is_silent:
            self._runs.append(_unescape_html(text) if "&" in text else text)
            self._linked += len(self._runs[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._runs and (text := " ".join("".join(self._runs).split())):
            self.leaves.append(
                Leaf(text, self._current, min(self._linked / len(text), 1), self._fork)
            )
            self._fork, self._in_link = self.elements[self._current].depth, False
        self._runs, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        """Open an element if it is a block or hides its content. Other inline elements are not recorded."""
        attrs = {
            name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_block = tag in BLOCK_TAGS or "-" in tag
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        self._in_link |= tag == "a"
        if is_block:
            self._close_implied(tag)
        # Track an inline element nested in a hidden one with the same tag, or its end tag would close the outer one.
        should_track = (
            is_block
            or (is_hidden or self._open.get(tag))
            and not raw_attrs.endswith("/")
        )
        if not should_track or tag in VOID_TAGS or tag in ("html", "body"):
            return
        parent = self.elements[self._current]
        names = (tag, *_tokenize_attributes(attrs)) if attrs else (tag,)
        self.elements.append(
            Element(
                tag,
                names,
                self._current,
                parent.depth + 1,
                parent.is_silent or is_hidden,
            )
        )
        self._current = len(self.elements) - 1
        self._open[tag] += 1

    def _close_implied(self, block_tag: str) -> None:
        """Close any paragraph, heading or sibling item implicitly ended by ``block_tag``, and flush pending text."""
        while (
            tag := self.elements[self._current].tag
        ) == "p" or tag in IMPLIED_END_TAGS.get(block_tag, HEADING_TAGS):
            self._close(tag)
        if not self.elements[self._current].is_silent:
            self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored."""
        self._in_link &= tag != "a"
        if not self._open.get(tag):
            return
        if not self.elements[self._current].is_silent:
            self._end_block()
        while True:
            element = self.elements[self._current]
            self._open[element.tag] -= 1
            self._current, self._fork = element.parent, min(
                self._fork, element.depth - 1
            )
            if element.tag == tag:
                return


def _tokenize_attributes(attrs: dict[str, str]) -> list[str]:
    attr_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    return [f".{token.lower()}" for token in _NAME_PART_PATTERN.findall(attr_text)]


def _unescape_html(text: str) -> str:
    """Decode character references. Oversized numeric ones become U+FFFD to avoid Python's integer digit limit."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text))
