"""Parse an HTML page into lines of visible text using the standard library's event-based parser.

Each line holds the text of one block, regardless of line wrapping in the source. Malformed markup is handled much as a
browser would handle it, and parsing time is linear in the page size.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from tallyhouse.llm.html_text import BLOCK_TAGS

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Line-breaking elements, void elements (no end tag), and elements whose text is not rendered as prose.
_LINE_BREAK_TAGS = frozenset(
    [*BLOCK_TAGS, "caption", "center", "details", "dialog", "menu", "summary"]
) - {"option", "title"}
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects integer strings with thousands of digits, and such references are not valid code points anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    name: str
    parent: Element | None
    first: int
    end: int = 0
    attributes: dict[str, str | None] = field(default_factory=dict)

    def holds(self, line_idx: int) -> bool:
        """Check whether this element contains the given line, at any nesting depth."""
        return self.first <= line_idx < self.end


class Line(NamedTuple):
    """A line of whitespace-normalized text, with its link character count and tag count since the previous line."""

    text: str
    linked: int
    tags: int
    element: Element


class Outline(NamedTuple):
    """A page's title, lines and block elements, in document order. The first element is the root."""

    title: str
    lines: list[Line]
    elements: list[Element]


def parse_outline(html: str) -> Outline:
    """Parse HTML into an outline, dropping unterminated tags, comments and scripts."""
    reader = _LineReader()
    reader.feed(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", html) + "\n")
    return reader.finish()


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._block = Element("body", None, 0)
        self._elements, self._lines = [self._block], []
        # Stack of (tag, role) for open elements that affect text handling. Roles: "block", "link", "title", "silent".
        self._open: list[tuple[str, str]] = []
        self._open_names = Counter()
        self._open_roles = Counter()
        self._title = []
        self._parts = []
        self._linked = 0
        self._tags = 0

    def finish(self) -> Outline:
        while self._open:
            self._close()
        self._end_line()
        self._block.end = len(self._lines)
        return Outline(
            " ".join("".join(self._title).split()), self._lines, self._elements
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a" and self._open and self._open[-1][1] == "link":
            self._close()
        elif tag in _LINE_BREAK_TAGS and not self._open_roles["silent"]:
            self._end_line()
            if tag != "br":
                self._end_implied(tag)
        self._tags += 1
        if tag not in _VOID_TAGS and (
            role := self._role(tag, attributes := dict(attrs))
        ):
            self._open.append((tag, role))
            self._open_names[tag] += 1
            self._open_roles[role] += 1
            if role == "block":
                self._block = Element(
                    tag, self._block, len(self._lines), attributes=attributes
                )
                self._elements.append(self._block)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_names[tag]:
            while self._close() != tag:
                pass
        elif tag == "p" and not self._open_roles["silent"]:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open_roles["silent"]:
            return
        (self._title if self._open_roles["title"] else self._parts).append(data)
        if self._open_roles["link"]:
            self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat marked sections as comments, as browsers do. The standard library parser fails on most of them."""
        return self.parse_bogus_comment(start, report)

    def _role(self, tag: str, attributes: dict[str, str | None]) -> str | None:
        if tag in ("html", "body"):
            return None
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        if is_hidden or tag in _NON_TEXT_TAGS or self._open_roles["silent"]:
            return "silent"
        if tag in _LINE_BREAK_TAGS:
            return "block"
        return (
            "title"
            if tag == "title"
            else "link" if tag == "a" and "href" in attributes else None
        )

    def _end_implied(self, tag: str) -> None:
        while (
            self._block.name == "p"
            or self._block.name in _IMPLIED_END_TAGS.get(tag, ())
            or self._open_roles["title"]
        ):
            self._close()

    def _close(self) -> str:
        tag, role = self._open.pop()
        self._open_names[tag] -= 1
        self._open_roles[role] -= 1
        if role == "block":
            self._end_line()
            self._block.end, self._block = len(self._lines), self._block.parent
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._lines.append(
                Line(text, min(self._linked, len(text)), self._tags, self._block)
            )
            self._tags = 0
        self._parts, self._linked = [], 0
