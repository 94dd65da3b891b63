"""Extract the visible text, title, meta tags and links of an HTML page in linear time, tolerating malformed markup."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that begin a new line of text.
BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr li main nav ol option p pre section table td th title tr ul"
).split()

_TAG_BODY_PATTERN = r"""(?:[^<>="']++|=\s*+"[^"]*+"|=\s*+'[^']*+'|[="'])*+"""
_NON_RENDERED_PATTERN = (
    r"!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
)
# Unterminated tags also match and are restored as text, so no part of the input is scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"<(?:{_NON_RENDERED_PATTERN}|(/?[A-Za-z][^\s/<>]*+|[!?])({_TAG_BODY_PATTERN})(>?))",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s="'/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LINE_BREAK_TAGS = frozenset(prefix + tag for tag in BLOCK_TAGS for prefix in ("", "/"))
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}


class Page(NamedTuple):
    """A parsed page. Each link has a ``path`` such as ``A@/href``, an unresolved ``url`` and, for anchors, ``text``."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> Page:
    """Parse HTML: drop comments, scripts and styles, decode entities, and emit each block as a single-spaced line."""
    leading_text, *tokens = _MARKUP_PATTERN.split(html)
    lines = [[leading_text]]
    title = None
    metas = []
    links = []
    anchor_parts = None
    for tag, attributes, tag_end, text in zip(
        *(tokens[offset::5] for offset in range(1, 5))
    ):
        if tag and not tag_end:
            text = f"<{tag}{attributes}{text}"
        tag = tag_end and tag.lower()
        if tag in _LINE_BREAK_TAGS:
            lines.append([])
        lines[-1].append(text)
        if tag in ("a", "/a") or tag in _LINE_BREAK_TAGS:
            anchor_parts = None
        if tag == "title" and title is None:
            title = _normalise_text([text])
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
            if tag == "a":
                anchor_parts = links[-1]["text"] = []
        if anchor_parts is not None:
            anchor_parts.append(text)
    for link in links:
        if "text" in link:
            link["text"] = _normalise_text(link["text"])
    return Page(
        "\n".join(filter(None, map(_normalise_text, lines))), title, metas, links
    )


def _normalise_text(parts: list[str]) -> str:
    return " ".join(unescape("".join(parts)).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(text))
    }
