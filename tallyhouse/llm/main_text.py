"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Prose has many characters per tag, while boilerplate has few. Per-line ratios are smoothed with a Gaussian kernel so
short lines are scored in context, then thresholded into two clusters to identify the dense lines.

Ratios alone cannot distinguish an article from a long comment or cookie notice, and they truncate regions that end in
short lines. Text marked up as boilerplate is therefore excluded, and the highest-scoring dense region is expanded to
the boundaries of its containing element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.frames import with_struct_fields
from tallyhouse.llm.page_lines import (
    HEADING_TAGS,
    Element,
    Line,
    Outline,
    parse_outline,
)
from tallyhouse.llm.words import counts_to_offsets, iter_slices

SMOOTHING_LINES = 1.0

# Tags and role/class/id keywords that identify boilerplate and page headers.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager search toolbar "
    "footer contentinfo copyright sidebar complementary widget related recommended share sharing social "
    "cookie cookies consent notice alert dialog modal popup newsletter subscribe signup login "
    "comment comments reply replies discussion".split()
)
HEADER_WORDS = frozenset("banner header masthead".split())
# Prefixes of class names that describe an element's topic or context rather than its purpose.
MODIFIER_CLASS_PREFIXES = ("category-", "tag-", "has-", "with-", "no-")

# Tags that structure prose without forming a separate content region.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Score multipliers for sparse lines and for the region directly below the headline.
_SPARSE_WEIGHT, _HEADLINE_WEIGHT = 0.25, 5
# Comment container tags, minimum length of an article's opening line, and maximum non-link length of a byline.
_ENTRIES = ("article", "div")
_OPENING_CHARS = 100
_BYLINE_CHARS = 30
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(
    pages: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Add or replace ``title`` and ``text`` with the article extracted from the full ``html``.

    The text has one block per line, with whitespace collapsed. Character references are decoded, and ``<br>`` ends a
    line. Null, empty and boilerplate-only pages produce empty strings. All rows and other columns are preserved. Rows
    are processed independently without a shuffle, so duplicates get identical results and empty input gives empty output.
    """
    if smoothing_lines <= 0:
        raise ValueError("smoothing_lines must be positive")

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in (
            batch[row_slice] for batch in batches for row_slice in iter_slices(batch)
        ):
            outlines = (
                parse_outline(html.decode(errors="replace"))
                for html in html_batch.fill_null(b"").to_pylist()
            )
            results = [
                (outline.title, select_main_text(outline, smoothing_lines))
                for outline in outlines
            ]
            yield pa.array(
                results, pa.struct([("title", pa.string()), ("text", pa.string())])
            )

    extracted = arrow_udf(
        extract_batches, "title string, text string"
    ).asNondeterministic()(col("html").cast("binary"))
    return with_struct_fields(pages, extracted, ["title", "text"])


def select_main_text(page: Outline, smoothing_lines: float = SMOOTHING_LINES) -> str:
    """Return the page's headline and the text of its highest-scoring dense region."""
    lines = page.lines
    non_link_lengths = np.array(
        [len(line.text) - line.linked for line in lines], np.int64
    )
    is_candidate, headline_idx = _find_candidate_lines(page, non_link_lengths)
    content_lengths = non_link_lengths * is_candidate
    if not content_lengths.any():
        return ""
    is_dense = find_dense_lines(
        content_lengths / np.maximum([line.tags for line in lines], 1), smoothing_lines
    )
    region = _find_content_region(
        page, content_lengths * np.where(is_dense, 1, _SPARSE_WEIGHT), headline_idx
    )
    selected = {
        i for i in region if is_candidate[i] and _is_prose(lines[i], is_dense[i])
    }
    if headline_idx is not None and headline_idx < region.stop:
        intro = range(headline_idx + 1, region.start)
        selected |= {
            headline_idx,
            *(
                i
                for i in intro
                if content_lengths[i]
                and is_dense[i]
                and lines[i].element.name in _PROSE_TAGS
            ),
        }
    return "\n".join(
        lines[i].text
        for i in _drop_orphan_headings(page, sorted(selected), headline_idx)
    )


def find_dense_lines(
    ratios: np.ndarray, smoothing_lines: float = SMOOTHING_LINES
) -> np.ndarray:
    """Split the smoothed, log-scaled ratios into two clusters and return a mask of the lines in the upper one.

    A zero is appended to anchor the lower cluster, so a page containing only prose is kept in full.
    """
    log_ratios = np.log1p(gaussian_smooth(ratios, smoothing_lines))
    return log_ratios > find_best_threshold(np.append(log_ratios, 0))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter, truncated at three standard deviations and renormalized at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def find_best_threshold(values: np.ndarray) -> float:
    """Find the two-cluster split that minimizes squared error and return the lower cluster's maximum."""
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_counts * (len(sorted_values) - lower_counts)
    )
    return sorted_values[separation.argmax()]


def _find_candidate_lines(
    page: Outline, non_link_lengths: np.ndarray
) -> tuple[np.ndarray, int | None]:
    """Return a mask of candidate content lines based on the markup, and the headline's line index, if any."""
    char_offsets = counts_to_offsets(non_link_lengths)
    matches_title = np.array(
        [
            line.element.name in HEADING_TAGS and _matches_title(page, line)
            for line in page.lines
        ],
        bool,
    )
    landmark_offsets = counts_to_offsets(
        matches_title
        | _inside(page, lambda element: element.name == "h1" or _is_main(element))
    )

    def is_boilerplate(element: Element) -> bool:
        if element.name not in BOILERPLATE_TAGS and BOILERPLATE_WORDS.isdisjoint(
            _get_element_keywords(page, element)
        ):
            return False
        # Avoid false positives such as a page-wide form, an unclosed menu or a "sidebar-layout" wrapper.
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        return not (
            has_most_text
            and landmark_offsets[element.end] > landmark_offsets[element.first]
        )

    def is_header(element: Element) -> bool:
        return element.name == "header" or not HEADER_WORDS.isdisjoint(
            _get_element_keywords(page, element)
        )

    non_boilerplate = ~_inside(page, is_boilerplate)
    in_article = non_boilerplate & _inside(
        page, lambda element: element.name == "article" or _is_main(element)
    )
    is_candidate = non_boilerplate & (in_article | ~_inside(page, is_header))
    headline_idx = _find_headline(
        page, non_boilerplate & (non_link_lengths > 0) | in_article, is_candidate
    )
    has_article = in_article.any() if headline_idx is None else in_article[headline_idx]
    is_candidate = in_article if has_article else is_candidate
    return (
        is_candidate
        & ~_find_comment_and_teaser_lines(
            page, non_link_lengths * is_candidate, headline_idx
        ),
        headline_idx,
    )


def _find_comment_and_teaser_lines(
    page: Outline, content_lengths: np.ndarray, headline_idx: int | None
) -> np.ndarray:
    """Return a mask of lines in unlabeled comments or teasers, regardless of their length.

    These are sibling containers with the same tag and class that follow the article's opening line and each start with
    a link to an author or another page. List items that start with a linked heading are treated as article content.
    """
    after_headline = (
        () if headline_idx is None else range(headline_idx + 1, len(content_lengths))
    )
    opening_idx = next(
        (i for i in after_headline if content_lengths[i] >= _OPENING_CHARS),
        len(content_lengths),
    )

    def has_byline(element: Element) -> bool:
        if (
            element.name not in _ENTRIES
            or not opening_idx < element.first < element.end - 1
        ):
            return False
        line = page.lines[element.first]
        return (
            line.linked > 0
            and len(line.text) - line.linked <= _BYLINE_CHARS
            and line.element.name not in HEADING_TAGS
        )

    group_keys = {
        element: (element.parent, _get_element_signature(element))
        for element in filter(has_byline, page.elements)
    }
    group_sizes = Counter(group_keys.values())
    return _inside(page, lambda element: group_sizes[group_keys.get(element)] > 1)


def _find_headline(
    page: Outline, is_eligible: np.ndarray, is_content: np.ndarray
) -> int | None:
    """Return the index of the heading matching the title, or the first ``h1``, preferring those outside the header."""

    def score_heading(i: int) -> tuple[bool, bool, int, int]:
        matches_title = _matches_title(page, page.lines[i])
        is_h1 = page.lines[i].element.name == "h1"
        return (
            matches_title or (is_h1 and is_content[i]),
            is_content[i],
            matches_title + is_h1,
            -i,
        )

    headings = (
        i
        for i, line in enumerate(page.lines)
        if line.element.name in HEADING_TAGS and is_eligible[i]
    )
    best_idx = max(headings, key=score_heading, default=None)
    return best_idx if best_idx is not None and score_heading(best_idx)[0] else None


def _matches_title(page: Outline, line: Line) -> bool:
    """Check whether a line matches the page title, which may be truncated or include the site name."""
    is_substring = line.text in page.title or page.title in line.text
    return is_substring and 2 * min(len(line.text), len(page.title)) > len(page.title)


def _find_content_region(
    page: Outline, weights: np.ndarray, headline_idx: int | None
) -> range:
    """Return the line range of the highest-scoring container: its enclosing article if any, otherwise its prose span."""
    containers = _find_nearest_ancestors(
        page, lambda element: element.name not in _PROSE_TAGS
    )
    articles = _find_nearest_ancestors(page, _is_article)
    line_containers = [containers[_get_container(line)] for line in page.lines]
    weighted_indices = np.flatnonzero(weights).tolist()
    container_scores = Counter()
    for i in weighted_indices:
        container_scores[line_containers[i]] += weights[i]
    if headline_idx is not None and (
        opening_idx := next((i for i in weighted_indices if i > headline_idx), None)
    ):
        container_scores[line_containers[opening_idx]] *= _HEADLINE_WEIGHT
    best_container = max(container_scores, key=container_scores.get)
    if article := articles[best_container]:
        return range(article.first, article.end)

    # An article may span several containers with the same signature, separated by ads.
    can_merge = best_container.name == "section" or best_container.attributes.get(
        "class"
    )
    content_indices = [
        i
        for i in weighted_indices
        if line_containers[i] is best_container
        or can_merge
        and _get_element_signature(line_containers[i], 2)
        == _get_element_signature(best_container, 2)
    ]
    signature_scores = Counter()
    for i in content_indices:
        signature_scores[_get_element_signature(page.lines[i].element)] += weights[i]
    dominant_signature = max(signature_scores, key=signature_scores.get)
    prose_indices = [
        i
        for i in content_indices
        if page.lines[i].element.name in _PROSE_TAGS
        or _get_element_signature(page.lines[i].element) == dominant_signature
    ]
    table_indices = (
        i
        for i in weighted_indices
        if line_containers[i].name == "tr" and best_container.holds(i)
    )
    start = (
        headline_idx
        if headline_idx is not None
        and prose_indices[0] < headline_idx <= prose_indices[-1]
        else prose_indices[0]
    )
    return range(start, max([prose_indices[-1], *table_indices]) + 1)


def _is_prose(line: Line, is_dense: bool) -> bool:
    """Check link density to exclude link lists, even within an article. Dense regions allow a higher link density."""
    return (
        line.linked <= len(line.text) * (0.8 if is_dense else 0.5)
        or line.element.name in HEADING_TAGS
    )


def _drop_orphan_headings(
    page: Outline, line_indices: Sequence[int], headline_idx: int | None
) -> Iterator[int]:
    """Drop headings that are the only remaining content of their parent, such as the heading of a removed link list."""
    for i, next_idx in zip(line_indices, [*line_indices[1:], len(page.lines)]):
        element = page.lines[i].element
        parent = (
            element.parent
            if element.name in HEADING_TAGS and i != headline_idx
            else None
        )
        if parent is None or not (
            parent.first == i and element.end < parent.end <= next_idx
        ):
            yield i


def _get_container(line: Line) -> Element:
    """Return a line's container, treating any single-line block except ``article`` as a paragraph of its parent."""
    element = line.element
    is_paragraph = (
        element.parent and element.end - element.first == 1 and not _is_article(element)
    )
    return element.parent if is_paragraph else element


def _find_nearest_ancestors(
    page: Outline, predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its nearest non-empty ancestor matching ``predicate``, including the element itself."""
    ancestors = {}
    for element in page.elements:
        ancestors[element] = (
            element
            if element.first < element.end and predicate(element)
            else ancestors.get(element.parent)
        )
    return ancestors


def _inside(page: Outline, predicate: Callable[[Element], bool]) -> np.ndarray:
    ancestors = _find_nearest_ancestors(page, predicate)
    return np.array([ancestors[line.element] is not None for line in page.lines], bool)


def _get_element_signature(element: Element | None, levels: int = 1) -> tuple:
    """Return the tag name and class of an element and up to ``levels - 1`` of its ancestors."""
    if element is None or not levels:
        return ()
    return (
        element.name,
        element.attributes.get("class"),
        *_get_element_signature(element.parent, levels - 1),
    )


def _get_element_keywords(page: Outline, element: Element) -> Sequence[str]:
    """Return keywords from an element's role, class and id, ignoring ids that are just heading anchors."""
    if not element.attributes:
        return ()
    role, classes, element_id = (
        element.attributes.get(attribute) or "" for attribute in ("role", "class", "id")
    )
    keywords = _split_identifiers(
        " ".join(
            [
                role,
                *(
                    name
                    for name in classes.split()
                    if not name.startswith(MODIFIER_CLASS_PREFIXES)
                ),
            ]
        )
    )
    id_words = _split_identifiers(element_id)
    line = page.lines[element.first]
    is_titled_section = (
        element.name == "section"
        and len(id_words) > 1
        and line.element.name in HEADING_TAGS
    )
    is_anchor = (
        is_titled_section or element.name in HEADING_TAGS
    ) and id_words == _split_identifiers(line.text[: 2 * len(element_id)])
    return (
        keywords if is_anchor and "comments" not in id_words else [*keywords, *id_words]
    )


def _split_identifiers(identifiers: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)]


def _is_article(element: Element) -> bool:
    return element.name == "article"


def _is_main(element: Element) -> bool:
    return element.name == "main" or element.attributes.get("role") == "main"
