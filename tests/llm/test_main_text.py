"""Tests that main text extraction recovers the exact article from each page layout. All pages are synthetic."""

import html
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.main_text import (
    find_best_threshold,
    find_dense_lines,
    extract_main_text,
    select_main_text,
    gaussian_smooth,
)
from tallyhouse.llm.page_lines import parse_outline
from tallyhouse.llm.queries import page_texts
from tests.llm.corpus import generate_words
from tests.support import get_physical_plan, query_rows, rows_of

LAYOUTS = {
    "semantic": "<header><h1><a href=/>Site</a></h1><p>{short}</p></header><nav>{menu}</nav><main><article><header>"
    "<h1>{headline}</h1></header>{first}<aside>{long}</aside>{second}<footer>{short}</footer></article>"
    "<section id=comments><h2>Comments</h2><article>{comments}</article></section></main><footer>{long}</footer>",
    "named": "<div class='page has-sidebar'><div class=cookieNotice>{long}</div><div id=menu>{menu}</div>"
    "<div class=post-header><h1>{headline}</h1></div><div class=text>{first}</div><div class=ad>{long}</div>"
    "<div class=text>{second}</div><div class=sidebar><p>{long}</div><div class=comments>{comments}</div></div>",
    "nameless": "<div><div>{menu}</div><div><p>{short}</p></div></div><div><div><h2>{headline}</h2>{first}{menu}"
    "{second}</div><div><h3>More</h3>{menu}</div></div><div>{comments}</div><div><p>{long}</p>{menu}</div>",
    "flat": "<div>{menu}</div><div>{short}</div><h1>{headline}</h1>{first}{second}<div>{short}</div>{menu}",
    "table in a form": "<form><table><tr><td>{menu}<td><h1>{headline}</h1>{first}{second}<td>{short}<tr><td>{short}"
    "</table><select><option>{long}</select></form>",
    "filed under topics": "<nav>{menu}</nav><div class=has-sidebar><article class='post category-social tag-search'>"
    "<h1>{headline}</h1>{first}<div><h3>Read next</h3>{menu}</div>{second}</article></div><div>{comments}</div>",
    "comments inside": "<div>{menu}</div><article><h1>{headline}</h1>{first}{second}<div><h2>Your views</h2>"
    "<div><a href=/a>Ann</a> wrote:<p>{long}</div><div><a href=/b>Bo</a><p>{short}</div>{comments}</div></article>",
    "unclosed menu": "<nav>{menu}<article><h1>{headline}</h1>{first}<div hidden>{long}</div>{second}</article>{long}",
}


def extract_page_text(page):
    return select_main_text(parse_outline(page))


def generate_page(layout, rng):
    def sentence(min_words, max_words):
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    def render_block(text):
        word, _, rest = text.partition(" ")
        inner = f"\n <{rng.choice(['b', 'i', 'span'])}>{html.escape(word)}</b>\t {html.escape(rest)}"
        return rng.choice(
            ["<p>{}</p>"] * 5 + ["<p>{}</p>\n", "<h2>{}</h2>", "<ul><li>{}</ul>"]
        ).format(inner)

    headline = sentence(3, 9)
    blocks = [
        sentence(*rng.choice([(1, 3), (20, 90), (20, 90)])) + " <&>"
        for _ in range(rng.randint(1, 9))
    ]
    blocks.insert(rng.randrange(2), sentence(40, 90))
    comments = (
        f"<div><a href=/u>{sentence(1, 2)}</a><p>{sentence(5, 70)}</p></div>"
        for _ in range(rng.randrange(9))
    )
    body = layout.format(
        headline=headline,
        first="".join(map(render_block, blocks[:2])),
        second="".join(map(render_block, blocks[2:])),
        menu="<ul>"
        + "".join(f"<li><a href='/x'>{sentence(1, 6)}</a>" for _ in range(6))
        + "</ul>",
        comments="".join(comments),
        short=sentence(2, 8),
        long=sentence(20, 40),
    )
    head = f"<!DOCTYPE html><head><title>{headline} | Site</title><script>a='<p>{sentence(50, 99)}'</script></head>"
    return f"{head}<body>{body}", "\n".join([headline, *blocks])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    rng = random.Random(layout)
    for page, article in (generate_page(LAYOUTS[layout], rng) for _ in range(200)):
        assert extract_page_text(page) == article


def test_prefers_short_article_over_long_unmarked_comments():
    body = " ".join(["a short article"] * 8)
    comments = "".join(
        f"<div><a href=/u>reader {i}</a><p>{'long rant ' * 900}</div>" for i in range(2)
    )
    assert (
        extract_page_text(f"<div><h1>Head</h1><p>{body}</div><div>{comments}</div>")
        == f"Head\n{body}"
    )


@pytest.mark.parametrize(
    "chapter",
    [
        "<h2 id=related-work>Related work</h2><p>{}",
        "<section id=related-work><h2>Related work</h2><p>{}</section>",
        "<div><h2><a href=/x>Related work</a></h2><p>{}</div>",
    ],
)
def test_headings_do_not_mark_article_sections_as_boilerplate(chapter):
    body = " ".join(["plain words"] * 20)
    page = f"<article><h1>Head</h1><p>{body}{chapter.format(body) * 2}</article>"
    assert extract_page_text(page).split("\n") == [
        "Head",
        body,
        *["Related work", body] * 2,
    ]


def test_text_to_tag_ratio_prefers_prose_over_longer_tag_heavy_text():
    tag_heavy = "<p>" + "<b>tag</b> <i>soup</i> " * 8 + "</p>"
    assert (
        extract_page_text(
            f"<div>{tag_heavy * 9}</div><div>{('<p>' + 'plain words ' * 15) * 3}</div>"
        ).count("soup")
        == 0
    )


@given(st.lists(st.integers(0, 50), min_size=2, max_size=20))
def test_threshold_minimises_squared_error(values):
    def error(threshold):
        groups = [value for value in values if value <= threshold], [
            value for value in values if value > threshold
        ]
        return sum(np.var(group) * len(group) for group in groups if group)

    assert error(find_best_threshold(np.array(values, float))) == pytest.approx(
        min(map(error, values)), abs=1e-9
    )


def test_smoothing_matches_gaussian_mean_and_keeps_short_lines_in_dense_regions():
    ratios = np.array([0, 1, 0, 2, 0, 1, 0, 200, 3, 180, 220, 0, 1, 0, 0, 2, 1.0])
    weights = [
        [np.exp(-((a - b) ** 2) / 8) * (abs(a - b) <= 6) for b in range(17)]
        for a in range(17)
    ]
    assert np.allclose(
        gaussian_smooth(ratios, 2), [np.average(ratios, weights=row) for row in weights]
    )
    dense = find_dense_lines(ratios)
    assert dense[7:11].all() and not dense[:5].any() and not dense[13:].any()
    assert find_dense_lines(np.array([90.0, 120, 100])).all()


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp; bare &#x1F6D2; AT&T", "plain & bare \U0001f6d2 AT&T"),
        ("<p>one<br>two<![if x]><!-- <p>no --> <![bad>&amp;lt;</p>", "one\ntwo &lt;"),
        (
            "<p>a <style-guide>b</style-guide> <a title='1 < 2' href=x>c</a> d<svg><title>no</title></svg>",
            "a b c d",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>a&#" + "9" * 5000 + ";", "a\ufffd"),
        ("<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>", ""),
        (
            "<header><h1>Site</h1></header><div class=with-sidebar><h1>Head</h1><p>body text",
            "Head\nbody text",
        ),
        (
            "<div><h1>Head</h1><p>as follows<table><tr><td>1<td>2</table></div><div>end</div>",
            "Head\nas follows\n1\n2",
        ),
    ],
    ids=range(8),
)
def test_malformed_and_unusual_markup(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <div> </div> <h1> <a href> </a> <title> <nav> <td> < <! x &".split()
        )
    )
)
def test_tag_soup_does_not_raise(parts):
    assert "  " not in extract_page_text("".join(parts))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<a ",
        "<p><a href=x>y</q>",
        "<ul><li>z",
        "<!--",
        "<section id=a-b><h2>c",
    ],
)
def test_pathological_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 30_000)
    assert time.process_time() - start_time < 5


def test_nulls_long_pages_duplicate_rows_and_column_name_collisions(spark):
    paragraphs = [f"paragraph {i} of a very long page" for i in range(40_000)]
    pages = [
        None,
        "",
        "<title>T</title><p>a",
        "<title>T</title><p>a",
        "<p>" + "<p>".join(paragraphs),
    ]
    df = spark.createDataFrame(
        [(page, "mine", "mine") for page in pages],
        "html string, text string, `a.b` string",
    )
    expected = [("", ""), ("", ""), ("T", "a"), ("T", "a"), ("", "\n".join(paragraphs))]
    assert rows_of(extract_main_text(df), "title", "text", "`a.b`") == [
        (*row, "mine") for row in expected
    ]
    assert extract_main_text(df.limit(0)).collect() == []


def test_page_texts_extracts_generated_articles_without_shuffle(spark, tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    sf_dir = str(tables / "sf0.1")
    expected = {
        page_id: extract_article(page)
        for page_id, page in query_rows(sf_dir, "SELECT page_id, html FROM pages")
    }
    report = page_texts(spark, sf_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert sorted(rows_of(report, "page_id", "text", "n_chars")) == sorted(
        (k, t, len(t)) for k, t in expected.items()
    )
