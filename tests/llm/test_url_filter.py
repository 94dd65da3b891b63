"""Tests for URL rule matching, link extraction and block propagation. All URLs are synthetic."""

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_filter import (
    apply_url_rules,
    extract_page_links,
    build_rule_table,
)
from tests.support import assert_same_rows, query_rows, rows_of

LINKS_SCHEMA = "url string, target string"


def match_reference_rule(url):
    host, path = (
        parts.groups()
        if (parts := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matches = [
        (d + p, action)
        for action, d, p in URL_RULES
        if f".{host}".endswith(f".{d}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def run_url_filter(spark, urls, rules, links=()):
    pages_df = spark.createDataFrame(
        [(url, "mine", 1) for url in urls], "url string, rule string, node int"
    )
    return apply_url_rules(
        pages_df,
        build_rule_table(spark, rules),
        spark.createDataFrame(links, LINKS_SCHEMA),
    )


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http:///en/",
            "http://com",
            "http://com/",
            "http://com/",
        ),
        *(
            "HTTP://A.Example.COM/en/x",
            "http://example.com/EN/",
            "http://badexample.com/en/",
            "http://É.net/fr/\n",
        ),
        *(
            "http://a.www.example.com/en/",
            "http://example.com:80/en/",
            "http://a.net?/es/",
            "http://a.net/es#/",
        ),
        *(
            "x?to=ftp://a.net/es/",
            "http://" + "a." * 50_000 + "net/es/" + "b" * 100_000,
        ),
    ]
    result_df = run_url_filter(spark, urls, URL_RULES)
    assert_same_rows(
        rows_of(result_df, "url", "host", "path", "rule", "verdict"),
        [(url, *match_reference_rule(url)) for url in urls],
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "ok.test", "/"),
        ("block", "ok.test", "/"),
        ("block", None, "/"),
    ]
    hops = [f"http://hop.test/{i}" for i in range(40)]
    links = [
        *zip(hops, [*hops[1:], "http://bad.test/uncrawled"]),
        ("http://ok.test/a", hops[7]),
        ("http://ok.test/a", "http://behind.test/"),
        ("http://x.test/", "http://y.test/"),
        ("http://y.test/", "http://x.test/"),
        ("http://x.test/", "nowhere"),
        ("http://bad.test/other", "nowhere"),
        (None, hops[0]),
    ]
    blocked = [
        hops[0],
        "https://HOP.test/3?utm_source=a&gclid=b#top",
        "http://behind.test",
    ]
    allowed = [
        "http://ok.test/a",
        "http://x.test/",
        "http://hop.test/3?page=2",
        "nowhere",
    ]
    assert_same_rows(
        rows_of(
            run_url_filter(spark, blocked + allowed, rules, links),
            "url",
            "verdict",
            "blocked_through",
        ),
        [(url, "block", "http://bad.test/uncrawled") for url in blocked]
        + [(url, "allow", None) for url in allowed],
    )


def test_extracts_canonical_links_and_redirects(spark):
    base_url = "https://a.test/x/y/z?q=1"
    hrefs = [
        "http://b.test/",
        "//c.test/p",
        "/root",
        "?r=2",
        "sibling",
        "../up",
        "./a/../../../../b?c=/../",
        "..",
    ]
    pages = [(base_url, f'<LINK href="{href}" rel=canonical>') for href in hrefs]
    pages += [
        (
            "http://a.test",
            """<meta content="0; URL='next?a=1&amp;b=2'" http-equiv='Refresh'>""",
        ),
        (
            base_url,
            '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>',
        ),
        (
            base_url,
            '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/canonical">',
        ),
        (base_url, None),
    ]
    expected = [(base_url, urljoin(base_url, href)) for href in hrefs]
    actual = rows_of(
        extract_page_links(spark.createDataFrame(pages, "url string, html string"))
    )
    assert_same_rows(
        actual, [*expected, ("http://a.test", "http://a.test/next?a=1&b=2")]
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert rows_of(
        run_url_filter(spark, ["http://a.net/es/"], []), "verdict", col("node")
    ) == [("allow", 1)]


def test_url_verdicts_match_reference_on_generated_pages(spark, tables):
    data_dir = str(tables / "sf0.01")
    expected = [
        (page_id, *match_reference_rule(url))
        for page_id, url in query_rows(data_dir, "SELECT page_id, url FROM pages")
    ]
    assert_same_rows(
        rows_of(
            url_verdicts(spark, data_dir), "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_blocks_propagate_through_links_extracted_from_html(spark):
    refresh_tag = '<meta http-equiv="refresh" content="0; url=//mirror.org/b">'
    rows = [
        ("http://short.org/a", f"<script-loader></script-loader>{refresh_tag}"),
        ("https://mirror.org/b", '<link rel="canonical" href="https://site.net/es/c">'),
        ("http://shop.com/d", refresh_tag),
        ("http://quoting.org/e", f"<script>'{refresh_tag}'</script>"),
    ]
    pages_df = spark.createDataFrame(rows, "url string, html string")
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, URL_RULES), extract_page_links(pages_df)
    )
    verdicts = [("block", "https://site.net/es/c")] * 2 + [("allow", None)] * 2
    assert_same_rows(
        rows_of(result_df, "url", "verdict", "blocked_through"),
        [(r[0], *v) for r, v in zip(rows, verdicts)],
    )
