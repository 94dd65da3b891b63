"""URL filtering with allow and block rules, propagating blocks to the aliases of a blocked URL.

Redirects and canonical links identify two URLs as the same page. Aliases are grouped by connected components, so a
blocked site can't bypass the filter through a URL shortener, a mirror or a new domain.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.expressions import let
from tallyhouse.llm.frames import scratch, checkpoint_and_cleanup, with_joined_fields
from tallyhouse.operators.joins import lookup
from tallyhouse.session import create_small_df

ALLOW, BLOCK = "allow", "block"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = "utm_[a-z]+|gclid|fbclid|msclkid"

_URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script(?=[\s/>]).*?(?:</script\s*>|\z)"
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small ``action, host, path`` DataFrame. Larger rule sets can be read from any source with this schema."""
    rules = list(rules)
    columns = {
        name: [rule[i] for rule in rules]
        for i, name in enumerate(("action", "host", "path"))
    }
    return create_small_df(spark, **columns).select(
        *(col(name).cast("string") for name in columns)
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; ``''`` if absent."""
    return _ascii_lower(_extract_url_part(url, 2))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; ``''`` if the URL is null or has no ``://``."""
    return _extract_url_part(url, 3)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url, target`` rows for the canonical link and meta refresh redirect in each page's ``html``.

    Targets are resolved to absolute URLs. Only the first tag of each type is used; comments and scripts are ignored.
    """
    markup = regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("markup")
    candidates = pages.filter(col("html").rlike("(?i)canonical|refresh")).select(
        "url", markup
    )
    canonical = _extract_attribute(_extract_tag("link", "rel", "canonical"), "href")
    refresh = _extract_attribute(
        _extract_tag("meta", "http-equiv", "refresh"), "content"
    )
    redirect = regexp_extract(
        refresh, r"""(?i)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", 1
    )
    references = candidates.select(
        "url", explode(array(canonical, redirect)).alias("target")
    )
    target = replace(trim("target"), lit("&amp;"), lit("&"))
    return references.filter(target != "").select(
        "url", _resolve_url(col("url"), target).alias("target")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_through`` based on each page's ``url``.

    ``rules`` has columns ``action, host, path``. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match wins, with ties going to allow rules. A direct match always takes precedence,
    so an explicit allow holds regardless of aliases. An unmatched URL is blocked if a rule blocks any of its aliases,
    crawled or not; ``blocked_through`` is then the first such alias in sort order. All other URLs are allowed.

    ``links`` has columns ``url, target``, from ``extract_page_links``, a crawler's redirects, or both. Links are
    undirected and may form cycles. URLs that differ only in scheme, host case, fragment or tracking parameters are
    aliases even without a link.

    URLs that are null or lack a host are allowed and have no aliases. Rules and links containing nulls are ignored.
    All rows are preserved, duplicate URLs get the same verdict, and empty input returns an empty DataFrame.
    """
    with scratch() as materialise:
        links = materialise(links.select("url", "target").dropna())
        linked_urls = links.select(explode(array("url", "target")).alias("url"))
        urls = materialise(
            pages.select("url")
            .union(linked_urls)
            .filter(extract_host(col("url")) != "")
            .distinct()
        )
        nodes = urls.join(_match_longest_rules(urls, rules), "url", "left").withColumn(
            "node", _normalise_url(col("url"))
        )
        edges = links.select(_normalise_url(col("url")), _normalise_url(col("target")))
        components = lookup(
            nodes, find_connected_components(edges, materialise), ["node"]
        )
        components = materialise(
            components.withColumn("component", coalesce("component", "node")).drop(
                "node"
            )
        )
        blocked = (
            components.filter(col("action") == BLOCK)
            .groupBy("component")
            .agg(F.min("url").alias("cause"))
        )
        verdicts = checkpoint_and_cleanup(
            lookup(components, blocked, ["component"])
            .drop("component")
            .dropna(thresh=2)
        )

    def build_verdict(match: Column) -> Column:
        blocked_alias = when(match["action"].isNull(), match["cause"])
        verdict = coalesce(
            match["action"], when(blocked_alias.isNotNull(), BLOCK), lit(ALLOW)
        )
        return struct(
            extract_host(col("url")).alias("host"),
            extract_path(col("url")).alias("path"),
            match["rule"].alias("rule"),
            verdict.alias("verdict"),
            blocked_alias.alias("blocked_through"),
        )

    return with_joined_fields(
        pages,
        verdicts,
        "url",
        build_verdict,
        ["host", "path", "rule", "verdict", "blocked_through"],
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.filter(col("action").isin(ALLOW, BLOCK)).select(
        "action", _ascii_lower(col("host")).alias("domain"), col("path").alias("prefix")
    )
    # Skip domain suffixes with more labels than any rule, since they can't match.
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    parsed = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domains = array(
        *(
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    candidates = parsed.select(
        "url", "path", explode(array_distinct(domains)).alias("domain")
    )
    matches = candidates.join(rules, "domain").filter(
        col("path").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.action")
    )


def _normalise_url(url: Column) -> Column:
    """Normalise a URL to a key that identifies the page, or null if it has no host."""
    query = regexp_replace(
        _extract_url_part(url, 4), f"(?<=[?&])(?:{TRACKING_PARAMETERS})=[^&]*&?", ""
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        nullif(extract_host(url), lit("")), path, regexp_replace(query, r"[?&]\z", "")
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    scheme = _extract_url_part(base, 1)
    path = extract_path(base)
    origin = concat(scheme, lit("://"), _extract_url_part(base, 2))
    directory = coalesce(nullif(regexp_extract(path, "(?s)^.*/", 0), lit("")), lit("/"))
    absolute_url = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, lit(":"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, path, reference))
        .when(reference.startswith("#"), base)
        .otherwise(concat(origin, directory, reference))
    )
    return let(absolute_url, _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(extract_path(url), r"(/\.\.?)\z", "$1/"), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    resolved = concat(
        _extract_url_part(url, 1),
        lit("://"),
        _extract_url_part(url, 2),
        path,
        _extract_url_part(url, 4),
    )
    return when(extract_path(url).contains("/."), resolved).otherwise(url)


def _extract_tag(name: str, attribute: str, value: str) -> Column:
    return regexp_extract(
        "markup",
        rf"""(?i)<{name}\s(?:[^<>]*\s)?{attribute}\s*=\s*["']?{value}\b[^<>]*>""",
        0,
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))"""
    return concat(*(regexp_extract(tag, pattern, group) for group in (1, 2, 3)))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
