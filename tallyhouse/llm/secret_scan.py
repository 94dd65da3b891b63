"""Detect credentials with pattern matching and randomness tests, using only built-in functions.

A key is sampled uniformly from an alphabet; a word, path or identifier is not. Each long token is assigned the smallest
matching encoding and tested against the null hypothesis of uniform sampling: chi-squared tests on its characters and
character classes, a runs test, and serial correlation. Tokens found to be non-random are excluded, and the rest are
reported. A key may be part of a URL or follow a prefix, so a token that isn't reported in full is split on its
separators and each part is tested.

Missing a real key is the costly error, and a corpus has millions of tokens. Tokens are therefore excluded using the
Benjamini-Hochberg procedure over the whole corpus, stratified by encoding and log2 length bucket. The tests gain power
with length, so each doubling of length halves the allowed false discovery rate.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    cbrt,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.llm.expressions import let, prefix_scan, total

MIN_TOKEN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[SECRET]"

# Each entry: kind, regex, the secret's capture group (which must end the match), and the secret's minimum length.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM_KIND = "random"
# Alphabets in ascending order of size, each sorted by code point.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-" + digits + ascii_uppercase + "_" + ascii_lowercase,
}
# Lowercase vowels get their own class because they help detect words inside identifiers.
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[aeiou]", "[b-df-hj-np-tv-z]", "[-+/_]")
# Characters allowed in a token and in its progressively finer parts.
_TOKEN = "[A-Za-z0-9+/_-]"
_PARTS = ("[A-Za-z0-9+_-]", "[A-Za-z0-9]")
# Skip plain words and numbers: a candidate needs letters and digits, or an uppercase letter after a lowercase one.
_MIXED_CLASS_PATTERN = "[0-9][-+/_]*[A-Za-z]|[A-Za-z][-+/_]*[0-9]|[a-z][A-Z]"
# P-values are rounded up into log-scale bins (steps), four per halving, capped at the last step.
_STEPS_PER_HALVING, _LAST_STEP = 4, 240


def find_secrets(
    docs: DataFrame,
    min_token_length: int = MIN_TOKEN_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``kind, start, end`` spans.

    Spans are sorted by start, then in ``SECRET_PATTERNS`` order with ``RANDOM_KIND`` last. Positions are zero-based
    code point offsets, ``end`` is exclusive, and spans of different kinds may overlap. Each pattern's matches are
    leftmost and non-overlapping; those that are too short are dropped. An assignment's span covers the value to redact,
    or starts at the keyword if ``whole_matches`` is set. This call scans the corpus once to build a small histogram of
    p-values, and the result is a projection without a shuffle.

    Texts are scanned in full. A null text has no secrets. Ids are ignored, duplicate rows get the same spans, and
    empty input produces an empty DataFrame.
    """
    text = coalesce(col("text"), lit(""))
    token_pattern = f"{_TOKEN}{{{min_token_length},}}"
    fdr_thresholds = _compute_fdr_thresholds(
        docs, token_pattern, min_token_length, false_discovery_rate
    )

    def find_random_spans(match: Column, end: Column) -> Column:
        def is_random(part: Column) -> Column:
            return part["step"] < coalesce(
                try_element_at(fdr_thresholds, part["stratum"]), lit(_LAST_STEP + 1)
            )

        splits = transform(
            _score_token_splits(match, min_token_length),
            lambda parts: F.filter(parts, is_random),
        )
        coarsest_split = get(F.filter(splits, lambda parts: size(parts) > 0), 0)
        return transform(
            coarsest_split,
            lambda part: _build_span(
                len(SECRET_PATTERNS), end - part["after"], part["length"]
            ),
        )

    def make_span_builder(
        rank: int, pattern: str, group: int, min_length: int
    ) -> Callable[[Column, Column], Column]:
        def match_to_span(match: Column, end: Column) -> Column:
            length = F.length(regexp_extract(match, pattern, group))
            return when(
                length >= min_length,
                _build_span(rank, end, F.length(match) if whole_matches else length),
            )

        return match_to_span

    pattern_spans = [
        _located(text, spec[1], make_span_builder(rank, *spec[1:]))
        for rank, spec in enumerate(SECRET_PATTERNS)
    ]
    spans = sort_array(
        concat(
            *pattern_spans, flatten(_located(text, token_pattern, find_random_spans))
        )
    )
    kinds = lit([*(kind for kind, *_ in SECRET_PATTERNS), RANDOM_KIND])

    def label_span(span: Column) -> Column:
        return struct(
            get(kinds, span.rank).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return docs.withColumn("secrets", transform(spans, label_span))


def redacted(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping or adjacent ``secrets`` with a single placeholder. A null text stays null."""

    def rebuild_text(spans: Column, characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            starts_run = (i == 0) | (span["start"] > previous_end)
            return when(
                starts_run,
                concat(slice_text(previous_end, span["start"]), lit(placeholder)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    def redact_spans(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], greatest)
        rebuilt = let(
            split(text, ""),
            lambda characters: let(
                max_ends, lambda bound_ends: rebuild_text(spans, characters, bound_ends)
            ),
        )
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return let(secrets, redact_spans)


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Test whether the token is a uniform sample from the alphabet; return the smallest Bonferroni-corrected p-value."""
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")

    def run_tests(characters: Column, centred: Column) -> Column:
        squared_counts = transform(
            array_distinct(characters),
            lambda char: F.pow(n - F.length(replace(token, char)), 2),
        )
        uniformity_z = _chi_squared_z_score(total(squared_counts) * k / n - n, k - 1)

        expected_counts = [
            n * regexp_count(alphabet, lit(char_class)) / k
            for char_class in _CHARACTER_CLASSES
        ]
        chi_squared_terms = (
            coalesce(
                try_divide(
                    F.pow(regexp_count(token, lit(char_class)) - expected, 2), expected
                ),
                lit(0.0),
            )
            for char_class, expected in zip(_CHARACTER_CLASSES, expected_counts)
        )
        class_z = _chi_squared_z_score(
            reduce(add, chi_squared_terms),
            reduce(add, map(signum, expected_counts)) - 1,
        )

        def compute_serial_p_value(lag_products: Column) -> Column:
            # A negative product ends a run in one half of the alphabet, which has probability 1/2 under uniform sampling.
            runs_z = (
                2 * size(F.filter(lag_products, lambda product: product < 0)) - (n - 1)
            ) / sqrt(n - 1)
            correlation_z = total(lag_products) / ((k * k - 1) / 12 * sqrt(n - 1))
            return 2 * _normal_upper_tail(greatest(F.abs(runs_z), F.abs(correlation_z)))

        lag_products = transform(
            F.slice(centred, 2, size(centred)), lambda value, i: value * get(centred, i)
        )
        min_p_value = least(
            _normal_upper_tail(greatest(uniformity_z, class_z)),
            let(lag_products, compute_serial_p_value),
        )
        return least(4 * min_p_value, lit(1.0))

    def compute_p_value(characters: Column) -> Column:
        centred = transform(
            characters, lambda char: position(char, alphabet) - (k + 1) / 2
        )
        return let(centred, lambda bound_centred: run_tests(characters, bound_centred))

    return let(split(token, ""), compute_p_value)


def _chi_squared_z_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic with ``dof`` degrees of freedom to a z-score (Wilson-Hilferty approximation)."""
    return let(
        2 / (9 * dof),
        lambda variance: (cbrt(statistic * variance * 4.5) - 1 + variance)
        / sqrt(variance),
    )


def _normal_upper_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail to 0.3% (Börjesson and Sundberg, 1979). Returns about 0.5 for z <= 0."""

    def approximate_tail(z: Column) -> Column:
        return (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * z + 0.339 * sqrt(z * z + 5.51))
        )

    return let(greatest(z_score, lit(0.0)), approximate_tail)


def _score_token_splits(token: Column, min_token_length: int) -> Column:
    """Return the distinct splits of a token into long parts, unsplit first, scoring each part with ``_score_token``."""

    def build_splits(length: Column) -> Column:
        def build_part(text: Column, end: Column) -> Column:
            return struct(text.alias("text"), (length - end).alias("after"))

        finer_splits = (
            _located(token, f"{char_class}{{{min_token_length},}}", build_part)
            for char_class in _PARTS
        )
        return array_distinct(array(array(build_part(token, length)), *finer_splits))

    def score_parts(parts: Column) -> Column:
        return transform(
            parts,
            lambda part: _score_token(part["text"], part["after"], min_token_length),
        )

    return transform(let(F.length(token), build_splits), score_parts)


def _score_token(token: Column, suffix_length: Column, min_token_length: int) -> Column:
    """Return a token's ``stratum``, length bucket (``doublings``) and p-value bin (``step``); null for non-candidates.

    ``length`` and ``after`` (the number of characters that follow it) locate it within the unsplit token.
    """
    alphabets = list(ENCODINGS.values())
    matching_encodings = (
        when(token.rlike(f"^[{alphabet}]+$"), i) for i, alphabet in enumerate(alphabets)
    )
    length_bucket = floor(log2(F.length(token) / min_token_length)).cast("int")

    def score_with_encoding(encoding: Column) -> Column:
        p_value = let(
            get(lit(alphabets), encoding),
            lambda alphabet: randomness_p_value(token, alphabet),
        )
        step = least(floor(-_STEPS_PER_HALVING * log2(p_value)), lit(_LAST_STEP)).cast(
            "int"
        )
        stratum = (length_bucket * len(alphabets) + encoding).alias("stratum")
        position_fields = F.length(token).alias("length"), suffix_length.alias("after")
        return when(
            encoding.isNotNull(),
            struct(
                stratum,
                length_bucket.alias("doublings"),
                step.alias("step"),
                *position_fields,
            ),
        )

    return let(
        when(token.rlike(_MIXED_CLASS_PATTERN), coalesce(*matching_encodings)),
        score_with_encoding,
    )


def _compute_fdr_thresholds(
    docs: DataFrame,
    token_pattern: str,
    min_token_length: int,
    false_discovery_rate: float,
) -> Column:
    """Return a map from each stratum to the ``step`` at or above which its tokens are classified as non-random."""
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(token_pattern), 0)).alias("token")
    )
    scored = tokens.select(
        inline(flatten(_score_token_splits(col("token"), min_token_length)))
    )
    histogram = (
        scored.filter(col("stratum").isNotNull())
        .groupBy("stratum", "doublings", "step")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("step"))
    ) / F.sum("count").over(stratum_window)
    critical_value = false_discovery_rate / F.pow(2, "doublings") * cumulative_fraction
    significant_bins = histogram.withColumn(
        "passes", F.pow(0.5, col("step") / _STEPS_PER_HALVING) <= critical_value
    ).filter("passes")
    thresholds = significant_bins.groupBy("stratum").agg(F.min("step")).collect()
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<int, int>"
    )


def _build_span(rank: int, end: Column, length: Column) -> Column:
    return struct(
        (end - length).alias("start"), lit(rank).alias("rank"), end.alias("end")
    )


def _located(
    text: Column, pattern: str, span_builder: Callable[[Column, Column], Column]
) -> Column:
    """Return the non-null ``span_builder(match, end)`` results. End offsets are prefix sums of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            add,
        )
        spans = F.filter(
            zip_with(matches, ends, span_builder), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
