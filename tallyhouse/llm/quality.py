"""Heuristic quality rules, compiled from a table of thresholds into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.expressions import WORD_PATTERN, let, split_words
from tallyhouse.llm.frames import with_struct_fields


class QualityRule(NamedTuple):
    """A rule that passes if a document's ``measure`` is within the inclusive bounds; ``None`` means unbounded."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "mean_line_words": ("n_words", "n_lines"),
}
QUALITY_RULES = (
    QualityRule("too_short", "n_words", low=50),
    QualityRule("repetitive", "repeat_word_ratio", high=0.5),
    QualityRule("odd_word_length", "mean_word_length", low=2.5, high=12),
    QualityRule("many_symbols", "symbol_ratio", high=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", low=0.05),
    QualityRule("repeated_lines", "dup_line_ratio", high=0.3),
    QualityRule("short_lines", "mean_line_words", low=3),
)
SYMBOL_PATTERN = "[#*$%&|<>]"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from have "
    "der die und den von zu das sich mit auf für des ist im dem nicht ein eine "
    "de la le et les en un du une que est pour par avec qui dans pas sur au "
    "el y los se las del por con no una para su es al"
).split()


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS``, the ``RATIOS``, ``failed_rules`` (names in rule order) and ``kept``.

    ``word_chars`` counts code points in words. Only lines containing a word are counted; ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once in
    the text. Stop words match in lowercase or capitalised form.

    Each row is evaluated independently on its full text, without a shuffle, so ids, ties and duplicate rows have no
    effect. A null text is treated as empty: all its counts and ratios are 0. Empty input produces an empty DataFrame.
    """
    if unknown := {rule.measure for rule in rules} - {*COUNT_COLUMNS, *RATIOS}:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    text = coalesce(col("text"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        split_words(text),
        lambda words: let(
            lines,
            lambda bound_lines: _compute_counts(text, words, bound_lines, stop_words),
        ),
    )
    result = let(counts, lambda bound_counts: _evaluate_rules(bound_counts, rules))
    return with_struct_fields(
        docs, result, [*COUNT_COLUMNS, *RATIOS, "failed_rules", "kept"]
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n) for any text."""

    def build_indexed_trigram(word: Column, pos: Column) -> Column:
        return concat_ws(
            " ", word, get(words, pos + 1), get(words, pos + 2), pos.cast("string")
        )

    def count_covered_words(indexed_trigrams: Column, trigrams: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            return (get(trigrams, i) == get(trigrams, i + 1)) | (
                get(trigrams, i) == get(trigrams, i - 1)
            )

        starts = transform(
            F.filter(indexed_trigrams, is_duplicate),
            lambda entry: substring_index(entry, " ", -1).cast("int"),
        )
        return size(
            array_distinct(
                flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
            )
        )

    def count_from_sorted(indexed_trigrams: Column) -> Column:
        trigrams = transform(
            indexed_trigrams, lambda entry: substring_index(entry, " ", 3)
        )
        return let(
            trigrams,
            lambda bound_trigrams: count_covered_words(
                indexed_trigrams, bound_trigrams
            ),
        )

    return let(
        sort_array(
            transform(F.slice(words, 1, size(words) - 2), build_indexed_trigram)
        ),
        count_from_sorted,
    )


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    measures = {name: counts[name] for name in COUNT_COLUMNS}
    for name, (numerator, denominator) in RATIOS.items():
        measures[name] = coalesce(
            try_divide(counts[numerator], counts[denominator]), lit(0.0)
        )

    def check_rule(rule: QualityRule) -> Column:
        low, high = (lit(bound).cast("double") for bound in (rule.low, rule.high))
        return when(
            (measures[rule.measure] < low) | (measures[rule.measure] > high), rule.name
        )

    failed_rules = F.filter(
        array(*map(check_rule, rules)).cast("array<string>"),
        lambda name: name.isNotNull(),
    )
    measure_columns = (measure.alias(name) for name, measure in measures.items())
    return struct(
        *measure_columns,
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )
