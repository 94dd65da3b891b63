"""Tests that quality rules compile to a single projection whose counts match a pure Python reference."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.quality import QualityRule, evaluate_quality
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    generate_near_duplicate_corpus,
    words,
)
from tests.support import get_physical_plan, query_rows, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_on_edge_case_repetitive_and_very_long_texts(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c 1 a b c",
        "a b c\x01 a b c",
        "x\n \nx\nx \n \nx\r\n",
        "#<é>|",
    ]
    rows = [
        *generate_near_duplicate_corpus(1),
        *enumerate([*texts, "a b 1\n" * 70_000], start=1000),
    ]
    result = evaluate_quality(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert collect_by_doc_id(result, *COUNT_COLUMNS) == {
        doc_id: compute_expected_counts(text) for doc_id, text in rows
    }


def test_bounds_are_inclusive_and_failures_follow_rule_order(spark):
    rules = [
        QualityRule("long", "n_words", high=4),
        QualityRule("bare", "stop_word_ratio", low=0.25),
        QualityRule("free", "n_lines"),
    ]
    rows = [(1, "The b c d"), (2, "a b c d e"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"kept": lit("mine"), "words": lit(1)}
    )
    result = evaluate_quality(docs, rules, stop_words=["the"])
    expected = [
        ([], True, 1),
        (["long", "bare"], False, 1),
        (["bare"], False, 1),
        (["bare"], False, 1),
    ]
    assert rows_of(result, "failed_rules", "kept", "words") == expected
    with pytest.raises(ValueError, match="unknown measures"):
        evaluate_quality(docs, [QualityRule("typo", "n_word", 1)])


def test_empty_input(spark):
    assert evaluate_quality(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


def test_report_keeps_good_documents_without_shuffle_or_python_udfs(spark, tables):
    sf_dir = str(tables / "sf0.01")
    report = quality_verdicts(spark, sf_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report))
    assert get_physical_plan(report).count("regexp_extract_all(coalesce") <= 2
    actual = collect_by_doc_id(report, *COUNT_COLUMNS, "base_failed", "kept")
    outcomes = Counter()
    labelled = query_rows(
        sf_dir,
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
    )
    for doc_id, text, label in labelled:
        *counts, base_failed, kept = actual[doc_id]
        assert tuple(counts) == compute_expected_counts(text)
        assert base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0]) and not (
            base_failed and kept
        )
        outcomes[label, kept] += not base_failed
    assert (
        outcomes[1, False] <= 0.02 * outcomes[1, True]
        and outcomes[0, True] <= 0.2 * outcomes[0, False]
    )
