"""Tests that seed-and-extend substring deduplication matches a brute-force comparison of all windows."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import substrings
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.substrings import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    apply_random_edits,
    generate_words,
    generate_near_duplicate_corpus,
    brute_force_substring_dedup,
    words,
)
from tests.support import query_rows, rows_of


def assert_dedup_matches_brute_force(spark, rows, width=50, anchor=20):
    cleaned = remove_duplicate_spans(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), width, anchor
    )
    actual = collect_by_doc_id(cleaned, "n_words", "n_removed", "text")
    expected = brute_force_substring_dedup(rows, width)
    assert {
        doc_id: (n_words, words(text)) for doc_id, (n_words, _, text) in actual.items()
    } == expected
    assert all(
        n_removed == n_words - len(words(text))
        for n_words, n_removed, text in actual.values()
    )
    assert all(
        actual[doc_id][2] == text for doc_id, text in rows if not actual[doc_id][1]
    )


@pytest.mark.parametrize("width, anchor", [(50, 20), (6, 1), (5, 5)])
def test_near_duplicates_and_edge_case_texts(spark, width, anchor):
    assert_dedup_matches_brute_force(
        spark, generate_near_duplicate_corpus(width), width, anchor
    )


def test_small_vocabulary_with_many_contexts_per_anchor(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert_dedup_matches_brute_force(spark, rows, width=11, anchor=3)


def test_near_duplicates_of_edited_first_document_are_re_extended_as_spans(
    spark, monkeypatch
):
    rng = random.Random(7)
    original_with_new_sources = substrings._with_new_sources
    row_counts = []
    base = generate_words(rng, 300)

    def spy_with_new_sources(spans):
        row_counts.append(original_with_new_sources(spans).count())
        return original_with_new_sources(spans)

    monkeypatch.setattr(substrings, "_with_new_sources", spy_with_new_sources)
    texts = [
        [*base[:150], "changed", *base[151:]],
        *(apply_random_edits(rng, base, 1) for _ in range(499)),
    ]
    assert_dedup_matches_brute_force(spark, list(enumerate(map(" ".join, texts))))
    # Each near-duplicate has up to 100 windows that differ from the first document.
    assert 0 < sum(row_counts) < 10 * len(texts) and row_counts[-1] < len(texts) / 5


def test_repeated_phrase_is_joined_once_per_document(spark, monkeypatch):
    rng = random.Random(3)
    original_lookup = substrings.lookup
    row_counts = []

    def spy_lookup(*args):
        row_counts.append(original_lookup(*args).count())
        return original_lookup(*args)

    monkeypatch.setattr(substrings, "lookup", spy_lookup)
    texts = [
        [
            *generate_words(rng, 5),
            *["tick", "tock"] * (200 + i),
            *generate_words(rng, 5),
        ]
        for i in range(100)
    ]
    assert_dedup_matches_brute_force(spark, list(enumerate(map(" ".join, texts))))
    # Each document contains the phrase at least 200 times.
    assert 0 < sum(row_counts) < 10 * len(texts)


@pytest.mark.parametrize("width, anchor", [(8, 3), (1, 1)])
def test_windows_repeated_within_document_use_source_of_first_occurrence(
    spark, width, anchor
):
    rng = random.Random(width)
    phrases = [generate_words(rng, count) for count in (1, 2, 2, 3, 5, 9, 12)]
    texts = {
        doc_id: apply_random_edits(
            rng,
            [
                word
                for _ in range(5)
                for word in rng.choice(phrases) * rng.randrange(1, 9)
            ],
            2,
        )
        for doc_id in range(-30, 30)
    }
    first_seen, expected = {}, []
    for doc_id, doc_words in texts.items():
        for start in range(len(doc_words) - width + 1):
            if (
                source := first_seen.setdefault(
                    tuple(doc_words[start : start + width]), doc_id
                )
            ) == doc_id:
                continue
            if expected and expected[-1][0] == doc_id and start <= expected[-1][2]:
                expected[-1] = (
                    doc_id,
                    expected[-1][1],
                    start + width,
                    min(source, expected[-1][3]),
                )
            else:
                expected.append((doc_id, start, start + width, source))
    docs = spark.createDataFrame(
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in texts.items()],
        DOCUMENT_SCHEMA,
    )
    assert (
        sorted(rows_of(find_duplicate_spans(docs, width, anchor).drop("text_hash")))
        == expected
    )


def test_finds_duplicate_at_end_of_very_long_document(spark):
    long_doc = generate_words(random.Random(2), 200_000)
    assert_dedup_matches_brute_force(
        spark,
        [
            (1, " ".join(long_doc[-50:])),
            (2, " ".join(long_doc)),
            (3, " ".join(long_doc[::-1])),
        ],
    )


def test_spans_are_maximal_and_reference_earliest_source(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, "x a b c d e f y a b"),
        (4, "p q r p q r"),
    ]
    spans = find_duplicate_spans(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), min_words=3, anchor_words=2
    )
    assert rows_of(spans.drop("text_hash")) == [(3, 1, 7, 1)]


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\na b c  y"),
        (2, "x\na b c  y"),
    ]
    colliding_columns = {
        name: lit("mine") for name in ("start", "spans", "_spare_0", "n_words", "a.b")
    }
    cleaned = remove_duplicate_spans(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(colliding_columns),
        3,
        2,
    )
    assert sorted(
        rows_of(cleaned, "doc_id", "text", "n_words", "start", "_spare_0"), key=repr
    ) == [
        *[(1, "a b c", 3, "mine", "mine")] * 2,
        *[(2, "x\ny", 5, "mine", "mine")] * 2,
        (None, "a b c", 3, "mine", "mine"),
    ]


def test_spans_are_removed_per_text_when_ids_are_duplicated(spark):
    rows = [
        (1, "a b c"),
        (1, "p q r"),
        (2, "x a b c y"),
        (2, "p q r s t"),
        (2, "r s t u v"),
    ]
    cleaned = remove_duplicate_spans(spark.createDataFrame(rows, DOCUMENT_SCHEMA), 3, 2)
    assert sorted(rows_of(cleaned, "doc_id", "text")) == [
        *rows[:2],
        (2, "r s t u v"),
        (2, "s t"),
        (2, "x y"),
    ]


def test_empty_input(spark):
    assert (
        remove_duplicate_spans(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect()
        == []
    )


def test_report_hashes_retained_words(spark, tables):
    sf_dir = str(tables / "sf0.01")
    expected = {
        doc_id: (
            n,
            n - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (n, kept_words) in brute_force_substring_dedup(
            query_rows(sf_dir, "SELECT doc_id, text FROM documents")
        ).items()
    }
    assert (
        collect_by_doc_id(
            repeated_passages(spark, sf_dir), "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )
