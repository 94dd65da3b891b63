"""Tests that the similarity join finds exactly the same links as a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import jaccard
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.divide_skip import InvertedIndex, merge_skip
from tallyhouse.llm.frames import scratch
from tallyhouse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.queries import similar_documents
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    apply_random_edits,
    generate_words,
    generate_near_duplicate_corpus,
)
from tests.support import query_rows, rows_of

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")
token_sets = st.sets(st.integers(0, 30), min_size=1, max_size=20)


@given(
    st.lists(st.tuples(token_sets, st.integers(1, 3)), max_size=8), st.integers(1, 8)
)
def test_merge_skip_matches_brute_force_counts(weighted_postings, min_count):
    counts = Counter(
        entry for entries, weight in weighted_postings for entry in [*entries] * weight
    )
    merged = merge_skip(
        [sorted(entries) for entries, _ in weighted_postings],
        [weight for _, weight in weighted_postings],
        min_count,
    )
    assert list(merged) == sorted(
        pair for pair in counts.items() if pair[1] >= min_count
    )


@given(
    st.lists(token_sets, min_size=1, max_size=12),
    token_sets,
    st.integers(1, 12),
    st.sampled_from([1, 400]),
)
def test_divide_skip_matches_set_intersection(sets, query, min_overlap, copies):
    sets = sets * copies
    matches = InvertedIndex([np.array(sorted(tokens)) for tokens in sets]).search(
        np.array(sorted(query)), min_overlap, 15
    )
    expected = [
        (i, len(tokens & query))
        for i, tokens in enumerate(sets)
        if len(tokens & query) >= min_overlap and len(tokens) <= 15
    ]
    assert list(zip(*matches)) == expected


@pytest.mark.parametrize(
    "width, similarity, cell", [(4, 0.85, 512), (5, 0.8, 3), (1, 0.5, 7)]
)
def test_matches_brute_force_on_near_duplicates_and_edge_cases(
    spark, width, similarity, cell
):
    rows = generate_near_duplicate_corpus(width)
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), width, similarity, cell
    )
    assert collect_by_doc_id(
        clusters, *RESULT_COLUMNS
    ) == corpus.brute_force_similarity_components(rows, width, similarity)


def test_matches_brute_force_on_large_cluster_and_very_long_documents(spark):
    rng = random.Random(3)
    base = generate_words(rng, 120)
    long_doc = generate_words(rng, 150_000)
    texts = [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(300)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 500),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), cell_documents=100
    )
    assert collect_by_doc_id(
        clusters, *RESULT_COLUMNS
    ) == corpus.brute_force_similarity_components(rows, 5, 0.8)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_search(cell, threshold):
        raise AssertionError(f"a cell of {len(cell)} documents was searched")

    monkeypatch.setattr(jaccard, "_search", fail_on_search)
    base = " ".join(generate_words(random.Random(5), 120))
    rows = [(doc_id, f"{base} own{doc_id // 2}") for doc_id in range(3000)]
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), cell_documents=50
    )
    assert collect_by_doc_id(clusters, *RESULT_COLUMNS) == dict.fromkeys(
        range(3000), (117, 0, 2999)
    )


@pytest.mark.parametrize("cell", [1, 12])
def test_matches_brute_force_at_and_beyond_guaranteed_match_radius(spark, cell):
    rng = random.Random(6)
    base = [f"w{number}" for number in range(40)]
    # Dropping 4 of 40 words gives exactly half the Jaccard distance allowed by a similarity threshold of 0.8.
    texts = [
        rng.sample(base, 40 - rng.randrange(7))
        + generate_words(rng, rng.choice([0, 0, 1, 5]))
        for _ in range(150)
    ]
    rows = list(enumerate(map(" ".join, texts + texts[:20])))
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), 1, 0.8, cell_documents=cell
    )
    assert collect_by_doc_id(
        clusters, *RESULT_COLUMNS
    ) == corpus.brute_force_similarity_components(rows, 1, 0.8)


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of entries that each search assigns to its cells."""
    assign_cells, counts = jaccard._cells, []
    monkeypatch.setattr(
        jaccard,
        "_cells",
        lambda entries: counts.append(assign_cells(entries).count())
        or assign_cells(entries),
    )
    return counts


def test_sparse_cluster_has_bounded_replication_across_cells(spark, dealt):
    rng = random.Random(8)
    base = generate_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, 4))) for doc_id in range(800)
    ]
    clusters = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), 4, 0.85, cell_documents=32
    )
    assert collect_by_doc_id(
        clusters, *RESULT_COLUMNS
    ) == corpus.brute_force_similarity_components(rows, 4, 0.85)
    assert 0 < sum(dealt) < 4 * len(rows)


def test_templated_pages_quoting_different_articles_have_bounded_replication(
    spark, dealt
):
    rng = random.Random(9)
    template = generate_words(rng, 200)
    articles = [generate_words(rng, 40) for _ in range(150)]
    texts = [
        *articles,
        *(article + ["again"] for article in articles),
        *(template + article[:20] for article in articles),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    clusters = cluster_near_duplicates(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert collect_by_doc_id(
        clusters, *RESULT_COLUMNS
    ) == corpus.brute_force_similarity_components(rows, 5, 0.8)
    assert sum(dealt) <= 2 * len(rows)


def test_duplicate_doc_id_resolves_to_max_text(spark):
    rng = random.Random(10)
    text = " ".join(["z", *generate_words(rng, 30)])
    rows = [
        (1, " ".join(generate_words(rng, 300))),
        (1, text),
        (1, None),
        (2, text + " more"),
    ]
    assert rows_of(
        drop_near_duplicates(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ) == [(1, text)]


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    numbers = [str(number) for number in range(40)]
    texts = [
        numbers[:20],
        numbers[:17],
        numbers[20:],
        numbers[20:36],
        ["Ab"],
        ["aB"],
        ["É"],
        ["é"],
    ]
    clusters = cluster_near_duplicates(
        spark.createDataFrame(enumerate(map(" ".join, texts)), DOCUMENT_SCHEMA), 1, 0.85
    )
    assert dict(rows_of(clusters, "doc_id", "component_id")) == dict(
        enumerate([0, 0, 2, 3, 4, 4, 6, 7])
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A  b"), (1, "A  b"), (None, "a b"), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn(
        "component_id", lit("mine")
    )
    deduplicated = sorted(rows_of(drop_near_duplicates(docs)), key=repr)
    assert deduplicated == [
        (1, "A  b", "mine"),
        (3, None, "mine"),
        (4, None, "mine"),
        (None, "a b", "mine"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect()
        == []
    )


def test_finds_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(300, 400)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    with scratch() as materialize:
        actual = rows_of(
            find_connected_components(
                spark.createDataFrame([*edges, (7, None), (8, 8)], "a int, b int"),
                materialize,
            )
        )
    assert sorted(actual) == sorted(
        pair
        for pair in corpus.brute_force_connected_components(edges).items()
        if pair[0] != pair[1]
    )


def test_similar_documents_matches_brute_force_on_generated_data(spark, tables):
    data_dir = str(tables / "sf0.01")
    expected = corpus.brute_force_similarity_components(
        query_rows(data_dir, "SELECT doc_id, text FROM documents"), 4, 0.85
    )
    assert (
        collect_by_doc_id(similar_documents(spark, data_dir), *RESULT_COLUMNS)
        == expected
    )
