"""Tests that blocked term-at-a-time search matches brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tallyhouse.llm.queries import nearest_vectors
from tallyhouse.llm.top_k import quantise_vectors, top_k
from tests.support import query_rows, rows_of

SPARSE_VECTOR_SCHEMA = "id long, terms array<int>, weights array<{}>"


def best(queries, candidates, k):
    results = []
    for query_id, query in queries.items():
        scores = (
            (sum(w * vector.get(t, 0) for t, w in query.items()), vec_id)
            for vec_id, vector in candidates.items()
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "kind, unit, block_postings", [("long", 1, 10**6), ("double", 0.25, 60)]
)
def test_sparse_rows_with_ties_negative_scores_and_no_common_term(
    spark, kind, unit, block_postings
):
    rng = random.Random(13)
    terms = [0, 0, 0, 1, 1, *range(2, 30), 10**9]
    vectors = {
        vec_id: {
            rng.choice(terms): rng.randint(-2, 2) * unit for _ in range(vec_id % 6)
        }
        for vec_id in range(-20, 130)
    }
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    invalid_rows = [(None, [0], [unit]), (500, None, None), (501, [0], [None])]
    df = spark.createDataFrame(
        rows + rows[:30] + invalid_rows, SPARSE_VECTOR_SCHEMA.format(kind)
    ).withColumn("shard", lit("mine"))
    result = top_k(df.filter("id % 5 = 0"), df, 7, block_postings=block_postings)
    assert sorted(rows_of(result)) == best(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0},
        vectors,
        7,
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    vectors = spark.createDataFrame(
        enumerate([[1.0, -0.1], [0.5], [], *invalid]), "key int, vector array<float>"
    )
    quantised = quantise_vectors(vectors, "key", "vector", scale=4)
    assert sorted(rows_of(quantised)) == [
        (0, [0, 1], [4, -1]),
        (1, [0], [2]),
        (2, [], []),
    ]
    result = top_k(quantised.filter("id = 0"), quantised, 5, exclude_self=False)
    assert sorted(rows_of(result)) == [(0, 1, 0, 17), (0, 2, 1, 8), (0, 3, 2, 0)]
    assert (
        top_k(quantised.limit(0), quantised, 5).collect()
        == top_k(quantised, quantised.limit(0), 5).collect()
        == []
    )


def test_raises_when_score_overflows_int64(spark):
    df = spark.createDataFrame(
        [(vec_id, [0], [2**32]) for vec_id in (1, 2)],
        SPARSE_VECTOR_SCHEMA.format("long"),
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k(df, df, 1).collect()


def test_accepts_large_norms_when_scores_fit_int64(spark):
    rows = [
        (0, [0, 1], [2**40, 2**40]),
        (1, [0], [256]),
        (2, [0, 1], [2**40, 1 - 2**40]),
    ]
    df = spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA.format("long"))
    assert sorted(rows_of(top_k(df.filter("id = 0"), df, 5))) == [
        (0, 1, 1, 2**48),
        (0, 2, 2, 2**40),
    ]


def test_duplicate_ids_use_last_row_in_sort_order(spark):
    df = spark.createDataFrame(
        [(0, [0], [1]), (1, [0], [2]), (1, [0], [7]), (1, [0], [3])],
        SPARSE_VECTOR_SCHEMA.format("long"),
    )
    assert sorted(rows_of(top_k(df, df, 5))) == [(0, 1, 1, 7), (1, 1, 0, 7)]


def test_report_matches_brute_force_on_generated_embeddings(spark, tables):
    sf_dir = str(tables / "sf0.01")
    rows = query_rows(sf_dir, "SELECT vec_id, embedding FROM embeddings")
    vectors = {
        vec_id: {term: math.floor(256 * x) for term, x in enumerate(vector)}
        for vec_id, vector in rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    assert sorted(rows_of(nearest_vectors(spark, sf_dir))) == best(queries, vectors, 5)
