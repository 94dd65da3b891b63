"""Tests that bucket boundaries minimise padding and that batches cover every token within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.packing import (
    BATCH_TOKENS,
    MAX_LENGTH,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from tallyhouse.llm.pieces import read_model
from tallyhouse.llm.queries import length_batches
from tests.support import assert_same_rows, query_rows, rows_of

LENGTH_SCHEMA = "doc_id long, n_tokens long"


def padded_size(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_boundaries_minimise_padding(histogram, buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(buckets - 1, len(shorter)))
    actual = find_optimal_boundaries(histogram, buckets)
    assert len(actual) <= buckets and actual == sorted(set(actual))
    assert padded_size(histogram, actual) == min(
        padded_size(histogram, [*bounds, longest]) for bounds in candidates
    )


def test_assigns_each_token_to_one_batch_within_budget(spark):
    rng = random.Random(12)
    rows = [
        *((doc_id, rng.choice([17, rng.randrange(1, 200)])) for doc_id in range(900)),
        (900, 64),
        (901, 50_000),
    ]
    lengths = spark.createDataFrame(rows, LENGTH_SCHEMA)
    plan = plan_batches(lengths, max_length=64, buckets=4, batch_tokens=300)
    sequences = defaultdict(list)
    batches = defaultdict(list)
    for row in plan.collect():
        sequences[row.doc_id].append((row.token_start, row.n_tokens))
        batches[row.batch_id].append(row)
    for doc_id, size in rows:
        assert sorted(sequences[doc_id]) == [
            (start, min(64, size - start)) for start in range(0, size, 64)
        ]

    boundaries = find_optimal_boundaries(
        Counter(size for spans in sequences.values() for _, size in spans), 4
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        [width] = {min(b for b in boundaries if b >= row.n_tokens) for row in batch}
        assert {row.padded_length for row in batch} == {width} and width * len(
            batch
        ) <= 300
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
    assert (
        sum(len(batch) < 300 // batch[0].padded_length for batch in batches.values())
        <= 4
    )
    assert_same_rows(
        rows_of(plan_batches(lengths.repartition(5), 64, 4, 300)), rows_of(plan)
    )


def test_empty_documents_nulls_duplicate_rows_and_column_name_collisions(spark):
    lengths = spark.createDataFrame(
        [(1, 0), (2, None), (3, 5), (3, 5), (None, 5)], LENGTH_SCHEMA
    )
    plan = plan_batches(lengths.withColumns({"bucket": lit("mine"), "range": lit(1)}))
    expected = [(1, 0, None), (2, 0, None), (3, 5, 0), (3, 5, 0), (None, 5, 0)]
    assert_same_rows(rows_of(plan, "doc_id", "n_tokens", "batch_id"), expected)
    assert plan_batches(lengths.limit(0)).collect() == []


def test_fill_batches_preserves_document_tokens(spark):
    encoded = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, [])], "doc_id long, ids array<int>"
    )
    plan = plan_batches(
        encoded.withColumn("n_tokens", F.size("ids")),
        max_length=4,
        buckets=1,
        batch_tokens=8,
    )
    batches = fill_batches(plan, encoded, pad_id=-1).collect()
    assert sorted(
        sequence
        for row in batches
        for sequence in zip(row.doc_ids, row.lengths, row.input_ids)
    ) == [
        (1, 1, [5, -1, -1, -1]),
        (1, 4, [1, 2, 3, 4]),
        (2, 2, [6, 7, -1, -1]),
    ]


def test_length_batches_packs_generated_documents_by_actual_token_count(spark, tables):
    sf_dir = str(tables / "sf0.01")
    processor = SentencePieceProcessor(model_proto=read_model())
    sizes = {
        doc_id: len(processor.encode(text))
        for doc_id, text in query_rows(sf_dir, "SELECT doc_id, text FROM documents")
    }
    expected = [
        (doc_id, start, min(n - start, MAX_LENGTH))
        for doc_id, n in sizes.items()
        for start in range(0, n or 1, MAX_LENGTH)
    ]
    plan = length_batches(spark, sf_dir).collect()
    tokens_per_batch = Counter()
    assert sorted(row[:3] for row in plan) == sorted(expected)
    for row in plan:
        tokens_per_batch[row.batch_id] += row.padded_length
    assert (
        all(row.n_tokens <= row.padded_length for row in plan)
        and max(tokens_per_batch.values()) <= BATCH_TOKENS
    )
    assert sorted(tokens_per_batch) == list(range(len(tokens_per_batch))) and len(
        {row[-2:] for row in plan}
    ) == len(plan)
