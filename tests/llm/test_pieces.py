"""Tests that chunked encoding produces the same token IDs as running SentencePiece on the full text."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.pieces import (
    build_chunk_table,
    count_tokens,
    decode,
    encode,
    read_model,
    round_trip,
)
from tallyhouse.llm.queries import piece_round_trip
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, collect_by_doc_id
from tests.support import query_rows, rows_of


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def whole(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(10)
    parts = [" ", " ", "  ", " " * 19, "▁", "\n", "\t", "the", "Hello", "<s>"]
    parts += ["é", "e\u0301", "世界", "\U0001f6d2", "\ufffd"]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)
    )
    return [
        *EDGE_CASE_TEXTS,
        " ",
        "▁",
        "a ",
        " a",
        "<0x41>",
        "the end " * 600_000,
        *random_texts,
    ]


@pytest.mark.parametrize("max_chunks", [0, 20, 10_000])
def test_round_trip_matches_sentencepiece_for_any_chunk_table_size(
    spark, model, whole, texts, max_chunks
):
    docs = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA).repartition(4)
    chunk_table = build_chunk_table(docs, model, max_chunks)
    assert len(chunk_table) <= max_chunks and (len(chunk_table) > 20) == (
        max_chunks > 20
    )
    actual = {
        doc_id: (ids, decoded)
        for doc_id, _, ids, decoded in rows_of(round_trip(docs, model, chunk_table))
    }
    for doc_id, text in enumerate(texts):
        ids = whole.encode(text or "")
        assert actual[doc_id] == (ids, whole.decode(ids) if ids else "")


@pytest.mark.parametrize("lowest, highest", [(0, 300), (259, 32_000)])
def test_decode_matches_sentencepiece_for_random_ids(
    spark, model, whole, lowest, highest
):
    rng = random.Random(11)
    id_lists = [
        [rng.randrange(lowest, highest) for _ in range(rng.randrange(1, 6))]
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [], None, [None]]], "ids array<int>"
    )
    assert [text for [text] in rows_of(decode(df, model), "decoded")] == [
        *map(whole.decode, id_lists),
        "",
        "",
        "",
    ]


def test_duplicate_rows_null_ids_and_column_name_collisions(spark, model, whole):
    docs = spark.createDataFrame([(None, "a b")] * 2, DOCUMENT_SCHEMA).withColumns(
        {"ids": lit(0), "chunk": lit(1)}
    )
    assert (
        rows_of(encode(docs, model), "ids", "chunk") == [(whole.encode("a b"), 1)] * 2
    )
    assert rows_of(count_tokens(docs, model), "n_tokens", "ids") == [(2, 0)] * 2


def test_empty_input(spark, model):
    assert encode(spark.createDataFrame([], DOCUMENT_SCHEMA), model).collect() == []


def test_report_hashes_token_ids_and_decoded_texts(spark, tables, whole):
    sf_dir, expected = str(tables / "sf0.01"), {}
    for doc_id, text in query_rows(sf_dir, "SELECT doc_id, text FROM documents"):
        ids = whole.encode(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), whole.decode(ids))
        )
        expected[doc_id] = (len(ids), *digests)
    assert (
        collect_by_doc_id(
            piece_round_trip(spark, sf_dir), "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )
