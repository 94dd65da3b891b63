"""Tests for exact nearest-neighbour search and classification quality on held-out texts. All insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import block_max
from tallyhouse.llm.block_max import BlockMaxIndex, SparseRows
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    generate_words,
)
from tests.support import rows_of

INSULTS = ["blork", "snarf", "grüb", "zonk", "plimp", "drex"]
LABELS_SCHEMA = "doc_id long, toxic int"


def expand_terms(insults):
    return [term for word in insults for term in (word, f"{word[:3]}*")]


@pytest.fixture(scope="module")
def labelled():
    rng, rows = random.Random(5), []
    for doc_id in range(400):
        words = generate_words(rng, 60, vocabulary=300) + rng.choices(
            INSULTS, k=rng.randrange(2, 5) * (doc_id % 5 == 0)
        )
        rows.append(
            (doc_id, " ".join(rng.sample(words, len(words))), int(doc_id % 5 == 0))
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs = spark.createDataFrame(
        [(doc_id, text) for doc_id, text, _ in labelled], DOCUMENT_SCHEMA
    )
    labels = [(doc_id, toxic) for doc_id, _, toxic in labelled if doc_id < 300]
    return fit_toxicity(
        docs,
        spark.createDataFrame(
            [*labels, *labels[:9], (None, 1), (301, None), (999, 1)], LABELS_SCHEMA
        ),
    )


def to_sparse_rows(dense):
    return SparseRows(
        dense.nonzero()[1], dense[dense > 0], np.count_nonzero(dense, axis=1)
    )


def get_informative_terms(model):
    return model.vocabulary.terms[: model.vocabulary.n_telling].to_pylist()


@pytest.mark.parametrize("block_rows", [64, 512])
def test_block_max_search_matches_brute_force(block_rows):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.06) / 4
    ids = rng.permutation(3000)
    neighbours, similarities = BlockMaxIndex(
        ids, to_sparse_rows(dense), block_rows
    ).search(to_sparse_rows(dense[:300]), 10)
    for scores, rows, values in zip(
        dense[:300] @ dense.T, neighbours, similarities, strict=True
    ):
        expected = [row for row in np.lexsort((ids, -scores))[:10] if scores[row]]
        assert (
            rows[values > 0].tolist() == expected
            and values[values > 0].tolist() == scores[expected].tolist()
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    dense = np.repeat(np.eye(10), 8, axis=0) + 0.01
    original_score = block_max._Block.score
    calls = []
    monkeypatch.setattr(
        block_max._Block,
        "score",
        lambda *args: calls.append(1) or original_score(*args),
    )
    neighbours, _ = BlockMaxIndex(np.arange(80), to_sparse_rows(dense), 8).search(
        to_sparse_rows(dense[40:41]), 3
    )
    assert neighbours.tolist() == [[40, 41, 42]] and len(calls) == 1


def test_neighbours_are_nearest_by_tf_idf_cosine_over_all_words(spark, labelled, model):
    assert get_informative_terms(model) == sorted(expand_terms(INSULTS))
    stems = {word: [f"{word[:3]}*"] for word in INSULTS}
    counts = {
        doc_id: Counter(t for w in text.split() for t in (w, *stems.get(w, [])))
        for doc_id, text, _ in labelled
    }
    vocab = set().union(*map(counts.get, range(300)))
    doc_freq = Counter(term for tf in counts.values() for term in tf)
    idf = {term: math.log(401 / (1 + doc_freq[term])) + 1 for term in vocab}

    def tf_idf(term, count):
        return (
            2 * count if term in expand_terms(INSULTS) else 1 + math.log(count)
        ) * idf.get(term, 0)

    weights = {
        doc_id: {term: tf_idf(term, count) for term, count in tf.items()}
        for doc_id, tf in counts.items()
    }

    def cosine(a, b):
        norms = math.prod(math.hypot(*weights[doc_id].values()) for doc_id in (a, b))
        return round(
            sum(weight * weights[b].get(term, 0) for term, weight in weights[a].items())
            / (norms or 1),
            12,
        )

    held_out = spark.createDataFrame(
        [(doc_id, text) for doc_id, text, _ in labelled[300:]], DOCUMENT_SCHEMA
    )
    for doc_id, (predicted, neighbours) in collect_by_doc_id(
        score_toxicity(held_out, model), "predicted", "neighbours"
    ).items():
        expected = sorted(
            (-cosine(doc_id, other), other)
            for other in range(300)
            if cosine(doc_id, other)
        )[:15]
        assert [row.doc_id for row in neighbours] == [other for _, other in expected]
        assert [-row.similarity for row in neighbours] == pytest.approx(
            [distance for distance, _ in expected], abs=1e-11
        )
        assert predicted == labelled[doc_id][2] and len(neighbours) == 15


def test_edge_case_texts_duplicate_rows_and_column_name_collisions(spark, model):
    toxic_texts = ["fine " * 300_000 + "BLORK, “Grüb”! " * 20] * 2
    docs = spark.createDataFrame(
        [(None, text) for text in EDGE_CASE_TEXTS + toxic_texts], DOCUMENT_SCHEMA
    )
    scored = score_toxicity(
        docs.withColumns({"score": lit("mine"), "term": lit(1)}), model
    ).collect()
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 <= row.score <= 1 and row.term == 1 for row in scored)
    assert scored[-1] == scored[-2] and scored[-1].terms == [
        "blo*",
        "blork",
        "grü*",
        "grüb",
    ]


def test_near_duplicate_toxic_texts_do_not_make_neutral_words_informative(
    spark, labelled
):
    rng = random.Random(6)
    spam = [f"rare{i}" for i in range(200)] + INSULTS[:3]
    rows = [
        *labelled,
        *(
            (doc_id, " ".join(apply_random_edits(rng, spam, 2)), 1)
            for doc_id in range(400, 440)
        ),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert not [
        term
        for term in get_informative_terms(fit_toxicity(df, df))
        if term[4:].isdigit()
    ]


def test_deduplicates_examples_by_id_keeping_max_text(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 0), (1, "b", 0), (2, None, 0)],
        f"{DOCUMENT_SCHEMA}, toxic int",
    )
    fitted = fit_toxicity(df, df)
    assert fitted.vocabulary.terms.to_pylist() == ["b"] and dict(
        zip(fitted.index.ids, fitted.labels)
    ) == {1: 1, 2: 0}


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_predicts_non_toxic_without_training_examples(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    scored = score_toxicity(
        docs, fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert rows_of(scored, "score", "predicted") == [(0.0, 0)] * len(rows)


def test_held_out_recall_precision_and_calibration(spark, tables):
    sf_dir = tables / "sf0.1"
    labels = spark.read.parquet(str(sf_dir / "labels.parquet"))
    held_out = (
        toxicity_scores(spark, str(sf_dir)).filter("held_out").join(labels, "doc_id")
    )
    score, predicted, toxic = np.array(
        rows_of(held_out, "score", "predicted", "toxic")
    ).T
    # Recall is capped: 5% of toxic labels belong to junk texts that no longer contain their insults.
    assert (predicted * toxic).sum() >= max(0.92 * toxic.sum(), 0.97 * predicted.sum())
    assert ((score - toxic) ** 2).mean() < 0.01 and abs(
        score.mean() - toxic.mean()
    ) < 0.01
