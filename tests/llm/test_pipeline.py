"""Tests that each pipeline stage applies to the previous stage's output. Insults and credentials are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper

import corpus_pipeline
from tallyhouse.llm import packing, pieces
from tallyhouse.llm.frames import checkpoint_and_cleanup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_same_rows, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (doc_id, text, None, "hot", None if text is None else len(text))
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(14)
    texts = {doc_id: generate_words(rng, 150) for doc_id in range(200)}
    for doc_id in range(0, 200, 4):
        texts[doc_id][50:50] = ["blork", *generate_words(rng, 3), "snarf"]
    texts[201], texts[202] = texts[1], apply_random_edits(rng, texts[2], 1)
    texts[203] = ["before", *texts[3][:60], *generate_words(rng, 90)]
    texts[204] = texts[5][10:70]
    texts[205] = ["password", "=", "hunter2hunter2", "end"]
    # This span's only earlier source is filtered out as toxic before substring deduplication, so the span is kept.
    texts[206] = [*texts[0][60:130], *generate_words(rng, 90)]
    return {doc_id: " ".join(words) for doc_id, words in texts.items()} | dict(
        enumerate(EDGE_CASE_TEXTS, start=300)
    )


def test_stages_remove_injected_defects_and_preserve_clean_documents(
    spark, tmp_path, planted
):
    rows = [*planted.items(), (7, planted[7]), (None, "no id")]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    )
    colliding_columns = {
        name: lit("mine") for name in ("score", "n_words", "secrets", "others", "a.b")
    }
    docs = input_docs = spark.read.parquet(
        f"{corpus_dir}/documents.parquet"
    ).withColumns(colliding_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_and_cleanup(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes

    expected = {
        doc_id: text
        for doc_id, text in planted.items()
        if doc_id not in (*range(0, 200, 4), 201, 202, 204)
    }
    expected |= {
        203: " ".join(["before", *planted[203].split()[61:]]),
        205: "password = [SECRET] end",
        None: "no id",
    }
    assert docs.count() == len(expected)
    assert collect_by_doc_id(docs, "text", "n_chars", "score", "secrets") == {
        doc_id: (text, None if text is None else len(text), "mine", "mine")
        for doc_id, text in expected.items()
    }

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    plan = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        rows_of(plan), rows_of(corpus_pipeline.pack(spark, docs, corpus_dir))
    )
    assert {
        doc_id for [doc_id] in rows_of(plan.filter("batch_id IS NULL"), "doc_id")
    } == {300, 301}
    decoded = pieces.decode(
        plan.filter("doc_id < 300").withColumnRenamed("token_ids", "ids"),
        pieces.read_model(),
    )
    assert dict(rows_of(decoded, "doc_id", "decoded")) == {
        doc_id: expected[doc_id] for doc_id in range(300) if doc_id in expected
    }
    assert sum(
        sum(lengths) for [lengths] in rows_of(packing.fill_batches(plan), "lengths")
    ) == sum(len(ids) for [ids] in rows_of(plan, "token_ids"))
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for uri in plan.inputFiles()
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, "a"), (2, "b"), (3, None)], [(1, 0)]
    )
    out_dir = tmp_path / "out"
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        return docs.withColumn(
            "text",
            raise_error("stopped").cast("string") if len(calls) == 2 else upper("text"),
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(out_dir))
    assert (out_dir / "first").exists() and not (out_dir / "second").exists()

    for _ in range(2):
        stage_outputs = corpus_pipeline.run_with_checkpoints(
            spark, corpus_dir, str(out_dir)
        )
        assert_same_rows(
            rows_of(stage_outputs["second"], "doc_id", "text"), [(2, "B"), (3, None)]
        )
    assert calls == ["first", "second", "second"]


@pytest.mark.parametrize("changed", ["documents", "labels"])
def test_resume_rejects_changed_input(spark, tmp_path, monkeypatch, changed):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a")], [(1, 0)])
    out_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, sf_dir: docs)]
    )
    corpus_pipeline.run_with_checkpoints(spark, corpus_dir, out_dir)
    path = f"{corpus_dir}/{changed}.parquet"
    spark.read.parquet(path).withColumn("doc_id", col("doc_id") + 1).write.mode(
        "append"
    ).parquet(path)
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, out_dir)


def test_cli_writes_every_stage_for_empty_corpus(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([write_corpus(spark, tmp_path, [], []), str(tmp_path / "out")])
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: 0 rows" for name, _ in corpus_pipeline.STAGES
    ]
    assert (
        spark.read.parquet(str(tmp_path / "out" / "secrets")).dtypes
        == spark.createDataFrame([], SCHEMA).dtypes
    )
