"""Five-stage pipeline that turns raw documents into batched token sequences for training.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is written to Parquet before
the next one starts. All but the last preserve the input columns and keep ``n_chars`` in sync with ``text``.
Null and empty texts pass through every stage and are not assigned a batch. Empty input produces empty tables.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tallyhouse.dataset import Dataset
from tallyhouse.llm import jaccard, packing, pieces, secret_scan, substrings, toxicity
from tallyhouse.llm.frames import (
    transform_preserving_columns,
    scratch,
    checkpoint_and_cleanup,
)
from tallyhouse.llm.queries import get_training_labels
from tallyhouse.llm.run_folder import RunFolder
from tallyhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Keep all if there are no labels."""
    model = toxicity.fit_toxicity(docs, get_training_labels(spark, sf_dir))
    return transform_preserving_columns(
        docs,
        lambda df: toxicity.score_toxicity(df, model).filter(col("predicted") == 0),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster (Jaccard threshold 0.8, five-word shingles) and drop duplicate rows."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document. Drop documents that lose all their words."""
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return _recompute_n_chars(
        transform_preserving_columns(
            docs, lambda df: substrings.remove_duplicate_spans(df).filter(should_keep)
        )
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and high-entropy tokens with a placeholder. No rows are dropped."""
    redacted_text = secret_scan.redacted(col("text"), col("secrets"))
    return _recompute_n_chars(
        transform_preserving_columns(
            docs,
            lambda df: secret_scan.find_secrets(df).withColumn("text", redacted_text),
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as ``token_ids`` and assign sequences to batches. Long documents are split, not truncated.

    The result is self-contained: ``packing.fill_batches`` converts it to padded matrices without the source text.
    """
    encoded_df = pieces.encode(docs.select("doc_id", "text"), pieces.read_model())
    return packing.plan_batches(
        encoded_df.withColumn("n_tokens", size("ids")), tokens="ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, with the ``labels.parquet`` beside it.

    The tables between the stages lie in the shared checkpoint folder while the run lasts. To keep the cleaned texts,
    call ``run_into``.
    """
    docs = Dataset(spark, sf_dir).read("documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return checkpoint_and_cleanup(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but save each stage's output in ``out_dir`` under the stage name and return all outputs.

    ``secrets`` holds the cleaned text and ``packing`` the batches. A rerun resumes after the last
    completed stage. Raises ``ValueError`` if the input files have changed between runs.
    """
    dataset = Dataset(spark, sf_dir)
    run_folder = RunFolder(
        spark, out_dir, {name: dataset.read(name) for name in ("documents", "labels")}
    )
    docs, tables = dataset.read("documents"), {}
    for name, stage in STAGES:
        docs = tables[name] = run_folder.table(
            name, partial(stage, spark, docs, sf_dir)
        )
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training batches."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="folder for one table per stage; give the same one to resume"
    )
    options = parser.parse_args(argv)
    for name, table in run_with_checkpoints(
        build_session(), options.data_dir, options.out_dir
    ).items():
        print(f"{name}: {table.count()} rows")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
