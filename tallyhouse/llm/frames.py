"""DataFrame helpers for adding result columns and checkpointing between the steps of an operator."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tallyhouse.sources.parquet import stage, staged

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CheckpointFn = Callable[[DataFrame], DataFrame]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text``, dropping rows with a null id."""
    return docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing one with the greatest ``text``."""
    rank_col = get_unused_column_name(docs)
    ranked = docs.withColumn(
        rank_col, row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def get_columns(df: DataFrame, but: str | None = None) -> list[Column]:
    """Return all columns except ``but`` in order, quoting their names to handle special characters."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.columns if name != but
    ]


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Evaluate ``struct`` once per row, and add or replace a column for each of the given ``fields``."""
    temp_col = get_unused_column_name(df)
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def with_joined_fields(
    df: DataFrame,
    results: DataFrame,
    join_key: str,
    build_struct: Callable[[Column], Column],
    fields: Iterable[str],
) -> DataFrame:
    """Like ``with_struct_fields``, but ``build_struct`` receives the single matching row of ``results``, or null."""
    temp_col = get_unused_column_name(df)
    match = col(temp_col)
    joined = df.join(
        results.select(F.struct("*").alias(temp_col)),
        col(join_key) == match[join_key],
        "left",
    )
    return with_struct_fields(joined, build_struct(match), fields).drop(temp_col)


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that may drop rows or change ``text``, preserving all other columns regardless of name."""
    transformed = transform(
        docs.select(
            "doc_id", "text", F.struct(*get_columns(docs, but="text")).alias("others")
        )
    )
    return transformed.select("text", "others.*").select(*get_columns(docs))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, where it survives executor loss, and delete its shuffles."""
    with freeing_shuffles(df.sparkSession):
        return stage(df)


@contextmanager
def scratch() -> Iterator[CheckpointFn]:
    """Yield a function like ``checkpoint_and_cleanup`` whose checkpoints are deleted when the context exits."""
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            with freeing_shuffles(df.sparkSession):
                return stack.enter_context(staged(df))

        yield checkpoint


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so queries run in this context delete their shuffle files on completion."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )
