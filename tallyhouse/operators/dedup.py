"""Deterministic deduplication. ``dropDuplicates`` is unsuitable because it keeps an arbitrary row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, xxhash64

Columns = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark pushes the row number limit into each map task before the shuffle, so even a hot key
    shuffles at most ``n`` rows per task.
    """
    # Spark sorts on a cheap prefix of the first column and falls back to full row comparison on ties.
    # Leading with a hash avoids those ties when keys share a date or an ID prefix.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys are treated as equal."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def keep_last(df: DataFrame, keys: Columns, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    return keep_first(df, keys, [desc_nulls_last(name) for name in order_by])
