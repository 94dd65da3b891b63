"""Many-to-one lookup joins and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``table``, which must be unique on the join keys ``on``.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides are shuffled for the join itself, and a table that was
    just grouped by the join key would reuse its partitioning. A null-safe comparison forces that
    shuffle. Null keys still never match unless ``match_nulls`` is set.

    Consecutive lookups on the same key would share a shuffle and lose skew handling: join their tables first.
    """
    if not match_nulls:
        table = table.filter(reduce(and_, (col(name).isNotNull() for name in on)))
    right_keys = {name: f"_their_{name}" for name in on}
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(right_keys[name])) for name in on)
    )
    return rows.join(table.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
