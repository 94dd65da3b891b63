"""Data quality checks that count violations of table constraints Parquet can't enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import union_all


@dataclass(frozen=True)
class TableChecks:
    """Primary key, row-level and foreign key constraints for one table.

    ``row_checks`` maps check names to predicates that are true for invalid rows.
    ``foreign_keys`` maps check names to a foreign key column and the table it references.
    """

    name: str
    rows: DataFrame
    key: str
    row_checks: Mapping[str, Column] = field(default_factory=dict)
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def count_violations(tables: Sequence[TableChecks]) -> DataFrame:
    """Return ``table_name, check_name, violations`` for every check, plus ``bad_key`` per table."""
    key_violations = [_count_key_violations(table, tables) for table in tables]
    row_violations = [
        _aggregate_check_counts(
            table.rows,
            {
                (table.name, check): count_if(is_invalid)
                for check, is_invalid in table.row_checks.items()
            },
        )
        for table in tables
        if table.row_checks
    ]
    return union_all([*key_violations, *row_violations])


def _count_key_violations(
    parent: TableChecks, tables: Sequence[TableChecks]
) -> DataFrame:
    """Count a table's null or duplicate primary keys and orphaned references to it, in one shuffle and without a join.

    Map-side partial aggregation keeps hot keys from skewing the shuffle.
    """
    foreign_keys = {
        (child.name, check): child.rows.select(col(column).alias("key")).dropna()
        for child in tables
        for check, (column, referenced_table) in child.foreign_keys.items()
        if referenced_table == parent.name
    }
    sources = [parent.rows.select(col(parent.key).alias("key")), *foreign_keys.values()]
    key_counts = (
        union_all(keys.withColumn("source", lit(i)) for i, keys in enumerate(sources))
        .groupBy("key")
        .agg(
            *(
                count_if(col("source") == i).alias(f"rows_{i}")
                for i in range(len(sources))
            )
        )
    )
    parent_count = col("rows_0")
    count_exprs = {
        (parent.name, "bad_key"): F.sum(
            when(col("key").isNull() | (parent_count > 1), parent_count)
        )
    }
    for i, check in enumerate(foreign_keys, start=1):
        count_exprs[check] = F.sum(when(parent_count == 0, col(f"rows_{i}")))
    return _aggregate_check_counts(key_counts, count_exprs)


def _aggregate_check_counts(
    df: DataFrame, count_exprs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Evaluate the aggregates in ``count_exprs`` and return one row per ``(table, check)`` key."""
    results = (
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            coalesce(count, lit(0)).alias("violations"),
        )
        for (table, check), count in count_exprs.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))
