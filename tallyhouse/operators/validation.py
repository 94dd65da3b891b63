"""Prioritised validation rules, and helpers that split rows into clean and rejected."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

REJECT_REASON_COLUMN = "reject_reason"

# Maps each reject reason to its failure condition, in priority order.
Rules = Mapping[str, Column]


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing any of the columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{table_label} lacks the columns {', '.join(missing_cols)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, table_label: str = "the table"
) -> DataFrame:
    """Select the schema's columns by name in schema order, cast them to its types and drop all others."""
    require_columns(df, schema.names, table_label)
    return df.selectExpr(*build_cast_exprs(schema))


def build_cast_exprs(schema: StructType) -> list[str]:
    """Return SQL expressions that cast each of the schema's columns to its declared type."""
    return [
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]


def enforce_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add a runtime check that fails any job that reads a null from one of the columns."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )


def absent(col_name: str) -> Column:
    """Return a condition that is true when the column is null."""
    return col(col_name).isNull()


def not_in_accepted_values(col_name: str, accepted_values: Iterable[str]) -> Column:
    """Return a condition that is true when the column is null or not an accepted value."""
    return absent(col_name) | ~col(col_name).isin(*accepted_values)


def out_of_range(col_name: str, low: Column | float, high: Column | float) -> Column:
    """Return a condition that is true when the column is null or outside the bounds. Null bounds are ignored."""
    return absent(col_name) | (col(col_name) < low) | (col(col_name) > high)


def first_failed_rule(rules: Rules) -> Column:
    """Return the reject reason of the first rule that a row fails, or null for a valid row."""
    return coalesce(
        *(when(is_violated, reason) for reason, is_violated in rules.items())
    )


def tag_rejects(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``reject_reason`` column with each row's first failed rule."""
    return df.withColumn(REJECT_REASON_COLUMN, first_failed_rule(rules))


def explode_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and failed rule, with a 1-based ``priority`` and an ``is_first`` flag."""
    violations = array_compact(
        array(
            *(
                when(
                    is_violated,
                    struct(
                        lit(reason).alias(REJECT_REASON_COLUMN),
                        lit(priority).alias("priority"),
                    ),
                )
                for priority, (reason, is_violated) in enumerate(rules.items(), start=1)
            )
        )
    )
    return (
        df.select("*", posexplode(violations).alias("_place", "_finding"))
        .select("*", "_finding.*", (col("_place") == 0).alias("is_first"))
        .drop("_place", "_finding")
    )


def accepted_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that pass all rules, without the ``reject_reason`` column."""
    return tagged_df.filter(col(REJECT_REASON_COLUMN).isNull()).drop(
        REJECT_REASON_COLUMN
    )


def rejected_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that fail at least one rule."""
    return tagged_df.filter(col(REJECT_REASON_COLUMN).isNotNull())
