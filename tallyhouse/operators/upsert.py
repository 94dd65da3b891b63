"""Upserts as pure functions that compute the row-level changes a batch makes to a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    every,
    first,
    format_string,
    isnotnull,
    lag,
    last,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)

from tallyhouse.operators.joins import union_all

INSERTED = "inserted"
UPDATED = "updated"
KEPT_STORED = "kept_stored"


def plan_upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    *,
    version: str | None = None,
    keep: Sequence[str] = (),
    remember: Sequence[str] = (),
    step: str | None = None,
    is_narrow: bool = False,
) -> DataFrame:
    """Return the batch annotated with each row's effect on ``stored``.

    A new key is inserted. An existing key is overwritten, even with null values. With a ``version``
    column, updates require a strictly greater version, so a stored null version is never replaced.
    The ``keep`` columns are insert-only. With a ``step`` column the batch is a series of batches,
    applied in ascending order, and the result is the same as loading them sequentially.

    The added columns are ``action``; ``is_final``, true for the last row applied to each key;
    and ``previous_<name>`` for each ``remember`` column, the value that the row overwrote.
    A null key, or a duplicate key within one step, fails the job.

    Set ``is_narrow`` to skip the semi join when ``stored`` has few rows beyond the batch's keys.
    """
    # Stored rows get a null step, so they sort first. The stored table isn't shuffled if the batch is small.
    required_cols = dict.fromkeys(
        [key, *([version] if version else []), *keep, *remember]
    )
    matched_df = (
        stored if is_narrow else stored.join(batch.select(key), key, "left_semi")
    ).select(*required_cols)
    combined_df = union_all(
        [batch.withColumn("_step", col(step) if step else lit(0)), matched_df]
    )

    key_window = Window.partitionBy(key).orderBy(asc_nulls_first("_step"))
    current_step = col("_step")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first, is_applied = row_number().over(key_window) == 1, lit(True)
    if version:
        is_newer = (col(version) > F.max(version).over(preceding_window)) & every(
            isnotnull(version)
        ).over(preceding_window)
        combined_df, is_applied = combined_df.withColumn(
            "_applies", is_first | is_newer
        ), coalesce("_applies", lit(False))

    action = (
        when(
            col(key).isNull() | (current_step == lag(current_step).over(key_window)),
            _invalid_key_error(key),
        )
        .when(is_first, INSERTED)
        .when(is_applied, UPDATED)
        .otherwise(KEPT_STORED)
    )
    previous_values = last(
        when(is_applied, struct(key, *remember)), ignorenulls=True
    ).over(preceding_window)
    plan_cols = {
        "action": action,
        "is_final": is_applied
        & (current_step == F.max(when(is_applied, current_step)).over(full_window)),
        **{
            f"previous_{name}": when(is_applied, previous_values[name])
            for name in remember
        },
        **{name: first(name).over(full_window) for name in keep},
    }
    return (
        combined_df.withColumns(plan_cols)
        .filter(current_step.isNotNull())
        .drop("_step", "_applies")
    )


def plan_inserts(batch: DataFrame, key: str, step: str | None = None) -> DataFrame:
    """Plan inserts for keys known to be new and unique, avoiding the shuffle in ``plan_upsert``."""
    action = when(col(key).isNull(), _invalid_key_error(key)).otherwise(INSERTED)
    return (batch.dropna(subset=step) if step else batch).withColumns(
        {"action": action, "is_final": lit(True)}
    )


def apply_upsert(stored: DataFrame, plan_df: DataFrame, key: str) -> DataFrame:
    """Apply an upsert plan to ``stored`` and return the full updated table."""
    final_df = plan_df.filter("is_final").select(*stored.columns)
    return stored.join(final_df, key, "left_anti").unionByName(final_df)


def require_unique_key(df: DataFrame, key: str, table_label: str) -> None:
    """Raise if a key is null or repeated."""
    invalid_keys_df = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1))
    )
    invalid_count, example_key = invalid_keys_df.agg(count("*"), F.min(key)).first()
    if invalid_count:
        raise ValueError(f"{table_label} has a null or repeated {key}: {example_key}")


def _invalid_key_error(key: str) -> Column:
    return raise_error(
        format_string(f"the batch has a null or repeated {key}: %s", key)
    )
