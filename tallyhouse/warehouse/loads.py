"""Upsert cleaned rows into the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.repeats import repeats_among
from tallyhouse.operators.upsert import plan_inserts, plan_upsert
from tallyhouse.sources.parquet import is_large, staged
from tallyhouse.sources.versioned import (
    ADDS,
    EFFECT_COLUMN,
    FILE,
    NOTHING,
    REPLACES,
    BatchId,
    Commit,
    VersionedTable,
)
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER, TableSpec
from tallyhouse.warehouse.store import Warehouse

# An order, including its loaded_at, is replaced only by a strictly newer version. Customers and events
# are always overwritten but keep their original loaded_at.
UPSERT_RULES = {
    DIM_CUSTOMER: {"keep": ["loaded_at"]},
    FCT_ORDER: {"version": "updated_at"},
    FCT_EVENT: {"keep": ["loaded_at"]},
}
# Tables whose batches consist mostly of new keys.
_INSERT_HEAVY_TABLES = {FCT_EVENT}


def plan_load(
    spec: TableSpec,
    stored: DataFrame,
    batch_df: DataFrame,
    loaded_at: Column,
    step: str | None = None,
    new: DataFrame | None = None,
) -> DataFrame:
    """Plan a batch's changes to a table; see ``plan_upsert``. Each row includes the stored row as ``old`` and its ``FILE``.

    A row that ends up identical to the stored one still counts as updated, but is a no-op. All of ``stored`` is
    shuffled, so it should contain few rows beyond the batch's keys. ``new`` holds additional insert-only rows of the
    batch, whose keys occur nowhere else.
    """
    columns = (
        spec.key,
        *spec.content,
        loaded_at.alias("loaded_at"),
        *([step] if step else []),
    )
    rules = UPSERT_RULES[spec]
    row_struct = struct(*spec.schema.names)
    preserved_columns = [
        *rules.get("keep", []),
        "old",
        *([FILE] if FILE in stored.columns else []),
    ]
    options = {**rules, "keep": preserved_columns, "step": step, "is_narrow": True}
    planned = plan_upsert(
        stored.withColumn("old", row_struct),
        batch_df.select(*columns),
        spec.key,
        **options,
    )
    if new is not None:
        planned = union_all(
            [planned, plan_inserts(new.select(*columns), spec.key, step)]
        )
    is_noop = ~col("is_final") | col("old").eqNullSafe(row_struct)
    return planned.withColumn(
        EFFECT_COLUMN,
        when(is_noop, NOTHING).when(isnull("old"), ADDS).otherwise(REPLACES),
    )


def upsert(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    loaded_at: Column,
    step: str | None = None,
    batch: BatchId | None = None,
    **notes: str,
) -> Commit:
    """Upsert cleaned rows unless ``batch`` is already committed. ``rows`` should be cheap to evaluate twice.

    Only row groups that may contain the incoming keys are scanned, and only rows that actually change are replaced.
    """
    table = warehouse.tables[spec]
    if batch and (existing_commit := table.find(batch)):
        return existing_commit
    if spec not in _INSERT_HEAVY_TABLES or not is_large(rows):
        return table.write(
            plan_load(spec, table.probe(rows), rows, loaded_at, step), batch, notes
        )
    with staged(table.probe(rows)) as stored, repeats_among(
        [stored, rows], spec.key
    ) as split_duplicates:
        (matched, _), (upserts, inserts) = split_duplicates(stored), split_duplicates(
            rows
        )
        return table.write(
            plan_load(spec, matched, upserts, loaded_at, step, inserts), batch, notes
        )


def load_batch(
    warehouse: Warehouse, spec: TableSpec, batch_df: DataFrame, run_time: datetime
) -> Commit:
    """Upsert one cleaned batch. Null or duplicate keys fail the load and leave the table unchanged."""
    with staged(batch_df.select(spec.key, *spec.content)) as rows:
        return upsert(warehouse, spec, rows, lit(run_time))


def read_load_journal(table: VersionedTable, commit: Commit) -> DataFrame:
    """Read one load's rows with their ``action``, ``effect``, ``old`` row and, for daily loads, ``batch_date``."""
    row_type = table.schema.simpleString()
    return table.written_by(
        commit,
        f"action string, {EFFECT_COLUMN} string, old {row_type}, batch_date date",
    )


def read_changed_rows(table: VersionedTable, commit: Commit) -> DataFrame:
    """Return the rows from ``read_load_journal``, excluding no-ops."""
    return read_load_journal(table, commit).filter(col(EFFECT_COLUMN) != NOTHING)
