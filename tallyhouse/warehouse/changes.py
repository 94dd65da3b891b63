"""Change data feed (CDC) for the three loaded tables. Each actual row change is written once, partitioned by date.

A new key emits an ``insert``, and an updated row emits ``before`` and ``after`` images. A row removed by a withdrawal
or an erasure emits a ``delete`` with its old values. Downstream replicas sync from the feed and withdrawals use it to
roll back, so neither needs superseded table files. Daily loads and streams append to the feed as they run; a standalone
batch load, which has no batch date, is picked up by the next call to ``append_changes``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from tallyhouse.operators.dedup import keep_first, keep_last
from tallyhouse.operators.joins import union_all
from tallyhouse.session import built_once, create_empty_df
from tallyhouse.sources.versioned import (
    ADDS,
    DELETES,
    EFFECT_COLUMN,
    Commit,
    VersionedTable,
)
from tallyhouse.warehouse.loads import read_changed_rows
from tallyhouse.warehouse.schema import CHANGE_FEED_SCHEMA, TableSpec
from tallyhouse.warehouse.store import WarehouseSnapshot, Warehouse

INSERT = "insert"
BEFORE = "before"
AFTER = "after"
DELETE = "delete"
# Commit metadata key under which a downstream table records the source table versions it has processed.
_PROCESSED_VERSIONS_KEY = "versions"


def position(
    consumer: VersionedTable, snapshot: WarehouseSnapshot
) -> dict[str, dict[str, int]]:
    """Build the commit metadata that marks ``consumer`` as caught up to ``snapshot``. Versions never decrease."""
    processed = consumer.last_note(_PROCESSED_VERSIONS_KEY) or {}
    return {
        _PROCESSED_VERSIONS_KEY: {
            spec.name: max(commit.version, processed.get(spec.name, -1))
            for spec, commit in snapshot.items()
        }
    }


def get_unprocessed_commits(
    warehouse: Warehouse, consumer: VersionedTable, snapshot: WarehouseSnapshot
) -> list[tuple[TableSpec, Commit]]:
    """Return the load, withdrawal and erasure commits after the consumer's ``position``, up to ``snapshot``."""
    processed = consumer.last_note(_PROCESSED_VERSIONS_KEY) or {}
    versions = {
        spec: range(processed.get(spec.name, -1) + 1, commit.version + 1)
        for spec, commit in snapshot.items()
    }
    commits = (
        (spec, warehouse.tables[spec].at(version))
        for spec in versions
        for version in versions[spec]
    )
    return [(spec, commit) for spec, commit in commits if commit.changes]


def append_changes(
    warehouse: Warehouse, snapshot: WarehouseSnapshot | None = None
) -> None:
    """Idempotently append changes to the feed up to ``snapshot``, which defaults to the current snapshot."""
    feed = warehouse.changes
    snapshot = snapshot or warehouse.state()
    if pending := get_unprocessed_commits(warehouse, feed, snapshot):
        entries = (
            _entries(spec, read_changed_rows(warehouse.tables[spec], commit), commit)
            for spec, commit in pending
        )
        feed.write(
            union_all([create_empty_df(warehouse.spark, CHANGE_FEED_SCHEMA), *entries]),
            notes=position(feed, snapshot),
        )


def read_changes_for_date(warehouse: Warehouse, batch_date: date) -> DataFrame:
    """Read the changes for one date. Withdrawals and erasures are assigned to the last date loaded before them."""
    return warehouse.changes.read(periods=warehouse.changes.periods_on([batch_date]))


def build_commit_predicate(commits: WarehouseSnapshot) -> str:
    """Build a SQL predicate matching the feed entries produced by any of the given commits."""
    return " OR ".join(
        f"table_name = '{spec.name}' AND version = {commit.version}"
        for spec, commit in commits.items()
    )


def apply_changes(spec: TableSpec, replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Idempotently apply change feed entries to a downstream replica of a table."""
    forward_changes = changes.filter(
        (col("table_name") == spec.name) & (col("change") != BEFORE)
    )
    return _overlay_changes(
        spec, replica, keep_last(forward_changes, [spec.key], ["version"]), DELETE
    ).drop("erased_after")


def undo_changes(spec: TableSpec, table: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll back a table's latest change feed entries. Rows whose values were later erased have ``erased_after`` set."""
    rollback_changes = changes.filter(
        (col("table_name") == spec.name) & (col("change") != AFTER)
    )
    return _overlay_changes(
        spec, table, keep_first(rollback_changes, [spec.key], ["version"]), INSERT
    )


def _overlay_changes(
    spec: TableSpec, base_df: DataFrame, entries: DataFrame, delete_change_type: str
) -> DataFrame:
    upserts = entries.filter(col("change") != delete_change_type).select(
        *spec.schema.names, "erased_after"
    )
    return union_all([base_df.join(entries, spec.key, "left_anti"), upserts])


def _entries(spec: TableSpec, changed_rows: DataFrame, commit: Commit) -> DataFrame:
    images = changed_rows.select("batch_date", _explode_change_images(spec)).filter(
        "change IS NOT NULL"
    )
    metadata_exprs = (
        f"'{spec.name}' AS table_name",
        f"string(row.{spec.key}) AS row_key",
        f"{commit.version} AS version",
    )
    return images.selectExpr("batch_date", "change", "row.*", *metadata_exprs)


@built_once
def _explode_change_images(spec: TableSpec) -> Column:
    """Explode a changed row into before and after images as ``change`` and ``row``. A missing image yields nulls."""

    def build_image(
        row: Column,
        default_type: str,
        skip_effect: str,
        override_effect: str,
        override_type: str,
    ) -> Column:
        change_type = when(
            col(EFFECT_COLUMN) == override_effect, override_type
        ).otherwise(default_type)
        return when(
            col(EFFECT_COLUMN) != skip_effect,
            struct(change_type.alias("change"), row.alias("row")),
        )

    before_image = build_image(
        col("old"),
        BEFORE,
        skip_effect=ADDS,
        override_effect=DELETES,
        override_type=DELETE,
    )
    after_image = build_image(
        struct(*spec.schema.names),
        AFTER,
        skip_effect=DELETES,
        override_effect=ADDS,
        override_type=INSERT,
    )
    return inline(array(before_image, after_image))
