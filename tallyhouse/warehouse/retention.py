"""Permanent erasure of the email addresses and clickstream events of long-inactive customers.

An erasure is first recorded in a ledger, with the customer ids and the last batch date loaded before it. The ledger is
then applied to the tables, quarantines and change feed, so any run can finish an interrupted erasure. Raw feeds still
contain the erased data, so every replay also applies the ledger, each erasure right after its recorded batch date.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from tallyhouse.feeds import CUSTOMERS, EVENTS, FEEDS, Feed
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.versioned import DELETES, EFFECT_COLUMN, REPLACES, BatchId
from tallyhouse.warehouse.changes import append_changes
from tallyhouse.warehouse.mart import refresh_mart
from tallyhouse.warehouse.progress import Progress, date_of
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, TableSpec
from tallyhouse.warehouse.store import Warehouse

_ERASURE_WRITER = "erasure"
_PII_TABLES_BY_FEED = {CUSTOMERS: DIM_CUSTOMER, EVENTS: FCT_EVENT}


class IncompleteErasureError(RuntimeError):
    """Raised when erased data is gone from all tables but may remain in ``paths`` written by earlier runs."""

    def __init__(self, paths: list[str], manifest_path: str):
        super().__init__(
            f"{len(paths)} paths of earlier runs may hold erased data; delete those in {manifest_path}"
        )
        self.paths = paths


def find_dormant_customers(
    customers: DataFrame, orders: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ids of inactive customers with no signup, order or event timestamp at or after ``cutoff``."""
    recent_activity = [
        df.filter(greatest(*timestamp_cols, lit(None)) >= lit(cutoff)).select(
            "customer_id"
        )
        for df, timestamp_cols in (
            (customers, ["signup_ts"]),
            (orders, ["created_at", "updated_at"]),
            (events, ["event_ts"]),
        )
    ]
    inactive = customers.filter(~col("is_active")).select("customer_id")
    return inactive.join(
        union_all(recent_activity).distinct(), "customer_id", "left_anti"
    )


def erase_dormant(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Null out dormant customers' emails and delete their events. Orders are retained. The operation is idempotent.

    Returns this run's ledger entries as ``customer_id, events_deleted``. Superseded files written by this run are
    deleted. It may not delete those written by earlier runs, and raises ``IncompleteErasureError`` while any remain.
    """
    customers = warehouse.customers
    events = warehouse.events
    ledger = warehouse.erasures
    with warehouse.exclusive_run():
        Progress(warehouse).require_finished()
        finish_erasure(warehouse)
        dormant = find_dormant_customers(
            customers.read(), warehouse.orders.read(), events.read(), cutoff
        )
        event_counts = (
            events.read().groupBy("customer_id").agg(count("*").alias("events_deleted"))
        )
        last_batch_date = lit(
            max(filter(None, map(date_of, customers.history())), default=None)
        )
        entries = dormant.join(event_counts, "customer_id", "left").fillna(
            0, ["events_deleted"]
        )
        commit = ledger.write(
            entries.withColumn("erased_after", last_batch_date),
            BatchId(_ERASURE_WRITER, ledger.latest().version + 1),
        )
        finish_erasure(warehouse)
        _purge_superseded_paths(warehouse)
    return ledger.written_by(commit).drop("erased_after")


def finish_erasure(warehouse: Warehouse) -> None:
    """Apply the ledger's latest erasure wherever it is still pending. Runs call this before making any changes."""
    batch_number, _ = warehouse.erasures.latest().batches.get(
        _ERASURE_WRITER, (None, None)
    )
    if batch_number is None or warehouse.changes.find(
        batch := BatchId(_ERASURE_WRITER, batch_number)
    ):
        return
    erased = warehouse.erasures.written_by(warehouse.erasures.find(batch)).select(
        "customer_id", "erased_after"
    )

    def find_rows_to_erase(df: DataFrame) -> DataFrame:
        """Return the erased customers' rows that contain an email address or an event."""
        if "email" in df.columns:
            df = df.dropna(
                how="all",
                subset=[name for name in ("email", "event_id") if name in df.columns],
            )
        return lookup(
            df,
            erased.withColumnRenamed("erased_after", "place"),
            ["customer_id"],
            "inner",
        )

    def erase_from_table(spec: TableSpec, **overrides: str | None) -> None:
        table = warehouse.tables[spec]
        audit_cols = {"old": struct(*spec.schema.names), "batch_date": col("place")}
        df = find_rows_to_erase(table.locate())
        table.write(
            df.withColumns(
                {
                    **audit_cols,
                    **{name: lit(value) for name, value in overrides.items()},
                }
            ),
            batch,
        )
        table.purge()

    def redact_quarantine(feed: Feed) -> None:
        warehouse.quarantine(feed).amend(
            find_rows_to_erase, partial(without_erased_rejects, warehouse, feed), batch
        )

    run_concurrently(
        warehouse.spark,
        partial(erase_from_table, FCT_EVENT, **{EFFECT_COLUMN: DELETES}),
        partial(
            erase_from_table, DIM_CUSTOMER, email=None, **{EFFECT_COLUMN: REPLACES}
        ),
        *(partial(redact_quarantine, feed) for feed in _PII_TABLES_BY_FEED),
    )
    append_changes(warehouse)
    warehouse.changes.amend(
        find_rows_to_erase, partial(_redact_change_feed, erased), batch
    )


def list_superseded_paths(warehouse: Warehouse) -> list[str]:
    """List the paths that a retention policy may delete.

    All loads are appended to the change feed first, so no later run depends on these paths.
    """
    with warehouse.exclusive_run():
        Progress(warehouse).require_finished()
        finish_erasure(warehouse)
        append_changes(warehouse)
        if not warehouse.mart.is_blank():
            refresh_mart(warehouse)
        tables = (
            *warehouse.tables.values(),
            warehouse.changes,
            warehouse.incidents,
            *map(warehouse.quarantine, FEEDS),
        )
        return [path for table in tables for path in table.superseded()]


def list_erasure_dates(warehouse: Warehouse) -> list[date]:
    """List the batch dates whose load was followed by an erasure, in ascending order."""
    return sorted(
        day
        for [day] in warehouse.erasures.read()
        .select("erased_after")
        .dropna()
        .distinct()
        .collect()
    )


def reapply_erasures(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, batch_date: date
) -> DataFrame:
    """Apply the erasures that followed ``batch_date`` to a table's replayed rows, without re-evaluating dormancy.

    A row whose own ``erased_after`` is that date was restored from the change feed without its values, and is dropped.
    """
    erased = (
        warehouse.erasures.read()
        .filter(col("erased_after") == batch_date)
        .select("customer_id")
        .distinct()
    )
    flagged = lookup(df, erased.withColumn("_erased", lit(True)), ["customer_id"])
    return _redact_rows(
        spec, flagged, col("_erased") | (col("erased_after") == batch_date)
    ).drop("_erased")


def without_erased_rejects(
    warehouse: Warehouse, feed: Feed, rejects: DataFrame
) -> DataFrame:
    """Return a feed's rejects without the email addresses and events delivered before the customer's erasure."""
    if feed not in _PII_TABLES_BY_FEED:
        return rejects
    latest_erasures = (
        warehouse.erasures.read()
        .groupBy("customer_id")
        .agg(F.max("erased_after").alias("erased_after"))
    )
    joined = lookup(rejects, latest_erasures, ["customer_id"])
    return _redact_rows(
        _PII_TABLES_BY_FEED[feed], joined, col("batch_date") <= col("erased_after")
    ).drop("erased_after")


def _redact_rows(spec: TableSpec, df: DataFrame, is_erased: Column) -> DataFrame:
    is_retained = ~coalesce(is_erased, lit(False))
    if spec is DIM_CUSTOMER:
        return df.withColumn("email", when(is_retained, col("email")))
    return df.filter(is_retained) if spec is FCT_EVENT else df


def _redact_change_feed(erased: DataFrame, changes: DataFrame) -> DataFrame:
    """Redact the erased customers' email addresses and events in the change feed.

    Events keep only their key and load time, so that downstream replicas can delete them.
    """
    joined = lookup(
        changes,
        erased.select("customer_id", struct("erased_after").alias("erasure")),
        ["customer_id"],
    )
    is_retained = col("erasure").isNull()
    is_erased_event = ~is_retained & (col("table_name") == FCT_EVENT.name)
    return joined.withColumns(
        {
            "email": when(is_retained, col("email")),
            **{name: when(~is_erased_event, col(name)) for name in FCT_EVENT.content},
            "erased_after": when(
                is_erased_event, col("erasure.erased_after")
            ).otherwise(col("erased_after")),
        }
    )


def _purge_superseded_paths(warehouse: Warehouse) -> None:
    tables = (
        warehouse.customers,
        warehouse.events,
        warehouse.changes,
        *map(warehouse.quarantine, _PII_TABLES_BY_FEED),
    )
    uploads = (
        f"{warehouse.root}/uploads/{name}"
        for name in warehouse.files.names(f"{warehouse.root}/uploads")
    )
    remaining_paths = [*(path for table in tables for path in table.expire()), *uploads]
    if remaining_paths and not warehouse.erasures.read().isEmpty():
        manifest_path = f"erasures/to_delete/{uuid.uuid4().hex}.txt"
        warehouse.record(manifest_path, "\n".join(remaining_paths) + "\n")
        raise IncompleteErasureError(
            remaining_paths, f"{warehouse.root}/{manifest_path}"
        )
