"""Warehouse storage: four tables under one root directory, with their quarantine tables and logs."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.upsert import require_unique_key
from tallyhouse.operators.validation import (
    REJECT_REASON_COLUMN,
    conform_to_schema,
    enforce_not_null,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog_tables import CatalogTable
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.versioned import PERIOD_DAYS, BatchId, Commit, VersionedTable
from tallyhouse.warehouse.lock import LEASE_DURATION, FencingToken, leased
from tallyhouse.warehouse.schema import (
    ALL_TABLES,
    UNIFIED_ROW_SCHEMA,
    CHANGE_FEED_SCHEMA,
    DIM_CUSTOMER,
    ERASURE_LOG_SCHEMA,
    FCT_EVENT,
    FCT_ORDER,
    INCIDENT_SCHEMA,
    LOADED_TABLES,
    MART_DAILY_SALES,
    QUALITY_RESULTS_SCHEMA,
    RUN_LOG_SCHEMA,
    TableSpec,
)

PERIOD_DAYS_SETTING = "spark.tallyhouse.periodDays"
# The customer table is small and its updates span all signup dates, so it uses long partition periods.
CUSTOMER_PERIOD_DAYS = 91
_INCIDENT_KEY = ["row_key", "table_name", "check_name", "incident_no"]

# One commit per loaded table.
WarehouseSnapshot = Mapping[TableSpec, Commit]


def quarantine_table(
    spark: SparkSession, root: str, feed: Feed, **options: Any
) -> VersionedTable:
    """Open a feed's date-partitioned quarantine table, holding delivery columns, parsed values and reject reasons."""
    schema = StructType(list(feed.parsed_schema)).add(REJECT_REASON_COLUMN, "string")
    return VersionedTable(
        spark, root, schema, dated_by="batch_date", period_days=1, **options
    )


class Warehouse:
    """The warehouse tables and logs. All state is in files under ``root``, so any process can take over from another.

    New fact tables are partitioned by week. Large deployments should set ``PERIOD_DAYS_SETTING`` to 1.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self.tables = {spec: self._open(spec) for spec in ALL_TABLES}
        self.customers = self.tables[DIM_CUSTOMER]
        self.orders = self.tables[FCT_ORDER]
        self.events = self.tables[FCT_EVENT]
        self.mart = self.tables[MART_DAILY_SALES]
        self.run_log = self._table("run_log", RUN_LOG_SCHEMA, (), "batch_date")
        self.quality_results = self._table(
            "quality_results", QUALITY_RESULTS_SCHEMA, (), "batch_date"
        )
        self.incidents = self._table(
            "incidents", INCIDENT_SCHEMA, _INCIDENT_KEY, "closed_on", masks_rows=True
        )
        self.changes = self._table(
            "change_feed",
            CHANGE_FEED_SCHEMA,
            (),
            "batch_date",
            period_days=1,
            gathers=False,
        )
        self.erasures = self._table("erasures", ERASURE_LOG_SCHEMA)
        self._quarantines: dict[Feed, VersionedTable] = {}
        self._fence: FencingToken | None = None
        self._published: dict[str, list[CatalogTable]] = {}
        self._publishing = threading.Lock()

    def quarantine(self, feed: Feed) -> VersionedTable:
        """Return the table of a feed's rows that were rejected by daily loads."""
        if feed not in self._quarantines:
            root = f"{self.root}/quarantine/{feed.name}"
            self._quarantines[feed] = quarantine_table(
                self.spark, root, feed, publish=self._commit
            )
        return self._quarantines[feed]

    def state(self, batch: BatchId | None = None) -> WarehouseSnapshot:
        """Return a snapshot of the loaded tables right after ``batch``, or the latest snapshot by default."""
        tables = {spec: self.tables[spec] for spec in LOADED_TABLES}
        return {
            spec: table.find(batch) if batch else table.latest()
            for spec, table in tables.items()
        }

    def state_before(self, batch: BatchId) -> WarehouseSnapshot:
        """Return a snapshot of the loaded tables right before ``batch``."""
        return {spec: self.tables[spec].before(batch) for spec in LOADED_TABLES}

    def stacked(self, snapshot: WarehouseSnapshot | None = None) -> DataFrame:
        """Union the three loaded tables into one schema, with ``table_name`` and the key as ``row_key`` first."""
        labeled_dfs = (
            self.tables[spec]
            .read(commit)
            .selectExpr(
                "*", f"'{spec.name}' AS table_name", f"string({spec.key}) AS row_key"
            )
            for spec, commit in (snapshot or self.state()).items()
        )
        return union_all(labeled_dfs).select(
            "table_name", "row_key", *UNIFIED_ROW_SCHEMA.names
        )

    def create(
        self, initial_data: Mapping[TableSpec, DataFrame] | None = None
    ) -> Warehouse:
        """Create any missing tables, and seed those that have never held rows from ``initial_data``.

        Columns are matched by name. Null or duplicate keys and missing required values raise
        an error and leave that table unchanged.
        """
        blank_specs = [spec for spec, table in self.tables.items() if table.is_blank()]
        run_concurrently(
            self.spark,
            *(
                partial(self._create, spec, (initial_data or {}).get(spec))
                for spec in blank_specs
            ),
        )
        return self

    def publish(self, namespace: str, with_day: bool = True) -> None:
        """Register the four tables in a Spark catalog namespace and keep them in sync.

        Later commits from any process are visible there immediately, without copying data. ``with_day`` adds the UTC
        day ``dt`` to the date-partitioned tables to enable partition pruning. An existing table of the same name that
        this warehouse didn't register is left unchanged.
        """
        if not self.files.exists(path := f"{self.root}/published/{namespace}"):
            self.files.publish_text(path, json.dumps({"with_day": with_day}))
        self._update_catalog()

    @contextmanager
    def exclusive_run(self, lease: timedelta = LEASE_DURATION) -> Iterator[None]:
        """Lock the warehouse for the full duration of a run. If the run is killed, its lock expires after ``lease``.

        A run that loses the lock to another is fenced off: it can no longer commit, not even an in-flight write.
        """
        with leased(self.files, self.root, lease) as self._fence:
            try:
                if self._fence.took_over:
                    logs = (
                        self.run_log,
                        self.quality_results,
                        self.incidents,
                        self.changes,
                        self.erasures,
                    )
                    for table in (
                        *self.tables.values(),
                        *logs,
                        *map(self.quarantine, FEEDS),
                    ):
                        if not table.is_blank():
                            table.touch()
                self._update_catalog()
                yield
                self._update_catalog()
            finally:
                self._fence = None

    def record(self, path: str, text: str) -> None:
        """Write a small text file under the root, unless this run has lost its lock."""
        self._commit(f"{self.root}/{path}", text)

    def _commit(self, path: str, text: str) -> None:
        if self._fence:
            self._fence.check()
        self.files.publish_text(path, text)

    def _commit_and_show(self, path: str, text: str) -> None:
        self._commit(path, text)
        self._update_catalog()

    def _update_catalog(self) -> None:
        with self._publishing:
            for namespace in self.files.names(f"{self.root}/published"):
                if namespace not in self._published:
                    options = json.loads(
                        self.files.read_text(f"{self.root}/published/{namespace}")
                    )
                    catalog_tables = (
                        CatalogTable(source, namespace, spec.name, **options)
                        for spec, source in self.tables.items()
                    )
                    self._published[namespace] = list(catalog_tables)
                for table in self._published[namespace]:
                    table.update()

    def _table(
        self, name: str, schema: StructType, *layout: Any, **options: Any
    ) -> VersionedTable:
        options.setdefault("publish", self._commit)
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, *layout, **options
        )

    def _open(self, spec: TableSpec) -> VersionedTable:
        fact_period_days = int(
            self.spark.conf.get(PERIOD_DAYS_SETTING, str(PERIOD_DAYS))
        )
        period_days = CUSTOMER_PERIOD_DAYS if spec is DIM_CUSTOMER else fact_period_days
        options = {"publish": self._commit_and_show, "masks_rows": bool(spec.dated_by)}
        return self._table(
            spec.name, spec.schema, [spec.key], spec.dated_by, period_days, **options
        )

    def _create(self, spec: TableSpec, df: DataFrame | None) -> None:
        self.tables[spec].create()
        if df is not None:
            df = enforce_not_null(
                conform_to_schema(df, spec.schema, spec.name), spec.required
            )
            require_unique_key(df, spec.key, spec.name)
            self.tables[spec].replace(df)
