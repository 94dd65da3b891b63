"""Jobs that load each feed as a single batch into a copy of the stored warehouse.

The copy is created in the output directory. If a warehouse already exists there, it is used as the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.cleaning import screen_customers, screen_orders, screened_events
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, EVENTS, ORDERS
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.validation import accepted_rows
from tallyhouse.plans.clean import export_feeds, validate_order_feed
from tallyhouse.plans.defaults import OPENING_TIME, RETENTION_CUTOFF, RUN_TIME
from tallyhouse.session import run_concurrently, resolve_output_dir
from tallyhouse.sources.parquet import staged, write_table
from tallyhouse.warehouse.loads import load_batch, upsert
from tallyhouse.warehouse.mart import build_initial_mart, refresh_mart
from tallyhouse.warehouse.quality import check_tables, report_failures
from tallyhouse.warehouse.retention import erase_dormant, finish_erasure
from tallyhouse.warehouse.schema import (
    ALL_TABLES,
    DIM_CUSTOMER,
    FCT_EVENT,
    FCT_ORDER,
    LOADED_TABLES,
    MART_DAILY_SALES,
    TableSpec,
)
from tallyhouse.warehouse.store import Warehouse


def take_over(
    data: Dataset,
    out_dir: str | None,
    specs: Sequence[TableSpec],
    opened_at: datetime = OPENING_TIME,
) -> Warehouse:
    """Open the warehouse in the output directory, seeding uninitialised tables from any stored data.

    The mart has no stored copy, so it is built from the stored orders with ``opened_at`` as its timestamp.
    """
    initial_tables = {
        spec: data.table_or_empty(spec)
        for spec in specs
        if spec is not MART_DAILY_SALES
    }
    if MART_DAILY_SALES in specs:
        initial_tables[MART_DAILY_SALES] = build_initial_mart(
            initial_tables[FCT_ORDER], opened_at
        )
    return Warehouse(
        data.spark, f"{resolve_output_dir(data.spark, out_dir)}/warehouse"
    ).create(initial_tables)


def load_into_copy(
    data: Dataset,
    out_dir: str | None,
    specs: Sequence[TableSpec],
    validated: DataFrame,
    run_time: datetime,
) -> Warehouse:
    """Initialise the tables in ``specs`` and upsert the batch's accepted rows into the first one.

    Initialisation runs concurrently with validating and staging the batch. If ``specs`` includes
    the mart, it is refreshed in the same run.
    """
    target = specs[0]
    with ExitStack() as stack:
        batch = staged(accepted_rows(validated).select(target.key, *target.content))
        warehouse, staged_rows = run_concurrently(
            data.spark,
            partial(take_over, data, out_dir, specs),
            partial(stack.enter_context, batch),
        )
        with warehouse.exclusive_run():
            finish_erasure(warehouse)
            upsert(warehouse, target, staged_rows, lit(run_time))
            if MART_DAILY_SALES in specs:
                refresh_mart(warehouse)
    return warehouse


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the four tables in a catalog namespace, seed them with the stored rows, and describe them.

    Setup runs twice to demonstrate on the real tables that it is idempotent.
    """
    data = Dataset(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    namespace = namespace or f"shop_{uuid.uuid4().hex}"
    for _ in range(2):
        take_over(data, output_root, LOADED_TABLES).publish(namespace, with_day=False)
    return union_all(
        _describe_table(spec, spark.table(f"`{namespace}`.`{spec.name}`"))
        for spec in ALL_TABLES
    )


def load_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert clean customers, overwriting attributes and preserving the original load timestamp."""
    data = Dataset(spark, data_dir)
    warehouse = load_into_copy(
        data, out_dir, [DIM_CUSTOMER], screen_customers(data.feed(CUSTOMERS)), run_time
    )
    return warehouse.customers.read()


def load_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert clean orders, replacing an existing order only with a strictly newer version."""
    data = Dataset(spark, data_dir)
    warehouse = load_into_copy(
        data, out_dir, [FCT_ORDER], validate_order_feed(data), run_time
    )
    return warehouse.orders.read()


def load_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert clean events, keeping the last row to arrive and preserving the original load timestamp."""
    data = Dataset(spark, data_dir)
    with screened_events(data.feed(EVENTS)) as validated:
        warehouse = load_into_copy(data, out_dir, [FCT_EVENT], validated, run_time)
    return warehouse.events.read()


def load_sales_feeds(warehouse: Warehouse, data: Dataset, run_time: datetime) -> None:
    """Clean a dataset's customer and order feeds, committing customers before orders.

    An order is an orphan unless its customer is among this dataset's clean customers.
    """
    with staged(accepted_rows(screen_customers(data.feed(CUSTOMERS)))) as customers:
        upsert(warehouse, DIM_CUSTOMER, customers, lit(run_time))
        orders = screen_orders(data.feed(ORDERS), customers.select("customer_id"))
        load_batch(warehouse, FCT_ORDER, accepted_rows(orders), run_time)


def clean_and_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the end-to-end CSV load and return the loaded orders joined to their customers."""
    data = Dataset(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    landing_dir, warehouse = run_concurrently(
        spark,
        partial(
            export_feeds,
            data,
            f"{output_root}/landing/{uuid.uuid4().hex}",
            [CUSTOMERS, ORDERS],
        ),
        partial(take_over, data, output_root, [DIM_CUSTOMER, FCT_ORDER]),
    )
    with warehouse.exclusive_run():
        finish_erasure(warehouse)
        load_sales_feeds(warehouse, Dataset(spark, landing_dir), run_time)
    customers = warehouse.customers.read().select(
        "customer_id",
        lit(True).alias("customer_known"),
        "country",
        "email",
        "is_active",
    )
    return lookup(warehouse.orders.read(), customers, ["customer_id"]).fillna(
        False, ["customer_known"]
    )


def build_daily_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load orders and refresh the mart incrementally, recomputing only the affected days."""
    data = Dataset(spark, data_dir)
    warehouse = load_into_copy(
        data,
        out_dir,
        [FCT_ORDER, MART_DAILY_SALES],
        validate_order_feed(data),
        run_time,
    )
    return warehouse.mart.read()


def data_quality_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Count key violations, nulls, unknown values, orphans, incorrect amounts and mart discrepancies.

    Failed checks are logged, and raise ``QualityError`` if ``strict``. Source data is not modified.
    """
    data = Dataset(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    customers, orders, events = map(data.table, LOADED_TABLES)
    mart = write_table(
        build_initial_mart(orders, OPENING_TIME),
        f"{output_root}/{MART_DAILY_SALES.name}",
    )
    results = write_table(
        check_tables(customers, orders, events, mart), f"{output_root}/quality_results"
    )
    report_failures(results, strict=strict)
    return results


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase the emails and events of customers inactive since before ``cutoff``, preserving sales data."""
    warehouse = take_over(Dataset(spark, data_dir), out_dir, LOADED_TABLES)
    erasure_log = erase_dormant(warehouse, cutoff)
    retained_counts = (
        warehouse.events.read()
        .groupBy("customer_id")
        .agg(count("*").alias("events_kept"))
    )
    customers = (
        warehouse.customers.read()
        .join(erasure_log, "customer_id", "left")
        .join(retained_counts, "customer_id", "left")
    )
    is_erased = col("events_deleted").isNotNull().alias("erased")
    return customers.select(
        "customer_id", is_erased, "email", "events_kept", "events_deleted"
    ).fillna(0)


def _describe_table(spec: TableSpec, table: DataFrame) -> DataFrame:
    """Return schema metadata, row count and null count for each column of a catalog table."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            lit(name == spec.key).alias("is_key"),
            lit(name == spec.key or name in spec.required).alias("required"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(table.dtypes, start=1)
    )
    table_profile = table.agg(array(*column_stats).alias("columns"))
    return table_profile.select(lit(spec.name).alias("table_name"), inline("columns"))
