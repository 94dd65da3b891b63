"""The daily sales mart: its measures and its incremental refresh from the order fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from tallyhouse.functions.dates import end_of_day, utc_day
from tallyhouse.functions.money import money_sum, divide_and_round
from tallyhouse.operators.upsert import KEPT_STORED
from tallyhouse.operators.validation import enforce_not_null
from tallyhouse.session import built_once
from tallyhouse.sources.parquet import is_large
from tallyhouse.sources.versioned import (
    DELETES,
    EFFECT_COLUMN,
    REPLACES,
    BatchId,
    Commit,
    VersionedTable,
)
from tallyhouse.warehouse.loads import read_changed_rows
from tallyhouse.warehouse.schema import MART_DAILY_SALES
from tallyhouse.warehouse.store import Warehouse

# Each mart refresh uses the version of the order table it processed as its batch number.
_ORDER_LOADS_WRITER = "orders"


def is_paid() -> Column:
    """Match paid orders. Only these count as revenue; shipped orders do not."""
    return col("status") == "paid"


def is_refunded() -> Column:
    """Match refunded orders. A refund is attributed to the day its order was created."""
    return col("status") == "refunded"


def aggregate_daily_sales(orders: DataFrame, *extra_measures: Column) -> DataFrame:
    """Compute the six sales measures and any ``extra_measures`` per UTC creation day with orders of any status."""
    dated_orders = orders.filter(col("created_at").isNotNull())
    return dated_orders.groupBy(utc_day("created_at").alias("dt")).agg(
        *_sales_measures(), *extra_measures
    )


def build_initial_mart(orders: DataFrame, built_at: datetime) -> DataFrame:
    """Build the full mart from scratch."""
    return aggregate_daily_sales(orders).withColumn("updated_at", lit(built_at))


def get_affected_days(changes: DataFrame, changed_at: Column) -> DataFrame:
    """Return the old and new creation days of the changed orders, each with its latest change time."""
    days = explode(array(utc_day("created_at"), utc_day("previous_created_at")))
    return (
        changes.select(days.alias("dt"), changed_at.alias("updated_at"))
        .filter(col("dt").isNotNull())
        .groupBy("dt")
        .agg(F.max("updated_at").alias("updated_at"))
    )


def refresh_days(
    mart: VersionedTable,
    orders: VersionedTable,
    as_of: Commit,
    affected_days: DataFrame,
    batch: BatchId,
) -> None:
    """Recompute the affected days from the orders ``as_of`` a commit, and delete days that have no orders left.

    Distinct buyer counts are not additive across loads, so each day is always recomputed in full.
    """
    if mart.find(batch):
        return
    # Safe to collect: at most one row per calendar day.
    days_arrow = affected_days.toArrow()
    days = mart.spark.createDataFrame(days_arrow, affected_days.schema)
    period_orders = orders.read(as_of, orders.periods_on(days_arrow["dt"].to_pylist()))
    affected_orders = period_orders.join(
        broadcast(days), utc_day("created_at") == col("dt"), "left_semi"
    )
    sales = (
        _aggregate_sales_two_pass(affected_orders)
        if is_large(period_orders)
        else aggregate_daily_sales(affected_orders)
    )
    measures = enforce_not_null(sales, MART_DAILY_SALES.required)
    effect = when(col("paid_orders").isNull(), DELETES).otherwise(REPLACES)
    mart.write(
        days.join(measures, "dt", "left").withColumn(EFFECT_COLUMN, effect), batch
    )


def refresh_mart(warehouse: Warehouse, up_to: Commit | None = None) -> None:
    """Apply pending order loads to the mart, optionally ``up_to`` a commit, stamping affected days with the load time.

    The affected days are derived from the rows those loads wrote, so this also recovers from an interrupted run.
    """
    orders, mart = warehouse.orders, warehouse.mart
    last_applied_version = mart.latest().batches.get(_ORDER_LOADS_WRITER, [-1])[0]
    for load in map(
        orders.at,
        range(last_applied_version + 1, (up_to or orders.latest()).version + 1),
    ):
        if load.changes:
            applied_rows = read_changed_rows(orders, load).filter(
                col("action") != KEPT_STORED
            )
            changes = applied_rows.withColumn(
                "previous_created_at", col("old.created_at")
            )
            affected_days = get_affected_days(
                changes, coalesce(end_of_day("batch_date"), "loaded_at")
            )
            refresh_days(
                mart,
                orders,
                load,
                affected_days,
                BatchId(_ORDER_LOADS_WRITER, load.version),
            )


def read_mart_as_of_load(warehouse: Warehouse, load: Commit) -> DataFrame:
    """Read the mart as of the refresh that applied the given order load."""
    return warehouse.mart.read(
        warehouse.mart.find(BatchId(_ORDER_LOADS_WRITER, load.version))
    )


def _aggregate_sales_two_pass(orders: DataFrame) -> DataFrame:
    """Compute ``aggregate_daily_sales`` with distinct buyers counted in a separate pass.

    A single pass would shuffle every partial sum once per day and buyer.
    """
    buyers = aggregate_daily_sales(orders.filter(is_paid())).select(
        "dt", "unique_buyers"
    )
    sums = aggregate_daily_sales(orders).drop("unique_buyers")
    return sums.join(broadcast(buyers), "dt", "left").fillna(0, ["unique_buyers"])


@built_once
def _sales_measures() -> list[Column]:
    paid_net = when(is_paid(), col("net_amount_eur"))
    return [
        count_if(is_paid()).alias("paid_orders"),
        count_distinct(when(is_paid(), col("customer_id"))).alias("unique_buyers"),
        money_sum(when(is_paid(), col("amount_eur")), 16).alias("gross_revenue_eur"),
        money_sum(paid_net, 16).alias("net_revenue_eur"),
        divide_and_round(F.sum(paid_net), count(paid_net), 16, 2).alias(
            "avg_order_value_eur"
        ),
        divide_and_round(count_if(is_refunded()), count("*"), 10, 4).alias(
            "refund_rate"
        ),
    ]
