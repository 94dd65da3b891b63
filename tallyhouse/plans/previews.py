"""Dry-run previews of load changes, and referential integrity checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.cleaning import screen_customers
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import money_or_zero, money_sum
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.validation import accepted_rows
from tallyhouse.plans.clean import validate_order_feed
from tallyhouse.warehouse.mart import is_paid, is_refunded
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER, TableSpec


def join_old_and_new(
    spec: TableSpec, stored: DataFrame, incoming: DataFrame, how: str
) -> DataFrame:
    """Join incoming and stored rows on the table key.

    Each side's content columns are packed into a struct, ``new`` or ``old``, which is null if that side has no row.
    """
    content = struct(*spec.content)
    new = incoming.select(spec.key, content.alias("new"))
    return new.join(stored.select(spec.key, content.alias("old")), spec.key, how)


def order_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action and its reason for each valid order, without modifying the fact table."""
    data = Dataset(spark, data_dir)
    joined = join_old_and_new(
        FCT_ORDER,
        data.table(FCT_ORDER),
        accepted_rows(validate_order_feed(data)),
        "left",
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(old["updated_at"].isNull(), "keep_null_version")
        .when(new["updated_at"] > old["updated_at"], "update")
        .when(new["updated_at"] == old["updated_at"], "keep_same_version")
        .otherwise("keep_newer_stored")
    )
    net_change = new["net_amount_eur"] - money_or_zero(old["net_amount_eur"], 14)
    return joined.select(
        "order_id",
        action.alias("action"),
        new["updated_at"].alias("incoming_updated_at"),
        old["updated_at"].alias("stored_updated_at"),
        (new.dropFields("updated_at") != old.dropFields("updated_at")).alias(
            "content_differs"
        ),
        money_or_zero(when(_is_insert_or_update(), net_change), 15).alias(
            "net_change_eur"
        ),
    )


def customer_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored customer attributes a load would change, and which it would overwrite with null."""
    data = Dataset(spark, data_dir)
    incoming = accepted_rows(screen_customers(data.feed(CUSTOMERS)))
    old, new = col("old"), col("new")
    in_both = old.isNotNull() & new.isNotNull()

    def list_matching_columns(predicate) -> Column:
        return concat_ws(
            ",",
            *(
                when(in_both & predicate(old[name], new[name]), name)
                for name in DIM_CUSTOMER.content
            ),
        )

    change = (
        when(old.isNull(), "new")
        .when(new.isNull(), "not_sent")
        .when(old == new, "same")
        .otherwise("changed")
    )
    return join_old_and_new(
        DIM_CUSTOMER, data.table(DIM_CUSTOMER), incoming, "full"
    ).select(
        "customer_id",
        change.alias("change"),
        list_matching_columns(lambda before, after: ~before.eqNullSafe(after)).alias(
            "changed_columns"
        ),
        list_matching_columns(
            lambda before, after: before.isNotNull() & after.isNull()
        ).alias("erased_columns"),
    )


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published sales days that an order load would restate, e.g. for late orders, refunds or date changes."""
    data = Dataset(spark, data_dir)
    stored = data.table(FCT_ORDER)
    input_columns = ["created_at", "status", "net_amount_eur"]
    upserts = join_old_and_new(
        FCT_ORDER, stored, accepted_rows(validate_order_feed(data)), "left"
    ).filter(_is_insert_or_update())

    def build_signed_row(side: str, sign: int) -> Column:
        return struct(
            *(col(side)[name].alias(name) for name in input_columns),
            lit(sign).alias("sign"),
        )

    # New totals are the stored totals minus the replaced rows plus the upserted rows.
    signed_rows = union_all(
        [
            stored.select(
                *input_columns, lit(1).alias("sign"), lit(True).alias("is_stored")
            ),
            upserts.select(
                inline(array(build_signed_row("old", -1), build_signed_row("new", 1))),
                lit(False).alias("is_stored"),
            ),
        ]
    )
    weights = {"old": col("is_stored").cast("int"), "new": col("sign")}
    measures = {
        "paid_orders": lambda weight: F.sum(when(is_paid(), weight).otherwise(0)),
        "refunded_orders": lambda weight: F.sum(
            when(is_refunded(), weight).otherwise(0)
        ),
        "net_revenue_eur": lambda weight: money_sum(
            when(is_paid(), col("net_amount_eur") * weight), 16
        ),
    }
    daily_totals = (
        signed_rows.filter(col("created_at").isNotNull())
        .groupBy(utc_day("created_at").alias("dt"))
        .agg(
            bool_or("is_stored").alias("published"),
            *(
                agg_fn(w).alias(f"{side}_{name}")
                for name, agg_fn in measures.items()
                for side, w in weights.items()
            ),
        )
    )
    has_changed = expr(" OR ".join(f"old_{name} != new_{name}" for name in measures))
    net_change = col("new_net_revenue_eur") - col("old_net_revenue_eur")
    return (
        daily_totals.filter(col("published") & has_changed)
        .drop("published")
        .withColumn("net_change_eur", net_change)
    )


def find_missing_parent_keys(
    children: DataFrame, parents: DataFrame, key: str, timestamp_column: str
) -> DataFrame:
    """Return the non-null values of foreign key ``key`` that have no parent row. Children are aggregated before the join."""
    return (
        children.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            F.min(timestamp_column).alias("first_seen"),
            F.max(timestamp_column).alias("last_seen"),
        )
        .join(parents.select(key), key, "left_anti")
        .withColumnRenamed(key, "missing_id")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and order ids that are referenced by fact tables but missing from the warehouse."""
    data = Dataset(spark, data_dir)
    customers, orders, events = map(data.table, (DIM_CUSTOMER, FCT_ORDER, FCT_EVENT))
    orphans_by_relation = {
        "order_customer": find_missing_parent_keys(
            orders, customers, "customer_id", "created_at"
        ),
        "event_customer": find_missing_parent_keys(
            events, customers, "customer_id", "event_ts"
        ),
        "event_order": find_missing_parent_keys(events, orders, "order_id", "event_ts"),
    }
    return union_all(
        df.select(lit(name).alias("relation"), "*")
        for name, df in orphans_by_relation.items()
    )


def _is_insert_or_update() -> Column:
    return col("old").isNull() | (col("new.updated_at") > col("old.updated_at"))
