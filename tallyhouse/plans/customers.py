"""Reports with one row per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.cleaning import tag_customers
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import money_or_zero, money_sum
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.quantiles import quantile_position, get_values_at_positions
from tallyhouse.operators.validation import accepted_rows
from tallyhouse.sources.parquet import stage, write_result
from tallyhouse.warehouse.mart import is_paid, is_refunded
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER

SCORE_LEVELS = 5


def summarise_customers(
    customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Add lifetime order and clickstream metrics, each aggregated per customer before joining."""
    paid_at = when(is_paid(), col("created_at"))
    order_metrics = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count_if(is_paid()).alias("paid_orders"),
        count_if(is_refunded()).alias("refunded_orders"),
        F.sum(when(is_paid(), col("net_amount_eur"))).alias("net_revenue_eur"),
        F.min(paid_at).alias("first_paid_at"),
        F.max(paid_at).alias("last_paid_at"),
    )
    most_frequent_source = F.min(
        when(col("source") != "", struct(-col("events"), "source"))
    )["source"]
    event_metrics = (
        events.groupBy("customer_id", "source")
        .agg(count("*").alias("events"), F.max("event_ts").alias("last_event_ts"))
        .groupBy("customer_id")
        .agg(
            F.sum("events").alias("events"),
            F.max("last_event_ts").alias("last_event_ts"),
            most_frequent_source.alias("main_source"),
        )
    )
    return (
        customers.join(order_metrics, "customer_id", "left")
        .join(event_metrics, "customer_id", "left")
        .fillna(0, ["orders", "paid_orders", "refunded_orders", "events"])
        .withColumn("net_revenue_eur", money_or_zero("net_revenue_eur"))
    )


def customer_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the customer dimension with order and clickstream metrics, one row per customer."""
    data = Dataset(spark, data_dir)
    customers = data.table(DIM_CUSTOMER).select("customer_id", "country")
    summary = summarise_customers(
        customers, data.table(FCT_ORDER), data.table(FCT_EVENT)
    )
    return write_result(summary, out_dir, "customer_summary")


def top_customers_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each country's top customers by paid net revenue, with their share of the country total."""
    data = Dataset(spark, data_dir)
    buyers = (
        data.table(FCT_ORDER)
        .filter(is_paid())
        .groupBy("customer_id")
        .agg(
            count("*").alias("paid_orders"),
            money_sum("net_amount_eur").alias("net_revenue_eur"),
        )
        .join(data.table(DIM_CUSTOMER).select("customer_id", "country"), "customer_id")
    )
    top_buyers = top_n_per_key(
        buyers, ["country"], [desc("net_revenue_eur"), "customer_id"], top_n, "place"
    )
    country_totals = buyers.groupBy("country").agg(
        F.sum("net_revenue_eur").cast("double").alias("country_revenue")
    )
    share = try_divide(col("net_revenue_eur").cast("double"), "country_revenue")
    return lookup(top_buyers, country_totals, ["country"], match_nulls=True).select(
        "country",
        "place",
        "customer_id",
        "paid_orders",
        "net_revenue_eur",
        share.alias("country_share"),
    )


def build_buyer_profiles(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each buyer.

    Recency is relative to the latest paid order across all buyers.
    """
    paid_orders = orders.filter(is_paid()).dropna(
        subset=["customer_id", "created_at", "net_amount_eur"]
    )
    reference_date = paid_orders.agg(utc_day(F.max("created_at"))).scalar()
    return (
        paid_orders.groupBy("customer_id")
        .agg(
            utc_day(F.max("created_at")).alias("last_day"),
            count("*").alias("paid_orders"),
            money_sum("net_amount_eur").alias("net_revenue_eur"),
        )
        .select(
            "customer_id",
            datediff(reference_date, "last_day").alias("recency_days"),
            "paid_orders",
            "net_revenue_eur",
        )
    )


def score_buyers(profiles: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of buyers who rank strictly lower.

    A value outranks at least k/5 of buyers if and only if it exceeds the k-th quintile, so twelve
    exact quintile thresholds replace three global rankings.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("paid_orders"),
        "m_score": col("net_revenue_eur"),
    }
    values = profiles.select(
        *(value.cast("decimal(22,2)").alias(name) for name, value in metrics.items())
    )
    positions = {
        f"q{k}": quantile_position(k, SCORE_LEVELS) for k in range(1, SCORE_LEVELS)
    }
    quintiles = get_values_at_positions(
        values.unpivot([], list(metrics), "score", "value"),
        ["score"],
        "value",
        positions,
    )
    thresholds = {
        row.score: [row[name] for name in positions] for row in quintiles.collect()
    }

    def score_metric(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            lit(1),
        )

    return profiles.withColumns({name: score_metric(name) for name in metrics})


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer on recency, frequency and monetary value, relative to all buyers."""
    return score_buyers(
        stage(build_buyer_profiles(Dataset(spark, data_dir).table(FCT_ORDER)))
    )


def link_by_email(accounts: DataFrame) -> DataFrame:
    """Group ``customer_id`` values into connected components by shared ``email``.

    Each account is linked only to the smallest customer ID with the same email, so the number of
    edges is linear rather than quadratic in the number of accounts sharing it.
    """
    valid_email = when(col("email").contains("@"), col("email"))
    account_emails = stage(
        accounts.select("customer_id", valid_email.alias("email")).distinct()
    )
    min_id_per_email = (
        account_emails.dropna()
        .groupBy("email")
        .agg(F.min("customer_id").alias("owner"))
    )
    edges = stage(lookup(account_emails, min_id_per_email, ["email"]).drop("email"))
    components = connected_components(
        edges.filter(col("owner") != col("customer_id")), "customer_id", "owner"
    )
    members = stage(
        edges.groupBy("customer_id")
        .agg(count_if(col("owner") == col("customer_id")).alias("emails"))
        .join(components.toDF("customer_id", "component"), "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("emails").alias("group_emails"),
    )
    return lookup(members, groups, ["component"]).drop("component", "emails")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers: IDs linked directly or transitively by a current or past email."""
    data = Dataset(spark, data_dir)
    feed_accounts = accepted_rows(tag_customers(data.feed(CUSTOMERS))).select(
        "customer_id", "email"
    )
    return link_by_email(
        feed_accounts.unionByName(
            data.table(DIM_CUSTOMER).select("customer_id", "email")
        )
    )
