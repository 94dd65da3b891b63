"""Anomaly detection jobs for stored rows that pass validation but are probably incorrect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from tallyhouse.dataset import Dataset
from tallyhouse.feeds import ORDERS
from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_day,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import OrderedSlices, largest, with_running_aggregates
from tallyhouse.operators.quantiles import quantile_position, get_values_at_positions
from tallyhouse.operators.validation import (
    REJECT_REASON_COLUMN,
    explode_rule_violations,
)
from tallyhouse.plans.sales import with_country
from tallyhouse.sources.parquet import stage
from tallyhouse.warehouse.schema import (
    DIM_CUSTOMER,
    FCT_EVENT,
    FCT_ORDER,
    LOADED_TABLES,
)

IQR_MULTIPLIER = 3
DUPLICATE_ORDER_WINDOW_SECONDS = 600
BURST_WINDOW_SECONDS = 60
MIN_BURST_EVENTS = 20


def find_outlier_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders above Tukey's outer fence, computed from the exact quartiles of each country's order amounts."""
    positive_orders = with_country(orders.filter(col("amount_eur") > 0), customers)
    q1, q3 = col("q1_eur"), col("q3_eur")
    quartiles = get_values_at_positions(
        positive_orders,
        ["country"],
        "amount_eur",
        {"q1_eur": quantile_position(1, 4), "q3_eur": quantile_position(3, 4)},
    )
    fences = quartiles.withColumn(
        "fence_eur", (q3 + (q3 - q1) * IQR_MULTIPLIER).cast("decimal(16,2)")
    )
    return (
        lookup(positive_orders, fences, ["country"], "inner", match_nulls=True)
        .filter(col("amount_eur") > col("fence_eur"))
        .select("order_id", "country", "amount_eur", q1, q3, "fence_eur")
    )


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are implausibly large for their country, such as amounts entered in cents."""
    data = Dataset(spark, data_dir)
    return find_outlier_orders(data.table(FCT_ORDER), data.table(DIM_CUSTOMER))


def find_duplicate_orders(
    orders: DataFrame, within_seconds: int = DUPLICATE_ORDER_WINDOW_SECONDS
) -> DataFrame:
    """Return orders created within ``within_seconds`` of the previous order with the same customer and amount.

    ``first_order_id`` identifies the first order in each chain of suspected duplicates.
    """
    group_columns = ["customer_id", "amount_eur"]
    sort_columns = ["created_at", "order_id"]
    candidates = orders.select(*group_columns, *sort_columns).dropna()
    slices = OrderedSlices.of(candidates, group_columns, sort_columns)
    sort_key = struct(*sort_columns)
    gap_micros = micros_between("previous.created_at", "created_at")
    flagged = slices.scan(
        candidates, before={"previous": largest(sort_key)}
    ).withColumn(
        "is_suspect",
        coalesce(gap_micros <= within_seconds * MICROS_PER_SECOND, lit(False)),
    )
    with_first_order = slices.scan(
        flagged, before={"first": largest(when(~col("is_suspect"), sort_key))}
    )
    return with_first_order.filter("is_suspect").select(
        "order_id",
        *group_columns,
        col("previous.order_id").alias("previous_order_id"),
        (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        col("first.order_id").alias("first_order_id"),
    )


def double_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders probably submitted twice under different ids, which key-based deduplication cannot detect."""
    return find_duplicate_orders(Dataset(spark, data_dir).table(FCT_ORDER))


def find_bursts(
    events: DataFrame,
    window_seconds: int = BURST_WINDOW_SECONDS,
    threshold: int = MIN_BURST_EVENTS,
) -> DataFrame:
    """Return one row per customer and day on which a burst starts: at least ``threshold`` events within ``window_seconds``."""
    clicks = events.select(
        "customer_id", "event_ts", utc_day("event_ts").alias("dt")
    ).dropna()
    daily_counts = clicks.groupBy("customer_id", "dt").agg(
        count("*").alias("day_events")
    )
    # A burst spans at most two days, so one of them has at least half of its events. This prunes most days.
    candidate_days = daily_counts.filter(col("day_events") * 2 >= threshold).select(
        "customer_id",
        explode(array(date_sub("dt", 1), "dt", date_add("dt", 1))).alias("dt"),
    )
    # Grouping by timestamp distributes a skewed guest account's day across all tasks, and the lookup preserves that partitioning.
    timestamp_counts = lookup(
        clicks.groupBy(*clicks.columns).count(),
        candidate_days,
        ["customer_id", "dt"],
        "left_semi",
    )
    rolling_count = col("load")
    bursts = (
        _with_rolling_event_count(timestamp_counts, window_seconds)
        .filter(rolling_count >= threshold)
        .groupBy("customer_id", "dt")
        .agg(
            F.max(rolling_count).alias("peak_events"),
            F.min(struct(-rolling_count, "event_ts"))["event_ts"].alias("peak_start"),
            F.sum("count").alias("burst_events"),
        )
    )
    return bursts.join(daily_counts, ["customer_id", "dt"])


def event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with implausibly high click rates, so that bot traffic can be excluded from the marts."""
    return find_bursts(Dataset(spark, data_dir).table(FCT_EVENT))


def reconcile_purchases(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return one reconciliation finding per order id present in the order facts or the purchase events."""
    purchases = (
        events.filter((col("event_type") == "purchase") & col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("purchases"),
            F.min("event_ts").alias("first_purchase"),
            F.min("customer_id").alias("least_buyer"),
            F.max("customer_id").alias("greatest_buyer"),
        )
    )
    customer_id = col("customer_id")
    finding = (
        when(col("is_stored").isNull(), "no_order")
        .when(col("purchases").isNull(), "no_event")
        .when(
            (col("least_buyer") != customer_id)
            | (col("greatest_buyer") != customer_id),
            "other_customer",
        )
        .when(col("purchases") > 1, "repeated_event")
        .otherwise("matched")
    )
    return (
        orders.withColumn("is_stored", lit(True))
        .join(purchases, "order_id", "full")
        .select(
            "order_id",
            finding.alias("finding"),
            coalesce("purchases", lit(0)).alias("purchases"),
            "status",
            seconds_between("created_at", "first_purchase").alias("lag_seconds"),
        )
    )


def purchase_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase events with the order facts to find tracking gaps, duplicate events and customer mismatches."""
    data = Dataset(spark, data_dir)
    return reconcile_purchases(data.table(FCT_ORDER), data.table(FCT_EVENT))


def implausible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows that pass validation but fail plausibility checks, with one row per finding."""
    data = Dataset(spark, data_dir)
    customers, orders, events = map(data.table, LOADED_TABLES)
    signups = customers.select("customer_id", "signup_ts")
    signup_ts = col("signup_ts")

    def is_after_load(name: str) -> Column:
        return col(name) > col("loaded_at")

    checks_by_table = {
        DIM_CUSTOMER: (
            customers,
            {
                "odd_country": ~col("country").rlike(r"^[A-Z]{2}\z"),
                "odd_email": ~col("email").rlike(r"^[^@ ]++@[^@ ]++\z"),
                "dated_after_load": is_after_load("signup_ts"),
            },
        ),
        FCT_ORDER: (
            lookup(orders, signups, ["customer_id"]),
            {
                "before_signup": col("created_at") < signup_ts,
                "updated_before_created": col("updated_at") < col("created_at"),
                "dated_after_load": is_after_load("created_at")
                | is_after_load("updated_at"),
            },
        ),
        FCT_EVENT: (
            lookup(events, signups, ["customer_id"]),
            {
                "before_signup": col("event_ts") < signup_ts,
                "dated_after_load": is_after_load("event_ts"),
            },
        ),
    }
    return union_all(
        explode_rule_violations(df, rules).select(
            lit(spec.name).alias("table_name"),
            col(spec.key).cast("string").alias("row_key"),
            col(REJECT_REASON_COLUMN).alias("finding"),
        )
        for spec, (df, rules) in checks_by_table.items()
    )


def find_id_gaps(ids: DataFrame, key: str) -> DataFrame:
    """Return the ranges of integers missing between the distinct values of ``key``."""
    with_previous = with_running_aggregates(
        ids, [], [key], before={"previous": largest(col(key))}
    )
    gap_start = col("previous") + 1
    gap_end = col(key) - 1
    gap_size = (gap_end.cast("decimal(19,0)") - gap_start + 1).cast("decimal(20,0)")
    return with_previous.filter(gap_start < col(key)).select(
        gap_start.alias("first_id"), gap_end.alias("last_id"), gap_size.alias("ids")
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids missing from both the fact table and the feed. Ids are sequential, so gaps may indicate lost orders."""
    data = Dataset(spark, data_dir)
    sources = (data.table(FCT_ORDER), ORDERS.parse(data.feed(ORDERS), "order_id"))
    return find_id_gaps(
        stage(union_all(df.select("order_id") for df in sources).dropna().distinct()),
        "order_id",
    )


def _with_rolling_event_count(
    timestamp_counts: DataFrame, window_seconds: int
) -> DataFrame:
    """Add ``load``: the customer's event count in ``[event_ts, event_ts + window_seconds)``.

    Time is split into buckets of the window length. A window covers the rest of its own bucket and the
    next bucket up to the same offset, so each bucket is scanned once together with the one after it.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    event_micros = unix_micros("event_ts")
    is_next = col("is_next") == 1
    event_count = col("count")
    bucketed = timestamp_counts.withColumn("is_next", explode(lit([0, 1]))).withColumns(
        {
            "offset": pmod(event_micros, window_micros),
            "block": event_micros
            - pmod(event_micros, window_micros)
            - col("is_next") * window_micros,
        }
    )
    bucket_window = Window.partitionBy("customer_id", "block").orderBy(
        "offset", "is_next"
    )
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # As the window slides forward, the current bucket's events leave it and the next bucket's events enter.
    running_delta = F.sum(when(is_next, event_count).otherwise(-event_count)).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_count = (
        F.sum(when(~is_next, event_count)).over(unbounded_window)
        + running_delta
        + event_count
    )
    return bucketed.withColumn("load", rolling_count).filter(~is_next)
