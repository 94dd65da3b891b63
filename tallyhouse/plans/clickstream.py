"""Clickstream reports built from stored events, alone or combined with orders.

Event-to-order joins and event self-joins are avoided. Rows are unioned into one timeline and
processed with running aggregates, so the cost of a skewed key such as the guest account stays
proportional to its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.dataset import Dataset
from tallyhouse.feeds import EVENT_TYPES
from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    add_seconds,
    micros_between,
    seconds_between,
    utc_day,
)
from tallyhouse.functions.money import divide_and_round
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import (
    largest,
    with_running_aggregates,
    smallest,
    total,
)
from tallyhouse.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_partial_sessions,
    build_partial_sessions,
)
from tallyhouse.sources.parquet import write_result
from tallyhouse.warehouse.mart import is_paid
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER

VIEW, CART, CHECKOUT, PURCHASE = EVENT_TYPES
ATTRIBUTION_WINDOW_SECONDS = 7 * SECONDS_PER_DAY
# Break timestamp ties by funnel step, earliest step first.
_STEP_ORDER = ["event_ts", "step", "event_id"]


def is_event_type(event_type: str) -> Column:
    """Return a predicate that matches the given event type exactly."""
    return col("event_type") == event_type


def placed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null customer ID and timestamp."""
    return events.filter(col("customer_id").isNotNull() & col("event_ts").isNotNull())


def aggregate_daily_traffic(events: DataFrame) -> DataFrame:
    """Aggregate event counts by type, visitors, purchasers and conversion rate per UTC day and source."""
    event_types_by_column = dict(
        zip(("views", "carts", "checkouts", "purchases"), EVENT_TYPES)
    )
    per_visitor = (
        events.filter(col("event_ts").isNotNull())
        .groupBy(utc_day("event_ts").alias("dt"), "source", "customer_id")
        .agg(
            count("*").alias("events"),
            *(
                count_if(is_event_type(t)).alias(name)
                for name, t in event_types_by_column.items()
            ),
        )
    )
    visitors = count("customer_id")
    purchasers = count(when(col("purchases") > 0, col("customer_id")))
    return per_visitor.groupBy("dt", "source").agg(
        *(F.sum(name).alias(name) for name in ("events", *event_types_by_column)),
        visitors.alias("visitors"),
        purchasers.alias("purchasers"),
        divide_and_round(purchasers, visitors, 10, 4).alias("conversion_rate"),
    )


def daily_event_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the daily clickstream mart by traffic source."""
    return write_result(
        aggregate_daily_traffic(Dataset(spark, data_dir).table(FCT_EVENT)),
        out_dir,
        "mart_daily_events",
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each customer's events into sessions, with the entry source and exit event type."""
    partial_sessions = build_partial_sessions(
        placed_events(events),
        gap_seconds,
        F.min(struct("event_ts", "event_id", "source"))["source"].alias("entry_source"),
        F.max(struct("event_ts", "event_id", "event_type"))["event_type"].alias(
            "exit_type"
        ),
    )
    return merge_partial_sessions(
        partial_sessions,
        gap_seconds,
        min_by("entry_source", "started_at").alias("entry_source"),
        max_by("exit_type", "ended_at").alias("exit_type"),
    )


def sessionize_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's clickstream, splitting on inactivity gaps longer than 30 minutes."""
    return write_result(
        sessionize(Dataset(spark, data_dir).table(FCT_EVENT)), out_dir, "sessions"
    )


def build_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count customers per day who reach each funnel step in order: view, cart, checkout, purchase.

    A single scan is enough, because a checkout counts if the last cart event before it followed a view.
    """
    steps = _select_funnel_steps(events, EVENT_TYPES).withColumn(
        "dt", utc_day("event_ts")
    )
    with_aggregates = with_running_aggregates(
        steps,
        ["customer_id", "dt"],
        _STEP_ORDER,
        before={
            "first_view": smallest(_event_ts_if_type(VIEW)),
            "last_cart": largest(_event_ts_if_type(CART)),
        },
        after={"next_purchase": smallest(_event_ts_if_type(PURCHASE))},
    )
    is_funnel_checkout = is_event_type(CHECKOUT) & (
        col("first_view") <= col("last_cart")
    )
    journeys = with_aggregates.groupBy("customer_id", "dt").agg(
        F.min(_event_ts_if_type(VIEW)).alias("viewed_at"),
        bool_or(is_event_type(CART) & col("first_view").isNotNull()).alias("carted"),
        bool_or(is_funnel_checkout).alias("checked_out"),
        F.min(when(is_funnel_checkout, col("next_purchase"))).alias("purchased_at"),
    )
    micros_to_purchase = micros_between("viewed_at", "purchased_at").cast(
        "decimal(20,0)"
    )
    mean_micros = try_divide(
        F.sum(micros_to_purchase).cast("double"), count("purchased_at")
    )
    return (
        journeys.filter(col("viewed_at").isNotNull())
        .groupBy("dt")
        .agg(
            count("*").alias("viewed"),
            count_if("carted").alias("carted"),
            count_if("checked_out").alias("checked_out"),
            count("purchased_at").alias("purchased"),
            (mean_micros / MICROS_PER_SECOND).alias("mean_seconds_to_purchase"),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily funnel from product view to cart, checkout and purchase."""
    return build_ordered_funnel(Dataset(spark, data_dir).table(FCT_EVENT))


def find_abandoned_carts(
    events: DataFrame, customers: DataFrame, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return cart events with no purchase in the following ``within_seconds``.

    A cart is ``pending`` if its deadline is after the latest event timestamp.
    """
    with_aggregates = with_running_aggregates(
        _select_funnel_steps(events, [CART, CHECKOUT, PURCHASE]),
        ["customer_id"],
        _STEP_ORDER,
        after={
            "next_checkout": smallest(_event_ts_if_type(CHECKOUT)),
            "next_purchase_ts": smallest(_event_ts_if_type(PURCHASE)),
        },
    )
    deadline = add_seconds("event_ts", within_seconds)

    def is_within_deadline(ts_column: str) -> Column:
        return coalesce(col(ts_column) <= deadline, lit(False))

    max_event_ts = placed_events(events).agg(F.max("event_ts")).scalar()
    reachable_customers = customers.filter(
        col("is_active") & col("email").contains("@")
    ).select("customer_id", "is_active")
    return lookup(
        with_aggregates.filter(
            is_event_type(CART) & ~is_within_deadline("next_purchase_ts")
        ),
        reachable_customers,
        ["customer_id"],
    ).select(
        "event_id",
        "customer_id",
        "event_ts",
        when(deadline > max_event_ts, "pending").otherwise("abandoned").alias("state"),
        is_within_deadline("next_checkout").alias("reached_checkout"),
        "next_purchase_ts",
        col("is_active").isNotNull().alias("reachable"),
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carts with no purchase within a day, and whether the customer is reachable by email."""
    data = Dataset(spark, data_dir)
    return find_abandoned_carts(data.table(FCT_EVENT), data.table(DIM_CUSTOMER))


def attribute_last_touch(
    orders: DataFrame,
    events: DataFrame,
    within_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
) -> DataFrame:
    """As-of join each paid order to its customer's latest browsing event that has a source."""
    touches = placed_events(events).filter(
        col("event_type").isin(VIEW, CART, CHECKOUT) & (col("source") != "")
    )
    timeline = union_all(
        [
            touches.select("customer_id", "event_ts", "event_id", "source"),
            orders.filter(is_paid()).selectExpr(
                "customer_id", "created_at AS event_ts", "order_id", "net_amount_eur"
            ),
        ]
    )
    is_order = col("order_id").isNotNull()
    # Nulls sort first, so a touch precedes an order with the same timestamp.
    with_aggregates = with_running_aggregates(
        timeline,
        ["customer_id"],
        ["event_ts", "order_id", "event_id"],
        before={
            "touch": largest(when(~is_order, struct("event_ts", "event_id", "source")))
        },
    )
    last_touch = when(
        add_seconds("touch.event_ts", within_seconds) >= col("event_ts"), col("touch")
    )
    return with_aggregates.filter(is_order).select(
        "order_id",
        "net_amount_eur",
        last_touch["event_id"].alias("touch_event_id"),
        last_touch["source"].alias("source"),
        seconds_between(last_touch["event_ts"], "event_ts").alias("lag_seconds"),
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each paid order to the source of its customer's last browsing event in the preceding week."""
    data = Dataset(spark, data_dir)
    return attribute_last_touch(data.table(FCT_ORDER), data.table(FCT_EVENT))


def count_events_before_orders(
    orders: DataFrame, events: DataFrame, lookback_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count the customer's events in the ``lookback_seconds`` before each order was created.

    Each order adds a boundary row to the timeline at both ends of its lookback window. The event
    count is the difference between the running counts at those two rows.
    """
    window_bounds = array(
        struct(
            add_seconds("created_at", -lookback_seconds).alias("event_ts"),
            lit(-1).alias("sign"),
        ),
        struct(col("created_at").alias("event_ts"), lit(1).alias("sign")),
    )
    sort_columns = {"is_event": lit(True), "tie": xxhash64("event_id")}
    timeline = union_all(
        [
            orders.select(
                "customer_id",
                "order_id",
                col("order_id").alias("tie"),
                inline(window_bounds),
            ),
            placed_events(events)
            .withColumns(sort_columns)
            .select("customer_id", "event_ts", "event_type", *sort_columns),
        ]
    )
    count_conditions = {
        "events": col("is_event"),
        "views": is_event_type(VIEW),
        "carts": is_event_type(CART),
        "checkouts": is_event_type(CHECKOUT),
    }
    # Nulls sort first, so both boundary rows precede events with the same timestamp.
    with_aggregates = with_running_aggregates(
        timeline,
        ["customer_id"],
        ["event_ts", "is_event", "tie"],
        before={
            name: total(condition.cast("int"))
            for name, condition in count_conditions.items()
        },
        after={"next_event": smallest(when(col("is_event"), col("event_ts")))},
    )
    window_counts = (
        with_aggregates.filter(col("is_event").isNull())
        .groupBy("order_id")
        .agg(
            *(F.sum(col(name) * col("sign")).alias(name) for name in count_conditions),
            F.min("next_event").alias("first"),
        )
    )
    return window_counts.select(
        "order_id",
        *count_conditions,
        when(col("events") > 0, col("first")).alias("first_event_ts"),
    )


def activity_before_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the customer's activity in the 24 hours before each order."""
    data = Dataset(spark, data_dir)
    return count_events_before_orders(data.table(FCT_ORDER), data.table(FCT_EVENT))


def _select_funnel_steps(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    step = array_position(lit(list(event_types)), col("event_type"))
    funnel_events = placed_events(events).filter(col("event_type").isin(*event_types))
    return funnel_events.select(
        "customer_id", "event_ts", "event_id", "event_type", step.alias("step")
    )


def _event_ts_if_type(event_type: str) -> Column:
    return when(is_event_type(event_type), col("event_ts"))
