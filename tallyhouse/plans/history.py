"""Jobs that rebuild change history from the feeds, since the warehouse tables keep only current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
)

from tallyhouse.cleaning import get_known_customers, screen_customers, screen_orders
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, ORDER_STATUSES, ORDERS
from tallyhouse.functions.dates import (
    MICROS_PER_SECOND,
    explode_date_range,
    micros_between,
    utc_day,
)
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import (
    OrderedSlices,
    largest,
    row_count,
    with_running_aggregates,
    smallest,
)
from tallyhouse.operators.quantiles import (
    after_half,
    quantile_position,
    get_values_at_positions,
)
from tallyhouse.operators.validation import accepted_rows
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.csv_feeds import write_csv
from tallyhouse.sources.parquet import stage, write_result
from tallyhouse.warehouse.schema import DIM_CUSTOMER


def number_versions(versions: DataFrame) -> DataFrame:
    """Add a global ``position``, a per-order ``version_no`` and an ``is_last`` flag."""
    with_version_counts = with_running_aggregates(
        versions,
        ["order_id"],
        ["updated_at", "seq"],
        before={"older": row_count()},
        after={"newer": row_count()},
    )
    global_slices = OrderedSlices.of(versions, [], ["order_id", "updated_at", "seq"])
    return global_slices.scan(
        with_version_counts, before={"earlier": row_count()}
    ).select(
        "seq",
        (col("earlier") + 1).alias("position"),
        "order_id",
        "updated_at",
        "status",
        (col("older") + 1).alias("version_no"),
        (col("newer") == 0).alias("is_last"),
    )


def export_sorted_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all order rows as CSV files, globally sorted by order ID, version and arrival sequence."""
    parsed = ORDERS.parse(
        Dataset(spark, data_dir).feed(ORDERS), "order_id", "updated_at", "status"
    )
    numbered = stage(
        number_versions(stage(parsed.select("seq", "order_id", "updated_at", "status")))
    )
    write_csv(
        numbered.orderBy("position"), f"{resolve_output_dir(spark, out_dir)}/change_log"
    )
    return numbered


def build_status_periods(raw: DataFrame) -> DataFrame:
    """Collapse each order's consecutive versions with the same status into periods, adding ``next_status``.

    Versions are ordered by ``updated_at``, not by arrival.
    """
    parsed = ORDERS.parse(raw, "order_id", "updated_at", "status").dropna(
        subset=["order_id", "updated_at"]
    )
    valid_rows = parsed.filter(col("status").isin(*ORDER_STATUSES))
    versions = stage(
        keep_last(valid_rows, ["order_id", "updated_at"], ["seq"]).select(
            "order_id", "updated_at", "status"
        )
    )
    slices = OrderedSlices.of(versions, ["order_id"], ["updated_at"])
    with_previous = slices.scan(
        versions,
        before={"previous": largest(struct("updated_at", "status"))},
        after={"later": row_count()},
    )
    period_starts = with_previous.filter(
        ~col("previous.status").eqNullSafe(col("status"))
    )
    next_period = smallest(struct("updated_at", "status", "later"))
    return slices.scan(
        period_starts, before={"earlier": row_count()}, after={"next": next_period}
    ).select(
        "order_id",
        (col("earlier") + 1).alias("period_no"),
        "status",
        col("updated_at").alias("valid_from"),
        col("next.updated_at").alias("valid_to"),
        (col("later") - coalesce("next.later", lit(-1))).alias("versions"),
        col("next.status").alias("next_status"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the order status history, with one row per order and status period."""
    periods = build_status_periods(Dataset(spark, data_dir).feed(ORDERS))
    return write_result(periods.drop("next_status"), out_dir, "order_status_history")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, mean duration and exact median duration of each order status transition."""
    transition_keys = ["from_status", "to_status"]
    transitions = stage(
        build_status_periods(Dataset(spark, data_dir).feed(ORDERS))
        .filter(col("next_status").isNotNull())
        .select(
            "order_id",
            "status",
            "next_status",
            micros_between("valid_from", "valid_to"),
        )
        .toDF("order_id", *transition_keys, "micros")
    )
    counts = transitions.groupBy(*transition_keys).agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("orders"),
        F.sum(col("micros").cast("decimal(20,0)")).cast("double").alias("all_micros"),
    )
    median_bounds = get_values_at_positions(
        transitions,
        transition_keys,
        "micros",
        {"lower": quantile_position(1, 2), "upper": after_half},
    )
    transition_count = col("transitions")
    return counts.join(median_bounds, transition_keys).select(
        *transition_keys,
        transition_count,
        "orders",
        (
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_status"))
        ).alias("share"),
        (col("all_micros") / transition_count / MICROS_PER_SECOND).alias(
            "mean_seconds"
        ),
        ((col("lower") + col("upper")) / (2 * MICROS_PER_SECOND)).alias(
            "median_seconds"
        ),
    )


def order_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day order counts, entries and exits per status for each day in the batch date range."""
    raw = Dataset(spark, data_dir).feed(ORDERS)
    period_bounds = array(utc_day("valid_from"), utc_day("valid_to"))
    status_changes = (
        build_status_periods(raw)
        .select("status", posexplode(period_bounds).alias("is_exit", "dt"))
        .dropna(subset="dt")
    )
    date_spine = (
        raw.agg(F.min("batch_date").alias("first"), F.max("batch_date").alias("last"))
        .select(explode_date_range("first", "last").alias("dt"))
        .select("dt", explode(lit(list(ORDER_STATUSES))).alias("status"))
    )
    daily_counts = (
        union_all([status_changes, date_spine])
        .groupBy("dt", "status")
        .agg(
            count_if(col("is_exit") == 0).alias("entered"),
            count_if(col("is_exit") == 1).alias("exited"),
            bool_or(col("is_exit").isNull()).alias("reported"),
        )
    )
    # After aggregation each status has one row per day, so the window partitions are small.
    running_total = F.sum(col("entered") - col("exited")).over(
        Window.partitionBy("status").orderBy("dt")
    )
    return (
        daily_counts.withColumn("orders", running_total)
        .filter("reported")
        .select("dt", "status", "orders", "entered", "exited")
    )


def conflicting_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order versions with conflicting content, where only arrival order determines which row is kept."""
    version_keys = ["order_id", "updated_at"]
    content_columns = [name for name in ORDERS.columns if name not in version_keys]
    parsed = ORDERS.parse(Dataset(spark, data_dir).feed(ORDERS)).dropna(
        subset=version_keys
    )
    variants = parsed.groupBy(*version_keys, *content_columns).agg(
        count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        collect_set("batch_date").alias("dates"),
    )
    # Count each variant only on its first exploded batch date to avoid double counting.
    is_first_date = col("place") == 0
    versions = stage(
        variants.select("*", posexplode_outer("dates").alias("place", "batch_date"))
        .fillna(0, ["place"])
        .groupBy(*version_keys)
        .agg(
            count_if(is_first_date).alias("variants"),
            F.sum(when(is_first_date, col("row_count"))).alias("row_count"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            size(collect_set("batch_date")).cast("bigint").alias("batches"),
        )
    )
    latest_versions = versions.groupBy("order_id").agg(
        F.max("updated_at").alias("newest")
    )
    conflicts = lookup(
        versions.filter(col("variants") > 1), latest_versions, ["order_id"]
    )
    return conflicts.withColumn("is_newest", col("updated_at") == col("newest")).drop(
        "newest"
    )


def build_customer_history(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Build customer versions from the stored state and each day's last valid row, skipping unchanged rows."""
    updates = accepted_rows(screen_customers(raw, ["batch_date"])).withColumnRenamed(
        "batch_date", "valid_from"
    )
    states = union_all(
        [
            updates.select("customer_id", *DIM_CUSTOMER.content, "valid_from"),
            stored.drop("loaded_at"),
        ]
    )
    # Each customer has at most one state per day, regardless of the number of feed rows.
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    state = struct(*DIM_CUSTOMER.content)
    changes = states.withColumn(
        "is_change", ~lag(state).over(customer_window).eqNullSafe(state)
    ).filter("is_change")
    return changes.select(
        "customer_id",
        row_number().over(customer_window).cast("bigint").alias("version_no"),
        *DIM_CUSTOMER.content,
        "valid_from",
        lead("valid_from").over(customer_window).alias("valid_to"),
    )


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer dimension with validity dates for each version."""
    data = Dataset(spark, data_dir)
    return write_result(
        build_customer_history(data.feed(CUSTOMERS), data.table(DIM_CUSTOMER)),
        out_dir,
        "customer_history",
    )


def orders_with_country_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean order with its customer's current country and attributes as of the order date."""
    data = Dataset(spark, data_dir)
    state = struct("version_no", "valid_from", "country", "is_active")
    # The orphan check already joins orders to customers, so reuse that join to attach the history.
    known_customers = (
        build_customer_history(data.feed(CUSTOMERS), data.table(DIM_CUSTOMER))
        .groupBy("customer_id")
        .agg(collect_list(state).alias("states"))
        .join(get_known_customers(data.feed(CUSTOMERS)), "customer_id")
    )
    states_to_date = F.filter(
        "states", lambda s: s["valid_from"].isNull() | (s["valid_from"] <= col("dt"))
    )
    return (
        accepted_rows(screen_orders(data.feed(ORDERS), known_customers))
        .withColumn("dt", utc_day("created_at"))
        .withColumn("then", array_max(states_to_date))
        .select(
            "order_id",
            "customer_id",
            "dt",
            "net_amount_eur",
            "then.version_no",
            col("then.country").alias("country_then"),
            col("then.is_active").alias("active_then"),
            array_max("states")["country"].alias("country_now"),
        )
    )
