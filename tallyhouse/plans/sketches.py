"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    trunc,
    when,
)

from tallyhouse.dataset import Dataset
from tallyhouse.feeds import EVENTS, ORDERS, Feed
from tallyhouse.functions.dates import explode_date_range, utc_day, utc_month
from tallyhouse.functions.money import from_minor_units
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.clickstream import placed_events
from tallyhouse.plans.sales import with_country
from tallyhouse.sources.parquet import write_result
from tallyhouse.warehouse.mart import is_paid
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_BITS = 14
ACTIVE_WINDOW_DAYS = (1, 7, 28)
QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a key's count is less than 0.04% of the total row count.
MAX_TRACKED_KEYS = 10_000
HOT_KEY_MIN_SHARE = 0.004


def build_daily_sketches(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Return the row count (``rows``) and a HyperLogLog ``sketch`` of customer ids for each UTC day."""
    return df.groupBy(utc_day(timestamp_column).alias("dt")).agg(
        count("*").alias("rows"),
        hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, week, month and overall by merging the daily sketches."""
    period_starts = {
        "day": col("dt"),
        "week": trunc("dt", "week"),
        "month": trunc("dt", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("rows", "sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("paid_orders"),
            _estimate_distinct(col("sketch")).alias("buyers_estimate"),
        )
    )


def approx_unique_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one buyer sketch per day and roll them up to longer periods, since exact distinct counts are not additive."""
    paid_orders = (
        Dataset(spark, data_dir)
        .table(FCT_ORDER)
        .filter(is_paid())
        .dropna(subset=["customer_id", "created_at"])
    )
    return estimate_buyers_by_period(
        write_result(
            build_daily_sketches(paid_orders, "created_at"),
            out_dir,
            "daily_buyer_sketches",
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers over trailing 1-, 7- and 28-day windows for each calendar day of the clickstream."""
    events = placed_events(Dataset(spark, data_dir).table(FCT_EVENT))
    age = col("age")
    day_offsets = explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))
    exploded_sketches = (
        build_daily_sketches(events, "event_ts")
        .withColumn("age", day_offsets)
        .withColumn("dt", date_add("dt", age))
    )
    bounds = events.agg(
        utc_day(F.min("event_ts")).alias("first"),
        utc_day(F.max("event_ts")).alias("last"),
    )
    return (
        union_all(
            [
                exploded_sketches,
                bounds.select(explode_date_range("first", "last").alias("dt")),
            ]
        )
        .groupBy("dt")
        .agg(
            F.sum(when(age == 0, col("rows")).otherwise(0)).alias("events"),
            *(
                _estimate_distinct(when(age < days, col("sketch"))).alias(
                    f"active_{days}d"
                )
                for days in ACTIVE_WINDOW_DAYS
            ),
            bool_or(age.isNull()).alias("in_calendar"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail net order values per month and country, to complement the mart's mean."""
    data = Dataset(spark, data_dir)
    paid_orders = (
        data.table(FCT_ORDER)
        .filter(is_paid())
        .dropna(subset=["created_at", "net_amount_eur"])
    )
    cents = (col("net_amount_eur") * 100).cast("bigint")
    quantiles = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_country(paid_orders, data.table(DIM_CUSTOMER))
        .groupBy(utc_month("created_at").alias("month"), "country")
        .agg(
            count("*").alias("paid_orders"),
            *(
                from_minor_units(quantiles[index], 14, 2).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_hot_keys(
    raw: DataFrame, feed: Feed, *columns: str, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find parsed keys that account for at least ``min_share`` of a column's non-null rows, using a frequent-items sketch."""
    keys = (
        feed.parse(raw, *columns)
        .unpivot([], list(columns), "key_column", "key")
        .dropna()
    )
    top_keys = expr(f"approx_top_k(key, {int(1 / min_share) + 1}, {MAX_TRACKED_KEYS})")
    return (
        keys.groupBy("key_column")
        .agg(top_keys.alias("frequent"), count("*").alias("total_rows"))
        .select(
            concat(lit(f"{feed.name}."), "key_column"), inline("frequent"), "total_rows"
        )
        .toDF("key_column", "key_value", "rows_estimate", "total_rows")
        .filter(col("rows_estimate") >= col("total_rows") * min_share)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot customer and order keys in the raw feeds before they cause data skew in a load."""
    data = Dataset(spark, data_dir)
    order_hot_keys = find_hot_keys(data.feed(ORDERS), ORDERS, "order_id", "customer_id")
    return order_hot_keys.unionByName(
        find_hot_keys(data.feed(EVENTS), EVENTS, "customer_id")
    )


def _estimate_distinct(sketch: Column) -> Column:
    """Return an aggregate that merges sketches and estimates their distinct count, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch))
