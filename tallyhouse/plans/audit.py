"""Data quality and row-level lineage jobs for the raw feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    least,
    length,
    levenshtein,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from tallyhouse.cleaning import (
    deduplicate_events,
    get_known_customers,
    order_rules,
    screen_orders,
    tag_customers,
    validate_event_rows,
    with_customer_known,
)
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import (
    CUSTOMERS,
    EUR_RATES,
    EVENT_TYPES,
    EVENTS,
    FEEDS,
    ORDER_STATUSES,
    ORDERS,
    Feed,
)
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.parsing import is_blank, is_missing
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import largest, with_running_aggregates
from tallyhouse.operators.validation import (
    REJECT_REASON_COLUMN,
    explode_rule_violations,
    not_in_accepted_values,
    rejected_rows,
)
from tallyhouse.plans.clean import (
    CLEAN,
    REJECTED,
    get_feed_rejects,
    validate_order_feed,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet import stage, write_result
from tallyhouse.warehouse.schema import DIM_CUSTOMER

MAX_EDIT_DISTANCE = 2
BASELINE_DAYS = 7
ALERT_FACTOR = 2


def profile_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the missing, blank, unparseable and distinct values of each raw column per batch date."""
    parsed_df = feed.parse(raw_df.select("batch_date", *feed.columns), keep_raw=True)
    column_structs = (
        struct(
            lit(name).alias("column_name"),
            col("raw")[name].alias("text"),
            _to_canonical_string(col(name), dtype).alias("value"),
        )
        for name, dtype in parsed_df.select(*feed.columns).dtypes
    )
    raw_text = col("text")
    is_unparsed = col("value").isNull()
    is_missing_value = is_unparsed & is_missing(raw_text)
    return (
        parsed_df.select("batch_date", inline(array(*column_structs)))
        .groupBy(lit(feed.name).alias("feed"), "batch_date", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(is_missing_value).alias("missing_count"),
            count_if((is_unparsed | (col("value") == "")) & is_blank(raw_text)).alias(
                "blank_count"
            ),
            count_if(is_unparsed & ~is_missing_value).alias("junk_count"),
            count_distinct("value").alias("distinct_count"),
            F.max(when(is_missing_value, 0).otherwise(length(raw_text))).alias(
                "max_length"
            ),
        )
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every daily batch, to find when and where a source sent bad data."""
    data = Dataset(spark, data_dir)
    return union_all(profile_columns(data.feed(feed), feed) for feed in FEEDS)


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations per raw order row, including those hidden by rule priority or deduplication."""
    data = Dataset(spark, data_dir)
    orders_df = with_customer_known(
        ORDERS.parse(data.feed(ORDERS)), get_known_customers(data.feed(CUSTOMERS))
    )
    return explode_rule_violations(orders_df, order_rules()).select(
        "seq", REJECT_REASON_COLUMN, "priority", "order_id", "is_first"
    )


def count_unaccepted_values(
    raw_df: DataFrame, feed: Feed, accepted_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the parsed values outside each column's accepted set, and suggest the closest match."""
    invalid_values = (
        when(
            not_in_accepted_values(name, values),
            struct(lit(name).alias("column_name"), col(name).alias("bad_value")),
        )
        for name, values in accepted_values.items()
    )
    suggestions = (
        when(
            col("column_name") == name,
            _closest_accepted_value(col("bad_value"), values),
        )
        for name, values in accepted_values.items()
    )
    return (
        feed.parse(raw_df, *accepted_values)
        .select("batch_date", inline(array_compact(array(*invalid_values))))
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
        )
        .withColumn("suggestion", coalesce(*suggestions))
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statuses, currencies and event types that fail validation, with suggested corrections."""
    data = Dataset(spark, data_dir)
    order_counts_df = count_unaccepted_values(
        data.feed(ORDERS),
        ORDERS,
        {"status": ORDER_STATUSES, "currency": list(EUR_RATES)},
    )
    return order_counts_df.unionByName(
        count_unaccepted_values(data.feed(EVENTS), EVENTS, {"event_type": EVENT_TYPES})
    )


def raw_row_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each raw row as clean, rejected, duplicate or superseded, and identify any row kept in its place."""
    data = Dataset(spark, data_dir)
    builders = (_customer_lineage, _order_lineage, _event_lineage)
    feed_lineage_dfs = run_concurrently(
        spark, *(partial(builder, data) for builder in builders)
    )
    lineage_df = union_all(
        df.withColumn("feed", lit(feed.name))
        for feed, df in zip(FEEDS, feed_lineage_dfs)
    )
    return write_result(
        lineage_df.select(
            "feed", "seq", "outcome", REJECT_REASON_COLUMN, "lost_to_seq"
        ),
        out_dir,
        "lineage",
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order versions and events by arrival lag in days, including how many arrived out of order.

    A row is out of order if an earlier arrival for the same order (or customer, for events) has a later timestamp.
    """
    data = Dataset(spark, data_dir)
    arrivals_df = union_all(
        feed.parse(data.feed(feed), key_col, timestamp_col).select(
            lit(feed.name).alias("feed"),
            col(key_col).alias("owner"),
            col(timestamp_col).alias("time"),
            "seq",
            "batch_date",
        )
        for feed, key_col, timestamp_col in (
            (ORDERS, "order_id", "updated_at"),
            (EVENTS, "customer_id", "event_ts"),
        )
    )
    staged_df = stage(arrivals_df.dropna(subset=["owner", "time"]))
    running_max_df = with_running_aggregates(
        staged_df,
        ["feed", "owner"],
        ["seq"],
        before={"latest_seen": largest(col("time"))},
    )
    lag_days = datediff("batch_date", utc_day("time")).alias("lag_days")
    return running_max_df.groupBy("feed", "batch_date", lag_days).agg(
        count("*").alias("row_count"),
        count_if(col("latest_seen") > col("time")).alias("out_of_order"),
    )


def batch_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's daily reject rate, with an alert when it exceeds twice that of the previous seven days."""
    data = Dataset(spark, data_dir)
    batch_keys = ["batch_date"]
    raw_dfs = {feed: data.feed(feed) for feed in FEEDS}
    known_customers_df = get_known_customers(
        raw_dfs[CUSTOMERS], data.table(DIM_CUSTOMER), dated=True
    )
    tagged_dfs = {
        CUSTOMERS: tag_customers(raw_dfs[CUSTOMERS]),
        ORDERS: screen_orders(raw_dfs[ORDERS], known_customers_df, per=batch_keys),
        EVENTS: validate_event_rows(deduplicate_events(raw_dfs[EVENTS], batch_keys)),
    }
    # Every raw row is counted once with a null reason, and every reject once more with its reason.
    combined_df = union_all(
        df.withColumn("feed", lit(feed.name))
        for feed in FEEDS
        for df in (
            raw_dfs[feed].select("batch_date"),
            rejected_rows(tagged_dfs[feed]).select("batch_date", REJECT_REASON_COLUMN),
        )
    )
    is_reject = col(REJECT_REASON_COLUMN).isNotNull()
    row_count = col("count")
    daily_df = (
        combined_df.groupBy("feed", "batch_date", REJECT_REASON_COLUMN)
        .count()
        .groupBy("feed", "batch_date")
        .agg(
            F.sum(when(~is_reject, row_count)).alias("raw_rows"),
            F.sum(when(is_reject, row_count).otherwise(0)).alias("rejected"),
            F.min(when(is_reject, struct(-row_count, REJECT_REASON_COLUMN)))[
                REJECT_REASON_COLUMN
            ].alias("top_reason"),
        )
    )
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_rejected = F.sum("rejected").over(baseline_window)
    baseline_raw = F.sum("raw_rows").over(baseline_window)
    exceeds_threshold = baseline_raw.cast("decimal(19,0)") * col("rejected") > (
        (baseline_rejected * ALERT_FACTOR).cast("decimal(19,0)") * col("raw_rows")
    )
    return daily_df.select(
        "feed",
        "batch_date",
        "raw_rows",
        "rejected",
        (col("rejected") / col("raw_rows")).alias("reject_rate"),
        "top_reason",
        (baseline_rejected / baseline_raw).alias("baseline_rate"),
        coalesce(exceeds_threshold, lit(False)).alias("alert"),
    )


def draw_stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller one, and add their sampling ``weight``.

    Rows are ranked by a hash of the seed and id, so the sample doesn't depend on the physical data layout.
    """
    sample_hash = xxhash64(lit(seed).cast("bigint"), *strata, id_col)
    sample_df = top_n_per_key(df, strata, [sample_hash, id_col], size, "_rank").drop(
        "_rank"
    )
    stratum_sizes_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return lookup(sample_df, stratum_sizes_df, strata).withColumn("weight", weight)


def reject_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, size: int = 25
) -> DataFrame:
    """Return a reproducible random sample of rejects per feed and reason, for manual review."""
    data = Dataset(spark, data_dir)
    rejects_df = union_all(
        get_feed_rejects(data, feed).select(
            lit(feed.name).alias("feed"), "seq", "batch_date", REJECT_REASON_COLUMN
        )
        for feed in FEEDS
    )
    return draw_stratified_sample(
        stage(rejects_df), ["feed", REJECT_REASON_COLUMN], "seq", size, seed
    )


def _to_canonical_string(value: Column, dtype: str) -> Column:
    """Cast values to strings that are equal exactly when the values are. Adding zero normalises -0.0 to 0.0."""
    if dtype == "timestamp":
        value = unix_micros(value)
    return (value + 0.0 if dtype == "double" else value).cast("string")


def _closest_accepted_value(value: Column, accepted_values: Sequence[str]) -> Column:
    """Return the closest accepted value within ``MAX_EDIT_DISTANCE``, or null. Ties are broken alphabetically."""
    candidates = (
        struct(levenshtein(value, word).alias("edits"), word.alias("word"))
        for word in map(lit, accepted_values)
    )
    best_match = array_min(array(*candidates))
    return when(best_match["edits"] <= MAX_EDIT_DISTANCE, best_match["word"])


def _customer_lineage(data: Dataset) -> DataFrame:
    tagged_df = stage(
        tag_customers(data.feed(CUSTOMERS)).select(
            "seq", "customer_id", REJECT_REASON_COLUMN
        )
    )
    return _classify_against_last_valid(tagged_df, "customer_id")


def _order_lineage(data: Dataset) -> DataFrame:
    latest_df = validate_order_feed(data).select(
        "order_id", col("seq").alias("winner"), REJECT_REASON_COLUMN
    )
    joined_df = lookup(
        ORDERS.parse(data.feed(ORDERS), "order_id"),
        latest_df,
        ["order_id"],
        match_nulls=True,
    )
    return _assign_outcomes(joined_df, lost=col("seq") != col("winner"))


def _event_lineage(data: Dataset) -> DataFrame:
    raw_df = data.feed(EVENTS).select("seq", *EVENTS.delivered.values())
    # Keep the raw values only for duplicated rows, as the join key for finding their duplicates.
    deduplicated_df = deduplicate_events(raw_df).withColumn(
        "text", when(col("copies") > 1, struct(*EVENTS.columns))
    )
    tagged_df = stage(
        validate_event_rows(deduplicated_df).select(
            "seq", "event_id", REJECT_REASON_COLUMN, "text"
        )
    )
    originals_df = tagged_df.filter(col("text").isNotNull()).select(
        "text.*", col("seq").alias("lost_to_seq")
    )
    duplicates_df = (
        lookup(raw_df, originals_df, EVENTS.columns, "inner", match_nulls=True)
        .filter(col("seq") != col("lost_to_seq"))
        .select("seq", lit("exact_repeat").alias("outcome"), "lost_to_seq")
    )
    return union_all(
        [_classify_against_last_valid(tagged_df, "event_id"), duplicates_df]
    )


def _classify_against_last_valid(df: DataFrame, key: str) -> DataFrame:
    is_valid = col(REJECT_REASON_COLUMN).isNull()
    key_stats_df = (
        df.filter(is_valid)
        .groupBy(key)
        .agg(F.max("seq").alias("winner"), count("*").alias("rivals"))
    )
    duplicate_keys_df = key_stats_df.filter(col("rivals") > 1).drop("rivals")
    return _assign_outcomes(
        lookup(df, duplicate_keys_df, [key]),
        lost=is_valid & (col("seq") < col("winner")),
    )


def _assign_outcomes(df: DataFrame, lost: Column) -> DataFrame:
    return df.select(
        "seq",
        when(lost, "superseded")
        .when(col(REJECT_REASON_COLUMN).isNull(), CLEAN)
        .otherwise(REJECTED)
        .alias("outcome"),
        when(lost, None)
        .otherwise(col(REJECT_REASON_COLUMN))
        .alias(REJECT_REASON_COLUMN),
        when(lost, col("winner")).alias("lost_to_seq"),
    )
