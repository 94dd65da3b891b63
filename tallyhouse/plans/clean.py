"""Jobs that clean full feeds and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.cleaning import (
    EUR_COLUMNS,
    deduplicate_events,
    get_known_customers,
    screen_customers,
    screen_events,
    screen_orders,
    tag_customers,
    validate_event_rows,
)
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, EUR_RATES, EVENTS, FEEDS, ORDERS, Feed
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.validation import REJECT_REASON_COLUMN, rejected_rows
from tallyhouse.session import run_concurrently, resolve_output_dir
from tallyhouse.sources.csv_feeds import write_csv
from tallyhouse.sources.parquet import staged, write_result, write_table
from tallyhouse.warehouse.mart import aggregate_daily_sales

CLEAN, REJECTED = "clean", "rejected"


def write_validated(validated_df: DataFrame, path: str) -> DataFrame:
    """Write clean and quarantined rows in one pass, partitioned as ``outcome=clean|rejected``."""
    outcome = when(col(REJECT_REASON_COLUMN).isNull(), CLEAN).otherwise(REJECTED)
    return write_table(validated_df.withColumn("outcome", outcome), path, ["outcome"])


def select_clean_rows(written_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the clean partition of a table written by ``write_validated``."""
    return written_df.filter(col("outcome") == CLEAN).select(*columns)


def validate_order_feed(
    data: Dataset, rates: Mapping[str, float] = EUR_RATES, **options
) -> DataFrame:
    """Validate the full order feed against the valid customers in the full customer feed."""
    return screen_orders(
        data.feed(ORDERS), get_known_customers(data.feed(CUSTOMERS)), rates, **options
    )


def get_feed_rejects(data: Dataset, feed: Feed) -> DataFrame:
    """Return all of a feed's rejected rows, with their parsed values and first failed rule."""
    if feed is ORDERS:
        tagged_df = validate_order_feed(data)
    elif feed is EVENTS:
        tagged_df = validate_event_rows(deduplicate_events(data.feed(EVENTS)))
    else:
        tagged_df = tag_customers(data.feed(CUSTOMERS))
    return rejected_rows(tagged_df).select(
        "seq", "batch_date", *feed.columns, REJECT_REASON_COLUMN
    )


def clean_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each customer's latest row with a parseable id and signup time."""
    validated_df = screen_customers(Dataset(spark, data_dir).feed(CUSTOMERS))
    written_df = write_validated(
        validated_df, f"{resolve_output_dir(spark, out_dir)}/customers"
    )
    return select_clean_rows(written_df, CUSTOMERS.columns)


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rates: Mapping[str, float] = EUR_RATES,
) -> DataFrame:
    """Return the latest version of each order, if it is valid, with amounts converted to EUR."""
    validated_df = validate_order_feed(Dataset(spark, data_dir), rates)
    written_df = write_validated(
        validated_df, f"{resolve_output_dir(spark, out_dir)}/orders"
    )
    return select_clean_rows(written_df, [*ORDERS.columns, *EUR_COLUMNS])


def clean_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest valid row for each event id, after removing exact duplicates."""
    validated_df = screen_events(Dataset(spark, data_dir).feed(EVENTS))
    written_df = write_validated(
        validated_df, f"{resolve_output_dir(spark, out_dir)}/events"
    )
    return select_clean_rows(written_df, EVENTS.columns)


def customer_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every customer row whose id or signup time is missing or unparseable."""
    return write_result(
        get_feed_rejects(Dataset(spark, data_dir), CUSTOMERS),
        out_dir,
        "customer_rejects",
    )


def order_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the orders whose latest version is invalid. Superseded versions are excluded."""
    return write_result(
        get_feed_rejects(Dataset(spark, data_dir), ORDERS), out_dir, "order_rejects"
    )


def event_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid clickstream rows, deduplicated on their raw values."""
    return write_result(
        get_feed_rejects(Dataset(spark, data_dir), EVENTS), out_dir, "event_rejects"
    )


def daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily orders, buyers, revenue and refunds from the raw customer and order feeds, sorted by date."""
    valid_orders_df = validate_order_feed(Dataset(spark, data_dir)).filter(
        col(REJECT_REASON_COLUMN).isNull()
    )
    return write_result(
        aggregate_daily_sales(valid_orders_df).orderBy("dt"), out_dir, "daily_sales"
    ).orderBy("dt")


def stage_typed_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every raw order row into a typed staging table; ``junk_columns`` lists the columns that failed to parse."""
    parsed_df = ORDERS.parse(Dataset(spark, data_dir).feed(ORDERS), keep_raw=True)
    unparseable_cols = ORDERS.junk_columns(
        name
        for name, dtype in parsed_df.select(*ORDERS.columns).dtypes
        if dtype != "string"
    )
    typed_df = parsed_df.select(
        "seq", "batch_date", *ORDERS.columns, unparseable_cols.alias("junk_columns")
    )
    return write_result(typed_df, out_dir, "typed_orders", ["batch_date"])


def export_feeds(data: Dataset, folder: str, feeds: Sequence[Feed] = FEEDS) -> str:
    """Export feeds to ``folder`` as CSV files with headers, matching how the source systems deliver them."""
    run_concurrently(
        data.spark,
        *(partial(write_csv, data.feed(f), f"{folder}/{f.file_name}") for f in feeds),
    )
    return folder


def clean_feeds(data: Dataset, output_path: str) -> DataFrame:
    """Clean the three feeds, reading each once; write them and the daily sales, and report the row counts.

    For each feed, raw = clean + rejected + dropped, and each reject reason adds a row. Counts are sorted descending.
    """

    def clean_feed(
        feed: Feed, validate: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, int]:
        # Parquet footers give an exact count cheaply; an observed metric would double-count if a lost task were rerun.
        with staged(data.feed(feed)) as raw_df:
            return (
                write_validated(validate(raw_df), f"{output_path}/{feed.name}"),
                raw_df.count(),
            )

    def run_sales_pipeline() -> list[tuple[DataFrame, int]]:
        customers_result = clean_feed(CUSTOMERS, screen_customers)
        orders_result = clean_feed(
            ORDERS,
            partial(
                screen_orders,
                known=select_clean_rows(customers_result[0], ["customer_id"]),
            ),
        )
        write_table(
            aggregate_daily_sales(
                select_clean_rows(orders_result[0], orders_result[0].columns)
            ).orderBy("dt"),
            f"{output_path}/daily_sales",
        )
        return [customers_result, orders_result]

    sales_results, events_result = run_concurrently(
        data.spark, run_sales_pipeline, partial(clean_feed, EVENTS, screen_events)
    )
    report_dfs = (
        _count_outcomes(feed, *result)
        for feed, result in zip(FEEDS, [*sales_results, events_result])
    )
    sort_cols = ["feed", desc("row_count"), "outcome"]
    return write_table(
        union_all(report_dfs).orderBy(*sort_cols), f"{output_path}/report"
    ).orderBy(*sort_cols)


def clean_and_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job end to end: export the feeds as CSV, clean them and report the row counts."""
    output_path = resolve_output_dir(spark, out_dir)
    return clean_feeds(
        Dataset(
            spark, export_feeds(Dataset(spark, data_dir), f"{output_path}/landing")
        ),
        output_path,
    )


def _count_outcomes(feed: Feed, written_df: DataFrame, raw_count: int) -> DataFrame:
    """Return a feed's raw, clean, rejected, dropped and per-reason counts from one small aggregate by reason."""
    reason = col(REJECT_REASON_COLUMN)
    row_count = col("count")
    clean_count = coalesce(F.sum(when(reason.isNull(), row_count)), lit(0))
    rejected_count = coalesce(F.sum(when(reason.isNotNull(), row_count)), lit(0))
    totals = {
        "raw": lit(raw_count),
        CLEAN: clean_count,
        REJECTED: rejected_count,
        "dropped": raw_count - clean_count - rejected_count,
    }
    outcomes = concat(
        array(
            *(
                struct(
                    lit(name).alias(REJECT_REASON_COLUMN),
                    n.cast("bigint").alias("count"),
                )
                for name, n in totals.items()
            )
        ),
        collect_list(when(reason.isNotNull(), struct(reason, row_count))),
    )
    counts_df = (
        written_df.groupBy(REJECT_REASON_COLUMN).count().agg(outcomes.alias("outcomes"))
    )
    return counts_df.select(lit(feed.name), inline("outcomes")).toDF(
        "feed", "outcome", "row_count"
    )
