"""Streaming version of the daily load, driven by file arrival instead of a schedule."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.dataset import Dataset, get_batch_dates
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.customers import summarise_customers
from tallyhouse.plans.load import take_over
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.parquet import staged
from tallyhouse.sources.versioned import BatchId
from tallyhouse.streaming.runner import (
    LandingZone,
    process_available,
    replay,
    write_dead_letters,
    select_well_formed_rows,
)
from tallyhouse.warehouse.daily import apply_loads, prepared
from tallyhouse.warehouse.retention import finish_erasure
from tallyhouse.warehouse.schema import ALL_TABLES
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.withdraw import still_valid


def ingest_available(landing: LandingZone, out_dir: str, warehouse: Warehouse) -> None:
    """Ingest the files that have arrived since the last call, one batch date at a time, then stop.

    The three feeds are unioned into one stream so that each date's customers load before its orders. Call this
    once a date's files are complete; late-arriving files load later as an additional batch for their date.
    CSV records that are malformed or lack a batch date go to ``dead_letter_table`` without failing the stream.
    """
    if landing.files_per_batch:
        raise ValueError("a limit on files would cut through a date's batch")
    is_csv = landing.file_format == "csv"

    def read_feed_stream(feed: Feed) -> DataFrame:
        return (
            landing.records(feed, required=["batch_date"])
            if is_csv
            else landing.stream(feed, out_dir)
        )

    def select_feed_rows(df: DataFrame, feed: Feed) -> DataFrame:
        feed_df = df.filter(col("feed") == feed.name)
        return select_well_formed_rows(feed_df, feed) if is_csv else feed_df

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with staged(batch_df, ["feed"]) as staged_df:
            if is_csv:
                write_dead_letters(staged_df, out_dir, batch_id)
            raw_by_feed = {feed: select_feed_rows(staged_df, feed) for feed in FEEDS}
            dates = get_batch_dates(
                union_all(
                    feed_df.select("batch_date") for feed_df in raw_by_feed.values()
                )
            )
            load_ids = (
                BatchId(
                    batch_id.writer,
                    batch_id.number * date.max.toordinal() + day.toordinal(),
                )
                for day in dates
            )
            with prepared(still_valid(warehouse, raw_by_feed)) as build_load:
                apply_loads(warehouse, map(build_load, load_ids, dates))

    with warehouse.exclusive_run():
        finish_erasure(warehouse)
        stream_df = union_all(
            read_feed_stream(feed).withColumn("feed", lit(feed.name)) for feed in FEEDS
        )
        process_available(stream_df, out_dir, process_batch)


def stream_ingest_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream CSV files from the landing zone into the warehouse and mart, and return per-customer totals."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    warehouse = take_over(dataset, output_dir, ALL_TABLES)
    replay(
        dataset,
        FEEDS,
        output_dir,
        partial(ingest_available, warehouse=warehouse),
        "csv",
    )
    customers_df = warehouse.customers.read()
    summary_df = summarise_customers(
        customers_df, warehouse.orders.read(), warehouse.events.read()
    )
    return summary_df.select(
        "customer_id",
        "country",
        "is_active",
        "loaded_at",
        "orders",
        "net_revenue_eur",
        "events",
    )
