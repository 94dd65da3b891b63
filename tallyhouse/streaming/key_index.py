"""A key index in Spark's state store that keeps the cost of a micro-batch proportional to its size.

For each key, the state records when it was first seen and the dates of its rows. The state alone therefore
identifies which keys in a micro-batch are new and need no lookup. Lookups for the other keys read only the period
partitions for those dates, and within them only the row groups or files that contain a matching key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    lit,
    struct,
    timestamp_seconds,
)

from tallyhouse.feeds import Feed
from tallyhouse.functions.dates import utc_day
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.parquet import staged, write_if_absent
from tallyhouse.sources.versioned import UNDATED, BatchId, VersionedTable
from tallyhouse.streaming.runner import LandingZone, process_available

# Given rows of a micro-batch, returns a table's rows for their keys, with file locations, as of before that batch.
StoredRowsLookup = Callable[[VersionedTable, DataFrame], DataFrame]


def stream_with_key_index(
    landing: LandingZone,
    feed: Feed,
    out_dir: str,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
    batch_handler: Callable[[DataFrame, StoredRowsLookup, BatchId], None],
) -> None:
    """Apply ``transform`` to the stream, then stage each new micro-batch and pass it to ``batch_handler``.

    The feed must have the same key and date columns as ``table``. The ``StoredRowsLookup`` works for that table, and
    for any other with the same first key column and periods whose row dates are a subset of that table's.
    """
    key = table.key[0]
    raw_df = landing.stream(feed, out_dir)
    seen_keys_df = _find_previously_seen_keys(
        feed.parse(raw_df, key, table.dated_by),
        table,
        f"{out_dir}/checkpoint/opening_keys",
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with staged(batch_df) as staged_df:
            keys_df = staged_df.filter(col("returning").isNotNull()).select(
                "returning.*"
            )
            periods = table.periods_of(
                keys_df.select(explode("days").alias("day")), "day"
            ) | {UNDATED}

            def lookup_rows(target: VersionedTable, df: DataFrame) -> DataFrame:
                return target.probe(keys_df, target.before(batch_id), periods).join(
                    df.select(key), key, "left_semi"
                )

            batch_handler(
                staged_df.filter(col("returning").isNull()).drop("returning"),
                lookup_rows,
                batch_id,
            )

    process_available(
        union_all([transform(raw_df), seen_keys_df]), out_dir, process_batch, "update"
    )


def _find_previously_seen_keys(
    parsed_df: DataFrame, table: VersionedTable, initial_keys_dir: str
) -> DataFrame:
    """Return each micro-batch's keys already seen in an earlier batch or the initial table, with all their ``days``."""
    key = table.key[0]

    def select_key_dates(df: DataFrame, seen_at: Column) -> DataFrame:
        return df.select(
            key, utc_day(table.dated_by).alias("day"), seen_at.alias("seen_at")
        ).dropna(subset=key)

    initial_keys_df = write_if_absent(
        select_key_dates(table.read(), timestamp_seconds(lit(0))), initial_keys_dir
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which stays the same on replay.
    stream_keys_df = select_key_dates(parsed_df, current_timestamp())
    index_df = (
        stream_keys_df.unionByName(
            table.spark.readStream.schema(initial_keys_df.schema).parquet(
                initial_keys_dir
            )
        )
        .groupBy(key)
        .agg(
            collect_set("day").alias("days"),
            (F.min("seen_at") < F.max("seen_at")).alias("returns"),
        )
    )
    return index_df.filter("returns").select(struct(key, "days").alias("returning"))
