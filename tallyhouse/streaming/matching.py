"""Match purchase events to paid orders across two streams, either of which may lag the other by days."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    unix_micros,
    when,
)

from tallyhouse.cleaning import validate_event_rows
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import EVENTS, ORDERS
from tallyhouse.functions.dates import MICROS_PER_SECOND
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import with_running_aggregates, smallest
from tallyhouse.operators.validation import accepted_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet import staged
from tallyhouse.sources.versioned import BatchId
from tallyhouse.streaming.runner import (
    LandingZone,
    daily_state_table,
    process_available,
    replay,
    lookup_stored_rows,
)

CONFIRMATION_WINDOW_SECONDS = 3600
_PURCHASE_COLUMNS = ["event_id", "order_id", "event_ts"]
_PAYMENT_COLUMNS = ["order_id", "created_at", "updated_at"]
_PAYMENT_SCHEMA = "order_id bigint, created_at timestamp, updated_at timestamp"
_MATCH_SCHEMA = "event_id string, order_id bigint, event_ts timestamp, confirmed boolean, confirmed_at timestamp"


def follow_matches(
    landing: LandingZone,
    out_dir: str,
    within_seconds: int = CONFIRMATION_WINDOW_SECONDS,
) -> DataFrame:
    """Maintain a table of all purchase events, each matched to the earliest paid order row confirming it, if any.

    Each micro-batch recomputes the matches for its order IDs, on the dates within ``within_seconds`` of its rows.
    """
    payments = daily_state_table(
        landing.spark, f"{out_dir}/payments", _PAYMENT_SCHEMA, "created_at"
    )
    matches = daily_state_table(
        landing.spark,
        f"{out_dir}/purchase_matches",
        _MATCH_SCHEMA,
        "event_ts",
        _PURCHASE_COLUMNS,
    )
    events_df = accepted_rows(validate_event_rows(landing.stream(EVENTS, out_dir)))
    orders_df = ORDERS.parse(
        landing.stream(ORDERS, out_dir), *_PAYMENT_COLUMNS, "status"
    )
    stream_df = union_all(
        [
            events_df.filter(col("event_type") == "purchase")
            .select(*_PURCHASE_COLUMNS)
            .dropna(),
            orders_df.filter(col("status") == "paid")
            .select(*_PAYMENT_COLUMNS)
            .dropna(),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        is_purchase = col("event_id").isNotNull()
        with staged(batch_df.distinct()) as staged_df:
            new_payments_df = staged_df.filter(~is_purchase).select(*_PAYMENT_COLUMNS)
            timestamps_df = staged_df.select(
                coalesce("event_ts", "created_at").alias("time")
            )
            match_periods = matches.periods_of(timestamps_df, "time", within_seconds)
            stored_purchases_df = lookup_stored_rows(
                matches, staged_df, ["order_id"], batch_id, match_periods
            ).select(*_PURCHASE_COLUMNS)
            purchases_df = stored_purchases_df.unionByName(
                staged_df.filter(is_purchase).select(*_PURCHASE_COLUMNS)
            )
            payment_periods = payments.periods_of(
                purchases_df, "event_ts", within_seconds
            )
            payments_df = (
                lookup_stored_rows(
                    payments, staged_df, ["order_id"], batch_id, payment_periods
                )
                .select(*_PAYMENT_COLUMNS)
                .union(new_payments_df)
            )

            def upsert_matches() -> None:
                with staged(
                    _build_timeline(purchases_df, payments_df, within_seconds)
                ) as timeline_df:
                    matches.write(_confirm_purchases(timeline_df), batch_id)

            run_concurrently(
                landing.spark,
                upsert_matches,
                partial(payments.write, new_payments_df, batch_id),
            )

    process_available(stream_df, out_dir, process_batch)
    return matches.read()


def stream_purchase_order_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match purchase events to paid orders regardless of arrival order, and flag unconfirmed purchases."""
    return replay(Dataset(spark, data_dir), [EVENTS, ORDERS], out_dir, follow_matches)


def _build_timeline(
    purchases_df: DataFrame, payments_df: DataFrame, within_seconds: int
) -> DataFrame:
    """Bucket purchases and payments by time so that a windowed minimum needs no range join.

    Each block is as wide as a purchase's match window, so a window covers a suffix of one block and a prefix of
    the next. Each payment is emitted twice: in its own block, and in the previous block to cover that prefix.
    """
    width = 2 * within_seconds * MICROS_PER_SECOND
    micros = col("micros")
    sides = explode(lit([-1, 1]))
    timeline_df = union_all(
        [
            purchases_df.withColumns(
                {"micros": unix_micros("event_ts") - width // 2, "side": lit(0)}
            ),
            payments_df.select(
                "order_id",
                "updated_at",
                unix_micros("created_at").alias("micros"),
                sides.alias("side"),
            ),
        ]
    )
    block_start = (
        micros - pmod(micros, width) - when(col("side") == -1, width).otherwise(0)
    )
    return (
        timeline_df.withColumns({"block": block_start, "offset": pmod(micros, width)})
        .drop("micros")
        .distinct()
    )


def _confirm_purchases(timeline_df: DataFrame) -> DataFrame:
    side = col("side")
    updated_at = col("updated_at")
    running_min_df = with_running_aggregates(
        timeline_df,
        ["order_id", "block"],
        ["offset", "side", "event_id", "updated_at"],
        before={"in_head": smallest(when(side == -1, updated_at))},
        after={"in_tail": smallest(when(side == 1, updated_at))},
    )
    confirmed_at = least("in_head", "in_tail")
    return running_min_df.filter(side == 0).select(
        *_PURCHASE_COLUMNS,
        confirmed_at.isNotNull().alias("confirmed"),
        confirmed_at.alias("confirmed_at"),
    )
