"""Sessionisation without sorting a customer's events.

Events in a time bucket as wide as the session gap always belong to the same session, so each bucket
is pre-aggregated into a partial session before the shuffle. Even a hot key such as a guest account
then has only a few dozen partial sessions a day, which are merged with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions.dates import MICROS_PER_SECOND, micros_between, period_number

SESSION_GAP_SECONDS = 1800


def build_partial_sessions(
    events_df: DataFrame, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate events per customer and time bucket into start and end times, counts and any extra ``measures``."""
    return (
        events_df.groupBy(
            "customer_id", period_number("event_ts", gap_seconds).alias("_block")
        )
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            count("*").alias("events"),
            count_if(col("event_type") == "purchase").alias("purchases"),
            *measures,
        )
        .drop("_block")
    )


def merge_partial_sessions(
    partial_sessions_df: DataFrame, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Merge a customer's partial sessions that overlap or are at most ``gap_seconds`` apart into numbered sessions."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "started_at", "ended_at"
    )
    max_previous_end = F.max("ended_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_previous_end, "started_at")
        <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        partial_sessions_df.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(customer_window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            *measures,
        )
    )
