"""Streaming clickstream metrics: validation outcomes, sliding windows and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.cleaning import event_rules, validate_event_rows
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import EVENTS
from tallyhouse.functions.dates import SECONDS_PER_DAY, add_seconds, period_number
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_partial_sessions,
    build_partial_sessions,
)
from tallyhouse.operators.validation import REJECT_REASON_COLUMN, accepted_rows
from tallyhouse.sources.parquet import staged
from tallyhouse.sources.scan_filters import coalesce_ranges
from tallyhouse.sources.versioned import DELETES, EFFECT_COLUMN, BatchId, VersionedTable
from tallyhouse.streaming.runner import (
    LandingZone,
    append_new_rows,
    daily_state_table,
    derive_write_effect,
    merge_into_state,
    process_available,
    replay,
    lookup_stored_rows,
)

# A delivery raises an alert when its reject rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 10
SLIDE_SECONDS = 900
SLIDES_PER_WINDOW = 4

_OCCURRENCE_SCHEMA = (
    "member string, event_type string, is_customer boolean, slide_start timestamp"
)
_WINDOW_SCHEMA = (
    "window_start timestamp, event_type string, events bigint, customers bigint"
)
_WINDOW_KEY = ["window_start", "event_type"]
_SESSION_EVENT_SCHEMA = (
    "event_id string, customer_id bigint, event_ts timestamp, event_type string"
)
_SESSION_SCHEMA = "customer_id bigint, started_at timestamp, ended_at timestamp, events bigint, purchases bigint"


def follow_rejects(landing: LandingZone, out_dir: str) -> DataFrame:
    """Count each delivery's rows by their first failed validation rule. The counts are kept in Spark's state store."""
    row_count = count("*")
    reject_count = count(REJECT_REASON_COLUMN)
    metrics = (
        validate_event_rows(landing.stream(EVENTS, out_dir))
        .groupBy("delivery_id")
        .agg(
            row_count.alias("row_count"),
            *(
                count_if(col(REJECT_REASON_COLUMN) == reason).alias(reason)
                for reason in event_rules()
            ),
            (reject_count / row_count).alias("reject_rate"),
            (reject_count * ALERT_RATE_DENOMINATOR > row_count).alias("alert"),
        )
    )
    table = VersionedTable(
        landing.spark, f"{out_dir}/reject_monitor", metrics.schema, ["delivery_id"]
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if table.find(batch):
            # The state store advances only when the batch is evaluated, so force evaluation even on a replay.
            batch_df.write.format("noop").mode("append").save()
        table.write(batch_df, batch)

    process_available(metrics, out_dir, process_batch, "update")
    return table.read()


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count validation outcomes per delivery as rows arrive, to detect a faulty producer early."""
    return replay(Dataset(spark, data_dir), [EVENTS], out_dir, follow_rejects)


def follow_windows(landing: LandingZone, out_dir: str) -> DataFrame:
    """Maintain exact distinct counts of events and customers per event type in sliding event-time windows.

    The state records the slide intervals in which each event ID and customer ID occurred. A micro-batch applies
    only the deltas from its new occurrences, and scans only the date partitions within one window length of them.
    """
    occurrence_table = daily_state_table(
        landing.spark, f"{out_dir}/seen", _OCCURRENCE_SCHEMA, "slide_start"
    )
    windows = daily_state_table(
        landing.spark,
        f"{out_dir}/event_windows",
        _WINDOW_SCHEMA,
        "window_start",
        _WINDOW_KEY,
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        exploded_ids = posexplode(
            array("event_id", col("customer_id").cast("string"))
        ).alias("place", "member")
        slide_start = timestamp_seconds(
            period_number("event_ts", SLIDE_SECONDS) * SLIDE_SECONDS
        )
        occurrences = (
            accepted_rows(validate_event_rows(batch_df))
            .select("event_type", exploded_ids, slide_start.alias("slide_start"))
            .withColumn("is_customer", col("place") == 1)
        )
        new = append_new_rows(occurrence_table, occurrences, batch)
        partitions = occurrence_table.periods_of(
            new, "slide_start", SLIDE_SECONDS * SLIDES_PER_WINDOW
        )
        old = lookup_stored_rows(
            occurrence_table,
            new,
            ["member", "event_type", "is_customer"],
            batch,
            partitions,
        )
        with staged(_compute_window_deltas(old, new)) as deltas:
            stored = lookup_stored_rows(windows, deltas, _WINDOW_KEY, batch)
            merge_into_state(
                windows, deltas, stored, batch, summed=["events", "customers"]
            )

    process_available(landing.stream(EVENTS, out_dir), out_dir, process_batch)
    window_end = add_seconds("window_start", SLIDE_SECONDS * SLIDES_PER_WINDOW).alias(
        "window_end"
    )
    return windows.read().select(
        "window_start", window_end, "event_type", "events", "customers"
    )


def stream_event_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate live traffic per event type in one-hour windows that slide every 15 minutes."""
    return replay(Dataset(spark, data_dir), [EVENTS], out_dir, follow_windows)


def follow_sessions(
    landing: LandingZone, out_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Incrementally sessionize events per customer. New events are merged with stored sessions, never stored events.

    Sessions are partitioned by end date. A batch reads the sessions that overlap its event dates, however late it is.
    """
    seen_events = daily_state_table(
        landing.spark, f"{out_dir}/seen", _SESSION_EVENT_SCHEMA, "event_ts"
    )
    sessions = daily_state_table(
        landing.spark,
        f"{out_dir}/sessions",
        _SESSION_SCHEMA,
        "ended_at",
        ["customer_id", "started_at"],
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_events = append_new_rows(
            seen_events, accepted_rows(validate_event_rows(batch_df)), batch
        )
        candidates = _sessions_near(sessions, new_events, gap_seconds, batch)
        stored = lookup(
            candidates,
            new_events.select("customer_id").distinct(),
            ["customer_id"],
            "left_semi",
        )
        stored = stored.withColumn("stored", struct("started_at", "ended_at"))
        merged = merge_partial_sessions(
            union_all([stored, build_partial_sessions(new_events, gap_seconds)]),
            gap_seconds,
            bool_or(col("stored").isNull()).alias("has_grown"),
            map_from_entries(collect_list("stored")).alias("stored_ends"),
        )
        # Upsert each changed session by its start time, and delete the other stored sessions merged into it.
        starts = explode(
            array_union(array("started_at"), map_keys("stored_ends"))
        ).alias("start")
        changes = merged.filter("has_grown").select("*", starts)
        stored_end = try_element_at("stored_ends", "start")
        effect = when(col("start") != col("started_at"), DELETES).otherwise(
            derive_write_effect(stored_end.isNotNull())
        )
        tagged = changes.withColumns(
            {
                EFFECT_COLUMN: effect,
                "started_at": col("start"),
                "previous_ended_at": stored_end,
            }
        )
        sessions.write(
            tagged.select(*sessions.schema.names, EFFECT_COLUMN, "previous_ended_at"),
            batch,
        )

    process_available(landing.stream(EVENTS, out_dir), out_dir, process_batch)
    return sessions.read()


def stream_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build customer sessions from the raw stream, merging two sessions when a late event bridges their gap."""
    return replay(Dataset(spark, data_dir), [EVENTS], out_dir, follow_sessions)


def _sessions_near(
    sessions: VersionedTable, events: DataFrame, gap_seconds: int, batch: BatchId
) -> DataFrame:
    """Return the sessions in the pre-batch snapshot that overlap any day within ``gap_seconds`` of an event.

    Session length is unbounded, so a match may be in any later date partition. In those partitions, Parquet statistics
    prune the row groups in which no session started early enough.
    """
    day_ranges = coalesce_ranges(
        (int(day), int(day))
        for day in sessions.periods_of(events, "event_ts", gap_seconds)
    )
    overlap_predicates = (
        f"ended_at >= timestamp_seconds({first_day * SECONDS_PER_DAY}) "
        f"AND started_at < timestamp_seconds({(last_day + 1) * SECONDS_PER_DAY})"
        for first_day, last_day in day_ranges
    )
    snapshot = sessions.before(batch)
    partitions = [
        day for day in snapshot.parts if day_ranges and int(day) >= day_ranges[0][0]
    ]
    return sessions.locate(snapshot, partitions).filter(
        " OR ".join(overlap_predicates) or "false"
    )


def _compute_window_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute each window's count deltas from ``new`` occurrences, given the ``old`` occurrences of the same IDs.

    An occurrence counts only in the windows that don't also contain the ID's previous occurrence.
    Each ID (``member``) has at most one occurrence per slide interval.
    """
    is_old = col("is_old")
    slide = col("slide")
    slide_offset = col("age")
    member_window = Window.partitionBy(
        xxhash64("member"), "member", "event_type", "is_customer"
    ).orderBy("slide")
    preceding_rows = member_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_windows_since(previous_slide: Column) -> Column:
        return least(
            slide - F.max(previous_slide).over(preceding_rows), lit(SLIDES_PER_WINDOW)
        )

    delta = col("count") * (
        (slide_offset < col("now")).cast("int")
        - (slide_offset < col("before")).cast("int")
    )
    return (
        union_all(
            [old.withColumn("is_old", lit(True)), new.withColumn("is_old", lit(False))]
        )
        .withColumn("slide", period_number("slide_start", SLIDE_SECONDS))
        .withColumns(
            {
                "now": count_windows_since(slide),
                "before": count_windows_since(when(is_old, slide)) * is_old.cast("int"),
            }
        )
        .filter(col("now") != col("before"))
        .groupBy("event_type", "is_customer", "slide", "now", "before")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(SLIDES_PER_WINDOW - 1))))
        .select(
            timestamp_seconds((slide - slide_offset) * SLIDE_SECONDS).alias(
                "window_start"
            ),
            "event_type",
            when(col("is_customer"), 0).otherwise(delta).alias("events"),
            when(col("is_customer"), delta).otherwise(0).alias("customers"),
        )
    )
