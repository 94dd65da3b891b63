"""Streaming upserts into keyed tables. Results are independent of micro-batch boundaries and arrival order.

Each job uses its ``key_index`` to find which keys of a micro-batch are stored and where, avoiding a full table scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.cleaning import (
    get_known_customers,
    get_latest_order_versions,
    tag_customers,
    validate_event_rows,
    validate_order_rows,
    validate_orders,
    with_customer_known,
)
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, EVENTS, ORDERS, Feed
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.validation import REJECT_REASON_COLUMN, accepted_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet import stage, staged
from tallyhouse.sources.versioned import FILE, BatchId, VersionedTable
from tallyhouse.streaming.key_index import StoredRowsLookup, stream_with_key_index
from tallyhouse.streaming.runner import (
    LandingZone,
    derive_write_effect,
    merge_into_state,
    replay,
    set_aside,
)
from tallyhouse.warehouse.mart import refresh_days, get_affected_days
from tallyhouse.warehouse.schema import (
    DIM_CUSTOMER,
    FCT_EVENT,
    FCT_ORDER,
    MART_DAILY_SALES,
    TableSpec,
)
from tallyhouse.warehouse.store import CUSTOMER_PERIOD_DAYS


def follow_customers(
    landing: LandingZone, out_dir: str, stored: DataFrame
) -> DataFrame:
    """Upsert incoming customers into a copy of ``stored``, keeping the highest ``seq`` regardless of arrival order."""
    schema = (
        _schema_without_load_time(DIM_CUSTOMER)
        .add("last_seq", "long")
        .add("rows_seen", "long")
    )
    root = f"{out_dir}/dim_customer"
    layout = (["customer_id"], "signup_ts", CUSTOMER_PERIOD_DAYS)
    table = VersionedTable(landing.spark, root, schema, *layout, masks_rows=True)
    if table.is_blank():
        table.replace(stored.withColumns({"last_seq": lit(None), "rows_seen": lit(0)}))

    def upsert_batch(
        valid_df: DataFrame, lookup_stored: StoredRowsLookup, batch: BatchId
    ) -> None:
        incoming = valid_df.withColumns({"last_seq": col("seq"), "rows_seen": lit(1)})
        merge_into_state(
            table,
            incoming,
            lookup_stored(table, incoming),
            batch,
            summed=["rows_seen"],
            rank=col("last_seq"),
        )

    _run_upsert_stream(landing, CUSTOMERS, out_dir, table, tag_customers, upsert_batch)
    return table.read()


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the customer dimension from a stream whose rows may arrive out of order."""
    dataset = Dataset(spark, data_dir)
    return replay(
        dataset,
        [CUSTOMERS],
        out_dir,
        partial(follow_customers, stored=dataset.table(DIM_CUSTOMER)),
    )


def follow_orders(
    landing: LandingZone, out_dir: str, stored: DataFrame, known: DataFrame
) -> DataFrame:
    """Upsert valid incoming order rows into a copy of ``stored``, as if each row were a separate batch."""
    schema = _schema_without_load_time(FCT_ORDER).add("applied_seq", "long")
    table = VersionedTable(
        landing.spark,
        f"{out_dir}/fct_order",
        schema,
        ["order_id"],
        "created_at",
        masks_rows=True,
    )
    if table.is_blank():
        table.replace(stored.withColumn("applied_seq", lit(None)))

    # Only rows from the initial snapshot have nulls here. They win ties, and always win if updated_at is null.
    rank = struct(
        isnull("updated_at"),
        "updated_at",
        isnull("applied_seq"),
        bitwise_not("applied_seq"),
    )

    def upsert_batch(
        valid_df: DataFrame, lookup_stored: StoredRowsLookup, batch: BatchId
    ) -> None:
        merge_into_state(
            table,
            valid_df.withColumnRenamed("seq", "applied_seq"),
            lookup_stored(table, valid_df),
            batch,
            rank=rank,
        )

    _run_upsert_stream(
        landing,
        ORDERS,
        out_dir,
        table,
        lambda raw: validate_order_rows(ORDERS.parse(raw), known),
        upsert_batch,
    )
    return table.read()


def stream_order_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the order change stream to the fact table, accepting late versions without a cutoff."""
    dataset = Dataset(spark, data_dir)
    known_customers = stage(
        get_known_customers(dataset.feed(CUSTOMERS), dataset.table(DIM_CUSTOMER))
    )
    return replay(
        dataset,
        [ORDERS],
        out_dir,
        partial(follow_orders, stored=dataset.table(FCT_ORDER), known=known_customers),
    )


def follow_events(landing: LandingZone, out_dir: str) -> DataFrame:
    """Keep the latest distinct valid row per event, detecting duplicates however late they arrive.

    Each distinct raw payload is stored as a variant, identified by its digest and ordered by its lowest ``seq``.
    """
    variant_schema = (
        _schema_without_load_time(FCT_EVENT)
        .add("digest", "binary")
        .add("seq", "long")
        .add("copies", "long")
    )
    event_schema = (
        _schema_without_load_time(FCT_EVENT)
        .add("variants", "long")
        .add("copies", "long")
    )
    make_table = partial(
        VersionedTable, landing.spark, dated_by="event_ts", masks_rows=True
    )
    variants = make_table(
        f"{out_dir}/event_variants", variant_schema, ["event_id", "digest"]
    )
    events = make_table(f"{out_dir}/events", event_schema, ["event_id"])

    def hash_and_validate(raw: DataFrame) -> DataFrame:
        payload = to_json(array(*EVENTS.delivered.values()))
        return validate_event_rows(raw.withColumn("digest", unhex(sha2(payload, 256))))

    def upsert_batch(
        valid_df: DataFrame, lookup_stored: StoredRowsLookup, batch: BatchId
    ) -> None:
        incoming = valid_df.withColumn("copies", lit(1)).select(*variant_schema.names)
        merged = (
            union_all([lookup_stored(variants, incoming), incoming])
            .groupBy("digest", *EVENTS.columns)
            .agg(
                F.min("seq").alias("seq"),
                F.sum("copies").alias("copies"),
                F.max(FILE).alias(FILE),
                bool_or(isnull(FILE)).alias("sent"),
            )
        )
        with staged(merged) as rows:
            latest = F.max(struct("seq", *FCT_EVENT.content))
            event_files = lookup_stored(events, incoming).select("event_id", FILE)
            by_event = union_all([rows.drop(FILE), event_files]).groupBy(
                xxhash64("event_id").alias("hash"), "event_id"
            )
            latest_events = by_event.agg(
                *(latest[name].alias(name) for name in FCT_EVENT.content),
                count("digest").alias("variants"),
                F.sum("copies").alias("copies"),
                derive_write_effect(F.max(FILE).isNotNull()),
                F.max(FILE).alias(FILE),
            )
            changed_variants = rows.filter("sent").select(
                *variant_schema.names, derive_write_effect(isnotnull(FILE)), FILE
            )
            writes = partial(variants.write, changed_variants, batch), partial(
                events.write, latest_events.drop("hash"), batch
            )
            run_concurrently(landing.spark, *writes)

    _run_upsert_stream(
        landing, EVENTS, out_dir, variants, hash_and_validate, upsert_batch
    )
    return events.read()


def stream_clean_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate the clickstream as it arrives, producing the same result as batch cleaning."""
    return replay(Dataset(spark, data_dir), [EVENTS], out_dir, follow_events)


def follow_sales(landing: LandingZone, out_dir: str, known: DataFrame) -> DataFrame:
    """Incrementally maintain the daily sales mart so it matches a full recompute over all order rows received.

    The state holds the latest row per order. An invalid row is stored with a null ``created_at``, so it is
    excluded from every day's totals but still supersedes older versions. An amount that overflows the warehouse
    type is stored as null, since a newer version may follow; the call fails only if such a row remains at the end.
    """
    schema = _schema_without_load_time(FCT_ORDER).add("seq", "long")
    root = f"{out_dir}/order_state"
    orders = VersionedTable(
        landing.spark, root, schema, ["order_id"], "created_at", masks_rows=True
    )
    mart = VersionedTable(
        landing.spark, f"{out_dir}/mart_daily_sales", MART_DAILY_SALES.schema, ["dt"]
    )

    def process_batch(
        parsed: DataFrame, lookup_stored: StoredRowsLookup, batch: BatchId
    ) -> None:
        created_at_if_valid = when(
            col(REJECT_REASON_COLUMN).isNull(), col("created_at")
        )
        latest_orders = with_customer_known(get_latest_order_versions(parsed), known)
        validated = (
            validate_orders(latest_orders, strict=False)
            .dropna(subset="order_id")
            .withColumn("created_at", created_at_if_valid)
        )
        with staged(validated.select(*orders.schema.names)) as incoming:
            version = struct("updated_at", "seq")
            previous = lookup_stored(orders, incoming).select(
                "order_id",
                version.alias("previous_version"),
                col("created_at").alias("previous_created_at"),
                FILE,
            )
            key_exists = col("previous_version").isNotNull()
            upserts = incoming.join(previous, "order_id", "left").filter(
                ~key_exists | (version > col("previous_version"))
            )
            commit = orders.write(
                upserts.select("*", derive_write_effect(key_exists)).drop(
                    "previous_version"
                ),
                batch,
            )
        changes = orders.written_by(commit, "previous_created_at timestamp")
        refresh_days(
            mart, orders, commit, get_affected_days(changes, current_timestamp()), batch
        )

    stream_with_key_index(landing, ORDERS, out_dir, orders, ORDERS.parse, process_batch)
    if (
        overflow_row := orders.read()
        .filter("created_at IS NOT NULL AND amount_eur IS NULL")
        .select("order_id")
        .first()
    ):
        raise ValueError(
            f"the amount of order {overflow_row.order_id} does not fit the warehouse"
        )
    return mart.read().drop("updated_at").orderBy("dt")


def stream_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the sales mart up to date, retracting revenue when orders are refunded, change date or become invalid."""
    dataset = Dataset(spark, data_dir)
    return replay(
        dataset,
        [ORDERS],
        out_dir,
        partial(
            follow_sales, known=stage(get_known_customers(dataset.feed(CUSTOMERS)))
        ),
    )


def _run_upsert_stream(
    landing: LandingZone,
    feed: Feed,
    out_dir: str,
    table: VersionedTable,
    validate: Callable[[DataFrame], DataFrame],
    upsert_batch: Callable[[DataFrame, StoredRowsLookup, BatchId], None],
) -> None:
    """Validate each micro-batch once, then concurrently quarantine the rejected rows and upsert the valid ones."""

    def process_batch(
        tagged: DataFrame, lookup_stored: StoredRowsLookup, batch: BatchId
    ) -> None:
        upsert_valid_rows = partial(
            upsert_batch, accepted_rows(tagged), lookup_stored, batch
        )
        run_concurrently(
            landing.spark,
            partial(set_aside, tagged, feed, out_dir, batch),
            upsert_valid_rows,
        )

    stream_with_key_index(landing, feed, out_dir, table, validate, process_batch)


def _schema_without_load_time(spec: TableSpec) -> StructType:
    return spec.schema[:-1]
