"""Validation and deduplication of the customer, order and event feeds.

Each ``screen_*`` function turns raw rows into typed rows with a ``reject_reason``, which is null
for valid rows. Duplicates are dropped rather than rejected. The order of the steps matters:

* Customers and events are validated first, so a later invalid row never replaces a valid one.
* Orders are deduplicated first, so an order whose latest version is invalid is rejected entirely.

``per`` lists grouping columns, such as ``batch_date``; each group is cleaned as a separate batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tallyhouse.feeds import (
    CUSTOMERS,
    EUR_RATES,
    EVENT_TYPES,
    EVENTS,
    ORDER_STATUSES,
    ORDERS,
    Feed,
)
from tallyhouse.functions.money import EUR_AMOUNT, lookup_fixed_rate, to_eur
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.repeats import repeats_among
from tallyhouse.operators.validation import (
    REJECT_REASON_COLUMN,
    Rules,
    absent,
    accepted_rows,
    first_failed_rule,
    not_in_accepted_values,
    out_of_range,
    require_columns,
    tag_rejects,
)
from tallyhouse.session import built_once
from tallyhouse.sources.parquet import is_large

EUR_COLUMNS = ["amount_eur", "discount_eur", "net_amount_eur"]


@built_once
def customer_rules() -> Rules:
    """Return the customer rejection rules in priority order."""
    return {
        "invalid_customer_id": absent("customer_id"),
        "invalid_signup_ts": absent("signup_ts"),
    }


@built_once
def order_rules(currencies: tuple[str, ...] = tuple(EUR_RATES)) -> Rules:
    """Return the order rejection rules in priority order. Requires the ``customer_known`` column."""
    return {
        "invalid_order_id": absent("order_id"),
        "invalid_customer_id": absent("customer_id"),
        "orphan_customer_id": ~absent("customer_id") & ~col("customer_known"),
        "invalid_created_at": absent("created_at"),
        "invalid_updated_at": absent("updated_at"),
        "invalid_status": not_in_accepted_values("status", ORDER_STATUSES),
        "invalid_amount": absent("amount") | (col("amount") <= 0),
        "invalid_discount": out_of_range("discount", 0, col("amount")),
        "invalid_currency": not_in_accepted_values("currency", currencies),
    }


@built_once
def event_rules() -> Rules:
    """Return the event rejection rules in priority order. Requires the ``order_id_sent`` column."""
    return {
        "invalid_event_id": absent("event_id") | (col("event_id") == ""),
        "invalid_customer_id": absent("customer_id"),
        "invalid_event_ts": absent("event_ts"),
        "invalid_event_type": not_in_accepted_values("event_type", EVENT_TYPES),
        "invalid_order_id": col("order_id_sent") & absent("order_id"),
    }


def tag_customers(raw: DataFrame, feed: Feed = CUSTOMERS) -> DataFrame:
    """Parse and validate customer rows without deduplicating."""
    return tag_rejects(feed.parse(raw), customer_rules())


def screen_customers(
    raw: DataFrame, per: Sequence[str] = (), feed: Feed = CUSTOMERS
) -> DataFrame:
    """Return the latest valid row for each customer, plus all rejected rows."""
    return keep_last_valid(tag_customers(raw, feed), [*per, "customer_id"])


def get_delivered_customers(raw: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Return each ``customer_id`` among the valid rows, with its earliest ``batch_col`` value as ``known_from``."""
    tagged_df = tag_rejects(
        CUSTOMERS.parse(raw, "customer_id", "signup_ts"), customer_rules()
    )
    return (
        accepted_rows(tagged_df)
        .groupBy("customer_id")
        .agg(F.min(batch_col).alias("known_from"))
    )


def get_known_customers(
    raw: DataFrame,
    stored: DataFrame | None = None,
    *,
    dated: bool = False,
    batch_col: str = "batch_date",
) -> DataFrame:
    """Return the customers that orders may reference: valid customers in ``raw`` plus any in ``stored``.

    If ``dated`` is set, customers not in ``stored`` are known only from their earliest valid ``batch_col`` value.
    """
    known = get_delivered_customers(raw, batch_col)
    if stored is not None:
        new_customers_df = known.join(stored, "customer_id", "left_anti")
        known = stored.select("customer_id").unionByName(
            new_customers_df, allowMissingColumns=True
        )
    return known if dated else known.select("customer_id")


def get_latest_order_versions(
    parsed_df: DataFrame, per: Sequence[str] = (), arrival: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return each order's latest row by ``updated_at``, breaking ties by last arrival. Null ids form one group."""
    return keep_last(parsed_df, [*per, "order_id"], ["updated_at", *arrival])


def with_customer_known(
    parsed_df: DataFrame, known: DataFrame, batch_col: str = "batch_date"
) -> DataFrame:
    """Add the ``customer_known`` flag and any extra columns from ``known``; see ``get_known_customers``."""
    is_known = col("customer_known").isNotNull()
    if "known_from" in known.columns:
        is_known &= coalesce(col("known_from") <= col(batch_col), lit(True))
    lookup_df = known.withColumn("customer_known", lit(True))
    return lookup(parsed_df, lookup_df, ["customer_id"]).withColumn(
        "customer_known", is_known
    )


def validate_orders(
    orders_df: DataFrame, rates: Mapping[str, float] = EUR_RATES, strict: bool = True
) -> DataFrame:
    """Add ``reject_reason`` and, for valid rows, EUR amounts (see ``to_eur``). Reject currencies not in ``rates``."""
    reject_reason, eur_amounts, net_amount = _build_order_columns(
        tuple(rates.items()), strict
    )
    return (
        orders_df.withColumn(REJECT_REASON_COLUMN, reject_reason)
        .withColumns(eur_amounts)
        .withColumn("net_amount_eur", net_amount)
    )


def validate_order_rows(
    parsed_df: DataFrame, known: DataFrame, rates: Mapping[str, float] = EUR_RATES
) -> DataFrame:
    """Validate parsed order rows and convert them to EUR without deduplicating."""
    return validate_orders(with_customer_known(parsed_df, known), rates).drop(
        "customer_known", "known_from"
    )


def screen_orders(
    raw: DataFrame,
    known: DataFrame,
    rates: Mapping[str, float] = EUR_RATES,
    per: Sequence[str] = (),
    arrival: Sequence[str] = ("seq",),
    keep_raw: bool = False,
    feed: Feed = ORDERS,
) -> DataFrame:
    """Return the latest version of each order, validated and converted to EUR."""
    return validate_order_rows(
        get_latest_order_versions(feed.parse(raw, keep_raw=keep_raw), per, arrival),
        known,
        rates,
    )


def deduplicate_events(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on raw values, keeping the first row of each group and adding the group size as ``copies``.

    All missing-value tokens compare equal. Only the feed's columns and ``per`` form the deduplication key.
    """
    require_columns(raw, EVENTS.columns, "the events feed")
    passthrough_cols = [
        name for name in raw.columns if name not in {*EVENTS.columns, *per, "seq"}
    ]
    return raw.groupBy(*per, *EVENTS.delivered.values()).agg(
        F.min("seq").alias("seq"),
        *(min_by(f"`{name}`", "seq").alias(name) for name in passthrough_cols),
        count("*").alias("copies"),
    )


def validate_event_rows(raw: DataFrame, feed: Feed = EVENTS) -> DataFrame:
    """Parse and validate event rows without deduplicating."""
    require_columns(raw, feed.columns, "the events feed")
    flagged_df = raw.withColumn("order_id_sent", feed.delivered["order_id"].isNotNull())
    return tag_rejects(feed.parse(flagged_df), event_rules()).drop("order_id_sent")


def screen_events(
    raw: DataFrame, per: Sequence[str] = (), feed: Feed = EVENTS
) -> DataFrame:
    """Return the latest distinct valid row for each event, plus all distinct rejected rows.

    Exact duplicates are removed first, keeping the earliest, so rows A, B, A with the same id resolve to B.
    """
    tagged_df = validate_event_rows(deduplicate_events(raw, per).drop("copies"), feed)
    return keep_last_valid(tagged_df, [*per, "event_id"])


@contextmanager
def screened_events(raw: DataFrame, per: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Yield ``screen_events`` output for use within the context. Large feeds shuffle only rows with duplicate ids."""
    if not is_large(raw):
        yield screen_events(raw, per)
        return
    with repeats_among([raw], *per, EVENTS.parsed["event_id"]) as split_duplicates:
        duplicates_df, unique_df = split_duplicates(raw)
        yield screen_events(duplicates_df, per).unionByName(
            validate_event_rows(unique_df)
        )


def keep_last_valid(tagged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest valid row per key. Each rejected row forms its own group, so all are kept."""
    keyed_df = tagged_df.withColumn(
        "_reject", when(col(REJECT_REASON_COLUMN).isNotNull(), col("seq"))
    )
    return keep_last(keyed_df, [*keys, "_reject"], ["seq"]).drop("_reject")


@built_once
def _build_order_columns(
    rates: tuple[tuple[str, float], ...], strict: bool
) -> tuple[Column, dict[str, Column], Column]:
    rate = lookup_fixed_rate(col("currency"), dict(rates))
    is_valid = col(REJECT_REASON_COLUMN).isNull()
    # Amount and discount are rounded separately, and the net is their exact difference.
    eur_amounts = {
        f"{name}_eur": when(is_valid, to_eur(col(name), rate, strict=strict))
        for name in ("amount", "discount")
    }
    net_amount = (col("amount_eur") - col("discount_eur")).cast(EUR_AMOUNT)
    return (
        first_failed_rule(order_rules(tuple(code for code, _ in rates))),
        eur_amounts,
        net_amount,
    )
