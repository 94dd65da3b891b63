"""Order jobs beyond standard validation: late-arriving customers, reject reprocessing and historical exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    translate,
    when,
)

from tallyhouse.cleaning import (
    get_known_customers,
    get_latest_order_versions,
    validate_order_rows,
    validate_orders,
    with_customer_known,
)
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, ORDERS
from tallyhouse.functions.dates import explode_date_range, utc_day
from tallyhouse.functions.money import money_sum, to_eur
from tallyhouse.functions.parsing import strip
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.validation import (
    REJECT_REASON_COLUMN,
    accepted_rows,
    rejected_rows,
)
from tallyhouse.plans.clean import validate_order_feed, write_validated
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.parquet import write_result, write_table
from tallyhouse.warehouse.mart import is_paid
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_ORDER

_DECIMAL_COMMA_PATTERN = r"^(\d++),(\d\d?)\z"
_MONEY_COLUMNS = ("amount", "discount")


def defer_orphan_orders(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Return each batch's latest order versions that are valid except that their customer has not arrived yet.

    ``known`` must be dated (see ``get_known_customers``); it supplies each version's ``released_on``.
    """
    flagged = with_customer_known(
        get_latest_order_versions(ORDERS.parse(raw), ["batch_date"]), known
    )
    orphans = flagged.filter(~col("customer_known")).withColumn(
        "customer_known", lit(True)
    )
    return accepted_rows(validate_orders(orphans)).select(
        "order_id",
        *FCT_ORDER.content,
        col("batch_date").alias("held_on"),
        col("known_from").alias("released_on"),
        datediff("known_from", "batch_date").alias("wait_days"),
    )


def retry_orphan_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine orders with a late-arriving customer, and release them on the day the customer record arrives.

    Versions under ``state=released`` are ready to load; those under ``state=held`` remain quarantined.
    """
    data = Dataset(spark, data_dir)
    known = get_known_customers(
        data.feed(CUSTOMERS), data.table(DIM_CUSTOMER), dated=True
    )
    state = when(col("released_on").isNull(), "held").otherwise("released")
    deferred = defer_orphan_orders(data.feed(ORDERS), known).withColumn("state", state)
    written = write_result(deferred, out_dir, "orphan_orders", ["state"])
    return written.select(
        "order_id",
        "held_on",
        "customer_id",
        "net_amount_eur",
        "released_on",
        "wait_days",
    )


def repair_decimal_commas(quarantined: DataFrame, known: DataFrame) -> DataFrame:
    """Revalidate quarantined orders from their ``raw`` fields after normalising decimal commas (``12,50`` to ``12.50``)."""
    raw_orders = quarantined.select(
        "seq",
        "batch_date",
        col(REJECT_REASON_COLUMN).alias("old_reason"),
        "raw",
        "raw.*",
    )
    has_comma = {
        name: strip(col(name)).rlike(_DECIMAL_COMMA_PATTERN) for name in _MONEY_COLUMNS
    }
    repaired = raw_orders.withColumns(
        {
            "repaired": coalesce(
                has_comma["amount"] | has_comma["discount"], lit(False)
            ),
            **{
                name: _normalize_decimal_separator(col(name), condition)
                for name, condition in has_comma.items()
            },
        }
    )
    return validate_order_rows(ORDERS.parse(repaired), known)


def reprocess_repaired_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair decimal commas, a known upstream issue, in the rejected orders and revalidate them.

    Recovered orders are written ready to load; the others stay rejected, with their raw text.
    """
    data = Dataset(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir)
    rejects = rejected_rows(validate_order_feed(data, keep_raw=True)).select(
        "seq", "batch_date", REJECT_REASON_COLUMN, "raw"
    )
    quarantined = write_table(rejects, f"{output_path}/order_rejects")
    revalidated = repair_decimal_commas(
        quarantined, get_known_customers(data.feed(CUSTOMERS))
    )
    return (
        write_validated(revalidated, f"{output_path}/reprocessed_orders")
        .filter("repaired")
        .select(
            "seq",
            "order_id",
            "old_reason",
            col(REJECT_REASON_COLUMN).alias("new_reason"),
            *_MONEY_COLUMNS,
            "net_amount_eur",
        )
    )


def with_effective_rate(
    df: DataFrame, rates: DataFrame, as_of_date: Column
) -> DataFrame:
    """Add the ``eur_rate`` effective for each row's ``currency`` on ``as_of_date``, and its ``rate_date``.

    Each rate is forward-filled daily until the next one, which turns the as-of join into two
    equi-joins against tables with at most one row per currency and day.
    """
    valid_rates = rates.filter((col("eur_rate") > 0) & (col("eur_rate") < float("inf")))
    deduplicated_rates = keep_last(valid_rates, ["currency", "valid_from"], ["rate_id"])
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("currency").orderBy("valid_from")
    )
    daily_rates = deduplicated_rates.withColumn(
        "until", coalesce(date_sub(next_valid_from, 1), "valid_from")
    ).select(
        "currency",
        explode_date_range("valid_from", "until").alias("_day"),
        col("valid_from").alias("rate_date"),
        "eur_rate",
    )
    latest_rate_dates = valid_rates.groupBy("currency").agg(
        F.max("valid_from").alias("_newest")
    )
    clamped = lookup(df, latest_rate_dates, ["currency"]).withColumn(
        "_day", least(as_of_date, "_newest")
    )
    return lookup(clamped, daily_rates, ["currency", "_day"]).drop("_day", "_newest")


def convert_with_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order's latest amount from any currency to EUR at the rate effective on its creation date."""
    data = Dataset(spark, data_dir)
    required_columns = ["order_id", "created_at", "amount", "currency"]
    orders = get_latest_order_versions(
        ORDERS.parse(data.feed(ORDERS), *required_columns, "updated_at")
    ).dropna(subset=required_columns)
    is_eur = col("currency") == "EUR"
    orders_with_rates = with_effective_rate(
        orders, data.read("fx_rates").filter(~is_eur), utc_day("created_at")
    )
    return orders_with_rates.withColumn(
        "eur_rate", when(is_eur, 1.0).otherwise(col("eur_rate"))
    ).select(
        "order_id",
        "currency",
        "amount",
        "rate_date",
        "eur_rate",
        to_eur(col("amount"), col("eur_rate"), strict=False).alias("amount_eur"),
    )


def fixed_rate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net revenue at fixed and historical exchange rates, per day and currency.

    Only paid orders in a foreign currency are compared. Those without a rate on their creation date are excluded from
    the amounts and counted as ``unrated_orders``.
    """
    data = Dataset(spark, data_dir)
    non_eur_orders = accepted_rows(validate_order_feed(data)).filter(
        is_paid() & (col("currency") != "EUR")
    )
    orders_with_rates = with_effective_rate(
        non_eur_orders.withColumn("dt", utc_day("created_at")),
        data.read("fx_rates"),
        col("dt"),
    )
    amount, discount = (
        to_eur(col(name), col("eur_rate"), strict=False) for name in _MONEY_COLUMNS
    )
    return (
        orders_with_rates.withColumn("dated_net", amount - discount)
        .groupBy("dt", "currency")
        .agg(
            count("*").alias("paid_orders"),
            count_if(isnull("dated_net")).alias("unrated_orders"),
            money_sum(when(isnotnull("dated_net"), col("net_amount_eur"))).alias(
                "fixed_net_eur"
            ),
            money_sum("dated_net").alias("dated_net_eur"),
            money_sum(col("net_amount_eur") - col("dated_net")).alias("error_eur"),
        )
    )


def _normalize_decimal_separator(text: Column, has_comma: Column) -> Column:
    return when(has_comma, translate(text, ",", ".")).otherwise(text)
