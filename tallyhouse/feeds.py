"""Definitions of the shop's three raw feeds: columns, parsers and accepted values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, inline, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.parsing import (
    is_malformed,
    null_if_missing,
    parse_flag,
    parse_id,
    parse_instant,
    parse_lower,
    parse_number,
    parse_text,
    parse_upper,
)
from tallyhouse.operators.validation import require_columns
from tallyhouse.session import built_once, create_empty_df

# Accepted values, and fixed exchange rates in EUR per currency unit.
ORDER_STATUSES = ("paid", "shipped", "cancelled", "refunded")
EVENT_TYPES = ("view_product", "add_to_cart", "checkout_started", "purchase")
EUR_RATES = {"EUR": 1.0, "PLN": 0.23}

# Ingestion metadata: arrival sequence number (higher is later), batch date and upload id.
DELIVERY_SCHEMA = (
    StructType().add("seq", "long").add("batch_date", "date").add("delivery_id", "long")
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed of string columns, each with a parser that converts it to its target type.

    To parse a column differently, replace its parser: for instance
    ``partial(parse_upper, tokens=("",))`` keeps Namibia's country code ``NA``.
    """

    name: str
    table: str
    parsers: Mapping[str, Callable[[Column], Column]]

    @property
    def columns(self) -> list[str]:
        """The feed's column names in declaration order."""
        return list(self.parsers)

    @property
    def file_name(self) -> str:
        """The name of the feed's source CSV file."""
        return f"{self.name}.csv"

    @property
    def raw_schema(self) -> StructType:
        """The ingestion metadata columns followed by the raw string columns."""
        string_fields = [StructField(name, StringType()) for name in self.parsers]
        return StructType(DELIVERY_SCHEMA.fields + string_fields)

    @property
    @built_once
    def parsed(self) -> dict[str, Column]:
        """Expressions that parse each raw column, keyed by column name."""
        return {
            name: parse(col(name)).alias(name) for name, parse in self.parsers.items()
        }

    @property
    @built_once
    def parsed_schema(self) -> StructType:
        """The ingestion metadata columns followed by the typed columns."""
        parsed_df = self.parse(create_empty_df(SparkSession.active(), self.raw_schema))
        return StructType(
            [StructField(field.name, field.dataType) for field in parsed_df.schema]
        )

    @property
    @built_once
    def delivered(self) -> dict[str, Column]:
        """Expressions for each raw column, with missing-value tokens normalised to null."""
        return {name: null_if_missing(col(name)).alias(name) for name in self.parsers}

    def parse(self, raw: DataFrame, *subset: str, keep_raw: bool = False) -> DataFrame:
        """Parse the feed's columns, or only those in ``subset``. Non-feed columns pass through.

        ``keep_raw`` adds the original strings as a struct named ``raw``.
        """
        col_names = subset or self.columns
        require_columns(raw, col_names, f"the {self.name} feed")
        passthrough_cols = [name for name in raw.columns if name not in self.parsers]
        raw_cols = [struct(*col_names).alias("raw")] if keep_raw else []
        # With a plain projection, predicate pushdown would copy the parsers into every downstream filter.
        parsed_cols = inline(array(struct(*(self.parsed[name] for name in col_names))))
        return raw.select(*passthrough_cols, parsed_cols, *raw_cols)

    def junk_columns(self, col_names: Iterable[str]) -> Column:
        """Return the ``col_names`` with malformed values, comma-separated. Requires rows parsed with ``keep_raw``."""
        malformed_names = (
            when(is_malformed(col("raw")[name], col(name)), name) for name in col_names
        )
        return concat_ws(",", *malformed_names)


CUSTOMERS = Feed(
    "customers",
    "customer_feed",
    {
        "customer_id": parse_id,
        "signup_ts": parse_instant,
        "country": parse_upper,
        "email": parse_lower,
        "is_active": parse_flag,
    },
)

ORDERS = Feed(
    "orders",
    "order_feed",
    {
        "order_id": parse_id,
        "customer_id": parse_id,
        "created_at": parse_instant,
        "updated_at": parse_instant,
        "status": parse_lower,
        "amount": parse_number,
        "discount": parse_number,
        "currency": parse_upper,
    },
)

EVENTS = Feed(
    "events",
    "event_feed",
    {
        "event_id": parse_text,
        "customer_id": parse_id,
        "event_ts": parse_instant,
        "event_type": parse_lower,
        "order_id": parse_id,
        "source": parse_lower,
    },
)

FEEDS = (CUSTOMERS, ORDERS, EVENTS)
