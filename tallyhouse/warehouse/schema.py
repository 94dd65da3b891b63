"""Schema definitions for the four warehouse tables and their accompanying logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition whose first column is the primary key. The key and ``required`` columns must not be null.

    The table is partitioned by the time column named in ``dated_by``.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.schema.names[0]

    @property
    def content(self) -> list[str]:
        """The names of all columns except the key and the trailing audit timestamp."""
        return self.schema.names[1:-1]


DIM_CUSTOMER = TableSpec(
    "dim_customer",
    StructType()
    .add("customer_id", "long")
    .add("signup_ts", "timestamp")
    .add("country", "string")
    .add("email", "string")
    .add("is_active", "boolean")
    .add("loaded_at", "timestamp"),
    dated_by="signup_ts",
)

FCT_ORDER = TableSpec(
    "fct_order",
    StructType()
    .add("order_id", "long")
    .add("customer_id", "long")
    .add("created_at", "timestamp")
    .add("updated_at", "timestamp")
    .add("status", "string")
    .add("amount_eur", DecimalType(14, 2))
    .add("discount_eur", DecimalType(14, 2))
    .add("net_amount_eur", DecimalType(14, 2))
    .add("loaded_at", "timestamp"),
    dated_by="created_at",
)

FCT_EVENT = TableSpec(
    "fct_event",
    StructType()
    .add("event_id", "string")
    .add("customer_id", "long")
    .add("event_ts", "timestamp")
    .add("event_type", "string")
    .add("order_id", "long")
    .add("source", "string")
    .add("loaded_at", "timestamp"),
    dated_by="event_ts",
)

MART_DAILY_SALES = TableSpec(
    "mart_daily_sales",
    StructType()
    .add("dt", "date")
    .add("paid_orders", "long")
    .add("unique_buyers", "long")
    .add("gross_revenue_eur", DecimalType(16, 2))
    .add("net_revenue_eur", DecimalType(16, 2))
    .add("avg_order_value_eur", DecimalType(16, 2))
    .add("refund_rate", DecimalType(10, 4))
    .add("updated_at", "timestamp"),
    required=("paid_orders", "unique_buyers", "gross_revenue_eur", "net_revenue_eur"),
)

LOADED_TABLES = (DIM_CUSTOMER, FCT_ORDER, FCT_EVENT)
ALL_TABLES = (*LOADED_TABLES, MART_DAILY_SALES)
# Union of the columns of the three loaded tables.
_FIELDS = {field.name: field for spec in LOADED_TABLES for field in spec.schema[:-1]}
UNIFIED_ROW_SCHEMA = StructType([*_FIELDS.values(), DIM_CUSTOMER.schema["loaded_at"]])

RUN_LOG_SCHEMA = StructType(
    [StructField("batch_date", DateType()), StructField("feed", StringType())]
    + [
        StructField(metric, LongType())
        for metric in (
            "raw_rows",
            "rejected",
            "dropped",
            "inserted",
            "updated",
            "kept_stored",
            "table_rows",
        )
    ]
)

QUALITY_RESULTS_SCHEMA = (
    StructType()
    .add("batch_date", "date")
    .add("table_name", "string")
    .add("check_name", "string")
    .add("violations", "long")
    .add("passed", "boolean")
)

# ``version`` is the changed table's version. If ``erased_after`` is set, that date's erasure nulled the entry's values.
CHANGE_FEED_SCHEMA = StructType(
    [
        StructField("batch_date", DateType()),
        *(
            StructField(name, StringType())
            for name in ("table_name", "row_key", "change")
        ),
        *UNIFIED_ROW_SCHEMA,
        StructField("version", LongType()),
        StructField("erased_after", DateType()),
    ]
)

# For an orphaned row, ``waiting_for`` holds the key that is missing from the ``parent`` table.
INCIDENT_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("check_name", "string")
    .add("row_key", "string")
    .add("incident_no", "long")
    .add("opened_on", "date")
    .add("closed_on", "date")
    .add("parent", "string")
    .add("waiting_for", "string")
)

# ``erased_after`` is the last batch date loaded before the erasure, or null if there was none.
ERASURE_LOG_SCHEMA = (
    StructType()
    .add("customer_id", "long")
    .add("events_deleted", "long")
    .add("erased_after", "date")
)
