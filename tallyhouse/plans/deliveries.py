"""Delivery-level jobs: ingest CSV files with per-file headers and reconcile sender control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    lit,
    size,
    try_subtract,
    when,
)

from tallyhouse.cleaning import get_known_customers, screen_orders
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.clean import select_clean_rows, write_validated
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.control_totals import listed_counts, parse_documents
from tallyhouse.sources.csv_documents import parse_header_names, read_records
from tallyhouse.sources.parquet import write_table
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_ORDER


def stage_order_files(
    files: DataFrame, path: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Write well-formed records under ``malformed=false`` and quarantine the rest under ``malformed=true``."""
    records = read_records(
        files.select("file_id", "batch_date", "content"), [*ORDERS.columns, *extra]
    )
    return write_table(records, path, ["malformed"])


def read_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read delivered order files into a common string schema, matching columns by header name."""
    files = Dataset(spark, data_dir).read("order_files")
    records = stage_order_files(
        files, f"{resolve_output_dir(spark, out_dir)}/order_records"
    )
    return records.select("file_id", "record_no", *ORDERS.columns, "malformed")


def clean_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert delivered files to clean EUR orders, keeping the source file ID, record number and ``note``.

    Version ties are broken by the highest batch date, then file ID, then record number. A customer
    is known if it is in the stored dimension or has a valid row in the feed.
    """
    data = Dataset(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    records = stage_order_files(
        data.read("order_files"), f"{output_root}/order_records", extra=["note"]
    )
    well_formed = records.filter(~col("malformed")).drop("malformed", "damaged_record")
    known_customers = get_known_customers(
        data.feed(CUSTOMERS), data.table(DIM_CUSTOMER)
    )
    validated = screen_orders(
        well_formed, known_customers, arrival=["batch_date", "file_id", "record_no"]
    )
    written = write_validated(validated, f"{output_root}/orders")
    return select_clean_rows(
        written, ["order_id", *FCT_ORDER.content, "file_id", "record_no", "note"]
    )


def detect_header_drift(files: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with the expected columns. Extra columns do not prevent loading."""
    expected = lit(list(expected_columns))
    header = col("header")
    missing_columns = array_except(expected, header)
    return files.select(
        "file_id", parse_header_names(col("content")).alias("header")
    ).select(
        "file_id",
        size(header).alias("column_count"),
        array_join(missing_columns, ",").alias("missing_columns"),
        array_join(
            F.filter(header, lambda name: ~name.isin(*expected_columns)), ","
        ).alias("extra_columns"),
        (array_intersect(header, expected) != array_intersect(expected, header)).alias(
            "reordered"
        ),
        (size(missing_columns) == 0).alias("loadable"),
    )


def order_file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each delivered order file's header and the expected columns."""
    return detect_header_drift(
        Dataset(spark, data_dir).read("order_files"), ORDERS.columns
    )


def reconcile_row_counts(documents: DataFrame, delivered_rows: DataFrame) -> DataFrame:
    """Compare parsed control totals with actual row counts per ``delivery_id`` and ``file_name``."""
    join_keys = ["delivery_id", "file_name"]
    actual_counts = delivered_rows.groupBy(*join_keys).agg(
        count("*").alias("actual_rows")
    )
    joined_counts = actual_counts.join(
        listed_counts(documents), join_keys, "full"
    ).fillna(0, ["actual_rows"])
    readable_documents = documents.filter(col("counts").isNotNull()).select(
        "delivery_id", lit(True).alias("readable")
    )
    difference = try_subtract("actual_rows", "expected_rows")
    status = (
        when(col("actual_rows") == col("expected_rows"), "match")
        .when(col("expected_rows").isNotNull(), "mismatch")
        .when(col("readable"), "not_listed")
        .otherwise("no_control")
    )
    return lookup(joined_counts, readable_documents, ["delivery_id"]).select(
        *join_keys,
        "expected_rows",
        "actual_rows",
        difference.alias("difference"),
        status.alias("verdict"),
    )


def reconcile_control_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each delivery's raw row counts against the sender's control totals.

    Unparseable documents are quarantined under ``control_documents/readable=false``.
    """
    data = Dataset(spark, data_dir)
    output_root = resolve_output_dir(spark, out_dir)
    parsed = parse_documents(data.read("control_totals")).withColumn(
        "readable", col("counts").isNotNull()
    )
    documents = write_table(
        parsed, f"{output_root}/control_documents", ["readable"]
    ).filter("readable")
    delivered_rows = union_all(
        data.feed(feed).select("delivery_id", lit(feed.file_name).alias("file_name"))
        for feed in FEEDS
    )
    return write_table(
        reconcile_row_counts(documents, delivered_rows), f"{output_root}/reconciliation"
    )
