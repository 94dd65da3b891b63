"""Read access to a job's directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.functions.dates import timestamp_ntz_to_utc
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.validation import conform_to_schema, require_columns
from tallyhouse.session import create_empty_df
from tallyhouse.sources.csv_feeds import read_csv_feed
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.warehouse.schema import TableSpec
from tallyhouse.warehouse.store import Warehouse


class Dataset:
    """Reader for input tables, each stored as a ``<table>.parquet`` file or directory.

    A feed may instead be CSV under its source file name, such as ``orders.csv``. If the directory
    is a warehouse, its current tables are read. File listings are cached, so create a new
    instance to pick up later deliveries.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir.rstrip("/")
        self._files = HadoopFileSystem(spark, self.folder)
        self._opened: dict[str, DataFrame] = {}
        self._dates: dict[tuple[Feed, ...], list[date]] = {}

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table with its stored schema."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self._parquet_path(name))
        return self._opened[name]

    def has(self, name: str) -> bool:
        """Return whether the Parquet table exists."""
        return self._files.exists(self._parquet_path(name))

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows, failing fast if a required column is missing."""
        if not self.has(feed.table):
            return read_csv_feed(self.spark, f"{self.folder}/{feed.file_name}", feed)
        raw = self.read(feed.table)
        require_columns(raw, feed.raw_schema.names, feed.table)
        return raw

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a warehouse table conformed to its declared schema. Timestamps without a time zone are read as UTC."""
        if self._is_warehouse_table(spec):
            return Warehouse(self.spark, self.folder).tables[spec].read()
        df = self.read(spec.name)
        utc_cols = {
            name: timestamp_ntz_to_utc(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        return conform_to_schema(
            df.withColumns(utc_cols) if utc_cols else df, spec.schema, spec.name
        )

    def table_or_empty(self, spec: TableSpec) -> DataFrame:
        """Like ``table``, but return an empty DataFrame if the table is missing, e.g. before the initial load."""
        if self._is_warehouse_table(spec) or self.has(spec.name):
            return self.table(spec)
        return create_empty_df(self.spark, spec.schema)

    def batch_dates(self, feeds: Sequence[Feed] = FEEDS) -> list[date]:
        """Return the distinct batch dates across the given feeds in ascending order."""
        if tuple(feeds) not in self._dates:
            dates_df = union_all(self.feed(feed).select("batch_date") for feed in feeds)
            self._dates[tuple(feeds)] = get_batch_dates(dates_df)
        return self._dates[tuple(feeds)]

    def _is_warehouse_table(self, spec: TableSpec) -> bool:
        return self._files.exists(f"{self.folder}/{spec.name}/commits")

    def _parquet_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def get_batch_dates(raw: DataFrame) -> list[date]:
    """Return the distinct batch dates in ``raw`` in ascending order."""
    dates = [row.batch_date for row in raw.select("batch_date").distinct().collect()]
    if None in dates:
        raise ValueError("daily loads need a batch_date on every feed row")
    return sorted(dates)
