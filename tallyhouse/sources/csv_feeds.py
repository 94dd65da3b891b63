"""Read feeds from CSV files with headers, as strings and in arrival order, using one grammar for all file sizes.

Each file has its own header, and columns are resolved by name. Corrupt records are returned with the reason in
``damage``. Spark's CSV reader can't do this: it loses the records after an unmatched quote, silently truncates records
with too many fields, and reads a multiline file in a single task. Instead, Spark lists the files and distributes byte
ranges, which tasks read as described in ``csv_ranges``. Only a few statistics per range are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    isnotnull,
    least,
    lit,
    locate,
    ltrim,
    raise_error,
    sequence,
    shiftleft,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.feeds import DELIVERY_SCHEMA, Feed
from tallyhouse.functions.parsing import null_if_missing
from tallyhouse.operators.joins import lookup
from tallyhouse.session import (
    get_parallelism,
    limit_listing_parallelism,
    create_small_df,
)
from tallyhouse.sources import csv_grammar, csv_ranges
from tallyhouse.sources.parquet import write_table

# Session config key for the number of bytes a task reads from a file at a time. It never affects results.
RANGE_BYTES_SETTING = "spark.tallyhouse.csvRangeBytes"
_DEFAULT_RANGE_BYTES = 1 << 22

# Write lossless RFC 4180 output. Spark's defaults would escape with backslashes and trim whitespace.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Cap the file size, since most readers can't split a file with quoted line breaks across tasks.
ROWS_PER_FILE = 500_000

_POSITION_BITS = 40

# Pickle these modules by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(csv_grammar)
cloudpickle.register_pickle_by_value(csv_ranges)


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with headers. The file names sort in partition order."""
    rows.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, compression=compression
    )


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file at or under ``path``. The ``content`` column is read only if selected."""
    with limit_listing_parallelism(spark):
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def by_core(files: DataFrame) -> DataFrame:
    """Coalesce a file scan to one partition per core, instead of one for every few dozen small files."""
    return files.coalesce(files.sparkSession.sparkContext.defaultParallelism)


def stream_files(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``scan_files``. A file moved into the directory counts as new regardless of its age."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d", **rate_limit}
    with limit_listing_parallelism(spark):
        return spark.readStream.load(directory, "binaryFile", schema, **options)


def read_csv_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed from a CSV file or directory. A corrupt record fails the read with an error identifying it.

    Extra columns in the first file's header pass through. Arrival order is the ``seq`` column if the files have one,
    and otherwise file name, then position in the file. A missing ``batch_date`` or ``delivery_id`` is null.
    """
    files = scan_files(spark, path)
    header = _read_first_header(files) or feed.columns
    if missing_cols := [name for name in feed.columns if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    extra_cols = [name for name in header if name not in feed.raw_schema.names]
    records = read_records(files, feed, [*DELIVERY_SCHEMA.names, *extra_cols])
    if "seq" not in header:
        records = with_arrival_seq(records, list_files(files).select("file", "place"))
    return to_raw_rows(records, feed, extra_cols)


def stage_file(
    spark: SparkSession, path: str, feed: Feed, target_path: str
) -> DataFrame:
    """Ingest one CSV file of any size into a new raw table at ``target_path`` and read back its valid rows.

    Rows contain ``record_no`` plus the feed's columns and any extra columns as strings, with missing values as null.
    Corrupt records keep their number and go to the ``damaged=true`` partition with their ``damage`` and ``raw_text``.
    """
    files = scan_files(spark, path)
    meta_cols = ["record_no", "damage", "raw_text"]
    if len(files.inputFiles()) != 1:
        raise ValueError(f"{path} is not one file")
    extra_cols = [
        name
        for name in _read_first_header(files)
        if name.lower() not in {*feed.columns, *meta_cols, "damaged"}
    ]
    value_cols = (
        null_if_missing(col("fields")[name]).alias(name)
        for name in (*feed.columns, *extra_cols)
    )
    records = read_records(files, feed, extra_cols).select(
        *meta_cols, *value_cols, isnotnull("damage").alias("damaged")
    )
    return (
        write_table(records, target_path, ["damaged"])
        .filter(~col("damaged"))
        .drop(*meta_cols[1:], "damaged")
    )


def read_records(
    files: DataFrame, feed: Feed, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse a batch or streaming file scan into ``file, record_no, damage, raw_text`` and a ``fields`` struct.

    Records are numbered consecutively from 1 in each file. Empty fields are null.
    """
    spark, size = files.sparkSession, col("size")
    range_bytes = int(spark.conf.get(RANGE_BYTES_SETTING, str(_DEFAULT_RANGE_BYTES)))
    num_tasks = get_parallelism(spark)
    ranges = (
        files.select(
            col("_metadata.file_path").alias("uri"), col("length").alias("size")
        )
        .filter(size > 0)
        .transform(by_core)
        .withColumn("start", explode(sequence(lit(0), size - 1, lit(range_bytes))))
        .withColumn("end", least(col("start") + range_bytes, size))
    )
    range_stats = ranges.repartition(num_tasks).mapInArrow(
        csv_ranges.survey, csv_ranges.RANGE_STATS_SCHEMA
    )
    splits = range_stats.repartition("uri").mapInArrow(
        csv_ranges.resolve, csv_ranges.SPLIT_SCHEMA
    )
    fields = StructType(
        [StructField(name, StringType()) for name in (*feed.columns, *extra_cols)]
    )
    schema = StructType.fromDDL(
        "uri string, record_no long, damage string, raw_text string"
    ).add("fields", fields)
    partitioned = splits.repartition(
        num_tasks, "uri", when(~col("uri").endswith(csv_ranges.GZIP), col("start"))
    )
    records = partitioned.mapInArrow(
        partial(csv_ranges.parse, feed.columns, list(extra_cols)), schema
    )
    return records.select(normalize_file_path("uri"), *schema.names[1:])


def to_raw_rows(
    records: DataFrame, feed: Feed, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert records to the feed's raw schema. A corrupt record raises an error when any column is read."""
    error_message = format_string(
        "record %s of %s is damaged: %s", "record_no", "file", "damage"
    )
    valid_records = records.filter(
        when(col("damage").isNotNull(), raise_error(error_message)).otherwise(True)
    )

    def get_column(name: str) -> Column:
        return (
            col(name)
            if name in records.columns and name == "seq"
            else col("fields")[name]
        )

    schema_cols = (
        get_column(field.name).cast(field.dataType).alias(field.name)
        for field in feed.raw_schema
    )
    return valid_records.select(
        *schema_cols, *(get_column(name).alias(name) for name in extra_cols)
    )


def normalize_file_path(uri_col: str) -> Column:
    """Normalize the URI in ``uri_col`` to the path format used by ``list_files``."""
    return ltrim(substr(uri_col, locate("/", uri_col)), lit("/")).alias("file")


def list_files(rows: DataFrame) -> DataFrame:
    """Return ``file, file_name, place`` for each input file of a scan, including empty files.

    ``place`` is the file's index when sorted by directory (numerically for numeric names), then by file name in code
    point order.
    """

    def split_uri(uri: str) -> list[str]:
        return [unquote(part) for part in uri.split("/")]

    def sort_key(uri: str) -> tuple:
        *directories, name = split_uri(uri)
        return [
            (0, int(part)) if re.fullmatch("-?[0-9]+", part) else (1, part)
            for part in directories
        ], name

    uris = sorted(rows.inputFiles(), key=sort_key)
    columns = {
        "file": [uri.partition("/")[2].lstrip("/") for uri in uris],
        "file_name": [split_uri(uri)[-1] for uri in uris],
    }
    string_arrays = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return create_small_df(
        rows.sparkSession, **string_arrays, place=pa.array(range(len(uris)), pa.int64())
    )


def with_arrival_seq(records: DataFrame, files: DataFrame) -> DataFrame:
    """Inner join records to ``files`` and replace ``place`` with the arrival sequence number ``seq``."""
    seq = shiftleft("place", _POSITION_BITS) + col("record_no")
    return (
        lookup(records, files, ["file"], "inner").withColumn("seq", seq).drop("place")
    )


def _read_first_header(files: DataFrame) -> list[str]:
    headers = filter(None, map(csv_ranges.header_of, sorted(files.inputFiles())))
    return [name for name in dict.fromkeys(next(headers, [])) if name]
