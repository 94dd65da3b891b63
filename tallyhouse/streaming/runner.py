"""Shared streaming utilities: file sources, restartable queries and exactly-once table writes.

Rows may arrive arbitrarily late, so no watermarks are used. State that grows with the data is stored in the target
tables, partitioned by date, and a micro-batch rewrites only the files it changes. Spark's state store uses off-heap
RocksDB with changelog checkpointing. Each write is tagged with its stream and micro-batch ID, so replaying a batch
after a crash is idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import StructType

from tallyhouse.dataset import Dataset
from tallyhouse.feeds import DELIVERY_SCHEMA, Feed
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.validation import rejected_rows
from tallyhouse.session import (
    by_default,
    run_concurrently,
    resolve_output_dir,
    limit_listing_parallelism,
)
from tallyhouse.sources.csv_feeds import (
    stream_files,
    to_raw_rows,
    read_records,
    write_csv,
)
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.parquet import staged
from tallyhouse.sources.versioned import (
    ADDS,
    EFFECT_COLUMN,
    FILE,
    REPLACES,
    BatchId,
    VersionedTable,
)
from tallyhouse.warehouse.store import quarantine_table

Result = TypeVar("Result")

# Defaults applied when a query starts. Values already set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# The ``damage`` value for a record whose delivery columns are missing or cannot be parsed.
UNREADABLE_DELIVERY = "unreadable_delivery"


@dataclass(frozen=True)
class LandingZone:
    """Landing area with one directory per feed under ``root``, holding Parquet or CSV (with header, optionally gzipped).

    Files must include the delivery columns; for files without them see ``follow_uploads``. ``files_per_batch`` caps the
    micro-batch size, for jobs whose result doesn't depend on batch boundaries.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, feed: Feed, out_dir: str) -> DataFrame:
        """Return the feed as a streaming DataFrame with its raw string schema.

        Available CSV files are first converted to Parquet under the job's ``out_dir``. Each file is parsed only once,
        however often the job reads a row, and malformed records go to ``dead_letter_table`` instead of failing the job.
        """
        if self.file_format == "csv":
            return self._taken_in(feed, out_dir).stream(feed, out_dir)
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self._folder(feed), self.file_format, feed.raw_schema)

    def records(self, feed: Feed, required: Collection[str] = ()) -> DataFrame:
        """Stream all of the feed's CSV records, for jobs that handle malformed records themselves.

        A record is also marked malformed if a delivery column cannot be cast to its type, or a ``required`` one is null.
        Its ``raw_text`` is then set to its fields as JSON.
        """
        files = stream_files(self.spark, self._folder(feed), self.files_per_batch)
        fields = col("fields")
        parse_error = col("damage")
        invalid_conditions = (
            fields[field.name].try_cast(field.dataType).isNull()
            & (fields[field.name].isNotNull() | (field.name in required))
            for field in DELIVERY_SCHEMA
        )
        records = read_records(files, feed, DELIVERY_SCHEMA.names)
        validated = records.withColumn(
            "damage",
            coalesce(
                parse_error, when(reduce(or_, invalid_conditions), UNREADABLE_DELIVERY)
            ),
        )
        return validated.withColumn(
            "raw_text",
            when(parse_error.isNotNull(), coalesce("raw_text", to_json(fields))),
        )

    def deliver(self, feed: Feed, raw: DataFrame, name: str | None = None) -> None:
        """Atomically publish rows as new files in the feed's directory. No-op if a delivery with this name exists."""
        rows = raw.select(*feed.raw_schema.names)
        feed_dir = self._folder(feed)
        fs = HadoopFileSystem(self.spark, feed_dir)
        staging_dir = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        if fs.exists(path := f"{feed_dir}/{name or uuid.uuid4().hex}"):
            return
        if self.file_format == "csv":
            write_csv(rows, staging_dir, "gzip")
        else:
            rows.write.save(staging_dir, self.file_format)
        fs.publish_folder(staging_dir, path)

    def _taken_in(self, feed: Feed, out_dir: str) -> LandingZone:
        """Ingest well-formed CSV records into a Parquet landing zone, one delivery per micro-batch, and return it."""
        parquet_landing = LandingZone(
            self.spark, f"{out_dir}/parsed", files_per_batch=self.files_per_batch
        )

        def route_records(batch_df: DataFrame, batch: BatchId) -> None:
            with staged(batch_df) as records:
                write_dead_letters(
                    records.withColumn("feed", lit(feed.name)), out_dir, batch
                )
                parquet_landing.deliver(
                    feed,
                    select_well_formed_rows(records, feed),
                    f"{batch.writer} {batch.number}".replace(" ", "_"),
                )

        process_available(
            self.records(feed), f"{out_dir}/intake/{feed.name}", route_records
        )
        return parquet_landing

    def _folder(self, feed: Feed) -> str:
        HadoopFileSystem(self.spark, self.root).make_folder(
            feed_dir := f"{self.root}/{feed.name}"
        )
        return feed_dir


def dead_letter_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of malformed CSV records, including their raw text, for the stream in ``out_dir``."""
    schema = StructType.fromDDL(
        "feed string, file string, record_no long, damage string, raw_text string"
    )
    return VersionedTable(spark, f"{out_dir}/damaged_records", schema)


def write_dead_letters(records: DataFrame, out_dir: str, batch: BatchId) -> None:
    """Idempotently append a micro-batch's malformed records to ``dead_letter_table``. Requires a ``feed`` column."""
    table = dead_letter_table(records.sparkSession, out_dir)
    table.write(
        records.filter(col("damage").isNotNull()).select(*table.schema.names), batch
    )


def select_well_formed_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed records as raw feed rows."""
    return to_raw_rows(records.filter(col("damage").isNull()), feed)


def process_available(
    stream: DataFrame,
    out_dir: str,
    batch_handler: Callable[[DataFrame, BatchId], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its ID, then stop. The next call resumes from the checkpoint.

    The batch ID includes the checkpoint's query ID, so a new checkpoint's batches are never mistaken for committed ones.
    """
    checkpoint = f"{out_dir}/checkpoint"
    fs = HadoopFileSystem(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_handler(
            batch_df,
            BatchId(
                f"stream {json.loads(fs.read_text(f'{checkpoint}/metadata'))['id']}",
                batch_number,
            ),
        )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    # The file source re-lists each micro-batch's files using the session config in effect at that time.
    with limit_listing_parallelism(stream.sparkSession):
        with by_default(stream.sparkSession, STATE_STORE_CONFIG):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def replay(
    dataset: Dataset,
    feeds: Sequence[Feed],
    out_dir: str | None,
    run_job: Callable[[LandingZone, str], Result],
    file_format: str = "parquet",
) -> Result:
    """Replay stored feeds through a streaming job, stopping halfway and resuming from its checkpoint.

    Each half is delivered only once, so rerunning with the same ``out_dir`` completes only the remaining work.
    """
    output_dir = resolve_output_dir(dataset.spark, out_dir)
    landing = LandingZone(dataset.spark, f"{output_dir}/landing", file_format)
    dates = dataset.batch_dates(feeds)
    in_first_half = (
        col("batch_date") <= dates[(len(dates) - 1) // 2] if dates else lit(True)
    )
    for name, predicate in (("early", in_first_half), ("late", ~in_first_half)):
        run_concurrently(
            dataset.spark,
            *(
                partial(landing.deliver, f, dataset.feed(f).filter(predicate), name)
                for f in feeds
            ),
        )
        result = run_job(landing, output_dir)
    return result


def daily_state_table(
    spark: SparkSession, root: str, ddl: str, dated_by: str, key: Sequence[str] = ()
) -> VersionedTable:
    """Return a streaming state table partitioned by day on the ``dated_by`` column."""
    return VersionedTable(
        spark, root, StructType.fromDDL(ddl), key, dated_by, period_days=1
    )


def lookup_stored_rows(
    table: VersionedTable,
    df: DataFrame,
    join_keys: Sequence[str],
    batch: BatchId,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows of the pre-batch snapshot that match ``df`` on ``join_keys``, with their ``FILE`` column.

    Only ``partitions`` are scanned. If omitted and the table's date column is a join key, they are derived from ``df``.
    """
    if partitions is None and table.dated_by in join_keys:
        partitions = table.periods_of(df, table.dated_by)
    return lookup(
        table.locate(table.before(batch), partitions),
        df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )


def merge_into_state(
    table: VersionedTable,
    incoming: DataFrame,
    stored: DataFrame,
    batch: BatchId,
    summed: Sequence[str] = (),
    rank: Column | None = None,
) -> None:
    """Merge ``incoming`` rows and their matching ``stored`` rows into one row per key, and commit the result.

    Columns listed in ``summed`` are summed. All others come from the row with the highest ``rank``.
    """
    inputs = [stored, incoming.select(*table.schema.names)]
    value_columns = [
        name for name in table.schema.names if name not in {*table.key, *summed}
    ]
    top_ranked = (
        F.max(struct(rank.alias("_rank"), *value_columns)) if value_columns else None
    )
    merged = (
        union_all(inputs)
        .groupBy(*table.key)
        .agg(
            derive_write_effect(F.max(FILE).isNotNull()),
            F.max(FILE).alias(FILE),
            *(F.sum(name).alias(name) for name in summed),
            *(top_ranked[name].alias(name) for name in value_columns),
        )
    )
    table.write(merged, batch)


def derive_write_effect(key_exists: Column) -> Column:
    """Build the ``effect`` column: ``REPLACES`` if ``key_exists`` is true, ``ADDS`` if it is false or null."""
    return when(key_exists, REPLACES).otherwise(ADDS).alias(EFFECT_COLUMN)


def append_new_rows(
    table: VersionedTable, incoming: DataFrame, batch: BatchId
) -> DataFrame:
    """Append and return the distinct incoming rows not yet in the table. Only their date partitions are scanned."""
    columns = table.schema.names
    with staged(incoming.select(*columns).distinct()) as rows:
        stored = table.read(periods=table.periods_of(rows, table.dated_by))
        new_rows = rows.join(
            stored.join(rows, columns, "left_semi"), columns, "left_anti"
        )
        return table.written_by(table.write(new_rows, batch))


def set_aside(tagged: DataFrame, feed: Feed, out_dir: str, batch: BatchId) -> None:
    """Idempotently append a micro-batch's rejected rows to the job's quarantine table."""
    quarantine = quarantine_table(tagged.sparkSession, f"{out_dir}/quarantine", feed)
    quarantine.write(rejected_rows(tagged).select(*quarantine.schema.names), batch)
