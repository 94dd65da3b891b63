"""Test that load I/O scales with batch size rather than table size."""

from datetime import date

import pytest
from pyspark.sql.functions import lit
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.warehouse.loads import read_load_journal, load_batch
from tallyhouse.warehouse.schema import FCT_EVENT
from tallyhouse.warehouse.store import Warehouse
from tests.support import rows_of, count_scanned_rows, parse_utc

STORED, FILE_ROWS = 100_000, 2_500


def events(ids_df):
    """Build one event per input ID. Event IDs are hashed so files cannot be pruned by key range."""
    return ids_df.selectExpr(
        "md5(string(id)) AS event_id",
        "NULL AS customer_id",
        "timestamp_seconds(id * 20) AS event_ts",
        "'purchase' AS event_type",
        "NULL AS order_id",
        "'web' AS source",
        "NULL AS loaded_at",
    )


@pytest.fixture
def warehouse(spark, configure, tmp_path):
    configure({"spark.sql.files.maxRecordsPerFile": FILE_ROWS})
    return Warehouse(spark, str(tmp_path / "warehouse")).create(
        {FCT_EVENT: events(spark.range(STORED))}
    )


def load(warehouse, batch_df):
    """Load a batch and return the row count per action and the number of rows written to new data files."""
    table = warehouse.events
    existing_files = set(warehouse.events.read().inputFiles())
    commit = load_batch(warehouse, FCT_EVENT, batch_df, parse_utc("2026-07-15"))
    new_files = set(table.read().inputFiles()) - existing_files
    action_counts = dict(
        rows_of(read_load_journal(table, commit).groupBy("action").count())
    )
    return action_counts, (
        warehouse.spark.read.parquet(*new_files).count() if new_files else 0
    )


def test_small_batch_prunes_row_groups_and_rewrites_only_changed_files(
    spark, warehouse, monkeypatch
):
    original_probe = VersionedTable.probe
    scanned_counts = []

    def probe_spy(table, df):
        scanned_counts.append(count_scanned_rows(original_probe(table, df)))
        return original_probe(table, df)

    monkeypatch.setattr(VersionedTable, "probe", probe_spy)
    new_df = events(spark.range(STORED, STORED + 500))
    unchanged_df = events(spark.range(50_000, 90_000, 20_000))
    changed_df = events(spark.range(1)).withColumn("source", lit("app"))
    action_counts, rows_written = load(
        warehouse, new_df.union(unchanged_df).union(changed_df)
    )
    assert action_counts == {"inserted": 500, "updated": 3}
    assert (
        3 <= sum(scanned_counts) <= 3 * FILE_ROWS
        and 500 < rows_written <= 500 + FILE_ROWS
    )
    assert dict(rows_of(warehouse.events.read().groupBy("source").count())) == {
        "app": 1,
        "web": STORED + 499,
    }


def test_large_batch_of_unchanged_rows_rewrites_no_files(spark, warehouse):
    assert load(warehouse, events(spark.range(0, STORED, 10))) == (
        {"updated": STORED // 10},
        0,
    )
