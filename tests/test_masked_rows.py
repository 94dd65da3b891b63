"""Test merge-on-read masks: sparse updates to large files scale with batch size and all readers see the same rows."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyhouse.catalog import discover_jobs
from tallyhouse.sources.versioned import DELETES, EFFECT_COLUMN, VersionedTable
from tallyhouse.warehouse.loads import load_batch
from tallyhouse.warehouse.schema import FCT_EVENT
from tallyhouse.warehouse.store import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    parse_utc,
)
from tests.test_load_cost import events, load

STORED_ROW_COUNT = 60_000


@pytest.fixture
def warehouse(spark, configure, tmp_path):
    """Create two event partitions with one large file each, and disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return Warehouse(spark, str(tmp_path / "warehouse")).create(
        {FCT_EVENT: events(spark.range(STORED_ROW_COUNT))}
    )


def changed(spark, step, source):
    return events(spark.range(0, STORED_ROW_COUNT, step)).withColumn(
        "source", lit(source)
    )


def sources(df):
    return dict(rows_of(df.groupBy("source").count()))


def test_sparse_updates_write_only_changed_rows(spark, warehouse):
    initial_commit = warehouse.events.latest()
    for step, source in ((20, "app"), (300, "mail")):
        assert load_batch(
            warehouse, FCT_EVENT, changed(spark, step, source), parse_utc("2026-07-15")
        ).masked
    stored_df = spark.read.parquet(
        f"{warehouse.events.root}/data", recursiveFileLookup=True
    )
    assert stored_df.count() <= STORED_ROW_COUNT + 2 * 3_000 + 200
    assert sources(Warehouse(spark, warehouse.root).events.read()) == {
        "web": 57_000,
        "app": 2_800,
        "mail": 200,
    }
    assert sources(warehouse.events.read(initial_commit)) == {"web": STORED_ROW_COUNT}


def test_large_lookup_does_not_shuffle_stored_rows(spark, warehouse):
    batch_df = changed(spark, 20, "app")
    candidates_df = warehouse.events.probe(batch_df)
    assert (
        candidates_df.join(batch_df, "event_id", "left_semi").count()
        == 3_000
        <= candidates_df.count()
        < 3_000 + STORED_ROW_COUNT // 50
    )
    assert "SortMergeJoin" not in get_physical_plan(candidates_df)


def test_file_is_rewritten_when_most_rows_are_replaced(spark, warehouse):
    load_batch(
        warehouse, FCT_EVENT, changed(spark, 300, "app"), parse_utc("2026-07-15")
    )
    assert load(warehouse, changed(spark, 1, "mail")) == (
        {"updated": STORED_ROW_COUNT},
        STORED_ROW_COUNT,
    )
    assert warehouse.events.latest().mask is None and sources(
        warehouse.events.read()
    ) == {"mail": STORED_ROW_COUNT}


def test_catalog_tables_exclude_masked_rows(spark, warehouse):
    warehouse.publish(namespace := f"shop_{uuid.uuid4().hex}")
    assert load_batch(
        warehouse, FCT_EVENT, changed(spark, 300, "app"), parse_utc("2026-07-15")
    ).masked
    catalog_df = spark.table(f"{namespace}.fct_event")
    assert_same_rows(rows_of(catalog_df.drop("dt")), rows_of(warehouse.events.read()))
    assert sources(catalog_df.filter("dt = '1970-01-01'")) == {"web": 4_305, "app": 15}


def test_purge_physically_deletes_masked_rows(spark, warehouse):
    table = warehouse.events
    load_batch(
        warehouse, FCT_EVENT, changed(spark, 300, "app"), parse_utc("2026-07-15")
    )
    table.expire()
    assert Path(table.root, table.latest().mask).exists()
    table.write(
        table.locate().filter("source = 'app'").withColumn(EFFECT_COLUMN, lit(DELETES))
    )
    table.purge()
    assert table.expire() == []
    assert sources(
        spark.read.parquet(f"{table.root}/data", recursiveFileLookup=True)
    ) == {"web": STORED_ROW_COUNT - 200}


def test_stale_write_fails_after_concurrent_update(spark, warehouse):
    table = warehouse.events
    stale_df = table.probe(changed(spark, 300, "app"))
    load_batch(
        warehouse, FCT_EVENT, changed(spark, 300, "app"), parse_utc("2026-07-15")
    )
    with pytest.raises(FileNotFoundError, match="has changed"):
        table.write(stale_df)


@pytest.mark.parametrize("job", ["stream_clean_events"])
def test_jobs_match_sql_with_masking_enabled_for_all_files(
    spark, awkward_shop, monkeypatch, tmp_path, job
):
    monkeypatch.setattr(VersionedTable, "min_masked_bytes", 0)
    assert assert_matches_sql(
        discover_jobs()[job](spark, awkward_shop, str(tmp_path)), awkward_shop, job
    )
    assert list(tmp_path.rglob("masks"))
