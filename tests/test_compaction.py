"""Tests that compaction cost scales with the rows added to a partition rather than its total size."""

from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.warehouse.schema import FCT_EVENT
from tallyhouse.warehouse.store import Warehouse
from tests.test_load_cost import events, load


def test_compaction_does_not_rewrite_entire_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedTable, "max_folders", 3)
    warehouse = Warehouse(spark, str(tmp_path)).create(
        {FCT_EVENT: events(spark.range(30_000))}
    )
    rows_written = [
        load(warehouse, events(spark.range(start_id, start_id + 10)))[1]
        for start_id in (30_000, 30_010)
    ]
    assert rows_written == [10, 20] and warehouse.events.read().count() == 30_020
    assert [len(paths) for paths in warehouse.events.latest().parts.values()] == [2]
