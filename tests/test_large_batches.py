"""Test that large batch loads shuffle only the rows that may share a key with another row."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.catalog import discover_jobs
from tallyhouse.operators.repeats import repeats_among
from tallyhouse.warehouse import loads
from tallyhouse.warehouse.schema import FCT_EVENT
from tallyhouse.warehouse.store import Warehouse
from tests.support import assert_matches_sql, rows_of
from tests.test_load_cost import events, load


def test_separates_duplicate_candidates_from_unique_keys(spark):
    df = spark.range(10_010).selectExpr("IF(id < 2, NULL, id % 10000) AS key")
    with repeats_among([df], "key") as split_duplicates:
        candidate_keys, unique_keys = (
            [key for [key] in rows_of(part_df)] for part_df in split_duplicates(df)
        )
    assert (
        len(candidate_keys) + len(unique_keys) == 10_010 and len(candidate_keys) < 500
    )
    assert (
        len(set(unique_keys)) == len(unique_keys)
        and set(unique_keys).isdisjoint(candidate_keys)
        and None not in unique_keys
    )


def test_most_new_events_bypass_upsert_comparison(spark, tmp_path, monkeypatch):
    original_plan_upsert = loads.plan_upsert
    compared_counts = []

    def plan_upsert_spy(target_df, batch_df, *args, **kwargs):
        compared_counts.append(batch_df.count())
        return original_plan_upsert(target_df, batch_df, *args, **kwargs)

    monkeypatch.setattr(loads, "plan_upsert", plan_upsert_spy)
    warehouse = Warehouse(spark, str(tmp_path)).create(
        {FCT_EVENT: events(spark.range(1_000))}
    )
    action_counts, _ = load(
        warehouse, events(spark.range(900, 150_900)).withColumn("source", lit("app"))
    )
    assert (
        action_counts == {"inserted": 149_900, "updated": 100}
        and 100 <= sum(compared_counts) < 5_000
    )
    assert dict(rows_of(warehouse.events.read().groupBy("source").count())) == {
        "web": 900,
        "app": 150_000,
    }


@pytest.mark.parametrize("key", ["IF(id = 0, NULL, string(id))", "string(id % 99)"])
def test_large_batch_with_null_or_duplicate_key_is_rejected(
    spark, large_plans, tmp_path, key
):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    with pytest.raises(Exception, match="null or repeated event_id"):
        load(warehouse, events(spark.range(100).selectExpr(f"bigint({key}) AS id")))
    assert warehouse.events.is_blank()


def test_large_event_load_matches_sql(spark, large_plans, awkward_shop):
    assert assert_matches_sql(
        discover_jobs()["load_events"](spark, awkward_shop), awkward_shop, "load_events"
    )
