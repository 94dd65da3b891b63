"""Test the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest
from pyspark.sql.functions import col, timestamp_seconds, when

from tallyhouse.catalog import discover_jobs
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import ORDERS
from tallyhouse.plans.clean import validate_order_feed
from tallyhouse.plans.suspects import find_bursts
from tests.support import get_physical_plan

REPORT_JOBS = [
    name
    for name, job in discover_jobs().items()
    if "out_dir" not in job.__code__.co_varnames
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_broadcasts_and_python_udfs(
    spark, configure, awkward_shop, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(discover_jobs()[name](spark, awkward_shop))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|Python|InPandas|InArrow",
        plan,
    )


def test_find_bursts_uses_skew_join_without_forced_optimization(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    customer_id = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    events_df = spark.range(30_000).select(
        customer_id.alias("customer_id"), timestamp_seconds("id").alias("event_ts")
    )
    bursts_df = find_bursts(events_df)
    assert len(bursts_df.collect()) == 1
    assert re.search(r"skew=true.*LeftSemi", get_physical_plan(bursts_df))


def test_filter_on_parsed_columns_does_not_duplicate_parser_expressions(
    spark, configure, awkward_shop
):
    configure({"spark.sql.debug.maxToStringFields": 100})
    parsed_df = ORDERS.parse(Dataset(spark, awkward_shop).feed(ORDERS))
    filtered_df = parsed_df.where(col("order_id") > col("customer_id")).where(
        col("created_at").isNotNull()
    )
    assert (
        get_physical_plan(filtered_df).count("RLIKE")
        == get_physical_plan(parsed_df).count("RLIKE")
        > 0
    )


def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, configure, awkward_shop, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    validate_order_feed(Dataset(spark, awkward_shop), keep_raw=True).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
