"""Tests that catalog tables reflect every commit without copying data and support partition pruning by date."""

import re
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.warehouse.loads import load_batch
from tallyhouse.warehouse.schema import FCT_EVENT
from tallyhouse.warehouse.store import PERIOD_DAYS_SETTING, Warehouse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    count_scanned_rows,
    parse_utc,
)


def events(spark, start_id, end_id, source):
    """Generate ten events per day. Event 0 has a null timestamp."""
    null_columns = dict.fromkeys(
        ["customer_id", "event_type", "order_id", "loaded_at"], lit(None)
    )
    exprs = (
        "string(id) AS event_id",
        "timestamp_seconds(nullif(id, 0) * 8640) AS event_ts",
        f"'{source}' AS source",
    )
    return spark.range(start_id, end_id).selectExpr(*exprs).withColumns(null_columns)


@pytest.mark.parametrize("period_days", [1, 7])
def test_load_from_another_run_is_immediately_visible_in_catalog(
    spark, configure, tmp_path, period_days
):
    settings = {
        "spark.sql.files.maxRecordsPerFile": 20,
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    configure({PERIOD_DAYS_SETTING: period_days, **settings})
    namespace = f"shop_{uuid.uuid4().hex}"
    Warehouse(spark, str(tmp_path)).create({FCT_EVENT: events(spark, 0, 200, "web")})
    files_before = set(tmp_path.rglob("*.parquet"))
    Warehouse(spark, str(tmp_path)).publish(namespace)
    assert (
        set(tmp_path.rglob("*.parquet")) == files_before
        and spark.table(f"{namespace}.mart_daily_sales").isEmpty()
    )

    warehouse = Warehouse(spark, str(tmp_path))
    pre_load_df = spark.table(f"{namespace}.fct_event")
    load_batch(
        warehouse, FCT_EVENT, events(spark, 195, 230, "app"), parse_utc("2026-07-15")
    )
    catalog_df = spark.table(f"{namespace}.fct_event")
    assert_same_rows(rows_of(catalog_df.drop("dt")), rows_of(warehouse.events.read()))
    assert count_scanned_rows(catalog_df) == 230 and rows_of(
        pre_load_df.groupBy("source").count()
    ) == [("web", 200)]
    assert rows_of(catalog_df.filter("dt IS NULL"), "event_id") == [("0",)]

    one_day_df = catalog_df.filter(col("dt") == date(1970, 1, 20))
    assert dict(rows_of(one_day_df.groupBy("source").count())) == {"web": 5, "app": 5}
    assert re.search(
        r"PartitionFilters: \[.*period#\d+.{0,12} = (2|1970-01-20)\).*PushedFilters",
        get_physical_plan(one_day_df),
    )
    assert count_scanned_rows(one_day_df) <= 10 * period_days


def test_load_is_not_visible_until_all_partitions_are_registered(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path)).create(
        {FCT_EVENT: events(spark, 0, 100, "web")}
    )
    namespace = f"shop_{uuid.uuid4().hex}"
    original_sql = spark.sql
    warehouse.publish(namespace)

    def fail_on_alter_view(statement):
        if statement.startswith("ALTER VIEW"):
            raise OSError("connection lost")
        return original_sql(statement)

    def count_by_source():
        return dict(
            rows_of(spark.table(f"{namespace}.fct_event").groupBy("source").count())
        )

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(spark, "sql", fail_on_alter_view)
        load_batch(
            warehouse, FCT_EVENT, events(spark, 50, 200, "app"), parse_utc("2026-07-15")
        )
    assert count_by_source() == {"web": 100}
    with Warehouse(spark, str(tmp_path)).exclusive_run():
        assert count_by_source() == {"web": 50, "app": 150}
