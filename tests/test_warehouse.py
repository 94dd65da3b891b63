"""Tests for loads, the mart and the daily schedule, covering reruns, interruptions and deletions."""

import os
import shutil
import time
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tallyhouse.dataset import Dataset
from tallyhouse.feeds import FEEDS
from tallyhouse.plans.load import (
    build_daily_mart,
    create_warehouse,
    data_quality_checks,
    erase_dormant_customers,
    load_orders,
    take_over,
)
from tallyhouse.session import MAX_RETRIES, run_with_retries
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.warehouse.loads import load_batch
from tallyhouse.warehouse.lock import AlreadyRunningError
from tallyhouse.warehouse.schema import DIM_CUSTOMER
from tallyhouse.warehouse.store import PERIOD_DAYS_SETTING, Warehouse
from tests.shop import DATES, write_shop
from tests.support import assert_matches_sql, assert_same_rows, rows_of, parse_utc


def read_warehouse_rows(warehouse):
    logs = [
        warehouse.run_log,
        warehouse.quality_results,
        warehouse.incidents,
        warehouse.changes,
    ]
    tables = [*warehouse.tables.values(), *logs, *map(warehouse.quarantine, FEEDS)]
    return [sorted(rows_of(table.read().drop("version")), key=repr) for table in tables]


def copy_warehouse(warehouse, target_dir):
    shutil.copytree(warehouse.root, target_dir / "warehouse")
    return Warehouse(warehouse.spark, str(target_dir / "warehouse"))


@pytest.fixture(scope="module")
def data(spark, awkward_shop):
    return Dataset(spark, awkward_shop)


def test_failing_task_is_retried_exactly_twice():
    attempts = []

    def fail():
        attempts.append(1)
        raise OSError("broken")

    with pytest.raises(OSError, match="broken"):
        run_with_retries("a task", fail)
    assert len(attempts) == 1 + MAX_RETRIES == 3


def test_restart_waits_for_stale_lock_to_expire(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    expires_at = time.time() + 1
    warehouse.files.publish_text(f"{tmp_path}/locks/00000004", str(expires_at))
    with warehouse.exclusive_run():
        assert time.time() >= expires_at


@pytest.mark.parametrize("is_about_to_commit", [False, True])
def test_run_cannot_commit_after_losing_its_lease(
    spark, data, monkeypatch, is_about_to_commit
):
    stale_warehouse = take_over(data, None, [DIM_CUSTOMER])
    original_publish = HadoopFileSystem.publish_text
    batch_df = data.table(DIM_CUSTOMER).withColumn("email", lit("stale@example.com"))

    def simulate_lock_takeover():
        stale_warehouse.files.publish_text(
            f"{stale_warehouse.root}/locks/00000001", "0"
        )
        with Warehouse(spark, stale_warehouse.root).exclusive_run():
            pass

    def publish_after_takeover(fs, path, text):
        monkeypatch.setattr(HadoopFileSystem, "publish_text", original_publish)
        simulate_lock_takeover()
        original_publish(fs, path, text)

    with pytest.raises(FileExistsError if is_about_to_commit else AlreadyRunningError):
        with stale_warehouse.exclusive_run(lease=timedelta(hours=1)):
            if is_about_to_commit:
                monkeypatch.setattr(
                    HadoopFileSystem, "publish_text", publish_after_takeover
                )
            else:
                simulate_lock_takeover()
            load_batch(stale_warehouse, DIM_CUSTOMER, batch_df, parse_utc("2026-07-15"))
    assert_same_rows(
        rows_of(stale_warehouse.customers.read()), rows_of(data.table(DIM_CUSTOMER))
    )


def test_erasure_purges_only_dormant_customer_data(spark, tmp_path):
    old_ts = parse_utc("2026-04-30T23:59:59.999999")
    cutoff = parse_utc("2026-05-01")
    customers = [
        (1, old_ts, False),
        (2, old_ts, None),
        (3, cutoff, False),
        (4, None, False),
        (5, old_ts, False),
        (6, None, False),
    ]
    events = [(1, old_ts), (1, None), (5, cutoff), (None, old_ts)]
    data_dir = write_shop(
        tmp_path / "shop",
        dim_customer=[
            (key, signup, "DE", f"{key % 5}@example.com", active, old_ts)
            for key, signup, active in customers
        ],
        fct_order=[
            (10, 1, old_ts, None, *[None] * 5),
            (11, 4, old_ts, cutoff, *[None] * 5),
        ],
        fct_event=[(f"e{i}", *event, *[None] * 4) for i, event in enumerate(events)],
    )
    result = sorted(
        rows_of(erase_dormant_customers(spark, data_dir, str(tmp_path / "out")))
    )
    assert result == [
        (1, True, None, 0, 2),
        (2, False, "2@example.com", 0, 0),
        (3, False, "3@example.com", 0, 0),
        (4, False, "4@example.com", 0, 0),
        (5, False, "0@example.com", 1, 0),
        (6, True, None, 0, 0),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out" / "warehouse"))
    for table in (warehouse.customers, warehouse.events):
        on_disk_df = spark.read.schema(table.schema).parquet(
            f"{table.root}/data", recursiveFileLookup=True
        )
        assert_same_rows(rows_of(on_disk_df), rows_of(table.read()))
        assert table.superseded() == []
    rows_before = read_warehouse_rows(warehouse)
    erase_dormant_customers(spark, data_dir, str(tmp_path / "out"))
    assert (
        read_warehouse_rows(warehouse) == rows_before
        and warehouse.orders.read().count() == 2
    )


def test_load_orders_is_idempotent(spark, awkward_shop, tmp_path):
    first_run_rows = rows_of(load_orders(spark, awkward_shop, str(tmp_path)))
    assert_same_rows(
        rows_of(
            load_orders(spark, awkward_shop, str(tmp_path), parse_utc("2027-01-01"))
        ),
        first_run_rows,
    )


def test_standalone_jobs_run_sequentially_on_same_warehouse(
    spark, awkward_shop, tmp_path
):
    create_warehouse(spark, awkward_shop, str(tmp_path))
    load_orders(spark, awkward_shop, str(tmp_path))
    assert_matches_sql(
        build_daily_mart(spark, awkward_shop, str(tmp_path)),
        awkward_shop,
        "build_daily_mart",
    )


def test_order_date_change_clears_old_partition_without_rewriting_others(
    spark, configure, tmp_path
):
    configure({PERIOD_DAYS_SETTING: 1})

    def make_stored_order(order_id, day):
        return (
            order_id,
            1,
            parse_utc(day),
            parse_utc(day),
            "paid",
            Decimal(5),
            Decimal(0),
            Decimal(5),
            None,
        )

    batch_metadata = 1, DATES[0], 1
    data_dir = write_shop(
        tmp_path / "shop",
        fct_order=[
            make_stored_order(1, "2026-03-01"),
            make_stored_order(2, "2026-03-02"),
        ],
        customer_feed=[(*batch_metadata, "1", "2026-01-01", None, None, None)],
        order_feed=[
            (
                *batch_metadata,
                "1",
                "1",
                "2026-05-01",
                "2026-07-01",
                "paid",
                "7",
                "0",
                "EUR",
            )
        ],
    )
    mart_df = build_daily_mart(spark, data_dir, str(tmp_path / "out"))
    assert sorted(rows_of(mart_df, "dt", "net_revenue_eur", "updated_at")) == [
        (date(2026, 3, 2), 5, parse_utc("2026-07-01")),
        (date(2026, 5, 1), 7, parse_utc("2026-07-15")),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "out" / "warehouse"))
    mart, orders = warehouse.mart, warehouse.orders
    unchanged_files = set(orders.read(orders.at(0)).inputFiles()) & set(
        orders.read().inputFiles()
    )
    assert rows_of(spark.read.parquet(*unchanged_files), "order_id") == [(2,)]
    assert sorted(rows_of(mart.written_by(mart.latest()), "dt")) == [
        (date(2026, 3, 1),),
        (date(2026, 5, 1),),
    ]


def test_batch_with_duplicate_key_leaves_table_unchanged(data):
    warehouse = take_over(data, None, [DIM_CUSTOMER])
    customers_df = data.table(DIM_CUSTOMER)
    batch_df = customers_df.union(customers_df.limit(1)).withColumn(
        "email", lit("new@example.com")
    )
    with pytest.raises(Exception, match="null or repeated customer_id"):
        load_batch(warehouse, DIM_CUSTOMER, batch_df, parse_utc("2026-07-15"))
    assert_same_rows(rows_of(warehouse.customers.read()), rows_of(customers_df))


def test_create_resolves_columns_by_name_and_skips_existing_tables(
    spark, data, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    customers_df = data.table(DIM_CUSTOMER)
    with pytest.raises(ValueError, match="null or repeated"):
        warehouse.create({DIM_CUSTOMER: customers_df.union(customers_df)})
    warehouse.create(
        {
            DIM_CUSTOMER: customers_df.select(
                *reversed(customers_df.columns), lit(1).alias("extra")
            )
        }
    )
    warehouse.create({DIM_CUSTOMER: customers_df.limit(1)})
    assert_same_rows(rows_of(warehouse.customers.read()), rows_of(customers_df))


def test_published_tables_reflect_loads_from_their_own_warehouse(
    spark, awkward_shop, tmp_path
):
    create_warehouse(spark, awkward_shop, str(tmp_path), namespace="test_shop")
    loaded_df = load_orders(spark, awkward_shop, str(tmp_path))
    Warehouse(spark, str(tmp_path / "warehouse")).publish("test_shop")
    Warehouse(spark, str(tmp_path / "another")).create().publish("test_shop")
    assert_same_rows(rows_of(spark.table("test_shop.fct_order")), rows_of(loaded_df))
