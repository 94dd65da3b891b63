"""Tests that streams produce the same tables regardless of micro-batch boundaries, arrival order and crashes."""

import json
import threading
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tallyhouse.catalog import discover_jobs
from tallyhouse.cleaning import get_known_customers, validate_event_rows
from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS, EVENTS, ORDERS
from tallyhouse.operators.validation import rejected_rows
from tallyhouse.sources import versioned
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming import traffic
from tallyhouse.streaming.ingest import ingest_available
from tallyhouse.streaming.matching import follow_matches
from tallyhouse.streaming.runner import (
    UNREADABLE_DELIVERY,
    LandingZone,
    dead_letter_table,
)
from tallyhouse.streaming.traffic import follow_rejects, follow_sessions, follow_windows
from tallyhouse.streaming.upserts import (
    follow_customers,
    follow_events,
    follow_orders,
    follow_sales,
)
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_ORDER
from tallyhouse.warehouse.store import Warehouse, quarantine_table
from tests.shop import write_shop
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_raw_feed,
    rows_of,
    count_scanned_rows,
    parse_utc,
)

STREAMS = {
    "stream_customer_upsert": (
        [CUSTOMERS],
        lambda data: partial(follow_customers, stored=data.table(DIM_CUSTOMER)),
    ),
    "stream_order_upsert": (
        [ORDERS],
        lambda data: partial(
            follow_orders,
            stored=data.table(FCT_ORDER),
            known=get_known_customers(data.feed(CUSTOMERS), data.table(DIM_CUSTOMER)),
        ),
    ),
    "stream_daily_sales": (
        [ORDERS],
        lambda data: partial(
            follow_sales, known=get_known_customers(data.feed(CUSTOMERS))
        ),
    ),
    "stream_clean_events": ([EVENTS], lambda data: follow_events),
    "stream_reject_monitor": ([EVENTS], lambda data: follow_rejects),
    "stream_event_windows": ([EVENTS], lambda data: follow_windows),
    "stream_sessions": ([EVENTS], lambda data: follow_sessions),
    "stream_purchase_order_match": ([EVENTS, ORDERS], lambda data: follow_matches),
}


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Simulate a single crash right after the next commit of any table's second micro-batch."""
    original_publish = HadoopFileSystem.publish_text
    crashes = []

    def publish_then_crash(fs, path, text):
        original_publish(fs, path, text)
        batches = json.loads(text)["batches"] if "/commits/" in path else {}
        batch_numbers = [
            batch_no
            for writer, (batch_no, _) in batches.items()
            if writer.startswith("stream")
        ]
        if (
            any(
                batch_no == 1 or batch_no > date.max.toordinal()
                for batch_no in batch_numbers
            )
            and not crashes
        ):
            crashes.append(path)
            raise OSError("connection lost")

    monkeypatch.setattr(HadoopFileSystem, "publish_text", publish_then_crash)
    return crashes


@pytest.mark.usefixtures("frequent_compaction")
@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_and_crash_do_not_affect_results(
    spark, awkward_shop, tmp_path, crash_after_commit, name
):
    data, (feeds, make_job), out_dir = (
        Dataset(spark, awkward_shop),
        STREAMS[name],
        str(tmp_path / "out"),
    )
    landing = LandingZone(spark, str(tmp_path / "landing"), files_per_batch=1)
    run_stream = make_job(data)
    for feed in feeds:
        landing.deliver(feed, data.feed(feed).repartition(3, xxhash64("seq")))
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_stream(landing, out_dir)
    assert_matches_sql(run_stream(landing, out_dir), awkward_shop, name)

    if name == "stream_clean_events":
        quarantined_df = quarantine_table(spark, f"{out_dir}/quarantine", EVENTS).read()
        assert_same_rows(
            rows_of(quarantined_df, "seq"),
            rows_of(rejected_rows(validate_event_rows(data.feed(EVENTS))), "seq"),
        )


@pytest.mark.parametrize("name", [*STREAMS, "stream_ingest_feeds"])
def test_rerun_with_same_output_dir_is_idempotent(spark, tmp_path, name):
    batch_metadata = date(2026, 7, 1), 1
    data_dir = write_shop(
        tmp_path / "shop",
        customer_feed=[(1, *batch_metadata, "1", "2026-01-01", None, None, None)],
        order_feed=[
            (
                1,
                *batch_metadata,
                "7",
                "1",
                "2026-07-01",
                "2026-07-01",
                "paid",
                "5",
                "0",
                "EUR",
            )
        ],
        event_feed=[
            (1, *batch_metadata, "e", "1", "2026-07-01", "purchase", "7", None)
        ],
    )
    first_run_rows = rows_of(
        discover_jobs()[name](spark, data_dir, str(tmp_path / "out"))
    )
    commits = sorted((tmp_path / "out").rglob("commits/0*"))
    assert first_run_rows
    assert_same_rows(
        rows_of(discover_jobs()[name](spark, data_dir, str(tmp_path / "out"))),
        first_run_rows,
    )
    assert sorted((tmp_path / "out").rglob("commits/0*")) == commits


def test_new_checkpoint_causes_no_data_loss(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    for key in (1, 2):
        landing = LandingZone(spark, str(tmp_path / f"landing{key}"), "csv")
        landing.deliver(
            CUSTOMERS, make_raw_feed(spark, CUSTOMERS, f"{key},2026-01-01,DE,,true")
        )
        ingest_available(landing, str(tmp_path / f"stream{key}"), warehouse)
    assert sorted(rows_of(warehouse.customers.read(), "customer_id")) == [(1,), (2,)]


def test_malformed_record_is_dead_lettered_without_stopping_ingestion(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    feed_dir = tmp_path / "landing" / "customers"
    feed_dir.mkdir(parents=True)
    # The second record deliberately has one field too many.
    records = [
        "1,2026-07-01,1,7,2026-01-01",
        "2,2026-07-01,1,8,2026-01-01,,,,",
        "3,2026-07-01,1,9,2026-01-01",
    ]
    (feed_dir / "a.csv").write_text(
        "\n".join([",".join(CUSTOMERS.raw_schema.names), *records])
    )
    ingest_available(
        LandingZone(spark, str(feed_dir.parent), "csv"), str(tmp_path), warehouse
    )
    assert sorted(rows_of(warehouse.customers.read(), "customer_id")) == [(7,), (9,)]
    assert rows_of(
        dead_letter_table(spark, str(tmp_path)).read(), "record_no", "raw_text"
    ) == [(2, records[1])]


def test_daily_stream_dead_letters_records_with_unparseable_batch_date(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    feed_dir = tmp_path / "landing" / "customers"
    feed_dir.mkdir(parents=True)
    # Both records are deliberately truncated.
    (feed_dir / "a.csv").write_text(
        "\n".join([",".join(CUSTOMERS.raw_schema.names), "1,2026-0", "2"])
    )
    ingest_available(
        LandingZone(spark, str(feed_dir.parent), "csv"), str(tmp_path), warehouse
    )
    assert sorted(
        rows_of(dead_letter_table(spark, str(tmp_path)).read(), "damage", "raw_text")
    ) == [
        (UNREADABLE_DELIVERY, '{"seq":"1","batch_date":"2026-0"}'),
        (UNREADABLE_DELIVERY, '{"seq":"2"}'),
    ]


@pytest.mark.parametrize(
    "name",
    ["stream_customer_upsert", "stream_reject_monitor", "stream_purchase_order_match"],
)
def test_malformed_csv_is_skipped_and_dead_lettered_once(
    spark, awkward_shop, tmp_path, crash_after_commit, name
):
    data, (feeds, make_job), out_dir = (
        Dataset(spark, awkward_shop),
        STREAMS[name],
        str(tmp_path / "out"),
    )
    landing = LandingZone(spark, str(tmp_path / "landing"), "csv", files_per_batch=1)
    run_stream = make_job(data)
    # Synthetic malformed records, keyed by the expected error.
    malformed = {
        "too_many_fields": "," * 20,
        UNREADABLE_DELIVERY: "first,2026-07-01,1",
        "unclosed_quote": '1,"open',
    }
    for feed in feeds:
        landing.deliver(feed, data.feed(feed).coalesce(1))
        lines = [",".join(feed.raw_schema.names), *malformed.values()]
        (tmp_path / "landing" / feed.name / "damaged.csv").write_text("\n".join(lines))
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_stream(landing, out_dir)
    assert_matches_sql(
        run_stream(replace(landing, files_per_batch=None), out_dir), awkward_shop, name
    )
    expected = [
        (feed.name, record_no, error)
        for feed in feeds
        for record_no, error in enumerate(malformed, 1)
    ]
    assert_same_rows(
        rows_of(
            dead_letter_table(spark, out_dir).read(), "feed", "record_no", "damage"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "name, line",
    [
        (
            "stream_customer_upsert",
            "{key},2020-0{month}-01,DE,{month}@example.com,true",
        ),
        (
            "stream_order_upsert",
            "{key},3,2020-0{month}-01,2021-0{month}-01,paid,5,0,EUR",
        ),
        (
            "stream_daily_sales",
            "{key},3,2020-0{month}-01,2021-0{month}-01,paid,5,0,EUR",
        ),
        ("stream_clean_events", "{key},3,2020-0{month}-01,purchase,,web"),
    ],
)
def test_keyed_micro_batch_prunes_partitions_using_state_store(
    spark, awkward_shop, tmp_path, monkeypatch, name, line
):
    ([feed], make_job), landing, out_dir = (
        STREAMS[name],
        LandingZone(spark, str(tmp_path / "landing")),
        tmp_path / "out",
    )
    run_stream = make_job(Dataset(spark, awkward_shop))
    original_scan = VersionedTable._scan
    scanned_months = set()

    def run_batch(*rows):
        landing.deliver(
            feed,
            make_raw_feed(
                spark, feed, "\n".join(line.format(key=key, month=n) for key, n in rows)
            ),
        )
        run_stream(landing, str(out_dir))

    def scan_spy(table, paths, extra=""):
        if table.dated_by and threading.current_thread() is not threading.main_thread():
            periods = {
                path.split("/")[2].removeprefix("period=")
                for path in paths
                if path.startswith("data/")
            }
            scanned_months.update(
                month
                for month in range(1, 8)
                if table.periods_on([date(2020, month, 1)]) <= periods
            )
        return original_scan(table, paths, extra)

    run_batch(*((9000 + month, month) for month in range(1, 8)))
    monkeypatch.setattr(VersionedTable, "_scan", scan_spy)
    monkeypatch.setattr(versioned, "PROBE_KEYS", 0)
    run_batch((9002, 9), (9100, 9))
    # Each customer partition spans a quarter.
    assert {2} <= scanned_months <= ({2, 3, 4} if feed is CUSTOMERS else {2})
    assert any(out_dir.glob("checkpoint/state/*/*/*.changelog"))


def test_amount_overflow_raises_only_for_latest_order_version(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    customers_df = spark.createDataFrame([(1,)], "customer_id long")

    def upsert_and_get_revenue(updated_at, amount):
        landing.deliver(
            ORDERS,
            make_raw_feed(
                spark, ORDERS, f"7,1,2026-07-01,{updated_at},paid,{amount},0,EUR"
            ),
        )
        return rows_of(
            follow_sales(landing, str(tmp_path / "out"), customers_df),
            "net_revenue_eur",
        )

    assert (
        upsert_and_get_revenue("2026-07-02", 10)
        == upsert_and_get_revenue("2026-07-01", "1e13")
        == [(Decimal(10),)]
    )
    with pytest.raises(ValueError, match="order 7 does not fit"):
        upsert_and_get_revenue("2026-07-03", "1e13")
    assert upsert_and_get_revenue("2026-07-04", 20) == [(Decimal(20),)]


@pytest.mark.parametrize("follow", [follow_windows, follow_sessions])
def test_micro_batch_reads_only_state_for_its_event_date(
    spark, tmp_path, monkeypatch, follow
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    out_dir = str(tmp_path / "out")
    lines = [f"e{day},1,2026-07-0{day}T12:00,purchase,,web" for day in range(1, 6)]
    landing.deliver(EVENTS, make_raw_feed(spark, EVENTS, "\n".join(lines)))
    follow(landing, out_dir)
    original_read = VersionedTable.read
    period_filters = []

    def read_spy(table, commit=None, periods=None):
        period_filters.append(periods)
        return original_read(table, commit, periods)

    monkeypatch.setattr(VersionedTable, "read", read_spy)
    landing.deliver(
        EVENTS, make_raw_feed(spark, EVENTS, "late,1,2026-07-05T12:10,purchase,,web")
    )
    assert follow(landing, out_dir).agg(F.max("events")).first()[0] == 2
    *batch_filters, result_filter = period_filters
    assert result_filter is None and None not in batch_filters
    assert {period for periods in batch_filters for period in periods} == {
        str((date(2026, 7, 5) - date(1970, 1, 1)).days)
    }


def test_late_event_merges_into_long_session_without_scanning_intervening_days(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    original_lookup = traffic._sessions_near
    scanned_counts = []

    def run_batch(*events):
        lines = (
            f"e,{key},2026-07-{day:02}T{hour:02}:00,purchase,,web"
            for key, day, hour in events
        )
        landing.deliver(EVENTS, make_raw_feed(spark, EVENTS, "\n".join(lines)))
        return follow_sessions(landing, str(tmp_path / "out"), gap_seconds=3600)

    def lookup_spy(*args):
        scanned_counts.append(count_scanned_rows(original_lookup(*args)))
        return original_lookup(*args)

    long_session_events = [(0, 1 + hour // 24, hour % 24) for hour in range(13, 4 * 24)]
    run_batch(
        *long_session_events,
        *((key, day, 12) for key in range(1, 11) for day in range(1, 21)),
    )
    monkeypatch.setattr(traffic, "_sessions_near", lookup_spy)
    assert sorted(
        rows_of(
            run_batch((0, 1, 12), (1, 20, 13)).filter("events > 1").drop("purchases")
        )
    ) == [
        (
            0,
            parse_utc("2026-07-01T12:00"),
            parse_utc("2026-07-04T23:00"),
            len(long_session_events) + 1,
        ),
        (1, parse_utc("2026-07-20T12:00"), parse_utc("2026-07-20T13:00"), 2),
    ]
    assert scanned_counts == [3 * 10 + 1]
