"""Test reading gzipped CSV files and writing them to a landing zone."""

import gzip

from tallyhouse.feeds import EVENTS
from tallyhouse.sources.csv_feeds import read_csv_feed
from tallyhouse.streaming.runner import LandingZone
from tests.support import assert_same_rows, make_raw_feed, rows_of


def test_gzip_file_spanning_multiple_ranges_preserves_records_and_order(
    spark, tmp_path
):
    source = "two\nlines, " + "x" * 5_000
    lines = [
        ",".join(EVENTS.columns),
        *(f'e{n},5,2026-07-01,purchase,,"{source}"' for n in range(2_000)),
    ]
    (tmp_path / "events.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    events_df = read_csv_feed(spark, str(tmp_path), EVENTS).orderBy("seq")
    assert rows_of(events_df, "event_id", "source") == [
        (f"e{n}", source) for n in range(2_000)
    ]


def test_csv_landing_zone_writes_gzip_files(spark, tmp_path):
    raw_df = make_raw_feed(spark, EVENTS, "e1,5,2026-07-01,purchase,7,web")
    LandingZone(spark, str(tmp_path), "csv").deliver(EVENTS, raw_df)
    assert list(tmp_path.rglob("*.csv.gz")) and not list(tmp_path.rglob("*.csv"))
    assert_same_rows(
        rows_of(read_csv_feed(spark, str(tmp_path / EVENTS.name), EVENTS)),
        rows_of(raw_df),
    )
