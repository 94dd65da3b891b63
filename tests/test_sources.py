"""Tests for readers and writers. All malformed files and documents are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from tallyhouse.dataset import Dataset
from tallyhouse.feeds import CUSTOMERS
from tallyhouse.plans.history import export_sorted_change_log
from tallyhouse.sources import versioned
from tallyhouse.sources.csv_documents import read_records
from tallyhouse.sources.csv_feeds import (
    RANGE_BYTES_SETTING,
    read_csv_feed,
    stage_file,
    write_csv,
)
from tallyhouse.sources.parquet import staged, write_table
from tallyhouse.sources.versioned import (
    ADDS,
    DELETES,
    EFFECT_COLUMN,
    NOTHING,
    REPLACES,
    BatchId,
    VersionedTable,
)
from tallyhouse.warehouse.schema import DIM_CUSTOMER
from tests.support import assert_same_rows, get_physical_plan, rows_of, parse_utc

HEADER = ",".join(CUSTOMERS.columns)
DATED_SCHEMA = (
    StructType().add("key", "integer").add("value", "string").add("day", "date")
)
MON, TUE, WED = (date(2026, 7, day) for day in (6, 7, 8))


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "\n",
        "#hash",
        "nul\0",
        "\ufeffmark",
        " ",
        "é\U0001f6d2",
        "x" * 100_000,
        None,
    ]
    rows = [(seq, date(2026, 7, 1), 1, *[text] * 5) for seq, text in enumerate(texts)]
    write_csv(
        spark.createDataFrame(rows, CUSTOMERS.raw_schema).repartition(3),
        str(tmp_path / "feed"),
    )
    assert_same_rows(
        rows_of(read_csv_feed(spark, str(tmp_path / "feed"), CUSTOMERS)), rows
    )


def test_missing_seq_is_derived_from_file_name_then_position(spark, tmp_path):
    feed_dir = tmp_path / "odd name 100%" / "customers.csv"
    ids = iter(range(10_000))
    feed_dir.mkdir(parents=True)
    for name, row_count in (
        ("a b.csv", 3),
        ("a!.csv", 40),
        ("b.csv", 900),
        ("c.csv", 0),
        ("d.csv", 50),
    ):
        (feed_dir / name).write_text(
            "\n".join([HEADER, *(f"{next(ids)},,,," for _ in range(row_count))])
        )
    raw_df = Dataset(spark, str(feed_dir.parent)).feed(CUSTOMERS)
    assert [
        int(key) for _, key in sorted(rows_of(raw_df, "seq", "customer_id"))
    ] == list(range(993))


def test_multiline_csv_is_split_across_partitions(spark, configure, tmp_path):
    configure({RANGE_BYTES_SETTING: 4096})
    for name, ids in (("a.csv", range(3000)), ("b.csv", range(3000, 3300))):
        (tmp_path / name).write_text(
            "\n".join(["\ufeff" + HEADER, *(f'{key},,,"a,\n1,""b""",' for key in ids)])
        )
    raw_df = read_csv_feed(spark, str(tmp_path), CUSTOMERS)
    rows = sorted(rows_of(raw_df, "seq", "customer_id", "email", spark_partition_id()))
    assert [(int(key), email) for _, key, email, _ in rows] == [
        (key, 'a,\n1,"b"') for key in range(3300)
    ]
    assert len({partition_id for *_, partition_id in rows[:3000]}) > 4


def test_stage_file_preserves_record_numbers_extra_columns_and_malformed_records(
    spark, configure, tmp_path
):
    configure({RANGE_BYTES_SETTING: 16})
    (tmp_path / "é #1.csv").write_bytes(
        f'note,{HEADER}\r"x\r\ny", 7 ,NA\r\r,,,,,,\r'.encode() + b"\xff,8"
    )
    staged_df = stage_file(
        spark, str(tmp_path / "é #1.csv"), CUSTOMERS, str(tmp_path / "raw")
    )
    assert staged_df.columns == ["record_no", *CUSTOMERS.columns, "note"]
    assert sorted(rows_of(staged_df)) == [
        (1, " 7 ", *[None] * 4, "x\r\ny"),
        (3, "8", *[None] * 4, "\ufffd"),
    ]
    malformed_df = spark.read.parquet(str(tmp_path / "raw" / "damaged=true"))
    assert rows_of(malformed_df, "record_no", "damage", "raw_text") == [
        (2, "too_many_fields", ",,,,,,")
    ]


@pytest.mark.parametrize("range_bytes", [64, 1 << 22])
def test_no_records_are_lost_regardless_of_split_size(
    spark, configure, tmp_path, range_bytes
):
    configure({RANGE_BYTES_SETTING: range_bytes})

    def write_and_read_ids(name, *records):
        (tmp_path / name).write_bytes("".join([f"{HEADER}\n", *records]).encode())
        raw_df = read_csv_feed(spark, str(tmp_path / name), CUSTOMERS)
        return [int(key) for _, key in sorted(rows_of(raw_df, "seq", "customer_id"))]

    valid_records = [f"{key},,,,\n" for key in range(100)]
    assert write_and_read_ids(
        "stray.csv", '0,a"b,"c"d,,\n', *valid_records[1:]
    ) == list(range(100))
    assert write_and_read_ids("mixed.csv", "0,,,,\r\n", "1,,,,\r", "2,,,,\n") == [
        0,
        1,
        2,
    ]
    assert write_and_read_ids("blank.csv", "0,,,,\n", " \t \n", "1") == [0, 1]
    with pytest.raises(Exception, match="damaged: unclosed_quote"):
        write_and_read_ids("open.csv", '0,"a,,,\n', *valid_records[1:])
    with pytest.raises(Exception, match="damaged: too_many_fields"):
        write_and_read_ids("long.csv", *valid_records, "1,2026-01-01,DE,a,b@c,True\n")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "\ufeffnote,is_active,email,country,signup_ts,customer_id\r\nhi,True,e,DE,t,7\r\n"
    )
    raw_df = read_csv_feed(spark, str(tmp_path / "f.csv"), CUSTOMERS)
    assert rows_of(raw_df, *CUSTOMERS.columns, "note") == [
        ("7", "t", "DE", "e", "True", "hi")
    ]


def test_csv_headers_are_resolved_and_validated_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,,,,\n")
    (tmp_path / "b.csv").write_text(
        "signup_ts,customer_id,country,email,is_active\n,2,,,\n"
    )
    assert sorted(
        rows_of(read_csv_feed(spark, str(tmp_path), CUSTOMERS), "customer_id")
    ) == [("1",), ("2",)]
    (tmp_path / "c.csv").write_text("customer_id\n3\n")
    with pytest.raises(Exception, match="missing_column|lacks the columns"):
        read_csv_feed(spark, str(tmp_path), CUSTOMERS).collect()


def test_stored_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    row = "1 AS customer_id, TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS signup_ts, '' AS country, '' AS email"
    stored_df = spark.sql(
        f"SELECT {row}, true AS is_active, current_timestamp() AS loaded_at"
    )
    stored_df.write.parquet(str(tmp_path / "dim_customer.parquet"))
    customers_df = Dataset(spark, str(tmp_path)).table(DIM_CUSTOMER)
    assert rows_of(customers_df, "signup_ts") == [
        (parse_utc("2026-03-08T02:30:00.000001"),)
    ]


def test_each_document_is_parsed_with_its_own_header(spark):
    long_field = '"",\n' * 50_000
    contents = [
        '\ufeffb,"a",a\r\n\r\n1,"x,""y""\r\nz",ignored\r\nshort\r\n1,2,3,4\r\nNA,""',
        "A,b\n1, 2 \n",
        "a,b\n",
        "",
        f'a\n"{long_field}"\n',
        'a,b\nstray"quote,"unclosed\n',
    ]
    files_df = spark.createDataFrame(enumerate(contents), "file_id int, content string")
    records_df = read_records(files_df, ["a", "b"]).filter("file_id < 5")
    assert sorted(rows_of(records_df)) == [
        (0, 1, 'x,"y"\r\nz', "1", False, None),
        (0, 2, None, "short", False, None),
        (0, 3, None, None, True, "1,2,3,4"),
        (0, 4, None, None, False, None),
        (1, 1, None, " 2 ", False, None),
        (4, 1, long_field.replace('""', '"'), None, False, None),
    ]


def test_change_log_is_sorted_within_and_across_files(
    spark, configure, awkward_shop, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_count = export_sorted_change_log(spark, awkward_shop, str(tmp_path)).count()
    files = sorted((tmp_path / "change_log").glob("*.csv"))
    positions = []
    for path in files:
        with path.open(newline="") as csv_file:
            positions += [
                int(record["position"]) for record in csv.DictReader(csv_file)
            ]
    assert len(files) > 1 and positions == list(range(1, row_count + 1))


def test_write_table_never_overwrites_and_staging_dir_is_cleaned_up(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path / "table"))
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path / "table"))
    with staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and str(path).startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists()


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), DATED_SCHEMA, ["key"], "day", period_days=1
        )
        table.replace(
            spark.createDataFrame(
                [(1, "a", MON), (2, "b", TUE), (3, "c", WED), (4, "d", None)],
                DATED_SCHEMA,
            )
        )
        return table

    @staticmethod
    def changes(spark, *rows):
        return spark.createDataFrame(
            rows, f"key int, value string, day date, {EFFECT_COLUMN} string"
        )

    @staticmethod
    def values(df):
        return dict(rows_of(df, "key", "value"))

    def test_write_rewrites_only_partitions_with_updated_or_deleted_rows(
        self, spark, table
    ):
        initial_commit = table.latest()
        changes = [
            (1, "A", WED, REPLACES),
            (4, None, None, DELETES),
            (2, "x", TUE, NOTHING),
            (5, "e", TUE, ADDS),
        ]
        table.write(self.changes(spark, *changes))
        assert self.values(table.read()) == {1: "A", 2: "b", 3: "c", 5: "e"}
        assert self.values(table.read(initial_commit)) == {
            1: "a",
            2: "b",
            3: "c",
            4: "d",
        }
        unchanged_files = set(table.read(initial_commit).inputFiles()) & set(
            table.read().inputFiles()
        )
        assert self.values(spark.read.parquet(*unchanged_files)) == {2: "b", 3: "c"}
        assert "Join" not in get_physical_plan(
            table.read()
        ) and "Exchange" not in get_physical_plan(table.read())

    def test_read_scans_only_requested_partitions(self, spark, table):
        late_monday_df = spark.createDataFrame(
            [(parse_utc("2026-07-06T23:30"),)], "time timestamp"
        )
        reopened = VersionedTable(
            spark, table.root, DATED_SCHEMA, ["key"], "day", period_days=30
        )
        assert self.values(
            reopened.read(periods=reopened.periods_of(late_monday_df, "time"))
        ) == {1: "a"}
        assert (
            len(
                table.read(
                    periods=table.periods_of(late_monday_df, "time", 1800)
                ).inputFiles()
            )
            == 2
        )

    @pytest.mark.parametrize("probe_keys", [2, 100])
    def test_probe_finds_keys_with_special_characters(
        self, spark, tmp_path, monkeypatch, probe_keys
    ):
        monkeypatch.setattr(versioned, "PROBE_KEYS", probe_keys)
        keys = ["", "it's", "back\\", "${env:HOME}", "é\U0001f6d2\n\0", "plain"]
        table = VersionedTable(
            spark, str(tmp_path), DATED_SCHEMA, ["value"], "day", period_days=1
        )
        table.replace(
            spark.createDataFrame(
                [*((0, key, MON) for key in keys), (1, "other", TUE)], DATED_SCHEMA
            )
        )
        lookup_df = spark.createDataFrame(
            [(key,) for key in (*keys, "absent", None)], "value string"
        )
        assert sorted(
            key for [key] in rows_of(table.probe(lookup_df), "value")
        ) == sorted(keys)

    def test_replaying_old_batches_is_idempotent(self, spark, tmp_path):
        log = VersionedTable(spark, str(tmp_path), DATED_SCHEMA, dated_by="day")
        first_batch_df = spark.createDataFrame(
            [(0, "first", MON)], DATED_SCHEMA
        ).coalesce(1)
        log.write(first_batch_df, BatchId("slow", 7))
        for batch_no in range(52):
            log.write(
                spark.sql("SELECT 1 AS key, '' AS value, DATE '2026-08-01' AS day"),
                BatchId("busy", batch_no),
            )
        log.write(first_batch_df, BatchId("slow", 7))
        log.write(first_batch_df, BatchId("busy", 0))
        assert (
            log.read().count() == 53
            and log.read(log.before(BatchId("busy", 0))).count() == 1
        )
        assert max(map(len, log.latest().parts.values())) < log.max_folders
        assert set(log.read(log.find(BatchId("slow", 7))).inputFiles()) < set(
            log.read().inputFiles()
        )
        with pytest.raises(ValueError, match="later batch"):
            log.write(first_batch_df, BatchId("slow", 6))

    def test_superseded_dirs_are_listed_and_each_run_expires_only_its_own(
        self, spark, table
    ):
        later_run = VersionedTable(spark, table.root, DATED_SCHEMA, ["key"], "day")
        for value in "AB":
            later_run.write(self.changes(spark, (1, value, MON, REPLACES)))
        assert len(later_run.superseded()) == 4
        [remaining_dir] = later_run.expire()
        assert (
            self.values(spark.read.parquet(remaining_dir)) == {1: "a"}
            and table.expire() == []
        )
        assert self.values(table.read()) == {1: "B", 2: "b", 3: "c", 4: "d"}

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        value = (
            when(col("id") == 7, raise_error("lost")).otherwise("new").alias("value")
        )
        failing_df = spark.range(8, numPartitions=8).select(
            col("id").alias("key"), value, lit(MON).alias("day")
        )
        with pytest.raises(Exception, match="lost"):
            table.write(failing_df)
        assert self.values(table.read()) == {1: "a", 2: "b", 3: "c", 4: "d"}

    def test_stale_writer_fails_on_commit_conflict(self, spark, table, monkeypatch):
        initial_commit = table.latest()
        VersionedTable(spark, table.root, DATED_SCHEMA, ["key"], "day").write(
            self.changes(spark, (5, "quick", MON, ADDS))
        )
        monkeypatch.setattr(table, "latest", lambda: initial_commit)
        with pytest.raises(FileExistsError):
            table.write(self.changes(spark, (6, "slow", MON, ADDS)))
