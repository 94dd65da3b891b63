"""Compare CSV file jobs with a character-by-character reference parser. Malformed files are synthetic."""

import random
import re
from datetime import date

import pyarrow as pa
import pytest
from tallyhouse.feeds import CUSTOMERS, FEEDS, ORDERS
from tallyhouse.plans.clean import clean_and_report, daily_sales
from tallyhouse.sources import csv_ranges
from tests.support import query_rows

CUSTOMER_HEADER, ORDER_HEADER = (
    ",".join(feed.columns) + "\n" for feed in (CUSTOMERS, ORDERS)
)
OUTCOMES = ("raw", "damaged", "dropped", "rejected", "clean")


def parse_csv_records(content):
    """Yield each record's raw text, its fields, and whether all its quotes are closed."""
    content, pos = content.removeprefix("\ufeff"), 0
    while pos < len(content):
        start = pos
        fields = [""]
        in_quotes = False
        at_field_start = True
        while pos < len(content) and (in_quotes or content[pos] not in "\r\n"):
            char, pos = content[pos], pos + 1
            if in_quotes and char == '"' and content[pos : pos + 1] == '"':
                fields[-1], pos = fields[-1] + '"', pos + 1
            elif char == '"' and (in_quotes or at_field_start):
                in_quotes = not in_quotes
            elif char == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += char
            at_field_start = char == "," and not in_quotes
        if content[start:pos].strip(" \t"):
            yield content[start:pos], fields, not in_quotes
        pos += 1


def is_feed_file(feed, file_name):
    return re.fullmatch(rf"{feed.name}(-[0-9]{{1,9}})?\.csv", file_name)


def parse_feed_records(files, feed):
    """Yield each record's origin, string values, parse error and raw text (if malformed), in arrival order."""
    latest_files = {
        (folder, file_name): content for _, folder, file_name, content in sorted(files)
    }
    for (folder, file_name), content in sorted(latest_files.items()):
        records = (
            list(parse_csv_records(content)) if is_feed_file(feed, file_name) else []
        )
        header = records.pop(0)[1] if records and records[0][2] else []
        for record_no, (raw_text, fields, quotes_closed) in enumerate(records, start=1):
            parse_error = (
                (not quotes_closed and "unclosed_quote")
                or (not set(feed.columns) <= set(header) and "missing_column")
                or (len(fields) > len(header) and "too_many_fields")
                or None
            )
            fields_by_name = dict(reversed(list(zip(header, fields))))
            values = [
                None if parse_error else fields_by_name.get(column) or None
                for column in feed.columns
            ]
            yield folder, file_name, record_no, *values, parse_error, parse_error and raw_text


def read_in_ranges(path, range_size):
    """Run the reader's survey, resolve and parse stages in-process, as a single task would."""
    uri, size = path.as_uri(), path.stat().st_size
    ranges = [
        {"uri": uri, "size": size, "start": pos, "end": min(pos + range_size, size)}
        for pos in range(0, size, range_size)
    ]
    splits = csv_ranges.resolve(
        csv_ranges.survey([pa.RecordBatch.from_pylist(ranges[::-1])])
    )
    rows = (
        row
        for batch in csv_ranges.parse(CUSTOMERS.columns, [], splits)
        for row in batch.to_pylist()
    )
    return [
        (row["record_no"], *row["fields"].values(), row["damage"], row["raw_text"])
        for row in rows
    ]


def test_records_are_independent_of_split_boundaries(tmp_path):
    rng = random.Random(2)
    path = tmp_path / "customers.csv"
    for _ in range(300):
        prefix = rng.choice(
            [CUSTOMER_HEADER, '\ufeff\n"a\nb",' + CUSTOMER_HEADER, "\ufeff"]
        )
        content = prefix + "".join(
            rng.choices(['"', '"', ",", "\n", "\r", " ", "é"], k=rng.randrange(30))
        )
        path.write_bytes(content.encode())
        expected = [
            row[2:]
            for row in parse_feed_records([(0, 0, path.name, content)], CUSTOMERS)
        ]
        assert all(
            read_in_ranges(path, range_size) == expected
            for range_size in (1, 2, 7, 1000)
        )


def test_oversized_record_error_includes_file_name(tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "open.csv").write_text(CUSTOMER_HEADER + '1,"' + "never closed\n" * 100)
    with pytest.raises(ValueError, match="open.csv has a record of about 1000 bytes"):
        read_in_ranges(tmp_path / "open.csv", 100)


@pytest.fixture(scope="module")
def generated(tables):
    data_dir = str(tables / "sf0.01")
    files = query_rows(
        data_dir, "SELECT file_id, folder_id, file_name, content FROM landing_files"
    )
    return data_dir, {feed: list(parse_feed_records(files, feed)) for feed in FEEDS}
