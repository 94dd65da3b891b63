"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from tallyhouse.statements import build_statement

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows_of(frame, *columns):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return _to_tuples((frame.select(*columns) if columns else frame).toArrow())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    if len(actual) == len(expected) and all(map(_close, actual, expected)):
        return
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"unexpected: {list(unexpected)[:3]}\nlacking: {list(missing)[:3]}"
    )


def query(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir, sql):
    return _to_tuples(query(data_dir, sql))


def assert_matches_sql(frame, data_dir, statement_name):
    """Assert that a DataFrame matches the result of the named SQL statement, and return the row count."""
    expected = query(data_dir, build_statement(statement_name))
    assert frame.columns == expected.column_names
    assert_same_rows(rows_of(frame), _to_tuples(expected))
    return expected.num_rows


def make_raw_feed(spark, feed, csv_text, batch_date=date(2026, 7, 1)):
    """Build a raw feed DataFrame from headerless CSV lines in arrival order, ignoring extra trailing fields."""
    records = csv.reader(io.StringIO(csv_text.strip("\n")))
    rows = [
        (seq, batch_date, 1, *record[: len(feed.columns)])
        for seq, record in enumerate(records)
    ]
    return spark.createDataFrame(rows, feed.raw_schema)


def get_physical_plan(frame):
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final adaptive plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(scan_df):
    """Run a simple filtered scan and return the number of rows output by the Parquet reader."""
    scan_df.collect()
    return (
        scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def _to_tuples(table):
    def to_python_values(column):
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        micros = column.cast(pa.int64()).to_pylist()
        return [
            None if value is None else EPOCH + timedelta(microseconds=value)
            for value in micros
        ]

    return list(zip(*map(to_python_values, table.columns)))


def _sort_key(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _close(left, right):
    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    return len(left) == len(right) and all(map(values_match, left, right))
