"""UTC date and duration expressions, computed from epoch values to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    explode,
    floor,
    lit,
    month,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def timestamp_ntz_to_utc(col_name: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC. A plain cast would apply the session time zone."""
    return concat(col(col_name).cast("string"), lit("Z")).cast("timestamp")


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def month_number(day: Column | str) -> Column:
    """Return a month index that is consecutive across years."""
    return year(day) * 12 + month(day)


def end_of_day(day: Column | str) -> Column:
    """Return midnight UTC at the start of the next day."""
    return timestamp_seconds((unix_date(day).cast("bigint") + 1) * SECONDS_PER_DAY)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if either is null."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return explode(transform(epoch_days, date_from_unix_date))
