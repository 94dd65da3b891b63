"""Parsers that convert raw strings to typed values.

Bad input never fails a job: missing and malformed values both parse to null. Results do not depend
on other rows, the session time zone or ANSI mode. Parsers try a fast path for the most common
format first, so only the remaining values incur the cost of stripping and the general pattern.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    upper,
    when,
)

# Tokens that source systems use for missing values. Matched exactly, before whitespace is stripped.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace and the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ZERO_PATTERN = rf"^(?={_NUMBER_PATTERN})[+-]?[0.]++(?:[eE]|\z)"
_AT_MOST_19_SIGNIFICANT_DIGITS = (
    rf"^(?={_NUMBER_PATTERN})[+-]?[0.]*+(?:\.?\d){{1,19}}+[0.]*+(?:[eE]|\z)"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d)(?::(\d\d(?:\.\d{1,6})?))?(?:Z|([+-]\d\d:\d\d))?)?\z"
)


def is_missing(raw: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether a value is null or a missing-value token, as opposed to malformed."""
    return coalesce(raw.isin(*tokens), lit(True))


def null_if_missing(raw: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~raw.isin(*tokens), raw)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM) from file content, if present."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def is_malformed(raw: Column, parsed: Column) -> Column:
    """Check whether a value is present but failed to parse. Whitespace-only text is malformed, not missing."""
    return parsed.isNull() & ~is_missing(raw)


def is_blank(raw: Column) -> Column:
    """Check whether a value is non-empty and contains only whitespace."""
    return raw.rlike(f"^[{WHITESPACE}]++\\z")


def strip(raw: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return btrim(raw, lit(WHITESPACE))


def parse_text(raw: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Strip text, preserving case. Whitespace-only text becomes ``''``."""
    return when(
        ~raw.isin(*tokens), when(raw.rlike(r"^[!-~]++\z"), raw).otherwise(strip(raw))
    )


def parse_upper(raw: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Strip and uppercase text, such as country and currency codes."""
    return upper(parse_text(raw, tokens))


def parse_lower(raw: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Strip and lowercase text, such as emails and categories."""
    return lower(parse_text(raw, tokens))


def parse_flag(raw: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case."""
    text = strip(raw)
    return when(text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast("boolean"))


def parse_number(raw: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent; ``12,50`` and ``inf`` become null."""
    text = strip(raw)
    value = text.try_cast("double")
    return when(raw.rlike(r"^\d{1,18}+(?:\.\d++)?\z"), raw.cast("double")).when(
        text.rlike(f"^{_NUMBER_PATTERN}") & (F.abs(value) < math.inf), value
    )


def parse_id(raw: Column) -> Column:
    """Parse a number exactly representable as a 64-bit integer, such as ``007``, ``7.0`` or ``1e3``.

    Such a number has at most 19 significant digits, so a decimal holds it without rounding.
    The range is checked as a double first so that extreme exponents never reach the decimal cast.
    """
    text = strip(raw)
    decimal_value = text.try_cast("decimal(38,19)")
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    is_integer = (
        text.rlike(_AT_MOST_19_SIGNIFICANT_DIGITS) & in_range & (decimal_value % 1 == 0)
    )
    return (
        when(raw.rlike(r"^\d{1,18}\z"), raw.cast("bigint"))
        .when(is_integer, decimal_value.try_cast("bigint"))
        .when(text.rlike(_ZERO_PATTERN), lit(0).cast("bigint"))
    )


def parse_instant(raw: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date with optional time and offset as a timestamp, defaulting to UTC.

    ``formats`` are fallback Spark datetime patterns, tried in order and interpreted as UTC.
    """
    text = strip(raw)
    # Spark's cast needs a date, time and offset, so fill in defaults for missing parts.
    normalised = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1T$2:$3|$4")
    for empty_part, default in (("T:", "T00:00:"), (":|", ":00|")):
        normalised = replace(normalised, lit(empty_part), lit(default))
    normalised = replace(normalised, lit("|"), lit("UTC"))
    timestamp = when(
        raw.rlike(r"^[12]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\+00:00|Z)?\z"),
        _as_utc(substring(raw, 1, 19).try_cast("timestamp_ntz")),
    ).when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalised.try_cast("timestamp"))
    if not formats:
        return timestamp
    utc_text = concat(text, lit(" Z"))
    return coalesce(
        timestamp, *(try_to_timestamp(utc_text, lit(f"{fmt} X")) for fmt in formats)
    )


def _as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a whole-second ``timestamp_ntz`` as UTC. A plain cast would apply the session time zone."""
    since_epoch = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("bigint"))
