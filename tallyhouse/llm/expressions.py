"""Text and array column expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    trim,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside a lambda."""
    return get(transform(F.array(value), lambda x: body(x)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running totals or maxima of an array of non-negative integers, in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
