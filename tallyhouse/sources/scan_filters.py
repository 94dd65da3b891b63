"""Pushdown predicates that let Parquet skip row groups that can't contain a batch's keys.

Individual values are checked against a row group's Bloom filter, and ranges against its min/max statistics. Predicates
are SQL strings, since building Column expressions would take one JVM call per value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import IntegralType

# Keep this small, since every scanned row is tested against every range.
MAX_RANGES = 16
# Keys are grouped into at most MAX_BLOCKS blocks, using the smallest bit shift that stays within that limit.
MAX_BLOCKS, _BLOCK_BITS = 2048, (8, 20, 32)
# At this false positive rate, looking up a few thousand keys reads few unnecessary row groups.
# A filter takes five to ten bytes per row.
_BLOOM_ERROR_RATE, _ROW_GROUP_ROWS = 1e-6, 200_000

# Inclusive lower and upper bounds.
Range = tuple[int, int]


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet options for a Bloom filter per row group, using the smallest of nine sizes that fits its keys."""
    return {
        "parquet.block.row.count.limit": str(_ROW_GROUP_ROWS),
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(_BLOOM_ERROR_RATE),
        f"parquet.bloom.filter.candidates.number#{column}": "9",
    }


def build_in_predicate(key: str, values: Sequence[int | str]) -> str:
    """Build a SQL ``IN`` predicate on the ``key`` column, or ``false`` if ``values`` is empty."""

    def to_sql_literal(value: int | str) -> str:
        if isinstance(value, int):
            return str(value)
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w .:-]*", value)
            else f"string(X'{value.encode().hex()}')"
        )

    return (
        f"`{key}` IN ({', '.join(map(to_sql_literal, values))})" if values else "false"
    )


def build_covering_predicates(keys: DataFrame) -> list[str]:
    """Build mutually exclusive predicates that together match every value in ``keys``, regardless of its size.

    ``keys`` must have a single column with no nulls.

    Shops assign sequential IDs, so a batch is usually a few dense ranges plus some outliers. The ranges become a range
    predicate and the outliers an ``IN`` list. Each needs its own scan: Parquet applies statistics and Bloom filters
    separately, and neither could rule out the other's half of an ``OR``. String and hash keys fall back to a full scan.
    """
    [field] = keys.schema
    blocks = (
        _blocks(keys, field.name) if isinstance(field.dataType, IntegralType) else None
    )
    if blocks is None:
        return ["true"]
    dense_ranges = coalesce_ranges(
        (low, high) for low, high, count in blocks if count > 2 and low < high
    )
    bounds = {bound for low, high, _ in blocks for bound in (low, high)}
    outliers = sorted(
        bound
        for bound in bounds
        if not any(low <= bound <= high for low, high in dense_ranges)
    )
    range_predicate = " OR ".join(
        f"`{field.name}` >= {low} AND `{field.name}` <= {high}"
        for low, high in dense_ranges
    )
    return [range_predicate or "false", build_in_predicate(field.name, outliers)]


def coalesce_ranges(ranges: Iterable[Range], limit: int = MAX_RANGES) -> list[Range]:
    """Merge disjoint ranges into at most ``limit`` ranges, covering as few extra values as possible."""
    sorted_ranges = sorted(ranges)
    gaps = (
        (right[0] - left[1], i)
        for i, (left, right) in enumerate(pairwise(sorted_ranges), 1)
    )
    split_indices = sorted(
        {
            0,
            len(sorted_ranges),
            *(i for width, i in nlargest(limit - 1, gaps) if width > 1),
        }
    )
    return [
        (sorted_ranges[start][0], sorted_ranges[end - 1][1])
        for start, end in pairwise(split_indices)
    ]


def _blocks(keys: DataFrame, key: str) -> list[tuple[int, int, int]] | None:
    """Return the min key, max key and row count of each block, or None if the keys span too many blocks."""
    for bits in _BLOCK_BITS:
        blocks = keys.groupBy(shiftright(col(key).cast("long"), bits)).agg(
            F.min(key), F.max(key), F.count("*")
        )
        if len(block_stats := blocks.limit(MAX_BLOCKS + 1).collect()) <= MAX_BLOCKS:
            return [block[1:] for block in block_stats]
    return None
