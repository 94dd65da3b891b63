"""Test that scan predicates match every key in a batch with few false positives."""

from datetime import date
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.session import create_small_df
from tallyhouse.sources.scan_filters import (
    MAX_BLOCKS,
    coalesce_ranges,
    build_covering_predicates,
)
from tallyhouse.sources.versioned import PROBE_KEYS, VersionedTable
from tests.support import rows_of, count_scanned_rows

KEY_CASES = {
    "one": [7],
    "repeated": [7, 7, 7, 900, 901, 901],
    "extremes": [-(2**63), -(2**63) + 1, -(2**63) + 5, -1, 0, 2**63 - 1],
    "more stretches than ranges": [
        block * block * 1000 + offset for block in range(40) for offset in (0, 3, 9)
    ],
    "more blocks than are listed": list(range(0, 1000 * (MAX_BLOCKS + 9), 1000)),
    "hashes": [n << 40 for n in range(MAX_BLOCKS + 9)],
    "texts": ["a", "b"],
}


@given(st.sets(st.integers(-30, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_coalesce_ranges_returns_minimal_cover(values, max_ranges):
    sorted_values = sorted(values)
    ranges = coalesce_ranges(((value, value) for value in values), max_ranges)
    covered = [value for first, last in ranges for value in range(first, last + 1)]
    candidate_splits = combinations(
        range(1, len(sorted_values)), min(max_ranges, len(sorted_values)) - 1
    )
    cover_sizes = (
        sum(
            sorted_values[b - 1] - sorted_values[a] + 1
            for a, b in pairwise([0, *splits, len(sorted_values)])
        )
        for splits in candidate_splits
    )
    assert (
        len(ranges) <= max_ranges
        and values <= set(covered)
        and len(covered) == min(cover_sizes)
    )


@pytest.mark.parametrize("name", KEY_CASES)
def test_each_key_matches_exactly_one_predicate(spark, name):
    keys_df = create_small_df(spark, key=KEY_CASES[name])
    assert {
        sum(matches)
        for matches in rows_of(keys_df.selectExpr(*build_covering_predicates(keys_df)))
    } == {1}


def test_empty_key_set_matches_no_rows(spark):
    assert set(build_covering_predicates(spark.range(0))) == {"false"}


def test_large_batch_scans_only_row_groups_for_dense_ranges_and_isolated_keys(
    spark, configure, tmp_path
):
    rows_per_file = 2_500
    configure({"spark.sql.files.maxRecordsPerFile": rows_per_file})
    stored_df = spark.range(0, 200_000, 2).withColumn("day", lit(date(2026, 7, 1)))
    table = VersionedTable(spark, str(tmp_path), stored_df.schema, ["id"], "day")
    table.replace(stored_df)

    recent_ids = range(190_000, 210_000)
    old_ids = [20_000, 90_000]
    missing_ids = [*range(1, 190_000, 1000), 2**60]
    batch_df = create_small_df(spark, id=[*recent_ids, *old_ids, *missing_ids])
    assert len(recent_ids) > PROBE_KEYS
    assert [
        count_scanned_rows(table.read().filter(predicate))
        for predicate in build_covering_predicates(batch_df)
    ] == [2 * rows_per_file] * 2
    assert sorted(
        key for [key] in rows_of(table.probe(batch_df, key_only=True), "id")
    ) == [*old_ids, *recent_ids[:10_000:2]]
    assert table.probe(batch_df).count() == 4 * rows_per_file
