"""Compare generic operators with brute-force results on skewed data, where one key has a third of the rows."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, md5, when

from tallyhouse.operators.checks import TableChecks, count_violations
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import keep_last
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import (
    MAX_UNSPLIT_ROWS_SETTING,
    OrderedSlices,
    largest,
    row_count,
    with_running_aggregates,
    smallest,
    total,
)
from tallyhouse.operators.quantiles import (
    after_half,
    quantile_position,
    get_values_at_positions,
)
from tallyhouse.operators.upsert import apply_upsert, plan_upsert, require_unique_key
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture(scope="module")
def skewed():
    """Return skewed (key, time, id, value) rows. Null is also a hot key, and many rows tie on time."""
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 15 + [f"cold {n}" for n in range(25)]
    return [
        (
            rng.choice(keys),
            rng.choice([5, 5, 5, None, 1, 9]),
            n,
            rng.choice([None, *range(-9, 60)]),
        )
        for n in range(1500)
    ]


@pytest.fixture
def skewed_frame(spark, configure, skewed):
    configure({MAX_UNSPLIT_ROWS_SETTING: 20})
    return spark.createDataFrame(skewed, "key string, time int, id int, value int")


def group_rows_by_key(rows, key_func):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        groups[key_func(row)].append(row)
    return groups


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_brute_force(skewed, skewed_frame, keys):
    value_col = col("value")
    result_df = with_running_aggregates(
        skewed_frame,
        keys,
        ["time", "id"],
        before={
            "position": row_count(),
            "sum": total(value_col),
            "most": largest(value_col),
        },
        after={"least": smallest(value_col)},
    )
    expected = []
    for group in group_rows_by_key(
        skewed, lambda row: row[0] if keys else None
    ).values():
        for i, row in enumerate(group):
            preceding, following = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (group[:i], group[i + 1 :])
            )
            expected.append(
                (
                    *row,
                    i,
                    sum(preceding),
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    assert_same_rows(rows_of(result_df), expected)


def test_hot_keys_are_split_into_small_slices(skewed, skewed_frame):
    result_df = OrderedSlices.of(skewed_frame, ["key"], ["time", "id"]).scan(
        skewed_frame, before={"position": row_count()}
    )
    assert (
        max(
            size
            for (size,) in rows_of(result_df.groupBy("key", "_slice").count(), "count")
        )
        < len(skewed) / 12
    )


def test_slice_lookup_is_logarithmic_in_boundary_count(spark, configure):
    configure({MAX_UNSPLIT_ROWS_SETTING: 20, "spark.sql.shuffle.partitions": 1000})
    df = spark.range(50_000)
    slices = OrderedSlices.of(df, [], ["id"])
    assert slices.cut_count > 2000
    result_df = slices.scan(df, before={"position": row_count()})
    assert (
        get_physical_plan(result_df).count("CASE WHEN")
        <= 3 * slices.cut_count.bit_length()
    )
    assert result_df.filter("position != id").isEmpty()


def test_values_at_positions_match_full_sort(skewed, skewed_frame):
    positions = {
        "q1": quantile_position(1, 4),
        "upper_middle": after_half,
        "last": quantile_position(1, 1),
    }
    expected = []
    for key, group in group_rows_by_key(skewed, lambda row: row[0]).items():
        values = sorted(row[3] for row in group if row[3] is not None)
        expected.append(
            (
                key,
                values[math.ceil(len(values) / 4) - 1],
                values[len(values) // 2],
                values[-1],
            )
        )
    assert_same_rows(
        rows_of(get_values_at_positions(skewed_frame, ["key"], "value", positions)),
        expected,
    )


def test_keep_last_partially_deduplicates_before_shuffle(skewed, skewed_frame):
    deduplicated_df = keep_last(skewed_frame, ["key"], ["time", "id"])
    assert_same_rows(
        rows_of(deduplicated_df),
        [group[-1] for group in group_rows_by_key(skewed, lambda row: row[0]).values()],
    )
    assert "1, Partial" in get_physical_plan(deduplicated_df)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert dict(rows_of(lookup(df, lookup_df, ["key"]))) == {
        1: "one",
        2: None,
        None: None,
    }
    assert dict(rows_of(lookup(df, lookup_df, ["key"], match_nulls=True))) == {
        1: "one",
        2: None,
        None: "none",
    }


def test_lookup_against_aggregation_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        join_key, md5(col("id").cast("string")).alias("text")
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(2000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(5001, 6000)),
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in rows_of(
        connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y")
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-7},
        {-1, -2},
        set(range(5000, 6000)),
        set(chain),
    ]


@pytest.mark.parametrize("version", ["version", None])
def test_multi_batch_upsert_matches_sequential_upserts(spark, version):
    rng = random.Random(11)
    target_rows = [
        (key, *map(rng.choice, ([None, 2, 4], [None, "old"], [None, 0])))
        for key in range(15)
    ]
    batch_rows = [
        (key, rng.randrange(7), rng.choice([None, f"value {step}"]), step, step)
        for step in range(1, 6)
        for key in rng.sample(range(30), 14)
    ]
    expected_table = {row[0]: row for row in target_rows}
    expected_actions = []
    for key, new_version, value, since, step in batch_rows:
        existing = expected_table.get(key)
        if existing and version and (existing[1] is None or new_version <= existing[1]):
            expected_actions.append((key, step, "kept_stored", None))
        else:
            expected_actions.append(
                (
                    key,
                    step,
                    "updated" if existing else "inserted",
                    existing and existing[2],
                )
            )
            expected_table[key] = (
                key,
                new_version,
                value,
                existing[3] if existing else since,
            )

    schema = "key int, version int, value string, since int"
    target_df = spark.createDataFrame(target_rows, schema)
    batch_df = spark.createDataFrame(batch_rows, f"{schema}, step int")
    plan_df = plan_upsert(
        target_df,
        batch_df,
        "key",
        version=version,
        keep=["since"],
        remember=["value"],
        step="step",
    )
    assert_same_rows(
        rows_of(plan_df, "key", "step", "action", "previous_value"), expected_actions
    )
    assert_same_rows(
        rows_of(apply_upsert(target_df, plan_df, "key")), expected_table.values()
    )


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_null_and_duplicate_keys_are_rejected(spark, keys):
    batch_df = spark.createDataFrame([(key,) for key in keys], "key int")
    with pytest.raises(Exception, match="null or repeated key"):
        plan_upsert(batch_df.limit(0), batch_df, "key").collect()
    with pytest.raises(ValueError, match="null or repeated key"):
        require_unique_key(batch_df, "key", "the table")


def test_table_checks_count_all_violations(spark):
    parents_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    rows = [("a", 1, 5), ("b", 3, -1), ("b", 3, None), (None, None, -2)]
    children_df = spark.createDataFrame(rows, "id string, up int, n int")
    violations_df = count_violations(
        [
            TableChecks("parents", parents_df, "id"),
            TableChecks(
                "children",
                children_df,
                "id",
                {"negative": col("n") < 0},
                {"orphan": ("up", "parents")},
            ),
        ]
    )
    assert sorted(rows_of(violations_df)) == [
        ("children", "bad_key", 3),
        ("children", "negative", 2),
        ("children", "orphan", 2),
        ("parents", "bad_key", 3),
    ]
