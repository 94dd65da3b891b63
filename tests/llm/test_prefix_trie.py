"""Tests that the trie built from block digests matches turn-by-turn insertion. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.digests import compute_member_digests
from tallyhouse.llm.prefix_trie import build_trie, expand_conversation_paths, with_turns
from tallyhouse.llm.queries import build_trie_report
from tallyhouse.operators.ordered import MAX_UNSPLIT_ROWS_SETTING
from tests.support import assert_same_rows, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_reference_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    for node, conv_ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        yield (
            min(conv_ids),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(conv_ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            hash_ids(
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            ),
        )


def generate_branching_conversations(seed, size=90):
    """Generate conversations that copy, truncate or branch from each other, including one long and some empty ones."""
    rng = random.Random(seed)
    turn_pool = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
        ("user", "é\U0001f6d2"),
        ("tool", "x" * 999),
    ]
    chats = [rng.choices(turn_pool, k=150)]
    while len(chats) < size:
        chats.append(
            rng.choice(chats)[: rng.randrange(14)]
            + rng.choices(turn_pool, k=rng.choice([0, 0, 1, 5]))
        )
    return dict(zip(rng.sample(range(-200_000, 200_000), size), chats))


@pytest.mark.parametrize("block_turns", [1, 7])
def test_trie_matches_reference_for_any_block_size_when_long_conversations_are_split(
    spark, configure, block_turns
):
    configure({MAX_UNSPLIT_ROWS_SETTING: 10})
    chats = {
        conv_id: turns
        for conv_id, turns in generate_branching_conversations(block_turns).items()
        if turns
    }
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    nodes, ends = build_trie(
        spark.createDataFrame(rows, TURN_SCHEMA), block_turns=block_turns
    )
    assert_same_rows(
        rows_of(nodes.drop("n_ends", "n_tokens", "digest")),
        [node[:-1] for node in build_reference_trie(chats)],
    )
    min_ids = {
        conv_id: min(other for other in chats if chats[other][: len(turns)] == turns)
        for conv_id, turns in chats.items()
    }
    assert_same_rows(
        rows_of(ends),
        [(conv_id, min_ids[conv_id], len(turns)) for conv_id, turns in chats.items()],
    )


def test_report_counts_empty_conversations_at_root(spark):
    chats = generate_branching_conversations(3) | {999_999: []}
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in [*chats, None]], "conv_id long"
    )
    assert_same_rows(
        rows_of(build_trie_report(spark.createDataFrame(rows, TURN_SCHEMA), ids)),
        list(build_reference_trie(chats)),
    )


def test_shared_prefixes_are_deduplicated_and_expand_to_original_conversations(spark):
    # Each conversation branches from the previous one, so the last one's path includes a chain from each of the others.
    nested_branches = {
        300_000 + size: [("user", "go on")] * size + [("user", "stop")]
        for size in range(12)
    }
    chats = generate_branching_conversations(5) | nested_branches
    rows = [
        (conv_id, depth, *turn)
        for conv_id, turns in chats.items()
        for depth, turn in enumerate(turns, 1)
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).replace("", None)
    trie = with_turns(build_trie(turns_df), turns_df)
    prefixes = {
        tuple(turns[:depth])
        for turns in chats.values()
        for depth in range(1, len(turns) + 1)
    }
    assert_same_rows(
        rows_of(trie.nodes, "role", "text"),
        [(None, None), *(prefix[-1] for prefix in prefixes)],
    )
    assert_same_rows(
        rows_of(expand_conversation_paths(trie), "member", "depth", "role", "text"),
        rows,
    )


def test_nulls_ties_duplicate_rows_and_column_name_collisions(spark):
    long_text = "y" * 2_000_000
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (1, 5, "user", long_text + "1"),
        ],
        *[
            (2, -7, "", ""),
            (2, 4, "user", "b"),
            (2, 4, "user", "a"),
            (2, 5, "user", long_text + "2"),
        ],
        *[(3, 0, "", None), (3, 0, "", None), (None, 0, "user", "nobody")],
    ]
    colliding_columns = {
        name: lit("mine") for name in ("depth", "digest", "tokens", "earlier", "a.b")
    }
    nodes = build_trie(
        spark.createDataFrame(rows, TURN_SCHEMA).withColumns(colliding_columns)
    ).nodes
    assert sorted(
        rows_of(
            nodes, "conv_id", "depth", "n_convs", "n_ends", "n_leaves", "saved_tokens"
        )
    ) == [
        *[
            (1, 0, 3, 0, 3, 2),
            (1, 1, 3, 0, 3, 2),
            (1, 2, 2, 0, 2, 2),
            (1, 3, 2, 0, 2, 1),
            (1, 4, 1, 1, 1, 0),
        ],
        *[(2, 4, 1, 1, 1, 0), (3, 2, 1, 1, 1, 0)],
    ]


def test_empty_input(spark):
    assert build_trie_report(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


def test_member_digest_hashes_large_group_in_id_order(spark):
    members = spark.range(-150_000, 150_000).select(
        (col("id") % 1000 == 0).cast("long").alias("group"), "id"
    )
    small_group_ids = set(range(-150_000, 150_000, 1000))
    expected = [
        (0, hash_ids(set(range(-150_000, 150_000)) - small_group_ids)),
        (1, hash_ids(small_group_ids)),
    ]
    assert sorted(rows_of(compute_member_digests(members, ["group"], "id"))) == expected
