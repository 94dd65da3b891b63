"""Build a prefix trie of conversations by hashing blocks of turns.

Conversations with a common prefix can share the computation for those turns, and the trie measures the savings. It is
built without a separate pass per depth and without shuffling any text:

1. Split each conversation into blocks of ``block_turns`` turns and compute the digest of the prefix before each block.
2. Group conversations by these successive digests. Each group is a branch, and branches with the same preceding prefix
   (``stem``) are siblings.
3. Expand a branch without siblings directly into a chain of nodes. Turns within a block are grouped individually only
   where siblings diverge.
4. Assign each node an owner, its member with the smallest ``conv_id``. Every subtree total then becomes a sum over the
   members of the subtree's root, which the same aggregation computes in a second pass.

``with_turns`` joins the texts onto the nodes, storing each shared turn once, and ``expand_conversation_paths``
reconstructs the conversations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import CheckpointFn, scratch, checkpoint_and_cleanup
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import (
    RunningAggregate,
    row_count,
    with_running_aggregates,
    total,
)

BLOCK_TURNS = 4

# A prefix is identified by two independent 64-bit hashes.
_DIGEST_HALVES = ("high", "low")
# Maps each column to the function that aggregates it over a node's members.
_Measures = Mapping[str, Callable[[str], Column]]
_MEMBER_MEASURES: _Measures = {"conv_id": F.min, "n_convs": F.sum, "n_ends": F.sum}
_SUBTREE_MEASURES: _Measures = {
    **_MEMBER_MEASURES,
    "n_leaves": F.sum,
    "reused": F.sum,
    "least_reused": F.min,
}


class Trie(NamedTuple):
    """A prefix trie whose ``nodes`` are keyed by their smallest member ``conv_id`` and ``depth`` (0 for the root).

    Each node has ``parent_conv_id``, its member count ``n_convs``, the number of conversations ending there ``n_ends``,
    ``n_children``, and the ``digest`` and ``n_tokens`` of its last turn. Over a node's subtree, including the node,
    ``n_leaves`` counts the leaves and ``saved_tokens`` counts the tokens saved by processing shared turns only once.

    ``ends`` maps each conversation (``member``) to the ``conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
    tokens: Callable[[Column], Column] = octet_length,
) -> Trie:
    """Build the trie from ``turns`` (``conv_id, turn, role, text``). Turns are equal if their role and text match.

    ``conversations`` may list additional ``conv_id`` values that have no turns and belong only to the root. ``tokens``
    computes the size of a text, in UTF-8 bytes by default. ``block_turns`` never affects the result.

    Turns are ordered by ``turn``, nulls first, with ties broken deterministically by content. A duplicate row counts as
    another turn. A null role or text is treated as empty, and full texts are compared by 128-bit digest. Rows with a
    null ``conv_id`` are dropped and other columns are ignored. Empty input produces no nodes, not even a root.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    with scratch() as checkpoint:
        blocks = checkpoint(
            _with_prefix_digests(
                checkpoint(
                    _blocks(turns, conversations, block_turns, tokens, checkpoint)
                )
            )
        )
        owners = (
            _aggregate_nodes(blocks, _MEMBER_MEASURES)
            .groupBy("conv_id")
            .agg(
                F.min("tokens_before").alias("reused"),
                count_if(col("n_ends") == col("n_convs")).alias("n_leaves"),
            )
        )
        # A conversation reuses the tokens before the first node it owns, or all of its tokens if it owns none.
        reused = coalesce("reused", "all_tokens")
        blocks_with_reuse = lookup(blocks, owners, ["conv_id"]).withColumns(
            {"reused": reused, "least_reused": reused}
        )
        nodes = checkpoint(
            _aggregate_nodes(
                blocks_with_reuse.fillna(0, ["n_leaves"]), _SUBTREE_MEASURES
            )
        )
        terminals = blocks.filter(col("n_ends") == 1).select(
            col("conv_id").alias("member"), col("path").alias("node")
        )
        ends = lookup(
            terminals, nodes.select("node", "conv_id", "depth"), ["node"], "inner"
        ).drop("node")
        return Trie(
            checkpoint_and_cleanup(_join_parents_and_children(nodes)),
            checkpoint_and_cleanup(ends),
        )


def with_turns(trie: Trie, turns: DataFrame) -> Trie:
    """Add or replace the ``role`` and ``text`` of each node's last turn, using the ``turns`` the trie was built from.

    Both columns are null only at the root.
    """
    distinct_turns = turns.select(*_content()).dropDuplicates(["digest"])
    return Trie(
        lookup(trie.nodes.drop("role", "text"), distinct_turns, ["digest"]), trie.ends
    )


def expand_conversation_paths(trie: Trie) -> DataFrame:
    """Return one row per conversation (``member``) and non-root node on its path; ``depth`` is the turn number.

    Nodes with the same owner form a chain whose parent node has an earlier owner. A conversation's path is a sequence
    of such chains, resolved by pointer jumping, so the number of passes is logarithmic in its number of forks.
    """
    with scratch() as checkpoint:
        head = F.min(struct("depth", "parent_conv_id"))
        chains = trie.nodes.groupBy("conv_id").agg(
            head["depth"].alias("first"), head["parent_conv_id"].alias("above")
        )
        chains, paths = checkpoint(chains), trie.ends.select(
            "member", "conv_id", "depth"
        )
        jumps = chains.dropna().select(
            "conv_id", "above", (col("first") - 1).alias("fork")
        )
        while not jumps.isEmpty():
            paths = checkpoint(
                paths.union(
                    lookup(paths, jumps, ["conv_id"], "inner").select(
                        "member", "above", "fork"
                    )
                )
            )
            two_hops = lookup(
                jumps.selectExpr("conv_id AS start", "above AS conv_id"),
                jumps,
                ["conv_id"],
                "inner",
            )
            jumps = checkpoint(two_hops.selectExpr("start AS conv_id", "above", "fork"))
        path_nodes = lookup(paths, chains, ["conv_id"], "inner").withColumn(
            "depth", explode(sequence("first", "depth"))
        )
        path_nodes = checkpoint_and_cleanup(
            path_nodes.filter("depth > 0").select("member", "conv_id", "depth")
        )
    return lookup(path_nodes, trie.nodes, ["conv_id", "depth"], "inner")


def _content() -> tuple[Column, Column, Column]:
    """Return a turn's ``role`` and ``text``, with nulls replaced by empty strings, and their combined ``digest``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(md5(concat_ws(":", length(role), role, text)))
    return role.alias("role"), text.alias("text"), digest.alias("digest")


def _blocks(
    turns: DataFrame,
    conversations: DataFrame | None,
    block_turns: int,
    tokens: Callable[[Column], Column],
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Split each conversation into blocks of ``depth, digest, tokens``. Block 0 holds the root as an empty turn."""
    _, text, digest = _content()
    conv_id = col("conv_id").cast("long")
    token_count = tokens(text).cast("long").alias("tokens")
    hashed = checkpoint(
        turns.filter(conv_id.isNotNull()).select(conv_id, "turn", digest, token_count)
    )
    numbered = with_running_aggregates(
        hashed, ["conv_id"], ["turn", "digest"], before={"earlier": row_count()}
    )

    turn = struct((col("earlier") + 1).alias("depth"), "digest", "tokens")
    blocks = numbered.groupBy(
        "conv_id", (floor(col("earlier") / block_turns) + 1).alias("block")
    ).agg(
        sort_array(collect_list(turn)).alias("turns"), F.sum("tokens").alias("tokens")
    )
    conv_ids = hashed.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
    root = struct(
        lit(0).alias("depth"), lit(b"").alias("digest"), lit(0).alias("tokens")
    )
    return blocks.union(
        conv_ids.distinct().select("conv_id", lit(0), array(root), lit(0))
    )


def _with_prefix_digests(blocks: DataFrame) -> DataFrame:
    """Add the digests of the prefix before each block (``stem``) and the prefix including it (``path``)."""
    digests = {
        half: RunningAggregate(
            _hash(col("turns"), half),
            bit_xor,
            lambda a, b: coalesce(a.bitwiseXOR(b), a, b),
            0,
        )
        for half in _DIGEST_HALVES
    }
    scanned = with_running_aggregates(
        blocks,
        ["conv_id"],
        ["block"],
        before={**digests, "tokens_before": total(col("tokens"))},
        after={"later_blocks": row_count(), "tokens_after": total(col("tokens"))},
    )
    return scanned.withColumn("stem", struct(*_DIGEST_HALVES)).select(
        "conv_id",
        "stem",
        _extend_prefix_digest(col("turns")).alias("path"),
        "turns",
        "tokens_before",
        (col("tokens_before") + col("tokens") + col("tokens_after")).alias(
            "all_tokens"
        ),
        lit(1).alias("n_convs"),
        (col("later_blocks") == 0).cast("int").alias("n_ends"),
    )


def _hash(turns: Column, salt: str) -> Column:
    # Including the depths lets the block hashes of a prefix be combined in any order.
    return xxhash64(lit(salt), turns["depth"], turns["digest"])


def _extend_prefix_digest(turns: Column) -> Column:
    """Return the digest of the row's ``stem`` extended by the given turns from its block."""
    return struct(
        *(
            col("stem")[half].bitwiseXOR(_hash(turns, half)).alias(half)
            for half in _DIGEST_HALVES
        )
    )


def _aggregate_nodes(blocks: DataFrame, measures: _Measures) -> DataFrame:
    """Return one row per node, with its ``node`` and ``parent`` digests and the measures aggregated over its members."""
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    branches = blocks.groupBy("stem", "path", "turns", "tokens_before").agg(*agg_exprs)
    forks = (
        branches.groupBy("stem")
        .agg((count("*") > 1).alias("diverges"))
        .filter("diverges")
    )

    pos = col("at")
    turn = col("turn")
    preceding_turns = F.slice("turns", 1, col("at"))
    node_columns = {
        "node": _extend_prefix_digest(F.slice("turns", 1, pos + 1)),
        "parent": when(pos > 0, _extend_prefix_digest(preceding_turns)).otherwise(
            col("stem")
        ),
        "depth": turn["depth"],
        "digest": turn["digest"],
        "n_tokens": turn["tokens"],
        "tokens_before": aggregate(
            preceding_turns["tokens"],
            col("tokens_before"),
            lambda acc, size: acc + size,
        ),
    }
    exploded = (
        lookup(branches, forks, ["stem"])
        .select("*", posexplode("turns").alias("at", "turn"))
        .withColumns(
            {
                **node_columns,
                "n_ends": when(pos == F.size("turns") - 1, col("n_ends")).otherwise(0),
            }
        )
    )
    chains = exploded.filter(col("diverges").isNull()).select(*node_columns, *measures)
    return chains.unionByName(
        exploded.filter("diverges").groupBy(*node_columns).agg(*agg_exprs)
    )


def _join_parents_and_children(nodes: DataFrame) -> DataFrame:
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = nodes.filter(col("n_ends") < col("n_convs")).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    # Exclude the owner, which reuses the fewest tokens, then subtract the prefix the others reuse before this node.
    saved_tokens = (
        col("reused")
        - col("least_reused")
        - (col("n_convs") - 1) * col("tokens_before")
    )
    return lookup(nodes.join(child_counts, "node", "left"), parents, ["parent"]).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_ends",
        coalesce("n_children", lit(0)).alias("n_children"),
        "n_leaves",
        "digest",
        "n_tokens",
        saved_tokens.alias("saved_tokens"),
    )
