"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.parquet import stage


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, component`` for every node in the edge list; a component's ID is one of its nodes.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. That shrinks
    the graph by a constant factor, so even a long chain takes O(log n) iterations. A high-degree node
    costs one partially aggregated minimum, and each iteration is staged to shared storage.
    """
    edges = edge_list.select(col(src_col).alias("a"), col(dst_col).alias("b"))
    merge_maps: list[DataFrame] = []
    for seed in count():
        merge_maps.append(stage(_select_merge_targets(edges, seed)))
        edges = stage(_contract_edges(edges, merge_maps[-1]))
        if edges.isEmpty():
            break

    # Propagate component IDs in reverse contraction order: each node inherits the ID of its merge target.
    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        relabelled = lookup(merge_map, components.toDF("into", "name"), ["into"])
        components = relabelled.select("node", coalesce("name", "into").alias("into"))
    return components.toDF("node", "component")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array(struct(col("a").alias("node")), struct(col("b").alias("node")))
    hashes = {endpoint: xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    min_hash_node = when(hashes["a"] <= hashes["b"], col("a")).otherwise(col("b"))
    candidates = edges.select(
        inline(endpoints),
        min_hash_node.alias("into"),
        least(*hashes.values()).alias("luck"),
    )
    return candidates.groupBy("node").agg(min_by("into", "luck").alias("into"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
