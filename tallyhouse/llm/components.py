"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.llm.frames import CheckpointFn
from tallyhouse.operators.joins import lookup


def find_connected_components(
    edges_df: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Return ``node, component`` for each non-root node. A component's smallest node is its root and its id.

    ``edges_df`` has two columns of the same orderable type. Self-loops and edges with a null endpoint are ignored.
    Every step is a partially aggregated minimum and a join that Spark can split, so no task holds all neighbours of a
    high-degree node. A path graph takes O(log n) iterations, each materialised by ``checkpoint``.
    """
    a, b = col("a"), col("b")
    parents_df = (
        edges_df.toDF("a", "b")
        .filter(a != b)
        .select(greatest(a, b).alias("node"), least(a, b).alias("parent"))
    )
    parents_df = checkpoint(parents_df.distinct())
    while not _is_star_forest(parents_df):
        parents_df = checkpoint(_apply_small_star(_apply_large_star(parents_df)))
    return parents_df.toDF("node", "component")


def _is_star_forest(parents_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    as_child = struct(
        col("node").alias("end"), lit(1).alias("parents"), lit(0).alias("is_parent")
    )
    as_parent = struct(
        col("parent").alias("end"), lit(0).alias("parents"), lit(1).alias("is_parent")
    )
    roles_df = parents_df.select(inline(array(as_child, as_parent)))
    return (
        roles_df.groupBy("end")
        .agg((F.sum("parents") + F.max("is_parent")).alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _get_min_parents(parents_df: DataFrame) -> DataFrame:
    return parents_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _apply_large_star(parents_df: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's smallest parent, if there is one."""
    joined_df = lookup(
        parents_df, _get_min_parents(parents_df).toDF("parent", "smallest"), ["parent"]
    )
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _apply_small_star(parents_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined_df = lookup(parents_df, _get_min_parents(parents_df), ["node"], "inner")
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()
