"""Similarity links within a skewed bucket, computed from each set's difference from the bucket's centroid.

Encode a set X as its symmetric difference D from the centroid C: the m shingles of C missing from X, plus those only in
X. Two sets then share |C| - m - m' + |D & D'| shingles. Each set gets a ``weight``, and two link if and only if::

    weight + weight' <= unit * |D & D'|

Pairs whose weights sum to 0 or less are guaranteed to link and are counted from a histogram. Only the remaining pairs
need a search, which runs over differences instead of full sets. Tokens unique to one difference can't add to an overlap,
and dropping them makes most members identical. Identical members are grouped and searched once, so the number of
searches grows more slowly than the bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import CheckpointFn
from tallyhouse.operators.joins import lookup, union_all

# Columns of a search entry. An entry represents ``copies`` documents, and can only link with entries that have at most
# ``largest`` tokens and share at least ``needed`` of its tokens.
ENTRY_COLUMNS = [
    "home",
    "doc_id",
    "resident",
    "copies",
    "tokens",
    "weight",
    "needed",
    "largest",
]


def unit(threshold: Fraction) -> int:
    """Return the amount of weight offset by one shared token."""
    return 2 * (threshold.numerator + threshold.denominator)


def weight(
    size: Column, n_missing: Column, centroid_size: Column, threshold: Fraction
) -> Column:
    """Compute a set's weight. With an empty centroid, the difference is the set itself."""
    return 2 * threshold.numerator * size.cast("long") + unit(threshold) // 2 * (
        2 * n_missing - centroid_size
    ).cast("long")


def build_member_entries(
    candidates: DataFrame, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Return ``ENTRY_COLUMNS`` and the group key ``kind`` for each set that probes a skewed bucket.

    ``tokens`` holds the set's difference from the centroid, excluding tokens unique to that difference. The centroid
    consists of the shingles found in most resident sets, so it is at most twice their mean size.
    """
    exploded = candidates.filter("resident").select(
        "home", "residents", explode("shingles").alias("shingle")
    )
    majority = (
        exploded.groupBy(*exploded.columns)
        .count()
        .filter(2 * col("count") > col("residents"))
    )
    joined = lookup(
        candidates,
        majority.groupBy("home").agg(collect_list("shingle").alias("centre")),
        ["home"],
    )
    centroid = coalesce("centre", array().cast("array<long>"))
    n_missing = F.size("lacking")
    differences = joined.withColumn(
        "lacking", array_except(centroid, "shingles")
    ).withColumns(
        {
            "tokens": concat("lacking", array_except("shingles", centroid)),
            "weight": weight(col("size"), n_missing, F.size(centroid), threshold),
            "needed": greatest(col("needed") - F.size(centroid) + n_missing, lit(1)),
            "largest": col("largest") + F.size(centroid),
        }
    )
    differences = checkpoint(differences.select(*ENTRY_COLUMNS))

    postings = differences.select("home", "doc_id", explode("tokens").alias("token"))
    doc_freqs = postings.groupBy("home", "token").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique = (
        doc_freqs.filter("holders = 1")
        .groupBy("home", "doc_id")
        .agg(collect_list("token").alias("own"))
    )
    shared_tokens = sort_array(coalesce(array_except("tokens", "own"), "tokens"))
    key = struct(
        *(
            xxhash64(lit(salt), "home", "resident", "weight", "tokens").alias(salt)
            for salt in "ab"
        )
    )
    pruned = differences.join(unique, ["home", "doc_id"], "left").withColumn(
        "tokens", shared_tokens
    )
    return checkpoint(pruned.select(*ENTRY_COLUMNS, key.alias("kind")))


def build_group_entries(members: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Aggregate the output of ``build_member_entries`` into one entry per group, identified by its smallest id.

    ``sure`` counts the resident documents guaranteed to link by weight alone, and ``hub`` is one of them, if any.
    ``is_doubtful`` flags groups that may have further links. The histogram has one row per bucket and weight, so its
    size per bucket is bounded by the set sizes.
    """
    aggs = (
        F.min("doc_id").alias("doc_id"),
        F.min("needed").alias("needed"),
        F.max("largest").alias("largest"),
    )
    groups = members.groupBy("kind", "home", "resident", "weight", "tokens").agg(
        *aggs, F.sum("copies").alias("copies")
    )
    groups = checkpoint(groups)

    residents = groups.filter("resident").select(
        "home", col("weight").alias("level"), "copies", "doc_id"
    )
    limits = groups.select("home", (-col("weight")).alias("level"), "weight")
    histogram = union_all([residents, limits]).groupBy("home", "level")
    histogram = histogram.agg(
        F.sum("copies").alias("copies"),
        *(F.min(c).alias(c) for c in ("doc_id", "weight")),
    )
    bucket_window = Window.partitionBy("home")
    cumulative = histogram.select(
        "home",
        (-col("level")).alias("weight"),
        coalesce(F.sum("copies").over(bucket_window.orderBy("level")), lit(0)).alias(
            "sure"
        ),
        first("doc_id", ignorenulls=True)
        .over(bucket_window.orderBy("level"))
        .alias("hub"),
        F.max("weight").over(bucket_window).alias("heaviest"),
    )
    needs_search = (col("weight") + col("heaviest") > 0) & (
        F.size("tokens") >= col("needed")
    )
    return lookup(groups, cumulative, ["home", "weight"], "inner").withColumn(
        "is_doubtful", needs_search
    )


def links(
    members: DataFrame, groups: DataFrame, matches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id, root, n_links`` for ``members``, combining their groups' guaranteed links and search matches."""
    pair_weight = 2 * col("weight")
    is_resident = col("resident")
    has_self_link = is_resident & (
        pair_weight <= F.size("tokens").cast("long") * unit(threshold)
    )
    match_counts = matches.groupBy("home", "doc_id").agg(
        F.sum("n_links").alias("found")
    )
    intra_group_links = when(
        has_self_link & (pair_weight > 0), col("copies")
    ).otherwise(0)
    totals = groups.join(match_counts, ["home", "doc_id"], "left").select(
        "kind",
        coalesce("hub", "doc_id").alias("root"),
        (col("sure") + coalesce("found", lit(0)) + intra_group_links).alias("total"),
    )
    n_links = col("total") - when(has_self_link, col("copies")).otherwise(0)
    linked = lookup(members, totals.filter("total > 0"), ["kind"], "inner")
    return linked.select("doc_id", "root", n_links.alias("n_links")).union(
        matches.select("doc_id", "root", lit(0))
    )
