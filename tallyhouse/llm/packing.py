"""Batch sequences by length, using bucket boundaries that minimize padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.frames import checkpoint_and_cleanup
from tallyhouse.llm.words import counts_to_offsets
from tallyhouse.session import create_small_df

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536
# Each bucket is split into 2**_RANGE_BITS hash ranges that are ranked independently, so no task sorts a whole bucket.
_RANGE_BITS = 12


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending boundaries that minimize the cost of padding each sequence to the next one.

    ``histogram`` maps sequence length to count. Ties are broken in favor of smaller boundaries.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = counts_to_offsets(
        np.array([histogram[length] for length in lengths.tolist()], np.int64)
    )
    # cost[end] is the minimum padded size of all sequences up to lengths[end], given a boundary at that length.
    cost = lengths * cumulative_counts[1:]
    backpointers = []
    for _ in range(1, min(buckets, len(lengths))):
        next_cost = cost.copy()
        best_split = np.full(len(lengths), -1)
        # Divide and conquer: the optimal previous boundary is non-decreasing in end, so each range can be bisected.
        ranges = [(1, len(lengths) - 1, 0, len(lengths) - 2)]
        while ranges:
            first, last, low, high = ranges.pop()
            if first <= last:
                end = (first + last) // 2
                candidates = slice(low, min(high, end - 1) + 1)
                candidate_costs = cost[candidates] + lengths[end] * (
                    cumulative_counts[end + 1] - cumulative_counts[1:][candidates]
                )
                best_split[end], next_cost[end] = (
                    low + candidate_costs.argmin(),
                    candidate_costs.min(),
                )
                ranges += [
                    (first, end - 1, low, best_split[end]),
                    (end + 1, last, best_split[end], high),
                ]
        cost = next_cost
        backpointers.append(best_split)
    boundary_indices = [len(lengths) - 1]
    for best_split in reversed(backpointers):
        if boundary_indices[-1] > 0:
            boundary_indices.append(best_split[boundary_indices[-1]])
    return lengths[boundary_indices[::-1]].tolist() if len(lengths) else []


def plan_batches(
    lengths_df: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
    tokens: str | None = None,
) -> DataFrame:
    """Assign documents (``doc_id``, ``n_tokens``) to batches of at most ``batch_tokens`` tokens, including padding.

    Returns one row per sequence: ``doc_id, token_start, n_tokens, bucket, padded_length, batch_id, slot``. Documents
    longer than ``max_length`` are split into multiple sequences rather than truncated. Each bucket is shuffled using
    ``seed``, and only its last batch may be partial. Batch ids are contiguous, and results are independent of
    partitioning. If ``tokens`` names a column of token ids, each sequence also gets its slice as ``token_ids``.

    A document with a zero or null token count produces one row with 0 tokens and a null bucket and batch. Duplicate rows
    and rows with a null id are packed normally. Other columns are dropped, and empty input gives empty output.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and max_length must be between 1 and batch_tokens"
        )
    token_count = greatest(col("n_tokens").cast("long"), lit(0))
    starts = explode(
        sequence(
            lit(0).cast("long"), greatest(token_count - 1, lit(0)), lit(max_length)
        )
    )
    token_cols = {"token_ids": col(tokens)} if tokens else {}
    docs_df = checkpoint_and_cleanup(
        lengths_df.withColumns({"n_tokens": token_count, **token_cols}).select(
            "doc_id", "n_tokens", *token_cols
        )
    )
    start = col("token_start")
    length = least(token_count - col("token_start"), lit(max_length))
    token_slices = (
        F.slice(name, start.cast("int") + 1, length.cast("int")).alias(name)
        for name in token_cols
    )
    sequences_df = docs_df.withColumn("token_start", starts).select(
        "doc_id", start, length.alias("n_tokens"), *token_slices
    )
    non_empty_df = sequences_df.filter(col("n_tokens") > 0)
    boundaries = find_optimal_boundaries(
        dict(non_empty_df.groupBy("n_tokens").count().collect()), buckets
    )

    shuffle_key = xxhash64(lit(seed), "doc_id", "token_start")
    bucket = size(
        F.filter(
            lit(boundaries).cast("array<long>"),
            lambda boundary: boundary < col("n_tokens"),
        )
    )
    bucketed_df = non_empty_df.withColumns(
        {"bucket": bucket, "range": shiftright(shuffle_key, 64 - _RANGE_BITS)}
    )
    range_window = Window.partitionBy("bucket", "range").orderBy(
        shuffle_key, "doc_id", "token_start", "n_tokens", *token_cols
    )
    offsets_df = broadcast(
        _compute_range_offsets(bucketed_df, boundaries, batch_tokens)
    )
    ranked_df = bucketed_df.withColumn(
        "place", row_number().over(range_window) - 1
    ).join(offsets_df, ["bucket", "range"])
    rank = col("before") + col("place")
    capacity = col("capacity")
    batched_df = ranked_df.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        (col("first_batch") + call_function("div", rank, capacity)).alias("batch_id"),
        (rank % capacity).alias("slot"),
        *token_cols,
    )
    return batched_df.unionByName(
        sequences_df.filter(col("n_tokens") == 0), allowMissingColumns=True
    )


def fill_batches(
    plan_df: DataFrame, encoded_df: DataFrame | None = None, pad_id: int = 0
) -> DataFrame:
    """Return one row per batch in ``plan_df``: ``batch_id, doc_ids, lengths`` and a right-padded ``input_ids`` matrix.

    If the plan has no ``token_ids``, pass ``encoded_df`` with ``doc_id`` and ``ids``. In that case, sequences with a
    null or unmatched ``doc_id`` are dropped.
    """
    sequences_df = plan_df.filter(col("batch_id").isNotNull())
    length = col("n_tokens").cast("int")
    if encoded_df is not None:
        sequences_df = sequences_df.join(
            encoded_df.groupBy("doc_id").agg(F.max("ids").alias("ids")), "doc_id"
        )
        sequences_df = sequences_df.withColumn(
            "token_ids", F.slice("ids", col("token_start").cast("int") + 1, length)
        )
    padded_ids = concat(
        "token_ids",
        array_repeat(lit(pad_id), col("padded_length").cast("int") - length),
    )
    rows = sort_array(
        collect_list(struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids")))
    ).alias("rows")
    return (
        sequences_df.groupBy("batch_id")
        .agg(rows)
        .selectExpr(
            "batch_id",
            "rows.doc_id AS doc_ids",
            "rows.n_tokens AS lengths",
            "rows.ids AS input_ids",
        )
    )


def _compute_range_offsets(
    bucketed_df: DataFrame, boundaries: list[int], batch_tokens: int
) -> DataFrame:
    """Return the within-bucket row offset and batch layout for each hash range (at most 4,096 per bucket)."""
    range_counts = bucketed_df.groupBy("bucket", "range").count().toArrow()
    range_counts = range_counts.sort_by(
        [("bucket", "ascending"), ("range", "ascending")]
    )
    bucket = range_counts["bucket"].to_numpy()
    counts = range_counts["count"].to_numpy()
    padded_lengths = np.array(boundaries, np.int64)
    capacity = batch_tokens // padded_lengths
    range_offsets = counts_to_offsets(counts)
    bucket_starts = range_offsets[
        np.searchsorted(bucket, np.arange(len(padded_lengths) + 1))
    ]
    return create_small_df(
        bucketed_df.sparkSession,
        bucket=bucket,
        range=range_counts["range"].to_numpy(),
        before=range_offsets[:-1] - bucket_starts[bucket],
        padded_length=padded_lengths[bucket],
        capacity=capacity[bucket],
        first_batch=counts_to_offsets(-(-np.diff(bucket_starts) // capacity))[bucket],
    )
