"""Exact top-k inner products by exhaustive term-at-a-time accumulation.

Vectors are sparse rows: ``id``, distinct ``terms`` and their ``weights``. Candidates are hash-partitioned into shards
and queries into blocks, both of bounded size. For each block-shard pair, an inverted index is built over the shard,
each query term scatter-adds its weighted postings into a dense score array, and a partial sort selects the top k.
Spark then merges the per-shard results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from tallyhouse.llm.words import counts_to_offsets, flatten_lists, counts_to_segment_ids

# Approximate number of weights per shard or block. Does not affect the result.
BLOCK_POSTINGS = 1 << 19
# Approximate number of scores per tile of queries, sized to fit in the CPU cache.
_TILE_SCORES = 1 << 17


def quantise_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows of integers ``floor(scale * x)``, so inner products are exact in any order.

    Vectors that are null or contain a null or non-finite component are dropped. Shorter ones are treated as zero-padded.
    """
    vector = col(vector_column).cast("array<double>")
    valid_vectors = vectors.filter(
        forall(vector, lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x) < float("inf")))
    )

    def to_entry(x: Column, index: Column) -> Column:
        return struct(index.alias("term"), floor(x * scale).alias("weight"))

    entries = F.filter(
        transform(vector, to_entry), lambda entry: entry["weight"] != 0
    ).alias("entries")
    sparse_vectors = valid_vectors.select(col(id_column).alias("id"), entries)
    return sparse_vectors.selectExpr(
        "id", "entries.term AS terms", "entries.weight AS weights"
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return ``query_id, rank, id, score`` for each query's top ``k`` candidates, or all of them if there are fewer.

    Ranks start at 1, with ties broken by ascending id. Candidates sharing no terms with the query score 0 and are still
    ranked. Scores are 64-bit integers if both inputs have integer weights, and ``OverflowError`` is raised if one
    doesn't fit; otherwise they are doubles. ``exclude_self`` skips the candidate with the query's id.

    Rows with a null id, null arrays or null elements are skipped, and extra columns are ignored. Rows are deduplicated
    by id, keeping the one that sorts last by terms and then weights. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    has_integer_weights = all(
        "int" in dict(df.dtypes)["weights"] for df in (queries, candidates)
    )
    weight_type = "long" if has_integer_weights else "double"
    queries, candidates = _filter_valid_vectors(
        queries, weight_type
    ), _filter_valid_vectors(candidates, weight_type)
    n_blocks = _parts(queries, block_postings)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(_parts(candidates, block_postings), parallelism // n_blocks)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_ids = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col)
        return df.select(
            "*", pmod(F.hash("id"), lit(n_partitions)).alias(partition_col), replica_ids
        )

    grouped_queries = partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    grouped_candidates = partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    shard_results = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda block, shard: _top_k_in_shard(block, shard, k, exclude_self),
        f"query_id long, id long, score {weight_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return shard_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, weight_type: str) -> DataFrame:
    typed_vectors = vectors.select(
        col("id").cast("long"),
        col("terms").cast("array<long>"),
        col("weights").cast(f"array<{weight_type}>"),
    )
    has_no_nulls = [
        forall(name, lambda element: element.isNotNull())
        for name in ("terms", "weights")
    ]
    return typed_vectors.filter(
        col("id").isNotNull()
        & (size("terms") == size("weights"))
        & has_no_nulls[0]
        & has_no_nulls[1]
    )


def _parts(vectors: DataFrame, block_postings: int) -> int:
    return (vectors.agg(F.sum(size("terms") + 1)).first()[0] or 0) // block_postings + 1


class _SparseEntries(NamedTuple):
    """Sparse vectors in COO format: distinct ids in ascending order, plus the row, term and weight of each entry."""

    ids: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights.astype(float) ** 2))

    def exact(self, row: int) -> dict[int, int]:
        entries = slice(*np.searchsorted(self.rows, [row, row + 1]))
        return dict(zip(self.terms[entries].tolist(), self.weights[entries].tolist()))


def _group_by_id(table: pa.Table) -> _SparseEntries:
    ids, counts = np.unique(table["id"].to_numpy(), return_counts=True)
    table = table.sort_by("id")
    keep_indices = counts_to_offsets(counts)[:-1]
    for group in np.flatnonzero(counts > 1):
        duplicates = table.slice(keep_indices[group], counts[group])
        sort_keys = list(
            zip(duplicates["terms"].to_pylist(), duplicates["weights"].to_pylist())
        )
        keep_indices[group] += sort_keys.index(max(sort_keys))
    table = table.take(keep_indices)
    terms, lengths = flatten_lists(table["terms"])
    return _SparseEntries(
        ids, counts_to_segment_ids(lengths), terms, flatten_lists(table["weights"])[0]
    )


def _group_by_term(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    order = np.argsort(terms, kind="stable")
    distinct_terms, counts = np.unique(terms, return_counts=True)
    split_points = counts_to_offsets(counts)[1:-1]
    return zip(
        distinct_terms.tolist(),
        np.split(rows[order], split_points),
        np.split(weights[order], split_points),
    )


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_ids, query_rows, query_terms, query_weights = queries = _group_by_id(block)
    ids, rows, terms, weights = candidates = _group_by_id(shard)
    if weights.dtype.kind == "i":
        _check_overflow(queries, candidates, exclude_self)
    inverted_index = {
        term: _build_postings(term_rows, term_weights, len(ids))
        for term, term_rows, term_weights in _group_by_term(rows, terms, weights)
    }

    results = [(query_ids[:0], ids[:0], weights[:0])]
    tile_size = max(_TILE_SCORES // max(len(ids), 1), 1)
    for start in range(0, len(query_ids) if len(ids) else 0, tile_size):
        entries = slice(*np.searchsorted(query_rows, [start, start + tile_size]))
        scores = np.zeros(
            (len(query_ids[start : start + tile_size]), len(ids)), weights.dtype
        )
        for term, tile_rows, tile_weights in _group_by_term(
            query_rows[entries] - start, query_terms[entries], query_weights[entries]
        ):
            if term in inverted_index:
                _scatter_add_scores(
                    scores, tile_rows, tile_weights, *inverted_index[term]
                )
        for query_id, query_scores in zip(query_ids[start : start + tile_size], scores):
            top_indices = _select(query_scores, k + exclude_self)
            top_indices = (
                top_indices[ids[top_indices] != query_id]
                if exclude_self
                else top_indices
            )
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    query_scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "id", "score"]
    )


def _check_overflow(
    queries: _SparseEntries, candidates: _SparseEntries, exclude_self: bool
) -> None:
    """Raise ``OverflowError`` if a score does not fit in int64.

    Intermediate wraparound is harmless if the final score fits, so only pairs with large norms need an exact check.
    """
    query_norms = queries.norms()
    candidate_norms = candidates.norms()
    for query_row in np.flatnonzero(
        query_norms * candidate_norms.max(initial=0) >= 2.0**62
    ):
        query_weights = queries.exact(query_row)
        for candidate_row in np.flatnonzero(
            query_norms[query_row] * candidate_norms >= 2.0**62
        ):
            score = sum(
                weight * query_weights.get(term, 0)
                for term, weight in candidates.exact(candidate_row).items()
            )
            if not -(2**63) <= score < 2**63 and not (
                exclude_self and queries.ids[query_row] == candidates.ids[candidate_row]
            ):
                raise OverflowError(
                    "a score doesn't fit 64 bits; use a smaller scale, or weights of type double"
                )


def _build_postings(
    rows: np.ndarray, weights: np.ndarray, n_rows: int
) -> tuple[np.ndarray | None, np.ndarray]:
    """Build a term's posting list. Frequent terms use a dense array without row indices for faster accumulation."""
    if 4 * len(rows) < n_rows:
        return rows, weights
    dense_weights = np.zeros(n_rows, weights.dtype)
    dense_weights[rows] = weights
    return None, dense_weights


def _scatter_add_scores(
    scores: np.ndarray,
    query_rows: np.ndarray,
    query_weights: np.ndarray,
    candidate_rows: np.ndarray | None,
    candidate_weights: np.ndarray,
) -> None:
    if candidate_rows is not None:
        scores[np.ix_(query_rows, candidate_rows)] += np.outer(
            query_weights, candidate_weights
        )
    elif len(query_rows) == len(scores):
        scores += np.outer(query_weights, candidate_weights)
    else:
        scores[query_rows] += np.outer(query_weights, candidate_weights)


def _select(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
