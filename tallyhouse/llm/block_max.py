"""Exact top-k inner product search within a task, using a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.words import counts_to_offsets, counts_to_segment_ids, concat_ranges

BLOCK_ROWS = 512
# Posting lists covering more than this fraction of a block's rows are scored by dense matrix multiplication.
_LONG_LIST_FRACTION = 1 / 16
# Scores are quantised so that mathematically equal sums tie despite floating-point error.
_QUANTISATION_STEPS = 10**12


class SparseRows(NamedTuple):
    """Concatenated sparse rows with positive weights. ``lengths`` gives the number of distinct ``terms`` per row."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray


class BlockMaxIndex:
    """An inverted index over blocks of rows. Each block stores a posting list and maximum weight per term."""

    def __init__(self, ids: np.ndarray, rows: SparseRows, block_rows: int = BLOCK_ROWS):
        """Build the index. Similar rows should be adjacent to keep the per-block upper bounds tight."""
        self.ids = ids
        self._by_rank = np.argsort(ids)[::-1]
        self._blocks = []
        ranks = np.argsort(self._by_rank)
        offsets = counts_to_offsets(rows.lengths)
        for start in range(0, len(ids), block_rows):
            row_slice = slice(start, min(start + block_rows, len(ids)))
            entry_slice = slice(offsets[row_slice.start], offsets[row_slice.stop])
            self._blocks.append(
                _Block(
                    ranks[row_slice],
                    SparseRows(
                        rows.terms[entry_slice],
                        rows.weights[entry_slice],
                        rows.lengths[row_slice],
                    ),
                )
            )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and scores per query, ordered by descending score, then ascending id.

        A score of 0 means no match. Each query starts with the block that has the highest upper bound and skips
        blocks whose bound is below its current k-th score.
        """
        query_idx = counts_to_segment_ids(queries.lengths)
        n_rows = max(len(self.ids), 1)
        terms, term_idx = np.unique(queries.terms, return_inverse=True)
        upper_bounds = np.zeros((len(self._blocks) + 1, len(queries.lengths)))
        for block, bound in zip(self._blocks, upper_bounds):
            bound += np.bincount(
                query_idx,
                queries.weights * block.maxima[block.lists_of(terms)][term_idx],
                len(bound),
            )
        # Pack the score and row rank into one integer so that a single np.partition orders by both.
        top_keys = np.zeros((len(queries.lengths), k), np.int64)
        start_blocks = upper_bounds.argmax(axis=0)
        for is_first_pass in (True, False):
            for block_idx, (block, bound) in enumerate(zip(self._blocks, upper_bounds)):
                query_mask = (
                    ((start_blocks == block_idx) == is_first_pass)
                    & (bound > 0)
                    & (bound * _QUANTISATION_STEPS + 1 >= top_keys[:, 0] // n_rows)
                )
                if query_mask.any():
                    entry_mask = query_mask[query_idx]
                    positions = np.cumsum(query_mask) - 1
                    list_idx = block.lists_of(terms)
                    scores = block.score(
                        positions[query_idx[entry_mask]],
                        list_idx[term_idx[entry_mask]],
                        queries.weights[entry_mask],
                    )
                    keys = (
                        np.rint(scores * _QUANTISATION_STEPS).astype(np.int64) * n_rows
                        + block.ranks
                    )
                    top_keys[query_mask] = np.partition(
                        np.hstack([keys, top_keys[query_mask]]), -k
                    )[:, -k:]
        quantised_scores, ranks = np.divmod(np.sort(top_keys)[:, ::-1], n_rows)
        return (
            self._by_rank[ranks] if len(self.ids) else ranks
        ), quantised_scores / _QUANTISATION_STEPS


class _Block:
    def __init__(self, ranks: np.ndarray, rows: SparseRows):
        order = np.argsort(rows.terms, kind="stable")
        self.ranks = ranks
        self._rows = counts_to_segment_ids(rows.lengths)[order].astype(np.int16)
        self._weights = rows.weights[order]
        terms, lengths = np.unique(rows.terms, return_counts=True)
        # Append an empty sentinel posting list for terms that are not in the block.
        self._terms = np.append(terms, -1).astype(np.int32)
        self._lengths = np.append(lengths, 0).astype(np.int16)
        self.maxima = np.append(
            np.maximum.reduceat(self._weights, counts_to_offsets(lengths)[:-1]), 0
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._terms[:-1], terms)
        return np.where(
            self._terms[positions] == terms, positions, len(self._terms) - 1
        )

    def score(
        self, query_idx: np.ndarray, list_idx: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each query's inner product with every row in the block. ``query_idx`` must be sorted ascending."""
        (offsets, dense_slots, dense_lists), n_queries, n_rows = (
            self._layout,
            query_idx[-1] + 1,
            len(self.ranks),
        )
        query_matrix = np.zeros((n_queries, len(dense_lists) + 1))
        entry_slots = dense_slots[list_idx]
        query_matrix[query_idx, entry_slots] = weights
        counts = np.where(entry_slots < 0, self._lengths[list_idx], 0)
        postings = concat_ranges(offsets[list_idx], counts)
        flat_idx = np.repeat(query_idx * n_rows, counts) + self._rows[postings]
        sparse_scores = np.bincount(
            flat_idx,
            np.repeat(weights, counts) * self._weights[postings],
            n_queries * n_rows,
        )
        return query_matrix[:, :-1] @ dense_lists + sparse_scores.reshape(
            n_queries, n_rows
        )

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Posting list offsets, each list's dense matrix row (-1 if short), and the dense matrix of long lists."""
        offsets = counts_to_offsets(self._lengths)
        long_idx = np.flatnonzero(self._lengths > _LONG_LIST_FRACTION * len(self.ranks))
        dense_slots = np.full(len(self._lengths), -1)
        dense_lists = np.zeros((len(long_idx), len(self.ranks)))
        dense_slots[long_idx], postings = np.arange(len(long_idx)), concat_ranges(
            offsets[long_idx], self._lengths[long_idx]
        )
        dense_lists[
            counts_to_segment_ids(self._lengths[long_idx]), self._rows[postings]
        ] = self._weights[postings]
        return offsets, dense_slots, dense_lists
