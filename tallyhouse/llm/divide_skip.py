"""T-occurrence search within a single task, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tallyhouse.llm.words import counts_to_offsets, counts_to_segment_ids, concat_ranges

# Cost of a probe relative to a heap operation, taken from the paper. Determines the number of long posting lists.
PROBE_COST = 0.0085
# When the short lists hold more entries than this, skipping gains nothing and counting in an array is faster.
DENSE_ENTRIES = 1024


class InvertedIndex:
    """Maps each token to its posting list: the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._tokens, list_ids, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._starts = counts_to_offsets(self._lengths)
        # Concatenate the posting lists, offsetting each by its id so that one binary search can probe many lists.
        self._keys = np.sort(list_ids * len(sets) + counts_to_segment_ids(self.sizes))
        self._entries = self._keys % len(sets)

    def search(
        self, query: np.ndarray, min_overlap: int, max_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets with at most ``max_size`` tokens and at least ``min_overlap`` matches."""
        positions = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        list_ids = positions[self._tokens[positions] == query]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        n_long = min(
            min_overlap - 1,
            int(
                min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)
            ),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])

        candidates, counts = self._merge(short_lists, min_overlap - n_long)
        size_mask = (self.sizes[candidates] >= min_overlap) & (
            self.sizes[candidates] <= max_size
        )
        candidates = candidates[size_mask]
        counts = counts[size_mask]
        probes = long_lists[:, None] * len(self.sizes) + candidates
        hits = (
            self._keys[
                np.minimum(np.searchsorted(self._keys, probes), len(self._keys) - 1)
            ]
            == probes
        )
        counts = counts + hits.sum(axis=0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]

    def _merge(
        self, list_ids: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[list_ids]
        entries = self._entries[concat_ranges(self._starts[list_ids], lengths)]
        if len(entries) > DENSE_ENTRIES and lengths[-1] > math.isqrt(DENSE_ENTRIES):
            counts = np.bincount(entries)
            return np.flatnonzero(counts >= min_overlap), counts[counts >= min_overlap]
        entries, offsets = tuple(entries.tolist()), counts_to_offsets(lengths).tolist()
        # Adjacent shingles usually have identical posting lists, so push each distinct list once, weighted by count.
        weights = Counter(
            entries[start:end] for start, end in zip(offsets, offsets[1:])
        )
        merged = np.array(
            list(merge_skip(list(weights), list(weights.values()), min_overlap)),
            np.int64,
        ).reshape(-1, 2)
        return merged[:, 0], merged[:, 1]


def merge_skip(
    lists: Sequence[Sequence[int]], weights: Sequence[int], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding each entry and the total weight of its lists if that is at least ``min_weight``."""
    heap = [
        (entries[0], list_id, 0) for list_id, entries in enumerate(lists) if entries
    ]
    heapify(heap)
    while heap:
        head, weight, popped = heap[0][0], 0, []
        while heap and (
            heap[0][0] == head or weight + weights[heap[0][1]] < min_weight
        ):
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= min_weight and popped[-1][0] == head:
            yield head, weight
            target = head + 1
        elif heap:
            # The popped lists can't reach min_weight on their own, so skip ahead to the next list's head.
            target = heap[0][0]
        else:
            return
        for _, list_id, pos in popped:
            pos = bisect_left(lists[list_id], target, pos)
            if pos < len(lists[list_id]):
                heappush(heap, (lists[list_id][pos], list_id, pos))
