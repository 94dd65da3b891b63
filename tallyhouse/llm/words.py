"""Vectorized tokenization and hashing of Arrow string arrays within a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 30x the input size, so tasks process each batch in slices.
SLICE_BYTES = 1 << 20
# Odd multipliers: the SplitMix64 finaliser constants, and two bases for independent polynomial hashes.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries from splitting texts on ASCII whitespace. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``origins[t]`` and word ``first[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.origins = flatten_texts(texts)
        self.starts, self.ends = find_true_runs(
            (self.data != 32) & (self.data - 9 > 4), self.origins
        )
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def texts(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the text of each half-open word range, preserving inner whitespace."""
        sizes = self.ends[end_indices - 1] - self.starts[start_indices]
        return unflatten_texts(
            self.data[concat_ranges(self.starts[start_indices], sizes)],
            counts_to_offsets(sizes),
        )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield array slices of about ``target_bytes`` bytes, never splitting an individual text.

    Unused memory is released to the OS before the first slice and after the last.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_bytes, prepend=-1)
    ).tolist()
    _release_memory()
    yield from map(slice, slice_starts, [*slice_starts[1:], len(texts)])
    _release_memory()


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``flatten_texts``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths


def unflatten_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array from values and lengths. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(counts_to_offsets(lengths).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to a segment ID for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range, read in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = (
        mix_bits(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_BASES[1]
    )
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix_bits(blocks + offsets.astype(np.uint64) * HASH_BASES[0]),
        counts_to_offsets(n_extra_blocks)[:-1],
    )
    return mix_bits(hashes)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each range of word hashes, in O(1) per range using prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def _release_memory() -> None:
    """Release unused memory. Workers are reused, so Arrow and NumPy would otherwise each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
