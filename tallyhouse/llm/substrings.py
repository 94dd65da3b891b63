"""Substring deduplication by seed and extend.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the n-gram with the smallest hash as the anchor of each
window of ``min_words`` words. Identical windows select the same anchor, so joining documents on anchors misses no
duplicates. Each occurrence of an anchor is paired only with its first occurrence, avoiding an all-pairs comparison,
and the match is extended in both directions.

Windows that don't match the first occurrence may still match each other. They are grouped into one span per
occurrence, the first span becomes the new source, and the others are extended against it. Windows that remain
unmatched extend their anchor to the mismatched word, which splits the groups until no two documents share an anchor.

A window that already occurred in the same document is a self-repeat. Self-repeats get no anchor, since repetitive text
would otherwise skew the join with one row per repetition on the same key. In the final step, they inherit the result
of the window they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    floor,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.expressions import let
from tallyhouse.llm.frames import (
    select_id_and_text,
    scratch,
    checkpoint_and_cleanup,
    get_unused_column_name,
    with_struct_fields,
)
from tallyhouse.llm.words import (
    HASH_BASES,
    Words,
    counts_to_offsets,
    flatten_lists,
    mix_bits,
    counts_to_segment_ids,
    concat_ranges,
    hash_sequences,
    iter_slices,
    unflatten_texts,
    find_true_runs,
)
from tallyhouse.operators.joins import lookup, union_all

MIN_WORDS = 50
ANCHOR_WORDS = 20

_BLOCK_BYTES = 2048
# Documents are keyed by id and text hash to distinguish rows that incorrectly share an id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
# Windows first..last selected the anchor at position. If anchor is null, they repeat the windows starting at position.
_ANCHORS_SCHEMA = "doc_id long, text_hash int, anchor long, position int, first int, last int, byte_start int, byte_end int"
# Words in [first, end) either match a source or are unmatched, in which case the row carries their text and anchor.
_SPANS_SCHEMA = "doc_id long, text_hash int, first int, end int, source_id long, anchor long, position int, ours string"
_MATCHES_SCHEMA = "doc_id long, text_hash int, first int, end int, source_id long"
# Safe as a sentinel because a source id is always smaller than some other id.
_NO_SOURCE = np.iinfo(np.int64).max


def find_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return ``doc_id, text_hash, start, end, source_id`` for each maximal span duplicated from earlier documents.

    A word belongs to a span if it lies within ``min_words`` consecutive words that also occur in a document with a
    smaller id. Positions are zero-based word offsets and ``end`` is exclusive. ``source_id`` is the smallest id of a
    document containing part of the span. Words are compared exactly, ignoring the whitespace between them.
    ``anchor_words`` only affects performance.

    Duplicates within a document, or between rows with the same id, are ignored. Identical rows count as one document;
    rows with the same id but different texts get separate spans, keyed by ``hash(text)``. Rows with a null id, a null
    text or fewer than ``min_words`` words are skipped. Empty input produces an empty result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    texts = select_id_and_text(docs).withColumn("text_hash", F.hash("text"))
    with scratch() as materialize:
        if not texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
            texts = materialize(texts.distinct())
        anchors = materialize(
            texts.mapInArrow(partial(_winnow, min_words, anchor_words), _ANCHORS_SCHEMA)
        )
        chains = materialize(
            _chain_seeds(_find_seed_matches(anchors.filter(col("anchor").isNotNull())))
        )
        span_dfs = [
            materialize(
                _with_excerpts(chains, texts).mapInArrow(
                    partial(_extend_seeds, min_words, anchor_words), _SPANS_SCHEMA
                )
            )
        ]
        while not (
            unmatched := span_dfs[-1].filter(col("anchor").isNotNull())
        ).isEmpty():
            span_dfs.append(
                materialize(
                    _with_new_sources(unmatched).mapInArrow(
                        partial(_extend_unmatched_windows, min_words), _SPANS_SCHEMA
                    )
                )
            )
        matches = union_all(span_dfs).filter(col("source_id") < col("doc_id"))
        self_repeats = _join_self_repeats_and_matches(
            anchors.filter(col("anchor").isNull()), matches
        )
        return checkpoint_and_cleanup(
            _merge_overlapping_spans(
                union_all(
                    [
                        matches,
                        self_repeats.mapInArrow(
                            partial(_resolve_self_repeats, min_words), _MATCHES_SCHEMA
                        ),
                    ]
                )
            )
        )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``.

    Adds or replaces ``n_words`` (counted before removal) and ``n_removed``. All rows and other columns are preserved,
    even if no words remain. Each span is removed with its trailing whitespace; all other bytes are unchanged. A null
    text stays null and has 0 words.
    """
    temp_name = get_unused_column_name(docs)
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    match = col(temp_name)
    spans_by_doc = (
        find_duplicate_spans(docs, min_words, anchor_words)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(spans)
        .select(struct("*").alias(temp_name))
    )
    join_condition = (col("doc_id") == match["doc_id"]) & (
        F.hash("text") == match["text_hash"]
    )
    # Spans are much smaller than texts, so build the hash table from them and avoid sorting the texts.
    joined = docs.join(spans_by_doc.hint("shuffle_hash"), join_condition, "left")
    remove_spans_udf = arrow_udf(
        _remove_spans_in_batches, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    result = remove_spans_udf(
        col("text"), match["spans"]["start"], match["spans"]["end"]
    )
    return with_struct_fields(joined, result, ["text", "n_words", "n_removed"]).drop(
        temp_name
    )


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    """For anchors shared by multiple documents, pair each later occurrence with the first."""
    occurrence = struct(*_DOCUMENT_KEYS, "position", "first", "byte_start", "byte_end")
    first_occurrences = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("source"), F.max("doc_id").alias("last_id")
    )
    shared_anchors = first_occurrences.filter(
        col("source.doc_id") < col("last_id")
    ).drop("last_id")
    return lookup(anchors, shared_anchors, ["anchor"], "inner").filter(
        occurrence != col("source")
    )


def _chain_seeds(seeds: DataFrame) -> DataFrame:
    """Chain adjacent seeds with the same source and offset so that they are extended together."""
    diagonal = struct(
        col("source.doc_id").alias("source_id"),
        col("source.text_hash").alias("source_hash"),
        (col("source.position") - col("position")).alias("shift"),
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("first")
    continues_chain = (lag("diagonal").over(doc_window) == col("diagonal")) & (
        col("first") <= lag("last").over(doc_window) + 1
    )
    return (
        seeds.withColumn("diagonal", diagonal)
        .withColumn("opens", when(continues_chain, 0).otherwise(1))
        .withColumn("chain", F.sum("opens").over(doc_window))
        .groupBy(
            *_DOCUMENT_KEYS,
            "chain",
            "diagonal.source_id",
            "diagonal.source_hash",
            "diagonal.shift",
        )
        .agg(
            F.min("first").alias("first"),
            F.min("byte_start").alias("byte_start"),
            F.max("byte_end").alias("byte_end"),
            F.min("source.first").alias("source_first"),
            F.min("source.byte_start").alias("source_start"),
            F.max("source.byte_end").alias("source_end"),
        )
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the document and source excerpts to each chain, so frequently matched sources are not copied in full."""

    def split_into_blocks(content: Column) -> Column:
        starts = sequence(lit(1), F.length(content) + 1, lit(_BLOCK_BYTES))
        return transform(
            starts, lambda start: substring(content, start, _BLOCK_BYTES).cast("string")
        )

    def extract_excerpt(start_col: str, end_col: str) -> Column:
        # Spark copies an entire binary value to read part of it, so each text is stored as an array of small blocks.
        block_offset = col(start_col) % _BLOCK_BYTES
        length = col(end_col) - col(start_col)
        first_block, extra_blocks = (
            floor(size / _BLOCK_BYTES).cast("int")
            for size in (col(start_col), block_offset + length)
        )
        joined_blocks = array_join(
            F.slice("blocks", first_block + 1, extra_blocks + 1), ""
        ).cast("binary")
        return substring(joined_blocks, block_offset + 1, length)

    def matches_document(id_col: str, hash_col: str) -> Column:
        return (col(id_col) == col("holder")) & (col(hash_col) == col("held_hash"))

    # Both joins reuse the same shuffle of the texts.
    text_blocks = texts.select(
        *_DOCUMENT_KEYS, let(col("text").cast("binary"), split_into_blocks)
    ).toDF("holder", "held_hash", "blocks")
    with_source = chains.join(text_blocks, matches_document("source_id", "source_hash"))
    with_source = with_source.withColumn(
        "theirs", extract_excerpt("source_start", "source_end")
    ).drop(*text_blocks.columns)
    return with_source.join(text_blocks, matches_document(*_DOCUMENT_KEYS)).select(
        *_DOCUMENT_KEYS,
        "source_id",
        "first",
        (col("first") + col("shift") - col("source_first")).alias("lead"),
        extract_excerpt("byte_start", "byte_end").alias("ours"),
        "theirs",
    )


def _with_new_sources(spans: DataFrame) -> DataFrame:
    """For anchors shared by multiple documents, pair the first unmatched span with every span, including itself."""
    occurrence = struct(*_DOCUMENT_KEYS, "position", "first", "ours")
    first_occurrences = spans.groupBy("anchor").agg(
        F.min(occurrence).alias("source"), F.max("doc_id").alias("last_id")
    )
    shared_anchors = first_occurrences.filter(
        col("source.doc_id") < col("last_id")
    ).drop("last_id")
    source_offset = (col("source.position") - col("source.first")) - (
        col("position") - col("first")
    )
    return (
        lookup(spans, shared_anchors, ["anchor"], "inner")
        .withColumns(
            {
                "source_id": col("source.doc_id"),
                "lead": source_offset,
                "theirs": col("source.ours"),
            }
        )
        .drop("source")
    )


def _join_self_repeats_and_matches(
    self_repeats: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per document that has both, with arrays of its self-repeats (``echoes``) and ``matches``."""

    def collect_by_document(df: DataFrame, name: str, *fields: str) -> DataFrame:
        return df.groupBy(*_DOCUMENT_KEYS).agg(
            collect_list(struct(*fields)).alias(name)
        )

    self_repeats = collect_by_document(
        self_repeats, "echoes", "position", "first", "last"
    )
    return self_repeats.join(
        collect_by_document(matches, "matches", "first", "end", "source_id"),
        _DOCUMENT_KEYS,
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("first", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", when(col("first") <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("stretch", F.sum("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "stretch")
        .agg(
            F.min("first").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("stretch")
    )


def _winnow(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor, with the first and last window that selected it, and one per run of self-repeats."""
    for part in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = Words(part["text"])
        hashes = words.hashes()
        windows = words.windows(min_words)
        window_hashes = hash_sequences(hashes, windows, windows + min_words)
        distances = _compute_self_repeat_distances(
            window_hashes, counts_to_segment_ids(words.counts)[windows]
        )
        distinct_windows = windows[distances == 0]
        self_repeats = windows[distances > 0]
        distances = distances[distances > 0]
        build_rows = partial(_build_window_rows, part, words, min_words)
        positions, anchors = _select_anchors(
            hashes, distinct_windows, min_words, anchor_words
        )
        run_first, run_last = _find_window_runs(distinct_windows, positions)
        yield build_rows(
            pa.array(anchors[run_first].view(np.int64)),
            positions[run_first],
            distinct_windows[run_first],
            distinct_windows[run_last],
        )
        run_first, run_last = _find_window_runs(self_repeats, distances)
        yield build_rows(
            pa.nulls(len(run_first), pa.int64()),
            (self_repeats - distances)[run_first],
            self_repeats[run_first],
            self_repeats[run_last],
        )


def _build_window_rows(
    part: pa.RecordBatch,
    words: Words,
    min_words: int,
    anchors: pa.Array,
    position: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per run of windows, with word and byte offsets relative to the start of its document."""
    row = np.searchsorted(words.first, position, "right") - 1
    doc_word_start = words.first[row]
    doc_byte_start = words.origins[row]
    offsets = {
        "position": position - doc_word_start,
        "first": first - doc_word_start,
        "last": last - doc_word_start,
        "byte_start": words.starts[first] - doc_byte_start,
        "byte_end": words.ends[last + min_words - 1] - doc_byte_start,
    }
    key_columns = {name: part[name].take(row) for name in _DOCUMENT_KEYS} | {
        "anchor": anchors
    }
    return pa.record_batch(
        key_columns
        | {name: values.astype(np.int32) for name, values in offsets.items()}
    )


def _compute_self_repeat_distances(
    window_hashes: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Return each window's distance to the previous identical window in the same row, or 0 if there is none."""
    order = np.argsort(window_hashes, kind="stable")
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    earlier = order[duplicate_indices]
    later = order[duplicate_indices + 1]
    distances = np.zeros(len(order), np.int64)
    distances[later] = np.where(row[earlier] == row[later], later - earlier, 0)
    return distances


def _select_anchors(
    hashes: np.ndarray, windows: np.ndarray, min_words: int, anchor_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each window's anchor."""
    starts = np.arange(len(hashes) - anchor_words + 1 if len(windows) else 0)
    ngram_hashes = hash_sequences(hashes, starts, starts + anchor_words)
    positions = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[windows]
    return positions, ngram_hashes[positions]


def _find_window_runs(
    windows: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive windows with equal labels."""
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = np.any(
        [np.diff(windows) != 1, *(label[1:] != label[:-1] for label in labels)], axis=0
    )
    return np.flatnonzero(is_boundary[:-1]), np.flatnonzero(is_boundary[1:])


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    packed = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width = current_width + step
    return (packed & 0xFFFFFFFF).astype(np.int64)


class _SeedExtension(NamedTuple):
    """The result of extending seeds over a batch of excerpts.

    For each word in ``words``, ``hashes`` holds its hash, ``row`` its row index and ``agrees`` whether it matches the
    source. ``starts`` and ``ends`` delimit the matches, and ``unmatched`` holds the start of each unmatched window.
    """

    words: Words
    hashes: np.ndarray
    row: np.ndarray
    agrees: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    unmatched: np.ndarray

    @classmethod
    def of(cls, pairs: pa.RecordBatch, min_words: int) -> _SeedExtension:
        """Extend seeds both ways to the first mismatch, aligning excerpt word 0 with source word ``lead``."""
        doc_words = Words(pairs["ours"])
        source_words = Words(pairs["theirs"])
        hashes = doc_words.hashes()
        row = counts_to_segment_ids(doc_words.counts)
        source_positions = concat_ranges(pairs["lead"].to_numpy(), doc_words.counts)
        is_match = (source_positions >= 0) & (
            source_positions < source_words.counts[row]
        )
        is_match[is_match] = (
            hashes[is_match]
            == source_words.hashes()[
                (source_positions + source_words.first[row])[is_match]
            ]
        )
        starts, ends = find_true_runs(is_match, doc_words.first)
        long_enough = ends - starts >= min_words
        starts = starts[long_enough]
        ends = ends[long_enough]
        is_unmatched = np.zeros(len(hashes), bool)
        is_unmatched[doc_words.windows(min_words)] = True
        is_unmatched[concat_ranges(starts, ends - starts - min_words + 1)] = False
        return cls(
            doc_words, hashes, row, is_match, starts, ends, np.flatnonzero(is_unmatched)
        )

    def spans(
        self,
        pairs: pa.RecordBatch,
        min_words: int,
        positions: np.ndarray,
        anchors: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the matches, then the unmatched windows, merging consecutive ones with the same anchor and position."""
        doc_offsets = pairs["first"].to_numpy() - self.words.first[:-1]

        def build_rows(
            first: np.ndarray,
            end: np.ndarray,
            position: np.ndarray,
            *extra_columns: pa.Array,
        ) -> pa.RecordBatch:
            row, (source_id, anchor, text) = self.row[first], extra_columns
            first, end, position = (
                (indices + doc_offsets[row]).astype(np.int32)
                for indices in (first, end, position)
            )
            columns = [
                *(pairs[name].take(row) for name in _DOCUMENT_KEYS),
                first,
                end,
                source_id,
                anchor,
                position,
                text,
            ]
            return pa.record_batch(
                columns, [field.split()[0] for field in _SPANS_SCHEMA.split(",")]
            )

        null_anchors, null_texts = (
            pa.nulls(len(self.starts), dtype) for dtype in (pa.int64(), pa.string())
        )
        sources = pairs["source_id"].take(self.row[self.starts])
        yield build_rows(
            self.starts, self.ends, self.starts, sources, null_anchors, null_texts
        )
        run_first, run_last = _find_window_runs(self.unmatched, positions, anchors)
        first = self.unmatched[run_first]
        end = self.unmatched[run_last] + min_words
        null_sources = pa.nulls(len(first), pa.int64())
        texts = self.words.texts(first, end)
        yield build_rows(
            first,
            end,
            positions[run_first],
            null_sources,
            anchors[run_first].view(np.int64),
            texts,
        )


def _extend_seeds(
    min_words: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["ours"])
    ):
        extension = _SeedExtension.of(pairs, min_words)
        positions, anchors = _select_anchors(
            extension.hashes, extension.unmatched, min_words, anchor_words
        )
        yield from extension.spans(pairs, min_words, positions, anchors)


def _extend_unmatched_windows(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match windows against their new sources and extend the anchors of those that remain unmatched.

    An anchor extends left if the window has a mismatch on that side, and right otherwise. This depends only on the
    window's words and the source, so identical windows keep identical anchors.
    """
    for pairs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["ours"])
    ):
        extension = _SeedExtension.of(pairs, min_words)
        row = extension.row[extension.unmatched]
        mismatches = np.flatnonzero(~extension.agrees)
        positions = (
            extension.words.first[:-1]
            + pairs["position"].to_numpy()
            - pairs["first"].to_numpy()
        )[row]
        next_mismatch = np.searchsorted(mismatches, positions)
        extend_left = (next_mismatch > 0) & (
            mismatches[next_mismatch - 1] >= extension.unmatched
        )
        stop_positions = mismatches[next_mismatch - extend_left]
        extension_hashes = hash_sequences(
            extension.hashes,
            np.minimum(stop_positions, positions),
            np.maximum(stop_positions, positions) + 1,
        )
        anchors = mix_bits(
            pairs["anchor"].to_numpy()[row].view(np.uint64) * HASH_BASES[1]
            + extension_hashes
            + extend_left
        )
        yield from extension.spans(pairs, min_words, positions, anchors)


def _resolve_self_repeats(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = zip(batch["echoes"], batch["matches"])
        spans_by_doc = [
            _propagate_span_sources(self_repeats.values, matches.values, min_words)
            for self_repeats, matches in docs
        ]
        row = counts_to_segment_ids(
            np.array([len(first) for first, _, _ in spans_by_doc])
        )
        columns = [
            *(batch[name].take(row) for name in _DOCUMENT_KEYS),
            *map(np.concatenate, zip(*spans_by_doc)),
        ]
        yield pa.record_batch(columns, [*_DOCUMENT_KEYS, "first", "end", "source_id"])


def _propagate_span_sources(
    self_repeats: pa.StructArray, matches: pa.StructArray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Propagate sources to one document's self-repeats and return each span's start, end and smallest source id."""
    position, first, last = (field.to_numpy() for field in self_repeats.flatten())
    starts, ends, source_ids = (field.to_numpy() for field in matches.flatten())
    parent = np.arange(max(last.max(), ends.max()) + 1)
    parent[concat_ranges(first, last - first + 1)] = concat_ranges(
        position, last - first + 1
    )
    # Resolve chained self-repeats by pointer jumping: each step halves the path to the first occurrence.
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    sources = np.full(len(parent), _NO_SOURCE)
    counts = ends - starts - min_words + 1
    sources[concat_ranges(starts, counts)] = np.repeat(source_ids, counts)
    windows = np.flatnonzero(sources[parent] != _NO_SOURCE)
    run_first = np.flatnonzero(np.diff(windows, prepend=-min_words - 1) > min_words)
    bounds = windows[run_first], np.maximum.reduceat(windows, run_first) + min_words
    return *(bound.astype(np.int32) for bound in bounds), np.minimum.reduceat(
        sources[parent[windows]], run_first
    )


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, starts, ends in batches:
        for row_slice in iter_slices(texts):
            yield _remove_spans(texts[row_slice], starts[row_slice], ends[row_slice])


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = Words(texts)
    (starts, span_counts), (ends, _) = flatten_lists(starts), flatten_lists(ends)
    row = counts_to_segment_ids(span_counts)
    starts, ends = (np.minimum(bound, words.counts[row]) for bound in (starts, ends))
    word_starts = np.append(words.starts, len(words.data))
    text_ends = words.origins[row + 1]
    byte_starts, byte_ends = (
        np.minimum(word_starts[words.first[row] + bound], text_ends)
        for bound in (starts, ends)
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    span_offsets = counts_to_offsets(span_counts)
    deduplicated = unflatten_texts(
        words.data[keep_mask],
        words.origins - counts_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return pa.StructArray.from_arrays(
        [
            pc.if_else(texts.is_valid(), deduplicated, None),
            words.counts,
            np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        ],
        ["text", "n_words", "n_removed"],
    )
