"""An exact Jaccard self-join on word shingles, implemented as a T-occurrence search.

A document with n shingles can only link with one that appears in at least T = ceil(similarity * n) of its posting
lists.

1. Documents with more than n - T shingles unique to them can't have links and are pruned. This removes most documents.
2. Documents with identical sets are deduplicated to one representative, so exact duplicates are never paired.
3. The index is partitioned by document into buckets (``home``), and near duplicates tend to reside in the same bucket.
   Two linked documents share one of their n - T + 1 rarest shingles (prefix filtering), so a document only probes the
   buckets referenced by those shortest posting lists.
4. A skewed bucket indexes only its documents' differences from its centroid. Most links follow from the sizes of those
   differences and are counted without a search; see ``crowds``.
5. Each bucket is searched with DivideSkip, in cells of bounded size. A cell counts links and returns a spanning forest
   instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import crowds
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.divide_skip import InvertedIndex
from tallyhouse.llm.frames import (
    CheckpointFn,
    get_columns,
    select_id_and_text,
    deduplicate_by_id,
    scratch,
    checkpoint_and_cleanup,
)
from tallyhouse.llm.words import (
    Words,
    counts_to_offsets,
    flatten_lists,
    unflatten_lists,
    counts_to_segment_ids,
    concat_ranges,
    hash_sequences,
    iter_slices,
)
from tallyhouse.operators.joins import lookup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Approximate cell capacity in documents or shingles, whichever is reached first, for each of the index and probe sides.
MAX_CELL_DOCUMENTS = 512
MAX_CELL_SHINGLES = 1 << 20
# Differences from a centroid overlap far less than full sets, so this many count as one document of cell capacity.
_DIFFERENCES_PER_DOCUMENT = 32
_LINKS_SCHEMA = "home long, doc_id long, root long, n_links long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    cell_documents: int = MAX_CELL_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, n_links``, one row per distinct id.

    Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased and compared by
    64-bit hash; a shorter text is a single shingle. Two documents link if the Jaccard similarity of their sets is at
    least ``similarity``, in exact arithmetic. ``n_links`` counts the other documents that a document links with,
    including exact duplicates. ``component_id`` is the smallest id in its connected component, which may be its own.

    Texts that are null or contain no words have no shingles and no links. Rows sharing an id are treated as one
    document, using the greatest text. Rows with a null id are dropped, other columns are ignored, and empty input gives
    an empty result. ``cell_documents`` never affects the result.
    """
    threshold = Fraction(str(similarity))
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1"
        )
    with scratch() as checkpoint:
        sets = checkpoint(
            _build_candidate_sets(
                select_id_and_text(docs), shingle_words, threshold, checkpoint
            )
        )
        doc_digests = sets.select("doc_id", "n_shingles", "digest")
        set_counts = checkpoint(_group_identical_sets(doc_digests))
        distinct_sets = checkpoint(
            sets.select("doc_id", "shingles").join(set_counts.drop("digest"), "doc_id")
        )
        probes = checkpoint(
            _get_probe_buckets(
                checkpoint(_select_prefix_shingles(distinct_sets, threshold))
            )
        )
        candidates = checkpoint(
            lookup(probes, _find_skewed_buckets(probes, cell_documents), ["home"]).join(
                distinct_sets, "doc_id"
            )
        )
        edges = checkpoint(
            _find_similarity_links(candidates, threshold, cell_documents, checkpoint)
        )

        components = find_connected_components(
            edges.select("doc_id", "root"), checkpoint
        ).toDF("doc_id", "component")
        link_counts = edges.groupBy("doc_id").agg(F.sum("n_links").alias("to_others"))
        set_results = set_counts.join(link_counts, "doc_id", "left").join(
            components, "doc_id", "left"
        )
        set_results = set_results.select(
            "digest",
            coalesce("component", "doc_id").alias("component"),
            (coalesce("to_others", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        result = lookup(doc_digests, set_results, ["digest"]).select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return checkpoint_and_cleanup(result)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` component, preserving all columns.

    Rows sharing an id are deduplicated to one with the greatest text. Rows with a null id can't be compared and are
    all kept.
    """
    duplicates = cluster_near_duplicates(docs, shingle_words, similarity).filter(
        col("component_id") < col("doc_id")
    )
    representatives = docs.filter(col("doc_id").isNotNull()).join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    return (
        deduplicate_by_id(representatives)
        .select(*get_columns(docs))
        .union(docs.filter(col("doc_id").isNull()))
    )


def _build_candidate_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction, checkpoint: CheckpointFn
) -> DataFrame:
    """Return each document's shingle count, plus its shingle set and digest unless it provably has no links.

    Pruning a document takes only n - T + 1 shingles unique to it, so this samples a fixed fraction of the hash range,
    twice as wide as that requires. Documents that can't be pruned are searched in full.
    """
    fraction = min(2 * (1 - threshold) + Fraction(1, 64), 1)
    shingles = texts.mapInArrow(
        partial(_extract_partition_shingles, shingle_words, fraction),
        "shingle long, doc_id long",
    )
    id_ranges = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    unique_counts = checkpoint(
        id_ranges.filter(col("doc_id") == col("last_id")).groupBy("doc_id").count()
    )
    # If an id has several different texts, its count covers all of them and can't be used for pruning.
    valid_count = when(
        F.min(xxhash64("text")) == F.max(xxhash64("text")), F.max("count")
    )
    with_counts = texts.join(unique_counts, "doc_id", "left").groupBy("doc_id")
    with_counts = with_counts.agg(
        F.max("text").alias("text"), coalesce(valid_count, lit(0)).alias("count")
    )
    schema = "doc_id long, n_shingles long, shingles array<long>"
    sets = with_counts.mapInArrow(
        partial(_build_shingle_sets, shingle_words, threshold), schema
    )
    digest = struct(
        xxhash64("shingles").alias("a"), xxhash64("n_shingles", "shingles").alias("b")
    )
    return sets.withColumn("digest", when(F.size("shingles") > 0, digest))


def _group_identical_sets(doc_digests: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` and the document count for each distinct shingle set."""
    grouped = doc_digests.filter(col("digest").isNotNull()).groupBy("digest")
    return grouped.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))


def _select_prefix_shingles(distinct_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's n - T + 1 rarest shingles, excluding those unique to it, and its home bucket.

    The bucket id is the smallest ``doc_id`` in the longer of those shingles' posting lists. This concentrates the many
    sets of a long list in a few buckets, regardless of any rarer shingles they share with other sets.
    """
    postings = distinct_sets.select(
        "doc_id", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("doc_id").alias("leader")
    )
    shared = lookup(postings, doc_freqs.filter(col("length") > 1), ["shingle"], "inner")
    # Ranked by descending frequency, the n - T + 1 rarest shingles are those with rank >= T.
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("length"), "shingle")
    )
    in_prefix = (
        col("place") * threshold.denominator
        >= col("size").cast("long") * threshold.numerator
    )
    window = Window.partitionBy("doc_id")
    prefixes = (
        shared.withColumn("place", rank.cast("long"))
        .filter(in_prefix)
        .withColumn("most", F.max("length").over(window))
    )
    bucket = F.min(when(2 * col("length") > col("most"), col("leader"))).over(window)
    return prefixes.select("doc_id", "size", "shingle", bucket.alias("home"))


def _get_probe_buckets(prefixes: DataFrame) -> DataFrame:
    """Return the buckets that each set must probe, including its own."""
    shingle_buckets = prefixes.select(
        "shingle", col("home").alias("visited")
    ).distinct()
    probes = lookup(prefixes, shingle_buckets, ["shingle"], "inner")
    is_resident = (col("home") == col("visited")).alias("resident")
    return probes.select(
        "doc_id", "size", col("visited").alias("home"), is_resident
    ).distinct()


def _capacity_fraction(size: Column, cell_documents: int) -> Column:
    """Return the fraction of an index or probe shard's capacity used by an entry of this size."""
    return greatest(lit(1 / cell_documents), least(size / MAX_CELL_SHINGLES, lit(1.0)))


def _find_skewed_buckets(visits: DataFrame, cell_documents: int) -> DataFrame:
    """Return the buckets that exceed one cell's capacity, with their number of ``residents``."""
    load = F.sum(_capacity_fraction(col("size"), cell_documents)).alias("load")
    return (
        visits.groupBy("home")
        .agg(count_if("resident").alias("residents"), load)
        .filter("load > 1")
        .drop("load")
    )


def _find_similarity_links(
    candidates: DataFrame,
    threshold: Fraction,
    cell_documents: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return ``doc_id, root, n_links``: edges spanning the components, with partial link counts for each set."""
    size = col("size").cast("long")
    p, q = threshold.as_integer_ratio()
    bounds = {
        "needed": expr(f"(size * {p}L + {q - 1}) div {q}"),
        "largest": expr(f"size * {q}L div {p}"),
    }
    candidates = candidates.withColumns(bounds)
    full_sets = candidates.filter(col("residents").isNull()).withColumns(
        {
            "tokens": col("shingles"),
            "weight": crowds.weight(size, lit(0), lit(0), threshold),
            "load": _capacity_fraction(size, cell_documents),
        }
    )

    def search(entries: DataFrame) -> DataFrame:
        cells = _cells(entries.select(*crowds.ENTRY_COLUMNS, "load")).groupBy(
            "home", "shelf", "queue"
        )
        return cells.applyInArrow(lambda cell: _search(cell, threshold), _LINKS_SCHEMA)

    if (skewed := candidates.filter(col("residents").isNotNull())).isEmpty():
        return search(full_sets).drop("home")
    members = crowds.build_member_entries(skewed, threshold, checkpoint)
    groups = checkpoint(crowds.build_group_entries(members, checkpoint))
    load = _capacity_fraction(
        F.size("tokens"), cell_documents * _DIFFERENCES_PER_DOCUMENT
    )
    matches = checkpoint(search(groups.filter("is_doubtful").withColumn("load", load)))
    return (
        search(full_sets)
        .drop("home")
        .unionByName(crowds.links(members, groups, matches, threshold))
    )


def _cells(entries: DataFrame) -> DataFrame:
    """Hash-partition each bucket's residents into index shards (``shelf``) and probes into probe shards (``queue``).

    Entries are replicated so that each pair of an index shard and a probe shard forms exactly one cell.
    """
    is_resident = col("resident")
    load = col("load")
    shard_counts = entries.groupBy("home").agg(
        ceil(F.sum(when(is_resident, load))).alias("shelves"),
        ceil(F.sum(load)).alias("queues"),
    )
    joined = lookup(entries, shard_counts.filter("shelves > 0"), ["home"], "inner")
    index_shard, probe_shard = (
        pmod(xxhash64("doc_id"), col(name)) for name in ("shelves", "queues")
    )
    index_shards, probe_shards = (
        sequence(lit(0), col(name) - 1) for name in ("shelves", "queues")
    )

    def make_cell(index_id: Column, probe_id: Column) -> Column:
        return struct(index_id.alias("shelf"), probe_id.alias("queue"))

    probe_cells = transform(index_shards, lambda i: make_cell(i, probe_shard))
    other_shards = F.filter(probe_shards, lambda j: is_resident & (j != probe_shard))
    replicated = joined.select(
        "*",
        inline(
            concat(
                probe_cells,
                transform(other_shards, lambda j: make_cell(index_shard, j)),
            )
        ),
    )
    roles = {
        "indexed": is_resident & (col("shelf") == index_shard),
        "asks": col("queue") == probe_shard,
    }
    return replicated.withColumns(roles).drop("resident", "load", "shelves", "queues")


def _search(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked entry's smallest reachable id within the cell and its number of links to indexed documents.

    Links guaranteed by the weights alone are excluded, as they are counted in ``crowds``.
    """
    columns = ("doc_id", "copies", "weight", "needed", "largest", "indexed", "asks")
    ids, copies, weights, min_overlaps, max_sizes, is_indexed, is_probe = (
        cell[name].to_numpy() for name in columns
    )
    tokens, sizes = flatten_lists(cell["tokens"])
    sets = np.split(tokens, counts_to_offsets(sizes)[1:-1])
    indexed_rows = np.flatnonzero(is_indexed)
    unit = crowds.unit(threshold)
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    if len(indexed_rows) and len(ids) > 1:
        index = InvertedIndex([sets[row] for row in indexed_rows])
        min_overlaps = np.maximum(
            min_overlaps, -(-(weights + weights[indexed_rows].min()) // unit)
        )
        for row in np.flatnonzero(is_probe & (min_overlaps <= sizes)):
            matches, overlaps = index.search(
                sets[row], int(min_overlaps[row]), int(max_sizes[row])
            )
            matches = indexed_rows[matches]
            pair_weights = weights[row] + weights[matches]
            linked = matches[
                (pair_weights > 0)
                & (pair_weights <= overlaps * unit)
                & (matches != row)
            ]
            n_links[row] = copies[linked].sum()
            if (roots[linked] != roots[row]).any():
                merged_roots = np.append(roots[linked], roots[row])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    matches = (
        cell.select(["home", "doc_id"])
        .append_column("root", [roots])
        .append_column("n_links", [n_links])
    )
    return matches.filter((roots != ids) | (n_links > 0))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes for all texts, including duplicates, and the row index of each hash."""
    words = Words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.first[:-1], counts)
    row_ids = counts_to_segment_ids(counts)
    ends = np.minimum(starts + shingle_words, words.first[row_ids + 1])
    return hash_sequences(words.hashes(), starts, ends).view(np.int64), row_ids


def _extract_partition_shingles(
    shingle_words: int, part: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        hashes, row_ids = _hash_shingles(chunk["text"], shingle_words)
        in_sample = (hashes & 0xFFFF) < int(part * 0x10000)
        yield pa.record_batch(
            {
                "shingle": hashes[in_sample],
                "doc_id": chunk["doc_id"].take(row_ids[in_sample]),
            }
        )


def _build_shingle_sets(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        hashes, row_ids = _hash_shingles(chunk["text"], shingle_words)
        for doc_hashes in np.split(hashes, np.flatnonzero(np.diff(row_ids)) + 1):
            doc_hashes.sort()
        is_distinct = np.ones(len(hashes), bool)
        is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (row_ids[1:] != row_ids[:-1])
        sizes = np.bincount(row_ids[is_distinct], minlength=len(chunk))
        is_candidate = (
            sizes - chunk["count"].to_numpy()
        ) * threshold.denominator >= sizes * threshold.numerator
        shingles = unflatten_lists(
            hashes[is_distinct & is_candidate[row_ids]], sizes * is_candidate
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_shingles": sizes, "shingles": shingles}
        )
