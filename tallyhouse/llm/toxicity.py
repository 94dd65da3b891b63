"""Toxicity classification by k-nearest neighbours, using exact TF-IDF cosine similarity.

Each labelled example is indexed on all its words (lowercase runs of letters and digits). With uniform weights, other
rare words would outweigh a few insults, and neighbours would match on topic rather than tone. Terms selected as
indicative of toxicity (Yang and Pedersen, ICML 1997) therefore get a higher weight and linear term frequency. Because
insults are inflected, stems (fixed-length prefixes of longer words) are added as extra terms when they are indicative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    log,
    xxhash64,
)

from tallyhouse.llm.block_max import BlockMaxIndex, SparseRows
from tallyhouse.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    scratch,
    with_struct_fields,
)
from tallyhouse.llm.words import (
    HASH_BASES,
    hash_byte_ranges,
    flatten_lists,
    unflatten_lists,
    mix_bits,
    counts_to_segment_ids,
    iter_slices,
    flatten_texts,
    unflatten_texts,
)

MAX_EXAMPLES = 5_000
# Number of neighbours that vote, and number of the nearest ones returned as evidence.
NEIGHBOURS, EVIDENCE_NEIGHBOURS = 100, 15
STEM_LETTERS = (3, 5, 7)
INDICATIVE_TERM_WEIGHT = 2
THRESHOLD = 0.5

# Additive smoothing for both classes' votes (squared cosines), so distant neighbours can't produce a confident score.
_DOUBT = 0.005
# Cap votes at that of the neighbour at this rank, so quoting the harmless part of one toxic text isn't flagged.
_MIN_SUPPORT = 3
# An indicative term's toxic rate must exceed the prior by this fraction of the gap between the prior and 1.
_LIFT = 0.25
# Approximate number of terms expected to be selected as indicative by chance.
_EXPECTED_FALSE_TERMS = 0.1
# Texts per search batch. Bounds memory, since a search holds one score per text and row of a block.
_SEARCH_BATCH_ROWS = 256
_VECTORS_SCHEMA = "doc_id long, toxic int, terms array<int>, counts array<int>"
_SEPARATORS = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_EVIDENCE_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]
)
_SCORES_SCHEMA = (
    "score double, predicted int, terms array<string>,"
    " neighbours array<struct<doc_id: long, similarity: double, toxic: int>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The ``terms`` of the vector space. The first ``n_telling`` are the indicative terms, in ascending order."""

    terms: pa.Array
    n_telling: int

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return the term counts of each text, ignoring out-of-vocabulary terms."""
        words, word_counts = _tokenise(texts)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        row_ids = counts_to_segment_ids(word_counts)
        matches = pc.index_in(
            _terms(encoded.dictionary), self.terms[: self.n_telling], skip_nulls=True
        )
        stem_ids = (
            matches.fill_null(-1).to_numpy().reshape(1 + len(STEM_LETTERS), -1)[1:]
        )
        term_ids = (
            mapping[word_ids]
            for mapping in (self._numbers(encoded.dictionary), *stem_ids)
        )
        keys, counts = np.unique(
            np.concatenate([(row_ids << 32 | ids)[ids >= 0] for ids in term_ids]),
            return_counts=True,
        )
        return SparseRows(
            keys.astype(np.int32),
            counts.astype(np.int32),
            np.bincount(keys >> 32, minlength=len(texts)),
        )

    def unit_vectors(self, counts: SparseRows, idf: np.ndarray) -> SparseRows:
        """Return L2-normalised TF-IDF vectors. Term frequency is log-scaled, except for indicative terms."""
        tf = np.where(
            counts.terms < self.n_telling,
            INDICATIVE_TERM_WEIGHT * counts.weights,
            1 + np.log(counts.weights),
        )
        weights = tf * idf[counts.terms]
        row_ids = counts_to_segment_ids(counts.lengths)
        return counts._replace(
            weights=weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        (hashes, term_ids), query_hashes = self._by_hash, _hash_words(words)
        positions = np.searchsorted(hashes[:-1], query_hashes)
        return np.where(hashes[positions] == query_hashes, term_ids[positions], -1)

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_words(self.terms)
        return np.append(np.sort(hashes), np.uint64(0)), np.append(
            np.argsort(hashes), -1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: an ``index`` of the examples' unit vectors, their labels, and the calibration coefficients."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, ...] = (1.0, -1.0, -2.0)

    def nearest(self, counts: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ``k`` nearest examples and their cosine similarities, where 0 means no match."""
        return self.index.search(self.vocabulary.unit_vectors(counts, self.idf), k)

    def votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each text's calibration features: log toxic votes, log clean votes and an intercept term."""
        cap = np.min(
            cosines[:, :_MIN_SUPPORT],
            axis=1,
            where=cosines[:, :_MIN_SUPPORT] > 0,
            initial=1,
            keepdims=True,
        )
        weights = np.minimum(cosines, cap) ** 2
        toxic_votes = (weights * self.labels[rows]).sum(axis=1)
        clean_votes = weights.sum(axis=1) - toxic_votes
        return np.column_stack(
            [
                np.log(toxic_votes + _DOUBT),
                np.log(clean_votes + _DOUBT),
                np.ones(len(rows)),
            ]
        )

    def chances(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each text is toxic, given its neighbours."""
        if not len(self.labels):
            return np.zeros(len(rows))
        return (cosines[:, 0] > 0) / (
            1 + np.exp(-self.votes(rows, cosines) @ self.curve)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1), with document frequencies from all of ``docs``.

    Trains on the full text of a deterministic sample of at most ``max_examples`` labelled documents. This is the only
    limit on the size of the model, which is broadcast to every executor. Scores are calibrated by logistic regression
    on the examples' leave-one-out votes.

    Null labels, null ids and labels without a document are ignored. Conflicting labels resolve to toxic. Rows are
    deduplicated by id, keeping the greatest text. With no examples, every text scores 0.
    """
    texts = select_id_and_text(docs)
    labelled = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter(col("toxic").isin(0, 1))
    labelled = (
        labelled.join(texts, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch() as materialise:
        sample = materialise(
            labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        n_examples, n_toxic = sample.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        examples = materialise(
            deduplicate_by_id(texts.join(broadcast(sample), "doc_id"))
        )
        term_stats = materialise(
            examples.mapInArrow(
                _compute_term_statistics,
                "term string, toxic long, clean long, contexts long",
            )
        )
        vocabulary = _build_vocabulary(term_stats, (n_toxic + 1) / (n_examples + 2))
        vocabulary_bc = _broadcast_pickled(docs, vocabulary)
        idf = _compute_idf(docs, vocabulary_bc, len(vocabulary.terms))
        vectors = materialise(
            examples.mapInArrow(
                partial(_vectorise_examples, vocabulary_bc), _VECTORS_SCHEMA
            )
        )
        return _calibrate_model(
            ToxicityModel(
                vocabulary, idf, *_build_index(vectors, vocabulary, idf), n_neighbours
            ),
            vectors,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score`` (toxicity probability), ``predicted`` (1 if score >= 0.5) and the evidence columns.

    The evidence is the text's indicative ``terms`` and its ``neighbours``: the id, cosine similarity and label of the
    nearest examples, with ties broken by the smaller id. Scores depend only on the full text, so duplicate rows score
    the same. A text that shares no word with any example, including a null or empty text, has no neighbours and
    scores 0. Empty input returns an empty DataFrame.
    """
    model_bc = _broadcast_pickled(docs, model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(model_bc.value)
        chunks = (texts[span] for texts in batches for span in iter_slices(texts))
        return (
            _score_texts(local_model, texts) for texts in _iter_search_batches(chunks)
        )

    scores = arrow_udf(score, _SCORES_SCHEMA).asNondeterministic()(col("text"))
    return with_struct_fields(
        docs, scores, ["score", "predicted", "terms", "neighbours"]
    )


def _broadcast_pickled(df: DataFrame, value: Vocabulary | ToxicityModel) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value))


def _iter_search_batches(
    chunks: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        chunk.slice(start, _SEARCH_BATCH_ROWS)
        for chunk in chunks
        for start in range(0, len(chunk), _SEARCH_BATCH_ROWS)
    )


def _build_vocabulary(term_stats: DataFrame, prior: float) -> Vocabulary:
    indicative_terms = _select_indicative_terms(_count_term_support(term_stats), prior)
    words = (
        term_stats.select("term")
        .filter(~col("term").endswith("*"))
        .distinct()
        .toArrow()["term"]
        .combine_chunks()
    )
    other_terms = words.filter(pc.invert(pc.is_in(words, indicative_terms))).sort()
    return Vocabulary(
        pa.concat_arrays([indicative_terms, other_terms]), len(indicative_terms)
    )


def _count_term_support(term_stats: DataFrame) -> DataFrame:
    """Count toxic and clean examples per term. Exact and near duplicates of a toxic text add no evidence, so the toxic
    count is capped at the term's estimated number of distinct contexts (the words on either side).
    """
    totals = term_stats.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        bit_count(bit_or("contexts")).alias("bits"),
    )
    # Estimate distinct contexts from the 64-bit bitmap by linear counting. A saturated bitmap applies no cap.
    n_contexts = F.round(-64 * log(1 - col("bits") / 64))
    return totals.select(
        "term", least(col("toxic"), n_contexts).alias("toxic"), "clean"
    ).filter(col("toxic") >= 3)


def _select_indicative_terms(counts: DataFrame, prior: float) -> pa.Array:
    """Select toxic terms by a likelihood-ratio test against the prior, corrected for multiple comparisons."""
    toxic, clean = col("toxic"), col("clean")
    rate = toxic / (toxic + clean)
    log_ratio = toxic * log(rate / prior) + coalesce(
        clean * log((1 - rate) / (1 - prior)), lit(0.0)
    )
    min_log_ratio = math.log((counts.count() + 1) / _EXPECTED_FALSE_TERMS)
    indicative_terms = counts.filter(
        (rate > prior + _LIFT * (1 - prior)) & (log_ratio >= min_log_ratio)
    )
    return indicative_terms.select("term").toArrow()["term"].combine_chunks().sort()


def _compute_idf(docs: DataFrame, vocabulary: Broadcast, n_terms: int) -> np.ndarray:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        local_vocabulary = cloudpickle.loads(vocabulary.value)
        totals = np.zeros(n_terms + 1, np.int64)
        for texts in (
            batch["text"][span]
            for batch in batches
            for span in iter_slices(batch["text"])
        ):
            totals[:-1] += np.bincount(
                local_vocabulary.counts(texts).terms, minlength=n_terms
            )
            totals[-1] += len(texts)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "documents": totals[totals > 0]}
        )

    counts = (
        docs.select("text")
        .mapInArrow(count_docs, "term long, documents long")
        .groupBy("term")
        .sum("documents")
    )
    totals, (term_ids, doc_counts) = np.zeros(n_terms + 1), counts.toArrow().columns
    totals[term_ids.to_numpy()] = doc_counts.to_numpy()
    return np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1


def _build_index(
    vectors: DataFrame, vocabulary: Vocabulary, idf: np.ndarray
) -> tuple[BlockMaxIndex, np.ndarray]:
    # Sort by label and most frequent term (a proxy for language) so that similar examples share index blocks.
    top_term = get(
        "terms", array_position("counts", array_max("counts")).cast("int") - 1
    )
    table = vectors.orderBy("toxic", top_term, "doc_id").toArrow()
    (terms, lengths), (counts, _) = flatten_lists(table["terms"]), flatten_lists(
        table["counts"]
    )
    unit_vectors = vocabulary.unit_vectors(SparseRows(terms, counts, lengths), idf)
    return (
        BlockMaxIndex(table["doc_id"].to_numpy(), unit_vectors),
        table["toxic"].to_numpy(),
    )


def _calibrate_model(model: ToxicityModel, vectors: DataFrame) -> ToxicityModel:
    model_bc = _broadcast_pickled(vectors, model)

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = cloudpickle.loads(model_bc.value)
        for batch in _iter_search_batches(batches):
            (terms, lengths), (counts, _) = flatten_lists(
                batch["terms"]
            ), flatten_lists(batch["counts"])
            rows, cosines = local_model.nearest(
                SparseRows(terms, counts, lengths), local_model.neighbours + 1
            )
            is_self_match = (
                local_model.index.ids[rows] == batch["doc_id"].to_numpy()[:, None]
            )
            other_indices = np.argsort(is_self_match, kind="stable")[:, :-1]
            votes = local_model.votes(
                *(
                    np.take_along_axis(values, other_indices, 1)
                    for values in (rows, cosines)
                )
            )
            yield batch.select(["doc_id", "toxic"]).append_column(
                "votes", pa.array(votes.tolist())
            )

    scored = vectors.mapInArrow(
        leave_one_out, "doc_id long, toxic int, votes array<double>"
    ).toArrow()
    scored = scored.sort_by("doc_id")
    votes = flatten_lists(scored["votes"])[0].reshape(-1, len(model.curve))
    return replace(
        model,
        curve=_fit_platt_scaling(
            votes, scored["toxic"].to_numpy(), np.array(model.curve)
        ),
    )


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit Platt scaling by damped Newton steps. A unit L2 penalty keeps the fit near ``prior`` on small samples."""
    coefficients = prior
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (probs - labels) + coefficients - prior
        step = np.linalg.solve(
            features.T @ (features * (probs * (1 - probs))[:, None])
            + np.eye(len(prior)),
            gradient,
        )
        coefficients = coefficients - step / max(1.0, 4 * np.abs(step).max())
    return tuple(coefficients.tolist())


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text. A text's first or last token may be empty."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = flatten_texts(normalised)
    words = pc.ascii_split_whitespace(unflatten_texts(_SEPARATORS.take(data), offsets))
    return words.flatten(), np.diff(words.offsets.to_numpy())


def _terms(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = {
        n: pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in STEM_LETTERS
    }
    return pa.concat_arrays(
        [
            pc.if_else(pc.greater(lengths, n), terms, None)
            for n, terms in {0: words, **stems}.items()
        ]
    )


def _compute_term_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[span] for batch in batches for span in iter_slices(batch["text"])
    ):
        words, word_counts = _tokenise(chunk["text"])
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        word_ids = words.indices.to_numpy()
        hashes, row_ids = _hash_words(distinct_words)[word_ids], counts_to_segment_ids(
            word_counts
        )
        prev_hashes, next_hashes = (
            np.roll(hashes, shift) * (np.roll(row_ids, shift) == row_ids)
            for shift in (1, -1)
        )
        context_bits = np.uint64(1) << (
            mix_bits(prev_hashes * HASH_BASES[0] + next_hashes) & 63
        )
        encoded = _terms(distinct_words).dictionary_encode()
        n_terms = len(encoded.dictionary)
        # Count each term once per text, using the context of its first occurrence.
        positions = np.sort(np.unique(row_ids << 32 | word_ids, return_index=True)[1])
        term_ids = (
            encoded.indices.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(STEM_LETTERS), -1)[:, word_ids[positions]]
            .ravel()
        )
        term_ids, positions = (
            term_ids[term_ids >= 0],
            np.tile(positions, 1 + len(STEM_LETTERS))[term_ids >= 0],
        )
        _, first_indices = np.unique(
            row_ids[positions] << 32 | term_ids, return_index=True
        )
        term_ids = term_ids[first_indices]
        positions = positions[first_indices]
        is_toxic = chunk["toxic"].to_numpy()[row_ids[positions]] == 1
        context_bitmaps = np.zeros(n_terms, np.uint64)
        np.bitwise_or.at(
            context_bitmaps, term_ids[is_toxic], context_bits[positions[is_toxic]]
        )
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "toxic": np.bincount(term_ids[is_toxic], minlength=n_terms),
                "clean": np.bincount(term_ids[~is_toxic], minlength=n_terms),
                "contexts": context_bitmaps.view(np.int64),
            }
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_texts(words)
    return hash_byte_ranges(data, offsets[:-1], offsets[1:])


def _vectorise_examples(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    local_vocabulary = cloudpickle.loads(vocabulary.value)
    for chunk in (
        batch[span] for batch in batches for span in iter_slices(batch["text"])
    ):
        terms, counts, lengths = local_vocabulary.counts(chunk["text"])
        columns = [
            chunk["doc_id"],
            chunk["toxic"],
            unflatten_lists(terms, lengths),
            unflatten_lists(counts, lengths),
        ]
        yield pa.record_batch(columns, ["doc_id", "toxic", "terms", "counts"])


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    counts = model.vocabulary.counts(texts)
    rows, cosines = model.nearest(counts, model.neighbours)
    scores = model.chances(rows, cosines)
    is_evidence = cosines > 0
    is_indicative = counts.terms < model.vocabulary.n_telling
    is_evidence[:, EVIDENCE_NEIGHBOURS:] = False
    evidence = [
        model.index.ids[rows[is_evidence]],
        cosines[is_evidence],
        model.labels[rows[is_evidence]],
    ]
    n_indicative = np.bincount(
        counts_to_segment_ids(counts.lengths)[is_indicative], minlength=len(texts)
    )
    return pa.StructArray.from_arrays(
        [
            scores,
            (scores >= THRESHOLD).astype(np.int32),
            unflatten_lists(
                model.vocabulary.terms.take(counts.terms[is_indicative]), n_indicative
            ),
            unflatten_lists(
                pa.StructArray.from_arrays(evidence, fields=_EVIDENCE_TYPE),
                is_evidence.sum(axis=1),
            ),
        ],
        ["score", "predicted", "terms", "neighbours"],
    )
