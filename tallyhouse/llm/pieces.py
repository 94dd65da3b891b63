"""SentencePiece encoding and decoding, with a lookup table of distinct chunks to speed up encoding.

A chunk is a word plus its leading spaces. If no piece spans a word and the spaces after it, a text's token ids are the
concatenation of its chunks' ids. A corpus has far fewer distinct chunks than words, so Spark deduplicates the chunks
and tokenizes each once. The resulting table is broadcast for a map-side join and the ids are reassembled by position,
so no texts or word occurrences are shuffled. If the corpus has more chunks than fit in the table, the rarest are
tokenized once per slice of texts that contains them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    floor,
    log2,
)
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.frames import scratch, with_struct_fields
from tallyhouse.llm.words import (
    counts_to_offsets,
    hash_byte_ranges,
    unflatten_lists,
    iter_slices,
    flatten_texts,
    unflatten_texts,
)

MODEL_NAME = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
# Limits on the broadcast table's row count and bytes per chunk. Neither affects the resulting token ids.
MAX_TABLE_CHUNKS = 1_000_000
MAX_TABLE_CHUNK_BYTES = 48

_SLICE_BYTES = 1 << 22
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes to serialize with tasks. Defaults to ``MODEL_NAME`` in ``TOKENIZER_DIR``.

    Raises ``ValueError`` if the model cannot be applied per chunk: either it has pieces that span a word and a following
    space, or it normalizes text beyond marking the start and spaces.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_NAME)).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
        for piece in processor.id_to_piece(list(range(len(processor))))
    ):
        raise ValueError("the model has pieces that cross white space")
    probe = " A  ﬁ é\t\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError("the model normalises text, or doesn't mark its start")
    return model


def build_chunk_table(
    docs: DataFrame, model: bytes, max_chunks: int = MAX_TABLE_CHUNKS
) -> pa.Table:
    """Build a ``key, chunk, ids`` table, sorted by key, of up to ``max_chunks`` chunks that occur in the most slices."""
    chunks_df = docs.select("text").mapInArrow(_extract_distinct_chunks, "chunk string")
    with scratch() as materialize:
        # Log-scale binning keeps the frequency histogram to a few hundred bins regardless of corpus size.
        frequency_bin = floor(16 * log2(F.count("*"))).alias("reach")
        frequencies_df = materialize(chunks_df.groupBy("chunk").agg(frequency_bin))
        cumulative_count, min_frequency_bin = 0, float("inf")
        for frequency_bin, count in sorted(
            frequencies_df.groupBy("reach").count().collect(), reverse=True
        ):
            if (cumulative_count := cumulative_count + count) <= max_chunks:
                min_frequency_bin = frequency_bin
        frequent_df = frequencies_df.filter(col("reach") >= min_frequency_bin).select(
            "chunk"
        )
        tokenized_df = frequent_df.mapInArrow(
            partial(_segment_chunks, model), "key long, chunk string, ids array<int>"
        )
        return tokenized_df.toArrow().sort_by("key").combine_chunks()


def encode(
    docs: DataFrame, model: bytes, chunk_table: pa.Table | None = None
) -> DataFrame:
    """Add or replace ``ids`` with the token ids of each full text, without BOS or EOS tokens.

    ``chunk_table`` must come from ``build_chunk_table`` with the same model, and is built from ``docs`` by default. The
    choice of table does not affect the result. Null and empty texts produce empty arrays. Rows are encoded independently,
    so document ids, ties and duplicate rows have no effect, and empty input gives empty output.
    """
    return docs.withColumn(
        "ids",
        _encode_text_column(docs, model, chunk_table, "array<int>", lambda _, ids: ids),
    )


def count_tokens(
    docs: DataFrame, model: bytes, chunk_table: pa.Table | None = None
) -> DataFrame:
    """Tokenize like ``encode``, but add only the token count, ``n_tokens``."""
    token_count = _encode_text_column(
        docs,
        model,
        chunk_table,
        "long",
        lambda _, ids: pc.list_value_length(ids).cast(pa.int64()),
    )
    return docs.withColumn("n_tokens", token_count)


def round_trip(
    docs: DataFrame, model: bytes, chunk_table: pa.Table | None = None
) -> DataFrame:
    """Encode and decode in one pass, adding ``ids`` and ``decoded`` (the text as a model would see it)."""

    def add_decoded_text(codec: _Codec, ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return with_struct_fields(
        docs,
        _encode_text_column(
            docs, model, chunk_table, "ids array<int>, decoded string", add_decoded_text
        ),
        ["ids", "decoded"],
    )


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null elements are skipped; null or empty arrays produce ``''``."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Codec(model).decode, batches)

    ids = coalesce(
        array_compact(col("ids").cast("array<int>")), array().cast("array<int>")
    )
    return encoded_df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))


class _Codec:
    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._spelling: tuple[pa.Array, np.ndarray, np.ndarray] | None = None

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Tokenize each chunk. The first space is stripped because the model adds it back, except for empty input."""
        chunk_token_ids = self._processor.encode(
            pc.utf8_slice_codeunits(chunks, 1).to_pylist(), num_threads=1
        )
        space_ids = [self._processor.piece_to_id(WORD_BOUNDARY_MARKER)]
        return pa.array([ids or space_ids for ids in chunk_token_ids], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array, chunk_table: pa.Table) -> pa.Array:
        chunks, first_chunk_indices = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary
        is_cached = np.zeros(len(distinct_chunks), bool)
        cached_ids = pa.array([], _TOKEN_IDS_TYPE)
        if len(chunk_table):
            keys, table_chunks, ids = (
                column.chunk(0) for column in chunk_table.columns
            )
            row_indices = np.minimum(
                np.searchsorted(keys.to_numpy(), _keys(distinct_chunks)),
                len(chunk_table) - 1,
            )
            is_cached = pc.equal(
                table_chunks.take(row_indices), distinct_chunks
            ).to_numpy(zero_copy_only=False)
            cached_ids = ids.take(row_indices[is_cached]).cast(_TOKEN_IDS_TYPE)
        chunk_token_ids = pa.concat_arrays(
            [cached_ids, self.segment(distinct_chunks.filter(~is_cached))]
        )
        lookup_indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        ordered_ids = chunk_token_ids.take(
            lookup_indices[dict_encoded.indices.to_numpy()]
        )
        return unflatten_lists(
            ordered_ids.flatten(),
            np.diff(ordered_ids.offsets.to_numpy()[first_chunk_indices]),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Concatenate piece bytes. Fall back to SentencePiece for control ids or invalid UTF-8, which encoding never emits."""
        self._spelling = self._spelling or self._spell()
        piece_bytes, has_marker, is_special = self._spelling
        flat_ids = ids.flatten().to_numpy()
        lengths = pc.list_value_length(ids).to_numpy()
        if not is_special[flat_ids].any():
            # Strip the leading space from each text's first piece. Stripped variants are in the second half of piece_bytes.
            flat_ids = flat_ids.copy()
            text_starts = counts_to_offsets(lengths)[:-1][lengths > 0]
            flat_ids[text_starts] += len(has_marker) * has_marker[flat_ids[text_starts]]
            data, offsets = flatten_texts(piece_bytes.take(flat_ids))
            texts = unflatten_texts(data, offsets[counts_to_offsets(lengths)])
            if _is_utf8(texts):
                return texts
        return pa.array(
            [self._processor.decode(row) if row else "" for row in ids.to_pylist()],
            pa.string(),
        )

    def _spell(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        processor = self._processor
        vocab_ids = list(range(len(self._processor)))
        pieces = processor.id_to_piece(vocab_ids)
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            for piece, is_byte in zip(pieces, processor.is_byte(vocab_ids))
        ]
        has_marker = np.array(
            [piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces], np.int32
        )
        is_special = np.array(processor.is_control(vocab_ids)) | np.array(
            processor.is_unknown(vocab_ids)
        )
        return (
            pa.array(
                piece_bytes + [value[1:] for value in piece_bytes], pa.large_binary()
            ),
            has_marker,
            is_special,
        )


def _encode_text_column(
    docs: DataFrame,
    model: bytes,
    chunk_table: pa.Table | None,
    return_type: str,
    postprocess: Callable[[_Codec, pa.Array], pa.Array],
) -> Column:
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model) if chunk_table is None else chunk_table
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield postprocess(
                    codec, codec.encode(texts[row_slice], broadcast_table.value)
                )

    return arrow_udf(encode_batches, return_type).asNondeterministic()(col("text"))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks, with boundary markers replaced by spaces, and each text's first chunk index."""
    texts = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), WORD_BOUNDARY_MARKER, " "
    )
    data, text_offsets = flatten_texts(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_chunk_start = np.ones(len(data) + 1, bool)
    is_chunk_start[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    is_chunk_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    return unflatten_texts(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _keys(chunks: pa.Array) -> np.ndarray:
    data, offsets = flatten_texts(chunks)
    return hash_byte_ranges(data, offsets[:-1], offsets[1:]).view(np.int64)


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


def _extract_distinct_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
    ):
        distinct_chunks = _split_into_chunks(texts)[0].unique()
        yield pa.record_batch(
            {
                "chunk": distinct_chunks.filter(
                    pc.less_equal(
                        pc.binary_length(distinct_chunks), MAX_TABLE_CHUNK_BYTES
                    )
                )
            }
        )


def _segment_chunks(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _Codec(model)
    for chunks in (batch["chunk"] for batch in batches):
        yield pa.record_batch(
            {"key": _keys(chunks), "chunk": chunks, "ids": codec.segment(chunks)}
        )
