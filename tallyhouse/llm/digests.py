"""Digests of arbitrarily large groups, for comparing results without collecting them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, shiftright, sort_array

# A group's ids are concatenated in parallel, in chunks whose id range spans this many bits.
_PART_BITS = 16
_BATCH_ROWS = 10_000


def compute_member_digests(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Group by the integer ``keys`` and return the ``sha256`` of the sorted, comma-separated distinct integer members.

    SHA-256 is sequential, so a single task streams a group's chunks in order without holding the group in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        digests = (
            (*key, _sha256(text for *_, text in group))
            for key, group in groupby(rows, lambda row: row[:-1])
        )
        while output_rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.record_batch(
                list(map(pa.array, zip(*output_rows))), [*keys, "sha256"]
            )

    members_csv = array_join(
        sort_array(collect_set(member_col)).cast("array<string>"), ","
    ).alias("listed")
    chunks = df.groupBy(*keys, shiftright(member_col, _PART_BITS).alias("part")).agg(
        members_csv
    )
    sorted_chunks = (
        chunks.repartition(*keys).sortWithinPartitions(*keys, "part").drop("part")
    )
    return sorted_chunks.mapInArrow(
        hash_partition, "".join(f"{key} long, " for key in keys) + "sha256 string"
    )


def _sha256(chunks: Iterator[str]) -> str:
    hasher = hashlib.sha256(next(chunks).encode())
    for chunk in chunks:
        hasher.update(f",{chunk}".encode())
    return hasher.hexdigest()
