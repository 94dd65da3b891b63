"""Separate candidate duplicates from rows with unique keys, so that only the few candidates need a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from tallyhouse.operators.bitmaps import split_candidate_duplicates
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.parquet import staged

# With a billion distinct keys, about 0.1% collide at this hash width. A false positive is only shuffled unnecessarily.
_FINGERPRINT_BITS = 40


@contextmanager
def repeats_among(
    tables: Sequence[DataFrame], *keys: Column | str
) -> Iterator[Callable[[DataFrame], tuple[DataFrame, DataFrame]]]:
    """Yield a function that splits one of ``tables`` into candidate duplicates and rows with unique ``keys``.

    All rows with equal keys, including null keys, are candidates. Only short hashes are shuffled, but each output
    rescans the table, so it should be deterministic and cheap to read.
    """
    fingerprint = shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS).alias(
        "_print"
    )
    counts_df = (
        union_all(df.select(fingerprint) for df in tables).groupBy("_print").count()
    )
    with staged(
        counts_df.filter("count > 1").drop("count")
    ) as duplicate_fingerprints_df:

        def split_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            candidates_df, unique_df = split_candidate_duplicates(
                df.select("*", fingerprint), duplicate_fingerprints_df
            )
            return candidates_df.drop("_print"), unique_df.drop("_print")

        yield split_candidates
