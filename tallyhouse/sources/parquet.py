"""Write Parquet tables for job outputs and intermediate checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tallyhouse.session import new_shared_path, resolve_output_dir
from tallyhouse.sources.files import HadoopFileSystem

# IDs and timestamps take about a third less space than with Spark's default, Snappy.
CODEC = "zstd"
# Parquet input size at or above which a few extra jobs are run to avoid a shuffle. It never affects results.
LARGE_BYTES = 1 << 21


def is_large(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files total at least ``LARGE_BYTES``, without running a Spark job."""
    sizes = (
        HadoopFileSystem(rows.sparkSession, uri).size(unquote(uri))
        for uri in rows.inputFiles()
    )
    return any(total >= LARGE_BYTES for total in accumulate(sizes))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. An existing path is never overwritten."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=CODEC)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written.select(*rows.columns) if partition_by else written


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write a table atomically via a rename unless it already exists, and return the table at ``path``."""
    fs = HadoopFileSystem(rows.sparkSession, path)
    temp_path = f"{path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
    if not fs.exists(path):
        rows.write.parquet(temp_path)
        fs.publish_folder(temp_path, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_result(
    rows: DataFrame, out_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's only table as ``name`` in its output directory."""
    return write_table(
        rows, f"{resolve_output_dir(rows.sparkSession, out_dir)}/{name}", partition_by
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame once for reuse by multiple consumers.

    The data is written to the shared checkpoint directory, so it survives executor loss, and downstream
    plans start from a table whose size Spark knows and whose columns it can prune.
    """
    return write_table(rows, new_shared_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on exit. All consumers must finish inside the ``with`` block."""
    staging_dir = new_shared_path(rows.sparkSession, "stage")
    try:
        yield write_table(rows, staging_dir, partition_by)
    finally:
        HadoopFileSystem(rows.sparkSession, staging_dir).remove(staging_dir)
