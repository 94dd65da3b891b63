"""Persist stage tables in a folder so that an interrupted run can resume."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tallyhouse.llm.frames import freeing_shuffles
from tallyhouse.sources.files import HadoopFileSystem


class RunFolder:
    """Stores the tables derived from one set of ``inputs``, which must be DataFrames read directly from files.

    Raises ``ValueError`` if the folder was created for different input files or the files have since changed, because
    its stale tables would be mistaken for completed stages. Files are identified by path, size and modification time.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: Mapping[str, DataFrame]):
        self._spark = spark
        self._root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)
        fingerprints = {
            name: _fingerprint_input_files(df) for name, df in inputs.items()
        }
        path = f"{self._root}/inputs.json"
        if not self._files.exists(path):
            self._files.publish_text(path, json.dumps(fingerprints))
        elif json.loads(self._files.read_text(path)) != fingerprints:
            raise ValueError(
                f"{root} holds a run on other input files; choose a new folder"
            )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the named table, first building and atomically publishing it if it doesn't exist."""
        path = f"{self._root}/{name}"
        if not self._files.exists(path):
            df = build()
            staging_path = f"{self._root}/_draft_{uuid.uuid4().hex}"
            try:
                with freeing_shuffles(self._spark):
                    df.write.parquet(staging_path)
                self._files.publish_folder(staging_path, path)
            finally:
                self._files.remove(staging_path)
        return self._spark.read.parquet(path)


def _fingerprint_input_files(df: DataFrame) -> int | None:
    metadata = df.metadataColumn("_metadata")
    file_hashes = df.select(
        xxhash64(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ).alias("file")
    )
    return file_hashes.distinct().agg(bit_xor("file")).first()[0]
