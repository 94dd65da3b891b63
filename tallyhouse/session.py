"""Shared job utilities: Spark session setup, working directories, concurrency and retries."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache, wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These settings affect performance only, never results.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A backfill reuses the same few hundred generated classes for every date.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred directories on the driver is faster than launching a job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Adaptive execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}
MAX_RETRIES = 2

Built = TypeVar("Built")
Item = TypeVar("Item")
Step = Callable[[Item], None]
_log = logging.getLogger(__name__)
_config_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**TUNING_CONFIG, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session.

    Each setting is reference-counted and unset when the last context using it exits.
    """
    with _config_lock:
        applied_keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _config_lock:
            for key in applied_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of one per directory, for readers opened in this context."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return by_default(
        spark,
        {
            f"{prefix}.threshold": TUNING_CONFIG[f"{prefix}.threshold"],
            f"{prefix}.parallelism": num_tasks,
        },
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap scan partition size in this context so that each task can sort in memory; Parquet expands tenfold when read."""
    return by_default(spark, {"spark.sql.files.maxPartitionBytes": "32m"})


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tallyhouse/{prefix}_{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory: ``out_dir`` if given, otherwise a new shared path."""
    return out_dir.rstrip("/") if out_dir else new_shared_path(spark, "run")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache a column expression builder per SparkContext, since building each subexpression costs a JVM call."""
    cached = cache(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def create_small_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers on the executors."""
    return spark.createDataFrame(pa.table(columns))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimiser recognises as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one step's last tasks overlap with another's first.

    All steps finish before the first failure is raised, so none is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, items: Iterable[Item], steps: Mapping[Step, Sequence[Step]]
) -> None:
    """Run the items through a pipeline in order, with one thread per step.

    ``steps`` maps each step to its dependencies. A step waits for those, but not for an item's other steps.
    A dependency listed later in ``steps`` refers to that step's run on the previous item.

    All steps finish before the first failure is raised. Work downstream of a failed step is skipped.
    """

    def run_step(step: Step, item: Item, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        step(item)

    latest_futures: dict[Step, Future] = {}
    with ExitStack() as stack:
        pools = {
            step: stack.enter_context(ThreadPoolExecutor(max_workers=1))
            for step in steps
        }
        for item in items:
            for step, dependencies in steps.items():
                upstream_futures = [
                    latest_futures[dep]
                    for dep in (step, *dependencies)
                    if dep in latest_futures
                ]
                latest_futures[step] = pools[step].submit(
                    inheritable_thread_target(spark)(run_step),
                    step,
                    item,
                    upstream_futures,
                )
    for future in latest_futures.values():
        future.result()


def run_with_retries(description: str, operation: Callable[[], None]) -> None:
    """Run ``operation``, retrying up to ``MAX_RETRIES`` times on failure."""
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            return operation()
        except Exception:
            if not retries_left:
                raise
            _log.warning("%s failed; trying again", description, exc_info=True)
