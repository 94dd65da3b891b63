"""Versioned Parquet tables with atomic commits that replace only the files affected by a write.

Overwriting a Parquet table is neither atomic nor safe for concurrent readers. Each write therefore goes to a new
directory, and a small commit file then lists the directories or files that make up each period partition::

    fct_order/data/<write>/period=2947/...     data files, partitioned by period of the table's date column
    fct_order/changes/<write>/...              change records of one write, as supplied by the caller
    fct_order/masks/<write>/...                deletion vectors: a bit per replaced row still in a large file
    fct_order/commits/00000007                 {"parts": {"2947": ["data/<write>/period=2947"], ...}, ...}

A read scans those paths and applies the deletion vectors. A failed write leaves an orphan directory that no commit
references. Key lookups use native Parquet features: files are sorted by key, and each row group has a Bloom filter.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    floor,
    lit,
    spark_partition_id,
    unix_date,
    unix_seconds,
)
from pyspark.sql.types import DateType, StructType

from tallyhouse.functions.dates import SECONDS_PER_DAY, utc_day
from tallyhouse.operators.bitmaps import (
    BLOCK_SCHEMA,
    words_to_blocks,
    blocks_to_words,
    holds,
    bit_position_exprs,
    sieve,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.validation import build_cast_exprs, conform_to_schema
from tallyhouse.session import (
    create_empty_df,
    limit_listing_parallelism,
    limit_scan_partition_size,
)
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.parquet import CODEC, is_large, write_table
from tallyhouse.sources.scan_filters import (
    build_in_predicate,
    bloom_filter_options,
    build_covering_predicates,
)

# The change type of a written row. A file is rewritten only if a row is removed from it, so writers should mark keys
# known to be new as ADDS. A NOTHING row is only kept in the change records.
EFFECT_COLUMN = "effect"
ADDS = "adds"
REPLACES = "replaces"
DELETES = "deletes"
NOTHING = "nothing"
# Columns for a stored row's file path and the UTC date stored with a timestamped row. With deletion vectors enabled,
# the path is followed by ``#`` and the row's index in the file.
FILE, DAY = "stored_in", "dt"
# A scanned row's physical location, and the join condition under which the ``mask`` table marks it as deleted.
ROW_LOCATION_EXPRS = ("_metadata.file_path AS _path", "_metadata.row_index AS _row")
IS_DELETED_EXPR = (
    f"mask.file = substring_index(_path, '/', -4) AND {holds('mask', '_row')}"
)
PERIOD_DAYS = 7
UNDATED = "undated"
# Maximum number of keys pushed down to the scan as an IN predicate.
PROBE_KEYS = 2048
# Minimum rows of one period per file to justify writing without a shuffle.
_FILE_ROWS = 50_000
_FILE_PATH_EXPR = f"substring_index({FILE}, '#', 1)"

Transform = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``batches`` maps each writer to its last batch number and the version it committed.

    ``mask`` is the directory of deletion vectors for the ``masked`` files.
    """

    version: int
    period_days: int
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    batches: Mapping[str, Sequence[int]] = field(default_factory=dict)
    changes: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    mask: str | None = None
    masked: Sequence[str] = ()


class VersionedTable:
    """A table with a declared schema that upserts rows by ``key``.

    Without a key, rows are appended. With ``dated_by``, a date or timestamp column, rows are partitioned into periods
    of ``period_days`` UTC days. The period length is fixed by the first write. A custom ``publish`` callback can take
    over writing the commit files, to reject or track commits.

    With ``masks_rows``, a large file with few removed rows gets a deletion vector instead of a rewrite, so scattered
    updates don't rewrite the whole history. Writers must then supply the ``FILE`` of each replaced or deleted row.
    Appended rows are shuffled into a few files; disable ``gathers`` if they arrive one period at a time.
    """

    # Compact a period once it has this many directories, skipping any large one that holds most of its data.
    max_folders = 16
    # Rewrite a file immediately if it is below the minimum size or about a third of its rows are deleted.
    min_masked_bytes, bytes_per_masked_row = 1 << 19, 64

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str] = (),
        dated_by: str | None = None,
        period_days: int = PERIOD_DAYS,
        publish: Callable[[str, str], None] | None = None,
        masks_rows: bool = False,
        gathers: bool = True,
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by
        self._masks_rows = masks_rows
        self._gathers = gathers
        self._files = HadoopFileSystem(spark, root)
        self._publish = publish or self._files.publish_text
        self._commits = {-1: Commit(-1, period_days)}
        self._own_writes: set[str] = set()

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._files.make_folder(f"{self.root}/commits")

    def latest(self) -> Commit:
        """Return the latest commit, or an empty snapshot if nothing has been committed."""
        # Versions are contiguous, so exponential search finds the latest in a few checks even for a long history.
        version, stride = max(self._commits), 1
        while stride:
            if self._files.exists(self._commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return self.at(version)

    def at(self, version: int) -> Commit:
        """Return the commit for ``version``; -1 is the empty table."""
        if version not in self._commits:
            commit = Commit(
                **json.loads(self._files.read_text(self._commit_path(version)))
            )
            self._commits = {**self._commits, version: commit}
        return self._commits[version]

    def history(self) -> Iterator[Commit]:
        """Iterate over all commits, latest first."""
        return map(self.at, range(self.latest().version, -1, -1))

    def last_note(self, name: str) -> Any:
        """Return the latest commit metadata value for ``name``, or None."""
        return next(
            (commit.notes[name] for commit in self.history() if name in commit.notes),
            None,
        )

    def find(self, batch_id: BatchId) -> Commit | None:
        """Return this batch's commit, however old, or None. Lets a retry detect that its write succeeded."""
        entry = self.latest().batches.get(batch_id.writer)
        while entry and entry[0] > batch_id.number:
            entry = self.at(entry[1] - 1).batches.get(batch_id.writer)
        return self.at(entry[1]) if entry and entry[0] == batch_id.number else None

    def is_blank(self) -> bool:
        """Return whether the table has no commits."""
        return self.latest().version < 0

    def periods_of(
        self, rows: DataFrame, column: str, margin_seconds: int = 0
    ) -> set[str]:
        """Collect the periods within ``margin_seconds`` of any value in ``column``; the date range bounds the count."""
        if not self.dated_by:
            return {UNDATED}
        bounds_df = rows.select(
            self._period(rows, column, -margin_seconds),
            self._period(rows, column, margin_seconds),
        )
        bounds = bounds_df.distinct().collect()
        periods = {
            str(period)
            for first, last in bounds
            if first is not None
            for period in range(first, last + 1)
        }
        return periods | {UNDATED for first, _ in bounds if first is None}

    def periods_on(self, days: Iterable[date]) -> set[str]:
        """Return the periods that contain the given dates."""
        period_days = self.latest().period_days
        return {str((day - date(1970, 1, 1)).days // period_days) for day in days}

    def read(
        self, commit: Commit | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table as of ``commit`` (default: latest), pruning partitions to ``periods`` if given."""
        commit = commit or self.latest()
        return self._rows(commit, _get_data_paths(commit, periods))

    def locate(
        self, commit: Commit | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's ``FILE`` column."""
        commit = commit or self.latest()
        return self._located(commit, _get_data_paths(commit, periods))

    def probe(
        self,
        rows: DataFrame,
        commit: Commit | None = None,
        periods: Collection[str] | None = None,
        key_only: bool = False,
    ) -> DataFrame:
        """Like ``locate``, but only rows matching ``rows`` on the first key column are guaranteed to be included.

        For a few keys, Bloom filters prune the row groups. For many, ``build_covering_predicates`` prunes them and
        ``sieve`` drops nearly all non-matching rows during the scan. A table with deletion vectors expects scattered
        keys and returns these candidates directly. Other tables scan the key column first, then read only the files
        with a match. With ``key_only``, the matches are returned without that second read.
        """
        key, commit = self.key[0], commit or self.latest()
        keys = rows.select(key).dropna()
        paths = _get_data_paths(commit, periods)
        if not paths:
            return self._located(commit, paths)
        if len(key_values := keys.limit(PROBE_KEYS + 1).toArrow()[key]) <= PROBE_KEYS:
            return self._located(
                commit,
                paths,
                lambda df: df.filter(build_in_predicate(key, key_values.to_pylist())),
            )
        candidates_df = self._located(
            commit,
            paths,
            lambda df: sieve(
                union_all(map(df.where, build_covering_predicates(keys))), keys
            ),
        )
        if self._masks_rows and not key_only:
            return candidates_df
        matched_df = candidates_df.join(keys, key, "left_semi")
        return (
            matched_df
            if key_only
            else self._located(commit, _collect_file_paths(matched_df))
        )

    def before(self, batch_id: BatchId) -> Commit:
        """Return the snapshot preceding this batch, committed or not, so that retries read the same input."""
        commit = self.find(batch_id)
        return self.at(commit.version - 1) if commit else self.latest()

    def written_by(self, commit: Commit, extra: str = "") -> DataFrame:
        """Read the rows passed to the write behind ``commit``. ``extra`` declares additional columns as DDL."""
        return self._scan([commit.changes], extra)

    def replace(self, rows: DataFrame) -> Commit:
        """Overwrite the whole table with ``rows``."""
        previous = self.latest()
        return self._swap(
            previous,
            _get_data_paths(previous),
            conform_to_schema(rows, self.schema, self.root),
        )

    def amend(
        self, row_filter: Transform, transform: Transform, batch_id: BatchId
    ) -> Commit:
        """Apply ``transform`` to every file with a row matching ``row_filter``. Idempotent per ``batch_id``."""
        if existing_commit := self.find(batch_id):
            return existing_commit
        previous = self.latest()
        files = _collect_file_paths(row_filter(self.locate(previous)))
        return self._swap(
            previous,
            files,
            conform_to_schema(
                transform(self._rows(previous, files)), self.schema, self.root
            ),
            batch_id,
        )

    def replace_days(
        self, days: Collection[date], rows: DataFrame, batch_id: BatchId
    ) -> Commit:
        """Overwrite ``days`` with ``rows``; ``dated_by`` must be a date column. Idempotent per ``batch_id``."""
        if existing_commit := self.find(batch_id):
            return existing_commit
        previous = self.latest()
        periods = self.periods_on(days)
        unchanged_df = self.read(previous, periods).filter(
            ~col(self.dated_by).isin(list(days))
        )
        rows = unchanged_df.unionByName(conform_to_schema(rows, self.schema, self.root))
        return self._swap(previous, _get_data_paths(previous, periods), rows, batch_id)

    def write(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Merge ``rows`` into the table, or append them if it has no key. Idempotent per ``batch_id``.

        Without an ``effect`` column, every row is an upsert. At most one row per key may have an effect. Columns
        outside the schema are kept for ``written_by``. A ``FILE`` column, or failing that ``previous_<dated_by>``,
        locates the replaced rows and avoids a key lookup.
        """
        if batch_id and (existing_commit := self.find(batch_id)):
            return existing_commit
        previous = self.latest()
        extra_cols = (
            f"`{name}`" for name in rows.columns if name not in self.schema.names
        )
        df = rows.selectExpr(*build_cast_exprs(self.schema), *extra_cols)
        if self.key:
            folder = f"changes/{self._new_write()}"
            df = (
                df
                if EFFECT_COLUMN in df.columns
                else df.withColumn(EFFECT_COLUMN, lit(REPLACES))
            )
            changes_df = write_table(df, f"{self.root}/{folder}")
            removed_df = changes_df.filter(col(EFFECT_COLUMN).isin(REPLACES, DELETES))
            output_df = changes_df.filter(
                col(EFFECT_COLUMN).isin(ADDS, REPLACES)
            ).select(*self.schema.names)
            rewrite_paths = self._paths_holding(previous, removed_df)
            if (
                self._masks_rows
                and FILE in removed_df.columns
                and self._needs_mask(previous, rewrite_paths)
            ):
                previous, rewrite_paths = self._without(previous, removed_df)
                output_df = output_df.unionByName(self._rows(previous, rewrite_paths))
            elif rewrite_paths:
                unchanged_df = self._rows(previous, rewrite_paths).join(
                    removed_df.select(*self.key), self.key, "left_anti"
                )
                output_df = output_df.unionByName(unchanged_df)
            commit = self._swap(
                previous, rewrite_paths, output_df, batch_id, folder, notes
            )
        else:
            commit = self._swap(previous, (), df, batch_id, None, notes, is_append=True)
        folders = {
            period: set(map(folder_of, paths)) for period, paths in commit.parts.items()
        }
        if periods_to_compact := [
            period for period in folders if len(folders[period]) >= self.max_folders
        ]:
            excluded = {
                folder
                for period in periods_to_compact
                for folder in self._bulk(folders[period])
            }
            paths_to_compact = [
                path
                for path in _get_data_paths(commit, periods_to_compact)
                if folder_of(path) not in excluded
            ]
            self._swap(commit, paths_to_compact, self._rows(commit, paths_to_compact))
        return commit

    def purge(self) -> None:
        """Rewrite the files with deletion vectors, so that no live file contains a deleted or replaced row."""
        if (previous := self.latest()).masked:
            self._swap(previous, previous.masked, self._rows(previous, previous.masked))

    def touch(self) -> None:
        """Create an empty commit, so that any in-flight write based on the previous version fails."""
        previous = self.latest()
        self._commit(
            replace(previous, version=previous.version + 1, changes=None, notes={})
        )

    def superseded(self) -> list[str]:
        """List the paths the latest snapshot doesn't need. Deleting them breaks time travel and ``written_by``."""
        latest = self.latest()
        live_paths = {*_get_data_paths(latest), *filter(None, [latest.mask])}
        partly_live = set(map(folder_of, live_paths)) - live_paths
        folders = (
            folder
            for write_dir in self._inside("data")
            for folder in self._inside(write_dir)
        )
        paths = (
            path
            for folder in folders
            for path in (self._inside(folder) if folder in partly_live else [folder])
        )
        auxiliary_paths = (*self._inside("changes"), *self._inside("masks"))
        return [
            f"{self.root}/{path}"
            for path in (*paths, *auxiliary_paths)
            if path not in live_paths
        ]

    def expire(self) -> list[str]:
        """Delete superseded paths written by this instance. Return those of other runs, for a retention policy."""
        for path in self.superseded():
            if path.removeprefix(self.root).split("/")[2] in self._own_writes:
                self._files.remove(path)
        return self.superseded()

    def _bulk(self, folders: Collection[str]) -> list[str]:
        """Return the directory, if any, that is larger than both ``min_masked_bytes`` and all the others combined."""
        sizes = {
            folder: self._files.size(f"{self.root}/{folder}") for folder in folders
        }
        threshold_bytes = max(self.min_masked_bytes, sum(sizes.values()) / 2)
        return [folder for folder, size in sizes.items() if size > threshold_bytes]

    def _paths_holding(self, commit: Commit, removed_df: DataFrame) -> list[str]:
        if not self.dated_by or not commit.parts:
            return _get_data_paths(commit)
        if FILE in removed_df.columns:
            return _collect_file_paths(removed_df)
        date_col = (
            self.dated_by if self.dated_by in self.key else f"previous_{self.dated_by}"
        )
        if date_col in removed_df.columns:
            return _get_data_paths(commit, self.periods_of(removed_df, date_col))
        return _collect_file_paths(
            self.probe(removed_df, commit, key_only=True).join(
                removed_df, self.key, "left_semi"
            )
        )

    def _needs_mask(self, commit: Commit, affected_files: Sequence[str]) -> bool:
        """Return whether any affected file already has a deletion vector or is large enough for one."""
        if _has_deleted_rows(commit, affected_files):
            return True
        return any(
            self._files.size(f"{self.root}/{file}") >= self.min_masked_bytes
            for file in affected_files
        )

    def _without(
        self, commit: Commit, removed_df: DataFrame
    ) -> tuple[Commit, list[str]]:
        """Add ``removed_df`` to the deletion vectors; return the updated snapshot and the files to rewrite now."""
        positions_df = removed_df.selectExpr(
            f"{_FILE_PATH_EXPR} AS file",
            f"bigint(substring_index({FILE}, '#', -1)) AS _row",
        )
        bits_df = positions_df.dropna().selectExpr("file", *bit_position_exprs("_row"))
        if commit.mask:
            bits_df = bits_df.union(
                blocks_to_words(
                    self._mask(commit).filter(
                        build_in_predicate("file", commit.masked)
                    ),
                    "file",
                )
            )
        words_df = bits_df.groupBy("file", "word").agg(
            expr("sum(bit_count(bits)) n"), expr("bit_or(bits) bits")
        )
        counts = (
            words_df.groupBy("file").agg(F.sum("n"), F.sum(bit_count("bits"))).collect()
        )
        live_paths = set(_get_data_paths(commit))
        deleted_counts = {file: distinct for file, _, distinct in counts}
        if any(
            total != distinct or live_paths.isdisjoint({file, folder_of(file)})
            for file, total, distinct in counts
        ):
            raise FileNotFoundError(
                f"{self.root} has changed since this write looked for its rows"
            )

        def needs_rewrite(file: str) -> bool:
            threshold_bytes = max(
                self.min_masked_bytes, deleted_counts[file] * self.bytes_per_masked_row
            )
            return self._files.size(f"{self.root}/{file}") < threshold_bytes

        folder = f"masks/{self._new_write()}"
        words_to_blocks(bits_df, "file").write.parquet(f"{self.root}/{folder}")
        return replace(commit, mask=folder, masked=sorted(deleted_counts)), list(
            filter(needs_rewrite, deleted_counts)
        )

    def _rows(self, commit: Commit, paths: Sequence[str]) -> DataFrame:
        return (
            self._located(commit, paths).drop(FILE)
            if _has_deleted_rows(commit, paths)
            else self._scan(paths)
        )

    def _located(
        self,
        commit: Commit,
        paths: Sequence[str],
        row_filter: Transform = lambda rows: rows,
    ) -> DataFrame:
        if not paths:
            return self._scan(paths).selectExpr("*", f"string(NULL) AS {FILE}")
        df = row_filter(self._scan(paths).selectExpr("*", *ROW_LOCATION_EXPRS))
        file_expr = "substring_index(_path, '/', -4)"
        if _has_deleted_rows(commit, paths):
            df = df.join(
                broadcast(self._mask(commit)).alias("mask"),
                expr(IS_DELETED_EXPR),
                "left_anti",
            )
        location_expr = (
            f"concat({file_expr}, '#', _row)" if self._masks_rows else file_expr
        )
        return df.selectExpr("*", f"{location_expr} AS {FILE}").drop("_path", "_row")

    def _mask(self, commit: Commit) -> DataFrame:
        return self.spark.read.schema(f"file string, {BLOCK_SCHEMA}").parquet(
            f"{self.root}/{commit.mask}"
        )

    def _swap(
        self,
        previous: Commit,
        dropped: Collection[str],
        rows: DataFrame,
        batch_id: BatchId | None = None,
        changes: str | None = None,
        notes: Mapping[str, Any] | None = None,
        is_append: bool = False,
    ) -> Commit:
        """Commit a snapshot that removes the ``dropped`` directories and files and adds ``rows`` to their periods."""
        version = previous.version + 1
        batches = dict(previous.batches)
        if batch_id:
            if batch_id.number < batches.get(batch_id.writer, [batch_id.number])[0]:
                raise ValueError(f"{self.root} has a later batch than {batch_id}")
            batches[batch_id.writer] = [batch_id.number, version]
        partly_dropped = set(map(folder_of, dropped)).difference(dropped)
        paths = {
            path
            for entry in _get_data_paths(previous)
            for path in (self._inside(entry) if entry in partly_dropped else [entry])
        }
        if not paths.issuperset(dropped):
            raise FileNotFoundError(
                f"{self.root} has changed since this write looked for its rows"
            )
        folder = self._write_rows(rows, self._gathers or not is_append)
        parts = {}
        for path in (*sorted(paths.difference(dropped)), *self._inside(folder)):
            parts.setdefault(path.split("/")[2].removeprefix("period="), []).append(
                path
            )
        changes = folder if is_append else changes
        dropped_paths = set(dropped)
        masked = [
            file
            for file in previous.masked
            if dropped_paths.isdisjoint({file, folder_of(file)})
        ]
        mask = previous.mask if masked else None
        return self._commit(
            Commit(
                version,
                previous.period_days,
                parts,
                batches,
                changes,
                notes or {},
                mask,
                masked,
            )
        )

    def _commit(self, commit: Commit) -> Commit:
        # Optimistic concurrency: if two writers start from the same version, the second fails here.
        self._publish(self._commit_path(commit.version), json.dumps(asdict(commit)))
        return commit

    def _write_rows(self, rows: DataFrame, rebalance: bool) -> str:
        """Write ``rows`` to a new directory. ``rebalance`` sizes each period's files to AQE's advisory partition size."""
        folder = f"data/{self._new_write()}"
        if not self.dated_by:
            rows.write.parquet(f"{self.root}/{folder}/period={UNDATED}")
            return folder
        derived_cols = {
            "period": coalesce(
                self._period(rows, self.dated_by).cast("string"), lit(UNDATED)
            )
        }
        if not isinstance(self.schema[self.dated_by].dataType, DateType):
            derived_cols[DAY] = utc_day(self.dated_by)
        df = rows.withColumns(derived_cols)
        if rebalance:
            df = (
                _repartition_for_write(df)
                if self._masks_rows and is_large(rows)
                else df.hint("rebalance", "period")
            )
        df = df.sortWithinPartitions("period", *self.key)
        options = (
            bloom_filter_options(self.key[0])
            if self.key and self.dated_by not in self.key
            else {}
        )
        with limit_scan_partition_size(rows.sparkSession):
            df.write.options(**options, compression=CODEC).partitionBy(
                "period"
            ).parquet(f"{self.root}/{folder}")
        return folder

    def _inside(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in self._files.names(f"{self.root}/{folder}")
        ]

    def _period(self, rows: DataFrame, column: str, offset_seconds: int = 0) -> Column:
        is_date = isinstance(rows.schema[column].dataType, DateType)
        epoch_seconds = (
            unix_date(column).cast("long") * SECONDS_PER_DAY
            if is_date
            else unix_seconds(column)
        )
        return floor(
            (epoch_seconds + offset_seconds)
            / (self.latest().period_days * SECONDS_PER_DAY)
        )

    def _scan(self, relative_paths: Sequence[str], extra: str = "") -> DataFrame:
        if not relative_paths:
            return create_empty_df(self.spark, self.schema)
        schema_ddl = ", ".join(filter(None, [self._ddl, extra]))
        paths = (f"{self.root}/{path}" for path in relative_paths)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(schema_ddl).parquet(
                *paths, recursiveFileLookup=True
            )

    @cached_property
    def _ddl(self) -> str:
        return self.schema.toDDL()

    def _new_write(self) -> str:
        write_id = uuid.uuid4().hex
        self._own_writes.add(write_id)
        return write_id

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:08d}"


def folder_of(path: str) -> str:
    """Return the ``data/<write>/period=<number>`` prefix of a file or directory path in a commit."""
    return "/".join(path.split("/")[:3])


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    """Repartition to avoid small files, shuffling only the periods that have few rows per task."""
    tasks_df = rows.select("period", spark_partition_id().alias("task"))
    with limit_scan_partition_size(rows.sparkSession):
        stats = (
            tasks_df.groupBy("period")
            .agg(F.count("*"), count_distinct("task"))
            .collect()
        )
    half_total = sum(count for _, count, _ in stats) / 2
    large_periods = {
        period: count
        for period, count, num_tasks in stats
        if count >= num_tasks * _FILE_ROWS or count > half_total
    }
    is_large_period = col("period").isin(*large_periods)
    coalesced_df = rows.filter(is_large_period).coalesce(
        max(sum(large_periods.values()) // _FILE_ROWS, 1)
    )
    return coalesced_df.union(rows.filter(~is_large_period).hint("rebalance", "period"))


def _get_data_paths(
    commit: Commit, periods: Collection[str] | None = None
) -> list[str]:
    return [
        path
        for period, paths in commit.parts.items()
        if periods is None or period in periods
        for path in paths
    ]


def _has_deleted_rows(commit: Commit, paths: Sequence[str]) -> bool:
    return not {*commit.masked, *map(folder_of, commit.masked)}.isdisjoint(paths)


def _collect_file_paths(rows: DataFrame) -> list[str]:
    return [file for [file] in rows.selectExpr(_FILE_PATH_EXPR).distinct().collect()]
