"""Register a versioned table in the Spark catalog and keep it in sync without copying data.

Each data directory is registered in place as a partition of the external table ``<name>_files``. The catalog can't
swap several partitions atomically, so readers use the view ``<name>``, which selects the partitions of one commit.
New partitions stay hidden from readers until a single view update publishes the whole commit.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from tallyhouse.sources.versioned import (
    DAY,
    IS_DELETED_EXPR,
    ROW_LOCATION_EXPRS,
    UNDATED,
    Commit,
    VersionedTable,
    folder_of,
)

_log = logging.getLogger(__name__)


class CatalogTable:
    """A versioned table exposed as a catalog view.

    ``with_day`` adds a ``dt`` column with each row's UTC date to a date-partitioned table. An equality filter on it
    prunes partitions, as does any filter on it if the partitions are daily. With longer partition periods, a date
    range filter skips row groups instead.
    """

    def __init__(
        self, table: VersionedTable, namespace: str, name: str, with_day: bool = True
    ):
        self._table = table
        self._namespace = namespace
        self._with_day = with_day and bool(table.dated_by)
        self._view = f"`{namespace}`.`{name}`"
        self._files = f"`{namespace}`.`{name}_files`"
        self._registered: set[str] = set()
        self._shown: int | None = None
        self._is_ours = self._claim()

    def update(self) -> None:
        """Point the view at the latest commit. Do nothing if the catalog name belongs to another source."""
        spark = self._table.spark
        while self._is_ours and (commit := self._table.latest()).version != self._shown:
            period_by_dir = {
                folder_of(path): period
                for period, paths in commit.parts.items()
                for path in paths
            }
            if new_partitions := [
                self._partition(directory, period_by_dir[directory])
                for directory in period_by_dir.keys() - self._registered
            ]:
                spark.sql(
                    f"ALTER TABLE {self._files} ADD IF NOT EXISTS {' '.join(new_partitions)}"
                )
            statement = f"ALTER VIEW {self._view}"
            if self._shown is None and not spark.catalog.tableExists(self._view):
                statement = f"CREATE VIEW {self._view} TBLPROPERTIES (source = {_quote_sql_string(self._table.root)})"
            spark.sql(f"{statement} AS {self._select(commit)}")
            self._registered, self._shown = set(period_by_dir), commit.version

    def _claim(self) -> bool:
        spark, root = self._table.spark, self._table.root
        location = _quote_sql_string(f"{root.rpartition('/')[0]}/catalog")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self._namespace}` LOCATION {location}"
        )
        for name in filter(spark.catalog.tableExists, (self._view, self._files)):
            if spark.sql(f"SHOW TBLPROPERTIES {name} (source)").first().value != root:
                _log.warning("%s belongs to someone else and stays as it is", name)
                return False
        columns_ddl = self._table.schema.toDDL() + (
            f", {DAY} date" if self._table.dated_by else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files} ({columns_ddl}, period string, write string) "
            f"USING parquet PARTITIONED BY (period, write) LOCATION {_quote_sql_string(f'{root}/data')} "
            f"TBLPROPERTIES (source = {_quote_sql_string(root)})"
        )
        return True

    def _partition(self, directory: str, period: str) -> str:
        location = _quote_sql_string(f"{self._table.root}/{directory}")
        return f"PARTITION (period = '{period}', write = '{directory.split('/')[1]}') LOCATION {location}"

    def _select(self, commit: Commit) -> str:
        paths = {
            path for period_paths in commit.parts.values() for path in period_paths
        }
        directories = set(map(folder_of, paths))
        columns = [f"`{name}`" for name in self._table.schema.names]
        conditions = [
            _build_in_predicate(
                "concat('data/', write, '/period=', period)", directories
            )
        ]
        if files := paths - directories:
            file_path_expr = "substring_index(_metadata.file_path, '/', -4)"
            in_partial_dir = _build_in_predicate(
                f"substring_index({file_path_expr}, '/', 3)", set(map(folder_of, files))
            )
            conditions.append(
                f"(NOT {in_partial_dir} OR {_build_in_predicate(file_path_expr, files)})"
            )
        if self._with_day and commit.period_days == 1:
            columns.append(f"date_from_unix_date(try_cast(period AS int)) AS {DAY}")
        elif self._with_day:
            # This is true for every row. The optimiser substitutes the query's date into it, yielding a partition filter.
            conditions.append(
                f"period = coalesce(string(floor(unix_date({DAY}) / {commit.period_days})), '{UNDATED}')"
            )
            columns.append(DAY)
        source_sql = f"{self._files} WHERE {' AND '.join(conditions)}"
        if not commit.mask:
            return f"SELECT {', '.join(columns)} FROM {source_sql}"
        deletion_mask_path = f"{self._table.root}/{commit.mask}".replace("`", "``")
        return (
            f"SELECT /*+ BROADCAST(mask) */ {', '.join(columns)} FROM (SELECT *, {', '.join(ROW_LOCATION_EXPRS)} FROM {source_sql}) "
            f"LEFT ANTI JOIN parquet.`{deletion_mask_path}` AS mask ON {IS_DELETED_EXPR}"
        )


def _build_in_predicate(expression: str, values: Collection[str]) -> str:
    return (
        f"{expression} IN ({', '.join(map(_quote_sql_string, sorted(values)))})"
        if values
        else "false"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
