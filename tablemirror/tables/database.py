"""The mirror: a Spark database of tables replicated from a source."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tablemirror.errors import ConfigurationError
from tablemirror.functions.rows import quote
from tablemirror.session import run_in_parallel
from tablemirror.storage import UNIQUE_ID_PATTERN, ManagedFolders, list_names
from tablemirror.tables.table import MirrorTable
from tablemirror.tables.versions import VersionStore

MAX_CONCURRENT_TABLES = 4


class Mirror:
    """The mirror database ``name``, created if it does not exist.

    It contains only user-facing tables. Table versions, the run journal and streaming checkpoints
    are kept in a second database, ``<name>__store``. Both are located under ``warehouse``, which
    defaults to the session's warehouse directory.
    """

    def __init__(
        self, spark: SparkSession, name: str, warehouse: str | None = None
    ) -> None:
        self.spark = spark
        self.name = _validate_name(name.lower())
        self._store = f"{self.name}__store"
        for database in (self.name, self._store):
            statement = f"CREATE DATABASE IF NOT EXISTS {quote(database)}"
            if warehouse is None:
                spark.sql(statement)
            else:
                spark.sql(
                    f"{statement} LOCATION ?", args=[f"{warehouse}/{database}.db"]
                )
        self.folder = unquote(spark.catalog.getDatabase(self._store).locationUri)
        self._own_folders = ManagedFolders(spark)

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name, which temporary views cannot shadow."""
        return f"{quote(self.name)}.{quote(_validate_name(name))}"

    def in_store(self, name: str) -> str:
        """Return the qualified name of a job's internal table in the store database."""
        return f"{quote(self._store)}.{quote(_validate_name(name))}"

    def table(self, name: str) -> MirrorTable:
        """Return a handle to the table ``name``, which need not exist yet."""
        folder = f"{self.folder}/tables/{_validate_name(name)}"
        version_store = VersionStore(
            self.spark, self._store, name, folder, self._own_folders
        )
        return MirrorTable(
            self.spark, name, self.qualified(name), folder, version_store
        )

    def table_names(self) -> list[str]:
        """List the mirror's table names, excluding externally created tables and views."""
        views = self.spark.sql(f"SHOW VIEWS IN {quote(self.name)}").collect()
        names = [view.viewName for view in views if not view.isTemporary]
        return sorted(name for name in names if self.table(name).exists())

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables using :meth:`change_tables`."""
        self.change_tables(tables, lambda table: table.replace(tables[table.name]))

    def change_tables(
        self, names: Iterable[str], load_fn: Callable[[MirrorTable], None]
    ) -> None:
        """Stage a load on several tables in parallel, and publish only after all are written."""
        tables = list(map(self.table, names))
        staged_versions = run_in_parallel(
            self.spark,
            lambda table: table.staged(load_fn),
            tables,
            MAX_CONCURRENT_TABLES,
        )
        for table, version in zip(tables, staged_versions, strict=True):
            table.publish(version)

    def expire_versions(self, keep: int = 2, remove_own: bool = False) -> list[str]:
        """Expire all but the latest ``keep`` versions of each table. Run only when no job is writing.

        Returns the unreferenced folders, for the storage retention policy to delete once no
        long-running query is reading them. With ``remove_own``, folders written through this
        instance are deleted immediately instead of being returned.
        """
        if keep < 1:
            raise ConfigurationError("the current version must be kept")
        retained_versions, referenced_paths = set(), set()
        for table in map(self.table, self.table_names()):
            for version in islice(table.history(), keep):
                retained_versions.add(f"{table.name}__{version.id}")
                for folder in [version.id, *table.versions.folders(version)]:
                    referenced_paths |= {
                        (table.name, *folder.split("/")[:depth]) for depth in (1, 2)
                    }
        for entry in self.spark.sql(f"SHOW TABLES IN {quote(self._store)}").collect():
            is_version = re.search(rf"__{UNIQUE_ID_PATTERN}\Z", entry.tableName)
            if is_version and entry.tableName not in retained_versions:
                self.spark.sql(f"DROP TABLE {self.in_store(entry.tableName)}")
        unused_folders = self._unused_folders(referenced_paths)
        return [
            f
            for f in unused_folders
            if not (remove_own and self._own_folders.remove(f))
        ]

    def _unused_folders(self, referenced_paths: set[tuple[str, ...]]) -> list[str]:
        """List unreferenced folders of the form ``tables/<table>/<write_id>[/<partition>]``."""
        unused_folders = []
        for table in list_names(self.spark, f"{self.folder}/tables"):
            for write_id in list_names(self.spark, f"{self.folder}/tables/{table}"):
                folder = f"{self.folder}/tables/{table}/{write_id}"
                if (table, write_id) not in referenced_paths:
                    unused_folders.append(folder)
                    continue
                partitions = [
                    name for name in list_names(self.spark, folder) if "=" in name
                ]
                unused_folders += [
                    f"{folder}/{p}"
                    for p in partitions
                    if (table, write_id, p) not in referenced_paths
                ]
        return unused_folders


def _validate_name(name: str) -> str:
    if not re.fullmatch("[a-z0-9_]+", name):
        raise ConfigurationError(f"{name!r} is not a name of a-z, 0-9 and underscores")
    return name
