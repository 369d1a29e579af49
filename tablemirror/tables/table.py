"""A versioned table whose contents can be replaced atomically.

Overwriting a Parquet table in place loses data if the write fails, and Spark rejects the write if
the new rows are derived from the old ones. Each change is therefore written as a new external
table, a *version*, and users query a view over the current version. Updating the view is a single
catalog operation: readers see either the old rows and schema or the new ones, never a mix.

Only one writer per table is supported. Writes preserve the file format and layout by default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablemirror.errors import (
    ConcurrentModificationError,
    ConfigurationError,
    NameCollisionError,
    NoPreviousVersionError,
    TableNotFoundError,
)
from tablemirror.operators.schemas import (
    conform_by_name,
    conform_by_position,
    add_missing_columns,
)
from tablemirror.storage import UNIQUE_ID_PATTERN
from tablemirror.tables.layout import Layout
from tablemirror.tables.versions import (
    VersionMetadata,
    Version,
    VersionStore,
    validate_format,
    partition_text,
)


@dataclass(frozen=True)
class MirrorTable:
    """A table in a mirror. Obtain one from :meth:`tablemirror.tables.database.Mirror.table`."""

    spark: SparkSession
    name: str
    qualified_name: str
    folder: str
    versions: VersionStore
    _increment: Mapping[str, int] = field(default_factory=dict)
    _held_back: list[Version] | None = None

    def exists(self) -> bool:
        """Return whether a version has been published under this name."""
        return self._current_id() is not None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: current), unaffected by later versions."""
        if version is None:
            return self.spark.table(self.qualified_name)
        return self.spark.sql(self.versions.query(version))

    def read_as_source(self) -> DataFrame:
        """Read the current version without the bookkeeping columns added by jobs."""
        return self.read().drop(*self.current().bookkeeping)

    def read_partitions(self, partitions: Collection[Any]) -> DataFrame:
        """Read the given partitions of the table's layout. None selects the null partition."""
        current = self.current()
        requested = set(map(self.layout().folder_text, partitions))
        folders = [
            f for f in self.versions.folders(current) if partition_text(f) in requested
        ]
        return self.versions.read_folders(current, folders)

    def current(self) -> Version:
        """Return the currently published version."""
        current_id = self._current_id()
        if current_id is None:
            raise TableNotFoundError(f"the mirror has no table {self.qualified_name}")
        return self.versions.load(current_id)

    def history(self) -> Iterator[Version]:
        """Yield the current version and its predecessors, stopping at the first expired one."""
        version = self.current()
        yield version
        while self.versions.has(version.previous):
            version = self.versions.load(version.previous)
            yield version

    def layout(self) -> Layout:
        """Return the partition layout, or raise if the table is not partitioned."""
        layout = self.current().layout
        if layout is None:
            raise ConfigurationError(f"{self.qualified_name} is not partitioned")
        return layout

    def completed(self, source_df: DataFrame) -> DataFrame:
        """Add any missing bookkeeping columns to ``source_df``, filled with nulls."""
        current = self.current()
        if not current.bookkeeping:
            return source_df
        schema = self.read(current).schema
        return add_missing_columns(
            source_df, StructType([schema[name] for name in current.bookkeeping])
        )

    def for_increment(self, stream: str, increment_id: int) -> MirrorTable | None:
        """Return a handle whose writes record this stream increment, or None if already applied."""
        if self.current().progress.get(stream, -1) >= increment_id:
            return None
        return replace(self, _increment={stream: increment_id})

    def replace(
        self,
        df: DataFrame,
        layout: Layout | str | None = None,
        file_format: str | None = None,
    ) -> None:
        """Create the table, or replace its rows and schema. ``df`` may read from the table itself.

        Pass a column name as ``layout`` to partition by that column's values.
        """
        self.publish(self.stage(df, layout, file_format))

    def rewrite(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        bookkeeping: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with rows derived from it, carrying over its ``notes`` metadata.

        :param bookkeeping: columns added by the job that are not present in the sources.
        """
        current = self.current()
        added_cols = [
            name for name in df.columns if name in {*current.bookkeeping, *bookkeeping}
        ]
        draft = replace(self.successor(current, notes), bookkeeping=added_cols)
        self.publish(
            self.versions.write(df, draft, counted=self._held_back is not None)
        )

    def repartition(self, layout: Layout | None) -> None:
        """Rewrite the table with a new partition layout. No-op if the layout is unchanged."""
        current = self.current()
        if current.layout != layout:
            draft = replace(self.successor(current), layout=layout)
            self.publish(self.versions.write(self.read(current), draft))

    def refresh(self, df: DataFrame) -> None:
        """Overwrite all rows, matching columns by position and preserving the table's schema."""
        draft = replace(self.successor(self.current()), notes={})
        self.publish(self.versions.write(self._by_position(df), draft))

    def delete_all(self) -> None:
        """Truncate the table, preserving its schema. No data is read."""
        self.refresh(self.read().limit(0))

    def append(self, batch_df: DataFrame) -> None:
        """Append rows by column position, without deduplicating. Only the batch is written."""
        current = self.current()
        batch_df = self._by_position(batch_df)
        if current.files == "adopted":
            self.rewrite(self.read(current).union(batch_df))
        else:
            linked = self.versions.folders(current)
            self.publish(self.versions.write(batch_df, self.successor(current), linked))

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Any],
        notes: VersionMetadata | None = None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite only ``partitions`` with ``df``, whose rows must all belong to them.

        :param retained_df: rows from :meth:`read_partitions` to retain, copied without a shuffle.
        """
        current, layout = self.current(), self.layout()
        replaced = set(map(layout.folder_text, partitions))
        linked = [
            f
            for f in self.versions.folders(current)
            if partition_text(f) not in replaced
        ]
        df = conform_by_name(self.completed(df), self.read().schema)
        version = self.versions.write(
            df, self.successor(current, notes), linked, in_place=retained_df
        )
        if (
            set(map(partition_text, set(self.versions.folders(version)) - set(linked)))
            - replaced
        ):
            raise ConfigurationError(
                "some rows lie outside the partitions that are to be replaced"
            )
        self.publish(version)

    def adopt(self, path: str) -> None:
        """Publish existing unpartitioned Parquet files without copying or modifying them."""
        self.publish(self.versions.adopt(path, self._base().id or None))

    def stage(
        self,
        df: DataFrame,
        layout: Layout | str | None = None,
        file_format: str | None = None,
        notes: VersionMetadata | None = None,
        counted: bool = False,
    ) -> Version:
        """Write a new version that is not visible to readers until passed to :meth:`publish`.

        Existing ``notes`` are discarded, as is the existing layout if ``df`` lacks its column.
        """
        base = self._base()
        if isinstance(layout, str):
            layout = Layout.by_value(df, layout)
        elif layout is None and base.layout and base.layout.fits(df.schema):
            layout = base.layout
        draft = replace(
            self.successor(base),
            file_format=validate_format(file_format or base.file_format),
            layout=layout,
            bookkeeping=[name for name in base.bookkeeping if name in df.columns],
            notes=notes or {},
        )
        return self.versions.write(df, draft, counted=counted)

    def staged(self, load_fn: Callable[[MirrorTable], None]) -> Version:
        """Run ``load_fn``, which may write at most once, and return its version unpublished."""
        staged_versions = [self._base()]
        load_fn(replace(self, _held_back=staged_versions))
        return staged_versions[-1]

    def successor(self, base: Version, notes: VersionMetadata | None = None) -> Version:
        """Build a draft of the version that follows ``base``."""
        return replace(
            base,
            previous=base.id or None,
            notes={**base.notes, **(notes or {})},
            progress={**base.progress, **self._increment},
            compacted_to=None,
        )

    def publish(self, version: Version) -> None:
        """Make a staged version current, or raise if the table has changed since staging began."""
        current_id = self._current_id()
        if current_id not in (version.previous, version.id):
            raise ConcurrentModificationError(
                f"{self.qualified_name} was changed by another writer"
            )
        if self._held_back is None:
            self._point_at(version, "ALTER" if current_id else "CREATE")
        else:
            self._held_back.append(version)

    def rollback(self) -> None:
        """Roll back to the previous version. No data is read or written."""
        previous_id = self.current().previous
        if not self.versions.has(previous_id):
            raise NoPreviousVersionError(
                f"{self.qualified_name} has no earlier version"
            )
        self._point_at(self.versions.load(previous_id), "ALTER")

    def drop(self) -> None:
        """Drop the table from the mirror. Its versions are retained until they are expired."""
        if self.exists():
            self.spark.sql(f"DROP VIEW {self.qualified_name}")

    def _by_position(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema by position. It may omit all bookkeeping columns."""
        schema = self.read().schema
        if len(df.columns) == len(schema):
            return conform_by_position(df, schema)
        source_df = conform_by_position(df, self.read_as_source().schema)
        return conform_by_name(add_missing_columns(source_df, schema), schema)

    def _point_at(self, version: Version, command: str) -> None:
        self.spark.sql(
            f"{command} VIEW {self.qualified_name} AS {self.versions.query(version)}"
        )

    def _current_id(self) -> str | None:
        """Return the view's version ID, or None if the name is unused or not a mirror table."""
        if not self.spark.catalog.tableExists(self.qualified_name):
            return None
        [[table_json]] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified_name} AS JSON"
        ).collect()
        pattern = re.escape(self.versions.table_name("@")).replace(
            "@", f"({UNIQUE_ID_PATTERN})"
        )
        match = re.search(
            rf" FROM {pattern}\Z", json.loads(table_json).get("view_text", "")
        )
        return match[1] if match else None

    def _base(self) -> Version:
        """Return the base version for a write, or raise if a non-mirror table has this name."""
        current_id = self._current_id()
        if current_id is None and self.spark.catalog.tableExists(self.qualified_name):
            raise NameCollisionError(
                f"{self.qualified_name} exists and is not a mirror table"
            )
        return self.versions.load(current_id) if current_id else Version()
