"""Table versions, each stored as an immutable external table in the store database.

A version can link folders from earlier versions as its own partitions, so appends and partition
overwrites only need to write the new rows.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablemirror.errors import ConfigurationError
from tablemirror.functions.rows import columns, quote
from tablemirror.sources.partitioned import NULL_PARTITION, rebalance_for_write
from tablemirror.storage import ManagedFolders, list_names, generate_unique_id
from tablemirror.tables.layout import Layout

VersionMetadata = Mapping[str, str]

# Built-in Spark formats that store every type and value losslessly.
FORMATS = ("parquet", "orc")

# Partition column that identifies each row's source folder in a version with linked folders.
LOAD_COLUMN = "__load"
_OWN_LOAD = "own"


@dataclass(frozen=True)
class Version:
    """Metadata for a mirror table snapshot, stored as JSON in its backing table's comment.

    :param position: index of the layout column in the table's schema.
    :param bookkeeping: columns added by jobs, which sources are not expected to provide.
    :param notes: small metadata values, such as a high-water mark, committed with the data.
    :param progress: the last increment applied by each stream that has written to the table.
    :param sizes: ``row_count``, ``column_count`` and ``null_cells`` statistics, once computed.
    :param compacted_to: the target file size, if the version was compacted.
    :param files: whether the version reads only its ``own`` files, also ``linked`` files from
        earlier versions, or ``adopted`` files that are externally owned.
    """

    id: str = ""
    previous: str | None = None
    file_format: str = FORMATS[0]
    layout: Layout | None = None
    position: int = 0
    bookkeeping: Sequence[str] = ()
    notes: VersionMetadata = field(default_factory=dict)
    progress: Mapping[str, int] = field(default_factory=dict)
    sizes: Mapping[str, int] | None = None
    compacted_to: int | None = None
    files: Literal["own", "linked", "adopted"] = "own"

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns of the version's backing table."""
        layout_cols = [self.layout.name] if self.layout else []
        return [*layout_cols, LOAD_COLUMN] if self.files == "linked" else layout_cols


def validate_format(name: str) -> str:
    """Return ``name`` if it is a supported file format; raise otherwise."""
    if name not in FORMATS:
        raise ConfigurationError(
            f"the format {name!r} is not available; choose from {FORMATS}"
        )
    return name


class VersionStore:
    """Reads and writes the versions of table ``name``, stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        folder: str,
        managed_folders: ManagedFolders,
    ) -> None:
        self._spark = spark
        self._store = database
        self._name = name
        self._folder = folder
        self._own_folders = managed_folders

    def table_name(self, version_id: str) -> str:
        """Return the qualified name of a version's backing table."""
        return f"{quote(self._store)}.{quote(f'{self._name}__{version_id}')}"

    def has(self, version_id: str | None) -> bool:
        """Return whether the version exists and has not been expired."""
        return bool(version_id) and self._spark.catalog.tableExists(
            self.table_name(version_id)
        )

    def load(self, version_id: str) -> Version:
        """Load a version's metadata from the catalog."""
        metadata = json.loads(
            self._spark.catalog.getTable(self.table_name(version_id)).description
        )
        if layout := metadata["layout"]:
            metadata["layout"] = Layout(
                layout["column"], layout["kind"], tuple(layout["cuts"])
            )
        return Version(**metadata)

    def query(self, version: Version) -> str:
        """Build the SQL that reads a version with its logical columns in their original order."""
        name = self.table_name(version.id)
        excluded_cols = version.folder_columns
        select_exprs = []
        if version.layout and (restore_expr := version.layout.restored()):
            leading_cols = self._spark.table(name).columns[: version.position]
            select_exprs = [
                *map(quote, leading_cols),
                f"{restore_expr} AS {quote(version.layout.column)}",
            ]
            excluded_cols = [*leading_cols, *excluded_cols]
        star_expr = (
            f"* EXCEPT ({', '.join(map(quote, excluded_cols))})"
            if excluded_cols
            else "*"
        )
        return f"SELECT {', '.join([*select_exprs, star_expr])} FROM {name}"

    def read_folders(self, version: Version, folders: Collection[str]) -> DataFrame:
        """Read a subset of a version's :meth:`folders`, pruning the rest without listing them."""
        if not version.folder_columns:
            return self._spark.sql(self.query(version))

        def get_partition_key(folder: str) -> str:
            layout_values = [partition_text(folder)] if version.layout else []
            load_id = _OWN_LOAD if folder.startswith(version.id) else folder
            values = (
                [*layout_values, load_id]
                if version.files == "linked"
                else layout_values
            )
            return "/".join(value for value in values if value is not None)

        cast_exprs = ", ".join(
            f"string({quote(name)})" for name in version.folder_columns
        )
        predicate = f"concat_ws('/', {cast_exprs}) IN (NULL{', ?' * len(folders)})"
        return self._spark.sql(
            f"{self.query(version)} WHERE {predicate}",
            list(map(get_partition_key, folders)),
        )

    def write(
        self,
        df: DataFrame,
        draft: Version,
        linked_folders: Collection[str] = (),
        *,
        counted: bool = False,
        distributed: bool = False,
        in_place: DataFrame | None = None,
    ) -> Version:
        """Write ``df`` as a new version based on ``draft`` and attach ``linked_folders`` to it.

        :param counted: collect statistics for ``df`` during the write.
        :param distributed: ``df`` is already partitioned to match the desired output files.
        :param in_place: additional rows for a partitioned table. They are read directly from its
            partitions, so the same tasks can write them without a shuffle.
        """
        layout, observation = draft.layout, Observation()
        version = replace(draft, files="linked" if linked_folders else "own")
        output_df, col_names = df, df.columns
        if layout:
            output_df = rebalance_for_write(
                layout.to_stored(df), [] if distributed else [layout.name]
            )
            output_df = (
                output_df
                if in_place is None
                else output_df.union(layout.to_stored(in_place))
            )
            version = replace(version, position=col_names.index(layout.column))
            # The files may omit the source column; the partition column is null in the same rows.
            col_names = [
                layout.name if name == layout.column else name for name in col_names
            ]
        output_df = (
            output_df.observe(observation, *_build_count_exprs(col_names))
            if counted
            else output_df
        )
        output_df = (
            output_df.withColumn(LOAD_COLUMN, F.lit(_OWN_LOAD))
            if linked_folders
            else output_df
        )
        writer = output_df.write.format(version.file_format).partitionBy(
            version.folder_columns
        )
        with self._own_folders.new(self._folder) as folder:
            version = replace(version, id=folder.rsplit("/", 1)[1])
            writer.saveAsTable(self.table_name(version.id), path=folder)
        self._link(version, linked_folders)
        return self._save(
            replace(
                version, sizes=_sizes(observation.get.values()) if counted else None
            )
        )

    def adopt(self, path: str, previous_id: str | None) -> Version:
        """Register existing unpartitioned Parquet files as a version without copying them."""
        if any("=" in name for name in list_names(self._spark, path)):
            raise ConfigurationError(
                f"{path} is partitioned and must be copied instead"
            )
        version = Version(generate_unique_id(), previous_id, files="adopted")
        self._spark.catalog.createTable(self.table_name(version.id), path, "parquet")
        return self._save(version)

    def sizes(self, version: Version) -> Mapping[str, int]:
        """Return a version's statistics, computing and saving them if they are missing."""
        if version.sizes is None:
            stats = compute_table_stats(self._spark.sql(self.query(version)))
            version = self._save(replace(version, sizes=stats))
        return version.sizes

    def folders(self, version: Version) -> list[str]:
        """List a version's data folders from the catalog, relative to the table's root folder.

        Each path is the ID of the version that wrote it, followed by its partition, if any.
        """
        if not version.folder_columns:
            return [] if version.files == "adopted" else [version.id]
        folders = []
        for [spec] in self._spark.sql(
            f"SHOW PARTITIONS {self.table_name(version.id)}"
        ).collect():
            load_id = (
                spec.rpartition(f"{LOAD_COLUMN}=")[2]
                if version.files == "linked"
                else _OWN_LOAD
            )
            folders.append(
                f"{version.id}/{spec}" if load_id == _OWN_LOAD else unquote(load_id)
            )
        return folders

    def _link(self, version: Version, folders: Collection[str]) -> None:
        clauses, params = [], {}
        for index, folder in enumerate(folders):
            params |= {
                f"load_{index}": folder,
                f"at_{index}": f"{self._folder}/{folder}",
            }
            spec_parts = [f"{LOAD_COLUMN} = :load_{index}"]
            if version.layout:
                value = params[f"value_{index}"] = partition_text(folder)
                value_sql = "NULL" if value is None else f":value_{index}"
                spec_parts.insert(0, f"{quote(version.layout.name)} = {value_sql}")
            clauses.append(f"PARTITION ({', '.join(spec_parts)}) LOCATION :at_{index}")
        if clauses:
            statement = (
                f"ALTER TABLE {self.table_name(version.id)} ADD {' '.join(clauses)}"
            )
            self._spark.sql(statement, args=params)

    def _save(self, version: Version) -> Version:
        # Use the table comment: Spark redacts custom properties containing "url" or "token".
        statement = f"ALTER TABLE {self.table_name(version.id)} SET TBLPROPERTIES ('comment' = :it)"
        self._spark.sql(statement, args={"it": json.dumps(asdict(version))})
        return version


def partition_text(folder: str) -> str | None:
    """Parse the partition value from a folder path, returning None for the null partition."""
    value = unquote(folder.split("/")[1].split("=", 1)[1])
    return None if value == NULL_PARTITION else value


def compute_table_stats(df: DataFrame) -> dict[str, int]:
    """Compute ``row_count``, ``column_count`` and ``null_cells`` for ``df`` in a single scan."""
    return _sizes(df.agg(*_build_count_exprs(df.columns)).first())


def _build_count_exprs(col_names: Sequence[str]) -> list[Column]:
    exprs = [F.lit(1), *columns(col_names)]
    return [F.count(expr).alias(f"count_{index}") for index, expr in enumerate(exprs)]


def _sizes(counts: Collection[int]) -> dict[str, int]:
    row_count, *non_null_counts = counts
    null_cells = row_count * len(non_null_counts) - sum(non_null_counts)
    return {
        "row_count": row_count,
        "column_count": len(non_null_counts),
        "null_cells": null_cells,
    }
