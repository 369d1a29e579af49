"""Source for a database exported to Parquet along with its table and column catalogs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.errors import TableNotFoundError
from tablemirror.sources.base import SourceTable


@dataclass(frozen=True)
class ParquetExport:
    """A source that reads its tables from the Parquet files at ``table_paths``.

    The catalog files may cover several databases; ``database`` selects one by ``table_catalog``.
    A cataloged table without a path is treated as missing. An unreadable path is an outage.
    """

    spark: SparkSession
    database: str
    tables_path: str
    columns_path: str
    table_paths: Mapping[SourceTable, str]

    is_live: ClassVar[bool] = False

    def tables(self) -> DataFrame:
        """Return the table catalog, filtered to this database."""
        return self._catalog(self.tables_path)

    def columns(self) -> DataFrame:
        """Return the column catalog, filtered to this database."""
        return self._catalog(self.columns_path)

    def read(self, table: SourceTable) -> DataFrame:
        """Read a full table, inferring the schema from its Parquet files."""
        if table not in self.table_paths:
            raise TableNotFoundError(
                f"the export has no data for {table.schema}.{table.name}"
            )
        return self.spark.read.parquet(self.table_paths[table])

    def reading(self, table: SourceTable) -> AbstractContextManager[DataFrame]:
        """Wrap :meth:`read` in a no-op context manager; immutable files need no snapshot."""
        return nullcontext(self.read(table))

    def view(self, table: SourceTable) -> DataFrame:
        """Return the same data as :meth:`read`."""
        return self.read(table)

    def _catalog(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path).filter(
            F.col("table_catalog") == self.database
        )
