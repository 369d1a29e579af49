"""The source interface used by mirror jobs."""

from __future__ import annotations

from contextlib import AbstractContextManager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class SourceTable(NamedTuple):
    """A source table identifier. Schema and name are separate because either may contain a dot."""

    schema: str
    name: str


class Source(Protocol):
    """A relational database, or another data source exposed as one."""

    is_live: bool
    """Whether two reads of the same table may return different rows."""

    def tables(self) -> DataFrame:
        """Return the table catalog, with the columns of ``information_schema.tables``."""

    def columns(self) -> DataFrame:
        """Return the column catalog, with the columns of ``information_schema.columns``."""

    def read(self, table: SourceTable) -> DataFrame:
        """Read a full table. Raise ``TableNotFoundError`` if it no longer exists in the source."""

    def reading(self, table: SourceTable) -> AbstractContextManager[DataFrame]:
        """Like :meth:`read`, for a full copy that completes before the context exits."""

    def view(self, table: SourceTable) -> DataFrame:
        """Like :meth:`read`, for selective queries. No statistics are collected up front."""
