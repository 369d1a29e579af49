"""Access tables by name, through the shared Spark catalog or session-scoped temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemirror.errors import NameCollisionError
from tablemirror.functions.rows import quote
from tablemirror.sources.base import Source, SourceTable


def read_by_name(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table from the shared catalog, refreshing it to pick up other sessions' writes."""
    qualified_name = f"{quote(database)}.{quote(table)}"
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


def register_view(source: Source, table: SourceTable, view_name: str) -> DataFrame:
    """Register a source table as the temporary view ``view_name``, without copying its data.

    A temporary view shadows a table of the same name, which would silently route queries meant
    for the mirror to the live source. Such a name raises ``NameCollisionError``.
    """
    df = source.view(table)
    catalog = df.sparkSession.catalog
    if catalog.tableExists(f"{quote(catalog.currentDatabase())}.{quote(view_name)}"):
        raise NameCollisionError(
            f"the view {view_name!r} would hide a table of the current database"
        )
    df.createOrReplaceTempView(quote(view_name))
    return df
