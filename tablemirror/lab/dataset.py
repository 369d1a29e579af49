"""Table definitions, foreign keys and access helpers for the laboratory dataset.

``specimens_prev`` is the mirror's snapshot of ``specimens`` from the previous run, and
``specimen_extracts`` contains the daily change records since then. ``readings`` is a log table with
no primary key.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.operators.validation import ForeignKey
from tablemirror.sources.base import SourceTable
from tablemirror.sources.export import ParquetExport
from tablemirror.storage import get_shared_folder
from tablemirror.tables.database import Mirror
from tablemirror.tables.layout import Layout
from tablemirror.tables.table import MirrorTable

DATABASE = "lab"
SCHEMA = "public"
BASE_TABLES = (
    "sites",
    "subjects",
    "specimens",
    "specimen_props",
    "instrument_runs",
    "readings",
)
PREVIOUS_RUN_DATE = date(2024, 12, 1)

SPECIMEN_COLUMNS = (
    "id",
    "barcode",
    "subject_id",
    "parent_id",
    "site_id",
    "kind",
    "status",
    "volume_ml",
    "note",
    "collected_at",
    "updated_at",
)
SPECIMEN_SELECT_LIST = ", ".join(SPECIMEN_COLUMNS)

FOREIGN_KEYS = (
    ForeignKey("specimens", "subject_id", "subjects"),
    ForeignKey("specimens", "site_id", "sites"),
    ForeignKey("specimens", "parent_id", "specimens"),
    ForeignKey("readings", "specimen_id", "specimens"),
    ForeignKey("readings", "run_id", "instrument_runs"),
    ForeignKey("specimen_props", "specimen_id", "specimens"),
)


def get_export_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet export."""
    return f"{data_dir}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table."""
    return spark.read.parquet(get_export_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read exported tables into a dict keyed by table name."""
    return {name: read(spark, data_dir, name) for name in table_names}


def source(spark: SparkSession, data_dir: str) -> ParquetExport:
    """Return the Parquet export as a source for mirror jobs."""
    return ParquetExport(
        spark,
        DATABASE,
        tables_path=get_export_path(data_dir, "catalog_tables"),
        columns_path=get_export_path(data_dir, "catalog_columns"),
        table_paths={
            SourceTable(SCHEMA, name): get_export_path(data_dir, name)
            for name in BASE_TABLES
        },
    )


def create_empty_mirror(spark: SparkSession) -> Mirror:
    """Create an empty mirror with a unique name to isolate it from other jobs."""
    return Mirror(
        spark, f"{DATABASE}_{uuid.uuid4().hex[:12]}", get_shared_folder(spark)
    )


def get_or_seed_table(mirror: Mirror, table_name: str, export_path: str) -> MirrorTable:
    """Return a mirror table, seeding it from the exported files if it does not exist."""
    table = mirror.table(table_name)
    if not table.exists():
        table.adopt(export_path)
    return table


def get_or_seed_specimens(mirror: Mirror, data_dir: str) -> MirrorTable:
    """Return the mirror's ``specimens`` table, seeding it from the previous snapshot if missing."""
    return get_or_seed_table(
        mirror, "specimens", get_export_path(data_dir, "specimens_prev")
    )


def ensure_range_layout(table: MirrorTable, key: str = "id") -> MirrorTable:
    """Range-partition the table by ``key`` if it has no layout, to suit frequent small updates."""
    if table.current().layout is None:
        table.repartition(Layout.by_ranges(table.read(), key))
    return table


def is_new_reading() -> Column:
    """Return a predicate for readings recorded on or after the previous run date."""
    return F.col("recorded_at") >= F.lit(PREVIOUS_RUN_DATE)
