"""Preview the next mirror run by comparing the source catalog with the last run's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablemirror.plans.discovery import (
    DEFAULT_SCHEMA,
    TABLE_KEY,
    find_base_tables,
    filter_by_schema,
)
from tablemirror.plans.drift import plan_actions, detect_schema_drift
from tablemirror.sources.base import Source
from tablemirror.storage import list_names, new_folder, write_text
from tablemirror.tables.database import Mirror

_COMPLETE = "_complete"


def save_column_catalog(
    source: Source, mirror: Mirror, schema_like: str = DEFAULT_SCHEMA
) -> None:
    """Save a snapshot of the mirrored tables' column catalog after a run."""
    mirrored_columns = source.columns().join(
        find_base_tables(source.tables(), schema_like), TABLE_KEY, "semi"
    )
    with new_folder(mirror.spark, f"{mirror.folder}/catalogs") as snapshot_dir:
        mirrored_columns.write.parquet(snapshot_dir)
        write_text(mirror.spark, f"{snapshot_dir}/{_COMPLETE}", "")


def plan_next_run(
    source: Source, mirror: Mirror, schema_like: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the planned ``action`` for each table without reading or modifying table data."""
    return plan_actions(
        source.tables(),
        source.columns(),
        _load_saved_catalog(source, mirror),
        schema_like,
    )


def detect_drift_since_last_run(
    source: Source, mirror: Mirror, schema_like: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the mirrored tables' source columns that were added, removed or changed type."""
    return detect_schema_drift(
        filter_by_schema(source.columns(), schema_like),
        _load_saved_catalog(source, mirror),
    )


def _load_saved_catalog(source: Source, mirror: Mirror) -> DataFrame:
    """Load the latest complete catalog snapshot, or an empty catalog before the first run."""
    catalogs_dir = f"{mirror.folder}/catalogs"
    for name in reversed(list_names(mirror.spark, catalogs_dir)):
        if _COMPLETE in list_names(mirror.spark, f"{catalogs_dir}/{name}"):
            return mirror.spark.read.parquet(f"{catalogs_dir}/{name}")
    return source.columns().limit(0)
