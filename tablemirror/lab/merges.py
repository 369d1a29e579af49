"""Merge strategies for the mirror's ``specimens`` table. Each returns the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.jobs import loads, updates
from tablemirror.lab.dataset import (
    SPECIMEN_SELECT_LIST,
    ensure_range_layout,
    get_or_seed_specimens,
    create_empty_mirror,
    read,
)
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.operators.extracts import CHANGE_NO_COLUMN, get_last_delivered_records
from tablemirror.operators.merge import is_newer, merge_with_soft_delete, sync
from tablemirror.tables.database import Mirror

DELETION_STATUS = "voided"
SYNCED_KIND = "plasma"

# The result of upserting a relation named `incoming` into specimens_prev.
_UPSERT_QUERY = f"""
SELECT s.* FROM (SELECT {SPECIMEN_SELECT_LIST} FROM incoming) s
LEFT JOIN specimens_prev t ON t.id = s.id
UNION ALL
SELECT * FROM specimens_prev ANTI JOIN incoming USING (id)
"""

_LATEST_EXTRACTS_QUERY = """
    SELECT * FROM specimen_extracts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, change_no DESC) = 1
"""


def merge_upsert(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Upsert the full source on ``id``: update matched rows, insert new ones, delete nothing."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    loads.merge_into(table, read(spark, data_dir, "specimens"))
    return table.read()


MERGE_UPSERT_SQL = f"WITH incoming AS (SELECT * FROM specimens) {_UPSERT_QUERY}"


def merge_schema_evolution(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge the source with schema evolution, adding new source columns to the target."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    loads.merge_into(table, read(spark, data_dir, "specimens"), evolve_schema=True)
    return table.read()


MERGE_SCHEMA_EVOLUTION_SQL = """
SELECT s.* FROM specimens s LEFT JOIN specimens_prev t ON t.id = s.id
UNION ALL BY NAME
SELECT * FROM specimens_prev ANTI JOIN specimens USING (id)
"""


def merge_soft_delete(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge the source and soft-delete rows missing from it (``is_deleted``) for auditing."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    source = table.completed(read(spark, data_dir, "specimens"))
    table.rewrite(
        merge_with_soft_delete(table.read(), source), bookkeeping=["is_deleted"]
    )
    return table.read()


MERGE_SOFT_DELETE_SQL = """
SELECT s.* EXCLUDE (freezer), false AS is_deleted
FROM specimens s LEFT JOIN specimens_prev t ON t.id = s.id
UNION ALL
SELECT *, true FROM specimens_prev ANTI JOIN specimens USING (id)
"""


def sync_filtered(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Sync the plasma specimens only, and mark the rows that were written as ``synced``."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    filtered = read(spark, data_dir, "specimens").filter(F.col("kind") == SYNCED_KIND)
    synced = sync(
        table.read(), table.completed(filtered), ignored=table.current().bookkeeping
    )
    table.rewrite(synced, bookkeeping=["synced"])
    return table.read()


SYNC_FILTERED_SQL = """
WITH incoming AS (SELECT * EXCLUDE (freezer) FROM specimens WHERE kind = 'plasma')
SELECT s.*, t IS DISTINCT FROM s AS synced
FROM incoming s LEFT JOIN specimens_prev t ON t.id = s.id
UNION ALL
SELECT *, false FROM specimens_prev ANTI JOIN incoming USING (id)
"""


def high_water_mark_load(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge only the source rows at or after the mirror's ``updated_at`` high-water mark."""
    table = ensure_range_layout(
        get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    )
    loads.load_incremental(table, read(spark, data_dir, "specimens"), "updated_at")
    return table.read()


HIGH_WATER_MARK_LOAD_SQL = f"""
WITH mark AS (SELECT max(updated_at) FROM specimens_prev),
incoming AS (SELECT * FROM specimens WHERE updated_at >= (FROM mark) OR (FROM mark) IS NULL)
{_UPSERT_QUERY}
"""


def consolidate_then_merge(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Deduplicate the extract backlog to the last delivered record per id, then merge once."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    latest_records = get_last_delivered_records(
        read(spark, data_dir, "specimen_extracts")
    )
    loads.merge_extracts(table, latest_records)
    return table.read()


CONSOLIDATE_THEN_MERGE_SQL = (
    f"WITH incoming AS ({_LATEST_EXTRACTS_QUERY}) {_UPSERT_QUERY}"
)


def merge_apply_deletes(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge the extracts and delete specimens whose last delivered record is ``voided``."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    latest_records = get_last_delivered_records(
        read(spark, data_dir, "specimen_extracts").filter("id IS NOT NULL")
    )
    is_voided = F.col("status") == DELETION_STATUS
    loads.merge_extracts(table, latest_records, delete_when=is_voided)
    return table.read()


MERGE_APPLY_DELETES_SQL = f"""
WITH incoming AS (SELECT * FROM ({_LATEST_EXTRACTS_QUERY}) WHERE id IS NOT NULL)
SELECT * FROM ({_UPSERT_QUERY}) ANTI JOIN (SELECT id FROM incoming WHERE status = 'voided') USING (id)
"""


def merge_newer_wins(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge out-of-order extracts without overwriting a row with an older version."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    extracts = read(spark, data_dir, "specimen_extracts").filter("id IS NOT NULL")
    latest_records = latest_per_key(extracts, ["id"], ["updated_at", CHANGE_NO_COLUMN])
    loads.merge_into(table, latest_records, update_when=is_newer("updated_at"))
    return table.read()


MERGE_NEWER_WINS_SQL = f"""
WITH incoming AS (
    SELECT {SPECIMEN_SELECT_LIST} FROM specimen_extracts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_no DESC) = 1
)
SELECT unnest(CASE WHEN t.id IS NULL AND s.id IS NOT NULL THEN s
                   WHEN s.updated_at > coalesce(t.updated_at, '-infinity') THEN s
                   ELSE t END)
FROM specimens_prev t FULL JOIN incoming s ON s.id = t.id
"""


def merge_batches_with_quarantine(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge the extracts in batch order, and quarantine records with a null or duplicate id."""
    mirror = mirror or create_empty_mirror(spark)
    table = get_or_seed_specimens(mirror, data_dir)
    extracts = read(spark, data_dir, "specimen_extracts")
    updates.merge_batches(table, extracts, mirror.table("specimens_quarantine"))
    return table.read()


MERGE_BATCHES_WITH_QUARANTINE_SQL = f"""
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM specimen_extracts WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, batch_no) = 1
), incoming AS (
    SELECT * FROM accepted QUALIFY batch_no = max(batch_no) OVER (PARTITION BY id)
)
SELECT m.*, i.batch_no AS last_batch_no FROM ({_UPSERT_QUERY}) m LEFT JOIN incoming i ON i.id = m.id
"""
