"""Snapshot-based change data capture for ``specimens`` since the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemirror.jobs import loads
from tablemirror.lab.dataset import (
    ensure_range_layout,
    get_or_seed_specimens,
    create_empty_mirror,
    read,
)
from tablemirror.operators import diff
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror

IDS_PER_RANGE = 100

_SOURCE_CTE = "source AS (SELECT * EXCLUDE (freezer) FROM specimens)"


def _read_specimen_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "specimens_prev"), read(spark, data_dir, "specimens")


def sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed source rows that a sync must upsert into the mirror."""
    return diff.compute_change_set(*_read_specimen_snapshots(spark, data_dir))


SYNC_CHANGES_SQL = f"""
WITH {_SOURCE_CTE}
SELECT DISTINCT s.*, if(t.id IS NULL, 'insert', 'update') AS change_type
FROM source s LEFT JOIN specimens_prev t ON t.id = s.id
WHERE t IS DISTINCT FROM s
"""


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Write a change feed of inserts, deletes and before/after images for downstream consumers."""
    feed_table = (mirror or create_empty_mirror(spark)).table("specimen_changes")
    feed_table.replace(
        diff.compute_change_feed(*_read_specimen_snapshots(spark, data_dir))
    )
    return feed_table.read()


SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH {_SOURCE_CTE}
SELECT if(id IN (SELECT id FROM specimens_prev), 'update_after', 'insert') AS change_type, *
FROM (FROM source EXCEPT FROM specimens_prev)
UNION ALL
SELECT if(id IN (SELECT id FROM source), 'update_before', 'delete'), *
FROM (FROM specimens_prev EXCEPT FROM source)
"""


def change_feed_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a downstream copy of the previous snapshot using only the stored change feed."""
    downstream_table = get_or_seed_specimens(create_empty_mirror(spark), data_dir)
    feed_df = snapshot_change_feed(spark, data_dir)
    downstream_table.rewrite(diff.apply_change_feed(downstream_table.read(), feed_df))
    return downstream_table.read()


CHANGE_FEED_REPLAY_SQL = f"WITH {_SOURCE_CTE} SELECT * FROM source"


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per column between the two snapshots, including changes to and from null."""
    return diff.count_column_changes(*_read_specimen_snapshots(spark, data_dir))


_UNPIVOT_TEMPLATE = """
    FROM (SELECT row_number() OVER () AS row_no, id, COLUMNS(* EXCLUDE (id))::VARCHAR
          FROM (SELECT DISTINCT * FROM {}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, id))))
"""

COLUMN_CHANGE_COUNTS_SQL = f"""
WITH {_SOURCE_CTE}, pairs AS (
    SELECT column_name, id, o.cell AS old_cell, n.cell AS new_cell
    FROM ({_UNPIVOT_TEMPLATE.format("specimens_prev")}) o
    JOIN ({_UNPIVOT_TEMPLATE.format("source")}) n USING (column_name, id)
)
SELECT column_name, count(id) AS n_pairs,
       count(*) FILTER (old_cell IS DISTINCT FROM new_cell) AS n_changed,
       count(old_cell) FILTER (new_cell IS NULL) AS n_wiped,
       count(new_cell) FILTER (old_cell IS NULL) AS n_filled
FROM (SELECT column_name FROM (DESCRIBE specimens_prev) WHERE column_name <> 'id')
LEFT JOIN pairs USING (column_name) GROUP BY column_name
"""


def high_water_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inserts, updates and deletes an incremental load on ``updated_at`` would miss."""
    old_df, new_df = _read_specimen_snapshots(spark, data_dir)
    watermark = loads.get_max_as_string(old_df, "updated_at")
    return diff.find_missed_changes(
        old_df, new_df, loads.is_at_or_after_watermark(new_df, "updated_at", watermark)
    )


HIGH_WATER_MARK_MISSES_SQL = f"""
SELECT id, 'missed_' || change_type AS reason FROM ({SYNC_CHANGES_SQL})
WHERE coalesce(updated_at, '-infinity') < (SELECT max(updated_at) FROM specimens_prev)
UNION
SELECT id, 'missed_delete' FROM specimens_prev ANTI JOIN specimens USING (id) WHERE id IS NOT NULL
"""


def deleted_row_sweep(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Delete mirrored specimens whose id is no longer in the source and return the deleted rows."""
    table = get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    return loads.propagate_source_deletes(
        table, read(spark, data_dir, "specimens"), Scratch(spark)
    )


DELETED_ROW_SWEEP_SQL = "SELECT * FROM specimens_prev ANTI JOIN specimens USING (id)"


def range_repair(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Compare source and mirror by id range and reload only the ranges that differ."""
    table = ensure_range_layout(
        get_or_seed_specimens(mirror or create_empty_mirror(spark), data_dir)
    )
    source_df = read(spark, data_dir, "specimens")
    return loads.repair_ranges(table, source_df, "id", IDS_PER_RANGE, Scratch(spark))


RANGE_REPAIR_SQL = f"""
WITH {_SOURCE_CTE}, copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS in_source,
           count(*) FILTER (side = 'mirror') AS in_mirror
    FROM (SELECT *, 'source' AS side FROM source UNION ALL SELECT *, 'mirror' FROM specimens_prev)
    GROUP BY ALL
)
SELECT ((id::HUGEINT - (id % 100 + 100) % 100) // 100)::BIGINT AS range_no,
       sum(in_source)::BIGINT AS source_rows, sum(in_mirror)::BIGINT AS mirror_rows,
       bool_or(in_source <> in_mirror) AS repaired
FROM copies GROUP BY range_no
"""
