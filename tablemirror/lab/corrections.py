"""Jobs that apply manual corrections to specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.jobs import updates
from tablemirror.lab.dataset import (
    SPECIMEN_SELECT_LIST,
    get_or_seed_table,
    get_or_seed_specimens,
    create_empty_mirror,
    get_export_path,
    read,
)
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.operators.merge import patch
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror

PATCH_COLUMNS = ("status", "note")

_LATEST_FIXES_QUERY = """
    SELECT * FROM specimen_fixes QUALIFY fix_no = max(fix_no) OVER (PARTITION BY specimen_id)
"""

_PATCHED_SELECT_LIST = """t.* REPLACE (if(f.fix_no IS NULL, t.status, f.status) AS status,
                    if(f.fix_no IS NULL, t.note, f.note) AS note)"""


def _read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "specimen_fixes").withColumnRenamed(
        "specimen_id", "id"
    )


def _get_latest_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    fixes = _read_fixes(spark, data_dir).select("id", "fix_no", *PATCH_COLUMNS)
    return latest_per_key(fixes, ["id"], ["fix_no"]).drop("fix_no")


def patch_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mirrored specimens with the status and note of their latest fix, without inserts."""
    target_df = read(spark, data_dir, "specimens_prev")
    return patch(
        target_df,
        _get_latest_fixes(spark, data_dir),
        ["id"],
        PATCH_COLUMNS,
        unique_source=True,
    )


PATCH_EXISTING_SQL = f"""
SELECT {_PATCHED_SELECT_LIST}
FROM specimens_prev t LEFT JOIN ({_LATEST_FIXES_QUERY}) f ON f.specimen_id = t.id
"""


def patch_validated(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Apply valid volume corrections, quarantine invalid ones, and return a verdict for each."""
    mirror = mirror or create_empty_mirror(spark)
    verdicts = updates.apply_corrections(
        get_or_seed_table(mirror, "specimens", get_export_path(data_dir, "specimens")),
        _read_fixes(spark, data_dir),
        mirror.table("specimen_fixes_quarantine"),
        Scratch(spark),
        key="id",
        corrected="volume_ml",
        text="volume_text",
        number="fix_no",
    )
    return verdicts.select(
        "fix_no",
        F.col("id").alias("specimen_id"),
        "verdict",
        F.col("value_before").alias("volume_before"),
        F.col("value_after").alias("volume_after"),
    )


PATCH_VALIDATED_SQL = """
WITH tested AS (
    SELECT fix_no, specimen_id, volume_ml, regexp_replace(volume_text, '^ +| +$', '', 'g') AS typed,
           CASE WHEN specimen_id IS NULL THEN 'no_id'
                WHEN id IS NULL THEN 'unknown_id'
                WHEN coalesce(typed, '') = '' THEN 'no_value'
                WHEN NOT regexp_full_match(typed, '[0-9]{1,14}([.][0-9]{1,4})?') THEN 'bad_number'
           END AS fault
    FROM specimen_fixes LEFT JOIN specimens ON id = specimen_id
), applied AS (
    SELECT specimen_id, max(fix_no) AS fix_no, arg_max(typed, fix_no) AS typed
    FROM tested WHERE fault IS NULL GROUP BY specimen_id
)
SELECT t.fix_no, t.specimen_id,
       coalesce(t.fault, if(t.fix_no = a.fix_no, 'applied', 'superseded')) AS verdict,
       t.volume_ml AS volume_before,
       coalesce(a.typed::DECIMAL(18, 4), t.volume_ml) AS volume_after
FROM tested t LEFT JOIN applied a ON a.specimen_id = t.specimen_id
"""


def nightly_update(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Validate and merge the extracts, apply manual fixes, and publish the table once."""
    mirror = mirror or create_empty_mirror(spark)
    table = get_or_seed_specimens(mirror, data_dir)
    updates.nightly_update(
        table,
        read(spark, data_dir, "specimen_extracts"),
        _get_latest_fixes(spark, data_dir),
        mirror.table("specimens_quarantine"),
        required=["barcode"],
    )
    return table.read()


NIGHTLY_UPDATE_SQL = f"""
WITH incoming AS (
    SELECT {SPECIMEN_SELECT_LIST}
    FROM specimen_extracts WHERE id IS NOT NULL AND barcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, change_no DESC) = 1
), merged AS (
    SELECT s.*, if(t.id IS NULL, 'inserted', 'updated') AS merge_action
    FROM incoming s LEFT JOIN specimens_prev t ON t.id = s.id
    UNION ALL
    SELECT *, 'kept' FROM specimens_prev ANTI JOIN incoming USING (id)
)
SELECT {_PATCHED_SELECT_LIST}, f.fix_no IS NOT NULL AS patched
FROM merged t LEFT JOIN ({_LATEST_FIXES_QUERY}) f ON f.specimen_id = t.id
"""
