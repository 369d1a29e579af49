"""Deduplication, data quality checks and version history for the daily ``specimens`` extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemirror.lab.dataset import (
    SPECIMEN_COLUMNS,
    SPECIMEN_SELECT_LIST,
    create_empty_mirror,
    read,
)
from tablemirror.operators import extracts
from tablemirror.operators.temporal import ChangeLog, as_of_join, build_validity_periods
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror

VERSIONED_COLUMNS = ("status", "volume_ml", "site_id")


def consolidate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the backlog to the last delivered record per id so it is safe to merge."""
    records = read(spark, data_dir, "specimen_extracts")
    return extracts.get_last_delivered_records(
        records.select(*SPECIMEN_COLUMNS, *extracts.DELIVERY_ORDER)
    )


CONSOLIDATE_EXTRACTS_SQL = f"""
SELECT {SPECIMEN_SELECT_LIST}, batch_no, change_no FROM specimen_extracts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, change_no DESC) = 1
"""


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for null ids, and for duplicate ids that would make its merge fail."""
    records = read(spark, data_dir, "specimen_extracts")
    return extracts.audit_keys(records, read(spark, data_dir, "specimens_prev"))


MERGE_KEY_AUDIT_SQL = """
WITH counted AS (
    SELECT batch_no, id, count(*) OVER (PARTITION BY batch_no, id) > 1 AS repeated,
           id IN (SELECT id FROM specimens_prev) AS held
    FROM specimen_extracts
)
SELECT batch_no, count(*) AS n_rows, count(*) - count(id) AS n_null_ids,
       count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (repeated) AS n_repeated_ids,
       count(DISTINCT id) FILTER (repeated AND held) AS n_blocking_ids,
       n_blocking_ids = 0 AS mergeable
FROM counted GROUP BY batch_no
"""


def batch_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids each batch would insert, update or rewrite unchanged if merged in order."""
    records = read(spark, data_dir, "specimen_extracts")
    return extracts.compute_merge_metrics(
        records, read(spark, data_dir, "specimens_prev")
    )


BATCH_MERGE_METRICS_SQL = f"""
WITH delivered AS (
    SELECT batch_no, id, struct_pack({SPECIMEN_SELECT_LIST}) AS content
    FROM specimen_extracts
    QUALIFY row_number() OVER (PARTITION BY batch_no, id ORDER BY change_no DESC) = 1
), steps AS (
    SELECT *, lag(content) OVER (PARTITION BY id ORDER BY batch_no) AS earlier FROM delivered
), compared AS (
    SELECT batch_no, s.id, bool_and(earlier IS NULL AND t.id IS NULL) AS is_new,
           bool_or(content IS DISTINCT FROM coalesce(earlier, t)) AS differs
    FROM steps s LEFT JOIN specimens_prev t ON t.id = s.id GROUP BY ALL
), counted AS (
    SELECT batch_no, count(id) FILTER (is_new) AS n_inserted,
           count(id) FILTER (differs AND NOT is_new) AS n_updated,
           count(id) FILTER (NOT differs) AS n_unchanged
    FROM compared GROUP BY batch_no
)
SELECT *, ((SELECT count(*) FROM specimens_prev)
           + sum(n_inserted) OVER (ORDER BY batch_no))::BIGINT AS rows_after
FROM counted
"""


def extract_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag and number of stale records for each batch."""
    return extracts.build_lag_report(
        read(spark, data_dir, "specimen_extracts"), "updated_at"
    )


EXTRACT_LAG_REPORT_SQL = """
WITH records AS (
    SELECT batch_no, (epoch_us(landed_at) - epoch_us(updated_at)) / 1e6 AS lag_s,
           EXISTS (FROM specimen_extracts o WHERE o.id = e.id AND o.batch_no < e.batch_no
                                              AND o.updated_at > e.updated_at) AS stale
    FROM (SELECT DISTINCT * FROM specimen_extracts) e
)
SELECT batch_no, count(*) AS n_records, median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (stale) AS n_stale
FROM records GROUP BY batch_no
"""


def _build_change_log(
    spark: SparkSession, data_dir: str, key: str, *value_columns: str
) -> ChangeLog:
    records = read(spark, data_dir, "specimen_extracts").withColumnRenamed("id", key)
    records = records.select(
        key, extracts.CHANGE_NO_COLUMN, *value_columns, "updated_at"
    )
    return ChangeLog(
        records, [key], "updated_at", tie_break=[extracts.CHANGE_NO_COLUMN]
    )


_STATES_CTE = """states AS (
    SELECT * FROM specimen_extracts WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_no DESC) = 1
)"""


def version_history(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of specimen status, volume and site with validity periods."""
    change_log = _build_change_log(spark, data_dir, "id", *VERSIONED_COLUMNS)
    history_table = (mirror or create_empty_mirror(spark)).table("specimen_history")
    with Scratch(spark) as scratch:
        history_table.replace(
            build_validity_periods(change_log, VERSIONED_COLUMNS, scratch)
        )
    return history_table.read()


VERSION_HISTORY_SQL = f"""
WITH {_STATES_CTE}, openings AS (
    SELECT * FROM states
    QUALIFY row(status, volume_ml, site_id) IS DISTINCT FROM
            lag(row(status, volume_ml, site_id)) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_no, status, volume_ml, site_id,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM openings WINDOW in_order AS (PARTITION BY id ORDER BY updated_at)
"""


def readings_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the specimen version that was valid at ``measured_at``."""
    readings = read(spark, data_dir, "readings")
    readings = readings.select("specimen_id", "run_id", "analyte", "measured_at")
    change_log = _build_change_log(spark, data_dir, "specimen_id", "status")
    return as_of_join(readings, "measured_at", change_log, Scratch(spark))


READINGS_AS_OF_VERSION_SQL = f"""
WITH {_STATES_CTE}
SELECT specimen_id, run_id, analyte, measured_at, change_no, status, updated_at
FROM readings ASOF LEFT JOIN states ON id = specimen_id AND measured_at >= updated_at
"""
