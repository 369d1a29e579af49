"""Incremental load strategies for the measurement log, a large table with no primary key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.jobs import loads, updates
from tablemirror.lab.dataset import (
    PREVIOUS_RUN_DATE,
    is_new_reading,
    create_empty_mirror,
    read,
)
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror
from tablemirror.tables.layout import Layout
from tablemirror.tables.table import MirrorTable

LOOKBACK = timedelta(days=7)
MEASUREMENT_KEY = ("specimen_id", "run_id", "analyte", "measured_at")
MONTHLY_LAYOUT = Layout("measured_at", "month")


def _get_or_seed_readings(
    mirror: Mirror, readings: DataFrame, layout: Layout | None = None
) -> MirrorTable:
    """Return the mirror's ``readings``, seeding it with the previous run's rows if missing."""
    table = mirror.table("readings")
    if not table.exists():
        table.replace(readings.filter(~is_new_reading()), layout)
    elif layout is not None:
        table.repartition(layout)
    return table


def append_lookback(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Append and return missing rows, using a one-week lookback from the previous run."""
    readings = read(spark, data_dir, "readings")
    table = _get_or_seed_readings(mirror or create_empty_mirror(spark), readings)
    measured_at = F.col("measured_at")
    in_lookback = measured_at.isNull() | (
        measured_at >= F.lit(PREVIOUS_RUN_DATE - LOOKBACK)
    )
    return loads.append_missing(table, readings, in_lookback, Scratch(spark))


APPEND_LOOKBACK_SQL = """
SELECT * FROM readings WHERE measured_at IS NULL OR measured_at >= DATE '2024-11-24'
EXCEPT ALL
SELECT * FROM readings WHERE recorded_at < DATE '2024-12-01'
"""


def partition_refresh(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Overwrite only the monthly partitions with new or late readings, and report on each month."""
    readings = read(spark, data_dir, "readings")
    table = _get_or_seed_readings(
        mirror or create_empty_mirror(spark), readings, MONTHLY_LAYOUT
    )
    report = loads.refresh_partitions(table, readings, is_new_reading())
    return report.withColumnRenamed("partition", "measured_month")


PARTITION_REFRESH_SQL = """
WITH months AS (
    SELECT date_trunc('month', measured_at)::DATE AS measured_month,
           count(*) FILTER (recorded_at < DATE '2024-12-01') AS rows_before, count(*) AS rows_after
    FROM readings GROUP BY ALL
)
SELECT measured_month,
       CASE rows_before WHEN rows_after THEN 'untouched' WHEN 0 THEN 'created' ELSE 'replaced' END
           AS action,
       rows_before, rows_after
FROM months
"""


def merge_composite_key(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Merge late and corrected readings on their natural key, and return the updated table.

    The key includes the partition column, so the new rows alone identify the partitions to rewrite.
    """
    readings = read(spark, data_dir, "readings")
    mirror = mirror or create_empty_mirror(spark)
    table = _get_or_seed_readings(mirror, readings, MONTHLY_LAYOUT)
    updates.merge_latest(
        table,
        readings.filter(is_new_reading()),
        MEASUREMENT_KEY,
        ["recorded_at"],
        mirror.table("readings_quarantine"),
    )
    return table.read()


MERGE_COMPOSITE_KEY_SQL = """
WITH target AS (SELECT * FROM readings WHERE recorded_at < DATE '2024-12-01'),
source AS (
    SELECT *, specimen_id IS NULL OR run_id IS NULL OR analyte IS NULL OR measured_at IS NULL
              AS keyless
    FROM readings WHERE recorded_at >= DATE '2024-12-01'
), latest AS (
    SELECT DISTINCT * EXCLUDE (keyless) FROM source WHERE NOT keyless
    QUALIFY recorded_at = max(recorded_at) OVER (
        PARTITION BY specimen_id, run_id, analyte, measured_at)
), decided AS (
    SELECT * FROM latest
    QUALIFY count(*) OVER (PARTITION BY specimen_id, run_id, analyte, measured_at) = 1
)
SELECT d.* FROM decided d LEFT JOIN target USING (specimen_id, run_id, analyte, measured_at)
UNION ALL
SELECT * FROM target ANTI JOIN decided USING (specimen_id, run_id, analyte, measured_at)
UNION ALL
SELECT * EXCLUDE (keyless) FROM source WHERE keyless
"""
