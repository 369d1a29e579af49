"""Estimates for sizing the next load: keys, skew, split points, change volume and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.functions.times import month_start
from tablemirror.lab.dataset import (
    PREVIOUS_RUN_DATE,
    SPECIMEN_COLUMNS,
    create_empty_mirror,
    read,
    read_tables,
)
from tablemirror.operators import sketches
from tablemirror.operators.profile import union_table_reports
from tablemirror.plans import splits
from tablemirror.plans.forecast import forecast_daily_row_counts
from tablemirror.plans.likelihood import ChangeModel, age_bucket, label_changes
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror

NUM_READ_RANGES = 16
SPLIT_CANDIDATES = ("specimen_id", "run_id")
JOIN_COLUMNS = {
    "readings": ("specimen_id", "run_id"),
    "specimen_extracts": ("id",),
    "specimen_fixes": ("specimen_id",),
}
HOLDOUT_MODULUS = 5


def scan_range_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per equal-width range of each candidate split column to measure skew."""
    readings = read(spark, data_dir, "readings")
    return splits.count_rows_per_equal_width_range(
        readings, SPLIT_CANDIDATES, NUM_READ_RANGES
    )


SCAN_RANGE_BALANCE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, range_no::INTEGER AS range_no, count(placed) AS n_rows
    FROM range(16) r(range_no) LEFT JOIN (
        SELECT coalesce((v - min(v) OVER ()) // ((max(v) OVER () - min(v) OVER ()) // 16 + 1), 0)
               AS placed
        FROM (SELECT {name}::HUGEINT AS v FROM readings)
    ) ON placed = range_no
    GROUP BY r.range_no
    """ for name in SPLIT_CANDIDATES)


def approx_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bounds that split the readings evenly on each candidate column."""
    readings = read(spark, data_dir, "readings")
    return splits.estimate_quantile_bounds(readings, SPLIT_CANDIDATES, NUM_READ_RANGES)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: values in at least 1% of a table's rows, enough to skew a merge or join."""
    tables = read_tables(spark, data_dir, JOIN_COLUMNS)
    return union_table_reports(
        {
            name: sketches.find_hot_keys(tables[name], JOIN_COLUMNS[name])
            for name in tables
        }
    )


def approx_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify candidate merge keys: columns that have no nulls and are approximately unique."""
    tables = read_tables(
        spark, data_dir, ("subjects", "specimens", "instrument_runs", "readings")
    )
    return union_table_reports(
        {name: sketches.find_key_candidates(df) for name, df in tables.items()}
    )


def approx_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate specimen change volume per month, to choose between a merge and a reload."""

    def summarize_table(table_name: str) -> DataFrame:
        df = read(spark, data_dir, table_name).select(*SPECIMEN_COLUMNS)
        return sketches.summarize_rows(
            df, month_start(F.col("collected_at")), "collected_month"
        )

    source_summary = summarize_table("specimens")
    mirror_summary = summarize_table("specimens_prev")
    return sketches.estimate_change_volume(
        source_summary, mirror_summary, "collected_month"
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Store a sketch per daily load and roll them up to estimate distinct specimens per month."""
    sketch_table = (mirror or create_empty_mirror(spark)).table("reading_loads")
    readings = read(spark, data_dir, "readings")
    sketch_table.replace(
        sketches.summarize_loads(readings, F.to_date("recorded_at"), "specimen_id")
    )
    per_month = sketches.roll_up_loads(
        sketch_table.read(), month_start(F.col("load_date")), "recorded_month"
    )
    return per_month.withColumnsRenamed(
        {
            "approx_distinct": "approx_specimens",
            "approx_distinct_to_date": "approx_specimens_to_date",
        }
    )


def change_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each mirrored specimen changes before the next run.

    Every specimen is scored. One in five is ``held_out`` of training for model evaluation.
    """
    previous = read(spark, data_dir, "specimens_prev")
    current = read(spark, data_dir, "specimens")
    scratch = Scratch(spark)
    examples = scratch.save(
        label_changes(previous, current).select(
            "id",
            (F.col("id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            "changed",
            "status",
            age_bucket(F.col("updated_at"), F.lit(PREVIOUS_RUN_DATE)).alias("idle"),
        )
    )
    model = ChangeModel.fit(
        examples.filter("NOT held_out"), ["status", "idle"], scratch
    )
    return model.score(examples).select("id", "held_out", "changed", "p_change")


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily reading counts per site for the next week."""
    readings = read(spark, data_dir, "readings")
    return forecast_daily_row_counts(
        readings, "site_code", "recorded_at", Scratch(spark)
    )


LOAD_VOLUME_FORECAST_SQL = """
WITH span AS (
    SELECT min(recorded_at)::DATE AS first_day, max(recorded_at)::DATE - first_day + 1 AS n_days
    FROM readings
), site_days AS (
    SELECT site_code, unnest(range((SELECT n_days + 7 FROM span WHERE n_days >= 14))) AS t
    FROM (SELECT DISTINCT site_code FROM readings)
), counted AS (
    SELECT d.site_code, t, if(t < (SELECT n_days FROM span), count(recorded_at), NULL) AS y
    FROM site_days d LEFT JOIN readings r
      ON r.site_code IS NOT DISTINCT FROM d.site_code
     AND recorded_at::DATE - (SELECT first_day FROM span) = t
    GROUP BY d.site_code, t
), centred AS (
    SELECT *, avg(y) OVER weekday AS level,
           t - avg(t) FILTER (y IS NOT NULL) OVER weekday AS distance
    FROM counted WINDOW weekday AS (PARTITION BY site_code, t % 7)
)
SELECT site_code, (SELECT first_day FROM span) + t::INTEGER AS forecast_date,
       level + distance * regr_slope(y - level, distance) OVER (PARTITION BY site_code)
           AS expected_rows
FROM centred QUALIFY y IS NULL
"""
