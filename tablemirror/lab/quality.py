"""Data quality checks for the laboratory dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.lab import dataset
from tablemirror.lab.dataset import (
    BASE_TABLES,
    FOREIGN_KEYS,
    SPECIMEN_COLUMNS,
    read,
    read_tables,
)
from tablemirror.operators.profile import union_table_reports, profile_columns
from tablemirror.operators.validation import (
    find_constraint_violations,
    find_orphan_keys,
)

PROFILED_TABLES = ("subjects", "specimens", "readings")


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracted values that violate the source catalog's nullability or length constraints."""
    constraints = (
        dataset.source(spark, data_dir)
        .columns()
        .filter(
            (F.col("table_schema") == dataset.SCHEMA)
            & (F.col("table_name") == "specimens")
        )
        .filter(F.col("column_name").isin(*SPECIMEN_COLUMNS))
    )
    extracts = read(spark, data_dir, "specimen_extracts")
    violations = find_constraint_violations(
        extracts, constraints, ["change_no", "batch_no", "id"]
    )
    return violations.select("change_no", "column_name", "violation", "batch_no", "id")


CONSTRAINT_CHECK_SQL = """
WITH cells AS (
    FROM (SELECT change_no, batch_no, id AS record_id,
                 COLUMNS(* EXCLUDE (change_no, batch_no, landed_at))::VARCHAR
          FROM specimen_extracts)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (change_no, batch_no, record_id))))
)
SELECT DISTINCT change_no, column_name, if(cell IS NULL, 'not_null', 'too_long') AS violation,
       batch_no, record_id AS id
FROM cells JOIN catalog_columns USING (column_name)
WHERE table_catalog = 'lab' AND table_schema = 'public' AND table_name = 'specimens'
  AND (cell IS NULL AND is_nullable = 'NO'
       OR column_name IN ('barcode', 'kind', 'status', 'note')
          AND length(cell) > character_maximum_length)
"""


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, which can occur when tables are copied at different times."""
    return find_orphan_keys(read_tables(spark, data_dir, BASE_TABLES), FOREIGN_KEYS)


ORPHAN_CHECK_SQL = "UNION ALL".join(f"""
    SELECT '{key.table}' AS table_name, '{key.column}' AS column_name,
           child.{key.column} AS missing_id, count(*) AS n_rows
    FROM {key.table} child ANTI JOIN {key.parent_table} parent ON parent.id = child.{key.column}
    WHERE child.{key.column} IS NOT NULL GROUP BY ALL
    """ for key in FOREIGN_KEYS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column control totals for the large tables to reconcile source and mirror."""
    tables = read_tables(spark, data_dir, PROFILED_TABLES)
    return union_table_reports(
        {name: profile_columns(df) for name, df in tables.items()}
    )


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, column_name, unnest(totals)
    FROM (SELECT struct_pack(
                     n_rows := count(*),
                     n_nulls := count(*) - count(COLUMNS(*)),
                     n_distinct := count(DISTINCT COLUMNS(*)),
                     max_length := max(if(typeof(COLUMNS(*)) = 'VARCHAR',
                                          length(COLUMNS(*)::VARCHAR), NULL))::INTEGER) AS "\\0"
          FROM {table})
    UNPIVOT (totals FOR column_name IN (COLUMNS(*)))
    """ for table in PROFILED_TABLES)
