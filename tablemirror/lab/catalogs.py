"""Catalog metadata queries across all the laboratory's source databases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.functions import names
from tablemirror.lab.dataset import read
from tablemirror.plans import discovery, drift, splits

ARCHIVE_SCHEMA_PATTERN = "archive_%"


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table and view with its qualified name and column count."""
    tables = read(spark, data_dir, "catalog_tables")
    return discovery.build_inventory(tables, read(spark, data_dir, "catalog_columns"))


CATALOG_INVENTORY_SQL = """
SELECT t.table_catalog, t.table_schema, t.table_name, t.table_type,
       t.table_schema || '.' || t.table_name AS full_name,
       count(DISTINCT c.column_name) AS column_count
FROM catalog_tables t
LEFT JOIN catalog_columns c USING (table_catalog, table_schema, table_name)
GROUP BY ALL
"""


def base_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base tables in the ``public`` schema, which are mirrored by default."""
    return discovery.find_base_tables(read(spark, data_dir, "catalog_tables"))


BASE_TABLE_FILTER_SQL = """
SELECT DISTINCT table_catalog, table_schema, table_name
FROM catalog_tables WHERE table_schema = 'public' AND table_type = 'BASE TABLE'
"""


def qualified_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry with the schema-qualified name used to query the source."""
    full_name = names.qualified_name(F.col("table_schema"), F.col("table_name"))
    tables = read(spark, data_dir, "catalog_tables")
    return tables.select(*discovery.TABLE_KEY, full_name.alias("full_name"))


QUALIFIED_NAME_SQL = """
SELECT table_catalog, table_schema, table_name, table_schema || '.' || table_name AS full_name
FROM catalog_tables
"""


def strip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each qualified name to its unqualified name and normalized mirror table name."""
    short_name = names.strip_schema(F.col("full_name"))
    return qualified_name(spark, data_dir).select(
        "table_catalog",
        "full_name",
        short_name.alias("short_name"),
        names.target_name(short_name).alias("target_name"),
    )


_TARGET_NAME_TEMPLATE = """regexp_replace(
    translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^a-z0-9_]', '_', 'g')"""

STRIP_SCHEMA_SQL = f"""
SELECT table_catalog, full_name, regexp_replace(full_name, '^[^.]*[.]', '') AS short_name,
       {_TARGET_NAME_TEMPLATE.format("short_name")} AS target_name
FROM ({QUALIFIED_NAME_SQL})
"""


def like_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog entries per schema and flag matches for the public and archive patterns."""
    grouped_by_schema = read(spark, data_dir, "catalog_tables").groupBy(
        "table_catalog", "table_schema"
    )
    return grouped_by_schema.agg(F.count("*").alias("n_entries")).withColumns(
        {
            "is_public": names.like_match(
                F.col("table_schema"), discovery.DEFAULT_SCHEMA
            ),
            "is_archive": names.like_match(
                F.col("table_schema"), ARCHIVE_SCHEMA_PATTERN
            ),
        }
    )


LIKE_MATCH_SQL = """
SELECT table_catalog, table_schema, count(*) AS n_entries,
       table_schema LIKE 'public' AS is_public, table_schema LIKE 'archive_%' AS is_archive
FROM catalog_tables GROUP BY ALL
"""


def table_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to mirror from the public and archive schemas."""
    tables = read(spark, data_dir, "catalog_tables")
    worklists = [
        discovery.worklist(tables, pattern).select(
            F.lit(pattern).alias("schema_pattern"), "*"
        )
        for pattern in (discovery.DEFAULT_SCHEMA, ARCHIVE_SCHEMA_PATTERN)
    ]
    return reduce(DataFrame.union, worklists)


TABLE_WORKLIST_SQL = """
SELECT DISTINCT schema_pattern, table_catalog, table_schema, table_name,
       table_schema || '.' || table_name AS full_name,
       regexp_replace(full_name, '^[^.]*[.]', '') AS short_name
FROM catalog_tables
JOIN (VALUES ('public'), ('archive_%')) p(schema_pattern) ON table_schema LIKE schema_pattern
WHERE table_type = 'BASE TABLE'
"""


def tables_with_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the public tables and views that have an ``id`` column to use as a merge key."""
    return discovery.find_tables_with_column(read(spark, data_dir, "catalog_columns"))


TABLES_WITH_COLUMN_SQL = """
SELECT DISTINCT table_catalog, table_schema, table_name
FROM catalog_columns WHERE column_name = 'id' AND table_schema = 'public'
"""


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose target names would collide if all schemas shared one mirror."""
    return discovery.find_name_collisions(read(spark, data_dir, "catalog_tables"))


TARGET_NAME_COLLISIONS_SQL = f"""
WITH named AS (
    SELECT DISTINCT table_catalog, table_schema, table_name,
           {_TARGET_NAME_TEMPLATE.format("table_name")} AS target_name
    FROM catalog_tables WHERE table_schema IS NOT NULL AND table_type = 'BASE TABLE'
)
SELECT *, count(*) OVER (PARTITION BY table_catalog, target_name) AS n_sharing
FROM named QUALIFY n_sharing > 1
"""


def column_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its mirror type, flagging numerics that may lose precision."""
    return discovery.map_column_types(read(spark, data_dir, "catalog_columns"))


COLUMN_TYPE_MAPPING_SQL = """
SELECT DISTINCT table_catalog, table_schema, table_name, column_name,
       CASE WHEN data_type IN ('boolean', 'smallint', 'bigint', 'date') THEN data_type
            WHEN data_type = 'integer' THEN 'int'
            WHEN data_type = 'real' THEN 'float'
            WHEN data_type = 'double precision' THEN 'double'
            WHEN data_type = 'bytea' THEN 'binary'
            WHEN data_type = 'numeric' THEN 'decimal'
            WHEN data_type = 'ARRAY' THEN 'array'
            WHEN data_type = 'timestamp without time zone' THEN 'timestamp_ntz'
            WHEN data_type = 'timestamp with time zone' THEN 'timestamp'
            ELSE 'string' END AS mirror_type,
       data_type = 'numeric' AND coalesce(numeric_precision > 38, true) AS may_lose_digits
FROM catalog_columns
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes since the previous run."""
    columns = read(spark, data_dir, "catalog_columns")
    return drift.detect_schema_drift(
        columns, read(spark, data_dir, "catalog_columns_prev")
    )


SCHEMA_DRIFT_SQL = """
WITH lasting AS (
    SELECT table_catalog, table_schema, table_name FROM catalog_columns
    INTERSECT SELECT table_catalog, table_schema, table_name FROM catalog_columns_prev
), drifted AS (
    SELECT DISTINCT table_catalog, table_schema, table_name, column_name,
           CASE WHEN o.data_type IS NULL THEN 'added'
                WHEN n.data_type IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
           o.data_type AS old_type, n.data_type AS new_type
    FROM catalog_columns n
    FULL JOIN catalog_columns_prev o USING (table_catalog, table_schema, table_name, column_name)
    WHERE o.data_type IS DISTINCT FROM n.data_type
       OR o.character_maximum_length IS DISTINCT FROM n.character_maximum_length
       OR o.numeric_precision IS DISTINCT FROM n.numeric_precision
       OR o.numeric_scale IS DISTINCT FROM n.numeric_scale
)
SELECT * FROM drifted SEMI JOIN lasting USING (table_catalog, table_schema, table_name)
"""


def mirror_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run plan with the action needed to sync each public table."""
    return drift.plan_actions(
        read(spark, data_dir, "catalog_tables"),
        read(spark, data_dir, "catalog_columns"),
        read(spark, data_dir, "catalog_columns_prev"),
    ).drop("table_schema")


_TABLE_SCHEMAS_QUERY = """
    SELECT table_catalog, table_name, bool_or(column_name = 'id') AS keyed,
           list_sort(list(DISTINCT row(column_name, data_type, character_maximum_length,
                                       numeric_precision, numeric_scale))) AS shape
    FROM {} WHERE table_schema = 'public' GROUP BY ALL
"""

MIRROR_PLAN_SQL = f"""
SELECT table_catalog, table_name,
       CASE WHEN listed.table_schema IS NULL THEN 'drop'
            WHEN present.shape IS NULL THEN 'skip'
            WHEN earlier.shape IS NULL THEN 'create'
            WHEN present.shape IS DISTINCT FROM earlier.shape THEN 'replace'
            WHEN present.keyed THEN 'merge' ELSE 'refresh' END AS action
FROM ({BASE_TABLE_FILTER_SQL}) listed
FULL JOIN ({_TABLE_SCHEMAS_QUERY.format("catalog_columns_prev")}) earlier USING (table_catalog, table_name)
LEFT JOIN ({_TABLE_SCHEMAS_QUERY.format("catalog_columns")}) present USING (table_catalog, table_name)
"""


def split_column_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a split column for range-partitioned reads of each public base table."""
    tables = read(spark, data_dir, "catalog_tables")
    columns = read(spark, data_dir, "catalog_columns")
    return splits.choose_split_columns(tables, columns).drop("table_schema")


SPLIT_COLUMN_CHOICE_SQL = f"""
WITH eligible AS (
    SELECT *, list_position(
        ['bigint', 'integer', 'timestamp without time zone', 'timestamp with time zone', 'date',
         'numeric', 'double precision', 'real', 'smallint'], data_type) AS type_rank
    FROM catalog_columns WHERE type_rank > 0
)
SELECT table_catalog, table_name, count(DISTINCT column_name) AS n_eligible,
       coalesce(bool_or(column_name = 'id'), false) AS uses_id,
       first(column_name ORDER BY column_name <> 'id', is_nullable <> 'NO', type_rank,
                                  ordinal_position, column_name) AS split_column
FROM ({BASE_TABLE_FILTER_SQL})
LEFT JOIN eligible USING (table_catalog, table_schema, table_name)
GROUP BY table_catalog, table_name
"""
