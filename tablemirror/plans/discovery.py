"""Discover the tables to mirror from a source's catalogs.

``tables_df`` and ``columns_df`` follow the schemas of ``information_schema.tables`` and
``.columns``. They may span multiple databases and contain duplicates. Names are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.names import (
    like_match,
    qualified_name,
    strip_schema,
    target_name,
)
from tablemirror.functions.types import may_lose_digits, mirror_type
from tablemirror.operators.joins import salted_join

DEFAULT_SCHEMA = "public"
DEFAULT_KEY = "id"
BASE_TABLE = "BASE TABLE"

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]


def filter_by_schema(catalog_df: DataFrame, schema_like: str) -> DataFrame:
    """Filter a table or column catalog to the schemas that match a ``LIKE`` pattern."""
    return catalog_df.filter(like_match(F.col("table_schema"), schema_like))


def find_base_tables(
    tables_df: DataFrame, schema_like: str = DEFAULT_SCHEMA, type_like: str = BASE_TABLE
) -> DataFrame:
    """Return the distinct tables whose schema and type match. Views are excluded by default."""
    matched_df = filter_by_schema(tables_df, schema_like).filter(
        like_match(F.col("table_type"), type_like)
    )
    return matched_df.select(*TABLE_KEY).distinct()


def worklist(tables_df: DataFrame, schema_like: str = DEFAULT_SCHEMA) -> DataFrame:
    """Return the base tables to mirror, with their ``full_name`` and ``short_name``."""
    full_name = qualified_name(F.col("table_schema"), F.col("table_name"))
    name_cols = {"full_name": full_name, "short_name": strip_schema(full_name)}
    return find_base_tables(tables_df, schema_like).withColumns(name_cols)


def find_tables_with_column(
    columns_df: DataFrame, name: str = DEFAULT_KEY, schema_like: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the tables and views that have a column named exactly ``name``."""
    matched_df = filter_by_schema(columns_df, schema_like).filter(
        F.col("column_name") == name
    )
    return matched_df.select(*TABLE_KEY).distinct()


def build_inventory(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """List every table and view with its ``full_name`` and ``column_count``."""
    counts_df = columns_df.groupBy(*TABLE_KEY).agg(
        F.count_distinct("column_name").alias("n_columns")
    )
    distinct_tables_df = tables_df.select(*TABLE_KEY, "table_type").distinct()
    return distinct_tables_df.join(counts_df, TABLE_KEY, "left").select(
        *TABLE_KEY,
        "table_type",
        qualified_name(F.col("table_schema"), F.col("table_name")).alias("full_name"),
        F.coalesce("n_columns", F.lit(0)).alias("column_count"),
    )


def find_name_collisions(tables_df: DataFrame, schema_like: str = "%") -> DataFrame:
    """Return the base tables whose ``target_name`` collides with another in the same database."""
    targets_df = find_base_tables(tables_df, schema_like)
    targets_df = targets_df.withColumn("target_name", target_name(F.col("table_name")))
    target_key = ["table_catalog", "target_name"]
    collisions_df = (
        targets_df.groupBy(*target_key)
        .agg(F.count("*").alias("n_sharing"))
        .filter("n_sharing > 1")
    )
    return salted_join(targets_df, collisions_df, target_key, "inner")


def map_column_types(columns_df: DataFrame) -> DataFrame:
    """Return each column's ``mirror_type`` and a ``may_lose_digits`` flag for precision loss."""
    data_type = F.col("data_type")
    return columns_df.select(
        *COLUMN_KEY,
        mirror_type(data_type).alias("mirror_type"),
        may_lose_digits(data_type, F.col("numeric_precision")).alias("may_lose_digits"),
    ).distinct()
