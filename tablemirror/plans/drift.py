"""Detect schema drift between a source's column catalog and the previous run's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.operators.joins import salted_join
from tablemirror.operators.multiset import MIRROR_COPIES, SOURCE_COPIES, count_copies
from tablemirror.plans.discovery import (
    COLUMN_KEY,
    DEFAULT_KEY,
    DEFAULT_SCHEMA,
    TABLE_KEY,
    find_base_tables,
    filter_by_schema,
)

# Catalog fields that define a column's type. Position and nullability do not affect the copy.
TYPE_COLUMNS = (
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
)


def detect_schema_drift(
    columns_df: DataFrame, previous_columns_df: DataFrame
) -> DataFrame:
    """Return the columns ``added``, ``removed`` or ``retyped`` in tables found in both catalogs."""
    counts_df = count_copies(
        columns_df.select(*TABLE_KEY), previous_columns_df.select(*TABLE_KEY)
    )
    common_tables_df = _with_presence_flags(counts_df).filter("present AND earlier")
    diff_df = _compare_column_types(columns_df, previous_columns_df).filter(
        "present <> earlier"
    )
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    drift = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        salted_join(
            diff_df, common_tables_df, TABLE_KEY, "semi", skewed_like=columns_df
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max(F.when(F.col("earlier"), F.col("data_type"))).alias("old_type"),
            F.max(F.when(F.col("present"), F.col("data_type"))).alias("new_type"),
        )
        .select(*COLUMN_KEY, drift.alias("drift"), old_type, new_type)
    )


def plan_actions(
    tables_df: DataFrame,
    columns_df: DataFrame,
    previous_columns_df: DataFrame,
    schema_like: str = DEFAULT_SCHEMA,
    key: str = DEFAULT_KEY,
) -> DataFrame:
    """Determine each table's ``action`` as a dry run, using only catalog metadata.

    The first matching action is chosen: ``drop`` (no longer listed), ``skip`` (no columns),
    ``create`` (not mirrored yet), ``replace`` (columns changed), ``merge`` (has the key column),
    otherwise ``refresh``.
    """
    comparison_df = filter_by_schema(
        _compare_column_types(columns_df, previous_columns_df), schema_like
    )
    flags_df = comparison_df.groupBy(*TABLE_KEY).agg(
        F.bool_or("present").alias("has_columns"),
        F.bool_or("earlier").alias("held"),
        F.bool_or(F.col("present") != F.col("earlier")).alias("reshaped"),
        F.bool_or(F.col("column_name") == key).alias("keyed"),
    )
    base_tables_df = find_base_tables(tables_df, schema_like).withColumn(
        "listed", F.lit(True)
    )
    action = (
        F.when(F.col("listed").isNull(), "drop")
        .when(~F.col("has_columns").eqNullSafe(True), "skip")
        .when(~F.col("held"), "create")
        .when(F.col("reshaped"), "replace")
        .when(F.col("keyed"), "merge")
        .otherwise("refresh")
    )
    in_scope_df = base_tables_df.join(flags_df, TABLE_KEY, "full").filter(
        F.col("listed") | F.col("held")
    )
    return in_scope_df.select(*TABLE_KEY, action.alias("action"))


def _compare_column_types(
    columns_df: DataFrame, previous_columns_df: DataFrame
) -> DataFrame:
    """Return one row per column and type, so a type change yields one row for each catalog."""
    compare_cols = [*COLUMN_KEY, *TYPE_COLUMNS]
    return _with_presence_flags(
        count_copies(
            columns_df.select(*compare_cols), previous_columns_df.select(*compare_cols)
        )
    )


def _with_presence_flags(counts_df: DataFrame) -> DataFrame:
    """Flag whether each row is in the current (``present``) and previous (``earlier``) catalog."""
    flags = {"present": F.col(SOURCE_COPIES) > 0, "earlier": F.col(MIRROR_COPIES) > 0}
    return counts_df.withColumns(flags)
