"""Approximate statistics from fixed-size, mergeable sketches, in one scan with no row shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tablemirror.functions.rows import column, row_hash

# 2^15 HyperLogLog registers give a standard error of 0.6% in 16 KB.
SKETCH_BITS = 15

# A frequent-items sketch that tracks n values has a maximum error of 3.5 / n of the row count.
TRACKED_PER_REPORTED = 20

KEY_TYPES = (LongType, StringType)


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch would skip empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def find_key_candidates(df: DataFrame, min_distinct_percent: int = 95) -> DataFrame:
    """Return null count, estimated cardinality and ``likely_key`` per bigint or string column."""

    def column_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(column(name).isNull()).alias("n_nulls"),
            F.hll_sketch_estimate(distinct_sketch(column(name))).alias(
                "approx_distinct"
            ),
        )

    column_names = [
        field.name for field in df.schema if isinstance(field.dataType, KEY_TYPES)
    ]
    is_nearly_unique = (
        F.col("approx_distinct") * 100 >= F.col("n_rows") * min_distinct_percent
    )
    return (
        df.agg(F.array(*map(column_stats, column_names)).alias("estimates"))
        .select(F.inline("estimates"))
        .withColumn("likely_key", (F.col("n_nulls") == 0) & is_nearly_unique)
    )


def find_hot_keys(
    df: DataFrame, column_names: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return the frequent values of the given same-typed columns, with approximate row counts.

    Every non-null value that occurs in at least a ``support`` fraction of the rows is reported.
    Values below half that frequency are never reported.
    """
    k = math.ceil(2 / support)

    def frequent_items(name: str) -> Column:
        size_args = F.lit(k), F.lit(k * TRACKED_PER_REPORTED)
        top_k = F.call_function("approx_top_k", column(name), *size_args)
        return F.struct(F.lit(name).alias("column_name"), top_k.alias("top"))

    return (
        df.agg(
            F.array(*map(frequent_items, column_names)).alias("found"),
            F.count("*").alias("table_rows"),
        )
        .select(F.inline("found"), "table_rows")
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "table_rows",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("approx_rows") >= F.col("table_rows") * (0.75 * support))
    )


def summarize_rows(df: DataFrame, group_expr: Column, group_col: str) -> DataFrame:
    """Return the row count and a ``sketch`` of distinct rows for each value of ``group_expr``."""
    sketch = F.hll_sketch_agg(row_hash(df.schema), SKETCH_BITS)
    return df.groupBy(group_expr.alias(group_col)).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )


def estimate_change_volume(
    source_df: DataFrame, mirror_df: DataFrame, group_col: str
) -> DataFrame:
    """Estimate each group's symmetric difference size from two :func:`summarize_rows` results."""
    from_source = F.col("from_source")
    combined_df = source_df.withColumn("from_source", F.lit(True))
    combined_df = combined_df.unionByName(
        mirror_df.withColumn("from_source", F.lit(False))
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    approx_distinct = F.hll_sketch_estimate("sketch")
    stats_df = combined_df.groupBy(column(group_col)).agg(
        sum_if(from_source, F.col("n_rows")).alias("source_rows"),
        sum_if(~from_source, F.col("n_rows")).alias("mirror_rows"),
        sum_if(from_source, approx_distinct).alias("approx_source"),
        sum_if(~from_source, approx_distinct).alias("approx_mirror"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_union"),
    )
    diff_count = (
        2 * F.col("approx_union") - F.col("approx_source") - F.col("approx_mirror")
    )
    return stats_df.withColumn("approx_differing", F.greatest(diff_count, F.lit(0)))


def summarize_loads(df: DataFrame, load_date: Column, value_col: str) -> DataFrame:
    """Return the row count and a distinct-count ``sketch`` of ``value_col`` per ``load_date``."""
    return df.groupBy(load_date.alias("load_date")).agg(
        F.count("*").alias("n_rows"), distinct_sketch(column(value_col)).alias("sketch")
    )


def roll_up_loads(
    summaries_df: DataFrame, period_expr: Column, period_col: str
) -> DataFrame:
    """Estimate per-period and cumulative distinct counts from :func:`summarize_loads` output.

    The cumulative window runs over just one row per period.
    """
    periods_df = summaries_df.groupBy(period_expr.alias(period_col)).agg(
        F.count("*").alias("n_loads"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.orderBy(column(period_col))
    )
    return periods_df.select(
        column(period_col),
        "n_loads",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_distinct"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_distinct_to_date"),
    )
