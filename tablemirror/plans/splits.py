"""Choose partition columns and bounds for parallel table reads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import column
from tablemirror.functions.types import SPLITTABLE_TYPES
from tablemirror.plans.discovery import (
    DEFAULT_KEY,
    DEFAULT_SCHEMA,
    TABLE_KEY,
    find_base_tables,
    filter_by_schema,
)

# KLL quantile sketch size that keeps the rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_000


def choose_split_columns(
    tables_df: DataFrame, columns_df: DataFrame, schema_like: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Choose each base table's ``split_column`` for partitioned reads, or null if none is eligible.

    ``id`` is preferred because it is usually indexed and evenly distributed. Other columns are
    ranked by nullability (non-nullable first), then type preference, then ordinal position.
    """
    is_id = F.col("column_name") == DEFAULT_KEY
    sort_key = F.struct(
        ~is_id,
        F.col("is_nullable") != "NO",
        F.array_position(F.lit(list(SPLITTABLE_TYPES)), F.col("data_type")),
        "ordinal_position",
        "column_name",
    )
    split_columns_df = (
        filter_by_schema(columns_df, schema_like)
        .filter(F.col("data_type").isin(*SPLITTABLE_TYPES))
        .groupBy(*TABLE_KEY)
        .agg(
            F.count_distinct("column_name").alias("n_eligible"),
            F.min(sort_key)["column_name"].alias("split_column"),
        )
    )
    joined_df = find_base_tables(tables_df, schema_like).join(
        split_columns_df, TABLE_KEY, "left"
    )
    return joined_df.select(
        *TABLE_KEY,
        F.coalesce("n_eligible", F.lit(0)).alias("n_eligible"),
        F.col("split_column").eqNullSafe(DEFAULT_KEY).alias("uses_id"),
        "split_column",
    )


def count_rows_per_equal_width_range(
    df: DataFrame, column_names: Sequence[str], n_ranges: int
) -> DataFrame:
    """Split each given integer column into ``n_ranges`` equal-width ranges and count their rows.

    Nulls go to range 0, as in Spark's partitioned JDBC read. One scan finds the bounds, and a
    second counts the rows at or above each range's start.
    """
    min_max_exprs = [
        F.array(F.min(column(name)), F.max(column(name))) for name in column_names
    ]
    counts = []
    for name, (low, high) in zip(
        column_names, df.agg(*min_max_exprs).first(), strict=True
    ):
        starts = (
            range(0)
            if low is None
            else range(low, high + 1, (high - low) // n_ranges + 1)
        )
        tail_counts = [
            F.count("*"),
            *[F.count_if(column(name) >= start) for start in starts[1:]],
        ]
        tail_counts += [F.lit(0).cast("bigint")] * (n_ranges + 1 - len(tail_counts))
        counts += [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(range_no).alias("range_no"),
                (tail_count - next_tail_count).alias("n_rows"),
            )
            for range_no, (tail_count, next_tail_count) in enumerate(
                pairwise(tail_counts)
            )
        ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def estimate_quantile_bounds(
    df: DataFrame, column_names: Sequence[str], n_ranges: int
) -> DataFrame:
    """Estimate bounds that split each given integer column into ``n_ranges`` equal-count ranges.

    The sketch stores 64-bit integers exactly, so every bound is an actual value of the column.
    """
    probabilities = F.lit([i / n_ranges for i in range(1, n_ranges)])

    def estimate_bounds(name: str) -> Column:
        n_values = F.count(column(name))
        sketch = F.kll_sketch_agg_bigint(column(name), QUANTILE_SKETCH_SIZE)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(
                n_values > 0, F.kll_sketch_get_quantile_bigint(sketch, probabilities)
            ).alias("bounds"),
            n_values.alias("n_values"),
        )

    return (
        df.agg(F.array(*map(estimate_bounds, column_names)).alias("found"))
        .select(F.inline("found"))
        .select(
            "column_name",
            F.posexplode("bounds").alias("bound_no", "bound_value"),
            "n_values",
        )
        .withColumn("bound_no", F.col("bound_no") + 1)
    )
