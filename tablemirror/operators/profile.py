"""Exact control totals per column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablemirror.functions.rows import any_of, column
from tablemirror.session import create_report_df

_COLUMN_NAMES_SCHEMA = "number int, column_name string"


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports that share a schema, adding ``table_name`` as the first column."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls``, exact ``n_distinct`` and, for strings, ``max_length`` per column.

    A single scan unpivots the table to one row per cell, with a column index and one value column
    per data type. Equal cells are partially aggregated before the shuffle. A distinct count per
    column would instead expand every cell to the full width of the table.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    col_by_type = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    stack_args = []
    for index, field in enumerate(df.schema):
        values = [
            column(field.name) if t == field.dataType else F.lit(None).cast(t)
            for t in data_types
        ]
        stack_args += [F.lit(index), *values]
    unpivoted_df = df.select(F.stack(F.lit(len(df.columns)), *stack_args)).toDF(
        "number", *col_by_type.values()
    )

    has_value = any_of(F.col(name).isNotNull() for name in col_by_type.values())
    length = (
        F.length(col_by_type[StringType()])
        if StringType() in col_by_type
        else F.lit(None).cast("int")
    )
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    column_stats = value_counts.groupBy("number").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.when(~has_value, F.col("count"))).alias("n_nulls"),
        F.count_if(has_value).alias("n_distinct"),
        F.max(length).alias("max_length"),
    )
    names_df = create_report_df(
        df.sparkSession, enumerate(df.columns), _COLUMN_NAMES_SCHEMA
    )
    profile = names_df.join(column_stats, "number", "left").drop("number")
    return profile.fillna(0, ["n_rows", "n_nulls", "n_distinct"])
