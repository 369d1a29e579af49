"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.functions.rows import column
from tablemirror.operators.joins import lookup_join
from tablemirror.session import get_shuffle_partitions

MIN_ACCURACY = 1_000


def compute_exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all of a group's values in one task. Here, approximate
    percentiles first bound the median, and values are clamped to those bounds, which leaves the
    median unchanged. Less than one shuffle partition's share of the values remains to be ranked.
    """
    accuracy = max(MIN_ACCURACY, 8 * get_shuffle_partitions(df.sparkSession))
    values_df = df.select(
        column(group_col).alias("_group"),
        column(value_col).cast("double").alias("value"),
    )
    values_df = values_df.filter(F.col("value").isNotNull())

    # The relative rank error of percentile_approx is at most 1 / accuracy; use a 3x margin.
    percentiles = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    bounds = F.when(
        F.count("*") > accuracy, F.percentile_approx("value", percentiles, accuracy)
    )
    bounds_df = values_df.groupBy("_group").agg(bounds.alias("bracket"))
    clamped = F.greatest(F.least("value", F.get("bracket", 1)), F.get("bracket", 0))
    value_counts = (
        lookup_join(values_df, bounds_df, ["_group"], "inner", nulls_match=True)
        .groupBy("_group", clamped.alias("value"))
        .agg(F.count("*").alias("copies"))
    )

    group_window = Window.partitionBy("_group")
    running_count = F.sum("copies").over(group_window.orderBy("value"))
    total_count = F.sum("copies").over(group_window)
    is_middle = (2 * running_count >= total_count) & (
        2 * (running_count - F.col("copies")) <= total_count
    )
    middle_values = value_counts.withColumn("is_middle", is_middle).filter("is_middle")
    return middle_values.groupBy(F.col("_group").alias(group_col)).agg(
        F.avg("value").alias("median")
    )
