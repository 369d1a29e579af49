"""Forecast row counts for upcoming loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import column
from tablemirror.storage import Scratch

WEEK = 7
# With fewer days, some weekday occurs only once and its effect cannot be separated from the trend.
MIN_DAYS = 2 * WEEK


def forecast_daily_row_counts(
    df: DataFrame,
    group_col: str,
    time_col: str,
    scratch: Scratch,
    days_ahead: int = WEEK,
) -> DataFrame:
    """Forecast ``expected_rows`` per group for each ``forecast_date`` after the table's last day.

    Each group's daily count is fitted by least squares, with one intercept per weekday and a shared
    slope. The closed-form solution needs only two sums per group and weekday, so one aggregation
    fits all groups, and days without rows count as zero without being generated.
    """
    day = F.unix_date(column(time_col).cast("date")).alias("day")
    counts_df = (
        df.filter(column(time_col).isNotNull()).groupBy(column(group_col), day).count()
    )
    daily_df, day_range = scratch.save_measured(
        counts_df, first=F.min("day"), last=F.max("day")
    )
    first_day = day_range["first"] or 0
    n_days = 0 if day_range["last"] is None else day_range["last"] - first_day + 1

    # Days are indexed from 0. Weekday w covers days w, w + 7, w + 14 and so on.
    def count_occurrences(weekday: Column) -> Column:
        return F.ceil((n_days - weekday) / WEEK)

    def center_by_weekday(day_index: Column) -> Column:
        weekday = day_index % WEEK
        return day_index - weekday - (count_occurrences(weekday) - 1) * (WEEK / 2)

    days_per_weekday = [len(range(weekday, n_days, WEEK)) for weekday in range(WEEK)]
    sum_of_squares = sum(WEEK**2 * (n**3 - n) / 12 for n in days_per_weekday)

    day_index = F.col("day") - first_day
    count = F.col("count")
    weekday_totals = [
        F.sum(F.when(day_index % WEEK == w, count).otherwise(0)) for w in range(WEEK)
    ]
    fitted_df = (
        daily_df.filter(F.lit(n_days >= MIN_DAYS))
        .groupBy(column(group_col))
        .agg(
            F.array(*weekday_totals).alias("weekday_rows"),
            (F.sum(center_by_weekday(day_index) * count) / sum_of_squares).alias(
                "slope"
            ),
        )
    )

    forecast_days = F.sequence(
        F.lit(first_day + n_days), F.lit(first_day + n_days + days_ahead - 1)
    )
    weekday_mean = F.get("weekday_rows", day_index % WEEK) / count_occurrences(
        day_index % WEEK
    )
    return fitted_df.withColumn("day", F.explode(forecast_days)).select(
        column(group_col),
        F.date_from_unix_date("day").alias("forecast_date"),
        (weekday_mean + F.col("slope") * center_by_weekday(day_index)).alias(
            "expected_rows"
        ),
    )
