"""Predict which mirrored rows are likely to change, so that they can be re-read first.

The model is a hierarchy of change rates, refined one feature at a time: by the first feature, then
by the first two, and so on. Each rate is smoothed towards its parent rate, so rare or unseen
feature combinations back off to the parent. This captures interactions and non-monotonic effects,
and the training data is scanned only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import any_null, columns, row_struct
from tablemirror.operators.joins import lookup_join
from tablemirror.operators.schemas import conform_by_name
from tablemirror.storage import Scratch

# Candidate pseudo-counts for the parent rate. The one with the lowest leave-one-out error is used.
PRIOR_WEIGHTS = (1, 4, 16, 64)
# An additional feature must reduce that error by this fraction, or it is treated as noise.
MIN_GAIN = 0.01


def label_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return old rows with a unique, non-null key, labeled ``changed`` if updated or deleted."""
    new_df = conform_by_name(new_df, old_df.schema).select(
        *columns(keys), row_struct(old_df.columns).alias("_new")
    )
    return (
        old_df.filter(~any_null(keys))
        .groupBy(*columns(keys))
        .agg(
            F.count("*").alias("_rows"),
            F.any_value(row_struct(old_df.columns)).alias("_old"),
        )
        .filter(F.col("_rows") == 1)
        .join(new_df, list(keys), "left")
        .select("_old.*", (~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"))
    )


def age_bucket(timestamp: Column, as_of: Column) -> Column:
    """Bucket the days from ``timestamp`` to ``as_of`` on a log2 scale, for use as a feature."""
    age_days = F.greatest(F.datediff(as_of, timestamp), F.lit(0))
    return F.when(timestamp.isNotNull(), F.floor(F.log2(age_days + 1)))


@dataclass(frozen=True)
class ChangeModel:
    """The ``overall`` change rate, and one table of ``rates`` for each prefix of ``features``."""

    overall: float
    features: tuple[str, ...] = ()
    rates: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], scratch: Scratch
    ) -> ChangeModel:
        """Fit on the ``changed`` label, using the first feature and any that reduce the error."""
        counts_df = training_df.groupBy(*columns(features)).agg(
            F.count("*").alias("n"), F.count_if("changed").alias("hits")
        )
        saved_counts_df, totals = scratch.save_measured(
            counts_df, n=F.sum("n"), hits=F.sum("hits")
        )
        model = cls(overall=((totals["hits"] or 0) + 0.5) / ((totals["n"] or 0) + 1))
        for feature in features:
            model = model._refined(saved_counts_df, feature, scratch)
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_change``, the most specific change rate available for each row."""
        df = df.withColumn("p_change", F.lit(self.overall))
        for depth, rates_df in enumerate(self.rates, 1):
            df = lookup_join(df, rates_df, self.features[:depth], nulls_match=True)
            df = df.withColumn("p_change", F.coalesce("_rate", "p_change")).drop(
                "_rate"
            )
        return df

    def _refined(
        self, counts_df: DataFrame, feature: str, scratch: Scratch
    ) -> ChangeModel:
        features = (*self.features, feature)
        n = F.col("n")
        n_changed = F.col("hits")
        prior = F.col("p_change")

        def smoothed_rate(n: Column, n_changed: Column, weight: int) -> Column:
            return (n_changed + weight * prior) / (n + weight)

        def sum_squared_error(p_if_changed: Column, p_if_unchanged: Column) -> Column:
            squared_error = (
                n_changed * (1 - p_if_changed) ** 2
                + (n - n_changed) * p_if_unchanged**2
            )
            return F.coalesce(F.sum(squared_error), F.lit(0.0))

        loo_errors = [
            sum_squared_error(
                smoothed_rate(n - 1, n_changed - 1, w),
                smoothed_rate(n - 1, n_changed, w),
            )
            for w in PRIOR_WEIGHTS
        ]
        grouped_df = counts_df.groupBy(*columns(features)).agg(
            F.sum(n).alias("n"), F.sum(n_changed).alias("hits")
        )
        scored_df, errors = scratch.save_measured(
            self.score(grouped_df),
            without=sum_squared_error(prior, prior),
            by_weight=F.array(*loo_errors),
        )
        min_error, best_weight = min(
            zip(errors["by_weight"], PRIOR_WEIGHTS, strict=True)
        )
        if self.features and min_error >= errors["without"] * (1 - MIN_GAIN):
            return self
        rates_df = scored_df.select(
            *columns(features), smoothed_rate(n, n_changed, best_weight).alias("_rate")
        )
        return replace(self, features=features, rates=(*self.rates, rates_df))
