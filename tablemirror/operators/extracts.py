"""Merge validation and delivery reports for numbered batches of change records.

An extract has its table's columns plus three metadata columns: ``batch_no`` orders the batches,
``change_no`` is the record's sequence number (rows sharing it are duplicates), and ``landed_at`` is
its arrival time. Records are reduced to one row per key and batch before any window over the key,
so a window partition has at most one row per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemirror.functions.rows import any_null, column, columns, row_hash
from tablemirror.functions.times import seconds_between
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.operators.diff import (
    INSERT,
    UPDATE,
    classify_change,
    build_key_baseline,
)
from tablemirror.operators.joins import distinct_keys, salted_join
from tablemirror.operators.medians import compute_exact_medians
from tablemirror.operators.schemas import conform_by_name
from tablemirror.operators.validation import ValidationResult, validate_rows

BATCH_COLUMN = "batch_no"
CHANGE_NO_COLUMN = "change_no"
LANDED_AT_COLUMN = "landed_at"
DELIVERY_ORDER = (BATCH_COLUMN, CHANGE_NO_COLUMN)


def get_last_delivered_records(
    extracts: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each key's last record from the latest batch that contains the key."""
    return latest_per_key(extracts, keys, DELIVERY_ORDER)


def validate_merge_keys(
    extracts: DataFrame, keys: Sequence[str] = ("id",)
) -> ValidationResult:
    """Reject records that have a ``null_key``, or a ``repeated_key`` within their batch."""
    duplicate_keys = (
        extracts.groupBy(*columns(keys), BATCH_COLUMN)
        .agg((F.min(CHANGE_NO_COLUMN) != F.max(CHANGE_NO_COLUMN)).alias("_contested"))
        .filter("_contested")
    )
    accepted_df, rejected_df = validate_rows(
        salted_join(extracts, duplicate_keys, [*keys, BATCH_COLUMN]),
        {"null_key": any_null(keys), "repeated_key": F.col("_contested")},
    )
    return ValidationResult(
        accepted_df.drop("_contested"), rejected_df.drop("_contested").distinct()
    )


def audit_keys(
    extracts: DataFrame, target: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Count null and duplicate keys per batch and report whether the batch is ``mergeable`` as is.

    A duplicate key blocks a merge only if it exists in the target.
    """
    key_counts = extracts.groupBy(BATCH_COLUMN, *columns(keys)).agg(
        F.count("*").alias("_rows")
    )
    target_keys = distinct_keys(target, keys).withColumn("_held", F.lit(True))
    has_null_key = any_null(keys)
    is_duplicate = ~has_null_key & (F.col("_rows") > 1)
    return (
        key_counts.join(target_keys, list(keys), "left")
        .groupBy(BATCH_COLUMN)
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum(F.when(has_null_key, F.col("_rows")).otherwise(0)).alias(
                "n_null_ids"
            ),
            F.count_if(~has_null_key).alias("n_ids"),
            F.count_if(is_duplicate).alias("n_repeated_ids"),
            F.count_if(is_duplicate & F.col("_held")).alias("n_blocking_ids"),
        )
        .withColumn("mergeable", F.col("n_blocking_ids") == 0)
    )


def compute_merge_metrics(
    extracts: DataFrame, target: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Count the keys each batch would insert, update or leave unchanged if merged in order.

    No merge is run. A key's first record is compared with the target, and each later one with
    the previous record.
    """
    record_schema = StructType(
        [*target.schema, *extracts.select(*DELIVERY_ORDER).schema]
    )
    record_hash = row_hash(target.schema).alias("_values")
    records = conform_by_name(extracts, record_schema).select(
        *columns(keys), *DELIVERY_ORDER, record_hash
    )
    prev_hash = F.lag("_values").over(
        Window.partitionBy(*columns(keys)).orderBy(BATCH_COLUMN)
    )
    history = latest_per_key(
        records, [*keys, BATCH_COLUMN], [CHANGE_NO_COLUMN]
    ).withColumn("_previous", prev_hash)

    change_type = F.when(
        F.col("_previous").isNull(), classify_change(F.col("_values"))
    ).when(F.col("_previous") != F.col("_values"), UPDATE)
    has_key = ~any_null(keys)
    batch_metrics = (
        history.join(build_key_baseline(target, keys), list(keys), "left")
        .groupBy(BATCH_COLUMN)
        .agg(
            F.count_if(has_key & (change_type == INSERT)).alias("n_inserted"),
            F.count_if(has_key & (change_type == UPDATE)).alias("n_updated"),
            F.count_if(has_key & change_type.isNull()).alias("n_unchanged"),
        )
    )
    cumulative_inserts = F.sum("n_inserted").over(Window.orderBy(BATCH_COLUMN))
    return batch_metrics.withColumn("rows_after", cumulative_inserts + target.count())


def build_lag_report(
    extracts: DataFrame, version_col: str, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Report each batch's ingestion lag (``version_col`` to ``landed_at``) and stale record count.

    A record is stale if an earlier batch has already delivered a later version of its key.
    """
    records = (
        extracts.select(
            *DELIVERY_ORDER,
            LANDED_AT_COLUMN,
            *columns(keys),
            column(version_col).alias("_version"),
        )
        .distinct()
        .withColumn("_lag", seconds_between(F.col("_version"), F.col(LANDED_AT_COLUMN)))
    )
    key_window = Window.partitionBy(*columns(keys)).orderBy(BATCH_COLUMN)
    prior_batches_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_versions = (
        extracts.groupBy(*columns(keys), BATCH_COLUMN)
        .agg(F.max(column(version_col)).alias("_newest"))
        .withColumn("_newest", F.max("_newest").over(prior_batches_window))
    )
    batch_stats = (
        salted_join(
            records, prior_versions, [*keys, BATCH_COLUMN], skewed_like=extracts
        )
        .groupBy(BATCH_COLUMN)
        .agg(
            F.count("*").alias("n_records"),
            F.max("_lag").alias("max_lag_s"),
            F.count_if(F.col("_version") < F.col("_newest")).alias("n_stale"),
        )
    )
    return batch_stats.join(
        compute_exact_medians(records, BATCH_COLUMN, "_lag"), BATCH_COLUMN, "left"
    ).select(
        BATCH_COLUMN,
        "n_records",
        F.col("median").alias("median_lag_s"),
        "max_lag_s",
        "n_stale",
    )
