"""Update tables from unvalidated input, routing rejected rows to a quarantine table.

The quarantine is written first and the target table is published last, atomically. A run that fails
before publishing leaves the target unchanged and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import any_null, column
from tablemirror.jobs.loads import rewrite_partitions, merge_extracts, merge_into
from tablemirror.operators.consolidate import AMBIGUOUS, latest_per_key_with_tie_flag
from tablemirror.operators.extracts import (
    BATCH_COLUMN,
    get_last_delivered_records,
    validate_merge_keys,
)
from tablemirror.operators.joins import lookup_join, salted_join
from tablemirror.operators.merge import merge, patch
from tablemirror.operators.multiset import find_missing_rows
from tablemirror.operators.validation import (
    APPLIED,
    SUPERSEDED,
    assess_corrections,
    validate_rows,
)
from tablemirror.storage import Scratch
from tablemirror.tables.table import MirrorTable


def quarantine_rows(quarantine: MirrorTable, rejected_df: DataFrame) -> None:
    """Append rejected rows that are not already quarantined, so reruns are idempotent."""
    if not quarantine.exists():
        quarantine.replace(rejected_df)
    elif not rejected_df.isEmpty():
        quarantine.append(find_missing_rows(rejected_df, quarantine.read()))


def merge_batches(
    table: MirrorTable,
    extracts: DataFrame,
    quarantine: MirrorTable,
    keys: Sequence[str] = ("id",),
) -> None:
    """Upsert extract batches, recording the batch that last wrote each row in ``last_batch_no``.

    Later batches overwrite whole rows, so a single merge of the last valid record per key is
    equivalent to merging each batch in order.
    """
    valid_df, rejected_df = validate_merge_keys(extracts, keys)
    quarantine_rows(quarantine, rejected_df)
    latest_df = get_last_delivered_records(valid_df, keys).withColumnRenamed(
        BATCH_COLUMN, "last_batch_no"
    )
    merge_extracts(table, latest_df, keys, bookkeeping=["last_batch_no"])


def merge_latest(
    table: MirrorTable,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    quarantine: MirrorTable,
) -> None:
    """Upsert the latest source row per key, handling duplicate keys and ties in ``order_by``.

    If the rows tied for latest conflict, the key is skipped and all its source rows are
    quarantined. Rows with a null in any key column never match and are always inserted.
    """
    has_null_key = any_null(keys)
    latest_df = latest_per_key_with_tie_flag(
        source_df.filter(~has_null_key), keys, order_by
    )
    inserts_df = source_df.filter(has_null_key).withColumn(AMBIGUOUS, F.lit(False))
    with Scratch(table.spark) as scratch:
        candidates_df = scratch.save(latest_df.union(inserts_df))
        ambiguous_df = salted_join(
            source_df, candidates_df.filter(AMBIGUOUS), keys, "semi"
        )
        quarantine_rows(
            quarantine, ambiguous_df.withColumn("reason", F.lit("ambiguous_key"))
        )
        merge_into(
            table, candidates_df.filter(~F.col(AMBIGUOUS)), keys, unique_source=True
        )


def apply_corrections(
    table: MirrorTable,
    corrections: DataFrame,
    quarantine: MirrorTable,
    scratch: Scratch,
    *,
    key: str,
    corrected: str,
    text: str,
    number: str,
) -> DataFrame:
    """Apply valid manual corrections, quarantine invalid ones, and return a verdict for each.

    See :func:`~tablemirror.operators.validation.assess_corrections` for the columns.
    """
    target_df = table.read()
    assessed_df = scratch.save(
        assess_corrections(corrections, target_df, key, corrected, text, number)
    )
    verdict = F.col("verdict")
    invalid_df = assessed_df.filter(~verdict.isin(APPLIED, SUPERSEDED))
    quarantine_rows(quarantine, invalid_df.drop("value_before", "value_after"))
    applied_df = assessed_df.filter(verdict == APPLIED)
    updates_df = applied_df.select(column(key), F.col("value_after").alias(corrected))
    affected_df = lookup_join(target_df, updates_df, [key], "semi")
    rewrite_partitions(
        table, affected_df, lambda df: patch(df, updates_df, [key], [corrected])
    )
    return assessed_df


def nightly_update(
    table: MirrorTable,
    extracts: DataFrame,
    fixes: DataFrame,
    quarantine: MirrorTable,
    keys: Sequence[str] = ("id",),
    required: Sequence[str] = (),
) -> None:
    """Validate extracts, upsert the last record per key, apply manual fixes, and publish once.

    Records with a null key or a null in a ``required`` column are quarantined. ``fixes`` contains
    the keys and the columns to overwrite. The audit columns ``merge_action`` and ``patched`` are
    added to the table to record how this run affected each row.
    """
    null_checks = {f"null_{name}": column(name).isNull() for name in [*keys, *required]}
    valid_df, rejected_df = validate_rows(extracts, null_checks)
    quarantine_rows(quarantine, rejected_df)

    audit_columns = ["merge_action", "patched"]
    target_df = table.read().drop(*audit_columns)
    latest_df = table.completed(get_last_delivered_records(valid_df, keys))
    merged_df = merge(
        target_df,
        latest_df,
        keys,
        action_column="merge_action",
        unique_source=True,
        partial_source=True,
    )
    patch_columns = [name for name in fixes.columns if name not in keys]
    patched_df = patch(
        merged_df, fixes, keys, patch_columns, flag="patched", skewed_like=target_df
    )
    table.rewrite(patched_df, bookkeeping=audit_columns)
