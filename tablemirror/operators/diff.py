"""Key-based change detection between a source and its target.

Values compare exactly: null equals null, NaN equals NaN, and case, spaces and Unicode form matter.
Only the target's columns are compared. The target enforces no uniqueness and may have duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import any_null, column, columns, row_hash, row_struct
from tablemirror.operators.joins import distinct_keys, salted_join
from tablemirror.operators.multiset import MIRROR_COPIES, SOURCE_COPIES, count_copies
from tablemirror.operators.schemas import conform_by_name

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"
DELETE = "delete"


def build_key_baseline(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``target`` to one row per key, as the baseline for :func:`classify_change`.

    The baseline stores each key's minimum and maximum row hash. A row that matches both equals every
    target row with that key, which avoids shuffling full target rows and fanning out on duplicate keys.
    """
    hashed_df = target.filter(~any_null(keys)).withColumn(
        "_hash", row_hash(target.schema)
    )
    by_key = hashed_df.groupBy(*columns(keys))
    return by_key.agg(F.min("_hash").alias("_least"), F.max("_hash").alias("_greatest"))


def classify_change(source_hash: Column) -> Column:
    """Return ``insert``, ``update`` or null for a row left-joined to :func:`build_key_baseline` output.

    :param source_hash: the row's ``row_hash``, computed with the schema of the baseline's table.
    """
    is_changed = (F.col("_least") != F.col("_greatest")) | (
        source_hash != F.col("_least")
    )
    return F.when(F.col("_least").isNull(), INSERT).when(is_changed, UPDATE)


def compute_change_set(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    where: Column | None = None,
) -> DataFrame:
    """Return the source rows that are new (``insert``) or changed (``update``) relative to the target.

    The source must have one row per key. Merging the result is equivalent to merging the full
    source; deletes are not included. ``where`` filters the source before the comparison.
    """
    source = conform_by_name(
        source if where is None else source.filter(where), target.schema
    )
    change_type = classify_change(row_hash(target.schema))
    return (
        source.join(build_key_baseline(target, keys), list(keys), "left")
        .select(*columns(target.columns), change_type.alias(CHANGE_TYPE))
        .filter(F.col(CHANGE_TYPE).isNotNull())
    )


def filter_changed_records(
    records: DataFrame, baseline: DataFrame, keys: Sequence[str], record_id_col: str
) -> DataFrame:
    """Return the distinct records that are an ``insert`` or ``update`` relative to ``baseline``.

    ``baseline`` comes from :func:`build_key_baseline`. Unlike in :func:`compute_change_set`, a key
    may have any number of records. Records with a null key are dropped. Apart from
    ``record_id_col``, the records must have exactly the columns of the baseline's table.
    """
    compare_schema = records.drop(record_id_col).schema
    change_type = classify_change(row_hash(compare_schema)).alias(CHANGE_TYPE)
    pruned_baseline = baseline.join(distinct_keys(records, keys), list(keys), "semi")
    return (
        salted_join(records.filter(~any_null(keys)), pruned_baseline, keys)
        .select(column(record_id_col), change_type, *columns(compare_schema.names))
        .filter(F.col(CHANGE_TYPE).isNotNull())
        .distinct()
    )


def find_missed_changes(
    target: DataFrame,
    source: DataFrame,
    read_filter: Column,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the keys left out of sync if only source rows matching ``read_filter`` are merged.

    ``reason`` is ``missed_insert``, ``missed_update`` or ``missed_delete``. The source must have
    one row per key.
    """
    keyed_source = conform_by_name(source, target.schema).filter(~any_null(keys))
    keyed_source = keyed_source.withColumn(
        "_read", F.coalesce(read_filter, F.lit(False))
    )
    change_type = F.when(F.col("_read").isNull(), DELETE).when(
        ~F.col("_read"), classify_change(row_hash(target.schema))
    )
    return (
        keyed_source.join(build_key_baseline(target, keys), list(keys), "full")
        .select(*columns(keys), F.concat(F.lit("missed_"), change_type).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def compute_change_feed(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each distinct row found in only one of two snapshots, with its ``change_type``.

    A row whose key is in both snapshots is an ``update_before`` or ``update_after`` image. Any
    other row is a ``delete`` or an ``insert``.
    """
    new = conform_by_name(new, old.schema)
    in_new = F.col(SOURCE_COPIES) > 0
    in_old = F.col(MIRROR_COPIES) > 0
    changed_df = count_copies(new, old).filter(in_new != in_old)
    common_keys = (
        count_copies(new.select(*columns(keys)), old.select(*columns(keys)))
        .filter(in_new & in_old)
        .select(*columns(keys), F.lit(True).alias("_lasts"))
    )
    key_in_both = F.col("_lasts")
    change_type = (
        F.when(key_in_both & in_new, UPDATE_AFTER)
        .when(key_in_both, UPDATE_BEFORE)
        .when(in_new, INSERT)
        .otherwise(DELETE)
    )
    joined_df = salted_join(changed_df, common_keys, keys, skewed_like=old)
    return joined_df.select(change_type.alias(CHANGE_TYPE), *columns(old.columns))


def apply_change_feed(old: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply :func:`compute_change_feed` output to ``old`` and return the new snapshot's distinct rows."""
    is_upsert = F.col(CHANGE_TYPE).isin(INSERT, UPDATE_AFTER)
    data_cols = columns(old.columns)
    unchanged_df = count_copies(feed.filter(~is_upsert), old).filter(
        F.col(SOURCE_COPIES) == 0
    )
    return unchanged_df.select(*data_cols).union(
        feed.filter(is_upsert).select(*data_cols)
    )


def count_column_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """For each non-key column, count the rows where it changed, became null or became non-null.

    Each distinct old row is joined to the new row with the same key; ``new`` must have one row per key.
    """
    value_cols = [name for name in old.columns if name not in keys]
    new = conform_by_name(new, old.schema).select(
        *columns(keys), row_struct(value_cols).alias("_new")
    )
    joined_df = salted_join(old.distinct(), new, keys, "inner", skewed_like=old)

    def build_change_counts(name: str) -> Column:
        before, after = column(name), F.col("_new")[name]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_pairs"),
            F.count_if(~before.eqNullSafe(after)).alias("n_changed"),
            F.count_if(before.isNotNull() & after.isNull()).alias("n_wiped"),
            F.count_if(before.isNull() & after.isNotNull()).alias("n_filled"),
        )

    return joined_df.agg(
        F.array(*map(build_change_counts, value_cols)).alias("counts")
    ).select(F.inline("counts"))
