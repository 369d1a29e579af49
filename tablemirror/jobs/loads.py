"""Incremental loads for a single mirror table. Each load is atomic.

Unless documented otherwise, a load scans its source multiple times, so materialize a live source
with :class:`~tablemirror.storage.Scratch` first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.numbers import floor_div
from tablemirror.functions.rows import column, columns, to_canonical_string, row_struct
from tablemirror.operators.bloom import CAPACITY, split_by_bloom_filter
from tablemirror.operators.joins import JoinType, distinct_keys, salted_join
from tablemirror.operators.merge import UpdateRule, merge
from tablemirror.operators.multiset import compare_checksums, find_missing_rows
from tablemirror.operators.schemas import conform_by_name, add_missing_columns
from tablemirror.session import is_broadcastable
from tablemirror.storage import Scratch
from tablemirror.tables.table import MirrorTable


def merge_into(
    table: MirrorTable,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    *,
    update_when: UpdateRule | None = None,
    delete_when: Column | None = None,
    unique_source: bool = False,
    partial_source: bool = False,
    evolve_schema: bool = False,
    bookkeeping: Sequence[str] = (),
    notes: Mapping[str, str] | None = None,
) -> None:
    """Apply :func:`~tablemirror.operators.merge.merge` to a stored table.

    For a partitioned table, only partitions that contain a source key or receive a source row are
    rewritten. If those are large and mostly unchanged, a Bloom filter limits the shuffle to rows
    that may match the source. Audit columns owned by other jobs are set to null in upserted rows.

    :param evolve_schema: add source columns that are missing from the table.
    :param bookkeeping: source columns holding load metadata, added to the table as audit columns.
    """
    existing, source = table.read(), table.completed(source)
    schema_source = source if evolve_schema else source.select(*columns(bookkeeping))
    target = add_missing_columns(existing, schema_source.schema)
    layout = table.current().layout

    def apply_merge(df: DataFrame) -> DataFrame:
        conditions = {"update_when": update_when, "delete_when": delete_when}
        source_options = {
            "unique_source": unique_source,
            "partial_source": partial_source,
        }
        return merge(df, source, keys, **conditions, **source_options)

    if layout is None or target.columns != existing.columns:
        table.rewrite(apply_merge(target), notes, bookkeeping)
        return
    padded_source = (
        add_missing_columns(source, existing.schema) if partial_source else source
    )
    affected_rows = incoming = conform_by_name(padded_source, existing.schema)
    if layout.column not in keys:
        affected_rows = affected_rows.union(
            salted_join(existing, distinct_keys(source, keys), keys, "semi")
        )
    affected_partitions = _collect_partition_values(affected_rows, layout.partition())
    if not affected_partitions:
        return
    candidates = table.read_partitions(affected_partitions)
    unchanged = None
    with Scratch(table.spark) as scratch:
        if not is_broadcastable(candidates):
            n_incoming = incoming.count()
            if n_incoming <= min(candidates.count() // 2, CAPACITY):
                candidates, unchanged = split_by_bloom_filter(
                    scratch, candidates, incoming, keys, n_incoming
                )
        table.replace_partitions(
            apply_merge(candidates), affected_partitions, notes, unchanged
        )


def merge_extracts(
    table: MirrorTable,
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    **options: Any,
) -> None:
    """Upsert one change record per key with :func:`merge_into`, updating the supplied columns."""
    merge_into(table, changes, keys, unique_source=True, partial_source=True, **options)


def rewrite_partitions(
    table: MirrorTable,
    affected_rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    notes: Mapping[str, str] | None = None,
) -> None:
    """Apply ``transform`` to the partitions containing ``affected_rows`` and overwrite them.

    An unpartitioned table is treated as a single partition.
    """
    layout = table.current().layout
    if layout is None:
        table.rewrite(transform(table.read()), notes)
    elif affected_partitions := _collect_partition_values(
        affected_rows, layout.partition()
    ):
        table.replace_partitions(
            transform(table.read_partitions(affected_partitions)),
            affected_partitions,
            notes,
        )


def high_water_mark(table: MirrorTable, version_col: str) -> str | None:
    """Return the table's stored watermark, falling back to the maximum of ``version_col``."""
    watermark = table.current().notes.get(_watermark_key(version_col))
    return (
        watermark
        if watermark is not None
        else get_max_as_string(table.read(), version_col)
    )


def get_max_as_string(df: DataFrame, col_name: str) -> str | None:
    """Return a column's maximum as a string that casts back losslessly."""
    return df.agg(
        to_canonical_string(F.max(column(col_name)), df.schema[col_name].dataType)
    ).first()[0]


def is_at_or_after_watermark(
    df: DataFrame, version_col: str, watermark: str | None
) -> Column:
    """Return a predicate matching rows at or after ``watermark``, or all rows if it is None.

    The bound is inclusive because more rows with that version may have been committed since the
    last load.
    """
    if watermark is None:
        return F.lit(True)
    return column(version_col) >= F.lit(watermark).cast(df.schema[version_col].dataType)


def load_incremental(
    table: MirrorTable,
    source: DataFrame,
    version_col: str,
    keys: Sequence[str] = ("id",),
) -> None:
    """Upsert the source rows whose ``version_col`` is at or after the table's watermark.

    The source is read once, with predicate pushdown. The new watermark is committed atomically
    with the merged rows, so it cannot advance past the loaded data.
    """
    changes = source.filter(
        is_at_or_after_watermark(
            source, version_col, high_water_mark(table, version_col)
        )
    )
    max_version = to_canonical_string(
        F.max(column(version_col)), source.schema[version_col].dataType
    )
    with Scratch(table.spark) as scratch:
        batch, metrics = scratch.save_measured(
            changes, mark=max_version, n_rows=F.count("*")
        )
        notes = (
            {}
            if metrics["mark"] is None
            else {_watermark_key(version_col): metrics["mark"]}
        )
        if metrics["n_rows"]:
            merge_into(table, batch, keys, notes=notes)


def propagate_source_deletes(
    table: MirrorTable,
    source: DataFrame,
    scratch: Scratch,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Delete and return the rows whose key no longer exists in the source.

    Upserts and watermark-based loads cannot detect hard deletes. This finds them with a single
    scan of the source's key columns. The table is not rewritten if there is nothing to delete.
    """
    existing = table.read()
    missing_keys = distinct_keys(existing, keys).join(
        distinct_keys(source, keys), list(keys), "anti"
    )
    deleted_keys, metrics = scratch.save_measured(missing_keys, n_keys=F.count("*"))
    deleted_rows = salted_join(existing, deleted_keys, keys, "semi", nulls_match=True)

    def drop_deleted_rows(df: DataFrame) -> DataFrame:
        return salted_join(df, deleted_keys, keys, "anti", nulls_match=True)

    if metrics["n_keys"]:
        rewrite_partitions(table, deleted_rows, drop_deleted_rows)
    return deleted_rows


def append_missing(
    table: MirrorTable, source: DataFrame, lookback_filter: Column, scratch: Scratch
) -> DataFrame:
    """Append missing source rows within a lookback window to a keyless table, and return them.

    The load is idempotent and preserves legitimate duplicates. Only rows matching
    ``lookback_filter`` are read on either side, and a database source is read only once.
    """
    missing_rows = find_missing_rows(
        source.filter(lookback_filter), table.read_as_source().filter(lookback_filter)
    )
    staged_rows, metrics = scratch.save_measured(missing_rows, n_rows=F.count("*"))
    if metrics["n_rows"]:
        table.append(staged_rows)
    return staged_rows


def refresh_partitions(
    table: MirrorTable, source: DataFrame, is_new: Column
) -> DataFrame:
    """Reload only the partitions that have a source row matching ``is_new``.

    Returns each ``partition`` with its ``action`` (``untouched``, ``created`` or ``replaced``),
    ``rows_before`` and ``rows_after``. No source rows outside the reloaded partitions are fetched.
    """
    layout, existing = table.layout(), table.read()
    affected_partitions = _collect_partition_values(
        source.filter(is_new), layout.partition()
    )
    if affected_partitions:
        table.replace_partitions(
            source.filter(layout.covers(affected_partitions)), affected_partitions
        )

    def tag_with_state(df: DataFrame, state: str) -> DataFrame:
        return df.select(
            layout.partition().alias("partition"), F.lit(state).alias("_state")
        )

    def count_rows(state: str) -> Column:
        return F.count_if(F.col("_state") == state)

    tagged_rows = tag_with_state(existing, "before").union(
        tag_with_state(table.read(), "after")
    )
    tagged_rows = tagged_rows.union(
        tag_with_state(table.read_partitions(affected_partitions), "written")
    )
    action = (
        F.when(count_rows("written") == 0, "untouched")
        .when(count_rows("before") == 0, "created")
        .otherwise("replaced")
    )
    return tagged_rows.groupBy("partition").agg(
        action.alias("action"),
        count_rows("before").alias("rows_before"),
        count_rows("after").alias("rows_after"),
    )


def repair_ranges(
    table: MirrorTable, source: DataFrame, key: str, range_width: int, scratch: Scratch
) -> DataFrame:
    """Compare checksums by integer key range and reload mismatched ranges from the source.

    Returns each ``range_no`` with its ``source_rows``, its ``mirror_rows`` before the repair, and
    whether it was ``repaired``. Null keys form one range. Only partitions with a mismatched range
    are re-read from the source and rewritten, so a table that is in sync is not modified.
    """
    comparison = _repair_mismatches(
        table, source, floor_div(column(key), range_width), scratch
    )
    return comparison.groupBy(F.col("_part.unit").alias("range_no")).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("mirror_rows").alias("mirror_rows"),
        F.bool_or("differs").alias("repaired"),
    )


def synchronize(
    table: MirrorTable, source: DataFrame, keys: Sequence[str] = ("id",)
) -> None:
    """Make the table match the source exactly by replacing the rows of every mismatched key.

    Unlike a plain merge, this also removes rows deleted at the source, as well as extra null-key
    and duplicate rows.
    """
    with Scratch(table.spark) as scratch:
        _repair_mismatches(table, source, row_struct(keys), scratch)


def _repair_mismatches(
    table: MirrorTable, source: DataFrame, group_expr: Column, scratch: Scratch
) -> DataFrame:
    """Compare checksums by ``group_expr``, reload mismatched groups and return the comparison."""
    existing = table.read_as_source()
    layout = table.current().layout
    source = conform_by_name(source, existing.schema)
    partition_expr = layout.partition() if layout else F.lit(0)
    group_key = F.struct(group_expr.alias("unit"), partition_expr.alias("partition"))
    comparison, metrics = scratch.save_measured(
        compare_checksums(source, existing, group_key, "_part"),
        faulty=F.count_if("differs"),
    )
    mismatched_groups = comparison.filter("differs").select("_part")

    def filter_by_mismatch(df: DataFrame, how: JoinType) -> DataFrame:
        keyed_rows = df.withColumn("_part", group_key)
        return salted_join(
            keyed_rows, mismatched_groups, ["_part"], how, nulls_match=True
        ).drop("_part")

    def replace_mismatched_rows(
        target_rows: DataFrame, source_rows: DataFrame
    ) -> DataFrame:
        replacements = table.completed(filter_by_mismatch(source_rows, "semi"))
        return filter_by_mismatch(target_rows, "anti").unionByName(replacements)

    if metrics["faulty"] and layout:
        affected_partitions = _collect_partition_values(
            mismatched_groups, F.col("_part.partition")
        )
        repaired_rows = replace_mismatched_rows(
            table.read_partitions(affected_partitions),
            source.filter(layout.covers(affected_partitions)),
        )
        table.replace_partitions(repaired_rows, affected_partitions)
    elif metrics["faulty"]:
        table.rewrite(replace_mismatched_rows(table.read(), source))
    return comparison


def _collect_partition_values(df: DataFrame, partition_expr: Column) -> list[Any]:
    """Collect the distinct partition values of ``df`` to the driver.

    The result has one value per partition, which the catalog has to list anyway.
    """
    return [
        row[0]
        for row in df.select(partition_expr.alias("partition")).distinct().collect()
    ]


def _watermark_key(version_col: str) -> str:
    return f"high_water_mark.{version_col}"
