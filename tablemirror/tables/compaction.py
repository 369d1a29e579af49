"""Table maintenance: compact small files and split the last range partition as it grows."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.operators.joins import lookup_join
from tablemirror.session import create_report_df
from tablemirror.storage import FolderSize, get_folder_size
from tablemirror.tables.layout import MAX_RANGES, ROWS_PER_RANGE
from tablemirror.tables.table import MirrorTable
from tablemirror.tables.versions import Version, partition_text

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """The number and total size of a table's data files before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def compact(
    table: MirrorTable, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the small files in each partition into files of about ``target_bytes``.

    Folders whose files average at least half that size are skipped. The result is one new version
    with the same rows. Does nothing if the table is unchanged since it was compacted to that size.
    """
    current_version = table.current()
    sizes_before = sizes_after = _get_folder_sizes(table, current_version)
    candidate_folders = defaultdict(list)
    for folder, size in sizes_before.items():
        if 2 * size.bytes < size.files * target_bytes:
            candidate_folders[
                partition_text(folder) if current_version.layout else None
            ].append(folder)

    target_file_counts = {}
    for partition, folders in candidate_folders.items():
        num_files, size = _sum_folder_sizes(
            [sizes_before[folder] for folder in folders]
        )
        if math.ceil(size / target_bytes) < num_files:
            target_file_counts[partition] = math.ceil(size / target_bytes)
    if target_file_counts and current_version.compacted_to != target_bytes:
        folders_to_rewrite = {
            folder
            for partition in target_file_counts
            for folder in candidate_folders[partition]
        }
        draft = replace(table.successor(current_version), compacted_to=target_bytes)
        df = _repartition_for_files(
            table, current_version, folders_to_rewrite, target_file_counts
        )
        new_version = table.versions.write(
            df, draft, sizes_before.keys() - folders_to_rewrite, distributed=True
        )
        table.publish(new_version)
        sizes_after = _get_folder_sizes(table, new_version)
    result = CompactionResult(
        *_sum_folder_sizes(sizes_before.values()),
        *_sum_folder_sizes(sizes_after.values()),
    )
    log.info("%s: %s", table.name, result)
    return result


def split_last_range(table: MirrorTable, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Split the unbounded last range into ranges of ``rows_per_range``, if it fills at least two.

    Increasing keys all fall into that partition, so every merge of new rows rewrites it. Only that
    partition is read and written here. Tables that are not range-partitioned or already have
    ``MAX_RANGES`` ranges are skipped.
    """
    current_version = table.current()
    if current_version.layout is None or current_version.layout.kind != "range":
        return
    last_index = len(current_version.layout.cuts)
    df = table.read_partitions([last_index])
    last_partition = current_version.layout.folder_text(last_index)
    num_ranges = min(df.count() // rows_per_range, MAX_RANGES - last_index)
    if (
        num_ranges > 1
        and (new_layout := current_version.layout.cut_last_range(df, num_ranges))
        != current_version.layout
    ):
        unchanged_folders = [
            f
            for f in table.versions.folders(current_version)
            if partition_text(f) != last_partition
        ]
        draft = replace(table.successor(current_version), layout=new_layout)
        table.publish(table.versions.write(df, draft, unchanged_folders))


def _repartition_for_files(
    table: MirrorTable,
    version: Version,
    folders: set[str],
    target_file_counts: dict[str | None, int],
) -> DataFrame:
    """Read ``folders`` and repartition the rows into one task per target output file."""
    offsets = accumulate(target_file_counts.values(), initial=0)
    plan_rows = zip(
        target_file_counts, target_file_counts.values(), offsets, strict=False
    )
    # One row per table partition.
    plan_df = create_report_df(
        table.spark, plan_rows, "partition string, files int, first int"
    )
    stored_df = table.versions.read_folders(version, folders)
    partition_expr = version.layout.stored() if version.layout else F.lit(None)
    keyed_df = stored_df.select(
        F.struct("*").alias("row"), partition_expr.cast("string").alias("partition")
    )
    joined_df = lookup_join(
        keyed_df, F.broadcast(plan_df), ["partition"], nulls_match=True
    )
    file_id = F.col("first") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.col("files")
    )
    assigned_df = joined_df.withColumn("file", file_id.cast("int"))
    return assigned_df.repartitionById(sum(target_file_counts.values()), "file").select(
        "row.*"
    )


def _get_folder_sizes(table: MirrorTable, version: Version) -> dict[str, FolderSize]:
    folders = table.versions.folders(version)
    return {
        folder: get_folder_size(table.spark, f"{table.folder}/{folder}")
        for folder in folders
    }


def _sum_folder_sizes(sizes: Collection[FolderSize]) -> FolderSize:
    return FolderSize(
        sum(size.files for size in sizes), sum(size.bytes for size in sizes)
    )
