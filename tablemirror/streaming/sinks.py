"""Streaming sinks that write to the mirror.

Each stream checkpoints to the mirror's storage under the name of its table. A restart resumes from
the checkpoint, and micro-batches are idempotent. By default a stream processes the available data
and stops; if ``every`` sets a trigger interval, such as ``"1 minute"``, it keeps running. Tables
are compacted periodically so that micro-batches do not slow down over time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablemirror.functions.rows import any_null, column, columns
from tablemirror.jobs.loads import rewrite_partitions, merge_extracts
from tablemirror.jobs.updates import quarantine_rows
from tablemirror.operators.consolidate import latest_per_key, union_layers
from tablemirror.operators.diff import (
    CHANGE_TYPE,
    filter_changed_records,
    build_key_baseline,
)
from tablemirror.operators.merge import is_newer
from tablemirror.operators.schemas import conform_by_name
from tablemirror.session import get_shuffle_partitions
from tablemirror.storage import Scratch, new_folder, read_text
from tablemirror.tables.compaction import compact, split_last_range
from tablemirror.tables.database import Mirror
from tablemirror.tables.layout import Layout
from tablemirror.tables.table import MirrorTable

INCREMENTS_PER_COMPACTION = 50

# Keep state in RocksDB instead of the executor heap, and upload only each micro-batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STARTING = threading.Lock()


def append_stream(
    df: DataFrame, mirror: Mirror, table_name: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to ``table_name`` with exactly-once semantics.

    The target is a regular mirror table and is created if it does not exist. Each micro-batch is
    published together with its batch ID, so a replay adds no duplicates.
    """
    if not mirror.table(table_name).exists():
        mirror.table(table_name).replace(_create_empty_batch(df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = mirror.table(table_name).for_increment(
            get_stream_id(mirror, table_name), batch_id
        )
        if table is None:
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.save(format="noop", mode="append")
            return
        table.append(conform_by_name(batch_df, table.read_as_source().schema))
        compact_if_due(table, batch_id)

    return start_stream(
        df.writeStream.foreachBatch(process_batch), mirror, table_name, every
    )


def merge_stream(
    changes_df: DataFrame,
    mirror: Mirror,
    table_name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert change records into an existing table, keeping the latest per key by ``order_by``.

    The ``order_by`` columns are added to the table, so no separate state is needed: a record only
    overwrites rows with lower values, and stale or duplicate records have no effect. Records with
    a null key go to ``<table_name>_quarantine``. Each micro-batch rewrites only the affected
    partitions, so the table should be range-partitioned by its key.
    """
    table = mirror.table(table_name)
    quarantine_table = mirror.table(f"{table_name}_quarantine")
    target_columns = table.read_as_source().columns
    added_columns = [name for name in order_by if name not in target_columns]
    merge_columns = [
        name for name in [*target_columns, *added_columns] if name in changes_df.columns
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_null_key = any_null(keys)
        rejected_df = batch_df.filter(has_null_key).distinct()
        quarantine_rows(
            quarantine_table, rejected_df.withColumn("reason", F.lit("null_key"))
        )
        latest_df = latest_per_key(
            batch_df.filter(~has_null_key).select(*columns(merge_columns)),
            keys,
            order_by,
        )
        with Scratch(mirror.spark) as scratch:
            merge_options = {
                "update_when": is_newer(*order_by),
                "bookkeeping": added_columns,
            }
            merge_extracts(table, scratch.save(latest_df), keys, **merge_options)
        compact_if_due(table, batch_id)

    return start_stream(
        changes_df.writeStream.foreachBatch(process_batch), mirror, table_name, every
    )


def aggregate_stream(
    aggregated_df: DataFrame,
    mirror: Mirror,
    table_name: str,
    keys: Sequence[str],
    layout: Layout | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation grouped by ``keys`` into ``table_name``.

    If ``layout`` partitions by one of the keys, a micro-batch rewrites only the affected partitions.
    """
    table = mirror.table(table_name)
    if not table.exists():
        table.replace(_create_empty_batch(aggregated_df), layout)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        def upsert(existing_df: DataFrame) -> DataFrame:
            combined_df = union_layers([existing_df, updates_df], "_layer")
            return latest_per_key(combined_df, keys, ["_layer"]).drop("_layer")

        with Scratch(mirror.spark) as scratch:
            updates_df = scratch.save(batch_df)
            rewrite_partitions(table, updates_df, upsert)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_stream(writer, mirror, table_name, every)


def change_feed_stream(
    records_df: DataFrame,
    snapshot: DataFrame,
    mirror: Mirror,
    table_name: str,
    keys: Sequence[str],
    id_column: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append records that are new or changed relative to ``snapshot`` to ``table_name``.

    On the first run, the snapshot is reduced to two hashes per key and saved in the mirror's store
    as ``<table_name>_baseline``, bucketed and sorted to avoid reshuffling it in every micro-batch.

    Records are deduplicated against the feed itself on ``id_column``. The lookup is limited to the
    micro-batch's ID range, which skips most files when IDs increase over time.
    """
    spark = mirror.spark
    baseline_name = mirror.in_store(f"{table_name}_baseline")
    if not spark.catalog.tableExists(baseline_name):
        num_buckets = get_shuffle_partitions(spark)
        baseline_df = build_key_baseline(snapshot, keys).repartition(
            num_buckets, *columns(keys)
        )
        with new_folder(spark, f"{_folder(mirror, table_name)}/baseline") as folder:
            baseline_df.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
                baseline_name, path=folder
            )
    feed_table = mirror.table(table_name)
    record_id = column(id_column)
    comparison_schema = (
        feed_table.read().drop(id_column, CHANGE_TYPE)
        if feed_table.exists()
        else snapshot
    ).schema

    def detect_changes(batch_df: DataFrame) -> DataFrame:
        conformed_df = conform_by_name(
            batch_df, StructType([records_df.schema[id_column], *comparison_schema])
        )
        return filter_changed_records(
            conformed_df, spark.table(baseline_name), keys, id_column
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            bound_exprs = {"low": F.min(record_id), "high": F.max(record_id)}
            changes_df, id_range = scratch.save_measured(
                detect_changes(batch_df), **bound_exprs
            )
            existing_df = feed_table.read().filter(
                record_id.between(id_range["low"], id_range["high"])
            )
            feed_table.append(
                changes_df.join(existing_df.select(record_id), [id_column], "anti")
            )
        compact_if_due(feed_table, batch_id)

    if not feed_table.exists():
        feed_table.replace(detect_changes(_create_empty_batch(records_df)))
    return start_stream(
        records_df.writeStream.foreachBatch(process_batch), mirror, table_name, every
    )


def compact_if_due(table: MirrorTable, batch_id: int) -> None:
    """Split the last range and compact small files every ``INCREMENTS_PER_COMPACTION`` batches."""
    if (batch_id + 1) % INCREMENTS_PER_COMPACTION == 0:
        split_last_range(table)
        compact(table)


def _create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the schema of ``stream_df``."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


def _folder(mirror: Mirror, stream_name: str) -> str:
    return f"{mirror.folder}/streams/{stream_name}"


def get_stream_id(mirror: Mirror, stream_name: str) -> str:
    """Return a running stream's query ID, which is stable across restarts from one checkpoint."""
    return json.loads(
        read_text(mirror.spark, f"{_folder(mirror, stream_name)}/progress/metadata")
    )["id"]


def start_stream(
    writer: DataStreamWriter, mirror: Mirror, stream_name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, using ``STATE_SETTINGS`` as defaults for unset session configs.

    A query copies the session config when it starts, so the defaults can be unset right after.
    """
    writer = writer.option(
        "checkpointLocation", f"{_folder(mirror, stream_name)}/progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = mirror.spark.conf
    with _STARTING:
        missing_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)
