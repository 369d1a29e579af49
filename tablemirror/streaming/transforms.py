"""Streaming transformations that also work on batch DataFrames.

A mirror must not drop late-arriving rows, so none of these sets a watermark. They keep each state
entry small instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import column, columns, row_digest
from tablemirror.functions.times import hour_start


def deduplicate_deliveries(
    df: DataFrame, delivery_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows after dropping ``delivery_columns``, which vary between redeliveries.

    The state stores a 32-byte digest per distinct row, regardless of row size.
    """
    payload_df = df.select(
        *columns(name for name in df.columns if name not in delivery_columns)
    )
    hashed_df = payload_df.withColumn("_digest", row_digest(payload_df.schema))

    # Streaming deduplication shuffles every row with no map-side aggregation. Deduplicating each
    # Arrow batch first prevents skew when a producer keeps resending the same row.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["_digest"]
            yield batch.take(pc.index_in(digests.unique(), digests))

    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def aggregate_hourly_volume(
    df: DataFrame,
    group_column: str,
    event_time_column: str,
    arrival_time_column: str,
    late_threshold: timedelta,
) -> DataFrame:
    """Compute ``n_rows``, ``n_late`` and the latest arrival per group and event ``hour_start``.

    The state has one entry per group and hour. Rows with a null event time are excluded.
    """
    event_time = column(event_time_column)
    arrival_time = column(arrival_time_column)
    return (
        df.filter(event_time.isNotNull())
        .groupBy(column(group_column), hour_start(event_time).alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(arrival_time - event_time > F.lit(late_threshold)).alias(
                "n_late"
            ),
            F.max(arrival_time).alias(f"last_{arrival_time_column}"),
        )
    )
