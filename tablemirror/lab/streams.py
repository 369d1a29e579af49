"""Streaming loads for the laboratory dataset.

Each takes an input stream from :func:`~tablemirror.streaming.landing.read_landing` and the target
mirror. It processes the available data, and calling it again resumes where it stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablemirror.lab.dataset import SPECIMEN_COLUMNS, ensure_range_layout
from tablemirror.operators.extracts import DELIVERY_ORDER, CHANGE_NO_COLUMN
from tablemirror.streaming import sinks
from tablemirror.streaming.replication import JournalledTable, replicate_journal
from tablemirror.streaming.transforms import (
    deduplicate_deliveries,
    aggregate_hourly_volume,
)
from tablemirror.tables.database import Mirror
from tablemirror.tables.layout import Layout

READING_SCHEMA = (
    "specimen_id bigint, run_id bigint, site_code string, analyte string, result_value double, "
    "unit string, flag string, measured_at timestamp_ntz, recorded_at timestamp_ntz, remark string"
)
EXTRACT_SCHEMA = (
    "change_no bigint, batch_no int, landed_at timestamp_ntz, id bigint, barcode string, "
    "subject_id bigint, parent_id bigint, site_id bigint, kind string, status string, "
    "volume_ml decimal(18,4), note string, collected_at timestamp_ntz, updated_at timestamp_ntz"
)
JOURNAL_SCHEMA = (
    "entry_no bigint, txn_id bigint, table_name string, op string, subject_id bigint, "
    "subject_code string, site_id bigint, birth_date date, consent string, "
    "enrolled_at timestamp_ntz, barcode string, parent_id bigint, kind string, status string, "
    "volume_ml decimal(18,4), note string, collected_at timestamp_ntz, updated_at timestamp_ntz, "
    f"freezer string, prop_name string, layer int, prop_value string, {READING_SCHEMA}"
)
JOURNALLED_TABLES = (
    JournalledTable("subjects", ["id"], {"id": "subject_id"}),
    JournalledTable("specimens", ["id"], {"id": "specimen_id"}),
    JournalledTable("specimen_props", ["specimen_id", "prop_name", "layer"]),
    JournalledTable("readings"),
)
LATENESS_THRESHOLD = timedelta(hours=1)


def append_readings(readings: DataFrame, mirror: Mirror) -> StreamingQuery:
    """Append each delivered row to the mirror's ``readings`` exactly once."""
    return sinks.append_stream(readings, mirror, "readings")


def deduplicate_readings(readings: DataFrame, mirror: Mirror) -> StreamingQuery:
    """Deduplicate redelivered readings and append the result to ``measurements``."""
    return sinks.append_stream(
        deduplicate_deliveries(readings, ["recorded_at"]), mirror, "measurements"
    )


def monitor_readings(readings: DataFrame, mirror: Mirror) -> StreamingQuery:
    """Aggregate hourly volume and late row counts per site into ``hourly_load``."""
    hourly_volume = aggregate_hourly_volume(
        readings, "site_code", "measured_at", "recorded_at", LATENESS_THRESHOLD
    )
    monthly_layout = Layout("hour_start", "month")
    return sinks.aggregate_stream(
        hourly_volume,
        mirror,
        "hourly_load",
        ["site_code", "hour_start"],
        monthly_layout,
    )


def merge_extracts(extracts: DataFrame, mirror: Mirror) -> StreamingQuery:
    """Merge extracts into the mirror's ``specimens``, handling out-of-order arrival."""
    ensure_range_layout(mirror.table("specimens"))
    return sinks.merge_stream(extracts, mirror, "specimens", ["id"], DELIVERY_ORDER)


def feed_changes(extracts: DataFrame, mirror: Mirror) -> StreamingQuery:
    """Write extracts that differ from the mirror's ``specimens`` to ``specimen_changes``."""
    snapshot = mirror.table("specimens").read().select(*SPECIMEN_COLUMNS)
    return sinks.change_feed_stream(
        extracts, snapshot, mirror, "specimen_changes", ["id"], CHANGE_NO_COLUMN
    )


def start_journal_stream(
    entries: DataFrame, mirror: Mirror, transactions: DataFrame
) -> StreamingQuery:
    """Replicate the source's committed transactions to the mirror's four related tables."""
    for table in JOURNALLED_TABLES:
        if table.keys:
            ensure_range_layout(mirror.table(table.name), table.keys[0])
    return replicate_journal(entries, transactions, mirror, JOURNALLED_TABLES)


# Maps each stream name to its load function and input file schema.
STREAMS = {
    "append_readings": (append_readings, READING_SCHEMA),
    "deduplicate_readings": (deduplicate_readings, READING_SCHEMA),
    "monitor_readings": (monitor_readings, READING_SCHEMA),
    "merge_extracts": (merge_extracts, EXTRACT_SCHEMA),
    "feed_changes": (feed_changes, EXTRACT_SCHEMA),
}
