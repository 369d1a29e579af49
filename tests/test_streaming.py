"""Tests for streaming restarts, late data and micro-batch replay."""

from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from tablemirror import Layout, MirrorTable
from tablemirror.sources.catalog import read_by_name
from tablemirror.streaming import sinks
from tablemirror.streaming.landing import read_landing
from tablemirror.streaming.replication import JournalledTable, replicate_journal
from tablemirror.streaming.transforms import (
    deduplicate_deliveries,
    aggregate_hourly_volume,
)
from tests.support import (
    OUTAGE_MESSAGE,
    SPARK_EXCEPTIONS,
    to_multiset,
    make_df,
    local_path,
)

NAN = float("nan")
NOON = datetime(2024, 6, 1, 12)


@pytest.fixture
def deliver(spark, mirror, tmp_path):
    """Return a helper that ingests each batch, then replays it after a simulated crash."""

    def run_batches(start_query, schema, *batches):
        landing_path = str(tmp_path / "landing")
        commit_log_dir = (
            local_path(mirror.folder) / "streams" / "result" / "progress" / "commits"
        )
        for batch_id, rows in enumerate(batches):
            make_df(spark, schema, *rows).coalesce(1).write.mode("append").parquet(
                landing_path
            )
            start_query(read_landing(spark, landing_path, schema)).awaitTermination()
            for filename in (f"{batch_id}", f".{batch_id}.crc"):
                (commit_log_dir / filename).unlink()
            start_query(read_landing(spark, landing_path, schema)).awaitTermination()
        return to_multiset(read_by_name(spark, mirror.name, "result"))

    return run_batches


def test_append_stream_is_idempotent_and_preserves_source_duplicates(mirror, deliver):
    def start_query(stream_df):
        return sinks.append_stream(stream_df, mirror, "result")

    first_batch = [[1.0], [1.0], [None]]
    second_batch = [[1.0], [NAN]]
    assert deliver(
        start_query, "value double", first_batch, second_batch
    ) == to_multiset(first_batch + second_batch)


def test_uncommitted_batch_files_are_not_read(spark, mirror, deliver, monkeypatch):
    def start_query(stream_df):
        return sinks.append_stream(stream_df, mirror, "result")

    deliver(start_query, "value int", [[1]])
    monkeypatch.setattr(
        MirrorTable, "publish", Mock(side_effect=OSError(OUTAGE_MESSAGE))
    )
    with pytest.raises(SPARK_EXCEPTIONS, match=OUTAGE_MESSAGE):
        deliver(start_query, "value int", [[2]])
    assert len(mirror.expire_versions()) == 1
    assert to_multiset(read_by_name(spark, mirror.name, "result")) == to_multiset([[1]])


@pytest.mark.parametrize("kind", ["merge", "totals"])
def test_batch_rewrites_only_affected_partitions(spark, mirror, deliver, kind):
    table = mirror.table("result")
    layout = Layout("id", "range", (10, 20))

    def start_query(stream_df):
        if kind == "totals":
            return sinks.aggregate_stream(
                stream_df.groupBy("id").count(), mirror, "result", ["id"], layout
            )
        return sinks.merge_stream(stream_df, mirror, "result", ["id"], ["number"])

    if kind == "merge":
        table.replace(make_df(spark, "id int"), layout)
    actual = deliver(
        start_query, "id int, number int", [(1, 1), (11, 1), (21, 1)], [(21, 2)]
    )
    assert actual == to_multiset([(1, 1), (11, 1), (21, 2)])
    write_ids = {
        folder.split("/")[0] for folder in table.versions.folders(table.current())
    }
    assert (
        len(write_ids) == 2
        and table.current().id not in table.read_partitions([0]).inputFiles()[0]
    )


def test_journal_is_applied_in_commit_order_regardless_of_arrival_order(
    spark, mirror, deliver
):
    commits = [(1, NOON + timedelta(hours=1)), (2, NOON), (3, None)]
    transactions_df = make_df(spark, "txn_id int, committed_at timestamp_ntz", *commits)
    tables = [
        JournalledTable("result", ["id"], {"id": "item_id"}),
        JournalledTable("log"),
    ]
    mirror.table("result").replace(
        make_df(spark, "id int, name string", (1, "old"), (2, "old"))
    )
    mirror.table("log").replace(make_df(spark, "name string"))

    def start_query(journal_df):
        return replicate_journal(journal_df, transactions_df, mirror, tables, "result")

    first_batch = [
        (1, 1, "result", "delete", 1, None),
        (2, 1, "result", "put", 3, None),
        (3, 3, "result", "put", 2, "rolled back"),
        (4, 2, "log", "put", None, "twice"),
    ]
    second_batch = [
        (5, 2, "result", "put", 1, "committed before the deletion"),
        (6, 2, "result", "put", 3, "committed first"),
        (7, 2, "result", "put", None, "keyless"),
        (8, 9, "log", "put", None, "still open"),
        (9, 2, "log", "put", None, "twice"),
        first_batch[-1],
    ]
    schema = "entry_no int, txn_id int, table_name string, op string, item_id int, name string"
    assert deliver(start_query, schema, first_batch, second_batch) == to_multiset(
        [(2, "old"), (3, None)]
    )
    assert to_multiset(mirror.table("log").read()) == to_multiset([["twice"]] * 2)


def test_redeliveries_are_deduplicated_regardless_of_delay(spark, mirror, deliver):
    def start_query(stream_df):
        return sinks.append_stream(
            deduplicate_deliveries(stream_df, ["sent"]), mirror, "result"
        )

    first_batch = [(NAN, None, 1), (NAN, None, 2), (0.0, "a", 3)]
    second_batch = [(NAN, None, 9_999), (NAN, "", 4), (-0.0, "a", 0)]
    actual = deliver(
        start_query, "value double, remark string, sent int", first_batch, second_batch
    )
    assert actual == to_multiset([(NAN, None), (NAN, ""), (0.0, "a")])
    assert list(local_path(mirror.folder).rglob("*.changelog"))
    assert not any(spark.conf.get(setting, None) for setting in sinks.STATE_SETTINGS)


def test_late_rows_are_aggregated_by_event_time(mirror, deliver):
    def start_query(stream_df):
        hourly_df = aggregate_hourly_volume(
            stream_df, "site", "taken", "sent", timedelta(hours=1)
        )
        return sinks.aggregate_stream(
            hourly_df, mirror, "result", ["site", "hour_start"]
        )

    on_time = NOON + timedelta(hours=1)
    next_year = NOON + timedelta(days=365)
    first_batch = [(None, NOON, on_time), ("", next_year, next_year), ("", None, NOON)]
    second_batch = [(None, NOON + timedelta(minutes=59), next_year)]
    actual = deliver(
        start_query,
        "site string, taken timestamp_ntz, sent timestamp_ntz",
        first_batch,
        second_batch,
    )
    assert actual == to_multiset(
        [(None, NOON, 2, 1, next_year), ("", next_year, 1, 0, next_year)]
    )


def test_merge_stream_keeps_latest_record_regardless_of_arrival_order(
    spark, mirror, deliver
):
    def start_query(stream_df):
        return sinks.merge_stream(stream_df, mirror, "result", ["id"], ["number"])

    existing_rows = [(1, "old"), (1, "older"), (None, "old")]
    mirror.table("result").replace(
        make_df(spark, "id int, name string", *existing_rows)
    )
    first_batch = [(1, "last", 5), (2, "first", 1), (None, "lost", 3)]
    second_batch = [
        (1, "late", 4),
        (2, None, 2),
        (None, "lost", 3),
        (None, "lost too", 6),
    ]
    actual = deliver(
        start_query, "id int, name string, number int", first_batch, second_batch
    )
    assert actual == to_multiset(
        [(1, "last", 5), (1, "last", 5), (2, None, 2), (None, "old", None)]
    )
    assert to_multiset(
        mirror.table("result_quarantine").read().select("number")
    ) == to_multiset([[3], [6]])


def test_change_feed_emits_each_change_exactly_once(spark, mirror, deliver):
    snapshot_df = make_df(
        spark, "id int, name string", (1, None), (2, "a"), (2, "b"), (None, "x")
    )

    def start_query(stream_df):
        return sinks.change_feed_stream(
            stream_df, snapshot_df, mirror, "result", ["id"], "number"
        )

    first_batch = [(1, None, 1), (1, "", 2), (2, "a", 3), (None, "y", 4)]
    second_batch = [(1, "", 2), (3, "c", 5), (3, "c", 6)]
    assert deliver(
        start_query, "id int, name string, number int", first_batch, second_batch
    ) == to_multiset(
        [
            (2, "update", 1, ""),
            (3, "update", 2, "a"),
            (5, "insert", 3, "c"),
            (6, "insert", 3, "c"),
        ]
    )


@pytest.mark.parametrize("kind", ["feed", "journal"])
def test_batch_folders_are_compacted_periodically(
    spark, mirror, deliver, monkeypatch, kind
):
    monkeypatch.setattr(sinks, "INCREMENTS_PER_COMPACTION", 2)
    table = mirror.table("result")
    empty_df = make_df(spark, "id int")
    transactions_df = make_df(
        spark, "txn_id int, committed_at timestamp_ntz", (1, NOON)
    )

    def start_query(stream_df):
        if kind == "feed":
            return sinks.change_feed_stream(
                stream_df, empty_df, mirror, "result", ["id"], "entry_no"
            )
        return replicate_journal(
            stream_df, transactions_df, mirror, [JournalledTable("result")], "result"
        )

    if kind == "journal":
        table.replace(empty_df)
    schema = "entry_no int, txn_id int, table_name string, op string, id int"
    deliver(
        start_query, schema, [(1, 1, "result", "put", 7)], [(2, 1, "result", "put", 8)]
    )
    assert to_multiset(table.read().select("id")) == to_multiset([[7], [8]])
    assert len(table.versions.folders(table.current())) == 1


def test_running_stream_ingests_new_files(spark, mirror, tmp_path):
    stream_df = read_landing(spark, str(tmp_path), "id bigint")
    query = sinks.append_stream(stream_df, mirror, "result", every="100 milliseconds")
    try:
        for expected_count in (3, 6):
            spark.range(3).write.mode("append").parquet(str(tmp_path))
            query.processAllAvailable()
            assert read_by_name(spark, mirror.name, "result").count() == expected_count
    finally:
        query.stop()
