"""Tests for mirror table writes, versioning and partitioning."""

from datetime import date, datetime
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemirror import Layout, Mirror
from tablemirror.errors import (
    ConcurrentModificationError,
    ConfigurationError,
    NameCollisionError,
    NoPreviousVersionError,
    SchemaMismatchError,
    TableNotFoundError,
)
from tablemirror.tables.compaction import compact, split_last_range
from tests.support import (
    OUTAGE_MESSAGE,
    SPARK_EXCEPTIONS,
    to_multiset,
    failing,
    get_scanned_folders,
    make_df,
    local_path,
)

ITEM_SCHEMA = "id bigint, name string, qty int"
OLD_ROWS = [(1, "a", 10), (2, "b", 20), (3, "c", 30), (None, "n", 0)]
NEW_ROWS = [(2, "B", None), (3, "c", 30), (4, "d", 40), (None, "m", 1)]


@pytest.fixture
def items(spark, mirror):
    table = mirror.table("items")
    table.replace(make_df(spark, ITEM_SCHEMA, *OLD_ROWS))
    return table


def test_replace_overwrites_rows_and_schema(spark, items):
    items.replace(make_df(spark, "code string", ["x"]))
    assert items.read().dtypes == [("code", "string")]
    assert to_multiset(
        spark.sql(f"SELECT * FROM {items.qualified_name}")
    ) == to_multiset([["x"]])


def test_replace_can_read_from_target_table(items):
    items.replace(items.read().filter("qty > 10"))
    assert to_multiset(items.read()) == to_multiset(OLD_ROWS[1:3])


def test_reads_use_snapshot_isolation(spark, items):
    snapshot_df = items.read()
    items.replace(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    assert (to_multiset(snapshot_df), to_multiset(items.read())) == (
        to_multiset(OLD_ROWS),
        to_multiset(NEW_ROWS),
    )


@pytest.mark.parametrize("statement", ["replace", "refresh", "append"])
def test_failed_write_leaves_table_unchanged(spark, mirror, items, statement):
    with pytest.raises(SPARK_EXCEPTIONS, match=OUTAGE_MESSAGE):
        getattr(items, statement)(failing(make_df(spark, ITEM_SCHEMA, *NEW_ROWS)))
    assert to_multiset(spark.newSession().table(items.qualified_name)) == to_multiset(
        OLD_ROWS
    )
    assert len(list(items.history())) == 1


def test_staged_version_is_invisible_until_published(spark, items):
    staged_version = items.stage(
        make_df(spark, ITEM_SCHEMA, *NEW_ROWS), notes={"load": "it's ${url}"}
    )
    assert (to_multiset(items.read()), items.current().notes) == (
        to_multiset(OLD_ROWS),
        {},
    )
    items.publish(staged_version)
    assert (to_multiset(items.read()), items.current().notes) == (
        to_multiset(NEW_ROWS),
        {"load": "it's ${url}"},
    )


def test_publish_fails_after_concurrent_modification(spark, items):
    staged_version = items.stage(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    items.delete_all()
    with pytest.raises(ConcurrentModificationError):
        items.publish(staged_version)


def test_rollback_reverts_one_version_at_a_time(spark, items):
    items.replace(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    items.replace(make_df(spark, "other int"))
    for expected in (NEW_ROWS, OLD_ROWS):
        items.rollback()
        assert to_multiset(items.read()) == to_multiset(expected)
    with pytest.raises(NoPreviousVersionError):
        items.rollback()


def test_append_resolves_columns_by_position_and_keeps_duplicates(spark, items):
    items.append(make_df(spark, "qty int, id string, name int", *NEW_ROWS))
    assert items.read().columns == ["id", "name", "qty"]
    assert to_multiset(items.read()) == to_multiset(OLD_ROWS + NEW_ROWS)


def test_append_creates_version_without_rewriting_files(spark, items):
    items.replace(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    version_before = items.current()
    files_before = set(items.read().inputFiles())
    for _ in range(2):
        items.append(make_df(spark, ITEM_SCHEMA, *OLD_ROWS))
    assert files_before < set(items.read().inputFiles())
    assert (to_multiset(items.read()), to_multiset(items.read(version_before))) == (
        to_multiset(NEW_ROWS + 2 * OLD_ROWS),
        to_multiset(NEW_ROWS),
    )
    items.rollback()
    assert to_multiset(items.read()) == to_multiset(NEW_ROWS + OLD_ROWS)


def test_compaction_merges_small_files(spark, items):
    items.append(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    file_count = len(items.read().inputFiles())
    report = compact(items)
    assert (report.files_before, report.files_after) == (file_count, 1)
    assert (len(items.read().inputFiles()), to_multiset(items.read())) == (
        1,
        to_multiset(OLD_ROWS + NEW_ROWS),
    )


def test_compaction_respects_target_file_size_and_is_idempotent(spark, mirror):
    df = spark.range(4_000).selectExpr(
        "if(id < 10, NULL, '') AS site", "md5(hex(id)) AS text"
    )
    table = mirror.table("log")
    table.replace(
        df.union(make_df(spark, "site string, text string", ("quiet", "x"))), "site"
    )
    for _ in range(5):
        table.append(df)
    expected = to_multiset(table.read())
    unaffected_files = table.read_partitions(["quiet"]).inputFiles()
    assert compact(table, target_bytes=300_000).files_after == 5
    assert len(table.read_partitions([""]).inputFiles()) == 3
    compacted_version = table.current()
    compact(table, target_bytes=300_000)
    assert (
        table.current() == compacted_version
        and table.read_partitions(["quiet"]).inputFiles() == unaffected_files
    )

    assert mirror.expire_versions(keep=1, remove_own=True) == []
    files_on_disk = set(local_path(table.folder).rglob("part-*"))
    assert files_on_disk == set(map(local_path, table.read().inputFiles()))
    assert to_multiset(table.read()) == expected


def test_oversized_last_range_is_split_without_rewriting_other_partitions(
    spark, mirror
):
    table = mirror.table("rising")
    null_key_df = make_df(spark, "id long", (None,))
    table.replace(
        spark.range(300).union(null_key_df), Layout("id", "range", (100, 200))
    )
    table.append(spark.range(300, 600))
    expected = to_multiset(table.read())
    unaffected_files = set(table.read_partitions([None, 0, 1]).inputFiles())
    split_last_range(table, rows_per_range=100)
    assert to_multiset(table.read()) == expected
    assert set(table.read_partitions([None, 0, 1]).inputFiles()) == unaffected_files
    sizes = [table.read_partitions([partition]).count() for partition in range(2, 6)]
    assert sum(sizes) == 400 and max(sizes) < 130

    split_version = table.current()
    split_last_range(table, rows_per_range=100)
    assert table.current() == split_version
    table.rollback()
    assert (table.layout().cuts, to_multiset(table.read())) == ((100, 200), expected)


@pytest.mark.parametrize("layout", [None, "id", Layout("id", "range", (1,))])
def test_split_last_range_is_noop_without_splittable_range(spark, mirror, layout):
    table = mirror.table("same")
    table.replace(spark.range(10).selectExpr("1 AS id", "id AS value"), layout)
    version_before = table.current()
    split_last_range(table, rows_per_range=2)
    assert table.current() == version_before


def test_expire_versions_does_not_delete_files_from_other_runs(spark, mirror, items):
    items.replace(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    [unreferenced_folder] = Mirror(spark, mirror.name).expire_versions(
        keep=1, remove_own=True
    )
    assert local_path(unreferenced_folder).exists()


@pytest.mark.parametrize(
    ("stored", "incoming", "fitting", "cut"),
    [
        ("int", "double", 2.0, 2.75),
        ("decimal(4,1)", "decimal(9,3)", Decimal("2.5"), Decimal("2.55")),
        ("date", "timestamp_ntz", datetime(2024, 1, 1), datetime(2024, 1, 1, 12)),
        ("array<float>", "array<double>", [0.5, None], [0.1]),
        (
            "struct<a: int, b: double>",
            "struct<b: double, A: double>",
            (0.5, 2.0),
            (2.0, 0.5),
        ),
        (
            "map<string, array<int>>",
            "map<string, array<double>>",
            {"a": [2.0]},
            {"a": [2.5]},
        ),
    ],
)
def test_append_rejects_lossy_casts(spark, mirror, stored, incoming, fitting, cut):
    table = mirror.table("values")
    table.replace(make_df(spark, f"value {stored}"))
    table.append(make_df(spark, f"value {incoming}", [fitting], [None]))
    with pytest.raises(SPARK_EXCEPTIONS, match="does not fit"):
        table.append(make_df(spark, f"value {incoming}", [cut]))
    assert table.read().count() == 2


@pytest.mark.parametrize(
    "layout",
    [
        "site",
        "id",
        Layout("at", "month"),
        Layout("at", "day"),
        Layout("id", "range", (2,)),
    ],
)
def test_partitioning_preserves_column_order_and_values(spark, mirror, layout):
    noon = datetime(2024, 3, 10, 12)
    rows = [(1, "007", noon, "hello"), (2, "", None, "7"), (None, None, noon, "")]
    df = make_df(spark, "id int, site string, at timestamp_ntz, note string", *rows)
    table = mirror.table("log")
    table.replace(df, layout)
    initial_layout = table.layout()
    for write, copies in ((table.append, 2), (table.refresh, 1), (table.replace, 1)):
        write(df)
        assert (table.read().dtypes, to_multiset(table.read())) == (
            df.dtypes,
            to_multiset(rows * copies),
        )
        assert table.layout() == initial_layout
    table.replace(df.select("note"))
    assert table.current().layout is None


@pytest.mark.parametrize(
    "layout",
    [
        Layout("day", "day"),
        Layout("day", "month"),
        Layout("id", "range", (-1, 0, 2**62)),
    ],
)
def test_source_filter_selects_exactly_the_requested_partitions(spark, layout):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date.max, None]
    df = make_df(
        spark, "id bigint, day date", *zip([-(2**63), -1, 0, 2**62, None], days)
    )
    assignments = df.select("id", layout.partition()).collect()
    for selected_partitions in combinations(
        {partition for _, partition in assignments}, 2
    ):
        expected = [
            [row_id]
            for row_id, partition in assignments
            if partition in selected_partitions
        ]
        assert to_multiset(
            df.filter(layout.covers(selected_partitions)).select("id")
        ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, "", None)]])
def test_partitioned_write_collects_size_metrics(spark, mirror, rows):
    version = mirror.table("items").stage(
        make_df(spark, ITEM_SCHEMA, *rows), "name", counted=True
    )
    assert version.sizes == {
        "row_count": len(rows),
        "column_count": 3,
        "null_cells": len(rows),
    }


def test_writes_preserve_file_format(spark, mirror):
    table = mirror.table("items")
    df = make_df(spark, ITEM_SCHEMA, *OLD_ROWS)
    with pytest.raises(ConfigurationError, match="not available"):
        table.replace(df, file_format="csv")
    table.replace(df, file_format="orc")
    for write in (table.append, table.refresh, table.replace, table.rewrite):
        write(df)
        assert all(file.endswith(".orc") for file in table.read().inputFiles())


def test_refresh_preserves_column_names_and_types(spark, mirror):
    table = mirror.table("volumes")
    table.replace(make_df(spark, "volume decimal(4,1)", [Decimal(1)]))
    table.refresh(make_df(spark, "c1 decimal(9,3)", [Decimal("2.5")]))
    assert table.read().dtypes == [("volume", "decimal(4,1)")]
    with pytest.raises(SPARK_EXCEPTIONS):
        table.refresh(make_df(spark, "c1 decimal(9,3)", [Decimal(12345)]))
    assert to_multiset(table.read()) == to_multiset([[Decimal("2.5")]])


@pytest.mark.parametrize("statement", ["append", "refresh"])
def test_rejects_column_count_mismatch(spark, items, statement):
    with pytest.raises(SchemaMismatchError):
        getattr(items, statement)(
            make_df(spark, ITEM_SCHEMA, *NEW_ROWS).withColumn("extra", F.lit(1))
        )
    assert to_multiset(items.read()) == to_multiset(OLD_ROWS)


def test_delete_all_is_idempotent_and_allows_later_appends(spark, items):
    dtypes = items.read().dtypes
    items.delete_all()
    items.delete_all()
    assert (items.read().dtypes, items.read().count()) == (dtypes, 0)
    items.append(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    assert to_multiset(items.read()) == to_multiset(NEW_ROWS)


def test_special_column_names_and_nested_types_round_trip(spark, mirror):
    df = spark.sql(
        "SELECT 1 AS `temp.min`, 'x' AS `Lot No`, array(1, NULL) AS `a``b`, map('k', 1) AS `é`, "
        "named_struct('x y', 1) AS `it's :odd?`"
    ).withColumn("${env:HOME}", F.lit(1))
    table = mirror.table("_1")
    table.replace(df)
    table.append(df)
    assert table.read().dtypes == df.dtypes
    assert to_multiset(table.read()) == to_multiset(df.union(df))


def test_adopt_does_not_copy_or_modify_external_files(spark, mirror, tmp_path):
    make_df(spark, ITEM_SCHEMA, *OLD_ROWS).write.parquet(str(tmp_path / "theirs"))
    files_before = sorted(tmp_path.rglob("*"))
    table = mirror.table("items")
    table.adopt(str(tmp_path / "theirs"))
    assert set(map(local_path, get_scanned_folders(table.read()))) == {
        tmp_path / "theirs"
    }
    table.append(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    assert to_multiset(table.read()) == to_multiset(OLD_ROWS + NEW_ROWS)
    assert mirror.expire_versions(keep=1) == []
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    ("data_type", "kept", "replaced", "emptied"),
    [
        ("date", date(2024, 1, 1), None, date(1970, 1, 1)),
        ("int", None, -1, 7),
        ("string", "a/b=c %20'", "007", "7"),
    ],
)
def test_replace_partitions_does_not_rewrite_other_partitions(
    spark, mirror, data_type, kept, replaced, emptied
):
    schema = f"n int, part {data_type}"
    table = mirror.table("log")
    table.replace(
        make_df(spark, schema, (1, kept), (2, replaced), (3, emptied)), "part"
    )
    unaffected_files = table.read_partitions([kept]).inputFiles()
    for value in (4, 5):
        table.replace_partitions(
            make_df(spark, schema, (value, replaced)), [replaced, emptied]
        )
        assert to_multiset(table.read()) == to_multiset([(1, kept), (value, replaced)])
        assert table.read_partitions([kept]).inputFiles() == unaffected_files
    table.rollback()
    assert to_multiset(table.read()) == to_multiset([(1, kept), (4, replaced)])


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, mirror):
    table = mirror.table("log")
    table.replace(make_df(spark, "n int, part int", (1, 1), (2, 2)), "part")
    with pytest.raises(ConfigurationError, match="outside the partitions"):
        table.replace_partitions(make_df(spark, "n int, part int", (3, 1)), [2])
    assert to_multiset(table.read()) == to_multiset([(1, 1), (2, 2)])


def test_append_after_replace_partitions_preserves_rollback_history(spark, mirror):
    table = mirror.table("log")
    batch_df = make_df(spark, "n int, part int", (4, 1), (5, 9))
    table.replace(make_df(spark, "n int, part int", (1, 1), (2, 2)), "part")
    table.replace_partitions(make_df(spark, "n int, part int", (3, 2)), [2])
    with pytest.raises(SPARK_EXCEPTIONS, match=OUTAGE_MESSAGE):
        table.append(failing(batch_df))
    table.append(batch_df)
    assert to_multiset(table.read()) == to_multiset([(1, 1), (3, 2), (4, 1), (5, 9)])
    for expected in ([(1, 1), (3, 2)], [(1, 1), (2, 2)]):
        table.rollback()
        assert to_multiset(table.read()) == to_multiset(expected)


def test_expire_versions_returns_exactly_the_unreferenced_folders(spark, mirror, items):
    superseded_folders = get_scanned_folders(items.read())
    items.replace(make_df(spark, ITEM_SCHEMA, *NEW_ROWS))
    log_table = mirror.table("log")
    log_table.replace(make_df(spark, "n int, part int", (1, 1), (2, 2)), "part")
    superseded_folders |= get_scanned_folders(log_table.read_partitions([2]))
    log_table.replace_partitions(make_df(spark, "n int, part int"), [2])
    dropped_table = mirror.table("gone")
    dropped_table.replace(make_df(spark, ITEM_SCHEMA, *OLD_ROWS))
    superseded_folders |= get_scanned_folders(dropped_table.read())
    dropped_table.drop()

    unreferenced_folders = set(map(local_path, mirror.expire_versions(keep=1)))
    assert unreferenced_folders == set(map(local_path, superseded_folders))
    assert all(map(Path.exists, unreferenced_folders))
    assert (to_multiset(items.read()), to_multiset(log_table.read())) == (
        to_multiset(NEW_ROWS),
        to_multiset([(1, 1)]),
    )
    with pytest.raises(NoPreviousVersionError):
        items.rollback()


def test_replace_tables_publishes_only_if_all_writes_succeed(spark, mirror, items):
    df = make_df(spark, ITEM_SCHEMA, *NEW_ROWS)
    with pytest.raises(SPARK_EXCEPTIONS, match=OUTAGE_MESSAGE):
        mirror.replace_tables({"items": df, "others": failing(df)})
    assert (mirror.table_names(), to_multiset(items.read())) == (
        ["items"],
        to_multiset(OLD_ROWS),
    )


def test_non_mirror_tables_and_views_are_not_modified(spark, mirror, items):
    spark.range(3).write.saveAsTable(mirror.qualified("theirs"))
    spark.sql(
        f"CREATE VIEW {mirror.qualified('summary')} AS SELECT * FROM {items.qualified_name}"
    )
    assert mirror.table_names() == ["items"]
    for name in ("theirs", "summary"):
        mirror.table(name).drop()
        with pytest.raises(NameCollisionError):
            mirror.table(name).replace(spark.range(1))
    assert spark.table(mirror.qualified("theirs")).count() == 3


def test_temp_view_is_not_resolved_as_mirror_table(spark, mirror):
    spark.range(1).createOrReplaceTempView("lookalike")
    assert not mirror.table("lookalike").exists()
    with pytest.raises(TableNotFoundError):
        mirror.table("lookalike").append(spark.range(1))


def test_mirror_uses_custom_warehouse_and_can_be_reopened_by_name(spark, tmp_path):
    warehouse = tmp_path / "the team's 100% warehouse"
    Mirror(spark, "Placed", str(warehouse)).table("numbers").replace(spark.range(3))
    numbers_df = Mirror(spark, "placed").table("numbers").read()
    assert numbers_df.count() == 3
    assert all(
        warehouse in local_path(folder).parents
        for folder in get_scanned_folders(numbers_df)
    )


@pytest.mark.parametrize("name", ["", "a.b", "Items", "../up", "x\n"])
def test_rejects_unsafe_table_names(mirror, name):
    with pytest.raises(ConfigurationError):
        mirror.table(name)
