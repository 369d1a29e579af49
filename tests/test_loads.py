"""Tests for the mirror state that incremental loads persist, beyond their return values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablemirror import Layout
from tablemirror.errors import DuplicateKeyError, SchemaMismatchError
from tablemirror.jobs import loads, related, updates
from tablemirror.operators.validation import ForeignKey
from tablemirror.tables.versions import VersionStore
from tests.support import (
    OUTAGE_MESSAGE,
    SPARK_EXCEPTIONS,
    to_multiset,
    get_executed_plan,
    failing,
    make_df,
    settings,
)

ROW_SCHEMA = "id int, version int, part int"
STORED_ROWS = [(1, 10, 1), (2, 20, 2), (3, 20, 3), (4, None, None)]
EXTRACT_SCHEMA = f"{ROW_SCHEMA}, batch_no int, change_no int"


@pytest.fixture
def table(spark, mirror):
    target_table = mirror.table("rows")
    target_table.replace(make_df(spark, ROW_SCHEMA, *STORED_ROWS), "part")
    return target_table


@pytest.fixture
def quarantine(mirror):
    return mirror.table("quarantine")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the executed plan for each table version written."""
    plans, original_write = [], VersionStore.write

    def write_spy(self, df, *args, **kwargs):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            plans.append(get_executed_plan(df))
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionStore, "write", write_spy)
    return plans


def test_extracts_with_partial_schema_merge_into_partitioned_table(spark, table):
    untouched_files = table.read_partitions([3]).inputFiles()
    loads.merge_extracts(table, make_df(spark, "id int, version int", (1, 11), (5, 50)))
    loads.merge_extracts(table, make_df(spark, "id int, part int", (2, 1)))
    assert to_multiset(table.read()) == to_multiset(
        [(1, 11, 1), (2, 20, 1), *STORED_ROWS[2:], (5, 50, None)]
    )
    assert table.read_partitions([3]).inputFiles() == untouched_files


@pytest.mark.parametrize("load", ["mark", "repair", "synchronize", "sweep"])
def test_clustered_change_rewrites_only_affected_range(spark, mirror, scratch, load):
    initial_df = spark.range(800).selectExpr(
        "id * id AS id", "CAST(id = 799 AS INT) AS version"
    )
    source_df = initial_df.withColumn("version", F.expr("if(id > 600000, 2, version)"))
    source_df = initial_df.filter("id <= 600000") if load == "sweep" else source_df
    table = mirror.table("rows")
    table.replace(initial_df, Layout.by_ranges(initial_df, "id"))
    initial_files = set(table.read().inputFiles())
    {
        "mark": lambda: loads.load_incremental(table, source_df, "version"),
        "repair": lambda: loads.repair_ranges(table, source_df, "id", 100, scratch),
        "synchronize": lambda: loads.synchronize(table, source_df),
        "sweep": lambda: loads.propagate_source_deletes(table, source_df, scratch),
    }[load]()
    assert to_multiset(table.read()) == to_multiset(source_df)
    assert (
        len(initial_files),
        len(initial_files - set(table.read().inputFiles())),
    ) == (8, 1)


def test_bookkeeping_columns_are_not_required_in_source(spark, table, scratch):
    table.rewrite(table.read().withColumn("seen", F.lit(True)), bookkeeping=["seen"])
    loads.load_incremental(table, make_df(spark, ROW_SCHEMA, (1, 30, 1)), "version")
    table.append(make_df(spark, ROW_SCHEMA, (5, 0, 1)))
    source_df = make_df(
        spark, ROW_SCHEMA, (1, 30, 1), (2, 21, 2), *STORED_ROWS[2:], (5, 0, 1)
    )
    loads.repair_ranges(table, source_df, "id", 1, scratch)
    assert to_multiset(table.read_as_source()) == to_multiset(source_df)
    assert to_multiset(table.read().filter("seen").select("id")) == to_multiset(
        [[3], [4]]
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    untouched_files = sorted(table.read_partitions([1, None]).inputFiles())
    source_df = make_df(spark, ROW_SCHEMA, (2, 21, 9), (3, -1, 3), (5, 1, 9))
    loads.merge_into(table, source_df, delete_when=F.col("version") < 0)
    assert to_multiset(table.read()) == to_multiset(
        [(1, 10, 1), (2, 21, 9), (4, None, None), (5, 1, 9)]
    )
    assert sorted(table.read_partitions([1, None]).inputFiles()) == untouched_files


def test_merge_with_schema_evolution_is_atomic(spark, table):
    source_df = make_df(spark, f"{ROW_SCHEMA}, gained string", (1, 11, 1, "x"))
    for invalid_df, expected_error in (
        (failing(source_df), SPARK_EXCEPTIONS),
        (source_df.union(source_df), DuplicateKeyError),
        (source_df.drop("version"), SchemaMismatchError),
    ):
        with pytest.raises(expected_error):
            loads.merge_into(table, invalid_df, evolve_schema=True)
        assert to_multiset(table.read()) == to_multiset(STORED_ROWS)
    for _ in range(2):
        loads.merge_into(table, source_df, evolve_schema=True)
        expected = [(1, 11, 1, "x"), *[(*row, None) for row in STORED_ROWS[1:]]]
        assert to_multiset(table.read().select(*source_df.columns)) == to_multiset(
            expected
        )


def test_high_water_mark_advances_only_on_successful_merge(spark, table):
    source_df = make_df(
        spark, ROW_SCHEMA, (1, 19, 1), (5, 20, 1), (2, 30, 2), (6, None, 1)
    )
    with pytest.raises(DuplicateKeyError):
        loads.load_incremental(table, source_df.union(source_df), "version")
    assert loads.high_water_mark(table, "version") == "20"

    loads.load_incremental(table, source_df, "version")
    assert to_multiset(table.read()) == to_multiset(
        [STORED_ROWS[0], (2, 30, 2), *STORED_ROWS[2:], (5, 20, 1)]
    )
    assert loads.high_water_mark(table, "version") == "30"
    table.rollback()
    assert loads.high_water_mark(table, "version") == "20"


def test_manual_merge_does_not_advance_high_water_mark(spark, table):
    loads.load_incremental(table, make_df(spark, ROW_SCHEMA, (1, 25, 1)), "version")
    loads.merge_into(table, make_df(spark, ROW_SCHEMA, (9, 99, 1)))
    loads.load_incremental(table, make_df(spark, ROW_SCHEMA), "version")
    assert loads.high_water_mark(table, "version") == "25"


def test_propagate_source_deletes_is_idempotent(spark, table, scratch):
    table.append(make_df(spark, ROW_SCHEMA, (None, 0, 1), STORED_ROWS[0]))
    source_keys_df = make_df(spark, "id int", [2], [3], [4], [5])
    deleted_df = loads.propagate_source_deletes(table, source_keys_df, scratch)
    assert to_multiset(deleted_df) == to_multiset(
        [STORED_ROWS[0], STORED_ROWS[0], (None, 0, 1)]
    )
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS[1:])
    version_after_delete = table.current()
    assert loads.propagate_source_deletes(table, source_keys_df, scratch).isEmpty()
    assert table.current() == version_after_delete


def test_append_missing_is_idempotent(spark, table, scratch):
    source_df = make_df(
        spark, ROW_SCHEMA, *STORED_ROWS, STORED_ROWS[1], (7, 30, 1), (8, 5, 1)
    )
    lookback_filter = F.col("version") >= 20
    assert to_multiset(
        loads.append_missing(table, source_df, lookback_filter, scratch)
    ) == to_multiset([STORED_ROWS[1], (7, 30, 1)])
    assert loads.append_missing(table, source_df, lookback_filter, scratch).isEmpty()
    assert to_multiset(table.read()) == to_multiset(
        [*STORED_ROWS, STORED_ROWS[1], (7, 30, 1)]
    )


def test_table_matches_source_after_partition_refresh(spark, table):
    untouched_files = sorted(table.read_partitions([1, 2, 3]).inputFiles())
    source_df = make_df(spark, ROW_SCHEMA, *STORED_ROWS, (5, 0, None), (6, 0, 4))
    loads.refresh_partitions(table, source_df, F.col("id") > 4)
    assert to_multiset(table.read()) == to_multiset(source_df)
    assert sorted(table.read_partitions([1, 2, 3]).inputFiles()) == untouched_files


def test_range_repair_reconciles_table_and_is_idempotent(spark, table, scratch):
    table.append(make_df(spark, ROW_SCHEMA, (None, 0, 1), STORED_ROWS[0]))
    source_df = make_df(spark, ROW_SCHEMA, *STORED_ROWS[:3], (-1, 0, 1))
    report_df = loads.repair_ranges(table, source_df, "id", 2, scratch)
    assert to_multiset(report_df.filter("NOT repaired")) == to_multiset(
        [(1, 2, 2, False)]
    )
    assert to_multiset(table.read()) == to_multiset(source_df)
    version_after_repair = table.current()
    assert (
        loads.repair_ranges(table, source_df, "id", 2, scratch)
        .filter("repaired")
        .isEmpty()
    )
    assert table.current() == version_after_repair


def test_unmergeable_records_are_quarantined_with_batch_and_reason(
    spark, table, quarantine
):
    redelivered_row = (1, 11, 1, 1, 1)
    null_key_row = (None, 0, 1, 1, 2)
    conflicting_rows = [(1, 12, 1, 2, 3), (1, 13, 1, 2, 4)]
    extracts_df = make_df(
        spark,
        EXTRACT_SCHEMA,
        redelivered_row,
        redelivered_row,
        null_key_row,
        null_key_row,
        *conflicting_rows,
    )
    updates.merge_batches(table, extracts_df, quarantine)
    assert to_multiset(
        table.read().filter("last_batch_no = 1").select("id", "version")
    ) == to_multiset([(1, 11)])
    assert to_multiset(quarantine.read()) == to_multiset(
        [
            (*null_key_row, "null_key"),
            *[(*row, "repeated_key") for row in conflicting_rows],
        ]
    )


def test_quarantine_appends_new_rows_and_ignores_replays(spark, quarantine):
    for rejected_rows in ([[1], [1]], [[1], [1]], [], [[2]]):
        updates.quarantine_rows(quarantine, make_df(spark, "id int", *rejected_rows))
    assert to_multiset(quarantine.read()) == to_multiset([[1], [1], [2]])


def test_all_source_rows_for_ambiguous_key_are_quarantined(spark, table, quarantine):
    ambiguous_rows = [(1, 11, 1), (1, 12, 1), (1, 12, 2)]
    source_df = make_df(spark, ROW_SCHEMA, *ambiguous_rows, (2, 21, 2), (2, 21, 2))
    updates.merge_latest(table, source_df, ["id"], ["version"], quarantine)
    assert to_multiset(table.read()) == to_multiset(
        [STORED_ROWS[0], (2, 21, 2), *STORED_ROWS[2:]]
    )
    assert to_multiset(quarantine.read()) == to_multiset(
        (*row, "ambiguous_key") for row in ambiguous_rows
    )


def test_valid_corrections_are_applied_and_invalid_ones_quarantined(
    spark, mirror, quarantine, scratch
):
    table = mirror.table("volumes")
    table.replace(
        make_df(spark, "id int, ml decimal(4,1)", (1, Decimal(1)), (2, Decimal(2)))
    )
    raw_rows = [
        (1, 1, "3"),
        (2, 1, " 4.5 "),
        (3, 1, "4,6"),
        (4, 2, " "),
        (5, 9, "1"),
        (6, None, "1"),
    ]
    corrections_df = make_df(spark, "n int, id int, typed string", *raw_rows)
    updates.apply_corrections(
        table,
        corrections_df,
        quarantine,
        scratch,
        key="id",
        corrected="ml",
        text="typed",
        number="n",
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, Decimal("4.5")), (2, Decimal(2))]
    )
    assert dict(quarantine.read().select("n", "verdict").collect()) == {
        3: "bad_number",
        4: "no_value",
        5: "unknown_id",
        6: "no_id",
    }


def test_nightly_update_is_atomic(spark, table, quarantine):
    extracts_df = make_df(
        spark, EXTRACT_SCHEMA, (5, 1, 1, 1, 1), (5, None, 1, 2, 2), (None, 1, 1, 2, 3)
    )
    patches_df = make_df(spark, "id int, version int", (5, 50), (6, 60))
    with pytest.raises(SPARK_EXCEPTIONS, match=OUTAGE_MESSAGE):
        updates.nightly_update(
            table, extracts_df, failing(patches_df), quarantine, required=["version"]
        )
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)

    updates.nightly_update(
        table, extracts_df, patches_df, quarantine, required=["version"]
    )
    assert to_multiset(
        table.read().filter("patched").select("id", "version")
    ) == to_multiset([(5, 50)])
    assert to_multiset(quarantine.read().select("change_no", "reason")) == to_multiset(
        [(2, "null_version"), (3, "null_id")]
    )
    table.rollback()
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


FOREIGN_KEYS = [
    ForeignKey("samples", "parent_id", "samples"),
    ForeignKey("samples", "owner", "people"),
    ForeignKey("tests", "sample", "samples"),
]
SAMPLES = [(1, None, 7), (2, 1, None), (3, 2, 9), (4, None, 8)]
TESTS = [(1,), (2,), (2,), (3,), (4,), (99,), (None,)]


@pytest.fixture
def family(spark):
    return {
        "samples": make_df(spark, "id int, parent_id int, owner int", *SAMPLES),
        "people": make_df(spark, "id int", [7], [8], [9]),
        "tests": make_df(spark, "sample int", *TESTS),
    }


def test_copy_subset_preserves_referential_integrity(family, mirror, scratch):
    related.copy_subset(
        family, FOREIGN_KEYS, "samples", F.col("id") == 2, mirror, scratch
    )
    copied_rows = [to_multiset(mirror.table(name).read()) for name in family]
    assert copied_rows == [
        to_multiset(SAMPLES[:2]),
        to_multiset([[7]]),
        to_multiset(TESTS[:3]),
    ]


def test_delete_cascades_only_to_descendants_and_dependents(
    spark, family, mirror, scratch
):
    mirror.replace_tables(family)
    tests_table = mirror.table("tests")
    layout = Layout("sample", "range", (3,))
    tests_table.publish(tests_table.stage(family["tests"], layout, notes={"mark": "7"}))
    untouched_files = set(tests_table.read_partitions([None]).inputFiles())
    related.cascade_delete(
        mirror, FOREIGN_KEYS, "samples", make_df(spark, "id int", [2]), scratch
    )
    remaining_rows = [to_multiset(mirror.table(name).read()) for name in family]
    assert remaining_rows == [
        to_multiset(SAMPLES[::3]),
        to_multiset(family["people"]),
        to_multiset([(1,), (4,), (99,), (None,)]),
    ]
    assert (tests_table.layout(), tests_table.current().notes) == (
        layout,
        {"mark": "7"},
    )
    assert untouched_files and untouched_files < set(tests_table.read().inputFiles())


@pytest.mark.parametrize("layout", [Layout("id", "range", (500, 1_000)), "part", "tag"])
def test_merge_shuffles_only_candidate_rows(spark, mirror, monkeypatch, layout):
    table = mirror.table("rows")
    ddl = "id int, tag string, part int, version int"
    stored_rows = [(n, "ab"[n % 2], n % 3, 0) for n in [*range(2_000), 8]] + [
        (None, "a", 0, 0)
    ]
    table.replace(make_df(spark, ddl, *stored_rows), layout)
    shuffled_row_counts = []
    original_write = VersionStore.write

    def write_spy(self, df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionStore, "write", write_spy)
    upsert_rows = [
        (8, "a", 1, 1),
        (701, "a", 0, 1),
        (5_000, "", None, 1),
        (None, "a", 0, 1),
    ]
    source_df = make_df(
        spark, ddl.replace("id int", "id bigint"), *upsert_rows, (1_501, "b", 1, -1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loads.merge_into(
            table, source_df, ["id", "tag"], delete_when=F.col("version") < 0
        )
    untouched_rows = [row for row in stored_rows if row[0] not in (8, 1_501)]
    assert to_multiset(table.read()) == to_multiset(
        [*untouched_rows, *upsert_rows, upsert_rows[0]]
    )
    assert sum(shuffled_row_counts) < 100
