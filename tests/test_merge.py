"""Tests for the key-based merge, patch, consolidation and diff operators."""

from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemirror.errors import DuplicateKeyError, SchemaMismatchError
from tablemirror.operators.consolidate import (
    latest_per_key_with_tie_flag,
    latest_per_key,
    overlay_layers,
    union_layers,
)
from tablemirror.operators.diff import compute_change_feed, compute_change_set
from tablemirror.operators.merge import (
    is_newer,
    merge,
    merge_with_soft_delete,
    patch,
    sync,
)
from tests.support import to_multiset, make_df

ITEM_SCHEMA = "id bigint, name string, qty int"
TARGET = [(1, "a", 10), (2, "b", 20), (3, "c", 30), (None, "n", 0)]
SOURCE = [(2, "B", None), (3, "c", 30), (4, "d", 40), (None, "m", 1)]
MERGED = [(1, "a", 10), (None, "n", 0), *SOURCE]

item_strategy = st.tuples(
    st.none() | st.integers(0, 4),
    st.sampled_from([None, "", "a", "A"]),
    st.sampled_from([None, 0]),
)
table_strategy = st.lists(item_strategy, max_size=10)
keyed_item_strategy = item_strategy.filter(lambda row: row[0] is not None)
keyed_table_strategy = st.lists(keyed_item_strategy, unique_by=lambda row: row[0])
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


@pytest.fixture
def target(spark):
    return make_df(spark, ITEM_SCHEMA, *TARGET)


@pytest.fixture
def source(spark):
    return make_df(spark, ITEM_SCHEMA, *SOURCE)


def test_nulls_overwrite_values_and_null_keys_never_match(target, source):
    assert to_multiset(merge(target, source)) == to_multiset(MERGED)


@hypothesis_settings
@given(old=table_strategy, new=keyed_table_strategy)
def test_merge_matches_sql_merge(spark, old, new):
    with duckdb.connect() as conn:
        for name, rows in (("t", old), ("s", new)):
            conn.execute(f"CREATE TABLE {name} ({ITEM_SCHEMA})")
            for row in rows:
                conn.execute(f"INSERT INTO {name} VALUES (?, ?, ?)", row)
        conn.execute(
            "MERGE INTO t USING s ON t.id = s.id "
            "WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN INSERT"
        )
        expected = conn.execute("FROM t").fetchall()
    assert to_multiset(
        merge(make_df(spark, ITEM_SCHEMA, *old), make_df(spark, ITEM_SCHEMA, *new))
    ) == to_multiset(expected)


@hypothesis_settings
@given(old=table_strategy, new=keyed_table_strategy)
def test_merging_change_set_equals_merging_full_source(spark, old, new):
    target_df = make_df(spark, ITEM_SCHEMA, *old)
    source_df = make_df(spark, ITEM_SCHEMA, *new)
    merged_rows = merge(target_df, source_df).collect()
    assert to_multiset(
        merge(target_df, compute_change_set(target_df, source_df))
    ) == to_multiset(merged_rows)
    assert compute_change_set(
        make_df(spark, ITEM_SCHEMA, *merged_rows), source_df
    ).isEmpty()


@hypothesis_settings
@given(old=table_strategy, new=keyed_table_strategy)
def test_change_feed_matches_snapshot_diff(spark, old, new):
    changes = compute_change_feed(
        make_df(spark, ITEM_SCHEMA, *old), make_df(spark, ITEM_SCHEMA, *new)
    ).collect()
    removed = {
        row[1:] for row in changes if row.change_type in ("delete", "update_before")
    }
    added = {
        row[1:] for row in changes if row.change_type in ("insert", "update_after")
    }
    assert (removed, added) == (set(old) - set(new), set(new) - set(old))


def test_rejects_multiple_source_rows_matching_one_target_row(spark, target):
    source_df = make_df(spark, ITEM_SCHEMA, *SOURCE, SOURCE[0])
    with pytest.raises(DuplicateKeyError, match="'id': 2"):
        merge(target, source_df)
    with pytest.raises(DuplicateKeyError):
        patch(target, source_df, ["id"], ["qty"])


def test_duplicate_unmatched_and_null_keys_are_all_inserted(spark, target):
    extra_rows = [(4, "again", 1), (None, "m", 1)]
    assert to_multiset(
        merge(target, make_df(spark, ITEM_SCHEMA, *SOURCE, *extra_rows))
    ) == to_multiset(MERGED + extra_rows)


def test_merge_resolves_columns_by_name(target, source):
    reordered_df = source.select("qty", F.lit("ignored").alias("extra"), "name", "id")
    assert to_multiset(merge(target, reordered_df)) == to_multiset(MERGED)
    with pytest.raises(SchemaMismatchError, match="qty"):
        merge(target, source.drop("qty"))


def test_supports_composite_keys_quoted_column_names_and_maps(spark):
    ddl = "`k.1` int, `k 2` string, `a``b` map<string,int>"
    target_df = make_df(
        spark, ddl, (1, "x", {"a": 1}), (1, None, {"b": 2}), (1, "", {})
    )
    source_df = make_df(spark, ddl, (1, "x", None), (1, None, {"c": 3}))
    assert to_multiset(merge(target_df, source_df, ["k.1", "k 2"])) == to_multiset(
        [(1, "x", None), (1, None, {"b": 2}), (1, "", {}), (1, None, {"c": 3})]
    )


def test_supports_key_only_table(spark):
    target_df = make_df(spark, "id int", [1], [2])
    source_df = make_df(spark, "id int", [2], [3])
    assert to_multiset(merge(target_df, source_df)) == to_multiset([[1], [2], [3]])
    assert to_multiset(compute_change_set(target_df, source_df)) == to_multiset(
        [(3, "insert")]
    )


def test_sync_supports_wide_table(spark, scratch):
    def make_wide_df(last_column_expr):
        column_exprs = [f"id + {i} AS c{i}" for i in range(600)]
        return scratch.save(
            spark.range(2).selectExpr("id", *column_exprs, f"{last_column_expr} AS z")
        )

    synced_df = sync(make_wide_df("id"), make_wide_df("id * 5")).select(
        "id", "z", "synced"
    )
    assert to_multiset(synced_df) == to_multiset([(0, 0, False), (1, 5, True)])


def test_merge_applies_conditions_and_records_actions(spark):
    target_df = make_df(
        spark,
        ITEM_SCHEMA,
        (1, "a", 5),
        (1, "a", 9),
        (2, "b", None),
        (3, "c", 1),
        (4, "d", 1),
    )
    source_df = make_df(
        spark,
        f"{ITEM_SCHEMA}, op string",
        (1, "A", 7, None),
        (2, "B", 0, "put"),
        (3, "C", 0, "remove"),
        (5, "E", 0, "remove"),
        (6, "F", None, "put"),
    )
    is_delete = F.col("op") == "remove"
    merged_df = merge(
        target_df,
        source_df,
        update_when=is_newer("qty"),
        delete_when=is_delete,
        action_column="did",
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            (1, "A", 7, "updated"),
            (1, "a", 9, "declined"),
            (2, "B", 0, "updated"),
            (4, "d", 1, "kept"),
            (6, "F", None, "inserted"),
        ]
    )


def test_soft_delete_flag_is_cleared_when_row_reappears(spark, target):
    first_merge_df = merge_with_soft_delete(
        target, make_df(spark, ITEM_SCHEMA, TARGET[0])
    )
    second_merge_df = merge_with_soft_delete(
        first_merge_df, make_df(spark, ITEM_SCHEMA, TARGET[1])
    )
    is_deleted_by_id = dict(second_merge_df.select("id", "is_deleted").collect())
    assert is_deleted_by_id == {1: True, 2: False, 3: True, None: True}


def test_sync_is_idempotent(target, source):
    non_null_key_df = source.filter("id IS NOT NULL")
    synced_df = sync(target, non_null_key_df)
    assert to_multiset(synced_df.filter("synced").select("id")) == to_multiset(
        [[2], [4]]
    )
    assert sync(synced_df, non_null_key_df).filter("synced").isEmpty()


def test_change_set_can_be_filtered(target, source):
    assert Counter(
        row.change_type for row in compute_change_set(target, source).collect()
    ) == {
        "update": 1,
        "insert": 2,
    }
    assert to_multiset(
        compute_change_set(target, source, where=F.col("qty") > 1)
    ) == to_multiset([(4, "d", 40, "insert")])


def test_patch_updates_only_specified_columns_of_existing_rows(target, source):
    patched_df = patch(target, source, ["id"], ["qty"])
    assert to_multiset(patched_df) == to_multiset(
        [(1, "a", 10), (2, "b", None), (3, "c", 30), (None, "n", 0)]
    )


def test_overlay_keeps_latest_layer_per_key_and_treats_null_keys_as_equal(
    target, source
):
    overlaid_df = overlay_layers(union_layers([target, source]), ["id"])
    assert to_multiset(overlaid_df.drop("layer")) == to_multiset(
        [(1, "a", 10), *SOURCE]
    )
    assert to_multiset(overlay_layers(overlaid_df, ["id"])) == to_multiset(overlaid_df)


def test_overlay_rejects_duplicate_keys_within_any_layer(spark, source):
    with pytest.raises(DuplicateKeyError):
        overlay_layers(
            union_layers([make_df(spark, ITEM_SCHEMA, *TARGET, TARGET[1]), source]),
            ["id"],
        )


def test_latest_per_key_keeps_keys_with_all_null_ordering_values(spark):
    df = make_df(spark, ITEM_SCHEMA, (1, "a", None), (2, "low", None), (2, None, -5))
    assert to_multiset(latest_per_key(df, ["id"], ["qty"])) == to_multiset(
        [(1, "a", None), (2, None, -5)]
    )


def test_only_distinct_rows_tied_for_latest_are_ambiguous(spark):
    nan = float("nan")
    df = make_df(
        spark,
        "id int, value double, at int",
        *[(1, nan, 2), (1, nan, 2), (1, 1.0, 1), (1, 2.0, 1)],
        *[(2, None, 2), (2, 0.0, 2)],
    )
    result_df = latest_per_key_with_tie_flag(df, ["id"], ["at"])
    assert to_multiset(result_df.select("id", "at", "ambiguous")) == to_multiset(
        [(1, 2, False), (2, 2, True)]
    )


def test_partial_merge_preserves_columns_missing_from_source(spark):
    target_df = make_df(
        spark, "id int, name string, shelf string", (1, "old", "A"), (2, "old", "B")
    )
    source_df = make_df(
        spark, "id int, name string", (1, None), (3, "new"), (None, "keyless")
    )
    assert to_multiset(merge(target_df, source_df, partial_source=True)) == to_multiset(
        [(1, None, "A"), (2, "old", "B"), (3, "new", None), (None, "keyless", None)]
    )
