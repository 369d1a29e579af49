"""Tests for multiset comparison of tables without a primary key."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablemirror.functions.rows import row_digest
from tablemirror.operators import multiset
from tablemirror.operators.multiset import (
    compare_checksums,
    find_differing_rows,
    find_missing_rows,
)
from tests.support import to_multiset, make_df, get_shuffled_columns

NAN = float("nan")
ROW_SCHEMA = "a string, b string, x double, tags array<int>, at timestamp_ntz"
NOON = datetime(2024, 1, 1, 12)
NEARLY_EQUAL_ROW_PAIRS = [
    (("a", None, 0.0, None, None), (None, "a", 0.0, None, None)),
    (("ab", "c", 0.0, None, None), ("a", "bc", 0.0, None, None)),
    (("", "", 0.0, None, None), ("", None, 0.0, None, None)),
    (("é", "", 0.0, None, None), ("e\N{COMBINING ACUTE ACCENT}", "", 0.0, None, None)),
    (("", "", NAN, None, None), ("", "", None, None, None)),
    (("", "", 0.0, [1, None], None), ("", "", 0.0, [None, 1], None)),
    (("", "", 0.0, [], NOON), ("", "", 0.0, [], NOON.replace(microsecond=1))),
]


def checksums_differ(source_df, mirror_df):
    return compare_checksums(source_df, mirror_df, F.lit("all"), "part").first().differs


@pytest.mark.parametrize(("one", "other"), NEARLY_EQUAL_ROW_PAIRS)
def test_distinguishes_nearly_equal_rows(spark, one, other):
    source_df = make_df(spark, ROW_SCHEMA, one)
    mirror_df = make_df(spark, ROW_SCHEMA, other)
    assert to_multiset(find_differing_rows(source_df, mirror_df)) == to_multiset(
        [(*one, 1, 0), (*other, 0, 1)]
    )
    assert checksums_differ(source_df, mirror_df)
    assert (
        source_df.union(mirror_df)
        .select(row_digest(source_df.schema))
        .distinct()
        .count()
        == 2
    )


def test_comparison_ignores_row_order_but_counts_duplicates(spark):
    rows = [row for pair in NEARLY_EQUAL_ROW_PAIRS for row in pair]
    source_df = make_df(spark, ROW_SCHEMA, *rows)
    reordered_df = make_df(spark, ROW_SCHEMA, *reversed(rows))
    assert find_differing_rows(source_df, reordered_df).isEmpty()
    assert not checksums_differ(source_df, reordered_df)
    first, second = rows[:2]
    assert checksums_differ(
        make_df(spark, ROW_SCHEMA, first, first),
        make_df(spark, ROW_SCHEMA, second, second),
    )


@pytest.mark.parametrize("repeats", [1, 3_000])
def test_comparison_parallelism_scales_with_table_size(
    spark, scratch, monkeypatch, repeats
):
    monkeypatch.setattr(multiset, "STORED_BYTES_PER_TASK", 1_000, raising=False)

    def save_table(start, null_count, *values):
        numbers_df = spark.range(start, start + 4_000).selectExpr("double(id) AS x")
        nulls_df = spark.range(null_count).selectExpr("double(NULL)")
        special_values_df = make_df(spark, "x double", *[[value] for value in values])
        return scratch.save(
            numbers_df.union(nulls_df).union(special_values_df).coalesce(1)
        )

    diff_df = find_differing_rows(
        save_table(1, repeats, -0.0, NAN), save_table(2_001, 2, 0.0, NAN, NAN)
    )
    # A heavily duplicated row is aggregated separately, before it is shuffled.
    assert len(get_shuffled_columns(diff_df)) == (1 if repeats == 1 else 2)
    missing_rows = [(float(n), 1, 0) for n in range(1, 2_001)]
    extra_rows = [(float(n), 0, 1) for n in range(4_001, 6_001)]
    assert to_multiset(diff_df) == to_multiset(
        [*missing_rows, *extra_rows, (None, repeats, 2), (NAN, 1, 2)]
    )
    assert (
        max(row[1] for row in diff_df.groupBy(F.spark_partition_id()).count().collect())
        < 400
    )


@pytest.mark.parametrize("copies", [1, 5, 6, 10, 103])
def test_find_missing_rows_returns_each_missing_copy(spark, copies):
    source_df = make_df(spark, "x double", *[[NAN]] * (copies + 2), [None], [1.0])
    mirror_df = make_df(spark, "x double", [NAN], [NAN], [1.0], [1.0], [2.0])
    missing_df = find_missing_rows(source_df, mirror_df, copies_per_chunk=5)
    assert to_multiset(missing_df) == to_multiset([[NAN]] * copies + [[None]])


def test_find_missing_rows_distributes_duplicates_across_partitions(spark):
    source_df = spark.range(8_000).select(F.lit("same").alias("text"))
    missing_df = find_missing_rows(source_df, source_df.limit(0), copies_per_chunk=100)
    partition_sizes = [
        row[1] for row in missing_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert partition_sizes == [1_000] * 8


def test_find_missing_rows_preserves_negative_zero(spark):
    [[value]] = find_missing_rows(
        make_df(spark, "x double", [-0.0]), make_df(spark, "x double")
    ).collect()
    assert math.copysign(1, value) == -1
