"""Tests for physical plan properties that affect performance on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tablemirror.lab import catalogs, extracts
from tablemirror.operators.consolidate import latest_per_key
from tablemirror.operators.diff import compute_change_set, filter_changed_records
from tablemirror.operators.joins import lookup_join, salted_join
from tablemirror.operators.merge import merge, patch
from tablemirror.operators.temporal import ChangeLog, as_of_join
from tablemirror.streaming import sinks
from tablemirror.streaming.landing import read_landing
from tablemirror.streaming.transforms import deduplicate_deliveries
from tests.support import (
    to_multiset,
    get_executed_plan,
    make_df,
    settings,
    get_shuffled_columns,
)

# Lower the thresholds so that Spark plans the small test tables as large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
NO_AQE_SETTINGS = {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"}


def make_skewed_table(spark, scratch, hot_key):
    """Save and return a table in which a third of the rows have the key `hot_key`."""
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(hot_key)
    df = spark.range(0, 60_000, 1, 16).select(
        key.alias("id"), F.md5(F.hex("id")).alias("text")
    )
    return scratch.save(df)


def count_shuffles(plan):
    return len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan))


def max_partition_fraction(df):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count("text")).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, None])
def test_aqe_optimizes_skewed_join_with_aggregate(spark, scratch, hot_key):
    skewed_df = make_skewed_table(spark, scratch, hot_key)
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_executed_plan(
            lookup_join(skewed_df, skewed_df.groupBy("id").count(), ["id"])
        )
    assert "SortMergeJoin(skew=true)" in plan


@pytest.mark.parametrize("hot_key", [7, None])
def test_merge_distributes_hot_key_without_aqe(spark, scratch, hot_key):
    target_df = make_skewed_table(spark, scratch, hot_key)
    latest_df = latest_per_key(target_df, ["id"], ["text"])
    with settings(spark, NO_AQE_SETTINGS):
        assert max_partition_fraction(merge(target_df, latest_df)) < 0.1
        assert (
            max_partition_fraction(patch(target_df, latest_df, ["id"], ["text"])) < 0.1
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("hot_key", "key_type"), [(6, "bigint"), (None, "bigint"), (6, "int")]
)
def test_salted_join_matches_unsalted_join(spark, scratch, how, hot_key, key_type):
    skewed_df = make_skewed_table(spark, scratch, hot_key)
    lookup_df = make_df(
        spark, f"id {key_type}, found int", (None, 0), (6, 1), (8, 2), (-1, 3)
    )
    expected = to_multiset(
        lookup_join(skewed_df, lookup_df, ["id"], how, nulls_match=True)
    )
    with settings(spark, NO_AQE_SETTINGS):
        assert (
            to_multiset(
                salted_join(skewed_df, lookup_df, ["id"], how, nulls_match=True)
            )
            == expected
        )


def test_salt_column_does_not_overwrite_existing_columns(spark, scratch):
    skewed_df = make_skewed_table(spark, scratch, 6).withColumnRenamed("text", "_SALT")
    lookup_df = make_df(spark, "id long, _salt_ int", (6, 1), (8, 2))
    with settings(spark, NO_AQE_SETTINGS):
        assert to_multiset(salted_join(skewed_df, lookup_df, ["id"])) == to_multiset(
            skewed_df.join(lookup_df, "id", "left")
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_merge_shuffles_large_source_once(spark, scratch, hot_key):
    target_df = make_skewed_table(spark, scratch, hot_key)
    source_df = scratch.save(spark.range(70_000).withColumn("text", F.lit("new")))
    with settings(spark, LARGE_TABLE_SETTINGS):
        shuffles = get_shuffled_columns(merge(target_df, source_df))
    payload_columns = [
        sorted({"text", "_merge_new_1"}.intersection(columns)) for columns in shuffles
    ]
    assert sorted(filter(None, payload_columns)) == [["_merge_new_1"], ["text"]]


def test_change_set_shuffles_target_hashes_instead_of_rows(spark, scratch):
    target_df = make_skewed_table(spark, scratch, 7)
    source_df = make_skewed_table(spark, scratch, None)
    with settings(spark, LARGE_TABLE_SETTINGS):
        shuffles = get_shuffled_columns(compute_change_set(target_df, source_df))
    assert shuffles == [["id", "text"], ["id", "min", "max"]]


def test_as_of_join_skips_shuffle_for_events_that_cannot_match(spark, scratch):
    events_df = scratch.save(
        make_skewed_table(spark, scratch, 7).withColumn("at", F.col("id"))
    )
    states_df = make_df(spark, "id bigint, since bigint, number int", (7, 500, 1))
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        joined_df = as_of_join(
            events_df, "at", ChangeLog(states_df, ["id"], "since", ["number"]), scratch
        )
        sorted_scan, passthrough_scan = re.findall(
            r"(.*)FileScan(.*)", get_executed_plan(joined_df)
        )
    assert (
        "GreaterThanOrEqual(at,500)" in sorted_scan[1]
        and "IsNull(at)" in passthrough_scan[1]
    )
    assert (
        len(passthrough_scan[0]) < len(sorted_scan[0]) and joined_df.count() == 60_000
    )


def test_merge_broadcasts_small_source(spark, scratch):
    source_df = scratch.save(spark.range(5).withColumn("text", F.lit("new")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = get_executed_plan(merge(make_skewed_table(spark, scratch, 7), source_df))
    assert re.search(r"BroadcastHashJoin .* LeftOuter, BuildRight", plan)


def test_consolidation_uses_partial_aggregation_before_shuffle(spark, given_export):
    plan = get_executed_plan(extracts.consolidate_extracts(spark, given_export))
    assert count_shuffles(plan) == 1
    assert "partial_max_by" in plan.split("Exchange")[1]


def test_catalog_filters_and_projections_are_pushed_down(spark, given_export):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(catalogs.tables_with_column(spark, given_export))
    assert "EqualTo(table_schema,public)" in plan and "EqualTo(column_name,id)" in plan
    assert "data_type" not in plan


def test_filters_are_pushed_down_through_mirror_table_view(spark, mirror):
    table = mirror.table("numbers")
    table.replace(
        spark.range(10).selectExpr("id", "'wide' AS text", "id % 2 AS part"), "part"
    )
    df = spark.sql(f"SELECT id FROM {table.qualified_name} WHERE part = 1 AND id > 4")
    assert all("/part=1/" in file for file in df.inputFiles())
    assert "GreaterThan(id,4)], ReadSchema: struct<id:bigint>" in get_executed_plan(df)


def test_filter_on_string_partition_column_prunes_partitions(spark, mirror):
    table = mirror.table("sites")
    table.replace(
        make_df(spark, "site string, n int", ("007", 1), ("7", 2), ("", 3)), "site"
    )
    table.append(make_df(spark, "site string, n int", ("", 4), (None, 5)))
    df = spark.sql(f"SELECT n FROM {table.qualified_name} WHERE site = ''")
    assert (len(df.inputFiles()), to_multiset(df)) == (2, to_multiset([[3], [4]]))


def test_change_feed_does_not_shuffle_snapshot(spark, mirror, scratch):
    landing_path = scratch.new_path()
    spark.range(5).selectExpr("id", "'new' AS text", "id AS number").write.parquet(
        landing_path
    )
    stream_df = read_landing(
        spark, landing_path, "id bigint, text string, number bigint"
    )
    snapshot_df = make_skewed_table(spark, scratch, 7)
    sinks.change_feed_stream(
        stream_df, snapshot_df, mirror, "feed", ["id"], "number"
    ).awaitTermination()
    baseline_df = spark.table(mirror.in_store("feed_baseline"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = filter_changed_records(
            spark.read.parquet(landing_path), baseline_df, ["id"], "number"
        )
        plan = get_executed_plan(changes_df)
    baseline_subplan = plan.split("LeftSemi")[1].split("Bucketed: true")[0]
    assert "feed_baseline" in baseline_subplan and "Exchange" not in baseline_subplan


def test_duplicate_deliveries_are_reduced_before_state_store(spark, mirror, scratch):
    landing_path = scratch.new_path()
    spark.range(100_000).selectExpr("greatest(id, 99000) AS value").write.parquet(
        landing_path
    )
    deduplicated_df = deduplicate_deliveries(
        read_landing(spark, landing_path, "value bigint")
    )
    query = sinks.append_stream(deduplicated_df, mirror, "values")
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numRowsUpdated == 1_000
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100
