"""Tests for partitioned sources, views, the shared catalog and scratch storage."""

from unittest.mock import Mock

import pytest

from tablemirror import Scratch, storage
from tablemirror.errors import ConfigurationError
from tablemirror.sources.catalog import read_by_name
from tablemirror.sources.partitioned import read_partitioned, write_partitioned
from tests.support import to_multiset, get_executed_plan, make_df, local_path


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_partition_values_are_read_as_strings(spark, tmp_path, file_format):
    rows = [(1, "007"), (2, "07"), (3, "7"), (4, None)]
    table_path = str(tmp_path / "table")
    input_df = make_df(spark, "id bigint, p string", *rows, (5, ""))
    write_partitioned(input_df, table_path, ["p"], file_format)
    result_df = read_partitioned(spark, table_path, ["p"], file_format)
    assert to_multiset(result_df) == to_multiset([*rows, (5, None)])

    # Corrupt another partition's files to verify that partition pruning skips them.
    for file in tmp_path.glob("table/p=7/part-*"):
        file.write_text("spoiled")
    assert to_multiset(result_df.filter("p = '007'")) == to_multiset(rows[:1])
    assert (
        "= 007)]"
        in get_executed_plan(result_df.filter("p = '007'")).split("PartitionFilters")[1]
    )


def test_read_by_name_sees_writes_from_another_session(spark, mirror):
    table = mirror.table("numbers")
    other_session = spark.newSession()
    for write, expected_count in (
        (table.replace, 3),
        (table.append, 6),
        (table.refresh, 3),
    ):
        write(spark.range(3))
        assert (
            read_by_name(other_session, mirror.name, "numbers").count()
            == expected_count
        )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = Scratch(spark).save(spark.range(3))
    with Scratch(spark) as scratch:
        file = local_path(scratch.save(spark.range(3)).inputFiles()[0])
        assert local_path(spark.conf.get("spark.checkpoint.dir")) in file.parents
    assert not file.parent.parent.exists()
    assert retained_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    local_session = Mock(**{"conf.get.return_value": None})
    context = local_session.sparkContext = Mock(
        master="local", **{"getCheckpointDir.return_value": None}
    )
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    shared_folder = storage.get_shared_folder(local_session)
    assert local_path(shared_folder).is_dir()
    assert storage.get_shared_folder(local_session) == shared_folder
