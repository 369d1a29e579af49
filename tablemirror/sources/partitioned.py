"""Read and write tables with Hive-style ``column=value`` partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tablemirror.functions.rows import columns

# The partition folder name that Spark uses for nulls and empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def rebalance_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by ``partition_columns`` for a partitioned write.

    This prevents every task from writing a small file to every partition, while still splitting
    skewed partitions across multiple tasks.
    """
    return (
        df.hint("rebalance", *columns(partition_columns)) if partition_columns else df
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write one folder per partition value under ``path``, which must not exist yet."""
    rebalance_for_write(df, partition_columns).write.partitionBy(
        *partition_columns
    ).save(path, file_format)


def read_partitioned(
    spark: SparkSession,
    path: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table with its partition columns as strings, so that ``007`` does not become 7.

    The types are set through an explicit schema to avoid changing the session config. If
    ``schema`` is omitted, the remaining columns are inferred from the files.
    """
    reader = spark.read.format(file_format)
    fields = [
        (
            StructField(field.name, StringType())
            if field.name in partition_columns
            else field
        )
        for field in schema or reader.load(path).schema
    ]
    return (
        reader.schema(StructType(fields))
        .load(path)
        .select(*columns(f.name for f in fields))
    )
