"""Compare keyless tables as multisets of rows, taking duplicate counts into account."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import FLOATING_TYPES, column, columns, row_hash
from tablemirror.operators.joins import HOT_KEY_THRESHOLD
from tablemirror.operators.schemas import conform_by_name
from tablemirror.operators.sketches import find_hot_keys
from tablemirror.session import get_shuffle_partitions, estimate_input_bytes

SOURCE_COPIES = "source_copies"
MIRROR_COPIES = "mirror_copies"

COPIES_PER_CHUNK = 10_000
# Rows take about 20x more space in a hash table than on disk.
STORED_BYTES_PER_TASK = 16 * 2**20


def count_copies(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return each distinct row from either side with its ``source_copies`` and ``mirror_copies`` counts.

    One aggregation covers both sides, so each row is shuffled once. Large file-based inputs are
    repartitioned in proportion to their size before counting, which bounds per-task memory. They
    are first scanned for hot rows (1% or more of the input), which are partially aggregated before
    the shuffle to avoid skew. A database input is read only once.
    """
    col_names, source = mirror.columns, conform_by_name(source, mirror.schema)
    from_source = F.col("_from_source")
    combined_df = source.withColumn("_from_source", F.lit(True))
    combined_df = combined_df.union(mirror.withColumn("_from_source", F.lit(False)))

    # Grouping normalizes -0.0 to 0.0, so take floating-point values from an input row.
    float_cols = [
        f.name for f in mirror.schema if isinstance(f.dataType, FLOATING_TYPES)
    ]
    float_aliases = {
        name: f"_original_{index}" for index, name in enumerate(float_cols)
    }
    float_aggs = [
        F.max_by(column(name), from_source).alias(alias)
        for name, alias in float_aliases.items()
    ]
    output_cols = [
        column(float_aliases.get(name, name)).alias(name) for name in col_names
    ]

    def aggregate_counts(df: DataFrame, *partition_cols: str) -> DataFrame:
        grouped_df = df.groupBy(*partition_cols, *columns(col_names)).agg(
            F.count_if(from_source).alias(SOURCE_COPIES),
            F.count_if(~from_source).alias(MIRROR_COPIES),
            *float_aggs,
        )
        return grouped_df.select(*output_cols, SOURCE_COPIES, MIRROR_COPIES)

    input_sizes = [(df, estimate_input_bytes(df) or 0) for df in (source, mirror)]
    large_inputs = [df for df, size in input_sizes if size > STORED_BYTES_PER_TASK]
    if not large_inputs:
        return aggregate_counts(combined_df)

    # Skip collated columns: strings that are equal under a collation may hash differently.
    hash_cols = [
        name for name, data_type in mirror.dtypes if "collate" not in data_type
    ]
    hash_key = F.xxhash64(F.lit(0), *columns(hash_cols))
    hashes = reduce(DataFrame.union, large_inputs).select(hash_key.alias("hash"))
    hot_hashes = [
        row.key_value
        for row in find_hot_keys(hashes, ["hash"], HOT_KEY_THRESHOLD).collect()
    ]
    min_partitions = math.ceil(
        sum(size for _, size in input_sizes) / STORED_BYTES_PER_TASK
    )
    n_partitions = max(min_partitions, get_shuffle_partitions(mirror.sparkSession))
    non_hot_df = combined_df.filter(~hash_key.isin(hot_hashes)).withColumn(
        "_task", F.pmod(hash_key, n_partitions).cast("int")
    )
    counts = aggregate_counts(
        non_hot_df.repartitionById(n_partitions, "_task"), "_task"
    )
    return (
        counts.union(aggregate_counts(combined_df.filter(hash_key.isin(hot_hashes))))
        if hot_hashes
        else counts
    )


def find_differing_rows(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two sides; empty for an exact copy."""
    return count_copies(source, mirror).filter(
        F.col(SOURCE_COPIES) != F.col(MIRROR_COPIES)
    )


def find_missing_rows(
    source: DataFrame, mirror: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the rows of ``source`` that are missing from ``mirror``, preserving duplicates.

    ``exceptAll`` gives the same result but materializes all copies of a row in one task's memory. Here,
    a row with more than ``copies_per_chunk`` copies is split into chunks and distributed across tasks.
    """
    data_cols = columns(mirror.columns)
    n_copies = F.col("_copies")
    missing_counts = count_copies(source, mirror).select(
        *data_cols, (F.col(SOURCE_COPIES) - F.col(MIRROR_COPIES)).alias("_copies")
    )
    chunk_starts = F.sequence(F.lit(0), n_copies - 1, F.lit(copies_per_chunk))
    chunks = (
        missing_counts.filter(n_copies > copies_per_chunk)
        .withColumn("_start", F.explode(chunk_starts))
        .select(
            *data_cols, F.least(n_copies - F.col("_start"), F.lit(copies_per_chunk))
        )
        .repartition(get_shuffle_partitions(source.sparkSession))
    )
    all_chunks = missing_counts.filter(n_copies.between(1, copies_per_chunk)).union(
        chunks
    )
    return all_chunks.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), n_copies))
    ).select(*data_cols)


def compare_checksums(
    source: DataFrame, mirror: DataFrame, group_expr: Column, group_col: str
) -> DataFrame:
    """Return ``source_rows``, ``mirror_rows`` and a ``differs`` flag for each value of ``group_expr``.

    A group's checksum is its row count and the sums of two 64-bit row hashes, so it is sensitive to
    duplicates but not to row order. Only these aggregates are shuffled, never the rows.
    """
    hashes = [row_hash(mirror.schema, seed).cast("decimal(20,0)") for seed in (1, 2)]

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        signed_hashes = [
            (hash_expr * sign).alias(f"_hash_{i}") for i, hash_expr in enumerate(hashes)
        ]
        return df.select(
            group_expr.alias(group_col), F.lit(sign).alias("_sign"), *signed_hashes
        )

    combined_df = select_signed_hashes(conform_by_name(source, mirror.schema), 1).union(
        select_signed_hashes(mirror, -1)
    )
    checksums_match = (
        (F.sum("_sign") == 0) & (F.sum("_hash_0") == 0) & (F.sum("_hash_1") == 0)
    )
    return combined_df.groupBy(column(group_col)).agg(
        F.count_if(F.col("_sign") > 0).alias("source_rows"),
        F.count_if(F.col("_sign") < 0).alias("mirror_rows"),
        (~checksums_match).alias("differs"),
    )
