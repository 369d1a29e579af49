"""Deduplicate rows by key so that they are safe to merge.

Deduplication uses an aggregation rather than a window. With map-side partial aggregation, even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.errors import DuplicateKeyError
from tablemirror.functions.rows import any_null, columns, row_struct

AMBIGUOUS = "ambiguous"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key.

    Null keys are grouped like any other value. Nulls in an ordering column sort lowest.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(row_struct(value_cols), row_struct(order_by)).alias("_winner")
    latest_df = (
        df.groupBy(*columns(keys)).agg(latest_row).select(*columns(keys), "_winner.*")
    )
    return latest_df.select(*columns(df.columns))


def latest_per_key_with_tie_flag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key` and flag ties in ``order_by``.

    The added ``ambiguous`` column is true where different rows share the key's highest
    ``order_by`` values. Exact duplicates do not count as a tie.
    """
    group_cols = [*keys, *order_by]
    values = row_struct(name for name in df.columns if name not in group_cols)
    candidates = (
        df.groupBy(*columns(group_cols))
        .agg(F.min(values).alias("_low"), F.max(values).alias("_high"))
        .select(
            *columns(group_cols),
            "_high.*",
            (F.col("_low") != F.col("_high")).alias(AMBIGUOUS),
        )
    )
    return latest_per_key(candidates, keys, order_by).select(
        *columns(df.columns), AMBIGUOUS
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    key_counts = df.groupBy(*columns(keys)).agg(F.count("*").alias("_rows"))
    return key_counts.filter(F.col("_rows") > 1).drop("_rows")


def find_key_violation(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return an error message if any key is null or duplicated, else None. Reads only key columns."""
    key_counts = df.groupBy(*columns(keys)).agg(F.count("*").alias("_rows"))
    violation_flags = key_counts.agg(
        F.bool_or(any_null(keys)), F.max("_rows") > 1
    ).first()
    violations = " and ".join(compress(("null", "repeated"), violation_flags))
    return f"the key {list(keys)} is {violations} in some rows" if violations else None


def union_layers(layers: Sequence[DataFrame], layer_col: str = "layer") -> DataFrame:
    """Union the DataFrames by name, recording the 1-based position of each in ``layer_col``."""
    tagged_dfs = [
        df.withColumn(layer_col, F.lit(index)) for index, df in enumerate(layers, 1)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def overlay_layers(
    df: DataFrame, keys: Sequence[str], layer_col: str = "layer"
) -> DataFrame:
    """Return each key's row from the highest layer that contains it, even if its values are null.

    Raises :class:`DuplicateKeyError` if a layer has a duplicate key, as the result would be undefined.
    """
    duplicate = find_duplicate_keys(df, [*keys, layer_col]).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"a layer holds a key twice: {duplicate.asDict()}")
    return latest_per_key(df, keys, [layer_col])
