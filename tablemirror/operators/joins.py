"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import any_null, columns, quote, make_unique_name
from tablemirror.operators.sketches import find_hot_keys
from tablemirror.session import is_broadcastable, get_shuffle_partitions

JoinType = Literal["left", "inner", "semi", "anti"]

HOT_KEY_THRESHOLD = 0.01


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have at most one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution can split
    a hot key of ``df`` across tasks, but only if both sides come directly from a shuffle. A lookup
    just aggregated on the join keys would keep its partitioning and prevent that. Null-safe
    equality hashes the keys differently, which always forces a separate shuffle of the lookup.
    """
    if not nulls_match:
        lookup = lookup.filter(~any_null(keys))
    join_conditions = [
        F.col(f"many.{key}").eqNullSafe(F.col(f"one.{key}")) for key in map(quote, keys)
    ]
    joined_df = df.alias("many").join(lookup.alias("one"), join_conditions, how)
    if how in ("semi", "anti"):
        return joined_df
    lookup_cols = [f"one.{quote(name)}" for name in lookup.columns if name not in keys]
    return joined_df.select("many.*", *lookup_cols)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    nulls_match: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join`, salting hot keys to handle skew regardless of session settings.

    Unless either side is broadcastable, ``df`` is first scanned for keys (including null) that make
    up 1% or more of its rows. Rows with a hot key are salted by input partition, and the matching
    lookup row is replicated for each salt value.

    :param skewed_like: a DataFrame with the same hot keys, to scan if ``df`` is expensive to compute.
    """
    if (
        is_broadcastable(lookup)
        or is_broadcastable(df)
        or not _keys_are_hash_compatible(df, lookup, keys)
    ):
        return lookup_join(df, lookup, keys, how, nulls_match=nulls_match)
    key_hash = F.xxhash64(*columns(keys))
    hashes = (df if skewed_like is None else skewed_like).select(key_hash.alias("hash"))
    hot_hashes = [
        row.key_value
        for row in find_hot_keys(hashes, ["hash"], HOT_KEY_THRESHOLD).collect()
    ]
    if not hot_hashes:
        return lookup_join(df, lookup, keys, how, nulls_match=nulls_match)

    n_salts = F.when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salt_col = make_unique_name("_salt", df.columns + lookup.columns)
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % n_salts)
    salted_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup_join(
        salted_df, salted_lookup, [*keys, salt_col], how, nulls_match=nulls_match
    ).drop(salt_col)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df``, for use as the lookup side of a semi or anti join."""
    return df.select(*columns(keys)).distinct()


def _keys_are_hash_compatible(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether equal join keys are guaranteed to hash identically on both sides."""
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    return all(
        df_types[key] == lookup_types[key] and "collate" not in df_types[key]
        for key in keys
    )
