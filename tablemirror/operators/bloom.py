"""A Bloom filter over integer ids, stored as a DataFrame so Spark can build and probe it natively.

All bits of an id lie in one 64-bit word (a blocked Bloom filter; Putze et al., 2007). Building the
filter takes one aggregation, and probing it takes one broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.rows import columns, make_unique_name
from tablemirror.storage import Scratch

# A word and its index take 16 bytes, which caps the filter at 32 MB.
MAX_FILTER_WORDS = 2**21
# At this many ids, the false positive rate is about 50%.
CAPACITY = 32 * MAX_FILTER_WORDS

_BITS_PER_ID = 3
# At this many ids per word, the false positive rate is under 2%.
_IDS_PER_WORD = 4


class BloomFilter:
    """Approximate membership test for the ids in column ``key`` of ``build_df``, with no false negatives."""

    def __init__(
        self,
        scratch: Scratch,
        build_df: DataFrame,
        key: str,
        n_words: int = MAX_FILTER_WORDS,
    ) -> None:
        self._key, self._words = key, n_words
        word_index, bitmask = self._place(F.col(key))
        by_word = build_df.groupBy(word_index.alias("word"))
        self.table = scratch.save(by_word.agg(F.bit_or(bitmask).alias("bits")))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the filter, including false positives, without a shuffle."""
        return self._probe(df, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is definitely not in the filter, the complement of :meth:`passing`."""
        return self._probe(df, "anti")

    def _probe(self, df: DataFrame, how: Literal["semi", "anti"]) -> DataFrame:
        word_index, bitmask = self._place(F.col(f"probe.{self._key}"))
        is_set = (F.col("bloom.word") == word_index) & (
            F.col("bloom.bits").bitwiseAND(bitmask) == bitmask
        )
        return df.alias("probe").join(
            F.broadcast(self.table).alias("bloom"), is_set, how
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return an id's word index (from the high bits of its hash) and bitmask (from the low bits)."""
        key_hash = F.xxhash64(key.cast("long"))
        bit_positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_ID)
        )
        one = F.lit(1).cast("long")
        masks = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        )
        word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_ID) % self._words
        return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def split_by_bloom_filter(
    scratch: Scratch,
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    n_build_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``build_df`` and rows whose key is definitely not.

    ``n_build_rows`` is the row count of ``build_df``, used to size the filter. The keys must have
    the same types on both sides. ``df`` is not shuffled.
    """
    # Skip collated columns: strings that are equal under a collation may hash differently.
    hash_cols = [
        name
        for name, data_type in df.dtypes
        if name in keys and "collate" not in data_type
    ]
    hash_alias = make_unique_name("_key_hash", df.columns)
    key_hash = F.xxhash64(F.lit(0), *columns(hash_cols))
    n_words = min(n_build_rows // _IDS_PER_WORD + 1, MAX_FILTER_WORDS)
    bloom = BloomFilter(
        scratch, build_df.select(key_hash.alias(hash_alias)), hash_alias, n_words
    )
    hashed_df = df.withColumn(hash_alias, key_hash)
    return bloom.passing(hashed_df).drop(hash_alias), bloom.failing(hashed_df).drop(
        hash_alias
    )
