"""DataFrame helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemirror.llm.arrays import iter_chunks
from tablemirror.operators.bloom import CAPACITY, BloomFilter
from tablemirror.operators.joins import JoinType, lookup_join, salted_join
from tablemirror.storage import Scratch

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

CHUNK_BYTES = 2**20
MAX_BROADCAST_BYTES = 32 * 2**20


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null reads as empty."""
    return F.coalesce(name, F.lit("")).alias(name)


def id_and_text(docs: DataFrame, *others: Column | str) -> DataFrame:
    """``doc_id``, ``text`` with null as empty, and ``others``."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *others)


def deterministic_uniform(*values: Column | str) -> Column:
    """A number in [0, 1) that looks random but is the same in every attempt of a task."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists of columns."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to whole rows with about ``size`` bytes of ``column`` at a time.

    A task's memory so depends on ``size`` and on the longest value, not on its partition.
    """

    def run(batches: Batches) -> Iterable[Columns]:
        return map(work, iter_chunks(batches, column, size))

    run.__name__ = work.__name__
    return map_batches(rows, run, ddl)


class Lookup:
    """The narrow side of joins with the texts, saved and measured.

    Up to ``MAX_BROADCAST_BYTES`` it is broadcast and the texts stay where they are. A larger one
    is joined by a shuffle in which hot keys are salted, with the same result.
    """

    def __init__(
        self, scratch: Scratch, rows: DataFrame, row_bytes: Column | None = None
    ) -> None:
        row_bytes = F.lit(8 * len(rows.columns)) if row_bytes is None else row_bytes
        self._scratch = scratch
        self.rows, measured = scratch.save_measured(
            rows, size=F.sum(row_bytes), count=F.count("*")
        )
        self.size = measured["size"] or 0
        self._count = measured["count"]

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: JoinType = "left",
        *,
        nulls_match: bool = False,
    ) -> DataFrame:
        """``rows`` joined to this table on ``keys``."""
        if self.size <= MAX_BROADCAST_BYTES:
            return lookup_join(
                rows, F.broadcast(self.rows), keys, how, nulls_match=nulls_match
            )
        return salted_join(rows, self.rows, keys, how, nulls_match=nulls_match)

    def sift(
        self, rows: DataFrame, key: str, how: Literal["inner", "semi", "anti"]
    ) -> DataFrame:
        """A :meth:`join` on an integer id, for rows so wide that few of them should move.

        If this table cannot be broadcast, a Bloom filter of its ids is, and only the rows that
        pass it are shuffled. An anti join reads ``rows`` a second time for the others.
        """
        if self.size <= MAX_BROADCAST_BYTES or self._count > CAPACITY:
            return self.join(rows, [key], how)
        bloom = BloomFilter(self._scratch, self.rows, key)
        joined = self.join(bloom.passing(rows), [key], how)
        return joined.union(bloom.failing(rows)) if how == "anti" else joined

    def select(self, rows: DataFrame, key: str) -> DataFrame:
        """An inner join that is to be read several times. If it takes a shuffle, it is saved."""
        joined = self.sift(rows, key, "inner")
        return (
            joined if self.size <= MAX_BROADCAST_BYTES else self._scratch.save(joined)
        )


def filter_by_doc_ids(
    scratch: Scratch,
    docs: DataFrame,
    listed: DataFrame,
    how: Literal["semi", "anti"] = "semi",
) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``listed``; with ``how="anti"`` the others."""
    return Lookup(scratch, listed.select("doc_id").distinct()).sift(docs, "doc_id", how)
