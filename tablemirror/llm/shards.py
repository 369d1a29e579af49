"""Shuffle integer columns as compressed blocks.

A corpus has about one n-gram per six bytes of text, so one Spark row per n-gram would be several
times the size of the text. Instead, each task packs its entries into one block per shard.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import find_run_offsets, sum_runs
from tablemirror.llm.frames import Batches, Columns, map_batches

BLOCK_SCHEMA = "shard int, block binary"

_HEADER_FORMAT = "<IB"
_MIN_PENDING = 500_000


def encode_block(first_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress equal-length columns into one block.

    ``first_column`` is delta-encoded, so it compresses best when sorted in ascending order.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    byte_widths = []
    parts = []
    for column in (np.diff(first_column, prepend=0), *other_columns):
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        byte_widths.append((int(values.max(initial=0)).bit_length() + 7) // 8)
        # Compress one byte plane at a time, since bytes at the same position tend to be similar.
        for byte_index in range(byte_widths[-1]):
            parts.append(
                compressor.compress(values.view(np.uint8)[byte_index::8].tobytes())
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    header = struct.pack(_HEADER_FORMAT, len(first_column), len(byte_widths)) + bytes(
        byte_widths
    )
    return b"".join([header, *parts, compressor.flush()])


def unpack(block: bytes) -> list[np.ndarray]:
    """Decode a block into 64-bit integer columns."""
    n_rows, n_columns = struct.unpack_from(_HEADER_FORMAT, block)
    body = memoryview(block)[struct.calcsize(_HEADER_FORMAT) :]
    data = zstandard.ZstdDecompressor().decompressobj().decompress(body[n_columns:])
    byte_planes = iter(
        np.frombuffer(data, np.uint8).reshape(sum(body[:n_columns]), n_rows)
    )
    columns = np.zeros((n_columns, n_rows), "<i8")
    for column, byte_width in zip(columns, body[:n_columns], strict=True):
        for byte_index in range(byte_width):
            column.view(np.uint8)[byte_index::8] = next(byte_planes)
    return [np.cumsum(columns[0]), *columns[1:]]


def partition_by_shard(shards: np.ndarray, *columns: np.ndarray) -> Columns:
    """Partition entries into one ``BLOCK_SCHEMA`` row per shard, preserving their order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    partitions = [
        order[start:end] for start, end in pairwise(find_run_offsets(shards[order]))
    ]
    blocks = [
        encode_block(*(column[indices] for column in columns)) for indices in partitions
    ]
    return [[int(shards[indices[0]]) for indices in partitions], blocks]


def merge_partial_sums(
    partials: Iterable[Sequence[np.ndarray]], n_keys: int = 1
) -> list[np.ndarray]:
    """Group by the first ``n_keys`` columns and sum the rest, returning columns sorted by key.

    Partial sums are merged incrementally, so memory scales with the number of distinct keys.
    Returns an empty list if ``partials`` is empty.
    """

    def merge(pending: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
        columns = list(map(np.concatenate, zip(*pending, strict=True)))
        keys, values = columns[:n_keys], columns[n_keys:]
        order = np.lexsort(keys[::-1])
        offsets = find_run_offsets(*(column[order] for column in keys))
        distinct_keys = [column[order[offsets[:-1]]] for column in keys]
        return [
            *distinct_keys,
            *(sum_runs(column[order], offsets) for column in values),
        ]

    pending, n_pending_rows = [], 0
    for partial in partials:
        pending.append(partial)
        n_pending_rows += len(partial[0])
        if n_pending_rows > max(_MIN_PENDING, len(pending[0][0])):
            pending, n_pending_rows = [merge(pending)], 0
    return merge(pending) if pending else []


def sum_by_key(
    blocks_df: DataFrame,
    n_shards: int,
    finalize: Callable[..., Iterable[Columns]],
    schema: str,
    n_keys: int = 1,
) -> DataFrame:
    """Sum each shard's blocks by key in one task, then apply ``finalize(shard, *keys, *sums)``."""

    def aggregate_shard(batches: Batches) -> Iterable[Columns]:
        shards = set()

        def iter_partials() -> Iterable[list[np.ndarray]]:
            for batch in batches:
                shards.update(batch["shard"].to_pylist())
                yield from (unpack(block.as_py()) for block in batch["block"])

        if columns := merge_partial_sums(iter_partials(), n_keys):
            [shard] = shards
            yield from finalize(shard, *columns)

    return map_batches(
        blocks_df.repartitionById(n_shards, "shard"), aggregate_shard, schema
    )


def sum_array_column(df: DataFrame, column_name: str, length: int) -> np.ndarray:
    """Return the element-wise sum of an array column."""
    sums = df.select(F.posexplode(column_name)).groupBy("pos").sum("col").toArrow()
    return np.bincount(*(column.to_numpy() for column in sums.columns), length).astype(
        np.int64
    )
