"""N-gram vocabulary: words seen at least three times get a token, and others map to a word shape.

The vocabulary is sharded across the cluster by word hash. A small vocabulary is broadcast to every
task. Otherwise each text chunk looks up its words in the shards, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm import frames
from tablemirror.llm.arrays import WordBatch, lengths_to_offsets, iter_chunks
from tablemirror.llm.frames import Batches, Columns, map_batches, map_chunks
from tablemirror.llm.shards import (
    BLOCK_SCHEMA,
    sum_array_column,
    partition_by_shard,
    encode_block,
    sum_by_key,
    merge_partial_sums,
    unpack,
)
from tablemirror.session import get_shuffle_partitions
from tablemirror.storage import Scratch

# Large chunks produce large blocks, which compress well.
BLOCK_TEXT_BYTES = 4 * 2**20

# A word shape combines the character classes of the first and last bytes with one of three
# length buckets.
_CHAR_CLASSES = (punctuation, ".", ",", ascii_uppercase, digits)
_CHAR_CLASS_IDS = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for char in chars
}
_CHAR_CLASS_BY_BYTE = np.array(
    [_CHAR_CLASS_IDS.get(chr(byte), 0) for byte in range(256)], np.uint8
)
N_WORD_SHAPES = 128
START_TOKEN = N_WORD_SHAPES - 1

_MIN_COUNT = 3
_ENTRY_BYTES = 48


class VocabularyEntries:
    """Vocabulary blocks decoded into a task's memory.

    Each token has a cumulative frequency interval with a start and a width of its count plus one.
    ``values`` has one row for each extra column that a model stores with the tokens.
    """

    def __init__(self, blocks: Iterable[bytes]) -> None:
        columns = map(np.concatenate, zip(*map(unpack, blocks), strict=True))
        self.tokens, keys, self.starts, self.widths, *values = columns
        self._keys = pd.Index(keys)
        self.values = np.array(values)
        self.opening = self._keys.get_loc(START_TOKEN)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each word's entry index, falling back to its shape if it is out of vocabulary."""
        indices = self._keys.get_indexer(keys)
        return np.where(
            indices < 0,
            self._keys.get_indexer(np.arange(N_WORD_SHAPES))[keys % N_WORD_SHAPES],
            indices,
        )


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary. Token ids cover word shapes, then ``START_TOKEN``, then words.

    :param blocks: the :class:`VocabularyEntries` of each shard. Word shapes are in shard 0.
    :param size: the number of tokens. All token ids are less than ``base``.
    :param width: the sum of the tokens' interval widths.
    :param rare_words: the number of distinct words mapped to word shapes during training.
    """

    blocks: DataFrame
    n_shards: int
    size: int
    base: int
    width: int
    rare_words: int

    @cached_property
    def copy(self) -> list[bytes] | None:
        """All blocks collected to the driver, or ``None`` if they are too large to broadcast."""
        if self.size * _ENTRY_BYTES > frames.MAX_BROADCAST_BYTES:
            return None
        return self.blocks.select("block").toArrow()["block"].to_pylist()

    def map_texts(
        self,
        texts_df: DataFrame,
        func: Callable[..., Columns],
        schema: str,
        scratch: Scratch,
    ) -> DataFrame:
        """Apply ``func(entries, entry_indices, n_words, *others)`` to each chunk of ``texts_df``.

        ``entry_indices`` holds the entry index of each word in ``text``. All other columns must be
        integers. The result may read from ``scratch``.
        """
        broadcast_blocks = self.copy

        def map_with_broadcast(batches: Batches) -> Iterable[Columns]:
            entries = VocabularyEntries(broadcast_blocks)
            for keys, *per_text in map(
                _encode_chunk, iter_chunks(batches, "text", BLOCK_TEXT_BYTES)
            ):
                yield func(entries, entries.find(keys), *per_text)

        def map_with_joined_entries(batches: Batches) -> Iterable[Columns]:
            for keys, key_indices, per_text, blocks in _rows(batches):
                entries = VocabularyEntries(blocks)
                entry_indices = entries.find(unpack(keys)[0])[unpack(key_indices)[0]]
                yield func(entries, entry_indices, *unpack(per_text))

        if broadcast_blocks:
            return map_batches(texts_df, map_with_broadcast, schema)
        return map_batches(
            self._chunks_with_entries(texts_df, scratch),
            map_with_joined_entries,
            schema,
        )

    def _chunks_with_entries(self, texts_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Dictionary-encode each chunk's words and join the chunk to its vocabulary entries.

        Each row has the distinct word keys, each word's index into them, the per-text columns,
        and the matching vocabulary blocks.
        """
        n_shards = self.n_shards

        def dictionary_encode(chunk: pa.RecordBatch) -> Columns:
            keys, *per_text = _encode_chunk(chunk)
            key_indices, distinct_keys = pd.factorize(keys, sort=True)
            return [
                [encode_block(distinct_keys)],
                [encode_block(key_indices)],
                [encode_block(*per_text)],
            ]

        def build_requests(batches: Batches) -> Iterable[Columns]:
            for chunk_id, block in _rows(batches):
                keys = np.append(np.arange(N_WORD_SHAPES), unpack(block))
                shards, blocks = partition_by_shard(
                    keys // N_WORD_SHAPES % n_shards, keys
                )
                yield [shards, blocks, [chunk_id] * len(shards)]

        def lookup_entries(batches: Batches) -> Iterable[Columns]:
            columns = []
            for _, block, chunk_id in _rows(batches):
                if chunk_id is None:
                    columns = unpack(block)
                    keys = pd.Index(columns[1])
                elif columns:
                    indices = keys.get_indexer(unpack(block)[0])
                    yield [
                        [chunk_id],
                        [
                            encode_block(
                                *(column[indices[indices >= 0]] for column in columns)
                            )
                        ],
                    ]

        schema = "keys binary, places binary, per_text binary"
        encoded_df = map_chunks(
            texts_df, dictionary_encode, schema, size=BLOCK_TEXT_BYTES
        )
        chunks_df = scratch.save(
            encoded_df.withColumn("chunk", F.monotonically_increasing_id())
        )
        requests_df = map_batches(
            chunks_df.select("chunk", "keys"),
            build_requests,
            f"{BLOCK_SCHEMA}, chunk long",
        )
        combined_df = requests_df.union(
            self.blocks.select("shard", "block", F.lit(None))
        )
        partitioned_df = combined_df.repartitionById(
            n_shards, "shard"
        ).sortWithinPartitions("chunk")
        responses_df = map_batches(
            partitioned_df, lookup_entries, "chunk long, block binary"
        )
        entries_df = responses_df.groupBy("chunk").agg(
            F.collect_list("block").alias("blocks")
        )
        return chunks_df.join(entries_df.hint("merge"), "chunk").drop("chunk")


def build_vocabulary(texts_df: DataFrame, scratch: Scratch) -> Vocabulary:
    """Count the words in ``text`` and assign a token id to each one seen at least three times."""
    n_shards = get_shuffle_partitions(texts_df.sparkSession)

    def count_words(batches: Batches) -> Iterable[Columns]:
        word_batches = (
            WordBatch(chunk["text"])
            for chunk in iter_chunks(batches, "text", BLOCK_TEXT_BYTES)
        )
        if word_counts := merge_partial_sums(
            np.unique(_compute_word_keys(words), return_counts=True)
            for words in word_batches
        ):
            yield partition_by_shard(
                word_counts[0] // N_WORD_SHAPES % n_shards, *word_counts
            )

    def summarize_shard(
        shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterable[Columns]:
        is_rare = counts < _MIN_COUNT
        # Sort frequent words first so they get small token ids, which compress well.
        frequent_indices = np.argsort(-counts, kind="stable")[: (~is_rare).sum()]
        shape_counts = np.bincount(
            keys[is_rare] % N_WORD_SHAPES, counts[is_rare], N_WORD_SHAPES
        ).astype(np.int64)
        widths = counts[frequent_indices] + 1
        row = (
            shard,
            encode_block(widths, keys[frequent_indices]),
            len(frequent_indices),
            widths.sum(),
            is_rare.sum(),
            shape_counts,
        )
        yield [[value] for value in row]

    blocks = map_batches(texts_df.select("text"), count_words, BLOCK_SCHEMA)
    schema = f"{BLOCK_SCHEMA}, words long, width long, rare long, in_shape array<long>"
    summary_df = scratch.save(sum_by_key(blocks, n_shards, summarize_shard, schema))
    shard_ids, *totals = (
        summary_df.select("shard", "words", "width", "rare").toArrow().columns
    )
    n_words, shard_widths, n_rare = (
        np.bincount(shard_ids, column, n_shards).astype(int) for column in totals
    )
    shapes = np.arange(N_WORD_SHAPES)
    shape_widths = sum_array_column(summary_df, "in_shape", N_WORD_SHAPES) + 1
    offsets = shape_widths.sum() + lengths_to_offsets(shard_widths)

    def assign_token_ids(batches: Batches) -> Iterable[Columns]:
        for shard, block in _rows(batches):
            widths, keys = unpack(block)
            tokens = N_WORD_SHAPES + shard + n_shards * np.arange(len(keys))
            columns = [
                tokens,
                keys,
                offsets[shard] + lengths_to_offsets(widths)[:-1],
                widths,
            ]
            if shard == 0:
                shape_columns = [
                    shapes,
                    shapes,
                    lengths_to_offsets(shape_widths)[:-1],
                    shape_widths,
                ]
                columns = np.hstack([shape_columns, columns])
            yield [[shard], [encode_block(*columns)]]

    counts_df = summary_df.select("shard", "block")
    if 0 not in shard_ids.to_pylist():
        empty_block = F.lit(encode_block(shapes[:0], shapes[:0]))
        counts_df = counts_df.union(
            texts_df.sparkSession.range(1).select(F.lit(0), empty_block)
        )
    return Vocabulary(
        scratch.save(map_batches(counts_df, assign_token_ids, BLOCK_SCHEMA)),
        n_shards,
        size=N_WORD_SHAPES + int(n_words.sum()),
        base=N_WORD_SHAPES + n_shards * int(n_words.max()),
        width=int(offsets[-1]),
        rare_words=int(n_rare.sum()),
    )


def get_token_shards(tokens: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the vocabulary shard that stores each token's entry."""
    return np.maximum(tokens - N_WORD_SHAPES, 0) % n_shards


def _rows(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_py() for value in row]


def _encode_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Return the key of each word, followed by each text's word count and remaining columns."""
    words = WordBatch(chunk["text"])
    other_columns = chunk.drop_columns("text").columns
    return [
        _compute_word_keys(words),
        words.counts,
        *(column.to_numpy() for column in other_columns),
    ]


def _compute_word_keys(words: WordBatch) -> np.ndarray:
    """Build each word's key from 41 bits of its hash, with its shape in the low bits.

    Word keys never collide with shape ids.
    """
    starts, ends = words.spans
    class_pairs = (
        _CHAR_CLASS_BY_BYTE[words.data[starts]] * (len(_CHAR_CLASSES) + 1)
        + _CHAR_CLASS_BY_BYTE[words.data[ends - 1]]
    )
    shapes = class_pairs * 3 + np.minimum((ends - starts) // 8, 2)
    return ((words.hashes >> 23).view(np.int64) + 1) * N_WORD_SHAPES + shapes
