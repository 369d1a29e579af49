"""Executor-side array helpers for the bytes, words and hashes of a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    for column in other_columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each of the runs that partition ``values``. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.Array:
    """Build an Arrow list array from one NumPy array per row."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. The input must be sorted by it."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[key].to_numpy()))
    )
    for _, slices in groupby(runs, lambda run: run[key][0].as_py()):
        yield pa.concat_batches(list(slices))


class WordBatch:
    """A batch of texts split into words on ASCII whitespace. Nulls are treated as empty texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts.cast(pa.string()).fill_null("")
        # Append a space to each text so that words cannot span two texts.
        self.data, self.byte_bounds = to_byte_buffer(
            pc.binary_join_element_wise(self.texts, "", " ")
        )

    @cached_property
    def in_word(self) -> np.ndarray:
        """A boolean mask of the bytes that belong to a word."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start (inclusive) and end (exclusive) byte offsets of each word."""
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return boundaries[0::2].copy(), boundaries[1::2].copy()

    @cached_property
    def bounds(self) -> np.ndarray:
        """The word offsets that delimit each text."""
        return np.searchsorted(self.spans[0], self.byte_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte chunks."""
        starts, ends = self.spans
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining = end - start
            chunk = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunk + remaining.view(np.uint64) * GOLDEN_RATIO)

        hashes = hash_chunk(starts, ends)
        long_words = np.flatnonzero(ends - starts > 8)
        n_tail_chunks = (ends[long_words] - starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        tail_hashes = hash_chunk(
            starts[word_idx] + 8 * (positions_within_runs(n_tail_chunks) + 1),
            ends[word_idx],
        )
        hashes[long_words] += sum_runs(
            tail_hashes, lengths_to_offsets(n_tail_chunks), np.uint64
        )
        return hashes

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width``-word n-gram hash at each word, and a mask of complete n-grams."""
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(self.bounds[-1])
        ngram_hashes = self.hashes.copy()
        for offset in range(1, width):
            ngram_hashes *= GOLDEN_RATIO
            ngram_hashes[:-offset] += self.hashes[offset:] * (
                remaining[:-offset] > offset
            )
        return mix64(ngram_hashes), remaining >= width
