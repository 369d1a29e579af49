"""Text quality metrics. Each takes a batch of texts and returns one count per text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tablemirror.llm.arrays import WordBatch, sum_runs

TextMetric = Callable[[WordBatch], np.ndarray]

SYMBOLS = b"#*$%&|<>"


def n_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text."""
    return words.counts


def word_chars(words: WordBatch) -> np.ndarray:
    """Count the Unicode code points within words."""
    is_first_byte = (words.data & 0xC0) != 0x80
    return sum_runs(words.in_word & is_first_byte, words.byte_bounds)


def n_symbols(words: WordBatch) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    return sum_runs(is_symbol, words.byte_bounds)


def n_capitals(words: WordBatch) -> np.ndarray:
    """Count uppercase ASCII letters."""
    return sum_runs(
        (words.data >= ord("A")) & (words.data <= ord("Z")), words.byte_bounds
    )


def n_digits(words: WordBatch) -> np.ndarray:
    """Count ASCII digits."""
    return sum_runs(
        (words.data >= ord("0")) & (words.data <= ord("9")), words.byte_bounds
    )


def n_lines(words: WordBatch) -> np.ndarray:
    """Count non-blank lines."""
    return np.array([len(lines) for lines in _iter_nonblank_lines(words)], np.int64)


def n_dup_lines(words: WordBatch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in _iter_nonblank_lines(words)],
        np.int64,
    )


def n_repeat_words(words: WordBatch) -> np.ndarray:
    """Count words covered by a trigram repeated within the text, including its first occurrence."""
    trigram_hashes, is_complete = words.window_hashes(3)
    trigram_hashes += np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    trigram_starts = np.flatnonzero(is_complete)
    dup_starts = trigram_starts[
        pd.Index(trigram_hashes[trigram_starts]).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(trigram_hashes), bool)
    is_covered[dup_starts] = is_covered[dup_starts + 1] = is_covered[dup_starts + 2] = (
        True
    )
    return sum_runs(is_covered, words.bounds)


def _iter_nonblank_lines(words: WordBatch) -> Iterator[list[bytes]]:
    for text in words.texts.cast(pa.binary()).to_pylist():
        yield [line for line in text.split(b"\n") if line.strip()]


class Measured:
    """Metrics for a batch of texts, computed and cached on first access: ``metrics[n_words]``."""

    def __init__(
        self, texts: pa.Array, cache: dict[TextMetric, np.ndarray] | None = None
    ) -> None:
        self._words = WordBatch(texts)
        self._known = cache or {}

    def __getitem__(self, metric: TextMetric) -> np.ndarray:
        if metric not in self._known:
            self._known[metric] = metric(self._words)
        return self._known[metric]

    def __len__(self) -> int:
        return len(self._words.texts)

    def only(self, mask: np.ndarray) -> Measured:
        """Return a new batch filtered by ``mask``, preserving cached metrics."""
        cache = {metric: values[mask] for metric, values in self._known.items()}
        return Measured(self._words.texts.filter(mask), cache)
