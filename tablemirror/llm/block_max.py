"""A block-max inverted index (Ding and Suel, 2011) for exact top-k cosine similarity search."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablemirror.llm.arrays import positions_within_runs, find_run_offsets

BLOCK_ROWS = 64

# Round similarities to this many decimals so floating-point summation order does not affect ties.
_DECIMALS = 9


class TermVector(NamedTuple):
    """A sparse vector of a text's terms with positive, L2-normalized weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Postings sorted by term and row, with each term's maximum weight per block of rows.

    The maxima give an upper bound on a query's similarity to any row in a block. Blocks are scored
    in descending order of upper bound until no remaining block can improve the top-k results.
    """

    def __init__(
        self, vectors: Sequence[TermVector], block_rows: int = BLOCK_ROWS
    ) -> None:
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        rows = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        order = np.argsort(terms, kind="stable")
        self._rows = rows[order]
        self._weights = weights[order]

        # Build one posting list per (term, block) pair.
        n_blocks = len(vectors) // block_rows + 1
        list_keys = terms[order] * n_blocks + self._rows // block_rows
        self._list_bounds = find_run_offsets(list_keys)
        self._list_terms, self._list_blocks = np.divmod(
            list_keys[self._list_bounds[:-1]], n_blocks
        )
        self._list_maxima = np.maximum.reduceat(self._weights, self._list_bounds[:-1])

    def nearest(self, query: TermVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows sharing a term with ``query``, and their cosine similarities.

        Ties are broken by lowest row index.
        """
        starts, ends = (
            np.searchsorted(self._list_terms, query.terms + n) for n in (0, 1)
        )
        list_ids = _concat_ranges(starts, ends)
        query_weights = np.repeat(query.weights, ends - starts)
        blocks = self._list_blocks[list_ids]
        upper_bounds = np.bincount(
            blocks, query_weights * self._list_maxima[list_ids]
        ).round(_DECIMALS)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_rows, batch_scores = self._score(
                list_ids[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
            batch_size *= 4
        return rows, scores

    def _score(
        self, list_ids: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._list_bounds[list_ids]
        ends = self._list_bounds[list_ids + 1]
        postings = _concat_ranges(starts, ends)
        products = np.repeat(query_weights, ends - starts) * self._weights[postings]
        scores = np.bincount(self._rows[postings], products)
        rows = np.flatnonzero(scores)
        return rows, scores[rows].round(_DECIMALS)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.repeat(starts, ends - starts) + positions_within_runs(ends - starts)
