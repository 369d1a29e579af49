"""Encode texts as their n-best SentencePiece segmentations, and decode token ids to text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.arrays import to_list_array
from tablemirror.llm.frames import (
    Batches,
    Columns,
    id_and_text,
    map_batches,
    map_chunks,
)
from tablemirror.llm.lattice import Lattice, PieceVocabulary

N_BEST = 3


def encode_n_best(
    docs: DataFrame, model_path: str | Path, n: int = N_BEST
) -> DataFrame:
    """Return up to ``n`` of the most likely segmentations of each full text.

    Each row has ``doc_id``, a one-based ``rank``, the log probability as ``score``, the token
    ``ids``, and ``round_trip``, which is true if they decode to the input. Tie-breaking is
    deterministic. Null or empty text yields one segmentation with no tokens. Duplicate rows and
    null document ids are kept. The model file is read on the driver, so executors do not need it.
    """
    vocabulary = PieceVocabulary(model_path)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        row_indices, ranks, scores, paths = zip(
            *_find_n_best_paths(vocabulary, texts, n), strict=True
        )
        ids = to_list_array(paths, np.int32)
        row_indices = np.array(row_indices)
        round_trip = pc.equal(
            vocabulary.decode(ids), texts.take(row_indices).cast(pa.large_binary())
        )
        return [chunk["doc_id"].take(row_indices), ranks, scores, ids, round_trip]

    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    return map_chunks(id_and_text(docs), encode_chunk, schema)


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` and control tokens decode to an empty string, and invalid UTF-8 is replaced with
    U+FFFD. An id outside the model's vocabulary raises an error.
    """
    vocabulary = PieceVocabulary(model_path)

    def decode_batches(batches: Batches) -> Iterable[Columns]:
        for batch in batches:
            decoded_bytes = vocabulary.decode(batch["ids"]).to_pylist()
            yield [
                batch["doc_id"],
                [text.decode(errors="replace") for text in decoded_bytes],
            ]

    ids = F.coalesce("ids", F.array()).alias("ids")
    input_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_batches(input_df, decode_batches, "doc_id long, text string")


def _find_n_best_paths(
    vocabulary: PieceVocabulary, texts: pa.Array, n: int
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Yield the row index, rank, score and token ids of each text's ``n`` best paths.

    Segments are independent, and duplicates share a lattice. The ``n`` best paths deviate from the
    Viterbi path only in the ``n - 1`` segments with the lowest regret, so only those are searched.
    """
    segments, offsets = vocabulary.segments(texts)
    lattice = Lattice(vocabulary, segments.dictionary)
    segment_ids = segments.indices.to_numpy()
    viterbi_paths = lattice.paths.take(segment_ids)
    ids = viterbi_paths.values.to_numpy()
    id_offsets = viterbi_paths.offsets.to_numpy()
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        row_segment_ids = segment_ids[start:end]
        candidate_positions = start + _argsort_smallest(
            lattice.regrets[row_segment_ids], n - 1
        )
        best_score = lattice.scores[row_segment_ids].sum()
        paths = islice(lattice.search(segment_ids[candidate_positions]), n)
        for rank, (loss, replacements) in enumerate(paths, 1):
            parts, cursor = [], start
            for position, replacement_ids in zip(
                candidate_positions.tolist(), replacements, strict=True
            ):
                parts += [
                    ids[id_offsets[cursor] : id_offsets[position]],
                    replacement_ids,
                ]
                cursor = position + 1
            parts.append(ids[id_offsets[cursor] : id_offsets[end]])
            yield row, rank, best_score - loss, np.concatenate(parts, dtype=np.int32)


def _argsort_smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest values, breaking ties by lowest index."""
    if count >= len(values):
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])
