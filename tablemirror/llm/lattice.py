"""A lattice of all possible tokenizations of a text under a SentencePiece vocabulary."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tablemirror.llm.arrays import to_binary_array, to_byte_buffer

SPACE_MARKER = "▁"

# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = 0xFF
_BYTE_PENALTY = 10.0


class PieceVocabulary:
    """Piece bytes, scores and a lookup trie for a SentencePiece model with byte fallback.

    Unigram models store log probabilities. BPE models store only ranks, which are converted to
    log probabilities using Zipf's law. Texts are not normalized, so decoding is lossless.
    """

    def __init__(self, model_path: str | Path) -> None:
        model = SentencePieceProcessor(model_file=str(model_path))
        ids = list(range(len(model)))
        pieces = model.id_to_piece(ids)
        byte_to_id = {int(pieces[n][3:5], 16): n for n in ids if model.is_byte(n)}
        if len(byte_to_id) != 256:
            raise ValueError(
                f"{model_path} cannot spell every text: it has no byte pieces"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.logical_or.reduce([check(ids) for check in special_checks])
        )
        normal_surfaces = {
            n: pieces[n].replace(SPACE_MARKER, " ").encode()
            for n in normal_ids.tolist()
        }
        surfaces = normal_surfaces | {
            n: bytes([byte]) for byte, n in byte_to_id.items()
        }
        self.surfaces = pa.array([surfaces.get(n, b"") for n in ids], pa.large_binary())
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)

        log_probs = _quantize_log_probs(np.array(model.get_score(normal_ids.tolist())))
        # Append a score for the sentinel ID -1, which marks a missing piece in the lattice.
        self.scores = np.append(
            np.full(len(ids), log_probs.min() - _BYTE_PENALTY), -np.inf
        )
        self.scores[normal_ids] = log_probs

        self.joined = np.zeros((256, 256), bool)
        children, piece_by_node = {}, {}
        for piece_id, surface in normal_surfaces.items():
            node = 0
            for byte in surface:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            piece_by_node[node] = piece_id
            for pair in pairwise(surface):
                self.joined[pair] = True
        self.trie = pd.Index(list(children))
        self.piece_at_node = np.full(len(children) + 1, -1, np.int32)
        self.piece_at_node[list(piece_by_node)] = list(piece_by_node.values())

    def segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries no piece can span, returning segments and per-text offsets.

        Non-empty texts get a leading space so the first word is tokenized like any other.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = to_byte_buffer(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, text_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece IDs to bytes and strip the leading space."""
        data, piece_offsets = to_byte_buffer(
            self.surfaces.take(ids.flatten()).fill_null(b"")
        )
        offsets = ids.offsets.to_numpy()
        decoded = to_binary_array(data, piece_offsets[offsets - offsets[0]])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )


def _quantize_log_probs(scores: np.ndarray) -> np.ndarray:
    if (scores == np.rint(scores)).all():
        ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable") + 1
        scores = -np.log(ranks * np.sum(1 / ranks))
    # Multiples of 2**-16 sum without rounding error, so equivalent paths tie exactly.
    return np.rint(scores * 2**16) / 2**16


class Lattice:
    """Lattices for a batch of segments, scored in a single vectorized forward Viterbi pass.

    A node is a position between bytes. ``_ending[node, k]`` is the piece of ``k + 1`` bytes ending
    at that node, and ``_best[node]`` is the best path score from the start of its segment.
    """

    def __init__(self, vocabulary: PieceVocabulary, segments: pa.Array) -> None:
        segment_bytes, offsets = to_byte_buffer(segments)
        data = np.insert(segment_bytes, offsets[1:], _SEPARATOR)
        self._starts = offsets[:-1] + np.arange(len(segments))
        self._ends = self._starts + np.diff(offsets)
        self._scores = vocabulary.scores
        self._ending = _match_pieces(vocabulary, data)
        self._best = np.zeros(len(data))
        last_piece_length = np.zeros(len(data), np.int64)

        active = np.arange(len(segments))
        for depth in range(1, np.diff(offsets).max(initial=0) + 1):
            active = active[self._starts[active] + depth <= self._ends[active]]
            nodes = self._starts[active] + depth
            candidate_scores = self._options(nodes, min(depth, self._ending.shape[1]))
            best_edges = candidate_scores.argmax(axis=1)
            self._best[nodes] = candidate_scores[np.arange(len(nodes)), best_edges]
            last_piece_length[nodes] = best_edges + 1

        on_path = np.zeros(len(data), bool)
        nodes = self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - last_piece_length[nodes]
            nodes = nodes[last_piece_length[nodes] > 0]
        path = np.flatnonzero(on_path)
        path_offsets = np.searchsorted(path, np.append(self._starts, len(data)))
        alternative_scores = self._options(path, self._ending.shape[1])
        path_edges = last_piece_length[path] - 1
        alternative_scores[np.arange(len(path)), path_edges] = -np.inf

        #: Each segment's best score, best path's piece IDs, and margin over the second-best path.
        self.scores = self._best[self._ends]
        self.paths = pa.ListArray.from_arrays(
            path_offsets, self._ending[path, path_edges]
        )
        self.regrets = np.minimum.reduceat(
            self._best[path] - alternative_scores.max(axis=1), path_offsets[:-1]
        )

    def search(
        self, segment_ids: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through the concatenated segments, best first, using backward A* search.

        Each result holds the score gap to the best path and the piece IDs per segment. The forward
        scores are an exact heuristic, so every expanded hypothesis leads to a result.
        """
        best_score = self._best.item
        piece_score = self._scores.item
        lifo_counter = count(0, -1)
        starts = self._starts[segment_ids].tolist()
        ends = self._ends[segment_ids].tolist()
        heap = [(0.0, next(lifo_counter), len(ends) - 1, ends[-1] if ends else 0, None)]
        while heap:
            loss, _, segment_index, node, suffix = heapq.heappop(heap)
            if segment_index < 0:
                ids = [[] for _ in segment_ids]
                while suffix:
                    segment_index, piece_id, suffix = suffix
                    ids[segment_index].append(piece_id)
                yield loss, ids
                continue
            for prev_node, piece_id in zip(
                count(node - 1, -1), self._ending[node].tolist()
            ):
                if piece_id >= 0:
                    total_loss = (
                        loss
                        + best_score(node)
                        - best_score(prev_node)
                        - piece_score(piece_id)
                    )
                    position = (
                        (segment_index, prev_node)
                        if prev_node > starts[segment_index]
                        else (segment_index - 1, ends[segment_index - 1])
                    )
                    new_suffix = (segment_index, piece_id, suffix)
                    heapq.heappush(
                        heap, (total_loss, next(lifo_counter), *position, new_suffix)
                    )

    def _options(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best path score to each node for every possible length of the last piece."""
        prefix_scores = self._best.take(
            nodes[:, None] - np.arange(1, max_length + 1), mode="clip"
        )
        return prefix_scores + self._scores.take(self._ending[nodes, :max_length])


def _match_pieces(vocabulary: PieceVocabulary, data: np.ndarray) -> np.ndarray:
    """Traverse the trie from all characters at once, indexing matches by end offset and length."""
    is_first_byte = (data & 0xC0) != 0x80
    ends = char_starts = np.flatnonzero(is_first_byte)
    nodes, matches = np.zeros(len(ends), np.int64), []
    while len(ends):
        nodes = vocabulary.trie.get_indexer(nodes * 256 + data[ends]) + 1
        active = np.flatnonzero(nodes)
        ends, nodes = ends[active] + 1, nodes[active]
        matches.append((ends, vocabulary.piece_at_node[nodes]))
    pieces_by_end = np.full((len(data) + 1, max(len(matches) - 1, 4)), -1, np.int32)
    for length_index, (ends, piece_ids) in enumerate(matches[:-1]):
        pieces_by_end[ends, length_index] = piece_ids

    # Use byte fallback for characters that are not in the vocabulary.
    widths = np.diff(char_starts, append=len(data))
    fallback_positions = np.flatnonzero(
        np.repeat(pieces_by_end[char_starts + widths, widths - 1] < 0, widths)
    )
    pieces_by_end[fallback_positions + 1, 0] = vocabulary.byte_ids[
        data[fallback_positions]
    ]
    return pieces_by_end
