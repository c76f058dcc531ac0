"""Subword lattices for computing a word's marginal probability over all segmentations.

Pieces are byte strings, and each word is prefixed with a space. Every single byte is also a piece,
so every word has a nonzero probability. Lattice traversal is vectorised over a batch of words and
runs in log space.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from meterhouse.llm import arrays

# Piece id of the end-of-text token, which is represented by the empty word.
END_PIECE = 0
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """Unigram subword model: a trie of pieces and their natural-log probabilities."""

    pieces: list[bytes]
    log_weights: np.ndarray
    arcs: arrays.IntegerMap
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> PieceModel:
        """Build a model from positive piece weights.

        Missing end-of-text and single-byte pieces default to the minimum weight.
        """
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        weights = dict.fromkeys(required_pieces, min(weights.values())) | weights
        arcs: dict[int, int] = {}
        piece_at = [END_PIECE]
        for piece_id, piece in enumerate(weights):
            node = 0
            for byte in piece:
                node = arcs.setdefault(node << 8 | byte, len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = piece_id
        probs = np.array(list(weights.values())) / sum(weights.values())
        return cls(
            list(weights), np.log(probs), arrays.IntegerMap(arcs), np.int32(piece_at)
        )

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load pieces and weights from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are only ranks, so they are
        converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, np.exp(scores).tolist(), strict=True)))

    def adapted(self, counts: np.ndarray, prior_pieces: float) -> PieceModel:
        """Return a copy with weights re-estimated from ``counts``.

        This model acts as a prior worth ``prior_pieces`` pseudo-counts.
        """
        smoothed_counts = counts + prior_pieces * np.exp(self.log_weights)
        return replace(
            self, log_weights=np.log(smoothed_counts / smoothed_counts.sum())
        )


class Lattices:
    """Segmentation lattices for a batch of words. Nodes are byte boundaries; edges are pieces."""

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data, offsets = arrays.get_bytes_and_offsets(words)
        self._model = model
        self._is_end = np.diff(offsets) == 0
        # Each word needs two extra nodes: one for the leading space and one after the last byte.
        self._sizes = np.diff(offsets) + 2
        node_offsets = arrays.sizes_to_offsets(self._sizes)
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1
        symbols = np.full(node_offsets[-1], -1, np.int16)
        symbols[self._first[~self._is_end]] = ord(" ")
        symbols[arrays.concat_ranges(self._first + 1, self._sizes - 2)] = data

        end_indices = np.flatnonzero(self._is_end)
        edges = [
            (
                self._first[end_indices],
                self._last[end_indices],
                np.full(len(end_indices), END_PIECE),
            )
        ]
        starts, length = np.flatnonzero(symbols >= 0), 0
        states = np.zeros(len(starts), np.int64)
        while len(starts):
            states = model.arcs.get(states << 8 | symbols[starts + length]).astype(
                np.int64
            )
            starts = starts[states >= 0]
            states = states[states >= 0]
            length = length + 1
            matched = np.flatnonzero(model.piece_at[states] >= 0)
            edges.append(
                (
                    starts[matched],
                    starts[matched] + length,
                    model.piece_at[states[matched]],
                )
            )
            active = np.flatnonzero(symbols[starts + length] >= 0)
            starts, states = starts[active], states[active]
        self._tails, self._heads, self._pieces = (
            np.concatenate(column, dtype=np.int32)
            for column in zip(*edges, strict=True)
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._forward()[self._last]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``word_counts``."""
        forward = self._forward()
        distance_to_end = np.repeat(self._last, self._sizes) - np.arange(len(forward))
        backward = self._sweep(self._heads, self._tails, distance_to_end)
        weights = self._model.log_weights[self._pieces]
        edge_log_probs = forward[self._tails] + weights + backward[self._heads]
        word_ids = arrays.sizes_to_segment_ids(self._sizes)[self._tails]
        edge_counts = (
            np.exp(edge_log_probs - forward[self._last][word_ids])
            * word_counts[word_ids]
        )
        return np.bincount(self._pieces, edge_counts, len(self._model.pieces))

    def _forward(self) -> np.ndarray:
        distance_from_start = arrays.concat_ranges(
            np.zeros_like(self._sizes), self._sizes
        )
        return self._sweep(self._tails, self._heads, distance_from_start)

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, levels: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of all paths from level 0 to each node."""
        log_totals = np.where(levels == 0, 0.0, -np.inf)
        levels = levels.astype(np.min_scalar_type(levels.max(initial=0)))[targets]
        order = np.argsort(levels, kind="stable")
        for edges in np.split(
            order, np.flatnonzero(arrays.run_start_mask(levels[order]))[1:]
        ):
            path_scores = (
                log_totals[sources[edges]]
                + self._model.log_weights[self._pieces[edges]]
            )
            np.logaddexp.at(log_totals, targets[edges], path_scores)
        return log_totals
