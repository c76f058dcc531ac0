"""Exact byte-pair encoding (BPE): merge the lowest-rank pair first, breaking ties left to right."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np
import pyarrow as pa

from meterhouse.llm import arrays
from meterhouse.llm.byte_level import Vocabulary

# Vectorised merging is quadratic in piece length, so longer pieces use a heap.
_LONG_PIECE_THRESHOLD = 96


class BpeMerger:
    """Encodes pieces of text as token ids by applying a vocabulary's BPE merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        self._base = len(vocabulary.tokens)
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        left, right, self._results = (
            np.array(vocabulary.merges, np.int32).reshape(-1, 3).T
        )
        self._pairs = left.astype(np.int64) * self._base + right
        self._ranks = arrays.IntegerMap(
            {key: rank for rank, key in enumerate(self._pairs.tolist())}
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each non-empty piece."""
        data, offsets = arrays.get_bytes_and_offsets(pieces)
        # A merged token is stored at its first byte's position; its other positions are set to -1.
        tokens = self._byte_ids[data]
        sizes = np.diff(offsets)
        is_short = sizes <= _LONG_PIECE_THRESHOLD
        self._merge_in_step(tokens, offsets[:-1][is_short], sizes[is_short])
        for start, size in zip(offsets[:-1][~is_short], sizes[~is_short], strict=True):
            tokens[start : start + size] = self._merge_by_heap(
                tokens[start : start + size].tolist()
            )
        is_token = tokens >= 0
        return arrays.to_list_array(
            tokens[is_token], arrays.sizes_to_offsets(is_token)[offsets]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return merge ranks as unsigned integers so that pairs with no merge rule sort last."""
        return self._ranks.get(left.astype(np.int64) * self._base + right).view(
            np.uint32
        )

    def _merge_in_step(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges in place, vectorised over pieces of equal width (one column per piece).

        Each merge shortens a piece by one token, moving it into the batch for the next width.
        """
        positions = np.zeros((0, 0), np.int32)
        ranks = np.zeros((0, 0), np.uint32)
        for width in range(sizes.max(initial=0), 1, -1):
            new_positions = (np.arange(width)[:, None] + starts[sizes == width]).astype(
                np.int32
            )
            new_ranks = self._rank(
                tokens[new_positions[:-1]].ravel(), tokens[new_positions[1:]].ravel()
            )
            positions = np.hstack([positions.reshape(width, -1), new_positions])
            ranks = np.hstack(
                [ranks.reshape(width - 1, -1), new_ranks.reshape(width - 1, -1)]
            )

            min_ranks = ranks.min(axis=0)
            active = np.flatnonzero(min_ranks < len(self._results))
            positions = positions.take(active, axis=1)
            ranks = ranks.take(active, axis=1)
            merge_rows = ranks.argmin(axis=0)
            merge_cols = np.arange(len(active))
            tokens[positions[merge_rows, merge_cols]] = self._results[min_ranks[active]]
            tokens[positions[merge_rows + 1, merge_cols]] = -1

            is_unshifted = np.arange(width - 1)[:, None] <= merge_rows
            positions = np.where(is_unshifted, positions[:-1], positions[1:])
            ranks = np.where(is_unshifted[1:], ranks[:-1], ranks[1:])
            for pair_rows in (merge_rows - 1, merge_rows):
                cols = np.flatnonzero((pair_rows >= 0) & (pair_rows < width - 2))
                rows = pair_rows[cols]
                ranks[rows, cols] = self._rank(
                    tokens[positions[rows, cols]], tokens[positions[rows + 1, cols]]
                )

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(key, self._base): rank
            for rank, key in enumerate(self._pairs.tolist())
        }

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        size = len(tokens)
        get_rank = self._rank_of_pair.get
        tokens.append(-1)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap: list[tuple[int, int]] = []

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (rank := get_rank((tokens[pos], tokens[next_pos[pos]]))) is not None
            ):
                heapq.heappush(heap, (rank, pos))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = int(self._results[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:-1]
