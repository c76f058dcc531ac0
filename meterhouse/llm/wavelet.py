"""Wavelet matrix: a sequence stored as bit planes, supporting access, rank and select queries.

See Claude and Navarro, "The Wavelet Matrix" (2012). Each plane holds one bit of every symbol, most
significant first. Symbols are stably partitioned by that bit, zeros first, for the next plane.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_ONE = np.uint64(1)


class BitPlane:
    """A bit vector with vectorized rank and select operations."""

    def __init__(self, words: np.ndarray, length: int) -> None:
        self._words, self.length = words, length

    @cached_property
    def _ones_before(self) -> np.ndarray:
        counts = np.bitwise_count(self._words)
        return np.cumsum(counts, dtype=np.int64) - counts

    @cached_property
    def zeros(self) -> int:
        return self.length - int(np.bitwise_count(self._words).sum())

    def bits(self) -> np.ndarray:
        return _unpack(self._words)[: self.length]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
            == _ONE
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, bit: bool, numbers: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each 0-based n in ``numbers``."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._words)) - self._ones_before
        )
        word_indices = np.searchsorted(word_ranks, numbers, "right") - 1
        running_counts = np.cumsum(
            _unpack(self._words[word_indices]).reshape(-1, 64) == bit,
            axis=1,
            dtype=np.uint8,
        )
        return 64 * word_indices + (
            running_counts <= (numbers - word_ranks[word_indices])[:, None]
        ).sum(axis=1)

    def follow(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``length`` small non-negative integers, backed by packed bit planes."""

    def __init__(self, planes: bytes, length: int) -> None:
        rows = np.frombuffer(planes, "<u8").reshape(-1, _words_per_plane(length))
        self._planes = [BitPlane(words, length) for words in rows]
        self.length = length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at ``positions`` without decoding the whole sequence."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            symbols = symbols << 1 | bits
            positions = plane.follow(bits, positions)
        return symbols

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each position."""
        ends = self._descend(symbol, np.append(0, positions))
        return ends[1:] - ends[0]

    def select(self, symbol: int) -> np.ndarray:
        """Return all positions of ``symbol`` in ascending order."""
        positions = np.arange(*self._descend(symbol, np.array([0, self.length])))
        for shift, plane in enumerate(reversed(self._planes)):
            bit = bool(symbol >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the whole sequence. Faster than calling :meth:`access` on every position."""
        dtype = np.min_scalar_type((1 << len(self._planes)) - 1)
        symbols = np.zeros(self.length, dtype)
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            low_bits = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~bits)] = low_bits[: plane.zeros]
            symbols[np.flatnonzero(bits)] = low_bits[plane.zeros :] | dtype.type(
                1 << shift
            )
        return symbols

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for shift, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            positions = plane.follow(bool(symbol >> shift & 1), positions)
        return positions


def build_planes(symbols: np.ndarray) -> bytes:
    """Build the packed bit planes for a sequence of unsigned integers."""
    planes = []
    for shift in reversed(range(int(symbols.max(initial=1)).bit_length())):
        bits = symbols & (1 << shift) != 0
        planes.append(np.packbits(bits, bitorder="little").tobytes())
        symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
    return b"".join(
        plane.ljust(8 * _words_per_plane(len(symbols)), b"\0") for plane in planes
    )


def _words_per_plane(length: int) -> int:
    """Return the number of 64-bit words per plane, including the one-past-the-end position."""
    return length // 64 + 1


def _unpack(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
