"""A memory-mappable minimal acyclic finite-state transducer (FST) from words to token ids.

Each id is emitted as soon as it is common to all words with the current prefix. This lets words
share states for common prefixes and for suffixes that emit the same ids. See Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers" (2001).

The file is a flat array of little-endian 32-bit integers: the slot count, the root state, four
tables with one entry per slot (label, target, first output, output count), and the output pool. A
state is an offset into the tables, and its arc for a byte is stored in slot ``state + byte``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from meterhouse.llm import arrays

MAX_WORD_BYTES = 64
_END_OF_WORD = 256

TokenIds = tuple[int, ...]
Arcs = tuple[tuple[int, TokenIds, int], ...]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into the binary lexicon format.

    Words must be at most ``MAX_WORD_BYTES`` bytes long.
    """
    states, root = build_minimal_transducer(entries)
    offsets = _assign_state_offsets(states)
    tables = np.full((4, max(offsets) + _END_OF_WORD + 1), -1, "<i4")
    pool: list[int] = []
    pool_offsets: dict[TokenIds, int] = {}
    for offset, arcs in zip(offsets, states, strict=True):
        for label, ids, target in arcs:
            if ids not in pool_offsets:
                pool_offsets[ids] = len(pool)
                pool += ids
            tables[:, offset + label] = (
                label,
                offsets[target],
                pool_offsets[ids],
                len(ids),
            )
    header = [tables.shape[1], offsets[root]]
    return b"".join(
        np.asarray(part, "<i4").tobytes() for part in (header, tables, pool)
    )


def build_minimal_transducer(
    entries: Mapping[bytes, Sequence[int]],
) -> tuple[list[Arcs], int]:
    """Return each state's (label, ids, target) arcs and the root id. State 0 is the final state."""
    state_ids: dict[Arcs, int] = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, branch in groupby(words, lambda word: word[depth : depth + 1]):
            branch = list(branch)
            output_prefix = commonprefix([tuple(entries[word]) for word in branch])
            target = build_state(branch, depth + 1, len(output_prefix)) if label else 0
            arcs.append(
                (label[0] if label else _END_OF_WORD, output_prefix[n_emitted:], target)
            )
        return state_ids.setdefault(tuple(arcs), len(state_ids))

    root = build_state(sorted(entries), 0, 0)
    return list(state_ids), root


def _assign_state_offsets(states: list[Arcs]) -> list[int]:
    """Assign each state a unique table offset so that no two arcs share a slot."""
    offsets: dict[int, None] = {}
    used_slots: set[int] = set()
    cursor = _END_OF_WORD
    for arcs in states:
        labels = [label for label, _, _ in arcs] or [_END_OF_WORD]
        while cursor in used_slots or cursor - min(labels) in offsets:
            cursor += 1
        offset = cursor - min(labels)
        while offset in offsets or any(
            offset + label in used_slots for label in labels
        ):
            offset += 1
        offsets[offset] = None
        used_slots.update(offset + label for label in labels)
    return list(offsets)


@dataclass(frozen=True)
class Lexicon:
    """A memory-mapped lexicon. Workers on the same host share its pages and need no parsing."""

    root: int
    labels: np.ndarray
    targets: np.ndarray
    first_output: np.ndarray
    n_outputs: np.ndarray
    pool: np.ndarray

    @classmethod
    def open(cls, path: str) -> Lexicon:
        data = np.asarray(np.memmap(path, "<i4", "r"))
        n_slots, root = data[:2].tolist()
        return cls(
            root,
            *data[2 : 2 + 4 * n_slots].reshape(4, n_slots),
            data[2 + 4 * n_slots :],
        )

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Run a vectorised lookup, returning a mask of the words found and their token ids."""
        data, offsets = arrays.get_bytes_and_offsets(words)
        symbols = np.insert(data.astype(np.int32), offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        path = np.full(len(symbols), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.root, np.int32)
        while len(positions):
            current_symbols = symbols[positions]
            slots = states + current_symbols
            has_arc = self.labels[slots] == current_symbols
            path[positions[has_arc]] = slots[has_arc]
            active = np.flatnonzero(has_arc & (current_symbols != _END_OF_WORD))
            positions = positions[active] + 1
            states = self.targets[slots[active]]

        found = path[offsets[1:] - 1] >= 0
        path_lengths = np.diff(offsets)[found]
        slots = path[arrays.concat_ranges(offsets[:-1][found], path_lengths)]
        counts = self.n_outputs[slots]
        ids = self.pool[arrays.concat_ranges(self.first_output[slots], counts)]
        return found, arrays.to_list_array(
            ids, arrays.sizes_to_offsets(counts)[arrays.sizes_to_offsets(path_lengths)]
        )
