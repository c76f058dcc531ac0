"""Suffix automaton: the minimal automaton that recognizes every substring of a sequence.

Uses the online construction algorithm from Blumer et al., "The smallest automaton recognizing the
subwords of a text" (1985).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np

from meterhouse.llm import arrays

# n symbols produce at most 2n states (three int32 values each) and 3n arcs (two int32 values each).
MAX_BYTES_PER_SYMBOL = 48


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton in CSR layout: each state's arcs start at ``first_arc[state]``, sorted by symbol."""

    depths: np.ndarray
    links: np.ndarray
    first_arc: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, sequence: Iterable[int]) -> SuffixAutomaton:
        arcs: list[dict[int, int]] = [{}]
        depths, suffix_links, last_state = [0], [-1], 0
        for symbol in sequence:
            state, last_state = last_state, len(arcs)
            arcs.append({})
            depths.append(depths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and symbol not in arcs[state]:
                arcs[state][symbol] = last_state
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = arcs[state][symbol]
            if depths[next_state] == depths[state] + 1:
                suffix_links[last_state] = next_state
                continue
            clone = len(arcs)
            arcs.append(arcs[next_state].copy())
            depths.append(depths[state] + 1)
            suffix_links.append(suffix_links[next_state])
            suffix_links[next_state] = suffix_links[last_state] = clone
            while state >= 0 and arcs[state].get(symbol) == next_state:
                arcs[state][symbol] = clone
                state = suffix_links[state]

        out_degrees = np.fromiter(map(len, arcs), np.int64, len(arcs))
        symbols = np.fromiter(chain.from_iterable(arcs), np.int32)
        targets = np.fromiter(chain.from_iterable(map(dict.values, arcs)), np.int32)
        order = np.lexsort((symbols, arrays.sizes_to_segment_ids(out_degrees)))
        columns = (
            depths,
            suffix_links,
            arrays.sizes_to_offsets(out_degrees),
            symbols[order],
            targets[order],
        )
        return cls(*(np.asarray(column, np.int32) for column in columns))

    def matching_statistics(self, sequence: Iterable[int]) -> np.ndarray:
        """Return the length of the longest indexed substring ending at each position."""
        depths, suffix_links, first_arc, symbols, targets = map(
            memoryview,
            (self.depths, self.links, self.first_arc, self.symbols, self.targets),
        )
        lengths = []
        state = length = 0
        for symbol in sequence:
            while True:
                stop = first_arc[state + 1]
                arc = bisect_left(symbols, symbol, first_arc[state], stop)
                if arc < stop and symbols[arc] == symbol:
                    state, length = targets[arc], length + 1
                    break
                if state == 0:
                    break
                state = suffix_links[state]
                length = depths[state]
            lengths.append(length)
        return np.array(lengths, np.int32)
