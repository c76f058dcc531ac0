"""Build word shingle sets and compute their pairwise intersection and union sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm import arrays
from meterhouse.llm.words import Words

_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``length``-word shingles, ASCII-lowercased.

    A shorter text yields one shingle, and a text with no words yields none. The high bits of each
    hash encode the shingle's size so that long shingles, which tend to be rare, sort first.
    """
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text hashes as a single shingle.
    padded_offsets = words.bounds + np.arange(len(words.bounds)) * length
    positions = arrays.concat_ranges(padded_offsets[:-1], words.sizes)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    byte_lengths = np.zeros(padded_offsets[-1] + length, np.int64)
    hashes[positions] = words.hashes()
    byte_lengths[positions] = pc.binary_length(words.vocabulary).to_numpy()[words.codes]

    byte_offsets = arrays.sizes_to_offsets(byte_lengths)
    size_prefix = 63 - np.minimum(
        (byte_offsets[length:] - byte_offsets[:-length])[:-1] // 2, 63
    )
    ngram_hashes = (arrays.hash_ngrams(hashes, length) >> np.uint64(7)).view(
        np.int64
    ) | size_prefix << 57
    counts = np.maximum(words.sizes - length + 1, words.sizes > 0)
    sorted_hashes = (
        np.sort(ngram_hashes[start : start + n])
        for start, n in zip(padded_offsets[:-1], counts, strict=True)
    )
    return [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_hashes]


def sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return arrays.to_list_array(
        np.concatenate(sets),
        arrays.sizes_to_offsets([len(shingles) for shingles in sets]),
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    sizes = np.concatenate([side.value_lengths().to_numpy() for side in (left, right)])
    codes = encoded.indices.to_numpy()
    rows = arrays.sizes_to_segment_ids(sizes)
    present_by_side = np.zeros((2, len(encoded.dictionary)), bool)
    present_by_side[(rows >= len(left)).astype(np.intp), codes] = True
    in_both = present_by_side.all(axis=0)
    rows = rows[in_both[codes]]
    columns = (np.cumsum(in_both) - 1)[codes[in_both[codes]]]

    # Multiply the two incidence matrices one chunk of columns at a time.
    chunk_width = max(1, min(int(in_both.sum()), _MAX_MATRIX_CELLS // len(sizes)))
    order = np.argsort(columns // chunk_width, kind="stable")
    chunk_starts = np.flatnonzero(arrays.run_start_mask(columns[order] // chunk_width))
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start, stop in pairwise([*chunk_starts, len(order)]):
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[rows[order[start:stop]], columns[order[start:stop]] % chunk_width] = 1
        intersections += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return intersections


def intersection_and_union_sizes(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    intersections = intersection_sizes(left, right)
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in (left, right)]
    return intersections, np.add.outer(*sizes) - intersections
