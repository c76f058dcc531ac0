"""Split text into words on ASCII whitespace, in Spark SQL and in Arrow batches."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterhouse.llm import arrays


def split_words(text: Column | str, pattern: str = r"\S+") -> Column:
    """Extract all matches of ``pattern``, or none for null text. Java whitespace is ASCII-only."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        return cls.of(
            words.filter(is_nonempty),
            arrays.sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return arrays.sizes_to_segment_ids(self.sizes)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.codes))

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word that is stable across batches."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )

    def hashes(self) -> np.ndarray:
        return self.distinct_hashes()[self.codes]
