"""Repetition quality filters based on the fraction of text in duplicate n-grams and lines.

N-grams are identified by a rolling hash extended one word at a time. An n-gram can repeat only if
its first n - 1 words do, so each pass checks only the positions that repeated in the previous pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays, tasks
from meterhouse.llm.words import Words

# Thresholds by n-gram length from Rae et al., "Scaling Language Models" (2021): the maximum fraction
# of characters in the most frequent n-gram, and in all n-grams that duplicate an earlier one.
TOP_GRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the base rules (word count, repeated windows) and the repetition ratios."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    symbols: str = "#*$%&|<>"
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    top_gram_limits: Mapping[int, float] = field(default_factory=TOP_GRAM_LIMITS.copy)
    duplicate_gram_limits: Mapping[int, float] = field(
        default_factory=DUPLICATE_GRAM_LIMITS.copy
    )

    def limits(self) -> dict[str, float]:
        """Return the threshold for each repetition ratio, keyed by column name."""
        return {
            "dup_line_share": self.max_dup_line_share,
            "dup_line_char_share": self.max_dup_line_char_share,
            **{
                f"top_{n}gram_share": limit for n, limit in self.top_gram_limits.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.duplicate_gram_limits.items()
            },
        }


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and a ``kept`` flag for each document, without a shuffle.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in repeated windows, including the first occurrence.
    * ``base_failed``: the document has too few words, or too many in repeated windows.
    * ``dup_<n>gram_share``: the fraction of word characters in n-grams that repeat an earlier one.
      ``top_<n>gram_share`` counts only the n-gram whose repeats total the most characters.
    * ``broken_rules``: the ratios that exceed their threshold. A ratio equal to it passes.

    A document with no words scores zero on every metric and fails the base rules.
    """
    limits = rules.limits()
    schema_fields = [f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS)] + [
        f"{name} double" for name in limits
    ]
    metrics = tasks.map_slices(
        tasks.documents(docs).drop("version"),
        partial(_compute_metrics, rules=rules),
        ", ".join(schema_fields),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    violations = F.array_compact(
        F.array(*(F.when(F.col(name) > limit, name) for name, limit in limits.items()))
    )
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
        F.array_join(violations, ",").alias("broken_rules"),
        *limits,
    )


def _compute_metrics(docs: pa.RecordBatch, rules: RepetitionRules) -> tasks.Columns:
    texts = docs["text"].fill_null("")
    escaped_symbols = "".join(f"\\x{{{ord(symbol):x}}}" for symbol in rules.symbols)
    metrics = {
        "n_symbols": pc.count_substring_regex(texts, f"[{escaped_symbols}]"),
        **_compute_line_metrics(texts),
        **_compute_ngram_metrics(Words.split(texts), rules),
    }
    return [
        docs["doc_id"],
        *(metrics[name] for name in (*_COUNT_COLUMNS, *rules.limits())),
    ]


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Words.of(line_lists.flatten(), line_lists.offsets.to_numpy())
    trimmed = pc.ascii_trim_whitespace(lines.vocabulary)
    is_nonblank = pc.binary_length(trimmed).to_numpy()[lines.codes] > 0
    char_counts = pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes] * is_nonblank
    _, first_indices = np.unique(
        lines.owners() * len(lines.vocabulary) + lines.codes, return_index=True
    )
    is_duplicate = is_nonblank.copy()
    is_duplicate[first_indices] = False
    sum_per_text = partial(arrays.sums, bounds=lines.bounds)
    return {
        "n_dup_lines": sum_per_text(is_duplicate),
        "dup_line_share": sum_per_text(is_duplicate)
        / np.maximum(sum_per_text(is_nonblank), 1),
        "dup_line_char_share": sum_per_text(char_counts * is_duplicate)
        / np.maximum(sum_per_text(char_counts), 1),
    }


def _compute_ngram_metrics(
    words: Words, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    text_ids = words.owners()
    n_texts = len(words.sizes)
    char_offsets = arrays.sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    word_chars = np.diff(char_offsets[words.bounds])
    metrics = {"n_words": words.sizes, "word_chars": word_chars}

    def compute_coverage(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        """Return the length covered per text by the n-grams at ``starts``, counting overlaps once."""
        starts = np.sort(starts)
        stops = np.minimum(starts + n, np.append(starts, len(text_ids))[1:])
        return np.bincount(
            text_ids[starts], offsets[stops] - offsets[starts], n_texts
        ).astype(np.int64)

    max_n = max(
        rules.window_words, *rules.top_gram_limits, *rules.duplicate_gram_limits
    )
    for n, starts, group_offsets in _find_repeated_ngrams(words, max_n):
        group_sizes = np.diff(group_offsets, append=len(starts))
        first_starts = np.minimum.reduceat(starts, group_offsets)
        if n == rules.window_words:
            metrics["n_repeat_words"] = compute_coverage(
                starts, n, np.arange(len(text_ids) + 1)
            )
        if n in rules.duplicate_gram_limits:
            char_counts = compute_coverage(
                starts[starts != np.repeat(first_starts, group_sizes)], n, char_offsets
            )
            metrics[f"dup_{n}gram_share"] = char_counts / np.maximum(word_chars, 1)
        if n in rules.top_gram_limits:
            char_counts = np.zeros(n_texts, np.int64)
            duplicate_chars = (group_sizes - 1) * (
                char_offsets[first_starts + n] - char_offsets[first_starts]
            )
            np.maximum.at(char_counts, text_ids[first_starts], duplicate_chars)
            metrics[f"top_{n}gram_share"] = np.minimum(
                char_counts / np.maximum(word_chars, 1), 1
            )
    return metrics


def _find_repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, group_offsets)`` for n-grams repeated within a text, for n in 2..max_n.

    Equal n-grams are adjacent in ``starts``; ``group_offsets`` gives the start of each group.
    """
    word_hashes = arrays.mix64(words.codes.astype(np.uint64) + arrays.GOLDEN_RATIO_64)
    remaining_words = words.remaining()
    starts = np.arange(len(word_hashes))
    rolling_hashes = arrays.mix64(word_hashes + words.owners().astype(np.uint64))
    for n in range(2, max_n + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * arrays.GOLDEN_RATIO_64
            + word_hashes[starts + n - 1]
        )
        order = np.argsort(rolling_hashes)
        is_group_start = arrays.run_start_mask(rolling_hashes[order])
        is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[order[is_repeated]]
        rolling_hashes = rolling_hashes[order[is_repeated]]
        yield n, starts, np.flatnonzero(is_group_start[is_repeated])
