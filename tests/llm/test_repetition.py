"""Tests for repetition metrics against a brute-force Python implementation."""

import random
from collections import defaultdict

from meterhouse.llm import queries
from meterhouse.llm.repetition import RepetitionRules, repetition_report
from tests.checks import assert_same_rows, select_columns, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    random_words,
    split_words,
)


def brute_force_repetition_metrics(doc_id, text):
    words = split_words(text)
    rules = RepetitionRules()
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def find_repeated_ngrams(n):
        starts_by_ngram = defaultdict(list)
        for pos in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[pos : pos + n])].append(pos)
        return {
            ngram: starts
            for ngram, starts in starts_by_ngram.items()
            if len(starts) > 1
        }

    def get_repeated_positions(n, skip):
        return {
            pos + k
            for starts in find_repeated_ngrams(n).values()
            for pos in starts[skip:]
            for k in range(n)
        }

    metrics = {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(get_repeated_positions(8, skip=0)),
        "dup_line_char_share": 1
        - (len("".join(set(lines))) or 1) / (len("".join(lines)) or 1),
    }
    for n in rules.duplicate_gram_limits:
        metrics[f"dup_{n}gram_share"] = sum(
            len(words[pos]) for pos in get_repeated_positions(n, 1)
        ) / (word_chars or 1)
    for n in rules.top_gram_limits:
        repeated_chars = [
            len("".join(ngram)) * (len(starts) - 1)
            for ngram, starts in find_repeated_ngrams(n).items()
        ]
        metrics[f"top_{n}gram_share"] = min(
            max(repeated_chars, default=0) / (word_chars or 1), 1.0
        )
    return metrics


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            word + rng.choice([" ", " ", "\n", "é\r\n", "|", "\n \n"]) for word in words
        )
        for words in (
            random_words(rng, rng.randrange(200), rng.choice([1, 2, 3, 50]))
            for _ in range(150)
        )
    ]
    texts += ["la " * 30, " ".join(random_words(rng, 30_000) * 2), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    expected = [brute_force_repetition_metrics(*row) for row in rows]
    actual = collect_records(repetition_report(documents(spark, rows)))
    assert_same_rows(select_columns(actual, *expected[0]), expected)


def test_rules_at_threshold_boundaries(spark):
    words = [f"w{n:03d}" for n in range(200)]
    cases = {
        " ".join(words[:19]): (True, False, ""),
        " ".join(words[:20]): (False, True, ""),
        " ".join(words[:90] + words[:10]): (False, True, ""),
        " ".join(words[:89] + words[:11]): (False, False, "dup_10gram_share"),
        " ".join(words) + "\nmenu\na\nmenu\nb\nmenu": (False, False, "dup_line_share"),
    }
    report_df = repetition_report(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert report_df.select("base_failed", "kept", "broken_rules").collect() == [
        *cases.values()
    ]
    boundary_texts = [" ".join(words[:size] + words[:15]) for size in (85, 84)]
    report_df = repetition_report(documents(spark, enumerate(boundary_texts)))
    assert dict(report_df.select("doc_id", "base_failed").collect()) == {
        0: False,
        1: True,
    }
    assert repetition_report(documents(spark, [])).collect() == []


def test_keeps_high_quality_documents_that_pass_base_rules(spark, city_dir):
    high_quality_df = queries.read_table(spark, city_dir, "labels").filter(
        "quality = 1"
    )
    report_df = queries.repetition_quality(spark, city_dir).filter("NOT base_failed")
    flag_counts = collect_multiset(report_df.join(high_quality_df, "doc_id"), "kept")
    assert flag_counts[True,] >= 0.98 * flag_counts.total()
