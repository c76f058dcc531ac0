"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import queries
from meterhouse.llm.substring_dedup import (
    SubstringSettings,
    remove_duplicate_substrings,
    substring_dedup_report,
)
from meterhouse.llm.suffix_automaton import MAX_BYTES_PER_SYMBOL, SuffixAutomaton
from tests.checks import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    run_reference_sql,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)

STRATEGY_OPTIONS = {
    "broadcast": {"shard_words": 300},
    "lanes": {"shard_words": 300, "lane_words": 1_000, "max_broadcast_bytes": 0},
}


def brute_force_dedup(rows, min_words):
    def get_windows(text):
        words = split_words(text)
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(text) if doc_id is not None else ():
            first_doc_ids[window] = min(doc_id, first_doc_ids.get(window, doc_id))
    expected = Counter()
    for doc_id, text in rows:
        doc_windows = get_windows(text) if doc_id is not None else []
        duplicate_starts = [
            i for i, window in enumerate(doc_windows) if first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(min_words)
        }
        retained_words = tuple(
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        )
        expected[
            doc_id,
            len(retained_words) + len(removed_positions),
            len(removed_positions),
            retained_words,
        ] += 1
    return expected


def run_substring_dedup(spark, rows, **options):
    report = substring_dedup_report(
        documents(spark, rows), SubstringSettings(**options)
    ).collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in report
    )


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_matching_statistics_return_longest_matching_suffix_lengths(reference, stream):
    automaton = SuffixAutomaton.build(reference.encode())
    expected = [
        max(size for size in range(end + 1) if stream[end - size : end] in reference)
        for end in range(1, len(stream) + 1)
    ]
    assert automaton.matching_statistics(stream.encode()).tolist() == expected
    assert sum(
        a.nbytes for a in vars(automaton).values()
    ) <= MAX_BYTES_PER_SYMBOL * len(reference)


@pytest.mark.parametrize("way", STRATEGY_OPTIONS)
def test_dedup_matches_brute_force_with_duplicates_edits_and_skew(spark, way):
    rng = random.Random(1)
    common_passage = random_words(rng, 60)
    long_doc = random_words(rng, 4_000)
    texts = [random_words(rng, rng.randrange(80)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, text + common_passage[:20], 2)
        for text in rng.choices(texts, k=60)
    ]
    texts += [
        random_words(rng, 9, 3) + common_passage + random_words(rng, 9, 3)
        for _ in range(70)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        long_doc[:12],
        long_doc[100:113],
        ["la"] * 50,
        ["la"] * 13,
    ]
    rows = list(
        zip(rng.sample(range(-99, 900), len(texts)), map(" ".join, texts), strict=True)
    )
    rows += [
        *rows[-30:],
        (None, " ".join(common_passage)),
        (rows[0][0], " ".join(long_doc[:40])),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2, start=2**62)
    assert run_substring_dedup(
        spark, rows, **STRATEGY_OPTIONS[way]
    ) == brute_force_dedup(rows, 13)


@pytest.mark.parametrize(
    ("way", "length"), [("lanes", 13), ("broadcast", 8), ("broadcast", 1)]
)
def test_finds_duplicates_when_anchors_first_occur_elsewhere(spark, way, length):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(random_words(rng, 40, vocabulary=2))) for doc_id in range(150)
    ]
    assert run_substring_dedup(
        spark, rows, min_words=length, **STRATEGY_OPTIONS[way]
    ) == brute_force_dedup(rows, length)


def test_removes_duplicate_substrings_and_preserves_other_text_and_columns(spark):
    texts = ["a b c d", " Ünï\n\na  b\tc \n end\n", None, "x y z x y z", "b c d"]
    rows = list(enumerate(texts, start=1))
    docs_df = documents(spark, rows)
    result_df = remove_duplicate_substrings(docs_df, SubstringSettings(min_words=3))
    assert result_df.dtypes == docs_df.dtypes
    assert collect_multiset(result_df.drop("text")) == collect_multiset(
        docs_df.drop("text")
    )
    expected = {**dict(rows), 2: " Ünï\n\nend\n", 5: ""}
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_empty_report(spark):
    assert run_substring_dedup(spark, []) == Counter()


def test_substring_dedup_query_matches_reference_sql(spark, city_dir):
    actual = collect_records(queries.substring_dedup(spark, city_dir))
    assert_same_rows(actual, run_reference_sql("substring_dedup", city_dir))
