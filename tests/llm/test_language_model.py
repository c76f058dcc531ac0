"""Tests for lattice likelihoods against a brute-force sum over all segmentations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterhouse.llm import queries
from meterhouse.llm.language_model import ScoringSettings, score_documents
from meterhouse.llm.lattice import END_PIECE, Lattices, PieceModel
from tests.checks import assert_same_rows, collect_by_key, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    lower_ascii,
    split_words,
)

PIECE_WEIGHTS = {
    " ": 4,
    "a": 9,
    "b": 7,
    " a": 5,
    "ab": 6,
    "ba": 2,
    " aba": 3,
    "é": 2,
    "bab": 1,
    "z": 0.01,
}
MODEL = PieceModel.of(
    {piece.encode(): weight for piece, weight in PIECE_WEIGHTS.items()}
)
WORDS = ["a", "ab", "", "ababab", "béab", "漢", "bbbb"]


def enumerate_segmentations(word):
    def segment(suffix):
        if not suffix:
            yield []
        for piece_id, piece in enumerate(MODEL.pieces):
            if piece and suffix.startswith(piece):
                yield from ([piece_id, *tail] for tail in segment(suffix[len(piece) :]))

    return list(segment(f" {word}".encode())) if word else [[END_PIECE]]


def probability(word, model=MODEL):
    return sum(
        math.exp(model.log_weights[path].sum())
        for path in enumerate_segmentations(word)
    )


def expected_counts(word_counts):
    piece_counts = np.zeros(len(MODEL.pieces))
    for word, count in word_counts.items():
        for path in enumerate_segmentations(word):
            posterior = math.exp(MODEL.log_weights[path].sum()) / probability(word)
            np.add.at(piece_counts, path, count * posterior)
    return piece_counts


def test_forward_pass_sums_all_segmentations():
    actual = np.exp(Lattices(MODEL, pa.array(WORDS)).log_probabilities())
    assert actual == pytest.approx(
        [probability(word) for word in WORDS], rel=1e-12, abs=0
    )


def test_expected_counts_match_brute_force():
    word_counts = {word: count for count, word in enumerate(WORDS, start=1)}
    actual = Lattices(MODEL, pa.array(WORDS)).expected_counts(
        np.array(list(word_counts.values()))
    )
    assert actual == pytest.approx(expected_counts(word_counts))


def test_long_word_does_not_underflow():
    (actual,) = Lattices(MODEL, pa.array(["z" * 20_000])).log_probabilities()
    log_weights = dict(zip(MODEL.pieces, MODEL.log_weights, strict=True))
    assert actual == pytest.approx(log_weights[b" "] + 20_000 * log_weights[b"z"])


@pytest.mark.parametrize("frequent_words", [0, 3, 1_000])
def test_scores_documents_with_model_adapted_to_training_rows(spark, frequent_words):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices([*WORDS, "AB", "É"], k=rng.randrange(30)))
        for _ in range(20)
    ]
    rows = [*enumerate([*texts, None, "", "unseen"]), (None, "a b"), (3, texts[3])]
    doc_tokens = [
        (doc_id, [*split_words(lower_ascii(text)), ""]) for doc_id, text in rows
    ]
    train_counts = Counter(
        word
        for doc_id, words in doc_tokens
        if doc_id is None or doc_id < 15
        for word in words
    )
    adapted_model = MODEL.adapted(expected_counts(train_counts), prior_pieces=10)
    smoothed_total = train_counts.total() + len(train_counts) + 1
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id is not None and doc_id >= 15,
            "n_tokens": len(words),
            "n_known": sum(word in train_counts for word in words),
            "train_tokens": train_counts.total(),
            "base_score": sum(
                math.log10((train_counts[word] + 1) / smoothed_total) for word in words
            ),
            "score": sum(
                math.log10(probability(word, adapted_model)) for word in words
            ),
        }
        for doc_id, words in doc_tokens
    ]
    settings = ScoringSettings(
        em_rounds=1, prior_pieces=10, frequent_words=frequent_words
    )
    scores_df = score_documents(
        documents(spark, rows), MODEL, F.col("doc_id") >= 15, settings
    )
    assert_same_rows(collect_records(scores_df), expected)


def test_scores_edge_case_texts_with_base_model_without_training_rows(spark):
    scores_by_id = collect_by_key(
        score_documents(documents(spark, enumerate(EDGE_CASE_TEXTS)), MODEL, True),
        "doc_id",
    )
    assert all(
        -math.inf < row["score"] < 0 == row["train_tokens"]
        for row in scores_by_id.values()
    )
    assert scores_by_id[3]["score"] == pytest.approx(
        math.log10(probability("one") * probability(""))
    )
    assert score_documents(documents(spark, []), MODEL).collect() == []


def test_job_matches_reference_sql_and_scores_prose_above_noise(
    spark, city_dir, tmp_path
):
    scores_df = queries.lattice_likelihood(spark, city_dir)
    expected = run_reference_sql(
        "word_count_scores", city_dir, held_out=lambda crc: crc % 7 == 2
    )
    assert_same_rows(collect_records(scores_df.drop("score")), expected)

    # Deliberately corrupt the held-out texts by reversing them.
    corrupted_text = F.when(queries.in_fold(2, 7), F.reverse("text")).otherwise(
        F.col("text")
    )
    corrupted_df = queries.read_table(spark, city_dir, "documents").withColumn(
        "text", corrupted_text
    )
    corrupted_df.write.parquet(str(tmp_path / "documents.parquet"))
    noise_scores = collect_by_key(
        queries.lattice_likelihood(spark, str(tmp_path)), "doc_id"
    )
    is_above_noise = [
        row.score > noise_scores[row.doc_id]["score"]
        for row in scores_df.filter("held_out").collect()
    ]
    assert sum(is_above_noise) >= 0.95 * len(is_above_noise)
