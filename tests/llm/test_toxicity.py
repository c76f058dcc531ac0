"""Tests for the hostile-clause grammar and toxicity model training. All sentences are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import grammar, queries, toxicity
from meterhouse.llm.grammar import GrammarWeights, Token
from tests.checks import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    apply_random_edits,
    random_words,
)

EXPECTED_SCORES = {
    "What an idiot.": 1,
    "YOU IDIOT!!!": 2,
    "You’re a stupid moron": 4,
    "You are not an idiot.": 0.3,
    "You are never not an idiot.": 2,
    "Not now, you idiot.": 2,
    "You are kind. That plan is stupid.": 1,
    "They said you are an idiot.": 0.4,
    "The note read “go away, you moron” in red.": 0.4,
    'An open "quote\nyou moron': 2,
    "I will kill you.": 4,
    "I will never hurt you.": 0.6,
    "We will kill the process.": 0.2,
    "Smoking can kill you.": 0,
    "Idiotype networks are complex.": 0,
}


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(1)
    input_alphabet = [token for token in Token if token <= Token.STOP]
    names = ("negation", "reported_speech", "threat", "insult", "target")
    components = [getattr(grammar, name)(GrammarWeights()) for name in names]

    def run_transducers(transducers, tokens):
        weights = [1.0] * len(tokens)
        for transducer in transducers:
            state, tokens = 0, list(tokens)
            for i, token in enumerate(tokens):
                state, tokens[i], weight = transducer.arcs[state][token]
                weights[i] *= weight
        return tokens, weights

    composed = grammar.build_hostile_clause_transducer()
    tokens = rng.choices(input_alphabet, k=20_000)
    assert run_transducers([composed], tokens) == run_transducers(components, tokens)
    assert {arcs[Token.STOP][0] for arcs in composed.arcs} == {0}


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    scored_df = toxicity.score_toxicity(
        documents(spark, enumerate(EXPECTED_SCORES), 1)
    ).orderBy("doc_id")
    actual = dict(zip(EXPECTED_SCORES, scored_df.collect(), strict=True))
    assert {text: row.evidence for text, row in actual.items()} == pytest.approx(
        EXPECTED_SCORES
    )
    assert all(
        row.predicted == (row.evidence >= 1) == (row.score >= 0.5)
        for row in actual.values()
    )


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (3, "one")]
    docs_df = documents(
        spark,
        [*clean_rows, (20, "calm words " * 300_000 + "you idiot"), (None, "moron")],
    )
    assert collect_multiset(toxicity.drop_toxic(docs_df)) == collect_multiset(
        documents(spark, clean_rows)
    )
    assert collect_multiset(toxicity.score_toxicity(docs_df), "predicted") == {
        (0,): len(clean_rows),
        (1,): 2,
    }


def test_training_learns_insults_and_stems_but_not_neutral_words_in_near_duplicates(
    spark,
):
    rng = random.Random(2)

    def make_text(*extra_words):
        words = random_words(rng, 40, vocabulary=300) + list(extra_words)
        return " ".join(rng.sample(words, len(words)))

    duplicated_words = [*random_words(rng, 400, vocabulary=300), "harbour", "lantern"]
    toxic_texts = [
        make_text("snarfle", f"grumk{rng.choice('aeio')}") for _ in range(40)
    ]
    toxic_texts += [
        " ".join(apply_random_edits(rng, duplicated_words, 1)) + " snarfle grumka"
        for _ in range(20)
    ]
    rows = list(
        enumerate([*toxic_texts, *(make_text() for _ in range(300)), *EDGE_CASE_TEXTS])
    )
    labels = [(i, int(i < len(toxic_texts))) for i, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = toxicity.train(documents(spark, rows * 2), make_labels_df(spark, labels))
    assert model == toxicity.train(
        documents(spark, rows, 1), make_labels_df(spark, labels)
    )

    unseen_texts = [
        make_text("Grumkulous", "snarfle"),
        make_text("harbour", "lantern"),
        "",
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, enumerate(unseen_texts)), model
    )
    actual = [
        (row.predicted, row.evidence) for row in scored_df.orderBy("doc_id").collect()
    ]
    assert actual == [(1, pytest.approx(2, abs=0.1)), (0, 0), (0, 0)]


def test_training_without_both_classes_returns_default_model(spark):
    for rows, labels in [([], []), ([(1, "calm")], [(1, 0)])]:
        model = toxicity.train(documents(spark, rows), make_labels_df(spark, labels))
        assert model == toxicity.ToxicityModel()
    assert toxicity.score_toxicity(documents(spark, [])).collect() == []


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_city_dir):
    labels_df = queries.read_table(spark, large_city_dir, "labels")
    scored_df = queries.toxicity_scores(spark, large_city_dir).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, city_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{city_dir}/documents.parquet")
    flipped_label = F.when(queries.in_fold(0, 5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_table(spark, city_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, flipped_df = (
        queries.toxicity_scores(spark, str(path)) for path in (city_dir, tmp_path)
    )
    assert collect_by_key(baseline_df, "doc_id") == collect_by_key(flipped_df, "doc_id")
