"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random
import re

import pytest

from meterhouse.functions import frames
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import queries
from meterhouse.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    with_clashing_columns,
)

QUESTION_TEMPLATE = "{a} buys {n} {u} of rice and gives {b} {m} {u}, so how many {u} does {c} keep of the {k}?"
FACT_SENTENCE = "The river that flows through the old town of Velmor was once used to drive its paper mills."
SHORT_QUESTION = "Which gas do green plants take from the air?"
FILLER_TEXT = "some unrelated words go here . " * 3


def make_question(**overrides):
    defaults = {"a": "Ann", "b": "Bob", "c": "Ann", "n": 12, "m": 5, "k": 12, "u": "kg"}
    return QUESTION_TEMPLATE.format(**defaults | overrides)


# Maps each text to its expected (item_ids, reparameterised).
CASES = {
    make_question(): ([1], False),
    make_question(
        a="Zoë", b="Omar", c="Zoë", n="1,200.5", m="six", k="1,200.5", u="lbs"
    ): ([1], True),
    make_question(m=12): ([1], True),
    make_question(a="Zoë", b="Omar", c="Omar", n=9, m=2, k=9): ([], False),
    make_question(a="Zoë", b="Zoë", c="Zoë", n=9, m=2, k=9): ([], False),
    make_question(n=9, m=2, k=30): ([], False),
    make_question(k=30): ([1], True),
    FACT_SENTENCE.lower(): ([2], False),
    FACT_SENTENCE.title(): ([2], False),
    FACT_SENTENCE.upper().replace(" ", " *\n"): ([2], False),
    " ".join(FACT_SENTENCE.split()[:13]): ([2], False),
    " ".join(FACT_SENTENCE.split()[:12]): ([], False),
    f"{SHORT_QUESTION} {FACT_SENTENCE} {SHORT_QUESTION}": ([2, 3], False),
    " ".join(
        random.Random(1).sample(FACT_SENTENCE.split(), len(FACT_SENTENCE.split()))
    ): ([], False),
    "Yes or no? " + " ".join(map(str, range(50, 90))): ([4], False),
    " ".join(map(str, range(50, 90))): ([], False),
    " ".join(map(str, range(20))): ([6], False),
    FILLER_TEXT * 10_000 + SHORT_QUESTION: ([3], False),
}


@pytest.fixture
def benchmark(spark):
    items = [
        (1, make_question()),
        (2, FACT_SENTENCE),
        (2, FACT_SENTENCE),
        (3, SHORT_QUESTION),
        (4, "Yes or no?"),
        (5, None),
    ]
    items += [(6, " ".join(map(str, range(20)))), (None, "")]
    return with_clashing_columns(
        create_local_dataframe(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_flags_copies_and_consistently_reparameterised_variants(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = documents(
        spark, enumerate(f"{FILLER_TEXT}{text} {FILLER_TEXT}" for text in CASES)
    )
    report = contamination_report(docs, benchmark).orderBy("doc_id").collect()
    assert [(row.item_ids, row.reparameterised) for row in report] == list(
        CASES.values()
    )
    assert all(
        row.contaminated == (row.n_items > 0) == (row.longest_match > 0)
        for row in report
    )


def test_alignment_extends_across_value_lists(spark):
    mean_template = "What is the mean of {}, {}, {}, {}, {}, {}, {} and {}?"
    series_template = "{} {} {} {} {} {} {} {} {} {}: which value occurs twice?"
    prose = "Grey herons stand still near shallow ponds while small fish swim past their legs."
    items = [
        mean_template.format(*range(12, 36, 3)),
        series_template.format(1, *range(1, 10)),
        prose,
    ]
    # Each case is (text, item_ids, longest_match, reparameterised).
    cases = [
        (mean_template.format(*range(8)), [0], 14, True),
        (f"{FILLER_TEXT}{mean_template.format(*range(8)).title()} 8 9", [0], 14, True),
        (items[0], [0], 14, False),
        (series_template.format(20, *range(20, 29)), [1], 14, True),
        (series_template.format("", *range(20, 29)), [1], 13, True),
        (series_template.format(*range(20, 30)), [], 0, False),
        (mean_template.format(*range(8)).replace("and", "or"), [], 0, False),
        ("What is the mean of 12, 15, 18, 21, 24, 27, 30", [], 0, False),
        (" ".join(map(str, range(50, 90))) + " and 90", [], 0, False),
        (
            " ".join(prose.title().split()[:10]) + " Says Local Legend Today",
            [],
            0,
            False,
        ),
    ]
    docs = documents(spark, enumerate(case[0] for case in cases))
    benchmark_df = create_local_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    report_df = contamination_report(docs, benchmark_df).orderBy("doc_id")
    actual = report_df.select("item_ids", "longest_match", "reparameterised").collect()
    assert list(map(tuple, actual)) == [case[1:] for case in cases]


def test_items_shorter_than_window_require_all_words_to_match(spark):
    question = "What is the capital of Burkina Faso?"
    items = [
        question,
        "Define osmosis.",
        "Photosynthesis",
        "define OSMOSIS",
        "?!",
        SHORT_QUESTION,
    ]
    # Each case is (text, item_ids, longest_match).
    cases = [
        (question, [0], 7),
        (
            f"{FILLER_TEXT}{question.upper().replace(' ', ', ')} {question} {FILLER_TEXT}",
            [0],
            7,
        ),
        (f"{FILLER_TEXT}photosynthesis", [2], 1),
        (f"Define osmosis! {SHORT_QUESTION}", [1, 3, 5], 9),
        ("What is the capital of Sierra Leone?", [], 0),
        ("What is the capital of Burkina", [], 0),
        ("Redefine osmosis?!", [], 0),
        ("", [], 0),
        (None, [], 0),
    ]
    docs = documents(spark, enumerate(case[0] for case in cases))
    benchmark_df = create_local_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    report = contamination_report(docs, benchmark_df).orderBy("doc_id").collect()
    assert [(row.item_ids, row.longest_match) for row in report] == [
        case[1:] for case in cases
    ]
    assert not any(row.reparameterised for row in report)
    clean_texts = collect_multiset(drop_contaminated(docs, benchmark_df), "text")
    assert clean_texts == {(text,): 1 for text, item_ids, _ in cases if not item_ids}


def test_checks_rows_independently_and_preserves_columns(spark, benchmark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, FILLER_TEXT),
        (20, FILLER_TEXT),
    ]
    contaminated_rows = [
        (20, FACT_SENTENCE),
        (21, SHORT_QUESTION),
        (21, SHORT_QUESTION),
        (None, FACT_SENTENCE),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        documents(spark, clean_rows)
    )
    flag_counts = collect_multiset(
        contamination_report(docs, benchmark), "contaminated"
    )
    assert flag_counts == {(False,): len(clean_rows), (True,): len(contaminated_rows)}


def test_handles_empty_inputs(spark, benchmark):
    assert contamination_report(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, FACT_SENTENCE)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_job_finds_quoted_items_without_python_workers(spark, city_dir, plans_of):
    def read_normalised_texts(table_name):
        rows = queries.read_table(spark, city_dir, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalised_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    contaminated_df = queries.benchmark_leaks(spark, city_dir).filter("contaminated")
    assert {row.doc_id for row in contaminated_df.collect()} == expected_ids != set()
    plans = plans_of(lambda: queries.benchmark_leaks(spark, city_dir))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)
