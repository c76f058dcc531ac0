"""Tests for licence detection: match positions and tolerance of wording changes."""

import random
import re

import pytest

from meterhouse.llm import queries
from meterhouse.llm.license_templates import LICENSE_NAMES, NOTICES, LicenseTemplate
from meterhouse.llm.licenses import WORD, scan_licenses
from tests.checks import assert_same_rows, collect_by_key, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, run_reference_sql, documents, lower_ascii

BSD_NOTICE = next(notice.text for notice in NOTICES if notice.label == "bsd")


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(1)
    fragments = "MIT mit mİt Apache general Public LICENSE license licenses é".split()
    separators = [" ", " ", "\n", "-", ", ", "_", "\u00a0", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(size))
        for size in [*range(60), 20_000]
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, "MIT license MIT license"),
        (59, texts[59]),
    ]
    names = [name.text.lower().split() for name in LICENSE_NAMES]

    def find_matches(text):
        words = re.findall(WORD, lower_ascii(text))
        candidates = [(pos, n) for pos in range(len(words)) for n in range(len(names))]
        matches = [
            (pos, n)
            for pos, n in candidates
            if words[pos : pos + len(names[n])] == names[n]
        ]
        return len(words), matches

    report = scan_licenses(documents(spark, rows), LICENSE_NAMES).collect()
    actual = [
        (row.doc_id, row.n_words, [match[:2] for match in row.matches])
        for row in report
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *find_matches(text)) for doc_id, text in rows), key=str
    )


def test_detects_notices_individually_and_combined(spark):
    texts = [
        f"# Copyright.\n# {notice.text.upper()}.\nimport this" for notice in NOTICES
    ]
    docs = documents(spark, enumerate([*texts, "\n".join(texts)]))
    report = collect_by_key(scan_licenses(docs), "doc_id")
    for doc_id, notice in enumerate(NOTICES):
        assert {notice.label} <= set(report[doc_id]["labels"]) <= {notice.label, "gpl"}
        assert report[doc_id]["score"] == notice.confidence
    assert report[len(texts)]["labels"] == sorted({notice.label for notice in NOTICES})


def test_tolerates_rewording_but_requires_key_phrases_and_word_order(spark):
    # These modified notices are synthetic test data.
    texts = {
        "reworded": BSD_NOTICE.replace(
            "with or without modification", "with or without any changes"
        ),
        "forbidding": BSD_NOTICE.replace("are permitted", "are not permitted"),
        "sorted": " ".join(sorted(BSD_NOTICE.split()))
        + " source and binary forms are permitted",
        "none": None,
    }
    report = (
        scan_licenses(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in report] == [["bsd"], [], [], []]
    assert 0.8 < report[0].score < 1
    assert (report[3].n_words, report[3].matches, report[3].score) == (0, [], 0)


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "free to use", ("use freely",))],
        )


def test_job_matches_reference_sql_without_python_workers(spark, city_dir, plans_of):
    report_df = queries.license_scan(spark, city_dir)
    assert_same_rows(
        collect_records(report_df.drop("labels", "score")),
        run_reference_sql("license_names", city_dir),
    )
    assert all(
        {*r.base_labels.split(",")} <= {"", *r.labels.split(",")}
        for r in report_df.collect()
    )
    plans = plans_of(lambda: queries.license_scan(spark, city_dir))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)
