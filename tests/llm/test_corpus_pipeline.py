"""Tests for the corpus pipeline, with cases targeting each stage. All texts are synthetic."""

import random
import string
from hashlib import sha256

import numpy as np

import corpus_pipeline
from meterhouse.functions.frames import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, directory, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_clashing_columns(
            create_local_dataframe(spark, rows, COLUMNS)
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, enumerate(benchmark_items), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, library):
    rng = random.Random(1)

    def random_text(num_words):
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
        )

    original = random_text(200)
    passage = random_text(60)
    item = random_text(20)
    prefix = random_text(100)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS, start=100)),
        1: f"{random_text(30)}, you stupid idiot",
        2: original,
        3: original,
        4: f"{original} again",
        5: f"{passage} {random_text(100)}",
        6: f"{prefix}\n{passage}",
        7: f"{random_text(50)} {item}",
    }
    labels = [(1, 1), (2, 0), (5, 0), (100, None)]
    input_dir = write_tables(
        spark, tmp_path, [*texts.items(), (2, original)], labels, [item]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_changes = [([1], {}), ([3, 4], {}), ([], {6: f"{prefix}\n"}), ([7], {})]
    for (name, stage), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        result_df = stage(spark, docs, input_dir)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {
            doc_id: text
            for doc_id, text in (texts | updates).items()
            if doc_id not in dropped_ids
        }
        assert dict(docs.select("doc_id", "text").collect()) == texts
    assert docs.filter("doc_id = 6").first().n_chars == len(prefix) + 1

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert len(encoded_rows) == len(texts)
    for row in encoded_rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text).ids
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert (result_df.columns[:3], result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids"],
        0,
    )
