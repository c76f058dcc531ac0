"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the session, the previous stage's output, and the input directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
Null and empty texts pass through every stage and produce no tokens, duplicate rows are removed
during near-duplicate filtering, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import bpe, toxicity
from meterhouse.llm.byte_level import resolve_tokenizer_path
from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.jaccard_join import drop_near_duplicates
from meterhouse.llm.queries import BPE_FILE, read_table
from meterhouse.llm.substring_dedup import remove_duplicate_substrings
from meterhouse.session import materialize_as_table, scratch_tables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the document labels and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity on five-word shingles, keeping the first."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document and update ``n_chars``."""
    deduplicated_df = remove_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 hash of the decoded text."""
    decoded_df = bpe.round_trip(docs, resolve_tokenizer_path(BPE_FILE))
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as write_scratch_table:
        for stage in filter_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir))
