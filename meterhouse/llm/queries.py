"""Job entry points for the text tables in an input directory.

The tables are ``documents``, ``labels``, ``pages`` and ``benchmark``. Jobs that produce text or
token ids return digests instead, which are small enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm import bpe, toxicity
from meterhouse.llm.byte_level import resolve_tokenizer_path
from meterhouse.llm.decontamination import contamination_report
from meterhouse.llm.jaccard_join import JaccardSettings, cluster_near_duplicates
from meterhouse.llm.language_model import score_documents
from meterhouse.llm.lattice import PieceModel
from meterhouse.llm.license_templates import LICENSE_NAMES, TEMPLATES
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.repetition import repetition_report
from meterhouse.llm.substring_dedup import substring_dedup_report
from meterhouse.llm.token_store import TokenStore
from meterhouse.llm.url_filter import ALLOW, BLOCK, classify_pages
from meterhouse.session import new_scratch_path
from meterhouse.sources.filesystem import Folder, escape_glob

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

_REPARTITION_BYTES_RANGE = range(4 << 20, 256 << 20)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning a single small file so it is not processed by one task."""
    folder = Folder(spark, input_dir)
    file_name = f"{name}.parquet"
    df = spark.read.parquet(escape_glob(folder / file_name))
    if len(df.inputFiles()) == 1 and folder.size(file_name) in _REPARTITION_BYTES_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 13-word sequences found in earlier documents and report word counts and a digest."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return substring_dedup_report(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def lattice_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log probability under a subword model trained on 6 of 7 folds."""
    vocabulary = PieceModel.read(resolve_tokenizer_path(PIECES_FILE))
    return score_documents(
        read_table(spark, input_dir, "documents"), vocabulary, in_fold(2, 7)
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licenses in each document and report where MIT, Apache or GPL is mentioned."""
    name_template_ids = [TEMPLATES.index(template) for template in LICENSE_NAMES]
    name_matches = F.filter(
        "matches", lambda match: match["template"].isin(name_template_ids)
    )
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["position"]).cast("long").alias("first_word"),
        F.array_max(name_matches["position"]).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels from 4 of 5 folds."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = in_fold(0, 5)
    model = toxicity.train(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "evidence",
    )


def repetition_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    return repetition_report(read_table(spark, input_dir, "documents"))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules or the host link graph."""
    return classify_pages(read_table(spark, input_dir, "pages"), URL_RULES)


def token_shards(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all token ids as wavelet-matrix shards and summarize the stored tokens per document."""
    store = TokenStore.write(
        read_table(spark, input_dir, "documents"),
        store_dir or new_scratch_path(spark, "tokens"),
        resolve_tokenizer_path(BPE_FILE),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of documents with three-word shingle Jaccard similarity >= 0.9."""
    settings = JaccardSettings(shingle_words=3, similarity=0.9)
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"), settings)


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents")
    return bpe.round_trip(docs, resolve_tokenizer_path(BPE_FILE)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return contamination_report(docs, benchmark).withColumn("item_ids", item_ids)
