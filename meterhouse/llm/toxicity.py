"""Score documents for toxicity based on hostile clauses matched by a finite-state grammar.

The grammar (:mod:`meterhouse.llm.grammar`) is fixed. Training on labelled documents extends the
insult lexicon, in any language, and calibrates the mapping from total clause weight to probability.
The score depends only on the text, and scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_SEED
from meterhouse.functions.frames import broadcast_if_under_byte_limit, select_bottom_k
from meterhouse.functions.numeric import uniform_hash
from meterhouse.llm import arrays, tasks
from meterhouse.llm.clause_words import (
    build_class_table,
    classify_words,
    get_lookup_forms,
    tokenize,
)
from meterhouse.llm.grammar import (
    HOSTILE_TOKENS,
    GrammarWeights,
    Token,
    build_hostile_clause_transducer,
)
from meterhouse.llm.shingles import shingle_sets
from meterhouse.session import scratch_tables

_CLAUSE_STATS_SCHEMA = "n_tokens long, n_clauses long, evidence double"
_MINHASH_SHINGLE_WORDS = 8


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the toxicity model.

    Training samples at most ``max_documents`` labelled documents by id hash. A word or stem is
    added to the insult lexicon if at least ``min_precision`` of its documents are toxic and its
    log-likelihood ratio is at least ``min_surprise``. The top ``max_insults`` by ratio are kept.
    """

    max_documents: int = 200_000
    min_precision: float = 0.5
    min_surprise: float = 8.0
    max_insults: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Additional insults with their strengths, grammar weights, and logistic coefficients.

    The coefficients are for the intercept, log1p(evidence) and log1p(evidence per 100 tokens).
    With the defaults, one direct insult makes a text toxic, but a negated or reported one does not.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    weights: GrammarWeights = GrammarWeights()
    coefficients: tuple[float, ...] = (-4.0, 7.0, 0.0)

    def clauses(self, spark: SparkSession) -> Column:
        """Return a struct of ``n_tokens``, hostile ``n_clauses`` and ``evidence`` (weight sum)."""
        broadcast_grammar = spark.sparkContext.broadcast(
            (
                build_class_table(self.insults),
                build_hostile_clause_transducer(self.weights),
            )
        )

        def match_clauses(docs: pa.RecordBatch) -> tasks.Columns:
            class_table, transducer = broadcast_grammar.value
            tokens = tokenize(docs["text"])
            classes, strengths = classify_words(tokens.vocabulary, class_table)
            classes = classes[tokens.codes]
            # The transducer resets after STOP, so sentences without a hostile word can be skipped.
            bounds = np.append(0, np.flatnonzero(classes == Token.STOP) + 1)
            hostile_positions = np.flatnonzero(np.isin(classes, HOSTILE_TOKENS))
            sentences = np.unique(
                np.searchsorted(bounds, hostile_positions, "right") - 1
            )
            positions = arrays.concat_ranges(
                bounds[sentences], np.diff(bounds)[sentences]
            )
            matches = transducer.clauses(
                classes[positions].tolist(), strengths[tokens.codes[positions]].tolist()
            )
            doc_indices = (
                np.searchsorted(
                    tokens.bounds, positions[[end for end, _ in matches]], "right"
                )
                - 1
            )
            evidence = np.bincount(
                doc_indices, [weight for _, weight in matches], len(docs)
            )
            return [
                tokens.sizes,
                np.bincount(doc_indices, minlength=len(docs)),
                evidence,
            ]

        return tasks.struct_udf(spark, match_clauses, _CLAUSE_STATS_SCHEMA)(
            F.struct("text")
        )

    def probability(self, clauses: Column) -> Column:
        terms = zip(self.coefficients, _build_features(clauses), strict=True)
        return 1 / (
            1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_clauses`` and ``evidence`` per document.

    ``predicted`` is 1 if ``score >= 0.5``. A null or empty text gets the same score as any text
    without a hostile clause.
    """
    clauses = F.col("clauses")
    score = model.probability(clauses)
    return docs.select(
        "doc_id", model.clauses(docs.sparkSession).alias("clauses")
    ).select(
        F.col("doc_id").cast("long"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "clauses.n_clauses",
        "clauses.evidence",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts to be toxic."""
    return docs.filter(model.probability(model.clauses(docs.sparkSession)) < 0.5)


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Null labels are ignored, and a document is toxic if any of its labels is. Exact duplicates and
    most near-duplicates count once; otherwise every rare word in a heavily duplicated toxic text
    would be learned as an insult. Returns the untrained model unless both classes are present.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = 1 - uniform_hash(DEFAULT_SEED, "doc_id")
    texts = tasks.documents(docs)
    join_keys = ["doc_id", "version"]
    minhash = tasks.struct_udf(docs.sparkSession, _compute_minhashes, "hash long")(
        F.struct("text")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sample = select_bottom_k(
            materialize(doc_labels), settings.max_documents, sample_key, "doc_id"
        )
        deduplicated = materialize(
            texts.join(broadcast_if_under_byte_limit(sample), "doc_id")
            .groupBy(*join_keys, "toxic", minhash.alias("family"))
            .agg((1 / F.count("*")).alias("weight"))
            .groupBy("family", "toxic")
            .agg(F.min(F.struct(*join_keys, "weight")).alias("first"))
            .select("first.*", "toxic")
        )
        toxic_rate = deduplicated.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return ToxicityModel()
        examples = texts.join(
            broadcast_if_under_byte_limit(deduplicated), join_keys
        ).drop(*join_keys)
        model = ToxicityModel(_learn_insult_lexicon(examples, toxic_rate, settings))
        return replace(model, coefficients=_fit_logistic_coefficients(examples, model))


def _compute_minhashes(docs: pa.RecordBatch) -> tasks.Columns:
    """Compute one MinHash value per text. Near-duplicates are likely to share it."""
    doc_shingles = shingle_sets(docs["text"], _MINHASH_SHINGLE_WORDS)
    return [
        [
            (arrays.mix64(shingles.view(np.uint64)) >> 1).max(initial=0).item()
            for shingles in doc_shingles
        ]
    ]


def _build_features(clauses: Column) -> list[Column]:
    evidence = clauses["evidence"]
    return [
        F.lit(1.0),
        F.log1p(evidence),
        F.log1p(100 * evidence / clauses["n_tokens"]),
    ]


def _distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, code) pairs in sorted order."""
    pairs = np.sort(doc_indices << 32 | codes)
    pairs = pairs[arrays.run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_entries(examples: pa.RecordBatch) -> tasks.Columns:
    """Compute weighted toxic and total document counts and min/max word hash per word or stem."""
    tokens = tokenize(examples["text"])
    doc_indices, word_codes = _distinct_pairs(tokens.owners(), tokens.codes)
    variants = get_lookup_forms(tokens.vocabulary)
    entries = pa.concat_arrays(variants).dictionary_encode()
    codes = entries.indices.to_numpy().reshape(len(variants), -1)
    doc_indices, entry_codes = _distinct_pairs(
        np.tile(doc_indices, len(variants)), codes[:, word_codes].ravel()
    )
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
    weights = examples["weight"].to_numpy()[doc_indices]
    counts = [np.bincount(entry_codes, w) for w in (weights * is_toxic, weights)]

    hashes = np.tile(tokens.distinct_hashes().astype(np.int32), len(variants))
    hash_bounds = np.empty((2, len(entries.dictionary)), np.int32)
    hash_bounds[:, codes.ravel()] = hashes
    np.minimum.at(hash_bounds[0], codes.ravel(), hashes)
    np.maximum.at(hash_bounds[1], codes.ravel(), hashes)
    return [entries.dictionary, *counts, *hash_bounds]


def _learn_insult_lexicon(
    examples: DataFrame, toxic_rate: float, settings: TrainingSettings
) -> dict:
    """Map words and stems associated with toxicity to their strength (smoothed precision)."""
    toxic_count = F.col("toxic")
    clean_count = F.col("documents") - F.col("toxic")
    precision = toxic_count / F.col("documents")
    # Compare the entry's toxic rate with the overall base rate.
    log_likelihood_ratio = toxic_count * F.log(precision / toxic_rate) + F.when(
        clean_count > 0, clean_count * (F.log1p(-precision) - math.log1p(-toxic_rate))
    ).otherwise(0)
    is_word_or_shared_stem = ~F.col("entry").endswith("*") | (
        F.col("low") != F.col("high")
    )
    schema = "entry string, toxic double, documents double, low int, high int"
    top_entries = (
        tasks.map_slices(examples, _count_entries, schema, size=4 << 20)
        .groupBy("entry")
        .agg(F.sum("toxic"), F.sum("documents"), F.min("low"), F.max("high"))
        .toDF("entry", "toxic", "documents", "low", "high")
        .filter(
            is_word_or_shared_stem
            & (precision >= settings.min_precision)
            & (precision > toxic_rate)
        )
        .filter(log_likelihood_ratio >= settings.min_surprise)
        .orderBy(log_likelihood_ratio.desc(), "entry")
        .limit(settings.max_insults)
    )
    return dict(
        top_entries.select(
            "entry", F.round(toxic_count / (F.col("documents") + 1), 6)
        ).collect()
    )


def _fit_logistic_coefficients(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, ...]:
    """Fit a logistic regression on binned features, regularized towards the model's coefficients.

    The features are log-scaled, so there are only a few thousand bins regardless of row count.
    """
    with_clauses = examples.withColumn("clauses", model.clauses(examples.sparkSession))
    binned_features = [
        F.round(feature, 1) for feature in _build_features(F.col("clauses"))
    ]
    bins = np.array(
        sorted(with_clauses.groupBy(*binned_features, "toxic").sum("weight").collect()),
        float,
    )
    features = bins[:, :-2]
    labels = bins[:, -2]
    counts = bins[:, -1]
    prior = np.array(model.coefficients)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + np.sum((coefficients - prior) ** 2) / 2

    fitted = prior
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ fitted / 2)) / 2
        gradient = features.T @ (counts * (probabilities - labels)) + fitted - prior
        variances = counts * probabilities * (1 - probabilities)
        hessian = (features.T * variances) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        fitted = min((fitted - step / 2**halvings for halvings in range(12)), key=loss)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(np.round(fitted, 6).tolist())
