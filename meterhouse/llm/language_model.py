"""Score documents by their probability under a unigram subword language model.

The subword pieces and their initial weights come from an existing vocabulary. Expectation
maximisation (EM) then fits the weights to the word counts of the training documents. Pieces never
cross word boundaries, so a document's lattice factorises into per-word lattices and each distinct
word in the corpus is scored only once.

A size-limited lookup table of the most frequent words is broadcast and applied map-side. Only the
remaining rare words go through a shuffle join, which avoids hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.frames import select_bottom_k
from meterhouse.llm import arrays, tasks
from meterhouse.llm.lattice import Lattices, PieceModel
from meterhouse.llm.words import Words
from meterhouse.session import Store, materialize_as_table, scratch_tables

_MEASURES = ("n_known", "base_score", "score")
_LATTICE_SLICE_BYTES = 256 << 10
_TEXT_SLICE_BYTES = 8 << 20
_MAX_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class ScoringSettings:
    """Training runs ``em_rounds`` EM iterations, with the vocabulary weights as a prior worth
    ``prior_pieces`` pseudo-counts. ``frequent_words`` caps the size of the broadcast table and does
    not affect results."""

    em_rounds: int = 2
    prior_pieces: float = 10_000
    frequent_words: int = 250_000


def score_documents(
    docs: DataFrame,
    vocabulary: PieceModel,
    held_out: Column | bool = False,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. The result
    contains ``doc_id``, ``held_out`` and:

    * ``n_tokens``: the number of tokens in the document.
    * ``n_known``: how many of those tokens were seen in training.
    * ``train_tokens``: the total number of training tokens.
    * ``base_score``: the log10 probability under a word unigram model with add-one smoothing.
    * ``score``: the log10 probability under the subword model, summed over all segmentations.

    Null or empty text yields only the end-of-text token. Rows are not deduplicated. If there are no
    training rows, the original vocabulary weights are used.
    """
    held_out = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    texts = docs.select(F.col("doc_id").cast("long"), held_out, "text")
    with scratch_tables(docs.sparkSession) as store:
        counts = store(word_counts(texts))
        train_counts = counts.filter(F.col("in_training") > 0)
        train_tokens, n_distinct = (
            train_counts.agg(F.sum("in_training"), F.count("*")).fillna(0).first()
        )
        model = vocabulary
        for _ in range(settings.em_rounds):
            model = vocabulary.adapted(
                _expected_counts(train_counts, model), settings.prior_pieces
            )

        word_scores = store(
            _with_scores(counts, model).withColumns(
                {
                    "n_known": (F.col("in_training") > 0).cast("double"),
                    "base_score": F.log10(
                        (F.col("in_training") + 1) / (train_tokens + n_distinct + 1)
                    ),
                }
            )
        )
        doc_scores = _sum_token_scores(
            texts, word_scores, settings.frequent_words, store
        ).select(
            "doc_id",
            "held_out",
            "n_tokens",
            F.col("n_known").cast("long"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
        return materialize_as_table(doc_scores)


def word_counts(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in the training texts (``in_training``) and in all texts (``in_all``)."""
    partial_counts = tasks.map_slices(
        texts,
        _count_words,
        "word string, in_training long, in_all long",
        size=_TEXT_SLICE_BYTES,
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("in_training", "in_all"))
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_words(docs: pa.RecordBatch) -> tasks.Columns:
    tokens = _tokenize(docs["text"])
    is_training = np.repeat(
        ~docs["held_out"].to_numpy(zero_copy_only=False), tokens.sizes
    )
    train_counts = np.bincount(
        tokens.codes[is_training], minlength=len(tokens.vocabulary)
    )
    return [tokens.vocabulary, train_counts, tokens.counts()]


def _expected_counts(train_counts: DataFrame, model: PieceModel) -> np.ndarray:
    broadcast_model = train_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batch: pa.RecordBatch) -> tasks.Columns:
        lattices = Lattices(broadcast_model.value, batch["word"])
        piece_counts = lattices.expected_counts(batch["in_training"].to_numpy())
        return [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]]

    schema = "piece long, uses double"
    partial_counts = tasks.map_slices(
        train_counts, count_pieces, schema, "word", _LATTICE_SLICE_BYTES
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def _with_scores(counts: DataFrame, model: PieceModel) -> DataFrame:
    broadcast_model = counts.sparkSession.sparkContext.broadcast(model)

    def score_words(batch: pa.RecordBatch) -> tasks.Columns:
        scores = Lattices(
            broadcast_model.value, batch["word"]
        ).log_probabilities() / math.log(10)
        return [*batch.columns, scores]

    schema = "word string, in_training long, in_all long, score double"
    return tasks.map_slices(counts, score_words, schema, "word", _LATTICE_SLICE_BYTES)


def _sum_token_scores(
    texts: DataFrame, word_scores: DataFrame, top_k: int, store: Store
) -> DataFrame:
    """Sum the per-token measures for each document."""
    short_words = word_scores.filter(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    top_words = select_bottom_k(short_words, top_k, 1 / F.col("in_all"), "word").select(
        "word", *_MEASURES
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        top_words.toArrow().combine_chunks()
    )

    def sum_frequent_word_scores(docs: pa.RecordBatch) -> tasks.Columns:
        tokens = _tokenize(docs["text"])
        lookup = broadcast_lookup.value
        lookup_rows = (
            pc.index_in(tokens.vocabulary, lookup["word"])
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        is_rare = lookup_rows < 0
        doc_indices, lookup_rows = tokens.owners()[~is_rare], lookup_rows[~is_rare]
        measures = (lookup[name].to_numpy()[lookup_rows] for name in _MEASURES)
        totals = [np.bincount(doc_indices, values, len(docs)) for values in measures]
        rare_tokens = tokens.vocabulary.take(tokens.codes[is_rare])
        rare_words = arrays.to_list_array(
            rare_tokens, arrays.sizes_to_offsets(is_rare)[tokens.bounds]
        )
        return [docs["doc_id"], docs["held_out"], tokens.sizes, *totals, rare_words]

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known double, base_score double, "
        "score double, rare_words array<string>"
    )
    partial_scores = tasks.map_slices(
        texts, sum_frequent_word_scores, schema, size=_TEXT_SLICE_BYTES
    )
    partial_scores = store(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(F.struct(*(F.sum(name).alias(name) for name in _MEASURES)).alias("rest"))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rest.{name}", F.lit(0)) for name in _MEASURES
    }
    return partial_scores.join(rare_scores, "row", "left").withColumns(totals)
