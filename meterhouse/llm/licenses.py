"""Detect licence notices with a positional inverted index, using only Spark SQL.

Each template word is indexed as a *posting* with its slot (offset in the template). The words with
the highest inverse document frequency (IDF) shared by a file and a template serve as probes, and
each probe occurrence yields a candidate start offset. The remaining postings are then intersected
with the file relative to that offset. A match must reach the minimum weighted coverage and contain
every key phrase as an exact word sequence.

The texts are read once and never shuffled. The index size depends only on the templates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from meterhouse.llm.words import ascii_lower, split_words
from meterhouse.session import materialize_as_table, scratch_tables

# Excludes ASCII spaces, punctuation, control characters and uppercase (text is lowercased first).
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTING_SCHEMA = "word int, template int, slot int, weight double, rarest_key_word int"
_TEMPLATE_SCHEMA = "template int, label string, confidence double, phrases array<struct<first int, length int>>"
_CANDIDATE_KEY_COLUMNS = ["file", "template"]


@dataclass(frozen=True)
class ScanSettings:
    """``probes`` is the number of probe words per file and template. ``slack`` is the maximum
    distance of a word from its expected position. ``min_coverage`` is the minimum fraction of the
    template's weight that a match must cover."""

    probes: int = 3
    slack: int = 3
    min_coverage: float = 0.5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, sorted ``labels`` and the top ``score`` per row.

    Each match has the zero-based word ``position`` of its first key phrase, the ``template`` index,
    the ``label`` and a ``score`` of at most 1. Matching ignores case and punctuation and reports
    every occurrence of every template. Texts with no match, including null or empty texts, get
    empty arrays and a score of 0. Duplicate rows are reported separately.
    """
    spark = docs.sparkSession
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    with scratch_tables(spark) as store:
        files = store(_build_positional_index(docs, vocabulary))
        postings, template_metadata = _build_template_index(
            templates, _compute_idf(files, vocabulary)
        )
        votes = _generate_offset_votes(
            files,
            create_local_dataframe(spark, postings, _POSTING_SCHEMA),
            {row[-1] for row in postings},
        )
        template_metadata = create_local_dataframe(
            spark, template_metadata, _TEMPLATE_SCHEMA
        )
        matches = _verify_matches(
            _align_votes_to_seeds(votes, settings), template_metadata, settings
        )
        matches_or_empty = F.coalesce("matches", F.array())
        report = files.join(matches, "file", "left").select(
            "doc_id",
            "n_words",
            matches_or_empty.alias("matches"),
            F.sort_array(F.array_distinct(matches_or_empty["label"])).alias("labels"),
            F.coalesce(F.array_max(matches_or_empty["score"]), F.lit(0.0)).alias(
                "score"
            ),
        )
        return materialize_as_table(report)


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def _build_positional_index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return the ``positions`` and ids (``words``) of the vocabulary words in each file."""
    tokens = F.col("tokens")
    vocab_positions = F.transform(
        tokens, lambda token, position: F.when(token.isin(vocabulary), position)
    )
    word_ids = F.transform(
        "positions",
        lambda pos: (F.array_position(F.lit(vocabulary), tokens[pos]) - 1).cast("int"),
    )
    return (
        docs.select("doc_id", split_words(ascii_lower("text"), WORD).alias("tokens"))
        .withColumn("positions", F.array_compact(vocab_positions))
        .select(
            F.monotonically_increasing_id().alias("file"),
            F.col("doc_id").cast("long"),
            F.size(tokens).cast("long").alias("n_words"),
            "positions",
            word_ids.alias("words"),
        )
    )


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute IDF over all files, smoothed so that a word in every file has a nonzero weight."""
    file_words = files.select(F.explode(F.array_distinct("words")).alias("word"))
    doc_freqs = dict(file_words.groupBy("word").count().collect())
    n_files = files.count()
    return {
        word: 1 + math.log((1 + n_files) / (1 + doc_freqs.get(word_id, 0)))
        for word_id, word in enumerate(vocabulary)
    }


def _build_template_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> tuple[list[tuple], list[tuple]]:
    """Build the posting rows and the template metadata rows."""
    word_ids = {word: word_id for word_id, word in enumerate(idf)}
    postings, template_metadata = [], []
    for template_id, template in enumerate(templates):
        words, phrases = _words(template.text), [
            _words(phrase) for phrase in template.key_phrases
        ]
        spans = [
            {"first": _find_phrase_offset(phrase, words), "length": len(phrase)}
            for phrase in phrases
        ]
        template_metadata.append(
            (template_id, template.label, template.confidence, spans)
        )
        rarest_word_id = word_ids[
            max((word for phrase in phrases for word in phrase), key=idf.get)
        ]
        total_idf = sum(map(idf.get, words))
        for slot, word in enumerate(words):
            postings.append(
                (
                    word_ids[word],
                    template_id,
                    slot,
                    idf[word] / total_idf,
                    rarest_word_id,
                )
            )
    return postings, template_metadata


def _find_phrase_offset(phrase: list[str], words: list[str]) -> int:
    for slot in range(len(words)):
        if words[slot : slot + len(phrase)] == phrase:
            return slot
    raise ValueError(f"the key phrase {' '.join(phrase)!r} is not part of its template")


def _generate_offset_votes(
    files: DataFrame, postings: DataFrame, keyword_ids: set[int]
) -> DataFrame:
    """Return one vote per word occurrence and matching posting, with the implied ``start`` offset.

    A file missing a template's rarest key-phrase word cannot match it, so those votes are pruned.
    """
    present_keywords = F.array_intersect(F.lit(sorted(keyword_ids)), "words")
    return (
        files.select("file", "positions", "words", present_keywords.alias("key_words"))
        .filter(F.size("key_words") > 0)
        .select("file", "key_words", F.inline(F.arrays_zip("positions", "words")))
        .toDF("file", "key_words", "position", "word")
        .join(F.broadcast(postings), "word")
        .filter(F.array_contains("key_words", F.col("rarest_key_word")))
        .select(
            *_CANDIDATE_KEY_COLUMNS,
            "word",
            "slot",
            "weight",
            F.expr("position - slot").alias("start"),
        )
    )


def _align_votes_to_seeds(votes: DataFrame, settings: ScanSettings) -> DataFrame:
    """Collect the votes within ``slack`` of each ``seed``, a start offset implied by a probe."""
    weight_window = Window.partitionBy(*_CANDIDATE_KEY_COLUMNS).orderBy(
        F.desc("weight"), "word"
    )
    nearby_starts = F.sequence(
        F.col("start") - settings.slack, F.col("start") + settings.slack
    )
    return (
        votes.repartition("file")
        .withColumn("is_probe", F.dense_rank().over(weight_window) <= settings.probes)
        .withColumn("seed", F.explode(nearby_starts))
        .groupBy(*_CANDIDATE_KEY_COLUMNS, "seed")
        .agg(
            F.max(F.col("is_probe") & (F.col("start") == F.col("seed"))).alias(
                "is_proposed"
            ),
            F.sort_array(F.collect_list(F.struct("slot", "start", "weight"))).alias(
                "votes"
            ),
        )
        .filter("is_proposed")
    )


def _verify_matches(
    candidates: DataFrame, template_metadata: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Filter candidates by coverage and key phrases, and return the sorted ``matches`` per file."""
    slots = F.array_distinct(
        F.transform("votes", lambda vote: vote.dropFields("start"))
    )
    coverage = F.round(
        F.aggregate(slots, F.lit(0.0), lambda acc, slot: acc + slot["weight"]), 9
    )
    has_all_phrases = F.forall(
        "phrases", lambda phrase: _phrase_position(phrase).isNotNull()
    )
    match = F.struct("position", "template", "label", "score")
    return (
        candidates.withColumn("coverage", coverage)
        .filter(F.col("coverage") >= settings.min_coverage)
        .join(F.broadcast(template_metadata), "template")
        .filter(has_all_phrases)
        .groupBy(
            *_CANDIDATE_KEY_COLUMNS,
            "label",
            _phrase_position(F.col("phrases")[0]).alias("position"),
        )
        .agg(F.max(F.col("confidence") * F.col("coverage")).alias("score"))
        .groupBy("file")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def _phrase_position(phrase: Column) -> Column:
    """Return the position of the exact phrase match nearest the seed, or null if there is none."""
    first, length = phrase["first"], phrase["length"]
    starts = F.filter(
        "votes", lambda vote: vote["slot"].between(first, first + length - 1)
    )["start"]
    exact_starts = F.filter(
        starts,
        lambda start: F.size(starts) - F.size(F.array_remove(starts, start)) == length,
    )
    by_distance = F.transform(
        exact_starts, lambda start: F.array(F.abs(start - F.col("seed")), start)
    )
    return F.array_min(by_distance)[1] + first
