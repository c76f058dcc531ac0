"""Exact substring deduplication across documents, using suffix automata.

Reference shards contain text from earlier documents. Later documents are matched against the
shards' suffix automata, and every maximal match of at least ``min_words`` words is removed.

Matching every document against every shard would be quadratic, so each passage is routed only to
the shard that can match it. Every window of ``min_words`` words has an *anchor* (a minimizer): the
smallest hash of its short n-grams. Equal windows have equal anchors, so the first document with an
anchor is the reference for all windows that share it. Windows that do not match the reference may
still duplicate each other. These few go through a second pass, where each window is its own anchor.
Hashes are used only for routing; the automata compare the actual words.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.frames import broadcast_if_under_byte_limit, union_all
from meterhouse.llm import arrays, tasks
from meterhouse.llm.suffix_automaton import MAX_BYTES_PER_SYMBOL, SuffixAutomaton
from meterhouse.llm.words import Words, is_space, split_words
from meterhouse.session import Store, materialize_as_table, scratch_tables

# A passage is a slice of a document's text beginning at word offset ``start``.
_PASSAGE_KEY_COLUMNS = ["doc_id", "version", "start"]
_ANCHOR_SCHEMA = (
    "doc_id long, version int, start int, repeated boolean, leader long, windows int, anchor long, "
    "first int"
)
_MATCH_SCHEMA = "doc_id long, version int, start int, stop int, text string"
_SEPARATOR, _UNKNOWN = -1, -2


@dataclass(frozen=True)
class SubstringSettings:
    """Minimum duplicate length (``min_words``), plus sizing options that do not affect results.

    A reference shard contains about ``shard_words`` words. The automata are broadcast if their
    worst-case size is within ``max_broadcast_bytes``. Otherwise, each shard is shuffled only to the
    tasks that need it, with about ``lane_words`` words matched per salt bucket.
    """

    min_words: int = 13
    shard_words: int = 50_000
    lane_words: int = 500_000
    max_broadcast_bytes: int = 64 << 20


def substring_dedup_report(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and removed ``spans``.

    A word is removed if it is in a sequence of ``min_words`` words that also occurs in a document
    with a smaller id. Words are compared exactly, ignoring the whitespace between them, against the
    original input. Each span is removed with its trailing whitespace; all other text is preserved.

    Null, empty and short texts are returned unchanged. Duplicates within a document are kept. Rows
    with the same id are not deduplicated against each other, and rows with a null id are neither
    modified nor used as references.
    """
    return _with_deduplicated_text(docs, settings).select("doc_id", "cut.*", "spans")


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as described in :func:`substring_dedup_report`."""
    deduplicated_doc = F.col("document").withField("text", F.col("cut.text"))
    return (
        _with_deduplicated_text(docs, settings)
        .select(deduplicated_doc.alias("document"))
        .select("document.*")
    )


def find_duplicate_spans(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``spans`` for documents that duplicate earlier text.

    Spans are sorted, half-open ranges of word offsets. Spans from different sources may overlap.
    """
    passages = tasks.documents(docs).dropna().withColumn("start", F.lit(0))
    anchor_words = max(1, settings.min_words // 2)
    span_dfs = []
    with scratch_tables(docs.sparkSession) as store:
        while not span_dfs or not passages.isEmpty():
            routed = store(
                _route_passages_by_source(passages, anchor_words, settings, store)
            )
            matches = store(_match_against_shards(routed, settings, store))
            span_dfs.append(matches.filter(F.col("text").isNull()))
            passages = matches.filter(F.col("text").isNotNull()).drop("stop")
            anchor_words = settings.min_words
        spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
        return materialize_as_table(
            union_all(span_dfs).groupBy("doc_id", "version").agg(spans)
        )


@dataclass(frozen=True)
class ReferenceShard:
    """A suffix automaton over the dictionary-encoded words of a set of reference passages."""

    vocabulary: pa.Array
    automaton: SuffixAutomaton

    @classmethod
    def build(cls, texts: pa.Array) -> ReferenceShard:
        words = Words.split(texts.unique())
        sequence = np.insert(words.codes, words.bounds[1:], _SEPARATOR)
        return cls(words.vocabulary, SuffixAutomaton.build(sequence.tolist()))

    def match(self, passages: pa.RecordBatch, min_words: int) -> tasks.Columns:
        """Split passages into maximal matches (with null text) and unmatched segments."""
        encoded_texts = passages["text"].dictionary_encode()
        words = Words.split(encoded_texts.dictionary)
        shard_codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        match_lengths = self.automaton.matching_statistics(
            shard_codes[words.codes].tolist()
        )
        is_duplicate = match_lengths[min_words - 1 :] >= min_words
        text_ids, run_starts, run_stops, is_match = _find_window_runs(
            words, is_duplicate, min_words
        )
        run_stops += min_words - 1

        sizes = (run_stops - run_starts) * ~is_match
        codes = words.codes[
            arrays.concat_ranges(words.bounds[text_ids] + run_starts, sizes)
        ]
        unmatched_words = arrays.to_list_array(
            words.vocabulary.take(codes), arrays.sizes_to_offsets(sizes)
        )
        unmatched_text = pc.if_else(
            is_match, None, pc.binary_join(unmatched_words, " ")
        )

        text_codes = encoded_texts.indices.to_numpy()
        run_counts = np.bincount(text_ids, minlength=len(words.sizes))
        run_ids = arrays.concat_ranges(
            arrays.sizes_to_offsets(run_counts)[text_codes], run_counts[text_codes]
        )
        rows = arrays.sizes_to_segment_ids(run_counts[text_codes])
        doc_id, version, start = (
            passages.select(_PASSAGE_KEY_COLUMNS).take(rows).columns
        )
        return [
            doc_id,
            version,
            run_starts[run_ids] + start,
            run_stops[run_ids] + start,
            unmatched_text.take(run_ids),
        ]


def _find_window_runs(
    words: Words, values: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Run-length encode window ``values``, returning each run's text index, start, stop and value."""
    windows = np.flatnonzero(words.remaining() >= min_words)
    values = values[windows]
    text_ids = words.owners()[windows]
    run_offsets = np.flatnonzero(
        arrays.run_start_mask(values) | arrays.run_start_mask(text_ids)
    )
    starts = windows[run_offsets] - words.bounds[text_ids[run_offsets]]
    return (
        text_ids[run_offsets],
        starts,
        starts + np.diff(run_offsets, append=len(windows)),
        values[run_offsets],
    )


def _find_anchor_runs(
    passages: pa.RecordBatch, anchor_words: int, min_words: int
) -> tasks.Columns:
    """Return one row for each run of consecutive windows with the same anchor.

    ``repeated`` is true if the anchor occurs in several documents in the batch. ``leader`` is the
    smallest id among those documents, and is null for that document itself.
    """
    words = Words.split(passages["text"])
    ngram_hashes = arrays.hash_ngrams(words.hashes(), anchor_words).view(np.int64)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, min_words - anchor_words + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    rows, run_starts, run_stops, anchors = _find_window_runs(
        words, min_hashes, min_words
    )

    doc_ids = passages["doc_id"].to_numpy()[rows]
    anchor_codes = pa.array(anchors).dictionary_encode().indices
    min_ids = np.full_like(doc_ids, doc_ids.max(initial=0))
    max_ids = np.full_like(doc_ids, doc_ids.min(initial=0))
    np.minimum.at(min_ids, anchor_codes, doc_ids)
    np.maximum.at(max_ids, anchor_codes, doc_ids)
    leaders = pa.array(min_ids[anchor_codes], mask=min_ids[anchor_codes] == doc_ids)
    keys = passages.select(_PASSAGE_KEY_COLUMNS).take(rows).columns
    return [
        *keys,
        (min_ids < max_ids)[anchor_codes],
        leaders,
        run_stops - run_starts,
        anchors,
        run_starts,
    ]


def _with_sources(runs: DataFrame, shard_words: int) -> DataFrame:
    """Keep runs whose anchor occurs in several documents, adding its first location as ``source``.

    To avoid skew from very common anchors, only each batch's first document for an anchor is
    aggregated across batches. The result is then propagated to the rest of its batch.
    """
    doc_id = F.col("doc_id")
    across_batches = Window.partitionBy("anchor", "leader")
    within_batch = Window.partitionBy("anchor", F.coalesce("leader", doc_id))
    # Split long documents into several source blocks, which can go to different shards.
    block = F.floor((F.col("start") + F.col("first")) / shard_words)
    location = F.struct(doc_id, block.alias("block"))
    in_multiple_batches = F.min(doc_id).over(across_batches) < F.max(doc_id).over(
        across_batches
    )
    return (
        runs.withColumn("shared", F.col("repeated") | in_multiple_batches)
        .filter("shared")
        .withColumn("home", F.min(location).over(across_batches))
        .withColumn("home", F.min("home").over(within_batch))
        .select(
            *_PASSAGE_KEY_COLUMNS,
            "first",
            (F.col("first") + F.col("windows")).alias("stop"),
            F.xxhash64("home").alias("source"),
            (doc_id == F.col("home.doc_id")).alias("is_reference"),
        )
    )


def _route_passages_by_source(
    passages: DataFrame, anchor_words: int, settings: SubstringSettings, store: Store
) -> DataFrame:
    """Extract the maximal passage segments whose windows all have the same source."""
    find_runs = partial(
        _find_anchor_runs, anchor_words=anchor_words, min_words=settings.min_words
    )
    runs = _with_sources(
        tasks.map_slices(passages, find_runs, _ANCHOR_SCHEMA), settings.shard_words
    )

    routing_keys = [*_PASSAGE_KEY_COLUMNS, "source", "is_reference"]
    run_window = Window.partitionBy(*routing_keys).orderBy("first")
    segments = (
        runs.repartition(*_PASSAGE_KEY_COLUMNS)
        .withColumn(
            "after_gap", F.col("first") > F.lag("stop", default=-1).over(run_window)
        )
        .withColumn("piece", F.count_if("after_gap").over(run_window))
        .groupBy(*routing_keys, "piece")
        .agg(
            F.min("first").alias("first"),
            (F.max("stop") - F.min("first") + (settings.min_words - 1)).alias(
                "n_words"
            ),
        )
        .groupBy(*_PASSAGE_KEY_COLUMNS)
        .agg(
            F.collect_list(
                F.struct("source", "is_reference", "first", "n_words")
            ).alias("pieces")
        )
    )
    return (
        passages.join(store(segments), _PASSAGE_KEY_COLUMNS)
        .select(*_PASSAGE_KEY_COLUMNS, "pieces", split_words("text").alias("words"))
        .select(*_PASSAGE_KEY_COLUMNS, "words", F.inline("pieces"))
        .select(
            "doc_id",
            "version",
            (F.col("start") + F.col("first")).alias("start"),
            F.array_join(F.slice("words", F.col("first") + 1, "n_words"), " ").alias(
                "text"
            ),
            "n_words",
            "source",
            "is_reference",
        )
    )


def _match_against_shards(
    routed: DataFrame, settings: SubstringSettings, store: Store
) -> DataFrame:
    """Hash sources into shards and match each non-reference passage against its shard's automaton."""
    n_symbols, text_bytes = (
        routed.filter("is_reference")
        .agg(F.sum(F.col("n_words") + 1), F.sum(F.octet_length("text")))
        .fillna(0)
        .first()
    )
    n_shards = max(1, math.ceil(n_symbols / settings.shard_words))
    routed = routed.withColumn("shard", F.pmod("source", F.lit(n_shards))).drop(
        "source"
    )
    # The vocabulary size is bounded by the text size plus a 32-bit offset per word.
    if (
        n_symbols * (MAX_BYTES_PER_SYMBOL + 4) + text_bytes
        <= settings.max_broadcast_bytes
    ):
        return _match_with_broadcast(routed, settings.min_words)
    return _match_with_salted_shuffle(routed, settings, store)


def _match_with_broadcast(routed: DataFrame, min_words: int) -> DataFrame:
    def build_shard(batch: pa.RecordBatch) -> tasks.Columns:
        return [batch["shard"][:1], [pickle.dumps(ReferenceShard.build(batch["text"]))]]

    references = routed.filter("is_reference")
    serialized_shards = tasks.map_groups(
        references, ["shard"], build_shard, "shard long, data binary"
    )
    automata = routed.sparkSession.sparkContext.broadcast(
        {shard_id: pickle.loads(data) for shard_id, data in serialized_shards.collect()}
    )

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for passages in batches:
            shard_ids = passages["shard"].to_numpy()
            for shard_id in np.unique(shard_ids):
                yield automata.value[shard_id].match(
                    passages.filter(shard_ids == shard_id), min_words
                )

    return tasks.map_partitions(
        routed.filter(~F.col("is_reference")), match_partition, _MATCH_SCHEMA
    )


def _match_with_salted_shuffle(
    routed: DataFrame, settings: SubstringSettings, store: Store
) -> DataFrame:
    def match_bucket(bucket: pa.RecordBatch) -> tasks.Columns:
        shard = ReferenceShard.build(bucket["text"].filter(bucket["is_reference"]))
        candidates = bucket.filter(pc.invert(bucket["is_reference"]))
        return shard.match(candidates, settings.min_words)

    n_buckets = F.ceil(F.sum("n_words") / settings.lane_words)
    bucket_counts = routed.groupBy("shard").agg(n_buckets.alias("lanes"))
    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    row_salt = F.array(F.pmod(F.xxhash64(*_PASSAGE_KEY_COLUMNS), "lanes"))
    salted = routed.join(
        broadcast_if_under_byte_limit(store(bucket_counts)), "shard"
    ).withColumn(
        "lane", F.explode(F.when(F.col("is_reference"), all_salts).otherwise(row_salt))
    )
    return tasks.map_groups(salted, ["shard", "lane"], match_bucket, _MATCH_SCHEMA)


def _with_deduplicated_text(docs: DataFrame, settings: SubstringSettings) -> DataFrame:
    spans = find_duplicate_spans(docs, settings)
    remove_spans_udf = tasks.struct_udf(
        docs.sparkSession, _remove_spans, "text string, n_words long, n_removed long"
    )
    return (
        tasks.pack_documents(docs)
        .join(spans, ["doc_id", "version"], "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .withColumn(
            "cut",
            remove_spans_udf(F.struct(F.col("document.text").alias("text"), "spans")),
        )
    )


def _remove_spans(docs: pa.RecordBatch) -> tasks.Columns:
    data, byte_offsets = arrays.get_bytes_and_offsets(docs["text"])
    space_mask = is_space(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[byte_offsets] = True
    word_starts = np.flatnonzero(
        ~space_mask & (is_text_start[:-1] | np.roll(space_mask, 1))
    )
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    n_words = np.diff(word_offsets)

    span_starts, span_stops = (
        field.to_numpy() for field in docs["spans"].flatten().flatten()
    )
    text_ids = arrays.sizes_to_segment_ids(docs["spans"].value_lengths().to_numpy())
    is_removed = np.zeros(len(word_starts), bool)
    is_removed[
        arrays.concat_ranges(
            word_offsets[text_ids] + span_starts, span_stops - span_starts
        )
    ] = True

    word_stops = np.minimum(
        np.append(word_starts, len(data))[1:], np.repeat(byte_offsets[1:], n_words)
    )
    removed_bytes = (word_stops - word_starts) * is_removed
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        arrays.concat_ranges(word_starts[is_removed], removed_bytes[is_removed])
    ] = False
    texts = arrays.to_binary_array(
        data[keep_mask],
        byte_offsets - arrays.sizes_to_offsets(removed_bytes)[word_offsets],
    )
    texts = pc.if_else(docs["text"].is_valid(), texts.view(pa.string()), None)
    return [texts, n_words, arrays.sums(is_removed, word_offsets)]
