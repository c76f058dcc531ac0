"""Detect benchmark items in documents in pure Spark SQL, even with changed numbers, names or units.

Both sides are normalised to templates: "Ann has 3 kg of rice" becomes "<name> has <number> <unit>
of rice". They are joined on hashes of sliding template windows. Each match seeds an alignment of
all windows that agree at the same document-to-item offset. Its placeholder slots are then
validated: a re-parameterised question must substitute each value consistently and keep distinct
names distinct.

Document windows are generated and probed in the scan stage. Unless the benchmark is too large to
broadcast, only matching windows are shuffled. Only documents with a match are tokenized again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.frames import broadcast_if_under_byte_limit, join_null_safe
from meterhouse.llm.words import split_words
from meterhouse.session import materialize_as_table, scratch_tables

PLACEHOLDERS = NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"

# English number words, unit words, and stop words that are not names even when capitalised.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty
    fifty sixty seventy eighty ninety hundred thousand million
""".split()
UNIT_WORDS = """
    $ € £ ¥ % ° cent cents dollar dollars euro euros percent degree degrees
    mm cm km meter meters metre metres kilometers kilometres inch inches foot feet yard yards mile
    miles mg kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups gallon gallons mph
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()
COMMON_WORDS = """
    a after an and are as at be before but by calculate can do does each every find for from given
    he her his how i if in is it of on or she suppose that the their then there these they this to
    was we what when where which who why with you
""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,6}|[$€£¥%°]"
_DOC_KEY_COLUMNS = ["doc_id", "digest"]


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching thresholds. ``window`` is the sliding window size in tokens.

    A window with fewer than ``min_literals`` non-placeholder tokens must match verbatim to seed an
    alignment, but a template match is enough to extend one.
    An alignment is contamination if it covers ``min_tokens`` tokens, or all of a shorter item.
    """

    window: int = 8
    min_literals: int = 3
    min_tokens: int = 13


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Check each document against ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``contaminated``, the count (``n_items``) and ``item_ids`` of the matched
    items, the ``longest_match`` in tokens, and ``reparameterised``, which is true if some item
    matched only with substituted values. Case and punctuation are ignored.

    Null or empty texts are never contaminated. Items shorter than a window must match verbatim and
    in full, items without tokens never match, and duplicate items count once. Rows with a null or
    duplicate id are each evaluated on their own text.
    """
    matches = find_contamination(docs, benchmark, settings)
    doc_stats = matches.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("n_tokens").alias("longest_match"),
        F.max("reparameterised").alias("reparameterised"),
    )
    return join_null_safe(
        docs.select(*_build_doc_key()), doc_stats, _DOC_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("longest_match", F.lit(0)).cast("long").alias("longest_match"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated."""
    contaminated_keys = broadcast_if_under_byte_limit(
        find_contamination(docs, benchmark, settings).select(*_DOC_KEY_COLUMNS)
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), *_build_doc_key())
    return join_null_safe(
        keyed_docs, contaminated_keys, _DOC_KEY_COLUMNS, "left_anti"
    ).select("document.*")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per document and matched item: ``doc_id``, the text's ``digest``,
    ``item_id``, the ``n_tokens`` of the longest alignment, and ``reparameterised``."""
    with scratch_tables(docs.sparkSession) as store:
        texts = docs.select(*_build_doc_key(), "text")
        items = store(_prepare_benchmark_items(benchmark))
        index = broadcast_if_under_byte_limit(
            store(_index_item_windows(items, settings))
        )
        starts = store(
            _find_alignment_starts(
                _hash_windows(texts, settings).drop("length").join(index, "hash")
            )
        )
        passages = _extract_candidate_passages(texts, starts).join(
            broadcast_if_under_byte_limit(items.drop("text")), "item"
        )
        has_substitution = F.exists("slots", lambda slot: slot["was"] != slot["is"])
        meets_min_length = F.size("pairs") >= F.least(
            F.lit(settings.min_tokens), "item_tokens"
        )
        matches = (
            _align_passages(passages, settings.window)
            .filter(
                meets_min_length
                & (
                    _has_consistent_substitutions(F.col("slots"))
                    | _has_verbatim_run(settings.min_tokens)
                )
            )
            .select(
                *_DOC_KEY_COLUMNS,
                "item_id",
                F.size("pairs").alias("n_tokens"),
                has_substitution.alias("changed"),
            )
        )
        short_items = items.filter(F.col("item_tokens").between(1, settings.window - 1))
        if lengths := short_items.agg(F.collect_set("item_tokens")).first()[0]:
            matches = matches.unionByName(
                _find_verbatim_matches(texts, short_items, lengths)
            )
        contamination = matches.groupBy(*_DOC_KEY_COLUMNS, "item_id").agg(
            F.max("n_tokens").alias("n_tokens"),
            F.min("changed").alias("reparameterised"),
        )
        return materialize_as_table(contamination)


def template_token(token: Column) -> Column:
    """Map a token to its placeholder or lowercase it. Other capitalised non-stop words are names."""
    word = F.lower(token)
    return (
        F.when(token.rlike(r"^\p{N}") | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNIT_WORDS), UNIT)
        .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}") & ~word.isin(COMMON_WORDS), NAME)
        .otherwise(word)
    )


def _build_doc_key() -> list[Column]:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest")]


def _hash_windows(texts: DataFrame, settings: DecontaminationSettings) -> DataFrame:
    """Return one row per window with its ``start``, template ``hash`` and the text's ``length``.

    Windows are built by zipping shifted token arrays, so no exploded row carries the full text.
    """
    keys = [name for name in texts.columns if name != "text"]
    size = settings.window
    n_windows = F.greatest(F.size("tokens") - size + 1, F.lit(0))
    shifted = [
        F.slice(name, i + 1, n_windows)
        for name in ("kinds", "tokens")
        for i in range(size)
    ]
    fields = [F.col("window")[str(i)] for i in range(len(shifted))]
    token_hashes = fields[:size]
    tokens = F.array(*fields[size:])
    n_literals = sum(token_hash.bitwiseAND(1) for token_hash in token_hashes)
    verbatim_hash = F.xxhash64(F.lower(F.array_join(tokens, " ")))
    window_hash = F.when(
        n_literals >= settings.min_literals, F.xxhash64(*token_hashes)
    ).otherwise(verbatim_hash)
    return (
        texts.select(*keys, split_words("text", _TOKEN_PATTERN).alias("tokens"))
        .withColumn(
            "kinds",
            F.transform(F.transform("tokens", template_token), _hash_template_token),
        )
        # A separate projection keeps the codegen loop over the windows small enough to compile.
        .select(
            *keys,
            F.size("tokens").alias("length"),
            F.arrays_zip(*shifted).alias("windows"),
        )
        .select(*keys, "length", F.posexplode_outer("windows").alias("start", "window"))
        .select(*keys, "length", "start", window_hash.alias("hash"))
        .filter(F.col("start").isNotNull())
    )


def _hash_template_token(template: Column) -> Column:
    """Hash a template token, setting the lowest bit to 1 for literals and 0 for placeholders."""
    return F.shiftleft(F.xxhash64(template), 1) + (~template.startswith("<")).cast(
        "long"
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items and add a digest (``item``), ``template``, ``item_words`` and token count."""
    tokens = split_words("text", _TOKEN_PATTERN)
    distinct_items = benchmark.select("item_id", "text").distinct()
    return distinct_items.select(
        "*",
        F.xxhash64("text").alias("item"),
        F.transform(tokens, template_token).alias("template"),
        F.transform(tokens, lambda token: F.lower(token)).alias("item_words"),
        F.size(tokens).alias("item_tokens"),
    )


def _index_item_windows(
    items: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Index item windows in original, lower and title case, since case affects name detection."""
    case_variants = F.explode(
        F.array("text", F.lower("text"), F.initcap("text"))
    ).alias("text")
    windows = _hash_windows(items.select("item", case_variants), settings)
    return windows.withColumnRenamed("start", "item_start").distinct()


def _find_alignment_starts(hits: DataFrame) -> DataFrame:
    """Group hits into per-document ``starts``: an item, an offset and its ``matched`` windows."""
    return (
        hits.groupBy(
            *_DOC_KEY_COLUMNS,
            "item",
            "length",
            (hits["start"] - hits["item_start"]).alias("offset"),
        )
        .agg(F.collect_set("item_start").alias("matched"))
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("item", "length", "offset", "matched")).alias(
                "starts"
            )
        )
    )


def _extract_candidate_passages(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """Return one row per start, with the ``passage`` of document tokens that overlaps the item."""

    def with_passage(start: Column) -> Column:
        begin = F.greatest(start["offset"], F.lit(0))
        end = start["offset"] + start["length"]
        return start.withField("passage", F.slice("tokens", begin + 1, end - begin))

    return (
        join_null_safe(
            texts, broadcast_if_under_byte_limit(starts), _DOC_KEY_COLUMNS, "inner"
        )
        .select(
            *_DOC_KEY_COLUMNS,
            "starts",
            split_words("text", _TOKEN_PATTERN).alias("tokens"),
        )
        .select(*_DOC_KEY_COLUMNS, F.inline(F.transform("starts", with_passage)))
    )


def _align_passages(passages: DataFrame, window_size: int) -> DataFrame:
    """Return the aligned token ``pairs`` and placeholder ``slots`` per document, item and offset.

    Outside the matched windows, tokens are compared with the item's original template, because in
    title case nearly every word becomes a name and would match any other.
    """

    def build_pair(token: Column, index: Column) -> Column:
        item_position = F.greatest(-F.col("offset"), F.lit(0)) + index
        return F.struct(
            item_position.alias("place"),
            template_token(token).alias("kind"),
            F.get("item_words", item_position).alias("was"),
            F.lower(token).alias("is"),
        )

    def is_match(pair: Column) -> Column:
        return (pair["was"] == pair["is"]) | (
            pair["kind"] == F.get("template", pair["place"])
        )

    def is_aligned(window: Column) -> Column:
        has_hash_match = F.array_contains("matched", window[0]["place"])
        return (F.size(window) == window_size) & (
            has_hash_match | F.forall(window, is_match)
        )

    alignment_keys = [*_DOC_KEY_COLUMNS, "item_id", "item", "item_tokens", "offset"]
    windows = F.transform(
        "facing", lambda _, index: F.slice("facing", index + 1, window_size)
    )
    return (
        passages.withColumn("facing", F.transform("passage", build_pair))
        .select(
            *alignment_keys,
            F.explode(F.flatten(F.filter(windows, is_aligned))).alias("pair"),
        )
        .groupBy(*alignment_keys)
        .agg(F.sort_array(F.collect_set("pair")).alias("pairs"))
        .withColumn(
            "slots", F.filter("pairs", lambda pair: pair["kind"].isin(*PLACEHOLDERS))
        )
    )


def _find_verbatim_matches(
    texts: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return one row per verbatim occurrence of an item, covering all ``lengths`` in one scan."""

    def hash_ngrams(length: int) -> Column:
        start_words = F.slice(
            "words", 1, F.greatest(F.size("words") - length + 1, F.lit(0))
        )
        return F.transform(
            start_words, lambda _, i: F.xxhash64(F.slice("words", i + 1, length))
        )

    words = F.transform(
        split_words("text", _TOKEN_PATTERN), lambda token: F.lower(token)
    )
    index = items.select(
        F.xxhash64("item_words").alias("hash"), "item_id", "item_tokens"
    )
    return (
        texts.select(*_DOC_KEY_COLUMNS, words.alias("words"))
        .select(
            *_DOC_KEY_COLUMNS,
            F.explode(F.concat(*map(hash_ngrams, lengths))).alias("hash"),
        )
        .join(broadcast_if_under_byte_limit(index), "hash")
        .select(*_DOC_KEY_COLUMNS, "item_id", F.col("item_tokens").alias("n_tokens"))
        .withColumn("changed", F.lit(False))
    )


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that equal values stay equal and distinct names stay distinct after substitution."""

    def is_consistent(left: Column, right: Column) -> Column:
        equal_in_item = left["was"] == right["was"]
        equal_in_doc = left["is"] == right["is"]
        return F.when(equal_in_item, equal_in_doc).otherwise(
            ~equal_in_doc | (left["kind"] != NAME)
        )

    return F.forall(
        slots, lambda left: F.forall(slots, lambda right: is_consistent(left, right))
    )


def _has_verbatim_run(length: int) -> Column:
    """Check for ``length`` consecutive unchanged tokens, which is contamination in any context."""
    positions = F.filter("pairs", lambda pair: pair["was"] == pair["is"])["place"]
    end_positions = F.slice(positions, length, F.size(positions))
    spans = F.zip_with(positions, end_positions, lambda start, end: end - start)
    return F.coalesce(F.array_contains(spans, length - 1), F.lit(False))
