"""Store a corpus's token ids as wavelet-matrix shards that support access, count and search.

A store is a directory. ``shards`` holds one Zstandard-compressed Parquet file per shard, with a
single row: the shard's document ids and lengths, its alphabet (token ids by descending frequency),
and the bit planes of its tokens' indices in that alphabet. Frequent tokens get small indices, so
the high-order planes are mostly zeros and compress well. ``parts`` records the corpus offset of
each range partition; it is written last, and a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterhouse.functions.frames import broadcast_if_under_byte_limit
from meterhouse.llm import arrays, tasks
from meterhouse.llm.byte_level import PreTokenizer, Vocabulary, to_byte_level_strings
from meterhouse.llm.wavelet import WaveletMatrix, build_planes

_TEXT_SLICE_BYTES = 2 << 20
_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, lengths array<long>, alphabet array<int>, "
    "planes binary"
)
_PARTITION_SCHEMA = "part int, part_start long"


class TokenStore:
    """The tokens of all documents in ascending ``doc_id`` order, with 0-based global positions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partitions = spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts")
        shards = _read_shards(spark, path).join(
            broadcast_if_under_byte_limit(partitions), "part"
        )
        self._shards = shards.withColumn("start", F.col("part_start") + F.col("offset"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Encode the texts with a byte-level BPE tokenizer and write them to a new directory.

        Every document ends with ``end_id``; a null or empty text yields only that token. Rows with
        duplicate ids are ordered by text hash, and null ids sort last. A shard holds whole
        documents and is flushed soon after it reaches ``shard_tokens`` tokens.
        """
        spark = docs.sparkSession
        pre_tokenizer = PreTokenizer(Vocabulary.read(tokenizer_path))
        encoder_args = spark.sparkContext.broadcast(
            (Tokenizer.from_file(tokenizer_path), pre_tokenizer)
        )

        def build_shards(slices: Iterable[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            encoder = CachingEncoder(*encoder_args.value)
            offset = 0
            encoded = (
                (batch["doc_id"], encoder.encode(batch["text"])) for batch in slices
            )
            for doc_ids, token_ids in _coalesce_batches(encoded, shard_tokens):
                end_offsets = token_ids.offsets.to_numpy()[1:]
                tokens = np.insert(token_ids.values.to_numpy(), end_offsets, end_id)
                lengths = np.diff(end_offsets, prepend=0) + 1
                row = (
                    offset,
                    len(tokens),
                    doc_ids.to_pylist(),
                    lengths,
                    *_encode_shard(tokens),
                )
                yield [[value] for value in row]
                offset += len(tokens)

        sort_keys = [F.asc_nulls_last("doc_id"), "version"]
        sorted_docs = (
            tasks.documents(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        slice_bytes = min(shard_tokens, _TEXT_SLICE_BYTES)
        shards = tasks.map_partitions(
            sorted_docs, build_shards, _SHARD_SCHEMA, size=slice_bytes
        )
        writer = shards.withColumn("part", F.spark_partition_id()).write
        writer.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )

        # There is one row per task, so the unpartitioned window is cheap.
        totals = (
            _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
        )
        partition_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
        totals.select("part", partition_start.alias("part_start")).write.parquet(
            f"{path}/parts"
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""

        def read_documents(shard: Shard) -> tasks.Columns:
            tokens = shard.alphabet.astype("<u4")[shard.matrix.decode()]
            starts = shard.start + shard.bounds[:-1]
            lengths = np.diff(shard.bounds)
            return [
                shard.doc_ids,
                starts,
                lengths,
                arrays.to_binary_array(tokens, shard.bounds),
            ]

        return self._map(
            read_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for ``[start, stop)``, decoding only that range."""

        def read_tokens(shard: Shard) -> tasks.Columns:
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, shard.bounds[-1])
            )
            return [
                shard.start + positions,
                shard.alphabet[shard.matrix.access(positions)],
            ]

        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._map(read_tokens, "position long, token_id int", overlaps_range)

    def counts(self, token_id: int) -> DataFrame:
        """Count a token's ``occurrences`` per ``doc_id`` containing it, using only rank queries."""

        def count_occurrences(shard: Shard) -> tasks.Columns:
            counts = np.diff(shard.matrix.rank(shard.symbol(token_id), shard.bounds))
            return [shard.doc_ids.filter(counts > 0), counts[counts > 0]]

        contains_token = F.array_contains("alphabet", token_id)
        return self._map(
            count_occurrences, "doc_id long, occurrences long", contains_token
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``doc_id``, in-document ``index`` and corpus ``position`` of each occurrence."""

        def find_occurrences(shard: Shard) -> tasks.Columns:
            positions = shard.matrix.select(shard.symbol(token_id))
            doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
            return [
                shard.doc_ids.take(doc_indices),
                positions - shard.bounds[doc_indices],
                shard.start + positions,
            ]

        contains_token = F.array_contains("alphabet", token_id)
        return self._map(
            find_occurrences, "doc_id long, index long, position long", contains_token
        )

    def _map(
        self,
        func: Callable[[Shard], tasks.Columns],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        def process_shards(slices: Iterable[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            return (
                func(Shard(row)) for batch in slices for row in batch.to_struct_array()
            )

        return tasks.map_partitions(
            self._shards.filter(predicate), process_shards, schema, "planes"
        )


class Shard:
    """The contents of a single shard file in a token store."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.start = row["start"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.bounds = arrays.sizes_to_offsets(row["lengths"].values.to_numpy())
        self.alphabet = row["alphabet"].values.to_numpy()
        self.matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())

    def symbol(self, token_id: int) -> int:
        """Return a token's index in this shard's alphabet. The token must be present."""
        return int(np.flatnonzero(self.alphabet == token_id)[0])


class CachingEncoder:
    """Encodes text with a ``tokenizers`` BPE model, caching the ids of each distinct pre-token."""

    MAX_CACHE_BYTES = 32 << 20

    def __init__(self, tokenizer: Tokenizer, pre_tokenizer: PreTokenizer) -> None:
        self._tokenizer = tokenizer
        self._splitter = pre_tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > self.MAX_CACHE_BYTES:
            self._forget()
        words = self._splitter.split(texts)
        # Build the hash table from the batch's pre-tokens only, and probe it with the cache.
        vocab_indices = (
            pc.index_in(self._pieces, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )

        tokenized = map(
            self._tokenizer.model.tokenize, to_byte_level_strings(cache_misses)
        )
        ids = pa.array(
            [[token.id for token in tokens] for tokens in tokenized], self._ids.type
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, ids])
        return arrays.concat_lists(
            self._ids.take(cache_indices[words.codes]), words.bounds
        )

    def _forget(self) -> None:
        """Reset the cache to just the special tokens, which the BPE model does not recognize."""
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        self._pieces = pa.array(
            [token.content for token in special_tokens.values()], pa.binary()
        )
        self._ids = pa.array(
            [[token_id] for token_id in special_tokens], pa.list_(pa.int32())
        )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _coalesce_batches(
    encoded: Iterable[tuple[pa.Array, pa.ListArray]], target_tokens: int
) -> Iterator[Iterable[pa.Array]]:
    """Concatenate consecutive batches of ids and token lists until they reach ``target_tokens``."""
    buffer, token_count = [], 0
    for doc_ids, token_ids in encoded:
        buffer.append((doc_ids, token_ids))
        token_count += len(token_ids.values) + len(doc_ids)
        if token_count >= target_tokens:
            yield map(pa.concat_arrays, zip(*buffer, strict=True))
            buffer, token_count = [], 0
    if buffer:
        yield map(pa.concat_arrays, zip(*buffer, strict=True))


def _encode_shard(tokens: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Build the alphabet and the bit planes of a shard."""
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
        np.int32
    )
    token_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    token_to_symbol[alphabet] = np.arange(len(alphabet))
    return alphabet, build_planes(token_to_symbol[tokens])
