"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Spark computes word frequencies over the corpus. The most frequent words and their token ids are
compiled into a minimal finite-state transducer, which every executor memory-maps. BPE merges are
then applied only to the remaining words.

Token ids are serialised as little-endian unsigned 32-bit integers, one binary value per document.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.frames import select_bottom_k
from meterhouse.llm import arrays, tasks
from meterhouse.llm.byte_level import PreTokenizer, Vocabulary
from meterhouse.llm.lexicon import MAX_WORD_BYTES, Lexicon, compile_lexicon
from meterhouse.llm.merges import BpeMerger
from meterhouse.session import scratch_tables, write_shared_file

LEXICON_WORDS = 50_000
_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"


def encode(
    docs_df: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to
    their ids. Null or empty text yields no tokens. ``lexicon_words`` limits the transducer size and
    does not affect results.
    """
    texts_df = tasks.documents(docs_df).drop("version")
    encoder = _build_encoder(texts_df, Vocabulary.read(tokenizer_path), lexicon_words)
    return tasks.map_slices(texts_df, encoder, _ENCODED_SCHEMA)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``token_ids``.

    Special tokens are kept in the output. Null ids decode to an empty string, out-of-vocabulary ids
    are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    decoder = _build_decoder(encoded_df.sparkSession, Vocabulary.read(tokenizer_path))

    def decode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        return [decoder(batch["token_ids"])]

    decode_udf = tasks.struct_udf(
        encoded_df.sparkSession, decode_batch, "text string", "token_ids"
    )
    return encoded_df.withColumn("text", decode_udf(F.struct("token_ids"))["text"])


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` to use one Python worker per task instead of two."""
    texts_df = tasks.documents(docs_df).drop("version")
    vocabulary = Vocabulary.read(tokenizer_path)
    encoder = _build_encoder(texts_df, vocabulary, lexicon_words)
    decoder = _build_decoder(docs_df.sparkSession, vocabulary)

    def encode_and_decode(batch: pa.RecordBatch) -> tasks.Columns:
        *other_cols, token_ids = encoder(batch)
        return [*other_cols, token_ids, decoder(token_ids)]

    return tasks.map_slices(
        texts_df, encode_and_decode, f"{_ENCODED_SCHEMA}, text string"
    )


def frequent_words(
    texts_df: DataFrame, pre_tokenizer: PreTokenizer, limit: int
) -> list[bytes]:
    """Return the ``limit`` most frequent repeated words of at most ``MAX_WORD_BYTES`` bytes."""
    pre_tokenizer_bc = texts_df.sparkSession.sparkContext.broadcast(pre_tokenizer)

    def count_words(batch: pa.RecordBatch) -> tasks.Columns:
        words = pre_tokenizer_bc.value.split(batch["text"])
        return [words.vocabulary, words.counts()]

    word_counts_df = (
        tasks.map_slices(
            texts_df.select("text"), count_words, "word binary, n long", size=4 << 20
        )
        .filter(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 1)
    )
    with scratch_tables(texts_df.sparkSession) as store:
        top_words_df = select_bottom_k(
            store(word_counts_df), limit, 1 / F.col("n"), "word"
        )
        return top_words_df.toArrow()["word"].to_pylist()


def encode_texts(
    texts: pa.Array, lexicon: Lexicon, pre_tokenizer: PreTokenizer, merger: BpeMerger
) -> pa.ListArray:
    """Return the token ids for each text in a batch."""
    words = pre_tokenizer.split(texts)
    found, lexicon_ids = lexicon.lookup(words.vocabulary)
    ids_by_word = pa.concat_arrays(
        [lexicon_ids, merger.encode(words.vocabulary.filter(~found))]
    )
    indices = (
        np.where(found, np.cumsum(found), len(lexicon_ids) + np.cumsum(~found)) - 1
    )
    return arrays.concat_lists(ids_by_word.take(indices[words.codes]), words.bounds)


def _build_encoder(
    texts_df: DataFrame, vocabulary: Vocabulary, lexicon_words: int
) -> Callable[[pa.RecordBatch], tasks.Columns]:
    """Compile the corpus lexicon, distribute it to the executors and return a batch encoder."""
    spark = texts_df.sparkSession
    pre_tokenizer = PreTokenizer(vocabulary)
    merger = BpeMerger(vocabulary)
    words = frequent_words(texts_df, pre_tokenizer, lexicon_words)
    entries = dict(
        zip(words, merger.encode(pa.array(words, pa.binary())).to_pylist(), strict=True)
    )
    entries |= {token: [token_id] for token, token_id in vocabulary.specials.items()}
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    spark.sparkContext.addFile(
        write_shared_file(spark, file_name, compile_lexicon(entries))
    )
    tokenizer_bc = spark.sparkContext.broadcast((pre_tokenizer, merger))

    def encode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        ids = encode_texts(
            batch["text"], Lexicon.open(SparkFiles.get(file_name)), *tokenizer_bc.value
        )
        packed = arrays.to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        return [batch["doc_id"], ids.value_lengths(), packed]

    return encode_batch


def _build_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], list[str]]:
    tokens_bc = spark.sparkContext.broadcast(pa.array([*vocabulary.tokens, b""]))

    def decode_ids(token_ids: pa.Array) -> list[str]:
        id_bytes, doc_offsets = arrays.get_bytes_and_offsets(token_ids)
        clamped_ids = np.minimum(id_bytes.view("<u4"), len(tokens_bc.value) - 1)
        token_bytes, token_offsets = arrays.get_bytes_and_offsets(
            tokens_bc.value.take(clamped_ids)
        )
        texts = arrays.to_binary_array(
            token_bytes, token_offsets[doc_offsets // 4]
        ).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    return decode_ids
