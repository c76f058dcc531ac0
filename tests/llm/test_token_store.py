"""Tests for wavelet matrices against NumPy and token stores against the tokenizers library."""

import random
from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meterhouse.llm import queries
from meterhouse.llm.byte_level import PreTokenizer, Vocabulary
from meterhouse.llm.token_store import CachingEncoder, TokenStore
from meterhouse.llm.wavelet import WaveletMatrix, build_planes
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, documents, random_words

EOS_TOKEN_ID = 70_000


@pytest.mark.parametrize("alphabet", [1, 2, 5, 256, 70_000])
@pytest.mark.parametrize("length", [1, 63, 64, 65, 1_000])
def test_wavelet_matrix_operations_match_numpy(alphabet, length):
    symbols = np.random.default_rng(length).integers(
        alphabet, size=length, dtype=np.uint32
    )
    matrix = WaveletMatrix(build_planes(symbols), length)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    for symbol in {0, *symbols[:5].tolist()}:
        assert (
            matrix.select(symbol).tolist() == np.flatnonzero(symbols == symbol).tolist()
        )
        ranks = matrix.rank(symbol, np.arange(length + 1))
        assert ranks.tolist() == [0, *np.cumsum(symbols == symbol)]


def test_encoder_matches_reference_tokenizer_after_cache_reset(
    bpe_path, library, monkeypatch
):
    monkeypatch.setattr(CachingEncoder, "MAX_CACHE_BYTES", 30_000)
    encoder = CachingEncoder(library, PreTokenizer(Vocabulary.read(bpe_path)))
    rng = random.Random(1)
    for _ in range(8):
        texts = [
            " ".join(random_words(rng, 700)),
            "",
            "it's\n\n  <|endoftext|>  done  ",
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            library.encode(t).ids for t in texts
        ]


class TestStore:
    @pytest.fixture(scope="class")
    @staticmethod
    def rows():
        rng = random.Random(2)
        texts = [" ".join(random_words(rng, rng.randrange(60), 30)) for _ in range(80)]
        texts += [*EDGE_CASE_TEXTS, "the long one " * 30_000]
        rows_with_ids = list(
            zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True)
        )
        return [*sorted(rows_with_ids + rows_with_ids[:2]), (None, "the last")]

    @pytest.fixture(scope="class")
    @staticmethod
    def ids(rows, library):
        return [[*library.encode(text or "").ids, EOS_TOKEN_ID] for _, text in rows]

    @pytest.fixture(scope="class")
    @staticmethod
    def path(spark, rows, bpe_path, tmp_path_factory):
        path = tmp_path_factory.mktemp("tokens") / "store"
        TokenStore.write(
            documents(spark, rows[::-1]),
            str(path),
            bpe_path,
            EOS_TOKEN_ID,
            shard_tokens=200,
        )
        return path

    def test_documents_round_trip_in_doc_id_order(self, spark, path, rows, ids):
        actual = TokenStore(spark, str(path)).documents().orderBy("start").collect()
        assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
        assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in actual] == ids
        assert [row.start + row.n_tokens for row in actual] == list(
            accumulate(map(len, ids))
        )

    def test_writes_one_compact_file_per_shard(self, path, ids):
        files = list(path.glob("shards/*.parquet"))
        assert len(files) > 16
        assert {pq.read_metadata(file).num_rows for file in files} == {1}
        assert sum(file.stat().st_size for file in files) < 2 * sum(map(len, ids))

    def test_token_access_counts_and_occurrences(self, spark, path, rows, ids):
        store = TokenStore(spark, str(path))
        corpus = [
            (doc_id, index, token)
            for (doc_id, _), doc_tokens in zip(rows, ids, strict=True)
            for index, token in enumerate(doc_tokens)
        ]
        assert sorted(store.tokens(150, 900).collect()) == [
            (offset, corpus[offset][2]) for offset in range(150, 900)
        ]
        for token in (EOS_TOKEN_ID, ids[-1][0], 49_999):
            occurrences = [
                (*entry[:2], offset)
                for offset, entry in enumerate(corpus)
                if entry[2] == token
            ]
            assert collect_multiset(store.occurrences(token)) == Counter(occurrences)
            counts_df = store.counts(token).groupBy("doc_id").sum("occurrences")
            assert dict(counts_df.collect()) == Counter(
                occurrence[0] for occurrence in occurrences
            )

    def test_write_fails_if_store_exists(self, spark, path, bpe_path):
        with pytest.raises(AnalysisException, match="already exists"):
            TokenStore.write(documents(spark, []), str(path), bpe_path, EOS_TOKEN_ID)


def test_empty_input_creates_empty_store(spark, bpe_path, tmp_path):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), bpe_path, EOS_TOKEN_ID
    )
    assert store.documents().collect() == []


def test_token_shards_query_matches_reference_tokenizer(spark, city_dir, library):
    expected, start = [], 0
    for row in (
        queries.read_table(spark, city_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = [*library.encode(row.text).ids, 2]
        expected.append((row.doc_id, start, len(ids), crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(queries.token_shards(spark, city_dir).collect()) == expected
