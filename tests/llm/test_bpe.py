"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.errors import SchemaError
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import bpe, queries
from meterhouse.llm.byte_level import PreTokenizer, Vocabulary, resolve_tokenizer_path
from meterhouse.llm.lexicon import Lexicon, compile_lexicon, build_minimal_transducer
from meterhouse.llm.merges import BpeMerger
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, documents

FRAGMENTS = [
    *" \n\t\r'sStdm1٣é漢!<\u00a0\u2003\x85\x1c\u0301🙂",
    "  ",
    "re",
    "ve",
    "ll",
    " the",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14
).map("".join)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def build_lexicon(entries, directory):
    (directory / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon.open(directory / "lexicon")


@pytest.fixture(scope="module")
def tools(bpe_path, library, tmp_path_factory):
    vocabulary = Vocabulary.read(bpe_path)
    words = [" the", " there", " thes", "'s", "é漢", "<|endoftext|>"]
    entries = {word.encode(): library.encode(word).ids for word in words}
    lexicon = build_lexicon(entries, tmp_path_factory.mktemp("lexicon"))
    return lexicon, PreTokenizer(vocabulary), BpeMerger(vocabulary)


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=8))
def test_batch_encoding_matches_reference(tools, library, texts):
    expected = [library.encode(text).ids for text in texts]
    assert bpe.encode_texts(pa.array(texts), *tools).to_pylist() == expected


def test_pre_tokenizer_matches_reference_across_unicode(tools, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    text = "".join(f"{character}a{character}1" for character in characters)
    pieces = tools[1].split(pa.array([text]))
    expected = [len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    assert list(map(len, pieces.vocabulary.take(pieces.codes).to_pylist())) == expected


def test_merges_match_reference_for_any_piece_length(tools, library):
    rng = random.Random(1)
    sizes = [*range(1, 130), 50_000]
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in sizes
        for letters in ("a", "etaoin", "=-")
    ]
    expected = [library.encode(text).ids for text in texts]
    assert tools[2].encode(pa.array(texts)).to_pylist() == expected


def test_lexicon_lookup_matches_compiled_entries(tmp_path):
    rng = random.Random(2)
    words = [
        bytes(rng.choices(b"ab\x00\xff", k=rng.randrange(7))) for _ in range(3_000)
    ]
    entries = {word: rng.choices(range(3), k=rng.randrange(4)) for word in words[:800]}
    found, ids = build_lexicon(entries, tmp_path).lookup(pa.array(words))
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]
    assert not build_lexicon({}, tmp_path).lookup(pa.array(words))[0].any()


def test_transducer_shares_states_for_suffixes_with_equal_ids():
    stems = [b"walk", b"talk", b"balk"]
    suffixes = [b"ing", b"ed"]
    entries = {
        stem + suffix: [i, 10 + j]
        for i, stem in enumerate(stems)
        for j, suffix in enumerate(suffixes)
    }
    states, _ = build_minimal_transducer(entries)
    # The root, four states for "?alk", three in the suffixes, the last letter and the final state.
    assert len(states) == 10


@pytest.mark.parametrize("lexicon_words", [0, 1_000])
def test_edge_case_rows_round_trip(spark, bpe_path, library, lexicon_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|> b",
        "It's a long text, isn't it?\n" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    encoded_df = bpe.encode(documents(spark, rows), bpe_path, lexicon_words)
    expected_ids = [library.encode(text or "").ids for _, text in rows]
    expected = [
        (doc_id, len(token_ids), pack_token_ids(token_ids), text or "")
        for (doc_id, text), token_ids in zip(rows, expected_ids, strict=True)
    ]
    assert collect_multiset(bpe.decode(encoded_df, bpe_path)) == Counter(expected)
    assert collect_multiset(
        bpe.round_trip(documents(spark, rows), bpe_path, lexicon_words)
    ) == Counter(expected)


def test_decoding_arbitrary_ids_matches_reference(spark, bpe_path, library):
    rng = random.Random(3)
    id_pool = [*range(94, 256), 262, 50_256, 50_257, 2**32 - 1]
    sequences = [rng.choices(id_pool, k=rng.randrange(9)) for _ in range(500)]
    rows = [*((pack_token_ids(ids), "old") for ids in sequences), (None, "old")]
    decoded_df = bpe.decode(
        create_local_dataframe(spark, rows, "token_ids binary, text string"), bpe_path
    )
    expected = {
        pack_token_ids(ids): library.decode(ids, skip_special_tokens=False)
        for ids in sequences
    }
    assert dict(decoded_df.collect()) == {**expected, None: ""}


def test_handles_empty_input_and_rejects_non_byte_level_vocabulary(spark, bpe_path):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), bpe_path), bpe_path).collect() == []
    )
    with pytest.raises(SchemaError, match="byte-level"):
        Vocabulary.read(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_digests_match_reference(spark, city_dir, library):
    expected = Counter()
    for row in queries.read_table(spark, city_dir, "documents").collect():
        ids = library.encode(row.text).ids
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row.text.encode())
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, city_dir)) == expected
