"""Byte-level BPE vocabularies and pre-tokenization. BPE merges never cross a pre-token boundary.

Pre-tokens are the matches of the standard byte-level BPE pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Matches depend only on the classes of adjacent characters, so splitting is vectorized over a whole
batch of texts.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from meterhouse.errors import MissingInputError, SchemaError
from meterhouse.llm import arrays
from meterhouse.llm.words import Words

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, (left, right, result) merges in rank order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` JSON file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise SchemaError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        tokens_by_id = {token_id: token for token, token_id in special_tokens.items()}
        for token, token_id in ids.items():
            if token_id not in tokens_by_id:
                tokens_by_id[token_id] = bytes(alphabet[char] for char in token)
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        return cls(
            [
                tokens_by_id.get(token_id, b"")
                for token_id in range(max(tokens_by_id) + 1)
            ],
            [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs],
            special_tokens,
        )


class PreTokenizer:
    """Splits texts into pre-tokens. Each special token becomes a single pre-token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._classes = _character_classes()
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def split(self, texts: pa.Array) -> Words:
        data, text_offsets = arrays.get_bytes_and_offsets(texts)
        special_spans = [
            match.span()
            for start, end in zip(
                text_offsets[:-1].tolist(), text_offsets[1:].tolist(), strict=True
            )
            for match in self._specials.finditer(data, start, end)
        ]
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True
        split_mask = self._cuts(data, hard_boundaries)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        offsets = np.flatnonzero(split_mask)
        return Words.of(
            arrays.to_binary_array(data, offsets),
            np.searchsorted(offsets, text_offsets),
        )

    def _cuts(self, data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token start offsets. No rule applies across a hard boundary."""
        classes = self._byte_classes(data)
        split_mask = hard_boundaries.copy()
        split_mask[:-1] |= arrays.run_start_mask(classes)

        # Split off the last whitespace character before other text; attach it to that text if " ".
        is_whitespace = classes == _SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        is_prefix_space = is_last_whitespace & (data[:-1] == 0x20)
        split_mask[1:-1] &= ~is_prefix_space
        split_mask[:-2] |= is_prefix_space
        whitespace_offsets = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
        for _ in range(2):
            whitespace_offsets -= data[whitespace_offsets] & 0xC0 == 0x80
        split_mask[whitespace_offsets] = True

        apostrophe_offsets = np.flatnonzero((data == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophe_offsets
            for i, byte in enumerate(suffix, 1):
                matches = matches[~hard_boundaries[matches + i]]
                matches = matches[data[matches + i] == byte]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
        return split_mask

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes


def to_byte_level_strings(pre_tokens: pa.Array) -> list[str]:
    """Encode pre-tokens in the vocabulary file alphabet, which maps each byte to one character."""
    data, offsets = arrays.get_bytes_and_offsets(pre_tokens)
    alphabet = _byte_alphabet()
    code_points = np.array(
        [ord(char) for char in sorted(alphabet, key=alphabet.get)], "<u2"
    )
    return (
        np.insert(code_points[data], offsets[1:], ord(" "))
        .tobytes()
        .decode("utf-16-le")
        .split()
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest from U+0100 onwards."""
    printable = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


@cache
def _character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            characters
        )
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes
