"""Tokenization and token classification for the hostile clause grammar."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm import arrays
from meterhouse.llm.grammar import HOSTILE_TOKENS, Token
from meterhouse.llm.words import Words

# Function words in English, German, French and Spanish, plus a small seed list of insults.
CLASS_WORDS = {
    Token.INSULT: "asshole bastard dumb idiot idiots imbecile jerk loser moron morons stupid",
    Token.HARM: "kill hurt murder shoot stab strangle punch destroy töten umbringen tuer matar",
    Token.INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    Token.TARGET: "you you're your yourself du dich dir euch tu toi vous tú usted eres",
    Token.NEGATION: (
        "not no never isn't aren't wasn't don't won't nicht kein keine pas jamais nunca"
    ),
    Token.REPORT: "said says called calls wrote claimed shouted sagte nannte dit écrit dijo llamó",
    Token.QUOTE: '"',
    Token.PAUSE: ", ; but aber mais pero",
    Token.STOP: ". ! ?",
}
# A wildcard entry such as "idio*" matches every word with that prefix.
STEM_LENGTHS = (5, 4)

_PUNCTUATION_BYTES = b'",;.!?'
_WORD_BYTES = b"'0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "[…。！？]": ".",
    "[—–¿¡\N{NO-BREAK SPACE}]": " ",
}


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and punctuation. Newlines and text ends become periods."""
    texts = pc.utf8_lower(texts.fill_null(""))
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, offsets = arrays.get_bytes_and_offsets(texts)
    data = np.insert(data, offsets[1:], ord("."))
    data[data == ord("\n")] = ord(".")
    is_punct = _byte_membership_mask(data, _PUNCTUATION_BYTES)
    is_word = _byte_membership_mask(data, _WORD_BYTES)
    start_mask = is_punct | (is_word & arrays.run_start_mask(is_word))
    token_mask = is_punct | is_word
    tokens = arrays.to_binary_array(
        data[token_mask], np.flatnonzero(np.append(start_mask[token_mask], True))
    )
    first_token_indices = np.searchsorted(
        np.flatnonzero(start_mask), offsets + np.arange(len(offsets))
    )
    return Words.of(pc.ascii_trim(tokens.view(pa.string()), "'"), first_token_indices)


def get_lookup_forms(words: pa.Array) -> list[pa.Array]:
    """Return each word's lookup keys in priority order: the word itself, then its stems."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    return [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]


def build_class_table(insults: Mapping[str, float]) -> pa.Table:
    """Build the (``entry``, ``token``, ``strength``) lookup from built-in words and ``insults``."""
    rows = {entry: (Token.INSULT, strength) for entry, strength in insults.items()}
    for token, words in CLASS_WORDS.items():
        rows |= dict.fromkeys(words.split(), (token, float(token in HOSTILE_TOKENS)))
    tokens, strengths = zip(*rows.values(), strict=True)
    return pa.table(
        {"entry": list(rows), "token": np.uint8(tokens), "strength": strengths}
    )


def classify_words(words: pa.Array, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token class and strength from its most specific matching entry."""
    matches = table.take(
        pc.coalesce(
            *(pc.index_in(form, table["entry"]) for form in get_lookup_forms(words))
        )
    )
    classes = matches["token"].fill_null(int(Token.WORD))
    strengths = matches["strength"].fill_null(0)
    return classes.to_numpy(), strengths.to_numpy()


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
