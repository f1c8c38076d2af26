"""Vectorised word tokenization and shingle hashing for batches of text, with no per-word Python loop."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmere.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, hash_strings


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases ASCII letters and maps `separators` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = ord(" ")
    return bytes(table)


_WHITESPACE_TABLE = _build_translation_table(b"\t\n\v\f\r")
_NON_ALPHANUMERIC_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i is `codes[bounds[i]:bounds[i + 1]]`: indexes into the batch's `vocabulary`."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def lengths(self) -> np.ndarray:
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lower-casing ASCII letters."""
    return _split(texts, _WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split on non-alphanumeric ASCII characters, lower-casing ASCII letters. Non-ASCII characters are preserved."""
    return _split(texts, _NON_ALPHANUMERIC_TABLE)


def tokenize_unicode(texts: pa.Array) -> Words:
    """Split into lower-cased runs of Unicode letters and digits, discarding punctuation."""
    return tokenize_alphanumeric(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
    )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of `width` words at each position. The caller must skip shingles that cross text boundaries."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def _split(texts: pa.Array, byte_table: bytes) -> Words:
    normalised = [
        (text or b"").translate(byte_table).strip() or None
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalised, pa.binary()).view(pa.string())
    )
    encoded = words.flatten().dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        lengths_to_offsets(words.value_lengths().fill_null(0)),
        encoded.dictionary,
    )
