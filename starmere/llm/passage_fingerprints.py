"""Executor-side logic for passage deduplication: compute word-level winnowing fingerprints for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmere.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    is_run_start,
    hash_strings,
)
from starmere.llm.words import shingle_hashes

# A hash and the inclusive byte range of the words it covers, including trailing whitespace.
_SPAN_FIELDS = {"hash": pa.int64(), "start": pa.int32(), "until": pa.int32()}
SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))

# Fingerprints and the windows that selected them.
# An entry with a null hash marks a span already known to duplicate an earlier span of the same text.
WINDOWS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"windows": SPANS_TYPE}))

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
# Shorter n-grams match by chance, while longer ones are selected more densely. This does not affect the result.
_GRAM_WORDS = 8


@dataclass(frozen=True)
class PassageThreshold:
    """Minimum length of a duplicate passage, in `words` delimited by ASCII whitespace.

    Each sliding window of that length is fingerprinted by its n-gram with the smallest hash.
    """

    words: int = 30

    def __post_init__(self) -> None:
        if not 1 <= self.words <= 10_000:
            raise ValueError("Give from 1 to 10,000 words")

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return the fingerprints of each text, each spanning the windows that selected it.

        Consecutive identical fingerprints are collapsed to two entries, which is enough to detect the duplication.
        """
        windows = _Windows.of(texts, self.words)
        group_starts = np.flatnonzero(is_run_start(windows.chosen))
        starts_run = is_run_start(windows.fingerprints(group_starts)) | is_run_start(
            windows.texts[group_starts]
        )
        group_starts = group_starts[starts_run | np.roll(starts_run, 1)]
        ends = np.maximum.reduceat(windows.untils, group_starts)
        entries = _entries(
            SPANS_TYPE,
            windows.fingerprints(group_starts),
            windows.starts[group_starts],
            ends,
        )
        return _group_by_text(entries, windows.texts[group_starts], len(texts))

    def windows(self, texts: pa.Array) -> pa.Array:
        """Group windows by fingerprint, resolving duplicates within a text locally to keep repetitive texts cheap."""
        windows = _Windows.of(texts, self.words)
        hashes = shingle_hashes(windows.word_hashes, self.words).view(np.int64)[
            windows.firsts
        ]
        is_first_occurrence = np.zeros(len(hashes), bool)
        is_first_occurrence[np.unique(hashes + windows.texts, return_index=True)[1]] = (
            True
        )
        originals = np.flatnonzero(is_first_occurrence)
        duplicates = np.flatnonzero(~is_first_occurrence)

        group_starts = np.flatnonzero(is_run_start(windows.chosen[originals]))
        starts = windows.starts[originals]
        ends = windows.untils[originals]
        members = _list_array_from_offsets(
            np.append(group_starts, len(originals)),
            _entries(SPANS_TYPE, hashes[originals], starts, ends),
        )
        spans = starts[group_starts], np.maximum.reduceat(ends, group_starts)
        fingerprint_entries = _entries(
            WINDOWS_TYPE, windows.fingerprints(originals[group_starts]), *spans, members
        )

        run_starts = np.flatnonzero(
            is_run_start(duplicates - np.arange(len(duplicates)))
            | is_run_start(windows.texts[duplicates])
        )
        spans = windows.starts[duplicates[run_starts]], np.maximum.reduceat(
            windows.untils[duplicates], run_starts
        )
        duplicate_entries = _entries(
            WINDOWS_TYPE, pa.nulls(len(run_starts)), *spans, pa.nulls(len(run_starts))
        )
        text_indices = windows.texts[
            np.append(originals[group_starts], duplicates[run_starts])
        ]
        return _group_by_text(
            pa.concat_arrays([fingerprint_entries, duplicate_entries]),
            text_indices,
            len(texts),
        )


@dataclass(frozen=True)
class _Windows:
    """A batch's flattened word and n-gram hashes, and each window's text, first word, selected n-gram and byte range."""

    word_hashes: np.ndarray
    gram_hashes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    chosen: np.ndarray
    starts: np.ndarray
    untils: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int) -> "_Windows":
        terminated_texts = [
            text + b"\n" for text in texts.cast(pa.binary()).to_pylist()
        ]
        joined = b"".join(terminated_texts)
        text_offsets = lengths_to_offsets(list(map(len, terminated_texts)))
        is_in_word = np.frombuffer(joined.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(np.diff(is_in_word, prepend=False))
        word_starts = np.append(edges[::2], len(joined))
        buffers = (
            lengths_to_offsets(edges[1::2] - edges[::2]),
            np.frombuffer(joined, np.uint8)[is_in_word],
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(edges) // 2, [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

        gram_size = min(_GRAM_WORDS, window_size)
        word_bounds = np.searchsorted(word_starts, text_offsets)
        gram_hashes = shingle_hashes(word_hashes, gram_size).view(np.int64)
        text_indices, first_words = expand_ranges(
            word_bounds[:-1],
            np.maximum(word_bounds[1:] - window_size + 1, word_bounds[:-1]),
        )
        selected_grams = _sliding_argmin(gram_hashes, window_size - gram_size + 1)[
            first_words
        ]
        text_starts = text_offsets[text_indices]
        next_starts = np.minimum(
            word_starts[window_size:][first_words], (text_offsets[1:] - 1)[text_indices]
        )
        return cls(
            word_hashes,
            gram_hashes,
            text_indices,
            first_words,
            selected_grams,
            word_starts[first_words] - text_starts,
            next_starts - 1 - text_starts,
        )

    def fingerprints(self, window_indices: np.ndarray) -> np.ndarray:
        return self.gram_hashes[self.chosen[window_indices]]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing the upper 32 bits. Ties go to the leftmost."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes))
    width = 1
    while step := min(width, window_size - width):
        packed = np.minimum(packed[:-step], packed[step:])
        width = width + step
    return packed & 0xFFFFFFFF


def _entries(list_type: pa.ListType, *columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(
        list(columns), schema=pa.schema(list_type.value_type)
    ).to_struct_array()


def _group_by_text(
    entries: pa.StructArray, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    return _list_array_from_offsets(
        lengths_to_offsets(np.bincount(text_indices, minlength=num_texts)),
        entries.take(np.argsort(text_indices, kind="stable")),
    )


def _list_array_from_offsets(
    offsets: np.ndarray, entries: pa.StructArray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)
