"""Executor-side logic for line deduplication: compute line-level winnowing fingerprints for a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import xxhash

# A line's hash and its inclusive range of line numbers, including trailing blank lines.
_UNIT_FIELDS = {"hash": pa.int64(), "start": pa.int32(), "until": pa.int32()}
_NEIGHBOURS_TYPE = pa.list_(pa.struct(_UNIT_FIELDS))
_WINDOWS_TYPE = pa.list_(pa.struct({"back": pa.int32(), "forward": pa.int32()}))

# The lines of a text, each with its neighbours (nearest first) and any windows that selected it as their fingerprint.
FINGERPRINTS_TYPE = pa.list_(
    pa.struct(
        _UNIT_FIELDS
        | {
            "before": _NEIGHBOURS_TYPE,
            "after": _NEIGHBOURS_TYPE,
            "windows": _WINDOWS_TYPE,
        }
    )
)


@dataclass(frozen=True)
class RunThreshold:
    """Minimum length of a duplicate run of lines, in either `lines` or `words`. With `lines=1`, any line qualifies.

    A single line of any length also qualifies if it occurs in at least `documents` documents. `None` disables this.
    """

    lines: int = 3
    words: int = 30
    documents: int | None = 5

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._winnow(text) for text in texts.cast(pa.binary()).to_pylist()],
            FINGERPRINTS_TYPE,
        )

    def _winnow(self, text: bytes) -> list[tuple]:
        stripped = [line.strip() for line in text.split(b"\n")]
        line_numbers = [
            line_number for line_number, line in enumerate(stripped) if line
        ]
        hashes = [
            xxhash.xxh3_64_intdigest(stripped[line_number]) - 2**63
            for line_number in line_numbers
        ]
        windows_by_line = [[] for _ in line_numbers]
        for window in self._windows(
            [
                len(stripped[line_number].split(None, self.words))
                for line_number in line_numbers
            ]
        ):
            index = min(reversed(window), key=hashes.__getitem__)
            windows_by_line[index].append((index - window[0], window[-1] - index))
        spans = pairwise([*line_numbers, len(stripped)])
        lines = [
            (line_hash, start, next_start - 1)
            for line_hash, (start, next_start) in zip(hashes, spans, strict=True)
        ]
        context_size = self.lines - 1
        return [
            (
                *lines[index],
                lines[max(index - context_size, 0) : index][::-1],
                lines[index + 1 : index + 1 + context_size],
                sorted(windows),
            )
            for index, windows in enumerate(windows_by_line)
            if windows or self.documents is not None
        ]

    def _windows(self, word_counts: Sequence[int]) -> set[range]:
        """Return the shortest qualifying run that starts at each line and the shortest that ends at each line."""
        windows = set()
        for anchor in range(len(word_counts)):
            for scan_range in (range(anchor, len(word_counts)), range(anchor, -1, -1)):
                num_words = 0
                for num_lines, index in enumerate(scan_range, 1):
                    num_words += word_counts[index]
                    if num_lines >= self.lines or num_words >= self.words:
                        windows.add(
                            range(anchor, index + 1)
                            if anchor < index
                            else range(index, anchor + 1)
                        )
                        break
        return windows
