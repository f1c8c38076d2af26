"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every n-gram of `gram_chars` characters is hashed, and the minimum of each sliding window of hashes is selected.
Selection depends only on the window, so two texts that share a full window share a fingerprint, and the stored
positions locate the match. Each row is processed independently, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmere.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64, is_run_start
from starmere.llm.rows import let
from starmere.llm.tasks import apply_text_udf

_FINGERPRINT_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int32())}
)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinter that ignores matches shorter than `gram_chars` and detects all of `guaranteed_chars` or more."""

    gram_chars: int = 20
    guaranteed_chars: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.gram_chars <= self.guaranteed_chars:
            raise ValueError("gram_chars must be between 1 and guaranteed_chars")

    def fingerprint(self, text: Column) -> Column:
        """Return a struct of the selected `hashes` and their zero-based code point `positions`, in text order.

        The text is used as is; normalise case or whitespace beforehand if they should be ignored. A null or
        empty text has no hashes. A text shorter than an n-gram counts as one n-gram, and a text shorter than a
        window counts as one window. Ties within a window go to the rightmost hash.
        """
        return apply_text_udf(self._fingerprints, _FINGERPRINT_TYPE, text)

    def _fingerprints(self, texts: pa.Array) -> pa.StructArray:
        code_points = [
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
            for text in texts.to_pylist()
        ]
        max_length = max(map(len, code_points), default=0)
        powers = np.cumprod(np.full(max_length, GOLDEN_GAMMA))
        inverses = np.cumprod(np.full(max_length, _GOLDEN_GAMMA_INVERSE))
        hashes, positions = [], []
        for text in code_points:
            ngram_hashes = self._rolling_hashes(text, powers, inverses)
            positions.append(self._window_minima(ngram_hashes))
            hashes.append(ngram_hashes[positions[-1]])
        columns = [to_list_array(hashes, np.int64), to_list_array(positions, np.int32)]
        return pa.StructArray.from_arrays(columns, type=_FINGERPRINT_TYPE)

    def _rolling_hashes(
        self, text: np.ndarray, powers: np.ndarray, inverses: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial rolling hashes as differences of prefix sums, rescaled to be position-independent."""
        if not len(text):
            return np.empty(0, np.uint64)
        width = min(self.gram_chars, len(text))
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + 1) * powers[: len(text)], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[width:] - prefix_sums[:-width])
            * inverses[: len(text) - width + 1]
        )

    def _window_minima(self, hashes: np.ndarray) -> np.ndarray:
        """Locate the window minima by their high 32 bits. The low 32 bits hold the inverted position to break ties."""
        window_size = min(self.guaranteed_chars - self.gram_chars + 1, len(hashes))
        minima = (hashes | _LOW_32_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (~minima[is_run_start(minima)] & _LOW_32_BITS_MASK).astype(np.int64)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return one `position` in the left text and one `other_position` in the right text for each shared hash."""

    def tag_entries(fingerprint: Column, is_other: bool) -> Column:
        return F.zip_with(
            fingerprint["hashes"],
            fingerprint["positions"],
            lambda value, pos: F.struct(
                value.alias("hash"), F.lit(is_other).alias("is_other"), pos.alias("at")
            ),
        )

    def match_adjacent(entry: Column, next_entry: Column) -> Column:
        is_match = (entry["hash"] == next_entry["hash"]) & (
            entry["is_other"] != next_entry["is_other"]
        )
        return F.when(
            is_match,
            F.struct(
                entry["at"].alias("position"), next_entry["at"].alias("other_position")
            ),
        )

    entries = F.sort_array(F.concat(tag_entries(left, False), tag_entries(right, True)))
    matches = let(
        entries,
        lambda merged: F.zip_with(
            merged, F.slice(merged, 2, F.size(merged)), match_adjacent
        ),
    )
    return F.sort_array(F.array_compact(matches))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` entries, with the hashes in hexadecimal."""
    entries = F.zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda pos, value: F.concat_ws(":", pos, F.hex(value)),
    )
    return F.array_join(entries, " ")
