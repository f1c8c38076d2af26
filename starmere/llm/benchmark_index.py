"""Per-task decontamination logic: search a batch of texts for a bounded number of benchmark items."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmere.llm.arrays import (
    lengths_to_offsets,
    find_sorted_matches,
    expand_ranges,
    is_run_start,
)
from starmere.llm.simhash import HammingIndex, window_simhashes
from starmere.llm.words import tokenize_unicode, shingle_hashes

_WINDOW_BATCH_SIZE = 256
_FILTER_SLOTS_PER_SHINGLE = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria for a window and an item: SimHashes within `radius` bits and similarity of at least `threshold`.

    Similarity is the weighted Jaccard similarity of their shingles. Each occurrence of a shingle is weighted by its
    character count, which downweights runs of short common words. At a similarity of 0.8 the Hamming distance
    averages 10 bits; for an exact copy it is 0.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.radius < 0:
            raise ValueError(
                "Give a threshold above 0 and up to 1, a word or more, and a radius of 0 or more"
            )


@dataclass(frozen=True)
class _Shingles:
    """Shingle hashes and weights for a batch of texts. Text i occupies the slice `starts[i]:ends[i]`."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "_Shingles":
        words = tokenize_unicode(texts)
        char_offsets = lengths_to_offsets(words.lengths())
        starts = words.bounds[:-1]
        ends = np.maximum(words.bounds[1:] - width + 1, starts)
        return cls(
            shingle_hashes(words.hashes(), width),
            char_offsets[width:] - char_offsets[:-width],
            starts,
            ends,
        )

    def simhashes(self, start: int, end: int, window_size: int) -> np.ndarray:
        return window_simhashes(
            self.hashes[start:end], self.weights[start:end], window_size
        )

    def bag(self, start: int, end: int) -> Counter:
        bag = Counter()
        for shingle_hash, weight in zip(
            self.hashes[start:end].tolist(),
            self.weights[start:end].tolist(),
            strict=True,
        ):
            bag[shingle_hash] += weight
        return bag


class BenchmarkIndex:
    """A SimHash index of benchmark items, grouped by shingle count."""

    def __init__(self, items: pa.Table, config: OverlapConfig):
        self._overlap = config
        self._ids = items["item_id"].to_pylist()
        self._items = shingles = _Shingles.of(
            items["text"].combine_chunks(), config.shingle_words
        )
        self._searched = np.flatnonzero(shingles.ends > shingles.starts)
        starts = shingles.starts[self._searched]
        ends = shingles.ends[self._searched]
        sizes = ends - starts
        fingerprints = [
            shingles.simhashes(start, end, end - start)[0]
            for start, end in zip(starts, ends, strict=True)
        ]
        self._fingerprints = HammingIndex(
            np.array(fingerprints, np.uint64), sizes, config.radius
        )

        item_indices, positions = expand_ranges(starts, ends)
        entries = np.unique(
            np.stack(
                [shingles.hashes[positions], sizes[item_indices].astype(np.uint64)],
                axis=1,
            ),
            axis=0,
        )
        self._known_hashes = entries[:, 0].copy()
        self._known_sizes = entries[:, 1].astype(np.int64)
        self._may_be_known = np.zeros(
            1 << (_FILTER_SLOTS_PER_SHINGLE * len(entries)).bit_length(), bool
        )
        self._may_be_known[self._slots(self._known_hashes)] = True
        self._lightest_item = np.full(sizes.max(initial=0) + 1, np.inf)
        np.minimum.at(
            self._lightest_item,
            sizes,
            np.bincount(item_indices, shingles.weights[positions]),
        )
        self.leak_type = pa.list_(
            pa.struct(
                {
                    "item_id": items["item_id"].type,
                    "first_word": pa.int64(),
                    "last_word": pa.int64(),
                    "similarity": pa.float64(),
                }
            )
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items leaked in each text with their most similar window. Ties go to the earliest window."""
        width = self._overlap.shingle_words
        items = self._items
        shingles = _Shingles.of(texts, width)
        best_matches = [{} for _ in range(len(texts))]
        for text_index, starts, item_size in self._windows(shingles):
            size = min(item_size, shingles.ends[text_index] - starts[0])
            fingerprints = shingles.simhashes(starts[0], starts[-1] + size, size)
            for window, entry in self._fingerprints.near(fingerprints, item_size):
                item, start = self._searched[entry], starts[window]
                best_match = best_matches[text_index].get(
                    item, (self._overlap.threshold, -np.inf)
                )
                if best_match > (1.0, -start):
                    continue
                window_bag = shingles.bag(start, start + size)
                item_bag = items.bag(items.starts[item], items.ends[item])
                intersection = (window_bag & item_bag).total()
                candidate = (
                    intersection
                    / (window_bag.total() + item_bag.total() - intersection),
                    -start,
                    size,
                )
                if candidate > best_match:
                    best_matches[text_index][item] = candidate
        return pa.array(
            [
                [
                    (
                        self._ids[item],
                        -negated_start - offset,
                        -negated_start - offset + size + width - 2,
                        similarity,
                    )
                    for item, (similarity, negated_start, size) in sorted(
                        matches.items()
                    )
                ]
                for matches, offset in zip(
                    best_matches, shingles.starts.tolist(), strict=True
                )
            ],
            self.leak_type,
        )

    def _windows(self, shingles: _Shingles) -> Iterator[tuple[int, range, int]]:
        """Yield (text index, consecutive window starts, window size) for all candidates that could pass verification.

        A window's overlap with an item is limited to shingles found in items of that size. If their weight is below
        `threshold` times the minimum weight of those items, the window is pruned before fingerprinting.
        """
        positions = np.flatnonzero(self._may_be_known[self._slots(shingles.hashes)])
        hits, entries = find_sorted_matches(
            self._known_hashes, shingles.hashes[positions]
        )
        matched_positions = positions[hits]
        sizes = self._known_sizes[entries]
        for size in np.unique(sizes).tolist():
            positions = matched_positions[sizes == size]
            min_starts = np.maximum(
                positions - size + 1, np.concatenate([[0], positions[:-1] + 1])
            )
            _, starts = expand_ranges(min_starts, positions + 1)
            text_indices = np.searchsorted(shingles.starts, starts, "right") - 1
            is_valid = (starts + size <= shingles.ends[text_indices]) | (
                starts == shingles.starts[text_indices]
            )
            ends = np.minimum(starts + size, shingles.ends[text_indices])
            prefix_sums = lengths_to_offsets(shingles.weights[positions])
            weights = (
                prefix_sums[np.searchsorted(positions, ends)]
                - prefix_sums[np.searchsorted(positions, starts)]
            )
            is_candidate = is_valid & (
                weights / self._lightest_item[size] >= self._overlap.threshold
            )
            starts = starts[is_candidate]
            text_indices = text_indices[is_candidate]
            is_batch_start = (
                is_run_start(starts - np.arange(len(starts)))
                | is_run_start(text_indices)
                | (starts % _WINDOW_BATCH_SIZE == 0)
            )
            for batch_start, batch_end in pairwise(
                [*np.flatnonzero(is_batch_start), len(starts)]
            ):
                yield text_indices[batch_start], range(
                    starts[batch_start], starts[batch_end - 1] + 1
                ), size

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._may_be_known) - 1
