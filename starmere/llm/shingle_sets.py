"""Executor-side logic for near-deduplication: build MinHash sketches and compare bounded groups of sketches or texts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starmere.llm.arrays import to_list_array, is_run_start
from starmere.llm.words import shingle_hashes, tokenize_whitespace

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": pa.list_(pa.int64())}
)

_LISTS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class ShingleSimilarity:
    """Links two texts as near-duplicates if the Jaccard similarity of their shingle sets is at least `threshold`.

    A sketch holds a set's `sketch_size` smallest hashes (bottom-k MinHash) and is only used to prune candidate pairs.
    The false negative rate is at most `miss_probability` exactly at the threshold, and lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or not 1 <= self.sketch_size <= 1000
        ):
            raise ValueError(
                "Give a threshold above 0 and up to 1, a word or more, and a sketch of 1 to 1000 values"
            )

    @property
    def least_shared(self) -> int:
        """Minimum hashes a candidate pair must share per `sketch_size` hashes of its union (a binomial quantile)."""
        n, p = self.sketch_size, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(cdf <= self.miss_probability for cdf in accumulate(pmf)), 1)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A non-empty text with too few words is one shingle."""
        words = tokenize_whitespace(texts)
        shingle_size = self.shingle_words
        word_hashes = words.hashes()
        shingles = shingle_hashes(word_hashes, shingle_size)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= shingle_size:
                text_shingles = shingles[start : end - shingle_size + 1]
            else:
                text_shingles = shingle_hashes(
                    word_hashes[start:end], max(end - start, 1)
                )
            text_shingles = np.sort(text_shingles.view(np.int64))
            shingle_sets.append(text_shingles[is_run_start(text_shingles)])
        return shingle_sets

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self.sets(texts)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        digests = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        min_hashes = to_list_array(
            [hashes[: self.sketch_size] for hashes in shingle_sets], np.int64
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, min_hashes], type=SKETCH_TYPE
        )

    def could_be_linked(
        self, sketches: Sequence[np.ndarray], set_sizes: np.ndarray
    ) -> np.ndarray:
        """Flag candidate pairs, estimating similarity from the union of two sketches up to the lower of their cutoffs."""
        cutoffs = np.where(
            set_sizes > self.sketch_size,
            [sketch[-1] for sketch in sketches],
            np.iinfo(np.int64).max,
        )
        truncated_sizes = np.stack(
            [np.searchsorted(sketch, cutoffs, "right") for sketch in sketches]
        )
        intersection_sizes = _pairwise_intersection_sizes(sketches)
        return intersection_sizes * self.sketch_size >= self.least_shared * (
            truncated_sizes + truncated_sizes.T - intersection_sizes
        )

    def are_linked(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Flag pairs by exact Jaccard similarity, using integer arithmetic so pairs exactly at the threshold match."""
        threshold = Fraction(self.threshold).limit_denominator()
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        intersection_sizes = _pairwise_intersection_sizes(shingle_sets)
        return intersection_sizes * threshold.denominator >= threshold.numerator * (
            sizes[:, None] + sizes - intersection_sizes
        )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (labels < 0))
    return labels


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from an inverted index of their shared values."""
    values = np.concatenate(sets)
    sort_order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        sort_order
    ]
    is_list_start = is_run_start(values[sort_order])
    is_shared = ~(is_list_start & np.append(is_list_start[1:], True))
    set_ids = set_ids[is_shared]
    list_ids = np.cumsum(is_list_start[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(is_run_start(list_ids // _LISTS_PER_PRODUCT))
    for start, end in pairwise([*chunk_starts, len(list_ids)]):
        incidence = np.zeros(
            (len(sets), list_ids[end - 1] - list_ids[start] + 1), np.float32
        )
        incidence[set_ids[start:end], list_ids[start:end] - list_ids[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
