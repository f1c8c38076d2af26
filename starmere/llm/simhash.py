"""SimHash fingerprints (Charikar, STOC 2002) and multi-index Hamming search (Norouzi et al., CVPR 2012)."""

from itertools import combinations

import numpy as np

from starmere.llm.arrays import find_sorted_matches

_BITS = 64
# Bit widths of the six blocks that a fingerprint is split into.
_BLOCK_BITS = np.array([11, 11, 11, 11, 10, 10], np.uint64)
_BLOCK_STARTS = np.cumsum(_BLOCK_BITS) - _BLOCK_BITS


def window_simhashes(
    hashes: np.ndarray, weights: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the SimHash of each sliding window. Each bit is a weighted majority vote of the features' hash bits."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS)
    cumulative_votes = np.zeros((len(hashes) + 1, _BITS), np.int64)
    np.cumsum(
        np.where(bits, weights[:, None], -weights[:, None]),
        axis=0,
        out=cumulative_votes[1:],
    )
    return np.packbits(
        cumulative_votes[window_size:] > cumulative_votes[:-window_size]
    ).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints in a group within Hamming distance `radius` of a query.

    By the pigeonhole principle, a match differs from the query by at most `radius // 6` bits in some block. Probing
    every value within that distance of each block therefore gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        keys = (groups[:, None] << 16 | _block_keys(fingerprints)).ravel()
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._entries = sort_order // len(_BLOCK_BITS)
        self._fingerprints = fingerprints
        self._radius = radius
        probes = [
            (block, sum(1 << bit for bit in flipped_bits))
            for block, width in enumerate(_BLOCK_BITS.tolist())
            for distance in range(radius // len(_BLOCK_BITS) + 1)
            for flipped_bits in combinations(range(width), distance)
        ]
        self._probed_blocks, self._flips = np.array(probes).T

    def near(self, fingerprints: np.ndarray, group: int) -> list[tuple[int, int]]:
        """Return the (query index, entry index) pairs within the radius, sorted by ascending Hamming distance."""
        probes = (
            group << 16
            | _block_keys(fingerprints)[:, self._probed_blocks] ^ self._flips
        )
        probe_indices, key_indices = find_sorted_matches(self._keys, probes.ravel())
        query_indices, entry_indices = np.divmod(
            np.unique(
                probe_indices // len(self._flips) << 32 | self._entries[key_indices]
            ),
            1 << 32,
        )
        distances = np.bitwise_count(
            fingerprints[query_indices] ^ self._fingerprints[entry_indices]
        )
        matches = np.argsort(distances, kind="stable")[
            : np.count_nonzero(distances <= self._radius)
        ]
        return list(
            zip(
                query_indices[matches].tolist(),
                entry_indices[matches].tolist(),
                strict=True,
            )
        )


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Build a key for each fingerprint block, with the block index in the high bits and its value in the low bits."""
    block_values = fingerprints[:, None] >> _BLOCK_STARTS & (1 << _BLOCK_BITS) - 1
    return np.arange(len(_BLOCK_BITS)) << 12 | block_values.astype(np.int64)
