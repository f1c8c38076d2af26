"""NumPy helpers for hashing and for ragged arrays (variable-length rows stored in one flat array)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the other rows. Rows must be non-empty."""
    return np.add.reduceat(values, offsets[:-1], axis=-1)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges [start, end) into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def find_sorted_matches(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into `lookup_keys` and `sorted_keys` for every pair of equal keys."""
    return expand_ranges(
        np.searchsorted(sorted_keys, lookup_keys, "left"),
        np.searchsorted(sorted_keys, lookup_keys, "right"),
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign codes to distinct values in ascending order. Return one input index per code, and each value's code."""
    sort_order = np.argsort(values)
    is_first = is_run_start(values[sort_order])
    codes = np.empty(len(values), np.int32)
    codes[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sort_order[is_first], codes


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, dtype), *(row.astype(dtype, copy=False) for row in rows)]
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32()), values
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes first because high-order bytes rarely vary."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress_integers(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.ascontiguousarray(byte_planes.reshape(np.dtype(dtype).itemsize, -1).T)
        .reshape(-1)
        .view(dtype)
    )
