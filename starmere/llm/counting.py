"""Compute corpus-wide counts for the keys in each block of a corpus.

Each block range-partitions its sorted keys and sends each range, with its partial counts, to that range's reducer.
Totals are returned in the same order, so the keys are shuffled only once. If the number of blocks exceeds the fan-in
limit, groups of blocks first merge their ranges and then act as a single sender. Each task therefore holds about
one block's worth of keys, and a key that occurs in every block is summed by tree aggregation.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.llm.arrays import (
    lengths_to_offsets,
    factorize,
    compress_integers,
    is_run_start,
    decompress_integers,
)
from starmere.settings import Threshold

# The number of blocks, or groups of blocks, whose counts one task aggregates.
FAN_IN = Threshold("spark.starmere.llm.countingFanIn", 1024)

KEY_BITS = 63
PARTIAL_COUNTS_SCHEMA = "sender bigint, keys binary, counts binary"
_MESSAGE_SCHEMA = "sender bigint, range_start bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "sender bigint, range_start bigint, totals binary, occurring_keys bigint"
)


def encode_partial_counts(
    sender: int, keys: np.ndarray, counts: np.ndarray
) -> dict[str, list]:
    """Encode one `PARTIAL_COUNTS_SCHEMA` row. Keys must be distinct, ascending and fit in `KEY_BITS` bits."""
    return {
        "sender": [sender],
        "keys": [compress_integers(keys)],
        "counts": [compress_integers(counts.astype(np.int64))],
    }


def compute_corpus_totals(
    partial_counts: DataFrame, sender_count: int, prefix_bits: int = 0
) -> DataFrame:
    """Return response rows for each row of `partial_counts`, which `decode_totals` converts to one total per key.

    Summed over all responses, `occurring_keys` is the number of distinct keys with a non-zero total.
    `prefix_bits` is the number of leading bits shared by all keys in one input row.
    """
    range_bits = (
        min(max(sender_count, 1), max(FAN_IN.get(partial_counts.sparkSession), 2)) - 1
    ).bit_length()
    group_count = max(math.ceil(sender_count / 2**range_bits), 1)
    range_mask = -1 << (KEY_BITS - prefix_bits - range_bits)
    messages = (
        partial_counts.mapInArrow(
            partial(_split_by_key_range, range_mask), _MESSAGE_SCHEMA
        )
        .withColumn("group", F.pmod(F.xxhash64("sender"), F.lit(group_count)))
        .groupBy("group", "range_start")
    )
    if group_count == 1:
        return messages.applyInArrow(_respond_with_totals, _RESPONSE_SCHEMA)
    responses = compute_corpus_totals(
        messages.applyInArrow(_merge_counts, PARTIAL_COUNTS_SCHEMA),
        group_count,
        prefix_bits + range_bits,
    ).select(
        F.col("sender").alias("group"),
        F.col("range_start").bitwiseAND(F.lit(range_mask)).alias("merged_range_start"),
        "range_start",
        "totals",
        "occurring_keys",
    )
    return messages.cogroup(
        responses.groupBy("group", "merged_range_start")
    ).applyInArrow(_forward_responses, _RESPONSE_SCHEMA)


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the responses to one row of partial counts into totals, in key order."""
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *_decompress_column(answers.sort_by("range_start")["totals"]),
        ]
    )


def _split_by_key_range(
    range_mask: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys, counts = decompress_integers(
                row["keys"], np.int64
            ), decompress_integers(row["counts"], np.int64)
            range_offsets = np.flatnonzero(is_run_start(keys & range_mask))
            ranges = [
                slice(*bounds) for bounds in pairwise([*range_offsets, len(keys)])
            ]
            if ranges:
                yield pa.record_batch(
                    {
                        "sender": [row["sender"]] * len(ranges),
                        "range_start": keys[range_offsets] & range_mask,
                        "keys": [
                            compress_integers(keys[key_range]) for key_range in ranges
                        ],
                        "counts": [
                            compress_integers(counts[key_range]) for key_range in ranges
                        ],
                    }
                )


def _merge_counts(messages: pa.Table) -> pa.Table:
    range_messages = _RangeMessages(messages)
    return pa.table(
        encode_partial_counts(
            messages["group"][0].as_py(), range_messages.keys, range_messages.sums()
        )
    )


def _respond_with_totals(messages: pa.Table) -> pa.Table:
    range_messages = _RangeMessages(messages)
    totals = range_messages.sums()
    return range_messages.answers(totals, int(np.count_nonzero(totals)))


def _forward_responses(messages: pa.Table, answers: pa.Table) -> pa.Table:
    return _RangeMessages(messages).answers(
        decode_totals(answers), sum(answers["occurring_keys"].to_pylist())
    )


class _RangeMessages:
    """The messages for one key range, and their distinct `keys` in ascending order."""

    def __init__(self, messages: pa.Table):
        key_arrays = _decompress_column(messages["keys"])
        keys = np.concatenate(key_arrays)
        unique_indices, self._numbers = factorize(keys)
        self._messages = messages
        self._bounds = lengths_to_offsets([len(key_array) for key_array in key_arrays])
        self.keys = keys[unique_indices]

    def sums(self) -> np.ndarray:
        return np.bincount(
            self._numbers, np.concatenate(_decompress_column(self._messages["counts"]))
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, occurring_keys: int) -> pa.Table:
        return pa.table(
            {
                "sender": self._messages["sender"],
                "range_start": self._messages["range_start"],
                "totals": [
                    compress_integers(totals[self._numbers[start:end]])
                    for start, end in pairwise(self._bounds)
                ],
                "occurring_keys": [occurring_keys] + [0] * (len(self._messages) - 1),
            }
        )


def _decompress_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [decompress_integers(data, np.int64) for data in column.to_pylist()]
