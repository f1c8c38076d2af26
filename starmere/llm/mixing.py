"""Interleave sources so every prefix of the training order matches the target weights, using built-in Spark functions.

Each source's documents are shuffled by hash and concatenated into a stream, which is split into fixed-size blocks.
For weight w, block j (zero-based) is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot
is assigned to the released block with the earliest deadline. After any t slots, each source's block count differs from
w * t by less than one (proportionate fairness: Baruah, Cohen, Plaxton and Varvel, 1996).

The schedule repeats with a period equal to the sum of the integer weights, so only one period is computed and each
document's slot is derived arithmetically. A source with most of the rows is distributed like any other.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from enum import Enum
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmere.llm.rows import let, text_or_empty, unwrap_rows, wrap_rows
from starmere.operators.skew import lookup_join
from starmere.settings import get_shuffle_partitions
from starmere.storage.scratch import ScratchDirectory

MAX_WEIGHTS = 1_000
MAX_PERIOD = 20_000

_SLOTS_PER_AVERAGE_SOURCE = 100


class Sources(Enum):
    """Sentinel weight keys. `OTHERS` treats all unlisted sources as a single source."""

    OTHERS = "others"


def compute_capped_weights(
    documents: DataFrame, size: Column | None = None
) -> dict[Hashable, int]:
    """Compute target weights proportional to the size of each `source`, capped at the average source size.

    Weights are rounded down so that sources are exhausted at about the same time. Null is treated as a regular source.
    Every document gets a weight regardless of the number of sources: those too small for a weight of 1 or outside the
    999 largest are grouped under `Sources.OTHERS`, weighted by their combined size. If that is still too small, the
    next smallest source is added to the group.
    """
    with ScratchDirectory(documents.sparkSession) as scratch:
        source_sizes, metrics = scratch.keep_measured(
            documents.groupBy("source").agg(F.sum(_document_size(size)).alias("size")),
            size=F.sum("size"),
        )
        top_sizes = dict(
            source_sizes.orderBy(F.desc("size"), "source").take(MAX_WEIGHTS - 1)
        )
    if not top_sizes:
        return {}
    num_slots = min(_SLOTS_PER_AVERAGE_SOURCE * metrics["rows"], MAX_PERIOD)
    total_size = metrics["size"]
    max_weight = max(num_slots // metrics["rows"], 1)
    weights = {
        source: min(source_size * num_slots // total_size, max_weight)
        for source, source_size in top_sizes.items()
        if source_size * num_slots >= total_size
    }
    if remaining_size := total_size - sum(top_sizes[source] for source in weights):
        weights[Sources.OTHERS] = (
            remaining_size * num_slots // total_size or weights.popitem()[1]
        )
    return weights


def with_mix_slots(
    documents: DataFrame,
    weights: Mapping[Hashable, float],
    *,
    block_size: int = 16_384,
    size: Column | None = None,
    shuffle_by: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mix that interleaves `source` values by their relative `weights`.

    `size` is the document size, in the same unit as the weights and `block_size`. It defaults to the character count;
    pass a token count column to mix by tokens, or a literal 1 to mix by documents. Null sizes and sizes below 1 count
    as 1. Documents within a source are ordered by a hash of `seed` and the `shuffle_by` columns. Setting `shuffle_by`
    and `size` allows mixing a manifest without the text, which shuffles far less data. Adds or replaces these columns:

    * `block` and `block_offset`: the source block in which the document starts, and its offset within that block.
      Documents are never split, so one longer than a block also consumes the slots of the other blocks it spans.
    * `release`, `deadline` and `slot`: that block's schedule. The training order is by `slot`, then `block_offset`.
    * `in_mix`: whether the slot precedes the first slot whose source is exhausted. Later slots preserve the
      proportions among the remaining sources.

    Returns all rows. Rows from unweighted sources are not in the mix and have no position. Weights for sources with no
    documents are ignored. The key None matches a null source, and `Sources.OTHERS` matches all unlisted sources.
    Deadline ties are broken by source sort order, and duplicate rows are placed consecutively.
    """
    if (
        block_size < 1
        or len(weights) > MAX_WEIGHTS
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            f"Give a block size of 1 or more, and up to {MAX_WEIGHTS} weights of 0 or more"
        )
    spark = documents.sparkSession
    sources = sorted(
        weights, key=lambda source: (source is Sources.OTHERS, source is None, source)
    )
    shuffle_key = F.xxhash64(F.lit(seed), *shuffle_by)
    rows = wrap_rows(
        documents,
        stream=_stream_index(documents, sources, weights),
        size=_document_size(size),
        rank=shuffle_key,
    )
    rows = rows.withColumn(
        "slice",
        F.shiftright("rank", 64 - (4 * get_shuffle_partitions(spark)).bit_length()),
    )

    weighted_rows = rows.filter(F.col("stream").isNotNull())
    slice_sizes = ScratchDirectory(spark).keep(
        weighted_rows.groupBy("stream", "slice").agg(F.sum("size").alias("size"))
    )
    stream_sizes = dict(slice_sizes.groupBy("stream").agg(F.sum("size")).collect())
    shares = _to_integer_ratio(
        [
            weights[source] if stream in stream_sizes else 0
            for stream, source in enumerate(sources)
        ]
    )
    schedule = _MixSchedule(spark, shares)
    first_empty_slots = [
        schedule.slot_of(stream, -(-stream_size // block_size))
        for stream, stream_size in stream_sizes.items()
    ]

    stream_offset = F.col("slice_start") + _preceding_size_sum(
        ["stream", "slice"], "rank", "row.doc_id", "size"
    )
    slice_starts = slice_sizes.select(
        "stream", "slice", _preceding_size_sum(["stream"], "slice").alias("slice_start")
    )
    with_blocks = (
        lookup_join(rows, slice_starts, ["stream", "slice"], "left")
        .withColumn("start", stream_offset)
        .withColumn("block", _integer_divide(F.col("start"), F.lit(block_size)))
    )
    stream, block = F.col("stream"), F.col("block")
    return unwrap_rows(
        with_blocks,
        block=block,
        block_offset=F.col("start") % block_size,
        release=schedule.release(stream, block),
        deadline=schedule.deadline(stream, block),
        slot=schedule.slot(stream, block),
        in_mix=(
            schedule.slot(stream, block) < min(first_empty_slots, default=0)
        ).eqNullSafe(True),
    )


def mix_sources(
    documents: DataFrame, weights: Mapping[Hashable, float], **options
) -> DataFrame:
    """Return the rows that `with_mix_slots` includes in the mix, in training order, with `slot` and `block_offset`."""
    scheduled = with_mix_slots(documents, weights, **options)
    mixed = scheduled.filter("in_mix").drop("block", "release", "deadline", "in_mix")
    return mixed.orderBy("slot", "block_offset")


class _MixSchedule:
    """Release times, deadlines and slots for each stream's blocks. Stream i gets `shares[i]` slots per period."""

    def __init__(self, spark: SparkSession, shares: Sequence[int]):
        self._period = sum(shares)
        self._share_list = shares
        self._shares = _bigint_array_literal(shares)
        stream_by_slot = self._earliest_deadline_first(spark) if self._period else []
        self._slots_by_stream = sorted(
            range(self._period), key=stream_by_slot.__getitem__
        )
        self._stream_starts = [sum(shares[:stream]) for stream in range(len(shares))]

    def release(self, stream: Column, block: Column) -> Column:
        return _integer_divide(block * self._period, F.get(self._shares, stream))

    def deadline(self, stream: Column, block: Column) -> Column:
        return (
            _integer_divide((block + 1) * self._period - 1, F.get(self._shares, stream))
            + 1
        )

    def slot(self, stream: Column, block: Column) -> Column:
        share = F.get(self._shares, stream)
        lookup_idx = (
            F.get(_bigint_array_literal(self._stream_starts), stream) + block % share
        )
        return _integer_divide(block, share) * self._period + F.get(
            _bigint_array_literal(self._slots_by_stream), lookup_idx.cast("int")
        )

    def slot_of(self, stream: int, block: int) -> int:
        periods, remainder = divmod(block, self._share_list[stream])
        return (
            periods * self._period
            + self._slots_by_stream[self._stream_starts[stream] + remainder]
        )

    def _earliest_deadline_first(self, spark: SparkSession) -> list[int]:
        """Return the stream assigned to each slot of one period.

        Streams with equal shares are scheduled round-robin, so only the next stream in each such group is a candidate.
        """
        streams_by_share = defaultdict(list)
        for stream, share in enumerate(self._share_list):
            if share:
                streams_by_share[share].append(stream)
        groups = F.array(*map(_bigint_array_literal, streams_by_share.values()))

        def assign_slot(state: Column, slot: Column) -> Column:
            def get_candidate(turn: Column, group_idx: Column) -> Column:
                streams = F.get(groups, group_idx)
                stream = F.get(streams, (turn % F.size(streams)).cast("int"))
                block = _integer_divide(turn, F.size(streams))
                candidate = F.struct(
                    self.deadline(stream, block),
                    stream.alias("stream"),
                    group_idx.alias("group"),
                )
                return F.when(self.release(stream, block) <= slot, candidate)

            def update_state(selected: Column) -> Column:
                turns = F.transform(
                    state["turns"],
                    lambda turn, group_idx: turn
                    + (group_idx == selected["group"]).cast("int"),
                )
                return F.struct(
                    turns.alias("turns"),
                    F.array_append(state["served"], selected["stream"]).alias("served"),
                )

            return let(
                F.array_min(F.transform(state["turns"], get_candidate)), update_state
            )

        initial_state = F.struct(
            _bigint_array_literal([0] * len(streams_by_share)).alias("turns"),
            _bigint_array_literal([]).alias("served"),
        )
        final_state = F.aggregate(
            F.sequence(F.lit(0), F.lit(self._period - 1)), initial_state, assign_slot
        )
        return spark.range(1, numPartitions=1).select(final_state["served"]).first()[0]


def _to_integer_ratio(weights: Sequence[float]) -> list[int]:
    """Scale the weights to the smallest integers with the same proportions."""
    rationals = [Fraction(weight).limit_denominator() for weight in weights]
    scaled = [
        int(weight * math.lcm(*(other.denominator for other in rationals)))
        for weight in rationals
    ]
    divisor = math.gcd(*scaled) or 1
    shares = [weight // divisor for weight in scaled]
    if sum(shares) > MAX_PERIOD:
        raise ValueError(
            f"Round the weights: as whole numbers they must add up to at most {MAX_PERIOD}"
        )
    return shares


def _stream_index(
    documents: DataFrame, sources: Sequence[Hashable], weights: Mapping[Hashable, float]
) -> Column:
    """Return each row's index into `sources`, or null if unweighted. None and `Sources.OTHERS` must be listed last."""
    source = F.col("source")
    stream_by_source = {name: stream for stream, name in enumerate(sources)}
    names = F.array(
        *(F.lit(name) for name in sources if name not in (None, Sources.OTHERS))
    )
    position = F.array_position(
        names.cast(f"array<{documents.schema['source'].dataType.simpleString()}>"),
        source,
    )
    stream = F.coalesce(
        F.when(source.isNull(), stream_by_source.get(None)),
        F.nullif(position, F.lit(0)) - 1,
        F.lit(stream_by_source.get(Sources.OTHERS)),
    )
    weighted_streams = _bigint_array_literal(
        [stream_by_source[name] if weights[name] else None for name in sources]
    )
    return F.get(weighted_streams, stream.cast("int")).cast("int")


def _document_size(size: Column | None) -> Column:
    return F.greatest(
        (F.length(text_or_empty()) if size is None else size).cast("bigint"), F.lit(1)
    )


def _preceding_size_sum(partition_cols: Sequence[str], *order_cols: str) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(preceding_rows))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _bigint_array_literal(values: Sequence[int | None]) -> Column:
    values_sql = ", ".join("NULL" if value is None else str(value) for value in values)
    return F.expr(f"array({values_sql})").cast("array<bigint>")
