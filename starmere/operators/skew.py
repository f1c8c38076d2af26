"""Skew-resistant joins for data where one join key accounts for a large share of the rows.

Spark's adaptive skew handling does not apply when one side of a join is an aggregate on the join key,
which is the usual shape of "attach each product's totals to its reviews". These joins salt hot keys
explicitly.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from starmere import settings
from starmere.functions.columns import all_of
from starmere.storage.scratch import ScratchDirectory

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# A key outside the thousand most frequent holds under 0.1% of the rows and needs no salting.
_MAX_HOT_KEYS = 1000
_SKETCH_ENTRIES_PER_KEY = 10
_SKETCH_MERGE_TASKS = 100
_SHARD = "_shard"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the `columns` values that would overload a task, and the number of shards to split each into."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    shards: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.columns).isin(list(self.hashes))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: JoinType = "inner",
        *,
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join `df` to a `lookup_df` that has few rows per key.

        Rows with a hot key are salted across shards, and the matching lookup rows are replicated to each.
        The salt is a hash of the row rather than a random number, so it is deterministic across task retries.
        Floating-point columns are excluded from the hash, because a sum can differ in its last digit on a retry.
        Maps and variants are also excluded, because Spark cannot hash them.
        """
        if not self:
            return _join_on_keys(df, lookup_df, self.columns, how, match_nulls)
        num_shards = F.when(self.is_hot(), self.shards).otherwise(1)
        hash_cols = [
            name
            for name, data_type in df.dtypes
            if not re.search("double|float|map<|variant", data_type)
        ]
        salted_df = df.withColumn(
            _SHARD,
            F.pmod(F.xxhash64(*self.columns, *hash_cols), num_shards).cast("int"),
        )
        replicated_df = lookup_df.withColumn(
            _SHARD, F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return _join_on_keys(
            salted_df, replicated_df, [*self.columns, _SHARD], how, match_nulls
        ).drop(_SHARD)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Find keys with more rows than half an average shuffle partition. Only sketches are shuffled.

    `row_count` is an upper bound on the rows per key, such as the table's row count. If it is small enough,
    the scan is skipped.
    """
    spark = df.sparkSession
    min_rows = settings.HOT_KEY_ROWS.get(spark)
    half_partitions = 2 * settings.get_shuffle_partitions(spark)
    if row_count is not None and row_count <= min_rows:
        return HotKeys(tuple(columns), (), 1)
    top_k = min(half_partitions, _MAX_HOT_KEYS)
    sketches = (
        df.select(
            (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("part"),
            F.xxhash64(*columns).alias("key"),
        )
        .groupBy("part")
        .agg(
            F.count("*"),
            F.expr(f"approx_top_k(key, {top_k}, {top_k * _SKETCH_ENTRIES_PER_KEY})"),
        )
        .collect()
    )
    key_counts = Counter()
    for _, _, top_keys in sketches:
        key_counts.update(dict(top_keys))
    threshold = max(
        min_rows, sum(count for _, count, _ in sketches) / half_partitions, 1
    )
    hot_keys = {
        key: count for key, count in key_counts.most_common(top_k) if count > threshold
    }
    return HotKeys(
        tuple(columns),
        tuple(hot_keys),
        math.ceil(max(hot_keys.values(), default=1) / threshold),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Join to a lookup table that grows with the data, salting the hot keys of `df`."""
    return find_hot_keys(df, on, row_count).join(df, lookup_df, how)


class Lookup:
    """A lookup table that is usually small enough to broadcast, avoiding a shuffle of the other side.

    It is materialised and measured once. It is broadcast if it is within the configured size threshold;
    otherwise a salted join is used.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        scratch: ScratchDirectory | None = None,
    ):
        spark = table.sparkSession
        self._on = on
        self._stored, metrics = (scratch or ScratchDirectory(spark)).keep_measured(
            table, size=F.sum(_estimate_row_bytes(table))
        )
        self._is_small = (metrics["size"] or 0) <= settings.BROADCAST_BYTES.get(spark)

    def join(
        self, df: DataFrame, how: JoinType = "inner", *, match_nulls: bool = False
    ) -> DataFrame:
        if self._is_small:
            return _join_on_keys(
                df, F.broadcast(self._stored), self._on, how, match_nulls
            )
        return find_hot_keys(df, self._on).join(
            df, self._stored, how, match_nulls=match_nulls
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    match_nulls: bool = False,
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Join `df` to a single-use `Lookup`."""
    return Lookup(lookup_df, on, scratch).join(df, how, match_nulls=match_nulls)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's uncompressed size: 8 bytes per column, plus the size of variable-length values."""
    size = F.lit(8 * (len(table.columns) + 1)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size


def _join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType,
    match_nulls: bool,
) -> DataFrame:
    if not match_nulls:
        return df.join(lookup_df, list(on), how)
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
