"""Previous values, next values and running totals per key, without sending a hot key to a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmere.operators.skew import HotKeys, find_hot_keys, lookup_join
from starmere.storage.scratch import ScratchDirectory

_SLICE, _ID = "_slice", "_id"
_MAX_SLICES = 4096


@dataclass(frozen=True)
class NearestValue:
    """The nearest non-null `value` in the key's preceding rows, or its following rows if `later` is set."""

    value: Column
    later: bool = False

    def fold(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def summarise(self, order_col: Column) -> Column:
        position = F.when(self.value.isNotNull(), order_col)
        return (F.min_by if self.later else F.max_by)(self.value, position)

    def merge(self, slice_value: Column, carry_value: Column) -> Column:
        return F.coalesce(slice_value, carry_value)


@dataclass(frozen=True)
class RunningTotal:
    """The sum of `value` over the key's preceding rows, or its following rows if `later` is set; 0 if there are none."""

    value: Column
    later: bool = False

    def fold(self, values: Column) -> Column:
        return F.sum(values)

    def summarise(self, order_col: Column) -> Column:
        return F.sum(self.value)

    def merge(self, slice_value: Column, carry_value: Column) -> Column:
        return F.zeroifnull(slice_value) + F.zeroifnull(carry_value)


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    hot_keys: HotKeys | None = None,
    **measures: NearestValue | RunningTotal,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by `keys` and ordered by `order_col`.

    `order_col` must be numeric, non-null and unique within a key. Non-skewed keys use a plain window. A hot key
    is range-partitioned into slices by `order_col`: the window runs per slice, and one summary row per slice
    carries the contribution of the other slices. This reads `df` three times, so materialise it if it is expensive.
    """
    skewed_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not skewed_keys:
        return df.withColumns(
            {
                name: measure.merge(
                    _build_window_expr(measure, measure.value, keys, order_col),
                    F.lit(None),
                )
                for name, measure in measures.items()
            }
        )

    slice_keys = [*keys, _SLICE]
    sliced = _assign_slices(df, order_col, skewed_keys)
    carry_cols = {name: f"_carried_{name}" for name in measures}
    slice_summaries = (
        sliced.filter(skewed_keys.is_hot())
        .groupBy(*slice_keys)
        .agg(
            *(
                measure.summarise(F.col(order_col)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    carry_values = slice_summaries.select(
        *slice_keys,
        *(
            _build_window_expr(measures[name], F.col(name), keys, _SLICE).alias(alias)
            for name, alias in carry_cols.items()
        ),
    )
    measure_exprs = {
        name: measure.merge(
            _build_window_expr(measure, measure.value, slice_keys, order_col),
            F.col(carry_cols[name]),
        )
        for name, measure in measures.items()
    }
    joined = lookup_join(sliced, carry_values, slice_keys, "left", match_nulls=True)
    return joined.withColumns(measure_exprs).drop(_SLICE, *carry_cols.values())


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a sorted DataFrame. Partitions are numbered locally and offset by cumulative counts."""
    scratch = ScratchDirectory(sorted_df.sparkSession)
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _ID: F.monotonically_increasing_id(),
    }
    indexed = scratch.keep(sorted_df.withColumns(position_cols))
    cumulative_count = F.sum("count").over(Window.orderBy(_SLICE))
    offsets = (
        indexed.groupBy(_SLICE)
        .agg(F.count("*").alias("count"), F.max(_ID).alias("last"))
        .select(_SLICE, (cumulative_count - F.col("last")).alias(output_col))
    )
    with_offsets = lookup_join(indexed, offsets, [_SLICE], scratch=scratch)
    return with_offsets.select(
        *sorted_df.columns, (F.col(_ID) + F.col(output_col)).alias(output_col)
    )


def _build_window_expr(
    measure: NearestValue | RunningTotal,
    values: Column,
    keys: Sequence[str],
    order_col: str,
) -> Column:
    """Apply a measure over a window. Lookahead sorts descending, as an unbounded following frame takes quadratic time."""
    window = Window.partitionBy(*keys).orderBy(
        F.desc(order_col) if measure.later else F.asc(order_col)
    )
    return measure.fold(values).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _assign_slices(df: DataFrame, order_col: str, hot_keys: HotKeys) -> DataFrame:
    """Assign each hot-key row to a slice by its `order_col` quantile; other rows get slice 0."""
    num_slices = min(hot_keys.shards * len(hot_keys.hashes), _MAX_SLICES)
    probabilities = [index / num_slices for index in range(num_slices)]
    quantiles = df.filter(hot_keys.is_hot()).approxQuantile(
        order_col, probabilities, 0.25 / num_slices
    ) or [0.0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=_SLICE
    ).transform(df)
    return bucketed.withColumn(
        _SLICE, F.when(hot_keys.is_hot(), F.col(_SLICE).cast("int")).otherwise(0)
    )
