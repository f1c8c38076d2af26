"""A merge-on-read table to which each micro-batch writes only its own changes."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmere.storage import files
from starmere.storage.tables import create_empty_table, write_table

MergeFunction = Callable[[DataFrame], DataFrame]

PAGE_ROWS = 1000

_COMPACTION_TIERS = 6
_MAX_IN_LIST_KEYS = 256


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(changes: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in changes.columns if name not in keys
        ]
        return changes.groupBy(*keys).agg(*sum_exprs)

    return merge


@dataclass(frozen=True)
class EpochTable:
    """A table stored as one Parquet directory of changes per epoch, combined by `merge` at read time.

    Writes are idempotent: retrying an epoch overwrites its directory, and readers see only committed
    directories. Tiered compaction merges every `fan_in` directories into one, so the number of directories
    read grows logarithmically. `merge` must therefore return the same result whether its input is raw
    changes or already merged ones.

    If `sorted_by` is set, files are sorted by that column in pages of `PAGE_ROWS` rows. A lookup of up to a few
    hundred keys reads one page per key, regardless of history length. Larger lookups scan the min-max key range.
    """

    spark: SparkSession
    path: str
    columns: str
    merge: MergeFunction = lambda changes: changes
    fan_in: int = 16
    sorted_by: str | None = None
    _own_folders: dict[str, files.ManagedDirectory] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def seed(self, df: DataFrame) -> None:
        """Write the table's initial rows, unless it has already been seeded."""
        if not files.is_committed(self.spark, self._seed_folder):
            self._write(df, self._seed_folder, across_files=True)

    def commit(self, epoch_id: int, changes: DataFrame) -> DataFrame:
        """Write an epoch's changes, run any compactions that are due, and return the persisted changes."""
        self._write(changes, self._folder(epoch_id, 1))
        for compacted_dir, input_dirs in self._merges_at(epoch_id):
            self._write(
                self.merge(self._read(input_dirs)), compacted_dir, across_files=True
            )
        return self._read([self._folder(epoch_id, 1)])

    def read(
        self,
        *,
        before: int = sys.maxsize,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot just prior to epoch `before`.

        `matching` semi-joins against a materialized DataFrame of keys, and `where` filters keys by a predicate.
        Both enable data skipping on the `sorted_by` column.
        """
        changes = self._read(list(self._committed_folders(before)))
        if where is not None:
            changes = changes.filter(where)
        if matching is not None:
            if self.sorted_by in matching.columns:
                changes = changes.filter(
                    _build_pushdown_filter(matching, self.sorted_by)
                )
            changes = changes.join(
                matching.distinct(), matching.columns, "left_semi"
            ).select(*changes.columns)
        return self.merge(changes)

    def missing_of(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose `sorted_by` key is not in this table. `df` should be materialized."""
        return df.join(
            self.read(matching=df.select(self.sorted_by)), self.sorted_by, "left_anti"
        )

    def free_merged_parts(self, completed_epoch_id: int) -> None:
        """Delete an epoch's compaction inputs if this instance created them. Call only once it cannot be retried."""
        for _, input_dirs in self._merges_at(completed_epoch_id):
            for input_dir in self._own_folders.keys() & input_dirs:
                self._own_folders.pop(input_dir).remove()

    def _merges_at(self, epoch_id: int) -> Iterator[tuple[str, list[str]]]:
        """Yield the output directory and input directories of each compaction due at this epoch."""
        for tier in range(1, _COMPACTION_TIERS):
            span, input_span = self.fan_in**tier, self.fan_in ** (tier - 1)
            if epoch_id >= 0 and (epoch_id + 1) % span == 0:
                first_epoch = epoch_id + 1 - span
                yield self._folder(first_epoch, span), [
                    self._folder(start, input_span)
                    for start in range(first_epoch, epoch_id + 1, input_span)
                ]

    @property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def _seed_folder(self) -> str:
        return f"{self.path}/seed"

    def _folder(self, first_epoch: int, span: int) -> str:
        return f"{self.path}/epochs-{first_epoch:09d}-{first_epoch + span - 1:09d}"

    def _committed_folders(self, before: int) -> Iterator[str]:
        if files.is_committed(self.spark, self._seed_folder):
            yield self._seed_folder
        first_epoch = 0
        for span in (self.fan_in**tier for tier in reversed(range(_COMPACTION_TIERS))):
            while first_epoch + span <= before and files.is_committed(
                self.spark, self._folder(first_epoch, span)
            ):
                yield self._folder(first_epoch, span)
                first_epoch += span

    def _write(
        self, df: DataFrame, output_dir: str, *, across_files: bool = False
    ) -> None:
        if not files.exists(self.spark, output_dir):
            self._own_folders[output_dir] = files.ManagedDirectory(
                self.spark, output_dir
            )
        df = df.to(self._schema)
        if self.sorted_by:
            df = (
                df.orderBy(self.sorted_by)
                if across_files
                else df.sortWithinPartitions(self.sorted_by)
            )
        write_table(
            df,
            output_dir,
            options=(
                {"parquet.page.row.count.limit": PAGE_ROWS} if self.sorted_by else None
            ),
        )

    def _read(self, input_dirs: list[str]) -> DataFrame:
        if not input_dirs:
            return create_empty_table(self.spark, self._schema)
        return self.spark.read.schema(self.columns).parquet(*input_dirs)


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate covering the non-null `column` values in `keys_df` that Parquet can use to skip pages."""
    data_type = keys_df.schema[column].dataType.simpleString()
    values_df = keys_df.select(column).dropna()
    hex_keys = (
        values_df.distinct()
        .select(F.hex(F.col(column).cast("string")))
        .take(_MAX_IN_LIST_KEYS + 1)
    )
    if len(hex_keys) > _MAX_IN_LIST_KEYS:
        return F.col(column).between(
            *values_df.agg(F.min(column), F.max(column)).first()
        )
    # Parquet checks a long IN list only by its min and max, but evaluates each OR term separately.
    predicates = [
        f"{column} = CAST(CAST(X'{hex_key}' AS STRING) AS {data_type})"
        for (hex_key,) in hex_keys
    ]
    return F.expr(" OR ".join(predicates) or "false")
