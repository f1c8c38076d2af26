"""The processed zone: plain Parquet partitioned by review year."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.schema import PROCESSED_SCHEMA, require_schema
from starmere.storage import files
from starmere.storage.tables import (
    WriteMode,
    create_empty_table,
    rebalance_partitions,
    read_table,
    write_table,
)
from starmere.storage.zone_layout import (
    DEFAULT_LAYOUT,
    YEAR_COLUMN,
    UnknownLayout,
    Year,
    ZoneLayout,
    detect_layout,
)


class RowCountMismatch(RuntimeError):
    """Raised when the staged output of a rewrite does not have the expected row count."""


def collect_distinct_years() -> Column:
    """Return an aggregate of the distinct years, including null. Convert its result with `to_year_set`."""
    return F.collect_set(F.struct(YEAR_COLUMN))


def to_year_set(year_rows: list) -> set[Year]:
    return {row[YEAR_COLUMN] for row in year_rows}


def rebalance_by_year(reviews: DataFrame) -> DataFrame:
    """Rebalance reviews so that each year is written as a few similarly sized files."""
    return rebalance_partitions(reviews, YEAR_COLUMN)


@dataclass(frozen=True)
class ProcessedZone:
    """A table of processed reviews that supports one writer at a time.

    Spark does not overwrite partitions atomically, so an interrupted write can leave some old, some new and
    one missing. A job with external input can simply be rerun. A job that reads from the zone itself must
    use `rewrite`, which keeps a complete staged copy of the new partitions until all are published.
    """

    spark: SparkSession
    path: str

    def existing(self) -> "ProcessedZone":
        """Return this zone, or raise if it does not exist, so a mistyped path is not treated as an empty zone."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no processed zone at {self.path}")
        return self

    def years(self) -> set[Year]:
        """Return the years that have a partition directory."""
        return detect_layout(self.spark, self.path)[1]

    def read(
        self, years: Collection[Year] | None = None, *, check_files: bool = False
    ) -> DataFrame:
        """Read the reviews for the given years (all by default). The scan does not list other partitions.

        A zone in the legacy layout has its columns renamed to the processed schema, and its files are always
        checked for missing columns. An unrecognized layout raises `UnknownLayout`.
        """
        layout, stored_years = detect_layout(self.spark, self.path)
        if check_files or layout != DEFAULT_LAYOUT:
            layout.check_files(self.spark, self.path)
        pending_years = self._pending_years()
        published_years = stored_years - pending_years
        if years is not None:
            published_years = published_years & set(years)
            pending_years = pending_years & set(years)
        reviews = self._read_folders(layout, published_years)
        return (
            reviews.unionByName(self._staged.read(pending_years))
            if pending_years
            else reviews
        )

    def read_with_files(self) -> DataFrame:
        """Read all reviews with the `file_path` and `file_size` metadata columns."""
        self.recover()
        if not self.years():
            return self.read().withColumns(
                {"file_path": F.lit(""), "file_size": F.lit(0)}
            )
        return self.read().select("*", "_metadata.file_path", "_metadata.file_size")

    def append(self, reviews: DataFrame) -> int:
        self.recover()
        return self._write(rebalance_by_year(reviews), "append")["rows"]

    def replace(
        self,
        reviews: DataFrame,
        *,
        arrange: Callable[[DataFrame], DataFrame] | None = rebalance_by_year,
    ) -> int:
        """Overwrite the entire zone with `reviews`. Old files are kept until all new files are written.

        `arrange` repartitions the output. Passing None skips the shuffle, and each task writes one file per year.
        """
        self.recover()
        return self._publish(arrange(reviews) if arrange else reviews, self.years())

    def replace_years(self, reviews: DataFrame) -> int:
        """Overwrite only the year partitions present in `reviews`."""
        self.recover()
        return self._publish(rebalance_by_year(reviews), set())

    def rewrite(
        self,
        years: Collection[Year],
        transform: Callable[[DataFrame], DataFrame],
        *,
        expected_rows: int | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Rewrite the given years with `transform`, staging the output so that an interruption loses no data.

        If `expected_rows` is set, old files are replaced only when the staged row count matches it. `arrange`
        repartitions the output. By default there is no shuffle unless the transform produced many more
        files than before. Returns the number of rows written.
        """
        self.recover()
        if not years:
            return 0
        existing_df = self.read(years)
        staged_metrics = self._staged._write(transform(existing_df), "replace")
        if expected_rows is not None and staged_metrics["rows"] != expected_rows:
            self._clear_staged()
            raise RowCountMismatch(
                f"Expected {expected_rows} rows but staged {staged_metrics['rows']}"
            )
        affected_years = set(years) | to_year_set(staged_metrics["years"])
        is_fragmented = self._staged._count_files(affected_years) > 2 * (
            self._count_files(affected_years) + len(affected_years)
        )
        files.write_marker(
            self.spark, self._pending_marker, json.dumps(list(affected_years))
        )
        return self._publish_staged(
            affected_years, arrange or (rebalance_by_year if is_fragmented else None)
        )

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call this before a read-modify-write of the zone."""
        if detect_layout(self.spark, self.path)[0] != DEFAULT_LAYOUT:
            raise UnknownLayout(
                f"{self.path} was written by other tools and is only read. Copy it into a new lake"
            )
        if years := self._pending_years():
            self._publish_staged(years, rebalance_by_year)

    @property
    def _staged(self) -> "ProcessedZone":
        return ProcessedZone(self.spark, f"{self.path}/_rewrite/reviews")

    @property
    def _pending_marker(self) -> str:
        return f"{self.path}/_rewrite/years.json"

    def _pending_years(self) -> set[Year]:
        """Return the years to read from staging. A partially written marker means no files were replaced yet."""
        marker_text = files.read_marker(self.spark, self._pending_marker)
        return set(json.loads(marker_text)) if marker_text.endswith("]") else set()

    def _publish_staged(
        self, years: set[Year], arrange: Callable[[DataFrame], DataFrame] | None
    ) -> int:
        reviews = read_table(self.spark, self._staged.path, PROCESSED_SCHEMA)
        rows_written = self._publish(arrange(reviews) if arrange else reviews, years)
        files.write_marker(self.spark, self._pending_marker, "[]")
        self._clear_staged()
        return rows_written

    def _clear_staged(self) -> None:
        self._staged._write(create_empty_table(self.spark, PROCESSED_SCHEMA), "replace")

    def _publish(self, reviews: DataFrame, years_to_replace: set[Year]) -> int:
        write_metrics = self._write(reviews, "replace_partitions")
        for year in years_to_replace - to_year_set(write_metrics["years"]):
            write_table(
                create_empty_table(self.spark, PROCESSED_SCHEMA).drop(YEAR_COLUMN),
                self._folder(year),
            )
        return write_metrics["rows"]

    def _write(self, reviews: DataFrame, mode: WriteMode) -> dict[str, Any]:
        require_schema(reviews.schema, PROCESSED_SCHEMA)
        output_df = reviews.select(*PROCESSED_SCHEMA.names)
        return write_table(
            output_df,
            self.path,
            mode=mode,
            partition_by=[YEAR_COLUMN],
            years=collect_distinct_years(),
        )

    def _read_folders(self, layout: ZoneLayout, years: set[Year]) -> DataFrame:
        if not years:
            return create_empty_table(self.spark, PROCESSED_SCHEMA)
        reader = self.spark.read.schema(layout.schema).option("basePath", self.path)
        reviews = reader.parquet(
            *(f"{self.path}/{layout.folder(year)}" for year in years)
        )
        return (
            reviews
            if layout == DEFAULT_LAYOUT
            else reviews.toDF(*PROCESSED_SCHEMA.names)
        )

    def _folder(self, year: Year) -> str:
        return f"{self.path}/{DEFAULT_LAYOUT.folder(year)}"

    def _count_files(self, years: set[Year]) -> int:
        return sum(files.count_files(self.spark, self._folder(year)) for year in years)
