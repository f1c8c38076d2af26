"""Apply reviewers' erasure requests to the processed zone or to the whole lake."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmere.functions.hashing import pseudonymise_account
from starmere.lake import Lake
from starmere.operators.quality import get_rejected_rows
from starmere.operators.skew import Lookup, lookup_join
from starmere.plans import curation, landing
from starmere.schema import FEED_SCHEMA, REVIEWS
from starmere.storage import files
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import create_empty_table, read_table, write_table
from starmere.storage.zone import YEAR_COLUMN, to_year_set, collect_distinct_years

# Quarantine tables that contain full reviews, mapped to their row schema and partition columns.
_QUARANTINES = {
    "reviews": (REVIEWS.schema, ["rule"]),
    "backfill": (REVIEWS.schema, ["rule"]),
    "feed": (FEED_SCHEMA, ["rule", "batch_id"]),
}


def erase_reviewers(lake: Lake, requests_df: DataFrame, salt: str) -> None:
    """Hard-delete all processed-zone reviews by the accounts in `requests_df` (`request_id`, `user_id`).

    The 'erasures' report lists the row count for each request, without account ids or pseudonyms. Only year
    partitions that contain matching reviews are rewritten.
    """
    zone = lake.processed.existing()
    zone.recover()
    with ScratchDirectory(lake.spark) as scratch:
        hashed_requests_df = requests_df.select(
            "request_id", pseudonymise_account(F.col("user_id"), salt).alias("user_id")
        )
        match_counts_df, metrics = scratch.keep_measured(
            _filter_requested_accounts(
                hashed_requests_df,
                zone.read().select("id", "user_id", YEAR_COLUMN),
                scratch,
            )
            .groupBy("user_id", YEAR_COLUMN)
            .count(),
            years=collect_distinct_years(),
            reviews=F.sum("count"),
        )
        erasure_lookup = _log_erasures(
            lake, "processed", hashed_requests_df, match_counts_df, scratch
        )
        zone.rewrite(
            to_year_set(metrics["years"]),
            lambda existing_df: erasure_lookup.join(existing_df, "left_anti"),
        )
    lake.audit.record("erasure", {"deleted": metrics["reviews"] or 0})


def erase_everywhere(lake: Lake, requests_df: DataFrame, salt: str) -> None:
    """Erase the accounts from the raw zone, load quarantines and processed zone, then rebuild the curated tables.

    No previous version of these tables is retained. An interrupted run can be resumed with the same run id. The
    landing folder, unparseable records, stored reports and streaming tables are not modified.
    """
    plaintext_requests_df = requests_df.select("request_id", "user_id")
    for table in _iter_plaintext_tables(lake):
        table.erase(lake, plaintext_requests_df)
    erase_reviewers(lake, requests_df, salt)
    curation.curate(lake)
    curation.overwrite_previous_versions(lake)


@dataclass(frozen=True)
class _PlaintextTable:
    """A table with plaintext account ids. A full copy of the retained rows is staged while it is overwritten."""

    zone: str
    path: str
    read: Callable[[], DataFrame]
    write: Callable[[DataFrame], object]

    def erase(self, lake: Lake, requests_df: DataFrame) -> None:
        spark = lake.spark
        staging_path = f"{lake.root}/_erasure/{self.zone}"
        self._finish(lake, staging_path)
        if not files.exists(spark, self.path):
            return
        with ScratchDirectory(spark) as scratch:
            df = self.read()
            match_counts_df, metrics = scratch.keep_measured(
                _filter_requested_accounts(
                    requests_df, df.select("id", "user_id"), scratch
                )
                .groupBy("user_id")
                .count()
            )
            erasure_lookup = _log_erasures(
                lake, self.zone, requests_df, match_counts_df, scratch
            )
            if metrics["rows"]:
                write_table(
                    erasure_lookup.join(df, "left_anti").select(*df.columns),
                    f"{staging_path}/rows",
                )
                files.write_marker(spark, f"{staging_path}/state", "staged")
        self._finish(lake, staging_path)

    def _finish(self, lake: Lake, staging_path: str) -> None:
        if files.read_marker(lake.spark, f"{staging_path}/state") == "staged":
            retained_df = lake.spark.read.parquet(f"{staging_path}/rows")
            self.write(retained_df)
            files.write_marker(lake.spark, f"{staging_path}/state", "published")
            write_table(
                create_empty_table(lake.spark, retained_df.schema),
                f"{staging_path}/rows",
            )


def _iter_plaintext_tables(lake: Lake) -> Iterator[_PlaintextTable]:
    def build_quarantine_table(
        source: str, row_schema: StructType, partition_cols: Sequence[str]
    ) -> _PlaintextTable:
        path = lake.quarantine(source)
        schema = get_rejected_rows(create_empty_table(lake.spark, row_schema)).schema
        return _PlaintextTable(
            f"quarantine_{source}",
            path,
            lambda: read_table(lake.spark, path, schema),
            lambda df: write_table(df, path, partition_by=partition_cols),
        )

    yield _PlaintextTable(
        "raw",
        lake.raw,
        lambda: landing.read_raw_zone(lake),
        lambda df: landing.write_raw(lake, df),
    )
    yield from (
        build_quarantine_table(source, *layout)
        for source, layout in _QUARANTINES.items()
    )


def _filter_requested_accounts(
    requests_df: DataFrame, df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    return lookup_join(
        df,
        requests_df.select("user_id").distinct(),
        ["user_id"],
        "left_semi",
        scratch=scratch,
    )


def _log_erasures(
    lake: Lake,
    zone: str,
    requests_df: DataFrame,
    match_counts_df: DataFrame,
    scratch: ScratchDirectory,
) -> Lookup:
    """Log the matched row count for each request, and return a lookup of the accounts with matches.

    A restarted run no longer finds the rows it already erased, so the first log entry for a request is preserved.
    """
    erasure_lookup = Lookup(
        match_counts_df.groupBy("user_id").agg(F.sum("count").alias("rows_deleted")),
        ["user_id"],
        scratch,
    )
    log_df = (
        erasure_lookup.join(requests_df, "left")
        .drop("user_id")
        .fillna({"rows_deleted": 0})
    )
    path = f"{lake.report('erasures')}/run_id={lake.run_id}/zone={zone}"
    if files.exists(lake.spark, path):
        log_df = log_df.join(
            read_table(lake.spark, path, log_df.schema), "request_id", "left_anti"
        )
    write_table(log_df, path, mode="append")
    return erasure_lookup
