"""Command-line interface with one subcommand per data lake job.

Salts are read from the Spark configuration, never from command-line arguments, which other users could see.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starmere.lake import Lake, new_run_id
from starmere.operators.quality import (
    DEFAULT_GATE,
    REQUIRED_RULES,
    STRICT_RULES,
    RowLossGate,
    RowLossError,
)
from starmere.plans import (
    compaction,
    curation,
    feed_loads,
    landing,
    maintenance,
    processing,
    profiling,
    serving,
)
from starmere.plans.erasure import erase_everywhere
from starmere.plans.full_run import run_lake
from starmere.plans.reporting import ZONE_REPORTS, inspect_deliveries, report_on_zone
from starmere.plans.tracing import trace_records
from starmere.plans.withdrawal import roll_back_batch
from starmere.session import build_session
from starmere.settings import NEXT_SALT, SALT
from starmere.storage.zone import ProcessedZone
from starmere.streaming.curated import DailySentiment, HelpfulnessByBand, YearlyTrends
from starmere.streaming.deliveries import CurrentReviews, QualityMonitor
from starmere.streaming.job import StreamJob, read_feed
from starmere.streaming.landing import LandingStream
from starmere.streaming.signals import (
    CohortEntries,
    ProductScoreAlerts,
    ReviewerSessions,
)

log = logging.getLogger(__name__)

_FEED_STREAMS: dict[str, Callable[[Lake], StreamJob]] = {
    CurrentReviews.name: lambda lake: CurrentReviews(lake, _salt(lake)),
    QualityMonitor.name: QualityMonitor,
    YearlyTrends.name: lambda lake: YearlyTrends(lake, _stored(lake)),
    HelpfulnessByBand.name: lambda lake: HelpfulnessByBand(lake, _stored(lake)),
    DailySentiment.name: DailySentiment,
    CohortEntries.name: lambda lake: CohortEntries(lake, _stored(lake), _salt(lake)),
    ReviewerSessions.name: lambda lake: ReviewerSessions(lake, _salt(lake)),
    ProductScoreAlerts.name: lambda lake: ProductScoreAlerts(lake, _stored(lake)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if it fails the row-loss gate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmere").setLevel(logging.INFO)
    lake = Lake(
        build_session(), options.lake.rstrip("/"), options.database, options.run_id
    )
    try:
        options.job(lake, options)
    except RowLossError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(lake: Lake, options: Namespace) -> None:
    """Land, process and curate a folder of delivered files, and register the curated tables."""
    run_lake(lake, options.folder, _salt(lake), _gate(options))


def _inspect(lake: Lake, options: Namespace) -> None:
    """Report on the headers, types, bad cells and record counts of delivered CSV files."""
    inspect_deliveries(lake, options.folder)


def _land(lake: Lake, options: Namespace) -> None:
    """Copy delivered CSV files into the raw zone."""
    landing.land_files(lake, options.folder)


def _process(lake: Lake, options: Namespace) -> None:
    """Overwrite the processed zone with the valid reviews from a folder of CSV files."""
    rules = STRICT_RULES if options.strict else REQUIRED_RULES
    processing.process_csv_files(
        lake, options.folder, _salt(lake), rules, _gate(options)
    )


def _release(lake: Lake, options: Namespace) -> None:
    """Load the quarantined reviews that failed only the strict rules."""
    processing.release_quarantine(lake, _salt(lake))


def _curate(lake: Lake, options: Namespace) -> None:
    """Rebuild the curated tables from the processed zone."""
    curation.curate(lake)


def _adopt(lake: Lake, options: Namespace) -> None:
    """Build the curated tables from a processed zone written by external tools."""
    curation.curate_external_zone(lake, options.zone)


def _trace(lake: Lake, options: Namespace) -> None:
    """Report the load outcome of every record in the delivered CSV files."""
    trace_records(lake, options.folder)


def _withdraw(lake: Lake, options: Namespace) -> None:
    """Roll back one batch of a merged Parquet feed, given a pre-merge snapshot of the zone."""
    baseline_df = ProcessedZone(lake.spark, options.baseline).existing().read()
    roll_back_batch(
        lake,
        options.batch_id,
        _read_parquet(lake, options.feed),
        baseline_df,
        _salt(lake),
        _gate(options),
    )


def _sql(lake: Lake, options: Namespace) -> None:
    """Run a SQL query on the curated tables and print the result."""
    serving.register_all(lake)
    query_session = lake.spark.newSession()
    query_session.catalog.setCurrentDatabase(lake.report_database)
    query_session.sql(options.statement).show(options.rows, truncate=False)


def _export(lake: Lake, options: Namespace) -> None:
    """Export the yearly and helpfulness tables as CSV files."""
    serving.export_reports(lake, options.folder)


def _profile(lake: Lake, options: Namespace) -> None:
    """Profile a CSV, JSON Lines or Parquet dataset and write the 'profile' report."""
    metrics_df = profiling.profile_dataset(
        lake.spark, options.path, options.format, lake.report("profile")
    )
    metrics_df.show(options.rows, truncate=False)


def _append(lake: Lake, options: Namespace) -> None:
    """Append the reviews from a Parquet feed that are not yet in the processed zone."""
    feed_loads.append_new_reviews(lake, _read_parquet(lake, options.feed), _salt(lake))


def _upsert(lake: Lake, options: Namespace) -> None:
    """Upsert new and updated reviews from a Parquet feed into the processed zone."""
    feed_loads.upsert_reviews(
        lake, _read_parquet(lake, options.feed), _salt(lake), _gate(options)
    )


def _backfill(lake: Lake, options: Namespace) -> None:
    """Backfill the given years of the processed zone from a raw Parquet export."""
    raw_df = _read_parquet(lake, options.export)
    maintenance.backfill_years(lake, raw_df, options.years, _salt(lake), _gate(options))


def _erase(lake: Lake, options: Namespace) -> None:
    """Delete reviews from all zones for the accounts in a Parquet table of erasure requests."""
    erase_everywhere(lake, _read_parquet(lake, options.requests), _salt(lake))


def _rotate(lake: Lake, options: Namespace) -> None:
    """Rewrite the processed zone to another lake using the next salt, given a Parquet table of accounts."""
    target_lake = Lake(lake.spark, options.new_lake)
    accounts_df = _read_parquet(lake, options.accounts)
    salts = _salt(lake), target_lake.confirm_salt(NEXT_SALT.get(target_lake.spark))
    maintenance.rotate_salt(_stored(lake), accounts_df, target_lake.processed, *salts)


def _compact(lake: Lake, options: Namespace) -> None:
    """Compact small files in the processed zone."""
    compaction.compact(lake, options.file_megabytes << 20)


def _report(lake: Lake, options: Namespace) -> None:
    """Write a report on the processed zone and print its first rows."""
    report_on_zone(lake, options.name).show(options.rows, truncate=False)


def _watch(lake: Lake, options: Namespace) -> None:
    """Process the CSV files that have landed in a folder since the last run."""
    job = LandingStream(lake, options.folder, _salt(lake), _gate(options))
    job.catch_up(job.source())


def _stream(lake: Lake, options: Namespace) -> None:
    """Update one streaming table from the Parquet deliveries in an inbox folder."""
    _FEED_STREAMS[options.table](lake).catch_up(read_feed(lake.spark, options.inbox))


def _gate(options: Namespace) -> RowLossGate:
    return RowLossGate(options.min_valid_share)


def _salt(lake: Lake) -> str:
    return lake.confirm_salt(SALT.get(lake.spark))


def _stored(lake: Lake) -> DataFrame:
    return lake.processed.existing().read()


def _read_parquet(lake: Lake, path: str) -> DataFrame:
    return lake.spark.read.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmere", description="Run a job on a lake of product reviews."
    )
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--database",
        default=Lake.database,
        help="where the curated tables are registered",
    )
    parser.add_argument(
        "--run-id",
        default=new_run_id(),
        help="the id of a stopped run continues that run",
    )
    parser.add_argument(
        "--min-valid-share",
        type=float,
        default=DEFAULT_GATE.min_valid_share,
        help="row-loss gate",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[[Lake, Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("run", _run, "folder")
    add_command("inspect", _inspect, "folder")
    add_command("land", _land, "folder")
    add_command("process", _process, "folder").add_argument(
        "--strict", action="store_true", help="use the strict rules"
    )
    add_command("release", _release)
    add_command("curate", _curate)
    add_command("adopt", _adopt, "zone")
    add_command("trace", _trace, "folder")
    add_command("withdraw", _withdraw, "feed", "baseline").add_argument(
        "batch_id", type=int
    )
    add_command("sql", _sql, "statement")
    add_command("export", _export, "folder")
    add_command("profile", _profile, "path").add_argument(
        "--format", choices=profiling.FORMATS, default="csv"
    )
    add_command("append", _append, "feed")
    add_command("upsert", _upsert, "feed")
    add_command("backfill", _backfill, "export").add_argument(
        "years", type=int, nargs="+"
    )
    add_command("erase", _erase, "requests")
    add_command("rotate", _rotate, "accounts", "new_lake")
    add_command("compact", _compact).add_argument(
        "--file-megabytes", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )
    add_command("report", _report).add_argument("name", choices=ZONE_REPORTS)
    add_command("watch", _watch, "folder")
    add_command("stream", _stream, "inbox").add_argument("table", choices=_FEED_STREAMS)
    return parser
