"""Streaming ingestion of CSV files from the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.lake import Lake, new_run_id
from starmere.operators.dedup import filter_new_rows
from starmere.operators.features import transform_raw_reviews
from starmere.operators.quality import (
    DEFAULT_GATE,
    RowLossGate,
    is_valid,
    get_rejected_rows,
)
from starmere.operators.ranking import top_n_per_group
from starmere.operators.skew import lookup_join
from starmere.schema import REVIEWS
from starmere.settings import WHOLE_FILE_BYTES, override_conf
from starmere.sources.csv_passages import chunk_scan, scan_text
from starmere.sources.csv_records import (
    HEADER_OK,
    filter_accepted_records,
    parse_typed_records,
)
from starmere.sources.landing import list_files, with_logged_arrivals
from starmere.storage.files import write_marker
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently, write_table
from starmere.streaming.epoch_table import EpochTable
from starmere.streaming.job import StreamJob

ACCEPTED = "accepted"
BAD_HEADER = "bad_header"
TOO_MANY_ROWS_LOST = "too_many_rows_lost"

# With the default value, Spark launches one task per backlog file just to look up its size.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class LandingStream(StreamJob):
    """Applies validation and the quality gate per landed file, and appends new reviews to the processed zone.

    Each review is taken from the first accepted file that contains it, ordered by arrival time and then path.
    `file_log` records the outcome of every file. `arrival_log` overrides file system modification times.
    """

    name = "landing"

    def __init__(
        self,
        lake: Lake,
        landing_folder: str,
        salt: str,
        gate: RowLossGate = DEFAULT_GATE,
        arrival_log: DataFrame | None = None,
    ):
        super().__init__(lake)
        self.landing_folder = landing_folder
        self._salt = salt
        self._gate = gate
        self._arrival_log = arrival_log
        self.file_log = EpochTable(
            self.spark,
            lake.report("landed_files"),
            "file_path string, modified_at timestamp_ntz, verdict string, raw_rows bigint, valid_rows bigint,"
            " outcome string",
        )

    def source(self) -> DataFrame:
        """The stream of the landing folder. A trigger takes all new files, so it never splits equal times.

        Files that Spark passes over start no trigger, but every trigger loads those that are not yet logged. So each
        start also puts an empty file into a folder of the job's own, which makes sure of at least one trigger.
        """
        marker_dir = f"{self.folder}/starts"
        write_marker(self.spark, f"{marker_dir}/{new_run_id()}", "")
        marker_stream = self.spark.readStream.text(marker_dir).toDF("text")
        landing_stream = scan_text(self.spark, self.landing_folder, streaming=True)
        return landing_stream.unionByName(marker_stream, allowMissingColumns=True)

    def catch_up(self, source: DataFrame, state_partitions: int | None = None) -> None:
        with override_conf(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            super().catch_up(source, state_partitions)

    def plan(self, source: DataFrame) -> DataFrame:
        return source

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        zone = self.lake.processed
        zone.recover()
        with ScratchDirectory(self.spark) as scratch:
            landed_files = with_logged_arrivals(
                list_files(self.spark, self.landing_folder), self._arrival_log
            )
            new_files, metrics = scratch.keep_measured(
                landed_files.join(
                    self.file_log.read(before=epoch_id), "file_path", "left_anti"
                ),
                largest=F.max("size_bytes"),
            )
            has_large_files = (metrics["largest"] or 0) > WHOLE_FILE_BYTES.get(
                self.spark
            )
            chunks = chunk_scan(
                batch_df, new_files, self.landing_folder, has_large_files, scratch
            )
            parsed_df = scratch.keep(parse_typed_records(chunks))
            outcomes = self.file_log.commit(
                epoch_id,
                self._file_outcomes(parsed_df).join(new_files, "file_path", "left"),
            )

            records = filter_accepted_records(parsed_df).drop("is_corrupt")
            quarantine_path = (
                f"{self.lake.quarantine('landing_stream')}/epoch={epoch_id}"
            )
            new_reviews, _ = run_concurrently(
                self.spark,
                lambda: filter_new_rows(
                    _deduplicate_accepted_records(records, outcomes, scratch),
                    zone.read(),
                    scratch,
                ),
                lambda: write_table(
                    get_rejected_rows(records), quarantine_path, partition_by=["rule"]
                ),
            )
            zone.append(transform_raw_reviews(new_reviews, self._salt))

    def result(self) -> DataFrame:
        return self.lake.processed.read()

    def _file_outcomes(self, parsed_df: DataFrame) -> DataFrame:
        outcome = (
            F.when(F.col("verdict") != HEADER_OK, BAD_HEADER)
            .when(self._gate.passes(F.col("raw_rows"), F.col("valid_rows")), ACCEPTED)
            .otherwise(TOO_MANY_ROWS_LOST)
        )
        return (
            parsed_df.groupBy("file_path", "verdict")
            .agg(
                F.count_if("is_record").alias("raw_rows"),
                F.count_if(is_valid()).alias("valid_rows"),
            )
            .withColumn("outcome", outcome)
        )


def _deduplicate_accepted_records(
    records: DataFrame, outcomes: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return one valid row per id: the latest by `review_time` in the first accepted file containing that id."""
    accepted_files = outcomes.filter(F.col("outcome") == ACCEPTED).select(
        "file_path", "modified_at"
    )
    order_by = [
        "modified_at",
        "file_path",
        *map(F.desc, ["review_time", *REVIEWS.columns]),
    ]
    candidates = lookup_join(
        records.filter(is_valid()), accepted_files, ["file_path"], scratch=scratch
    )
    return top_n_per_group(candidates, ["id"], order_by, 1, "rank").select(
        *REVIEWS.columns
    )
