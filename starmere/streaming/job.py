"""Base class for streaming jobs, with shared source, sink and deduplication helpers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmere.lake import Lake
from starmere.schema import FEED_SCHEMA
from starmere.settings import SHUFFLE_PARTITIONS, override_conf, get_shuffle_partitions
from starmere.streaming.epoch_table import EpochTable

# A query copies the session config at startup, so jobs that override it must start one at a time.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query and the output table it maintains.

    Spark retries an interrupted micro-batch, so `apply` must be idempotent for a given epoch.
    """

    name: ClassVar[str]

    def __init__(self, lake: Lake):
        self.lake, self.spark, self.folder = lake, lake.spark, lake.stream(self.name)

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Build the streaming transformation, whose state Spark stores in the checkpoint."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch of `plan` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def prepare(self) -> None:
        """Seed the job's initial state. Called on every start, but a no-op after the first."""
        return None

    def side_outputs(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return additional sinks, keyed by name, for rows excluded from the main output."""
        return {}

    def start(
        self,
        source: DataFrame,
        state_partitions: int | None = None,
        **trigger_options: Any,
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, with a trigger such as `processingTime="5 minutes"`.

        `state_partitions` is fixed on the first start and defaults to the session's shuffle partition count.
        Every state partition writes to the checkpoint on every trigger, regardless of input volume.
        """
        self.prepare()
        main_writer = (
            self.plan(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_epoch)
        )
        writers = {"main": main_writer, **self.side_outputs(source)}
        with _QUERY_START_LOCK, override_conf(
            self.spark,
            SHUFFLE_PARTITIONS,
            state_partitions or get_shuffle_partitions(self.spark),
        ):
            return [
                (
                    writer.trigger(**trigger_options) if trigger_options else writer
                ).start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
                for name, writer in writers.items()
            ]

    def catch_up(self, source: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        queries = self.start(source, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _run_epoch(self, batch_df: DataFrame, epoch_id: int) -> None:
        for table in vars(self).values():
            if isinstance(table, EpochTable):
                table.free_merged_parts(epoch_id - 1)
        self.apply(batch_df, epoch_id)


def read_feed(
    spark: SparkSession, input_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet feed files under `input_dir` as a stream.

    `files_per_trigger` splits a backlog into micro-batches, oldest file first. When it is set, jobs that
    depend on `feed_id` order require the files to have landed in that order.
    """
    reader_options = (
        {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    )
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**reader_options)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def create_file_sink(df: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Create a writer for Spark's built-in Parquet sink, which is exactly-once across restarts."""
    return (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )


def deduplicate_by_first_arrival(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `feed_id` in the first micro-batch containing the key.

    `dropDuplicates` would keep an arbitrary row from that micro-batch and send every duplicate of a hot key
    to one task. An aggregation avoids both. It emits a row whenever a key is updated, and the key is new if
    its earliest and latest trigger timestamps are equal. A retried micro-batch keeps its original timestamp.
    """
    value_columns = [
        name for name in feed.columns if name not in keys and name != "feed_id"
    ]
    return (
        feed.withColumn("trigger", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct("feed_id", *value_columns)).alias("first"),
            (F.min("trigger") == F.max("trigger")).alias("is_new"),
        )
        .filter("is_new")
        .select(*keys, "first.*")
    )
