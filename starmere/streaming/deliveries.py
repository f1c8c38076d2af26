"""Streaming jobs that track the latest version of each review and the data quality of incoming batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmere.lake import Lake
from starmere.operators.dedup import keep_max_per_key
from starmere.operators.features import transform_raw_reviews
from starmere.operators.quality import (
    DEFAULT_GATE,
    RowLossGate,
    is_valid,
    count_nulls_per_column,
    get_rejected_rows,
)
from starmere.schema import PROCESSED_SCHEMA, REVIEWS
from starmere.streaming.epoch_table import EpochTable
from starmere.streaming.job import StreamJob, create_file_sink


class CurrentReviews(StreamJob):
    """Upserts the latest valid version of each review, in the processed schema, along with its delivery count.

    Rows may arrive out of order. Invalid rows are quarantined and never overwrite an existing version.
    """

    name = "current_reviews"

    def __init__(self, lake: Lake, salt: str):
        super().__init__(lake)
        self._salt = salt
        schema_ddl = (
            f"{PROCESSED_SCHEMA.toDDL()}, feed_id bigint, delivery_count bigint"
        )
        self._reviews = EpochTable(
            self.spark,
            f"{self.folder}/reviews",
            schema_ddl,
            _get_latest_with_delivery_count,
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return source.filter(is_valid()).select("feed_id", *REVIEWS.columns)

    def side_outputs(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "quarantine": create_file_sink(
                get_rejected_rows(source), self.lake.quarantine(self.name), "rule"
            )
        }

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        latest_df = keep_max_per_key(
            batch_df, ["id"], ["feed_id"], count_as="delivery_count"
        )
        self._reviews.commit(epoch_id, transform_raw_reviews(latest_df, self._salt))

    def result(self) -> DataFrame:
        return self._reviews.read()


def _get_latest_with_delivery_count(versions: DataFrame) -> DataFrame:
    latest_version = F.max_by(
        F.struct(*versions.drop("id", "delivery_count").columns), "feed_id"
    )
    return (
        versions.groupBy("id")
        .agg(
            latest_version.alias("latest"),
            F.sum("delivery_count").alias("delivery_count"),
        )
        .select("id", "latest.*", "delivery_count")
    )


class QualityMonitor(StreamJob):
    """Updates the null counts and quality gate result for each `batch_id` as its rows arrive."""

    name = "quality_monitor"

    def __init__(self, lake: Lake, gate: RowLossGate = DEFAULT_GATE):
        super().__init__(lake)
        self._gate = gate
        self._metrics = EpochTable(
            self.spark,
            f"{self.folder}/metrics",
            "batch_id bigint, column_name string, null_count bigint, row_count bigint, valid_rows bigint,"
            " gate_passed boolean",
            lambda metrics: keep_max_per_key(
                metrics, ["batch_id", "column_name"], ["row_count"]
            ),
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return source.groupBy("batch_id").agg(
            count_nulls_per_column(REVIEWS.columns).alias("nulls"),
            F.count("*").alias("row_count"),
            F.count_if(is_valid()).alias("valid_rows"),
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        gate_passed = self._gate.passes(F.col("row_count"), F.col("valid_rows"))
        self._metrics.commit(
            epoch_id,
            batch_df.select("*", F.inline("nulls"), gate_passed.alias("gate_passed")),
        )

    def result(self) -> DataFrame:
        return self._metrics.read()
