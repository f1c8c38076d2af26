"""Streaming jobs that maintain aggregate tables. Each micro-batch adds a delta to the stored totals.

On its first start, a job snapshots the columns it needs from `baseline_df`, so later loads into the
processed zone do not affect it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmere.analytics import curated
from starmere.analytics.curated import HELPFULNESS_BY_BAND, YEARLY_TRENDS
from starmere.functions.columns import filled
from starmere.functions.dates import utc_date, utc_timestamp
from starmere.functions.reviews import sentiment_band
from starmere.lake import Lake
from starmere.operators.dedup import keep_max_per_key
from starmere.operators.features import derive_features
from starmere.operators.privacy import REDACTED
from starmere.operators.quality import is_valid
from starmere.plans.curation import publish, read_curated
from starmere.schema import BASELINE_FEED_ID
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently
from starmere.streaming.epoch_table import EpochTable, make_sum_merge
from starmere.streaming.job import (
    StreamJob,
    create_file_sink,
    deduplicate_by_first_arrival,
)


class YearlyTrends(StreamJob):
    """Maintains the curated yearly trends. Reviews are deduplicated, keeping the first arrival in `feed_id` order."""

    name = "yearly_trends"

    def __init__(self, lake: Lake, baseline_df: DataFrame):
        super().__init__(lake)
        self._stored = baseline_df
        self._stored_ids = EpochTable(
            self.spark, f"{self.folder}/stored_ids", "id bigint", sorted_by="id"
        )
        self._totals = EpochTable(
            self.spark,
            f"{self.folder}/totals",
            "review_year int, total_reviews bigint, score_sum bigint, unique_reviewers bigint",
            make_sum_merge("review_year"),
        )

    def prepare(self) -> None:
        run_concurrently(
            self.spark,
            lambda: self._stored_ids.seed(self._stored),
            lambda: self._totals.seed(curated.aggregate_yearly_totals(self._stored)),
        )

    def plan(self, source: DataFrame) -> DataFrame:
        redacted_user_id = F.when(filled("user_id"), REDACTED).alias("user_id")
        reviews = derive_features(source.filter(is_valid()))
        return deduplicate_by_first_arrival(
            reviews.select("id", "feed_id", "review_year", "score", redacted_user_id),
            ["id"],
        )

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        with ScratchDirectory(self.spark) as scratch:
            new_reviews = self._stored_ids.missing_of(scratch.keep(batch_df))
            self._totals.commit(epoch_id, curated.aggregate_yearly_totals(new_reviews))
        publish(
            self.lake,
            YEARLY_TRENDS,
            curated.yearly_trends_from_totals(self._totals.read()),
        )

    def result(self) -> DataFrame:
        return read_curated(self.lake, YEARLY_TRENDS)


class HelpfulnessByBand(StreamJob):
    """Maintains the curated helpfulness table. An updated review retracts its previous version from the totals."""

    name = "helpfulness_by_band"
    _VERSION = ("feed_id", "sentiment_band", "score", "helpfulness_ratio")

    def __init__(self, lake: Lake, baseline_df: DataFrame):
        super().__init__(lake)
        self._stored = baseline_df
        self._versions = EpochTable(
            self.spark,
            f"{self.folder}/versions",
            "id bigint, feed_id bigint, sentiment_band string, score int, helpfulness_ratio double",
            lambda versions: keep_max_per_key(versions, ["id"], ["feed_id"]),
            sorted_by="id",
        )
        self._totals = EpochTable(
            self.spark,
            f"{self.folder}/totals",
            "sentiment_band string, score int, total_reviews bigint, ratio_sum double",
            make_sum_merge("sentiment_band", "score"),
        )

    def prepare(self) -> None:
        run_concurrently(
            self.spark,
            lambda: self._versions.seed(
                self._stored.withColumn("feed_id", F.lit(BASELINE_FEED_ID))
            ),
            lambda: self._totals.seed(
                curated.aggregate_helpfulness_totals(self._stored)
            ),
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return derive_features(source.filter(is_valid())).select("id", *self._VERSION)

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        incoming_versions = self._versions.commit(
            epoch_id, self._versions.merge(batch_df)
        )
        previous_versions = self._versions.read(
            before=epoch_id, matching=incoming_versions.select("id")
        )

        def to_signed_struct(versions: DataFrame, sign: int, alias: str) -> DataFrame:
            return versions.select(
                "id", F.struct(*self._VERSION, F.lit(sign).alias("sign")).alias(alias)
            )

        changes = (
            to_signed_struct(incoming_versions, 1, "new")
            .join(to_signed_struct(previous_versions, -1, "old"), "id", "left")
            .filter(
                F.col("old").isNull() | (F.col("new.feed_id") > F.col("old.feed_id"))
            )
            .select(F.inline(F.array("new", "old")))
        )
        self._totals.commit(
            epoch_id, curated.aggregate_helpfulness_totals(changes, sign="sign")
        )
        publish(
            self.lake,
            HELPFULNESS_BY_BAND,
            curated.helpfulness_by_band_from_totals(self._totals.read()),
        )

    def result(self) -> DataFrame:
        return read_curated(self.lake, HELPFULNESS_BY_BAND)


class DailySentiment(StreamJob):
    """Counts reviews by review date and sentiment band, and quarantines late-arriving rows.

    Lateness is computed per row as arrival time minus event time, rather than from a watermark, so the
    result does not depend on micro-batch boundaries. Late rows go to the 'late_reviews' quarantine.
    """

    name = "daily_sentiment"
    _DAY = ("review_date", "sentiment_band")

    def __init__(self, lake: Lake, allowed_delay_hours: int = 72):
        super().__init__(lake)
        self._allowed_delay_seconds = allowed_delay_hours * 3600
        self._totals = EpochTable(
            self.spark,
            f"{self.folder}/totals",
            "review_date date, sentiment_band string, review_count bigint, score_sum bigint",
            make_sum_merge(*self._DAY),
        )

    def plan(self, source: DataFrame) -> DataFrame:
        on_time_df = source.filter(is_valid() & ~self._is_late()).select(
            "id", "review_time", "feed_id", "score"
        )
        return deduplicate_by_first_arrival(on_time_df, ["id", "review_time"])

    def side_outputs(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        late_df = source.filter(is_valid() & self._is_late())
        return {"late": create_file_sink(late_df, self.lake.quarantine("late_reviews"))}

    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        date = utc_date(F.col("review_time"))
        band = sentiment_band(F.col("score"))
        self._totals.commit(
            epoch_id,
            curated.aggregate_score_totals(
                batch_df, date.alias("review_date"), band.alias("sentiment_band")
            ),
        )

    def result(self) -> DataFrame:
        avg_score = F.col("score_sum") / F.col("review_count")
        return self._totals.read().select(
            *self._DAY, "review_count", avg_score.alias("avg_score")
        )

    def _is_late(self) -> Column:
        """Return the lateness predicate. It is null if a timestamp is missing, so the row is neither late nor on time."""
        return F.col("arrived_at") > utc_timestamp(
            F.col("review_time").cast("bigint") + self._allowed_delay_seconds
        )
