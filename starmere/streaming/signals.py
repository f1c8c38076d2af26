"""Streaming jobs for reviewer and product signals: cohort entries, sessionisation and score-drop alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmere.analytics.curated import aggregate_score_totals
from starmere.functions.columns import filled
from starmere.functions.dates import utc_date
from starmere.functions.hashing import pseudonymise_account
from starmere.functions.numbers import exact_product
from starmere.functions.reviews import MIN_COHORT_REVIEWS
from starmere.lake import Lake
from starmere.operators.dedup import keep_max_per_key
from starmere.operators.quality import is_valid
from starmere.operators.ranking import top_n_per_group
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently
from starmere.streaming.epoch_table import EpochTable, make_sum_merge
from starmere.streaming.job import StreamJob, deduplicate_by_first_arrival

_SECONDS_PER_WEEK = 7 * 24 * 3600


class CohortEntries(StreamJob):
    """Emits each reviewer once, at the review that qualifies them for the cohort. Requires `feed_id` order."""

    name = "cohort_entries"

    def __init__(
        self,
        lake: Lake,
        stored_reviews: DataFrame,
        salt: str,
        min_reviews: int = MIN_COHORT_REVIEWS,
    ):
        super().__init__(lake)
        self._stored = stored_reviews
        self._salt = salt
        self._min_reviews = min_reviews
        self._stored_ids = EpochTable(
            self.spark, f"{self.folder}/stored_ids", "id bigint", sorted_by="id"
        )
        self._reviewers = EpochTable(
            self.spark,
            f"{self.folder}/reviewers",
            "user_id string, stored_reviews bigint, review_count bigint, score_sum bigint",
            make_sum_merge("user_id"),
            sorted_by="user_id",
        )
        self._entries = EpochTable(
            self.spark,
            f"{self.folder}/entries",
            "user_id string, stored_reviews bigint, entry_feed_id bigint, entry_batch_id bigint,"
            " entry_avg_score double",
        )

    def prepare(self) -> None:
        totals = aggregate_score_totals(
            self._stored.filter(filled("user_id")), "user_id"
        )
        run_concurrently(
            self.spark,
            lambda: self._stored_ids.seed(self._stored),
            lambda: self._reviewers.seed(
                totals.withColumn("stored_reviews", F.col("review_count"))
            ),
        )

    def plan(self, source: DataFrame) -> DataFrame:
        reviewer_id = pseudonymise_account(F.col("user_id"), self._salt).alias(
            "user_id"
        )
        reviews = source.filter(is_valid()).select(
            "id", "feed_id", "batch_id", reviewer_id, "score"
        )
        return deduplicate_by_first_arrival(reviews, ["id"]).filter(filled("user_id"))

    def apply(self, batch: DataFrame, epoch: int) -> None:
        with ScratchDirectory(self.spark) as scratch:
            new_reviews = scratch.keep(self._stored_ids.missing_of(scratch.keep(batch)))
            deltas = aggregate_score_totals(new_reviews, "user_id").withColumn(
                "stored_reviews", F.lit(0)
            )
            prior_totals = self._reviewers.read(
                before=epoch, matching=new_reviews.select("user_id")
            )
            run_concurrently(
                self.spark,
                lambda: self._reviewers.commit(epoch, deltas),
                lambda: self._entries.commit(
                    epoch, self._entering(new_reviews, prior_totals)
                ),
            )

    def result(self) -> DataFrame:
        return self._entries.read()

    def _entering(self, new_reviews: DataFrame, prior_totals: DataFrame) -> DataFrame:
        """Return new cohort entries. Only a reviewer's first `min_reviews` new reviews can trigger an entry."""
        running_score = F.sum("score").over(
            Window.partitionBy("user_id").orderBy("gained")
        )
        return (
            top_n_per_group(
                new_reviews, ["user_id"], ["feed_id"], self._min_reviews, "gained"
            )
            .withColumn("gained_score", running_score)
            .join(prior_totals, "user_id", "left")
            .filter(F.zeroifnull("review_count") + F.col("gained") == self._min_reviews)
            .select(
                "user_id",
                F.zeroifnull("stored_reviews").alias("stored_reviews"),
                F.col("feed_id").alias("entry_feed_id"),
                F.col("batch_id").alias("entry_batch_id"),
                (
                    (F.zeroifnull("score_sum") + F.col("gained_score"))
                    / self._min_reviews
                ).alias("entry_avg_score"),
            )
        )


class ReviewerSessions(StreamJob):
    """Sessionises each account's posts. A post may arrive arbitrarily late and merge two sessions.

    Spark's built-in session window would need a watermark, which drops late posts, and it sorts all of an
    account's posts in one task. This job instead pre-aggregates posts into time buckets as wide as the session
    gap. A bucket never spans two sessions, and the row count per account is bounded by the time range.
    """

    name = "reviewer_sessions"
    _SESSION = ("user_id", "session_start", "session_end")

    def __init__(self, lake: Lake, salt: str, gap_seconds: int = 1800):
        super().__init__(lake)
        self._salt, self._gap = salt, gap_seconds
        self._sessions = EpochTable(
            self.spark,
            f"{self.folder}/sessions",
            "user_id string, session_start int, session_end int, post_count bigint",
            lambda deltas: make_sum_merge(*self._SESSION)(deltas).filter(
                F.col("post_count") != 0
            ),
            sorted_by="session_start",
        )

    def plan(self, source: DataFrame) -> DataFrame:
        key_cols = ["user_id", "id", "review_time"]
        posts = source.filter(is_valid() & filled(*key_cols)).select(
            "feed_id", *key_cols
        )
        return deduplicate_by_first_arrival(
            posts.withColumn(
                "user_id", pseudonymise_account(F.col("user_id"), self._salt)
            ),
            key_cols,
        )

    def apply(self, batch: DataFrame, epoch: int) -> None:
        buckets = batch.groupBy(
            "user_id", F.floor(F.col("review_time") / self._gap).alias("slot")
        ).agg(
            F.min("review_time").alias("session_start"),
            F.max("review_time").alias("session_end"),
            F.count("*").alias("post_count"),
        )
        with ScratchDirectory(self.spark) as scratch:
            incoming = scratch.keep(buckets.drop("slot"))
            existing = self._sessions.read(
                before=epoch,
                matching=incoming.select("user_id"),
                where=self._near(incoming),
            )
            retractions = existing.withColumn("post_count", -F.col("post_count"))
            deltas = self._joined(existing.unionByName(incoming)).unionByName(
                retractions
            )
            self._sessions.commit(epoch, self._sessions.merge(deltas))

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _near(self, incoming: DataFrame) -> Column:
        """Build a predicate for sessions within the gap of a week with new posts. No other session can change."""
        endpoints = incoming.select(
            F.explode(F.array("session_start", "session_end")).alias("time")
        )
        week_starts = [
            week * _SECONDS_PER_WEEK
            for (week,) in endpoints.select(F.floor(F.col("time") / _SECONDS_PER_WEEK))
            .distinct()
            .collect()
        ]
        range_starts = sorted(
            set(week_starts) - {start + _SECONDS_PER_WEEK for start in week_starts}
        )
        range_ends = sorted(
            {start + _SECONDS_PER_WEEK for start in week_starts} - set(week_starts)
        )
        ranges = zip(range_starts, range_ends, strict=True)
        clauses = [
            f"session_end >= {start - self._gap} AND session_start < {end + self._gap}"
            for start, end in ranges
        ]
        return F.expr(" OR ".join(clauses) or "false")

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge each account's intervals that overlap or lie within the session gap of each other."""
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        max_prior_end = (
            F.max("session_end")
            .over(user_window.rowsBetween(Window.unboundedPreceding, -1))
            .cast("bigint")
        )
        return (
            intervals.withColumn(
                "breaks", F.col("session_start") > max_prior_end + self._gap
            )
            .withColumn("session", F.count_if("breaks").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("post_count").alias("post_count"),
            )
            .drop("session")
        )


class ProductScoreAlerts(StreamJob):
    """Alerts while a product's mean score over a sliding window of days is at least `min_drop` below its stored mean.

    Only the windows affected by a micro-batch are re-evaluated, which also retracts alerts that later
    reviews invalidate. Reviews are deduplicated, keeping the first delivery in `feed_id` order.
    """

    name = "product_score_alerts"
    _WINDOW = ("product_id", "window_start")

    def __init__(
        self,
        lake: Lake,
        stored_reviews: DataFrame,
        days: int = 3,
        min_reviews: int = 5,
        min_drop: int = 1,
    ):
        super().__init__(lake)
        self._stored = stored_reviews
        self._days = days
        self._min_reviews = min_reviews
        self._min_drop = min_drop
        self._baselines = EpochTable(
            self.spark,
            f"{self.folder}/baselines",
            "product_id string, stored_count bigint, stored_sum bigint",
            sorted_by="product_id",
        )
        self._windows = EpochTable(
            self.spark,
            f"{self.folder}/windows",
            "product_id string, window_start date, review_count bigint, score_sum bigint",
            make_sum_merge(*self._WINDOW),
            sorted_by="window_start",
        )
        self._alerts = EpochTable(
            self.spark,
            f"{self.folder}/alerts",
            "product_id string, window_start date, review_count bigint, avg_score double,"
            " baseline_score double, is_active boolean",
            lambda alert_updates: keep_max_per_key(
                alert_updates, self._WINDOW, ["review_count"]
            ),
        )

    def prepare(self) -> None:
        totals = aggregate_score_totals(
            self._stored.filter(filled("product_id")), "product_id"
        )
        self._baselines.seed(totals.toDF("product_id", "stored_count", "stored_sum"))

    def plan(self, source: DataFrame) -> DataFrame:
        day = utc_date(F.col("review_time")).alias("day")
        reviews = source.filter(is_valid()).select(
            "id", "feed_id", "product_id", day, "score"
        )
        return deduplicate_by_first_arrival(reviews, ["id"]).filter(
            filled("product_id", "day")
        )

    def apply(self, batch: DataFrame, epoch: int) -> None:
        window_deltas = (
            aggregate_score_totals(batch, "product_id", "day")
            .withColumn("days_in", F.explode(F.lit(list(range(self._days)))))
            .select(
                "product_id",
                F.date_sub("day", "days_in").alias("window_start"),
                "review_count",
                "score_sum",
            )
        )
        updated_keys = self._windows.commit(
            epoch, self._windows.merge(window_deltas)
        ).select(*self._WINDOW)

        count = F.col("review_count")
        total = F.col("score_sum")
        stored_count = F.col("stored_count")
        stored_sum = F.col("stored_sum")
        has_dropped = exact_product(
            total + self._min_drop * count, stored_count
        ) <= exact_product(stored_sum, count)
        alert_updates = (
            self._windows.read(before=epoch + 1, matching=updated_keys)
            .filter(count >= self._min_reviews)
            .join(
                self._baselines.read(matching=updated_keys.select("product_id")),
                "product_id",
            )
            .withColumns(
                {
                    "avg_score": total / count,
                    "baseline_score": stored_sum / stored_count,
                    "is_active": has_dropped,
                }
            )
        )
        self._alerts.commit(epoch, alert_updates)

    def result(self) -> DataFrame:
        return self._alerts.read().filter("is_active").drop("is_active")
