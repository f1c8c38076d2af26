"""Delivery feed reports: drift, arrival delays, changes, version history and quarantine resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.dates import DAY_SECONDS, epoch_seconds
from starmere.functions.hashing import text_digest
from starmere.functions.reviews import has_star_score
from starmere.operators.features import transform_raw_reviews
from starmere.operators.ordered import NearestValue, RunningTotal, add_window_measures
from starmere.operators.quality import count_duplicates, is_valid
from starmere.operators.skew import find_hot_keys, lookup_join
from starmere.schema import BASELINE_FEED_ID, FREE_TEXT_COLUMNS
from starmere.storage.scratch import ScratchDirectory

_VOTE_COLUMNS = ("helpfulness_numerator", "helpfulness_denominator")


def profile_drift(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Profile each batch and measure how far its score distribution drifts from that of the stored reviews.

    `score_distance` is the total variation distance between the two distributions. It equals the sum of the
    positive differences between batch and stored shares, so only scores that occur in the batch contribute.
    """
    batch_stats = feed.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        count_duplicates(F.col("id")).alias("duplicate_id_count"),
        F.count("score").alias("scored_rows"),
        F.count_if(~has_star_score()).alias("out_of_range_rows"),
        F.avg("score").alias("avg_score"),
    )
    batch_scores = (
        feed.filter(F.col("score").isNotNull()).groupBy("batch_id", "score").count()
    )
    stored_scores = stored.groupBy("score").agg(F.count("score").alias("stored_count"))
    stored_total = stored_scores.agg(F.sum("stored_count")).scalar()
    share_diff = F.col("count") / F.col("scored_rows") - F.try_divide(
        F.zeroifnull("stored_count"), stored_total
    )
    return (
        batch_stats.join(
            batch_scores.join(stored_scores, "score", "left"), "batch_id", "left"
        )
        .withColumn("surplus", share_diff)
        .groupBy(*batch_stats.columns)
        .agg(
            F.sum(F.greatest("surplus", F.lit(0.0))).alias("distance"),
            F.count("surplus").alias("compared"),
        )
        .select(
            *batch_stats.columns,
            F.when(F.col("compared") > 0, F.least("distance", F.lit(1.0))).alias(
                "score_distance"
            ),
        )
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Bucket each batch's valid rows by delay from event time to arrival, to help choose streaming watermarks."""
    delay = F.col("delay")
    buckets = {
        "undated_rows": delay.isNull(),
        "future_rows": delay < 0,
        "within_one_day": delay.between(0, DAY_SECONDS),
        "within_three_days": delay.between(DAY_SECONDS + 1, 3 * DAY_SECONDS),
        "later_rows": delay > 3 * DAY_SECONDS,
    }
    return (
        feed.filter(is_valid())
        .withColumn("delay", epoch_seconds(F.col("arrived_at")) - F.col("review_time"))
        .groupBy("batch_id")
        .agg(
            *(F.count_if(cond).alias(name) for name, cond in buckets.items()),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def build_change_report(feed: DataFrame, stored: DataFrame, salt: str) -> DataFrame:
    """Count each batch's invalid, new, unchanged and changed rows, and those that moved to another year.

    Each row is compared with the previous valid feed row for its id, falling back to the stored review.
    """
    version = F.struct(
        _content_hash(
            "product_id", "user_id", *_VOTE_COLUMNS, "score", "review_date"
        ).alias("content"),
        "review_year",
    ).alias("version")
    valid_rows = feed.filter(is_valid())
    incoming = transform_raw_reviews(valid_rows, salt).select(
        "id", "feed_id", "batch_id", version
    )
    baseline = stored.select("id", F.lit(BASELINE_FEED_ID).alias("feed_id"), version)
    matched_baseline = lookup_join(
        baseline, valid_rows.select("id").distinct(), ["id"], "left_semi"
    )
    history = add_window_measures(
        incoming.unionByName(matched_baseline, allowMissingColumns=True),
        ["id"],
        "feed_id",
        hot_keys=find_hot_keys(valid_rows, ["id"]),
        previous=NearestValue(F.col("version")),
    )
    outcome = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("previous.content") == F.col("version.content"), "unchanged")
        .when(
            F.col("previous.review_year").eqNullSafe(F.col("version.review_year")),
            "edited",
        )
        .otherwise("moved")
    )
    valid_outcomes = history.filter(F.col("batch_id").isNotNull()).select(
        "batch_id", outcome.alias("outcome")
    )
    invalid_outcomes = feed.filter(~is_valid()).select(
        "batch_id", F.lit("invalid").alias("outcome")
    )
    outcomes_by_metric = {
        "invalid_rows": ["invalid"],
        "new_rows": ["new"],
        "unchanged_rows": ["unchanged"],
        "changed_rows": ["edited", "moved"],
        "moved_rows": ["moved"],
    }
    return (
        valid_outcomes.unionByName(invalid_outcomes)
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(F.col("outcome").isin(values)).alias(name)
                for name, values in outcomes_by_metric.items()
            )
        )
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per review version and its validity period.

    A version starts at the first valid row for an id and at each change to its score, votes or text.
    """
    columns = ["feed_id", "score", *_VOTE_COLUMNS]
    valid_rows = feed.filter(is_valid()).select(
        "id",
        *columns,
        "arrived_at",
        _content_hash("score", *_VOTE_COLUMNS).alias("content"),
    )
    hot_ids = find_hot_keys(valid_rows, ["id"])
    with_previous = add_window_measures(
        valid_rows,
        ["id"],
        "feed_id",
        hot_keys=hot_ids,
        previous=NearestValue(F.col("content")),
    )
    changes = with_previous.filter(
        ~F.col("content").eqNullSafe(F.col("previous"))
    ).drop("content", "previous")
    versions = add_window_measures(
        ScratchDirectory(feed.sparkSession).keep(changes) if hot_ids else changes,
        ["id"],
        "feed_id",
        hot_keys=hot_ids,
        earlier_versions=RunningTotal(F.lit(1)),
        valid_to=NearestValue(F.col("arrived_at"), later=True),
    )
    version_no = (F.col("earlier_versions") + 1).cast("int").alias("version_no")
    return versions.select(
        "id", version_no, *columns, F.col("arrived_at").alias("valid_from"), "valid_to"
    )


def build_quarantine_resolution_report(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each rejected row's outcome as 'no_id', 'resolved', 'older_version_kept' or 'missing'."""
    rejected_ids = (
        feed.filter(F.col("id").isNotNull() & ~is_valid()).select("id").distinct()
    )
    incoming = feed.filter(F.col("id").isNotNull()).select(
        "id",
        "feed_id",
        "batch_id",
        epoch_seconds(F.col("arrived_at")).alias("second"),
        is_valid().alias("valid"),
    )
    baseline = stored.select(
        "id", F.lit(BASELINE_FEED_ID).alias("feed_id"), F.lit(True).alias("valid")
    )
    matched_rows = lookup_join(
        incoming.unionByName(baseline, allowMissingColumns=True),
        rejected_ids,
        ["id"],
        "left_semi",
    )
    history = add_window_measures(
        matched_rows,
        ["id"],
        "feed_id",
        hot_keys=find_hot_keys(incoming, ["id"]),
        valid_before=RunningTotal(F.col("valid").cast("int")),
        fix=NearestValue(
            F.when(F.col("valid"), F.struct("feed_id", "second")), later=True
        ),
    )
    outcome = (
        F.when(F.col("fix").isNotNull(), "resolved")
        .when(F.col("valid_before") > 0, "older_version_kept")
        .otherwise("missing")
    )
    with_id = history.filter(~F.col("valid")).select(
        "feed_id",
        "batch_id",
        "id",
        outcome.alias("outcome"),
        F.col("fix.feed_id").alias("resolved_by"),
        (F.col("fix.second") - F.col("second")).alias("wait_seconds"),
    )
    without_id = feed.filter(F.col("id").isNull()).select(
        "feed_id", "batch_id", F.lit("no_id").alias("outcome")
    )
    return with_id.unionByName(without_id, allowMissingColumns=True)


def _content_hash(*columns: str) -> Column:
    """Hash `columns` together with both free-text columns. Nulls match each other but differ from ''."""
    return text_digest(F.to_json(F.struct(*columns, *FREE_TEXT_COLUMNS)))
