"""Reports on reviewer scoring and posting behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmere.analytics.curated import build_reviewer_cohort, aggregate_score_totals
from starmere.functions.columns import filled
from starmere.functions.hashing import pseudonymise_account
from starmere.functions.reviews import (
    MIN_COHORT_REVIEWS,
    NEGATIVE,
    has_star_score,
    in_band,
)
from starmere.operators.skew import find_hot_keys

# Time bucket size for burst detection, in windows. Large enough that few posts are replicated across two buckets.
_WINDOWS_PER_TIME_BUCKET = 24


def get_top_reviewers(reviews: DataFrame, count: int = 10) -> DataFrame:
    """Return the cohort's top reviewers by review count, ranked from 1. Each task emits only its local top `count`."""
    top_reviewers = (
        build_reviewer_cohort(reviews)
        .orderBy(F.desc("review_count"), "user_id")
        .limit(count)
    )
    sorted_reviewers = F.sort_array(
        F.collect_list(F.struct(-F.col("review_count"), *top_reviewers.columns))
    )
    return (
        top_reviewers.agg(sorted_reviewers.alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "leader"))
        .select(
            (F.col("index") + 1).alias("reviewer_rank"),
            *(f"leader.{name}" for name in top_reviewers.columns),
        )
    )


def summarise_activity_tiers(
    reviews: DataFrame, heavy_from: int = MIN_COHORT_REVIEWS
) -> DataFrame:
    """Compute score statistics for single, casual, heavy and anonymous reviewers."""
    score = F.col("score").cast("double")
    reviewer_totals = reviews.groupBy("user_id").agg(
        F.count("*").alias("reviews"),
        F.sum(score).alias("score_sum"),
        F.sum(score * score).alias("square_sum"),
        F.count_if(in_band(NEGATIVE)).alias("negative"),
        F.count("helpfulness_ratio").alias("ratios"),
        F.sum("helpfulness_ratio").alias("ratio_sum"),
    )
    tier = (
        F.when(F.col("user_id").isNull(), "anonymous")
        .when(F.col("reviews") >= heavy_from, "heavy")
        .when(F.col("reviews") > 1, "casual")
        .otherwise("single")
    )
    review_count = F.sum("reviews")
    mean = F.sum("score_sum") / review_count
    return reviewer_totals.groupBy(tier.alias("tier")).agg(
        F.count("user_id").alias("reviewer_count"),
        review_count.alias("review_count"),
        mean.alias("avg_score"),
        F.sqrt(
            F.greatest(F.sum("square_sum") / review_count - mean * mean, F.lit(0.0))
        ).alias("score_stddev"),
        (F.sum("negative") / review_count).alias("negative_share"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias(
            "avg_helpfulness_ratio"
        ),
    )


def find_outlier_reviewers(
    reviews: DataFrame, min_reviews: int = MIN_COHORT_REVIEWS, min_z: float = 3.0
) -> DataFrame:
    """Find frequent reviewers whose mean score is at least `min_z` standard errors from the overall mean."""
    rated_reviews = reviews.filter(has_star_score())
    overall_stats = rated_reviews.agg(
        F.struct(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    )
    scaled_deviation = (F.col("avg_score") - F.col("overall.mean")) * F.sqrt(
        "review_count"
    )
    return (
        rated_reviews.filter(filled("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("review_count"), F.avg("score").alias("avg_score"))
        .filter(F.col("review_count") >= min_reviews)
        .withColumn("overall", overall_stats.scalar())
        .withColumn("z_score", F.try_divide(scaled_deviation, "overall.spread"))
        .filter(F.abs("z_score") >= min_z)
        .withColumn(
            "direction", F.when(F.col("z_score") < 0, "harsh").otherwise("generous")
        )
        .drop("overall")
    )


def compare_to_product_peers(
    reviews: DataFrame, min_reviews: int = MIN_COHORT_REVIEWS
) -> DataFrame:
    """Compare each frequent reviewer's scores with other reviewers' scores for the same products.

    The peer mean is derived from the product's totals minus the reviewer's own, which avoids a self-join on reviews.
    """
    eligible = reviews.filter(filled("user_id", "product_id"))
    count, score = F.col("count"), F.col("score")
    window = Window.partitionBy("user_id", "product_id")
    ratings = (
        eligible.groupBy("user_id", "product_id", "score")
        .count()
        .withColumns(
            {
                "own_count": F.sum(count).over(window),
                "own_sum": F.sum(count * score).over(window),
            }
        )
    )
    peer_count = F.col("review_count") - F.col("own_count")
    peer_score = (F.col("score_sum") - F.col("own_sum")) / peer_count
    return (
        find_hot_keys(eligible, ["product_id"])
        .join(ratings, aggregate_score_totals(eligible, "product_id"))
        .filter(peer_count > 0)
        .groupBy("user_id")
        .agg(
            F.sum(count).alias("compared_reviews"),
            (F.sum(count * score) / F.sum(count)).alias("avg_score"),
            (F.sum(count * peer_score) / F.sum(count)).alias("avg_peer_score"),
            F.sum(F.when(score < peer_score, count).otherwise(0)).alias("below_peers"),
        )
        .filter(F.col("compared_reviews") >= min_reviews)
    )


def detect_posting_bursts(
    raw: DataFrame, salt: str, window_seconds: int = 3600, min_reviews: int = 5
) -> DataFrame:
    """Find accounts with at least `min_reviews` reviews in one sliding window. Returned user ids are pseudonymised.

    The window is partitioned by account and time bucket rather than by account alone. Posts near the start of a
    bucket are replicated to the previous bucket, so windows that span a bucket boundary are complete.
    """
    event_time = F.col("second")
    post_counts = (
        raw.filter(filled("id", "score", "user_id", "review_time"))
        .groupBy("user_id", "id")
        .agg(F.min("review_time").cast("bigint").alias("second"))
        .groupBy("user_id", "second")
        .count()
    )
    bucket_seconds = window_seconds * _WINDOWS_PER_TIME_BUCKET
    primary_bucket = F.floor(event_time / bucket_seconds)
    target_buckets = F.sequence(
        F.floor((event_time - window_seconds + 1) / bucket_seconds), primary_bucket
    )
    bucket_window = Window.partitionBy("user_id", "stretch").orderBy(event_time)

    def running_count(offset_seconds: int) -> Column:
        """Return a running total of posts. Avoids a sliding frame, which Spark would recompute for every row."""
        return F.sum("count").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, offset_seconds)
        )

    return (
        post_counts.withColumn("stretch", F.explode(target_buckets))
        .withColumn(
            "in_window",
            running_count(window_seconds - 1) - F.zeroifnull(running_count(-1)),
        )
        .filter(F.col("stretch") == primary_bucket)
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("review_count"),
            F.max(F.struct("in_window", (-event_time).alias("lead"))).alias("peak"),
        )
        .filter(F.col("peak.in_window") >= min_reviews)
        .select(
            pseudonymise_account(F.col("user_id"), salt).alias("user_id"),
            "review_count",
            F.col("peak.in_window").alias("peak_reviews"),
            (-F.col("peak.lead")).cast("int").alias("peak_start"),
        )
    )
