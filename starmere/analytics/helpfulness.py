"""Helpfulness vote reports. Votes are biased towards positive reviews, so several normalise by sentiment band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import filled
from starmere.functions.reviews import has_usable_ratio
from starmere.operators.ordered import RunningTotal, add_window_measures
from starmere.operators.ranking import top_n_per_group
from starmere.operators.skew import find_hot_keys, lookup_join
from starmere.storage.scratch import ScratchDirectory

QUANTILE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def normalise_by_band(reviews: DataFrame) -> DataFrame:
    """Express each review's helpfulness as a multiple of its band's mean and as an exact percentile in its band.

    Both are computed once per distinct ratio and joined back, because a window over reviews partitioned by
    band would send most of the data to a single task.
    """
    join_keys = ["sentiment_band", "helpfulness_ratio"]
    voted_reviews = reviews.filter(has_usable_ratio()).select("id", *join_keys)
    scratch = ScratchDirectory(reviews.sparkSession)
    count = F.col("count")
    histogram, metrics = scratch.keep_measured(
        voted_reviews.groupBy(*join_keys).count()
    )
    band_stats = histogram.groupBy("sentiment_band").agg(
        F.sum(count).alias("band_reviews"),
        (F.sum(count * F.col("helpfulness_ratio")) / F.sum(count)).alias("band_mean"),
    )
    hot_bands = find_hot_keys(histogram, ["sentiment_band"], metrics["rows"])
    ranked = add_window_measures(
        histogram,
        ["sentiment_band"],
        "helpfulness_ratio",
        hot_keys=hot_bands,
        lower=RunningTotal(count),
    )
    ratio_stats = lookup_join(
        ranked, band_stats, ["sentiment_band"], scratch=scratch
    ).select(
        *join_keys,
        F.try_divide("helpfulness_ratio", "band_mean").alias("helpfulness_weight"),
        ((F.col("lower") + count) / F.col("band_reviews")).alias("band_percentile"),
    )
    return lookup_join(voted_reviews, ratio_stats, join_keys, scratch=scratch).select(
        "id", *ratio_stats.columns
    )


def compute_weighted_scores(reviews: DataFrame) -> DataFrame:
    """Compute each product's mean score: unweighted, and weighted by raw and by band-normalised helpfulness."""
    voted_reviews = reviews.filter(has_usable_ratio()).select(
        "id", "product_id", "sentiment_band", "score", "helpfulness_ratio"
    )
    ratio = F.col("helpfulness_ratio")
    band_means = voted_reviews.groupBy("sentiment_band").agg(
        F.avg(ratio).alias("band_mean")
    )

    def weighted_mean_score(weight: Column) -> Column:
        return F.try_divide(F.sum(weight * F.col("score")), F.sum(weight))

    return (
        lookup_join(
            voted_reviews.filter(filled("product_id")), band_means, ["sentiment_band"]
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("voted_reviews"),
            F.avg("score").alias("avg_score"),
            weighted_mean_score(ratio).alias("raw_weighted_score"),
            weighted_mean_score(F.zeroifnull(F.try_divide(ratio, "band_mean"))).alias(
                "normalised_score"
            ),
        )
    )


def get_most_helpful_reviews(reviews: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` reviews by helpful votes for each product and sentiment band."""
    helpful_votes = F.col("helpfulness_numerator")
    total_votes = F.col("helpfulness_denominator")
    group_keys = ["product_id", "sentiment_band"]
    eligible = reviews.filter(
        filled("product_id") & (helpful_votes >= 1) & (total_votes >= helpful_votes)
    )
    ranked = top_n_per_group(
        eligible,
        group_keys,
        [helpful_votes.desc(), total_votes, "id"],
        count,
        "review_rank",
    )
    return ranked.select(
        *group_keys, "review_rank", "id", "score", helpful_votes, total_votes, "summary"
    )


def compute_approx_quantiles(
    reviews: DataFrame,
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate helpfulness ratio and vote count quantiles per band using mergeable sketches."""
    measures = ("helpfulness_ratio", "helpfulness_denominator")
    quantiles = [
        F.percentile_approx(
            F.col(name).cast("double"), list(probabilities), round(1 / rank_error)
        ).alias(name)
        for name in measures
    ]
    return (
        reviews.filter(has_usable_ratio() & (F.col("helpfulness_denominator") > 0))
        .groupBy("sentiment_band")
        .agg(F.count("*").alias("review_count"), *quantiles)
        .unpivot(
            ["sentiment_band", "review_count"], list(measures), "measure", "quantiles"
        )
        .select("*", F.posexplode("quantiles").alias("index", "quantile_value"))
        .withColumn("probability", F.get(F.lit(list(probabilities)), "index"))
        .select(
            "sentiment_band", "measure", "probability", "review_count", "quantile_value"
        )
    )
