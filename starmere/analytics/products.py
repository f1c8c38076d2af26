"""Product-level reports. Window functions run over daily or weekly aggregates, never over individual reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmere.analytics.curated import aggregate_score_totals
from starmere.functions.columns import filled
from starmere.functions.dates import week_start
from starmere.functions.numbers import exact_product
from starmere.functions.reviews import NEGATIVE, POSITIVE, in_band
from starmere.operators.ranking import top_n_per_group
from starmere.operators.skew import salted_join


def build_product_scorecard(reviews: DataFrame) -> DataFrame:
    """Summarise volume, reviewers, mean and exact median score, sentiment, helpfulness and date range per product."""
    reviews = reviews.filter(filled("product_id"))
    reviewer_counts = reviews.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("distinct_reviewers")
    )
    histogram = reviews.groupBy("product_id", "score").agg(
        F.count("*").alias("reviews"),
        F.count_if(in_band(POSITIVE)).alias("positive"),
        F.count("helpfulness_ratio").alias("ratios"),
        F.sum("helpfulness_ratio").alias("ratio_sum"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    review_count = F.sum("reviews")
    product_stats = histogram.groupBy("product_id").agg(
        review_count.alias("review_count"),
        (F.sum(F.col("score") * F.col("reviews")) / review_count).alias("avg_score"),
        F.percentile("score", 0.5, F.col("reviews")).alias("median_score"),
        (F.sum("positive") / review_count).alias("positive_share"),
        F.try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias(
            "avg_helpfulness_ratio"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return product_stats.join(reviewer_counts, "product_id").select(
        *product_stats.columns[:2], "distinct_reviewers", *product_stats.columns[2:]
    )


def get_top_products_per_year(reviews: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` most reviewed products per year, with their mean score and share of that year's reviews."""
    eligible = reviews.filter(filled("review_year", "product_id"))
    totals = aggregate_score_totals(eligible, "review_year", "product_id")
    yearly_counts = eligible.groupBy("review_year").agg(
        F.count("*").alias("year_reviews")
    )
    top_products = top_n_per_group(
        totals,
        ["review_year"],
        [F.desc("review_count"), "product_id"],
        count,
        "product_rank",
    )
    return top_products.join(yearly_counts, "review_year").select(
        "review_year",
        "product_rank",
        "product_id",
        "review_count",
        (F.col("score_sum") / F.col("review_count")).alias("avg_score"),
        (F.col("review_count") / F.col("year_reviews")).alias("share_of_year"),
    )


def compute_score_at_review_time(reviews: DataFrame) -> DataFrame:
    """Return each dated review with the count and mean score of its product's reviews from earlier days."""
    join_keys = ["product_id", "review_date"]
    dated = reviews.filter(filled(*join_keys)).select("id", *join_keys, "score")
    prior_window = (
        Window.partitionBy("product_id")
        .orderBy("review_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_reviews = F.sum("review_count").over(prior_window)
    prior_stats = aggregate_score_totals(dated, *join_keys).select(
        *join_keys,
        F.coalesce(prior_reviews, F.lit(0)).alias("prior_reviews"),
        (F.sum("score_sum").over(prior_window) / prior_reviews).alias(
            "prior_avg_score"
        ),
    )
    return salted_join(dated, prior_stats, join_keys).select(
        *dated.columns, "prior_reviews", "prior_avg_score"
    )


def detect_negative_spikes(
    reviews: DataFrame, min_negative: int = 5, factor: int = 2
) -> DataFrame:
    """Find weeks in which a product's negative share is at least `factor` times that of its other weeks combined."""
    weekly_counts = (
        reviews.filter(filled("product_id", "review_date"))
        .groupBy("product_id", week_start(F.col("review_date")).alias("week_start"))
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(in_band(NEGATIVE)).alias("negative_reviews"),
        )
    )
    product_window = Window.partitionBy("product_id")
    review_count = F.col("review_count")
    negative_count = F.col("negative_reviews")
    other_count = F.col("other_count")
    other_negative = F.col("other_negative")
    is_spike = exact_product(negative_count, other_count) >= exact_product(
        factor * other_negative, review_count
    )
    return (
        weekly_counts.withColumn(
            "other_count", F.sum(review_count).over(product_window) - review_count
        )
        .withColumn(
            "other_negative",
            F.sum(negative_count).over(product_window) - negative_count,
        )
        .filter((negative_count >= min_negative) & (other_count > 0) & is_spike)
        .select(
            *weekly_counts.columns,
            (other_negative / other_count).alias("baseline_share"),
        )
    )
