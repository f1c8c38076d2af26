"""Product and review helpfulness reports."""

from pyspark.sql import DataFrame, SparkSession

from starmere.analytics import helpfulness, products
from starmere.sources.snapshot import Snapshot


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review volume, distinct reviewers, score, sentiment, helpfulness and date range per product."""
    return products.build_product_scorecard(Snapshot(spark, data_dir).processed)


PRODUCT_SCORECARD_SQL = """
    SELECT product_id, count(*) AS review_count, count(DISTINCT user_id) AS distinct_reviewers,
        avg(score) AS avg_score, median(score) AS median_score,
        avg((sentiment_band = 'Positive')::INT) AS positive_share, avg(helpfulness_ratio) AS avg_helpfulness_ratio,
        min(review_date) AS first_date, max(review_date) AS last_date
    FROM reviews_processed WHERE product_id IS NOT NULL GROUP BY product_id"""


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products for each year."""
    return products.get_top_products_per_year(Snapshot(spark, data_dir).processed)


TOP_PRODUCTS_PER_YEAR_SQL = """
    SELECT review_year,
        (row_number() OVER (PARTITION BY review_year ORDER BY count(*) DESC, product_id))::INT AS product_rank,
        product_id, count(*) AS review_count, avg(score) AS avg_score,
        count(*) / sum(count(*)) OVER (PARTITION BY review_year) AS share_of_year
    FROM reviews_processed WHERE review_year IS NOT NULL AND product_id IS NOT NULL
    GROUP BY review_year, product_id QUALIFY product_rank <= 10"""


def product_score_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its product's average score as of the previous day."""
    return products.compute_score_at_review_time(Snapshot(spark, data_dir).processed)


PRODUCT_SCORE_AT_REVIEW_TIME_SQL = """
    SELECT id, product_id, review_date, score, count(*) OVER earlier AS prior_reviews,
        avg(score) OVER earlier AS prior_avg_score
    FROM reviews_processed WHERE product_id IS NOT NULL AND review_date IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY product_id ORDER BY review_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def negative_review_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a product received an unusually high number of negative reviews."""
    return products.detect_negative_spikes(Snapshot(spark, data_dir).processed)


NEGATIVE_REVIEW_SPIKES_SQL = """
    SELECT *, sum(negative_reviews) OVER other_weeks / sum(review_count) OVER other_weeks AS baseline_share
    FROM (SELECT product_id, date_trunc('week', review_date)::DATE AS week_start, count(*) AS review_count,
              count(*) FILTER (sentiment_band = 'Negative') AS negative_reviews
          FROM reviews_processed WHERE product_id IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL)
    WINDOW other_weeks AS (
        PARTITION BY product_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY negative_reviews >= 5 AND negative_reviews * sum(review_count) OVER other_weeks
        >= 2 * review_count * sum(negative_reviews) OVER other_weeks"""


def helpfulness_normalised_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each review's helpfulness ratio within its sentiment band."""
    return helpfulness.normalise_by_band(Snapshot(spark, data_dir).processed)


HELPFULNESS_NORMALISED_BY_BAND_SQL = """
    SELECT id, sentiment_band, helpfulness_ratio,
        helpfulness_ratio / nullif(avg(helpfulness_ratio) OVER band, 0) AS helpfulness_weight,
        cume_dist() OVER (band ORDER BY helpfulness_ratio) AS band_percentile
    FROM reviews_processed WHERE helpfulness_ratio BETWEEN 0 AND 1
    WINDOW band AS (PARTITION BY sentiment_band)"""


def helpfulness_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores weighted by raw and by band-normalised helpfulness."""
    return helpfulness.compute_weighted_scores(Snapshot(spark, data_dir).processed)


HELPFULNESS_WEIGHTED_SCORES_SQL = """
    SELECT product_id, count(*) AS voted_reviews, avg(score) AS avg_score,
        sum(score * ratio) / nullif(sum(ratio), 0) AS raw_weighted_score,
        sum(score * weight) / nullif(sum(weight), 0) AS normalised_score
    FROM (SELECT *, helpfulness_ratio AS ratio,
              coalesce(ratio / nullif(avg(ratio) OVER (PARTITION BY sentiment_band), 0), 0) AS weight
          FROM reviews_processed WHERE helpfulness_ratio BETWEEN 0 AND 1)
    WHERE product_id IS NOT NULL GROUP BY product_id"""


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews for each product and sentiment band."""
    return helpfulness.get_most_helpful_reviews(Snapshot(spark, data_dir).processed)


MOST_HELPFUL_REVIEWS_SQL = """
    SELECT product_id, sentiment_band,
        (row_number() OVER (PARTITION BY product_id, sentiment_band
                            ORDER BY helpfulness_numerator DESC, helpfulness_denominator, id))::INT AS review_rank,
        id, score, helpfulness_numerator, helpfulness_denominator, summary
    FROM reviews_processed
    WHERE product_id IS NOT NULL AND helpfulness_numerator BETWEEN 1 AND helpfulness_denominator
    QUALIFY review_rank <= 3"""


def approx_helpfulness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of helpfulness and vote counts for each sentiment band."""
    return helpfulness.compute_approx_quantiles(Snapshot(spark, data_dir).processed)
