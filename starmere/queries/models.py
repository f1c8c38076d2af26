"""Queries that fit models on the processed zone."""

from pyspark.sql import DataFrame, SparkSession

from starmere.models import bots, helpfulness, ratings, segments, sentiment, topics
from starmere.sources.snapshot import Snapshot

_ITERATIONS = 10
_RATINGS_CTE = """
    ratings AS MATERIALIZED (
        SELECT user_id, product_id, score, avg(score) OVER () AS mean FROM reviews_processed
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score BETWEEN 1 AND 5)"""


def debiased_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product scores corrected for reviewer bias."""
    return ratings.compute_debiased_scores(
        Snapshot(spark, data_dir).processed, _ITERATIONS
    )


_BIAS_ITERATION_CTES = ", ".join(
    f"""
    products_{step} AS MATERIALIZED (
        SELECT product_id, sum(score - mean - lean) / (count(*) + 5) AS lean
        FROM ratings JOIN reviewers_{step - 1} USING (user_id) GROUP BY product_id),
    reviewers_{step} AS MATERIALIZED (
        SELECT user_id, sum(score - mean - lean) / (count(*) + 5) AS lean
        FROM ratings JOIN products_{step} USING (product_id) GROUP BY user_id)"""
    for step in range(1, _ITERATIONS + 1)
)
DEBIASED_PRODUCT_SCORES_SQL = f"""
    WITH {_RATINGS_CTE}, reviewers_0 AS (SELECT DISTINCT user_id, 0 AS lean FROM ratings), {_BIAS_ITERATION_CTES}
    SELECT product_id, count(*) AS review_count, avg(score) AS avg_score, min(mean + lean) AS debiased_score
    FROM ratings JOIN products_{_ITERATIONS} USING (product_id) GROUP BY product_id"""


def reviewer_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reviewer's trust score from their agreement with the trust-weighted consensus."""
    return ratings.compute_trust_scores(
        Snapshot(spark, data_dir).processed, _ITERATIONS
    )


_TRUST_ITERATION_CTES = ", ".join(
    f"""
    products_{step} AS MATERIALIZED (
        SELECT product_id, sum(trust * score) / sum(trust) AS consensus
        FROM ratings JOIN reviewers_{step - 1} USING (user_id) GROUP BY product_id),
    reviewers_{step} AS MATERIALIZED (
        SELECT user_id, count(*) AS review_count, 1 / (1 + avg((score - consensus) ** 2)) AS trust
        FROM ratings JOIN products_{step} USING (product_id) GROUP BY user_id)"""
    for step in range(1, _ITERATIONS + 1)
)
REVIEWER_TRUST_SCORES_SQL = f"""
    WITH {_RATINGS_CTE}, reviewers_0 AS (SELECT DISTINCT user_id, 1 AS trust FROM ratings), {_TRUST_ITERATION_CTES}
    SELECT * FROM reviewers_{_ITERATIONS}"""


def predict_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's score so that outliers can be identified."""
    return ratings.predict_scores(Snapshot(spark, data_dir).processed)


def predict_sentiment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's sentiment band from its text."""
    return sentiment.predict_bands(Snapshot(spark, data_dir).processed)


def predict_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the helpfulness ratio of each review, including those without votes."""
    return helpfulness.predict_ratios(Snapshot(spark, data_dir).processed)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequent reviewers into four segments by activity, positivity and helpfulness."""
    return segments.segment_reviewers(Snapshot(spark, data_dir).processed)


def detect_bot_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by how anomalous their timing, scoring and repetition are."""
    return bots.score_accounts(Snapshot(spark, data_dir).processed)


def negative_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from negative reviews and estimate how much each lowers a product's score per year."""
    return topics.negative_topics(Snapshot(spark, data_dir).processed)
