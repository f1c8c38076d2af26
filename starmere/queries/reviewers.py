"""Reports on reviewer scoring and posting behaviour."""

from pyspark.sql import DataFrame, SparkSession

from starmere.analytics import reviewers
from starmere.queries import sql_parts as sql
from starmere.sources.snapshot import Snapshot


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviewers by review count, with their average scores."""
    return reviewers.get_top_reviewers(Snapshot(spark, data_dir).processed)


TOP_REVIEWERS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY review_count DESC, user_id NULLS FIRST))::INT AS reviewer_rank, *
    FROM ({sql.reviewer_cohort("reviews_processed")}) QUALIFY reviewer_rank <= 10"""


def heavy_vs_casual_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score statistics across reviewer activity tiers."""
    return reviewers.summarise_activity_tiers(Snapshot(spark, data_dir).processed)


HEAVY_VS_CASUAL_REVIEWERS_SQL = """
    SELECT CASE WHEN user_id IS NULL THEN 'anonymous' WHEN written = 1 THEN 'single'
            WHEN written < 10 THEN 'casual' ELSE 'heavy' END AS tier,
        count(DISTINCT user_id) AS reviewer_count, count(*) AS review_count, avg(score) AS avg_score,
        stddev_pop(score) AS score_stddev, avg((sentiment_band = 'Negative')::INT) AS negative_share,
        avg(helpfulness_ratio) AS avg_helpfulness_ratio
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS written FROM reviews_processed) GROUP BY tier"""


def outlier_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent reviewers whose average score is a z-score outlier against the overall mean."""
    return reviewers.find_outlier_reviewers(Snapshot(spark, data_dir).processed)


OUTLIER_REVIEWERS_SQL = """
    WITH starred AS (FROM reviews_processed WHERE score BETWEEN 1 AND 5)
    SELECT *, if(z_score < 0, 'harsh', 'generous') AS direction
    FROM (SELECT user_id, count(*) AS review_count, avg(score) AS avg_score,
              (avg(score) - (SELECT avg(score) FROM starred)) * sqrt(count(*))
                  / (SELECT nullif(stddev_pop(score), 0) FROM starred) AS z_score
          FROM starred WHERE user_id IS NOT NULL GROUP BY user_id)
    WHERE review_count >= 10 AND abs(z_score) >= 3"""


def reviewer_vs_product_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each frequent reviewer's scores with other reviewers' scores for the same products."""
    return reviewers.compare_to_product_peers(Snapshot(spark, data_dir).processed)


REVIEWER_VS_PRODUCT_PEERS_SQL = """
    SELECT user_id, count(*) AS compared_reviews, avg(score) AS avg_score, avg(peer_score) AS avg_peer_score,
        count(*) FILTER (score < peer_score) AS below_peers
    FROM (SELECT user_id, score, avg(score) OVER (
              PARTITION BY product_id ORDER BY user_id
              RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS peer_score
          FROM reviews_processed WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
    WHERE peer_score IS NOT NULL GROUP BY user_id HAVING count(*) >= 10"""


def reviewer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewers who posted at least five reviews within an hour."""
    snapshot = Snapshot(spark, data_dir)
    return reviewers.detect_posting_bursts(snapshot.raw, snapshot.salt)


REVIEWER_BURSTS_SQL = f"""
    WITH posts AS (
        SELECT user_id AS account, min(review_time) AS peak_start FROM reviews_raw
        WHERE {sql.IS_VALID} AND user_id IS NOT NULL AND review_time IS NOT NULL GROUP BY user_id, id),
    windows AS (
        SELECT *, count(*) OVER (PARTITION BY account) AS review_count, count(*) OVER (
            PARTITION BY account ORDER BY peak_start::BIGINT
            RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS peak_reviews
        FROM posts)
    SELECT {sql.salted_hash("account")} AS user_id, review_count, peak_reviews, peak_start
    FROM windows WHERE peak_reviews >= 5
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY peak_reviews DESC, peak_start) = 1"""
