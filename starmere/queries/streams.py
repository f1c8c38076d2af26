"""Queries that replay all input through each streaming job in stages, restarting from the checkpoint between them."""

from pyspark.sql import DataFrame, SparkSession

from starmere.queries import sql_parts as sql
from starmere.queries.sandbox import create_empty_lake
from starmere.schema import REVIEWS
from starmere.sources.snapshot import Snapshot
from starmere.storage.scratch import ScratchDirectory
from starmere.streaming.curated import DailySentiment, HelpfulnessByBand, YearlyTrends
from starmere.streaming.deliveries import CurrentReviews, QualityMonitor
from starmere.streaming.landing import LandingStream
from starmere.streaming.replay import replay_feed, replay_files
from starmere.streaming.signals import (
    CohortEntries,
    ProductScoreAlerts,
    ReviewerSessions,
)


def stream_landing_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landing files on arrival, append those that pass the quality gate and return the processed zone."""
    snapshot = Snapshot(spark, data_dir)
    archive = snapshot.landing_archive
    job = LandingStream(
        create_empty_lake(spark),
        ScratchDirectory(spark).new_path(),
        snapshot.salt,
        arrival_log=archive,
    )
    return replay_files(job, archive)


STREAM_LANDING_TO_PROCESSED_SQL = f"""
    WITH {sql.CSV_CTES},
    typed AS (
        SELECT modified_at, file_path, {sql.select_cells_by_name(typed=True)}
        FROM csv_records WHERE header = {sql.EXPECTED_HEADER}),
    accepted AS (FROM typed QUALIFY avg({sql.IS_VALID}::INT) OVER (PARTITION BY file_path) >= 0.5),
    chosen AS {sql.deduplicate_valid_rows("accepted", f"modified_at, file_path, {sql.LATEST_FIRST}")}
    SELECT * EXCLUDE (modified_at, file_path) FROM {sql.transform_raw_reviews("chosen")}"""


def stream_upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review in the feed, pseudonymised."""
    snapshot = Snapshot(spark, data_dir)
    return replay_feed(
        CurrentReviews(create_empty_lake(spark), snapshot.salt), snapshot.feed
    )


STREAM_UPSERT_REVIEWS_SQL = f"""
    SELECT * EXCLUDE (feed_id, batch_id, arrived_at), feed_id, count(*) OVER (PARTITION BY id) AS delivery_count
    FROM {sql.transform_raw_reviews("review_feed")} WHERE {sql.IS_VALID}
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY id)"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null counts and quality gate result for each feed batch."""
    return replay_feed(
        QualityMonitor(create_empty_lake(spark)), Snapshot(spark, data_dir).feed
    )


STREAM_QUALITY_MONITOR_SQL = " UNION ALL ".join(f"""
    SELECT batch_id, '{column}' AS column_name, count(*) - count({column}) AS null_count, count(*) AS row_count,
        count(*) FILTER ({sql.IS_VALID}) AS valid_rows, 2 * valid_rows >= row_count AS gate_passed
    FROM review_feed GROUP BY batch_id""" for column in REVIEWS.columns)


def stream_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated yearly trends after streaming in the new reviews."""
    snapshot = Snapshot(spark, data_dir)
    return replay_feed(
        YearlyTrends(create_empty_lake(spark), snapshot.processed), snapshot.feed
    )


STREAM_YEARLY_TRENDS_SQL = sql.yearly_trends(
    f"(FROM reviews_processed UNION ALL BY NAME FROM {sql.NEW_REVIEWS})"
)


def stream_helpfulness_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated helpfulness table after streaming in all new reviews, votes and edits."""
    snapshot = Snapshot(spark, data_dir)
    return replay_feed(
        HelpfulnessByBand(create_empty_lake(spark), snapshot.processed), snapshot.feed
    )


STREAM_HELPFULNESS_BY_BAND_SQL = sql.helpfulness_by_band(sql.upsert_feed("review_feed"))


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by review date and sentiment band, dropping those that arrive over 72 hours late."""
    return replay_feed(
        DailySentiment(create_empty_lake(spark)), Snapshot(spark, data_dir).feed
    )


STREAM_DAILY_SENTIMENT_SQL = f"""
    WITH on_time AS (
        FROM review_feed
        WHERE {sql.IS_VALID} AND arrived_at <= make_timestamp(review_time::BIGINT * 1000000) + INTERVAL 72 HOUR
        QUALIFY feed_id = min(feed_id) OVER (PARTITION BY id, review_time))
    SELECT review_date, sentiment_band, count(*) AS review_count, avg(score) AS avg_score
    FROM {sql.derive_features("on_time")} GROUP BY review_date, sentiment_band"""


def stream_cohort_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cohort entry for each reviewer whose tenth review arrives in the feed."""
    snapshot = Snapshot(spark, data_dir)
    return replay_feed(
        CohortEntries(create_empty_lake(spark), snapshot.processed, snapshot.salt),
        snapshot.feed,
    )


STREAM_COHORT_ENTRIES_SQL = f"""
    SELECT user_id, 10 - count(feed_id) OVER so_far AS stored_reviews, feed_id AS entry_feed_id,
        batch_id AS entry_batch_id, avg(score) OVER so_far AS entry_avg_score
    FROM (FROM reviews_processed UNION ALL BY NAME FROM {sql.NEW_REVIEWS}) WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY feed_id NULLS FIRST)
    QUALIFY feed_id IS NOT NULL AND count(*) OVER so_far = 10"""


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each reviewer's posts into sessions using a 30-minute inactivity gap."""
    snapshot = Snapshot(spark, data_dir)
    return replay_feed(
        ReviewerSessions(create_empty_lake(spark), snapshot.salt), snapshot.feed
    )


STREAM_REVIEWER_SESSIONS_SQL = f"""
    WITH posts AS (
        SELECT DISTINCT user_id AS account, id, review_time FROM review_feed
        WHERE {sql.IS_VALID} AND user_id IS NOT NULL AND review_time IS NOT NULL),
    gaps AS (
        SELECT *, review_time::BIGINT - lag(review_time) OVER (PARTITION BY account ORDER BY review_time) AS gap
        FROM posts)
    SELECT {sql.salted_hash("account")} AS user_id, min(review_time) AS session_start,
        max(review_time) AS session_end, count(*) AS post_count
    FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY account ORDER BY review_time) AS session
          FROM gaps)
    GROUP BY account, session"""


def stream_product_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-day sliding windows in which a product averages at least one star below its stored baseline."""
    snapshot = Snapshot(spark, data_dir)
    return replay_feed(
        ProductScoreAlerts(create_empty_lake(spark), snapshot.processed), snapshot.feed
    )


STREAM_PRODUCT_SCORE_ALERTS_SQL = f"""
    WITH windows AS (
        SELECT product_id, review_date - unnest([0, 1, 2]) AS window_start, score
        FROM {sql.derive_features(sql.deduplicate_valid_rows("review_feed", "feed_id"))}
        WHERE review_date IS NOT NULL),
    baselines AS (
        SELECT product_id, count(*) AS reviews, sum(score) AS stars FROM reviews_processed GROUP BY product_id)
    SELECT product_id, window_start, count(*) AS review_count, avg(score) AS avg_score,
        stars / reviews AS baseline_score
    FROM windows JOIN baselines USING (product_id) GROUP BY product_id, window_start, reviews, stars
    HAVING count(*) >= 5 AND (sum(score) + count(*)) * reviews <= stars * count(*)"""
