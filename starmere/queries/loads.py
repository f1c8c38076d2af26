"""Queries that incrementally load feed batches into the processed zone and report on them."""

from pyspark.sql import DataFrame, SparkSession

from starmere.analytics import feed
from starmere.analytics.curated import REVIEWER_COHORT
from starmere.plans import curation, feed_loads, withdrawal
from starmere.queries import sql_parts as sql
from starmere.queries.sandbox import create_empty_lake, restore_lake
from starmere.sources.snapshot import Snapshot

ROLLBACK_BATCH_ID = 17


def gated_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish each batch independently, and return its row counts and gate result."""
    snapshot = Snapshot(spark, data_dir)
    return feed_loads.publish_gated_batches(
        create_empty_lake(spark), snapshot.feed, snapshot.salt
    )


GATED_BATCH_RUNS_SQL = f"""
    SELECT batch_id, count(*) AS raw_rows, count(*) FILTER (NOT {sql.IS_VALID}) AS quarantined_rows,
        raw_rows - quarantined_rows AS valid_rows, quarantined_rows / raw_rows AS loss_ratio,
        2 * valid_rows >= raw_rows AS passed,
        if(passed, count(DISTINCT id) FILTER ({sql.IS_VALID}), 0) AS published_rows,
        if(passed, NULL, 'FAIL: Too many rows lost. Raw: ' || raw_rows || ', Valid: ' || valid_rows)
            AS failure_message
    FROM review_feed GROUP BY batch_id"""


def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reviews that are not yet in the processed zone, and return the appended rows."""
    snapshot = Snapshot(spark, data_dir)
    return feed_loads.append_new_reviews(
        restore_lake(snapshot), snapshot.feed, snapshot.salt
    )


APPEND_NEW_REVIEWS_SQL = (
    f"SELECT * EXCLUDE (feed_id, batch_id, arrived_at) FROM {sql.NEW_REVIEWS}"
)


def upsert_processed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches that pass the row loss gate into the processed zone, and return its full contents."""
    snapshot = Snapshot(spark, data_dir)
    lake = restore_lake(snapshot)
    feed_loads.upsert_reviews(lake, snapshot.feed, snapshot.salt)
    return lake.processed.read()


UPSERT_PROCESSED_REVIEWS_SQL = f"""
    WITH passing AS (FROM review_feed QUALIFY avg({sql.IS_VALID}::INT) OVER (PARTITION BY batch_id) >= 0.5)
    SELECT * FROM {sql.upsert_feed("passing")}"""


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, roll back one batch, and return the processed zone with each review's rollback outcome."""
    snapshot = Snapshot(spark, data_dir)
    lake, salt = restore_lake(snapshot), snapshot.salt
    feed_loads.upsert_reviews(lake, snapshot.feed, salt)
    curation.curate(lake)
    return withdrawal.roll_back_batch(
        lake, ROLLBACK_BATCH_ID, snapshot.feed, snapshot.processed, salt
    )


WITHDRAW_DELIVERY_SQL = f"""
    WITH passing AS (FROM review_feed QUALIFY avg({sql.IS_VALID}::INT) OVER (PARTITION BY batch_id) >= 0.5),
    standing AS (FROM passing WHERE batch_id <> {ROLLBACK_BATCH_ID}),
    delivered AS (
        SELECT id, arg_max(batch_id, feed_id) AS last_batch,
            max(feed_id) FILTER (batch_id <> {ROLLBACK_BATCH_ID}) AS source_feed_id
        FROM passing WHERE {sql.IS_VALID} GROUP BY id)
    SELECT * EXCLUDE (last_batch, source_feed_id),
        CASE WHEN last_batch IS DISTINCT FROM {ROLLBACK_BATCH_ID} THEN 'kept' WHEN score IS NULL THEN 'removed'
            ELSE 'restored' END AS outcome,
        source_feed_id
    FROM {sql.upsert_feed("standing")} FULL JOIN delivered USING (id)"""


def refresh_reviewer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated cohort from the feed, and return the reviewers who entered, left or stayed."""
    snapshot = Snapshot(spark, data_dir)
    lake = create_empty_lake(spark)
    processed_df = snapshot.processed
    curation.publish(lake, REVIEWER_COHORT, REVIEWER_COHORT.build(processed_df))
    return curation.refresh_cohort(lake, processed_df, snapshot.feed, snapshot.salt)


REFRESH_REVIEWER_COHORT_SQL = f"""
    WITH merged AS {sql.upsert_feed("review_feed")},
    counts AS (
        SELECT user_id, count(*) FILTER (was_stored) AS previous_count,
            count(*) FILTER (NOT was_stored) AS review_count
        FROM (SELECT user_id, true AS was_stored FROM reviews_processed UNION ALL SELECT user_id, false FROM merged)
        GROUP BY user_id HAVING greatest(previous_count, review_count) >= 10)
    SELECT counts.user_id,
        CASE WHEN previous_count < 10 THEN 'entered' WHEN counts.review_count < 10 THEN 'left' ELSE 'stayed' END
            AS membership,
        previous_count, counts.review_count, avg_score, vs_overall_avg
    FROM counts LEFT JOIN ({sql.reviewer_cohort("merged")}) cohort
        ON counts.user_id IS NOT DISTINCT FROM cohort.user_id"""


def batch_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch and measure the drift of its score distribution from that of the processed zone."""
    snapshot = Snapshot(spark, data_dir)
    return feed.profile_drift(snapshot.feed, snapshot.processed)


BATCH_PROFILE_DRIFT_SQL = """
    SELECT *, (
        SELECT sum(abs(in_batch / nullif(scored_rows, 0)
                       - in_zone / (SELECT nullif(count(*), 0) FROM reviews_processed))) / 2
        FROM (SELECT count(*) FILTER (source = batch_id) AS in_batch, count(*) FILTER (source IS NULL) AS in_zone
              FROM (SELECT score, review_feed.batch_id AS source FROM review_feed
                    UNION ALL SELECT score, NULL FROM reviews_processed)
              WHERE score IS NOT NULL GROUP BY score)) AS score_distance
    FROM (SELECT batch_id, count(*) AS row_count, count(*) - count(DISTINCT [id]) AS duplicate_id_count,
              count(score) AS scored_rows, count(*) FILTER (score NOT BETWEEN 1 AND 5) AS out_of_range_rows,
              avg(score) AS avg_score
          FROM review_feed GROUP BY batch_id)"""


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between review time and arrival time for each batch."""
    return feed.compute_arrival_delays(Snapshot(spark, data_dir).feed)


FEED_ARRIVAL_DELAYS_SQL = f"""
    SELECT batch_id, count(*) - count(delay) AS undated_rows, count(*) FILTER (delay < 0) AS future_rows,
        count(*) FILTER (delay >= 0 AND delay <= 86400) AS within_one_day,
        count(*) FILTER (delay > 86400 AND delay <= 259200) AS within_three_days,
        count(*) FILTER (delay > 259200) AS later_rows, max(delay) AS max_delay_seconds
    FROM (SELECT batch_id, floor(epoch(arrived_at))::BIGINT - review_time AS delay FROM review_feed WHERE {sql.IS_VALID})
    GROUP BY batch_id"""


def feed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, new, unchanged and changed rows in each batch."""
    snapshot = Snapshot(spark, data_dir)
    return feed.build_change_report(snapshot.feed, snapshot.processed, snapshot.salt)


FEED_CHANGE_REPORT_SQL = f"""
    WITH versions AS (
        SELECT id, feed_id, batch_id, review_year, {sql.IS_VALID} AS is_valid,
            (product_id, user_id, helpfulness_numerator, helpfulness_denominator, score, summary, review_text,
             review_date) AS content
        FROM (FROM {sql.transform_raw_reviews("review_feed")} UNION ALL BY NAME FROM reviews_processed)),
    compared AS (
        SELECT *, row_number() OVER history = 1 AS is_new,
            content IS NOT DISTINCT FROM lag(content) OVER history AS same_content,
            review_year IS NOT DISTINCT FROM lag(review_year) OVER history AS same_year
        FROM versions WINDOW history AS (PARTITION BY id, is_valid ORDER BY feed_id NULLS FIRST))
    SELECT batch_id, count(*) FILTER (NOT is_valid) AS invalid_rows,
        count(*) FILTER (is_valid AND is_new) AS new_rows,
        count(*) FILTER (is_valid AND NOT is_new AND same_content) AS unchanged_rows,
        count(*) FILTER (is_valid AND NOT is_new AND NOT same_content) AS changed_rows,
        count(*) FILTER (is_valid AND NOT is_new AND NOT same_content AND NOT same_year) AS moved_rows
    FROM compared WHERE batch_id IS NOT NULL GROUP BY batch_id"""


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review in the feed with its validity period (SCD Type 2)."""
    return feed.build_version_history(Snapshot(spark, data_dir).feed)


REVIEW_VERSION_HISTORY_SQL = f"""
    WITH starts AS (
        SELECT *, (score, helpfulness_numerator, helpfulness_denominator, summary, review_text) AS content
        FROM review_feed WHERE {sql.IS_VALID}
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY feed_id))
    SELECT id, (row_number() OVER history)::INT AS version_no, feed_id, score, helpfulness_numerator,
        helpfulness_denominator, arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to
    FROM starts WINDOW history AS (PARTITION BY id ORDER BY feed_id)"""


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected feed rows were resolved by a later valid row, and which reviews are still missing."""
    snapshot = Snapshot(spark, data_dir)
    return feed.build_quarantine_resolution_report(snapshot.feed, snapshot.processed)


QUARANTINE_RESOLUTION_SQL = f"""
    WITH good AS (FROM review_feed WHERE {sql.IS_VALID})
    SELECT bad.feed_id, bad.batch_id, bad.id,
        CASE WHEN bad.id IS NULL THEN 'no_id' WHEN good.feed_id IS NOT NULL THEN 'resolved'
            WHEN bad.id IN (SELECT id FROM good UNION SELECT id FROM reviews_processed) THEN 'older_version_kept'
            ELSE 'missing' END AS outcome,
        good.feed_id AS resolved_by, date_diff('second', bad.arrived_at, good.arrived_at) AS wait_seconds
    FROM (FROM review_feed WHERE NOT {sql.IS_VALID}) bad
        LEFT JOIN good ON good.id = bad.id AND good.feed_id > bad.feed_id
    QUALIFY row_number() OVER (PARTITION BY bad.feed_id ORDER BY good.feed_id) = 1"""
