"""Queries that validate, deduplicate and transform raw reviews, as individual steps and end-to-end runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.analytics.curated import YEARLY_TRENDS
from starmere.operators import dedup, features, quality
from starmere.plans import curation, full_run, processing, serving
from starmere.queries import sql_parts as sql
from starmere.queries.sandbox import create_empty_lake, restore_landing_folder
from starmere.schema import REVIEWS
from starmere.sources.snapshot import Snapshot
from starmere.storage.quarantine import validate


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw export."""
    return quality.null_counts(Snapshot(spark, data_dir).raw)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS row_count"
    " FROM reviews_raw"
    for name in REVIEWS.columns
)


def row_loss_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the row loss gate on the raw export and return the row counts and whether it passes."""
    return quality.build_gate_report(Snapshot(spark, data_dir).raw)


ROW_LOSS_GATE_SQL = f"""
    SELECT count(*) AS raw_rows, count(*) FILTER (NOT {sql.IS_VALID}) AS quarantined_rows,
        raw_rows - quarantined_rows AS valid_rows, quarantined_rows / nullif(raw_rows, 0) AS loss_ratio,
        2 * valid_rows >= raw_rows AS passed,
        if(passed, NULL, 'FAIL: Too many rows lost. Raw: ' || raw_rows || ', Valid: ' || valid_rows)
            AS failure_message
    FROM reviews_raw"""


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that lack an id or a score, and return the quarantined rows."""
    validation_result = validate(
        Snapshot(spark, data_dir).raw, create_empty_lake(spark).quarantine("reviews")
    )
    return validation_result.quarantined.drop("failed_rules")


QUARANTINE_INVALID_ROWS_SQL = (
    f"SELECT *, 'schema_violation' AS rule FROM reviews_raw WHERE NOT {sql.IS_VALID}"
)


def quarantine_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail the strict rules, labeling each with its first failed rule."""
    quarantine_path = create_empty_lake(spark).quarantine("reviews")
    return validate(
        Snapshot(spark, data_dir).raw, quarantine_path, quality.STRICT_RULES
    ).quarantined


QUARANTINE_BY_RULES_SQL = f"""
    SELECT {sql.RAW_COLUMNS}, split_part(failed_rules, ',', 1) AS rule, failed_rules
    FROM (SELECT *, concat_ws(',',
              if(NOT {sql.IS_VALID}, 'schema_violation', NULL),
              if(score NOT BETWEEN 1 AND 5, 'score_range', NULL),
              if(least(helpfulness_numerator, helpfulness_denominator) < 0
                 OR helpfulness_numerator > helpfulness_denominator, 'vote_counts', NULL),
              if(coalesce(review_time, 0) <= 0, 'review_time', NULL)) AS failed_rules
          FROM reviews_raw)
    WHERE failed_rules <> ''"""


def release_quarantined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export with strict rules and the gate disabled, then release reviews that only those rules reject."""
    snapshot = Snapshot(spark, data_dir)
    lake = create_empty_lake(spark)
    processing.process_reviews(
        lake, snapshot.raw, snapshot.salt, quality.STRICT_RULES, quality.RowLossGate(0)
    )
    return processing.release_quarantine(lake, snapshot.salt)


RELEASE_QUARANTINED_REVIEWS_SQL = f"""
    WITH rejected AS (SELECT {sql.RAW_COLUMNS} FROM ({QUARANTINE_BY_RULES_SQL})),
    missing AS (FROM rejected ANTI JOIN (FROM reviews_raw EXCEPT FROM rejected) USING (id))
    SELECT * FROM {sql.transform_raw_reviews(sql.deduplicate_valid_rows("missing", sql.LATEST_FIRST))}"""


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate valid raw rows by id, adding the number of duplicates removed."""
    return processing.deduplicate(
        create_empty_lake(spark),
        Snapshot(spark, data_dir).raw.filter(quality.is_valid()),
    )


DEDUP_REVIEWS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY id) - 1 AS copies_removed FROM reviews_raw WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LATEST_FIRST}) = 1"""


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return dedup.find_key_conflicts(
        Snapshot(spark, data_dir).raw, "id", long_texts=["review_text"]
    )


_DIFFERING_COLUMNS_SQL = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in REVIEWS.columns
)
DUPLICATE_ID_CONFLICTS_SQL = f"""
    SELECT id, count(*) AS row_count, count(DISTINCT ({sql.RAW_COLUMNS})) AS version_count,
        concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns
    FROM reviews_raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def derive_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date, year, month, helpfulness ratio and sentiment band columns to the raw export."""
    return features.derive_features(Snapshot(spark, data_dir).raw)


DERIVE_REVIEW_FEATURES_SQL = f"SELECT * FROM {sql.derive_features('reviews_raw')}"


def raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing CSV files into the processed zone and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    lake = create_empty_lake(spark)
    processing.process_csv_files(lake, restore_landing_folder(snapshot), snapshot.salt)
    return lake.processed.read()


RAW_TO_PROCESSED_SQL = f"""
    WITH {sql.CSV_CTES},
    typed AS (SELECT {sql.select_cells_by_name(typed=True)} FROM csv_records WHERE header = {sql.EXPECTED_HEADER})
    SELECT * FROM {sql.transform_raw_reviews(sql.deduplicate_valid_rows("typed", sql.LATEST_FIRST))}"""


def run_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and curate the raw export, and return the run's row counts from the audit table."""
    snapshot = Snapshot(spark, data_dir)
    lake = create_empty_lake(spark)
    processing.process_reviews(lake, snapshot.raw, snapshot.salt)
    curation.curate(lake)
    audit_df = lake.audit.this_run().filter(
        F.col("stage").isin(processing.STAGE, curation.STAGE)
    )
    return audit_df.filter(F.col("metric") != curation.INPUT).select(
        "metric", "row_count"
    )


RUN_AUDIT_COUNTS_SQL = f"""
    WITH kept AS {sql.derive_features(sql.deduplicate_valid_rows("reviews_raw", sql.LATEST_FIRST))}
    SELECT 'raw' AS metric, count(*) AS row_count FROM reviews_raw
    UNION ALL SELECT 'quarantined', count(*) FROM reviews_raw WHERE NOT {sql.IS_VALID}
    UNION ALL SELECT 'valid', count(*) FROM reviews_raw WHERE {sql.IS_VALID}
    UNION ALL SELECT 'duplicates_removed', count(*) - count(DISTINCT id) FROM reviews_raw WHERE {sql.IS_VALID}
    UNION ALL SELECT 'processed', count(*) FROM kept
    UNION ALL SELECT 'yearly_review_trends', count(*) FROM ({sql.yearly_trends("kept")})
    UNION ALL SELECT 'helpfulness_by_score_band', count(*) FROM ({sql.helpfulness_by_band("kept")})
    UNION ALL SELECT 'top_reviewer_cohort', count(*) FROM ({sql.reviewer_cohort("kept")})"""


def landing_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing files and return the yearly trends from the serving layer."""
    snapshot = Snapshot(spark, data_dir)
    lake = create_empty_lake(spark)
    full_run.run_lake(lake, restore_landing_folder(snapshot), snapshot.salt)
    return serving.serve(lake, YEARLY_TRENDS)


LANDING_TO_SERVING_SQL = f"""
    WITH {sql.CSV_CTES},
    landed AS (
        SELECT {sql.select_cells_by_name(typed=True)}
        FROM csv_records WHERE {sql.MAPPABLE_HEADER} AND len(cells) = len(header))
    {sql.yearly_trends(sql.derive_features(sql.deduplicate_valid_rows("landed", sql.LATEST_FIRST)))}"""
