"""Queries that remove PII and measure residual privacy risk."""

from pyspark.sql import DataFrame, SparkSession

from starmere.operators import privacy
from starmere.queries import sql_parts as sql
from starmere.sources.snapshot import Snapshot


def pseudonymise_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export with user IDs replaced by salted hashes and profile names redacted."""
    snapshot = Snapshot(spark, data_dir)
    return privacy.pseudonymise(snapshot.raw, snapshot.salt)


PSEUDONYMISE_REVIEWS_SQL = f"SELECT * FROM {sql.pseudonymise('reviews_raw')}"


def identifier_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text would still identify their author after pseudonymisation."""
    return privacy.find_identifier_leaks(Snapshot(spark, data_dir).raw)


_LEAK_FLAGS_SQL = ", ".join(
    f"""bool_or(coalesce(length(trim({column}, ' ')) >= 4 AND (
        contains(lower(summary), lower(trim({column}, ' ')))
        OR contains(lower(review_text), lower(trim({column}, ' ')))), false)) AS leaks_{column}"""
    for column in ("user_id", "profile_name")
)
IDENTIFIER_LEAK_AUDIT_SQL = f"""
    SELECT id, {_LEAK_FLAGS_SQL} FROM reviews_raw WHERE id IS NOT NULL
    GROUP BY id HAVING leaks_user_id OR leaks_profile_name"""


def mask_identifier_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each author's user ID and profile name in their own text, then pseudonymise the raw export."""
    snapshot = Snapshot(spark, data_dir)
    return privacy.pseudonymise(privacy.mask_identifiers(snapshot.raw), snapshot.salt)


# Match the longer identifier first. This agrees with the Spark result unless two matches partially overlap.
_IDENTIFIER_PATTERN_SQL = """nullif(array_to_string([regexp_escape(entry.needle) FOR entry IN list_reverse_sort([
    {'size': length(needle), 'needle': needle} FOR needle IN [trim(user_id, ' '), trim(profile_name, ' ')]
    IF length(needle) >= 4])], '|'), '')"""
_MASKED_TEXTS_SQL = ", ".join(
    f"coalesce(regexp_replace({column}, {_IDENTIFIER_PATTERN_SQL}, '***', 'gi'), {column}) AS {column}"
    for column in ("summary", "review_text")
)
MASK_IDENTIFIER_LEAKS_SQL = f"FROM {sql.pseudonymise(f'(SELECT * REPLACE ({_MASKED_TEXTS_SQL}) FROM reviews_raw)')}"


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviewers by k-anonymity level, using product, review date and score as quasi-identifiers."""
    return privacy.compute_k_anonymity(Snapshot(spark, data_dir).processed)


REIDENTIFICATION_RISK_SQL = """
    WITH crowds AS (
        SELECT user_id, count(DISTINCT user_id) OVER (PARTITION BY product_id, review_date, score) AS crowd
        FROM reviews_processed WHERE user_id IS NOT NULL)
    SELECT smallest_crowd, count(*) AS reviewer_count, sum(reviews)::BIGINT AS review_count
    FROM (SELECT least(min(crowd), 5)::INT AS smallest_crowd, count(*) AS reviews FROM crowds GROUP BY user_id)
    GROUP BY smallest_crowd"""
