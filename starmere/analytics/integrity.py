"""Integrity checks that verify the processed zone's invariants after loads, backfills and repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.functions.reviews import helpfulness_ratio, sentiment_band
from starmere.operators.privacy import REDACTED
from starmere.operators.quality import is_valid

_PSEUDONYM_PATTERN = r"\A[0-9a-f]{64}\z"


def count_zone_violations(reviews: DataFrame) -> DataFrame:
    """Return one row per `check_name`, with the number of `violations` and the zone's `row_count`.

    A backfill overwrites whole year partitions without checking the others, so it can duplicate an id across years.
    """
    expected_ratio = helpfulness_ratio(
        F.col("helpfulness_numerator"), F.col("helpfulness_denominator")
    )
    checks = {
        "missing_id_or_score": ~is_valid(),
        "account_in_clear": ~F.col("user_id").rlike(_PSEUDONYM_PATTERN),
        "name_not_redacted": ~F.col("profile_name").eqNullSafe(REDACTED),
        "wrong_band": ~F.col("sentiment_band").eqNullSafe(
            sentiment_band(F.col("score"))
        ),
        "wrong_ratio": ~F.col("helpfulness_ratio").eqNullSafe(expected_ratio),
        "wrong_month": ~F.col("review_month").eqNullSafe(F.month("review_date")),
        "wrong_year": ~F.col("review_year").eqNullSafe(F.year("review_date")),
    }
    duplicate_id_count = reviews.agg(F.count("id") - F.count_distinct("id")).scalar()
    return (
        reviews.agg(
            F.count("*").alias("row_count"),
            *(F.count_if(cond).alias(name) for name, cond in checks.items())
        )
        .withColumn("repeated_id", duplicate_id_count)
        .unpivot("row_count", None, "check_name", "violations")
        .select("check_name", "violations", "row_count")
    )
