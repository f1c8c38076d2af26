"""Definitions of the three curated tables.

Each is built in two steps: compute additive aggregates, then divide and round. The streaming jobs and the
incremental refresh maintain the same aggregates, so their output matches a full rebuild.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.numbers import round_half_away
from starmere.functions.reviews import MIN_COHORT_REVIEWS

# Decimal places for published mean scores and mean helpfulness ratios.
SCORE_DECIMALS, RATIO_DECIMALS = 2, 4


def aggregate_score_totals(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `review_count` and `score_sum`, grouped by `keys`."""
    return reviews.groupBy(*keys).agg(
        F.count("*").alias("review_count"), F.sum("score").alias("score_sum")
    )


def aggregate_yearly_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("review_year").agg(
        F.count("*").alias("total_reviews"),
        F.sum("score").alias("score_sum"),
        F.count("user_id").alias("unique_reviewers"),
    )


def yearly_trends_from_totals(totals: DataFrame) -> DataFrame:
    avg_score = round_half_away(
        F.col("score_sum") / F.col("total_reviews"), SCORE_DECIMALS
    )
    return totals.select(
        "review_year", "total_reviews", avg_score.alias("avg_score"), "unique_reviewers"
    )


def yearly_trends(reviews: DataFrame) -> DataFrame:
    """Compute review volume and mean score per year.

    `unique_reviewers` counts reviews with a non-null `user_id`, because downstream consumers rely on that
    definition. Use `trends.yearly_distinct_reviewers` for a distinct count.
    """
    return yearly_trends_from_totals(aggregate_yearly_totals(reviews))


def aggregate_helpfulness_totals(
    reviews: DataFrame, sign: str | None = None
) -> DataFrame:
    """Aggregate reviews with votes by band and score. A -1 in the column named by `sign` retracts a review."""
    ratio = F.col("helpfulness_ratio")
    weight = F.col(sign) if sign else F.lit(1)
    return (
        reviews.filter(ratio.isNotNull())
        .groupBy("sentiment_band", "score")
        .agg(
            F.sum(weight).alias("total_reviews"),
            F.sum(weight * ratio).alias("ratio_sum"),
        )
    )


def helpfulness_by_band_from_totals(totals: DataFrame) -> DataFrame:
    avg_ratio = round_half_away(
        F.col("ratio_sum") / F.col("total_reviews"), RATIO_DECIMALS
    )
    return totals.filter(F.col("total_reviews") > 0).select(
        "sentiment_band",
        "score",
        "total_reviews",
        avg_ratio.alias("avg_helpfulness_ratio"),
    )


def helpfulness_by_band(reviews: DataFrame) -> DataFrame:
    """Compute the mean helpfulness ratio per sentiment band and score, weighting reviews with votes equally."""
    return helpfulness_by_band_from_totals(aggregate_helpfulness_totals(reviews))


def compare_to_overall_mean(reviewers: DataFrame, overall_mean: Column) -> DataFrame:
    """Round each reviewer's `avg_score` and compare the rounded value with the unrounded `overall_mean`."""
    rounded_avg = round_half_away(F.col("avg_score"), SCORE_DECIMALS)
    difference = round_half_away(rounded_avg - overall_mean, SCORE_DECIMALS)
    return reviewers.withColumns(
        {"avg_score": rounded_avg, "vs_overall_avg": difference}
    )


def build_reviewer_cohort(
    reviews: DataFrame, min_reviews: int = MIN_COHORT_REVIEWS
) -> DataFrame:
    """Compare reviewers with at least `min_reviews` reviews to the overall mean. Null user ids form one group."""
    cohort = (
        reviews.groupBy("user_id")
        .agg(F.count("*").alias("review_count"), F.avg("score").alias("avg_score"))
        .filter(F.col("review_count") >= min_reviews)
    )
    return compare_to_overall_mean(cohort, reviews.agg(F.avg("score")).scalar())


@dataclass(frozen=True)
class CuratedTable:
    """A curated table's build function, serving schema and sort order."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    column_types: Mapping[str, str]
    order_by: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.column_types.items()
        )


YEARLY_TRENDS = CuratedTable(
    "yearly_review_trends",
    yearly_trends,
    {
        "review_year": "INT",
        "total_reviews": "BIGINT",
        "avg_score": "DOUBLE",
        "unique_reviewers": "BIGINT",
    },
    order_by=("review_year",),
)
HELPFULNESS_BY_BAND = CuratedTable(
    "helpfulness_by_score_band",
    helpfulness_by_band,
    {
        "sentiment_band": "STRING",
        "score": "INT",
        "total_reviews": "BIGINT",
        "avg_helpfulness_ratio": "DOUBLE",
    },
    order_by=("score", "sentiment_band"),
)
REVIEWER_COHORT = CuratedTable(
    "top_reviewer_cohort",
    build_reviewer_cohort,
    {
        "user_id": "STRING",
        "review_count": "BIGINT",
        "avg_score": "DOUBLE",
        "vs_overall_avg": "DOUBLE",
    },
    order_by=("review_count DESC", "user_id"),
)
CURATED_TABLES = (YEARLY_TRENDS, HELPFULNESS_BY_BAND, REVIEWER_COHORT)
