"""Business rules for review scores and helpfulness votes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment band labels, and the scores that define the bands and the star rating range.
POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
LOWEST_SCORE = 1
NEUTRAL_SCORE = 3
HIGHEST_SCORE = 5

# Minimum review count for a reviewer to be included in the prolific reviewer cohort.
MIN_COHORT_REVIEWS = 10


def sentiment_band(score: Column) -> Column:
    """Map a score to Positive (4 stars or more), Neutral (3) or Negative (anything else, including null)."""
    return (
        F.when(score > NEUTRAL_SCORE, POSITIVE)
        .when(score == NEUTRAL_SCORE, NEUTRAL)
        .otherwise(NEGATIVE)
    )


def helpfulness_ratio(helpful_votes: Column, total_votes: Column) -> Column:
    """Return the unclamped ratio of helpful votes to total votes, or null if there are no votes."""
    return F.try_divide(helpful_votes, total_votes)


def in_band(band: str) -> Column:
    """Return true for processed reviews in the given sentiment band."""
    return F.col("sentiment_band") == band


def has_star_score() -> Column:
    """Return true for reviews whose score is within the star rating range."""
    return F.col("score").between(LOWEST_SCORE, HIGHEST_SCORE)


def has_usable_ratio() -> Column:
    """Return true for processed reviews with a valid helpfulness ratio, from 0 to 1 inclusive."""
    return F.col("helpfulness_ratio").between(0.0, 1.0)


def has_text() -> Column:
    """Return true for reviews whose text is non-empty after trimming spaces."""
    return F.trim("review_text") != ""
