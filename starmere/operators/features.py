"""Transformations from raw reviews to processed reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.functions.dates import utc_date
from starmere.functions.reviews import helpfulness_ratio, sentiment_band
from starmere.operators.privacy import pseudonymise


def derive_features(reviews: DataFrame) -> DataFrame:
    """Replace `review_time` with its UTC date, month and year, and add the helpfulness ratio and sentiment band."""
    date = utc_date(F.col("review_time"))
    ratio = helpfulness_ratio(
        F.col("helpfulness_numerator"), F.col("helpfulness_denominator")
    )
    return reviews.select(
        *(name for name in reviews.columns if name != "review_time"),
        date.alias("review_date"),
        F.month(date).alias("review_month"),
        ratio.alias("helpfulness_ratio"),
        sentiment_band(F.col("score")).alias("sentiment_band"),
        F.year(date).alias("review_year"),
    )


def transform_raw_reviews(reviews: DataFrame, salt: str) -> DataFrame:
    """Pseudonymise raw reviews and derive their features. Any extra columns are passed through."""
    return derive_features(pseudonymise(reviews, salt))
