"""Predict the helpfulness ratio of reviews, including those with no votes yet."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.reviews import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    has_star_score,
    has_usable_ratio,
)
from starmere.models.common import clamp, is_holdout
from starmere.operators.skew import salted_join
from starmere.storage.scratch import ScratchDirectory

_DEFAULT_RATIO = 0.5


def predict_ratios(reviews: DataFrame, damping: float = 8) -> DataFrame:
    """Return each review's `predicted_ratio`, along with its `observed_ratio` where usable.

    Fits a ridge regression on score and length in one pass, then adds a per-reviewer offset: the reviewer's
    mean residual, shrunk towards zero as if they had `damping` additional reviews with zero residual.
    """
    features = _content_features()
    is_training = ~F.col("is_holdout") & F.col("observed_ratio").isNotNull()
    examples, metrics = ScratchDirectory(reviews.sparkSession).keep_measured(
        reviews.select(
            "id",
            "user_id",
            F.when(has_usable_ratio(), F.col("helpfulness_ratio")).alias(
                "observed_ratio"
            ),
            is_holdout().alias("is_holdout"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        ),
        training_rows=F.count_if(is_training),
    )
    base_prediction = F.lit(_DEFAULT_RATIO)
    if metrics["training_rows"]:
        base_prediction = _fit_linear(examples.filter(is_training), list(features))

    offset = F.sum(F.col("observed_ratio") - base_prediction) / (F.count("*") + damping)
    reviewer_offsets = (
        examples.filter(is_training).groupBy("user_id").agg(offset.alias("offset"))
    )
    prediction = clamp(base_prediction + F.zeroifnull("offset"), 0, 1).alias(
        "predicted_ratio"
    )
    with_offsets = salted_join(
        examples, reviewer_offsets, ["user_id"], "left", row_count=metrics["rows"]
    )
    return with_offsets.select("id", "observed_ratio", "is_holdout", prediction)


def _content_features() -> dict[str, Column]:
    length = F.zeroifnull(F.length("review_text"))
    return {
        "stars": clamp(F.col("score"), LOWEST_SCORE, HIGHEST_SCORE),
        "on_the_scale": has_star_score(),
        "log_length": F.log1p(length),
        "has_a_sentence": length >= 10,
        "log_summary_length": F.log1p(F.zeroifnull(F.length("summary"))),
    }


def _fit_linear(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a ridge regression using the normal equations, and return it as an expression over the feature columns."""
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        labelCol="observed_ratio", solver="normal", regParam=1e-4
    ).fit(assembled)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
