"""Models of the reviewer-product rating matrix, fitted by alternating product and reviewer updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import filled
from starmere.functions.hashing import text_digest
from starmere.functions.reviews import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    NEUTRAL_SCORE,
    has_star_score,
)
from starmere.models.common import clamp, is_holdout
from starmere.operators.skew import find_hot_keys, salted_join
from starmere.storage.scratch import ScratchDirectory

USER, PRODUCT = "user_id", "product_id"

# Hashed reviewer key used during iteration. It is a quarter of the length of the pseudonymised user ID.
REVIEWER = "reviewer"

# Steps within one query plan reuse the matrix's shuffles. Checkpointing at this interval bounds the
# plan size and the recomputation needed after an executor is lost.
_STEPS_PER_PLAN = 11


class RatingMatrix:
    """A materialised sparse matrix of star ratings, aggregated to one cell per reviewer and product.

    Each cell holds the count (`reviews`), `score_sum` and `square_sum`. Hot reviewer and product keys are
    detected once and salted in every step.
    """

    def __init__(self, reviews: DataFrame):
        self._scratch = ScratchDirectory(reviews.sparkSession)
        self._steps = 0
        score = F.col("score")
        cells = (
            filter_star_ratings(reviews)
            .groupBy(USER, PRODUCT)
            .agg(F.count("*"), F.sum(score), F.sum(score * score))
            .toDF(USER, PRODUCT, "reviews", "score_sum", "square_sum")
            .withColumn(REVIEWER, text_digest(F.col(USER)))
        )
        cells, metrics = self._scratch.keep_measured(
            cells, mean=F.sum("score_sum") / F.sum("reviews")
        )
        # Spark infers this filter for some steps only, and shuffle reuse requires identical scans.
        self._cells = cells.filter(filled(REVIEWER, PRODUCT))
        self.mean = metrics["mean"] or float(NEUTRAL_SCORE)
        self._hot = {
            key: find_hot_keys(self._cells, [key], metrics["rows"])
            for key in (REVIEWER, PRODUCT)
        }

    def per_product(
        self, reviewer_values: DataFrame | None, **aggs: Column
    ) -> DataFrame:
        """Join `reviewer_values`, if given, to the cells and aggregate by product."""
        return self._step(PRODUCT, REVIEWER, reviewer_values, aggs)

    def per_reviewer(
        self, product_values: DataFrame, key: str = REVIEWER, **aggs: Column
    ) -> DataFrame:
        """Join `product_values` to the cells and aggregate by reviewer. Pass `USER` as `key` in the final step."""
        return self._step(key, PRODUCT, product_values, aggs)

    def _step(
        self,
        group_key: str,
        join_key: str,
        values: DataFrame | None,
        aggs: dict[str, Column],
    ) -> DataFrame:
        cells = (
            self._cells
            if values is None
            else self._hot[join_key].join(self._cells, values)
        )
        result = cells.groupBy(group_key).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        self._steps += 1
        return (
            self._scratch.keep(result) if self._steps % _STEPS_PER_PLAN == 0 else result
        )


def filter_star_ratings(reviews: DataFrame) -> DataFrame:
    """Return the reviews that have a reviewer, a product and a valid star score."""
    return reviews.filter(filled(USER, PRODUCT) & has_star_score()).select(
        "id", USER, PRODUCT, "score"
    )


def fit_offsets(
    matrix: RatingMatrix, iterations: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Fit the baseline model: score = global mean + `product_offset` + `reviewer_offset`.

    `damping` is a pseudo-count of zero-offset reviews, which shrinks the offsets of rare keys towards zero.
    """
    count = F.sum("reviews")

    def damped_offset(other_offset: Column) -> Column:
        return F.sum(
            F.col("score_sum") - F.col("reviews") * (other_offset + matrix.mean)
        ) / (count + damping)

    base_aggs = {"review_count": count, "avg_score": F.sum("score_sum") / count}
    product_offset = damped_offset(F.col("reviewer_offset"))
    reviewer_offset = damped_offset(F.col("product_offset"))
    products = matrix.per_product(
        None, product_offset=damped_offset(F.lit(0.0)), **base_aggs
    )
    for _ in range(iterations - 1):
        reviewers = matrix.per_reviewer(products, reviewer_offset=reviewer_offset)
        products = matrix.per_product(
            reviewers, product_offset=product_offset, **base_aggs
        )
    return products, matrix.per_reviewer(
        products, USER, reviewer_offset=reviewer_offset
    )


def compute_debiased_scores(
    reviews: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Return each product's score, corrected for reviewer bias."""
    matrix = RatingMatrix(reviews)
    products, _ = fit_offsets(matrix, iterations, damping)
    debiased = (F.col("product_offset") + matrix.mean).alias("debiased_score")
    return products.select(PRODUCT, "review_count", "avg_score", debiased)


def compute_trust_scores(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each reviewer's `trust`, from 0 to 1, measuring agreement with the trust-weighted consensus."""
    matrix = RatingMatrix(reviews)
    count = F.col("reviews")
    total = F.col("score_sum")
    consensus = F.col("consensus")
    squared_error = (
        F.col("square_sum")
        - total * (total / count)
        + count * F.pow(total / count - consensus, 2)
    )
    trust_aggs = {
        "review_count": F.sum(count),
        "trust": 1 / (1 + F.sum(squared_error) / F.sum(count)),
    }
    weighted_mean = F.sum(F.col("trust") * total) / F.sum(F.col("trust") * count)

    products = matrix.per_product(None, consensus=F.sum(total) / F.sum(count))
    for _ in range(iterations - 1):
        products = matrix.per_product(
            matrix.per_reviewer(products, **trust_aggs), consensus=weighted_mean
        )
    return matrix.per_reviewer(products, USER, **trust_aggs)


def predict_scores(
    reviews: DataFrame, iterations: int = 3, damping: float = 3
) -> DataFrame:
    """Predict the score of each review. Reviewers and products unseen in training get a zero offset."""
    matrix = RatingMatrix(reviews.filter(~is_holdout()))
    products, reviewers = fit_offsets(matrix, iterations, damping)
    ratings = filter_star_ratings(reviews)
    with_product_offset = salted_join(
        ratings, products.select(PRODUCT, "product_offset"), [PRODUCT], "left"
    )
    with_offsets = find_hot_keys(ratings, [USER]).join(
        with_product_offset, reviewers, "left"
    )
    prediction = (
        F.zeroifnull("product_offset") + F.zeroifnull("reviewer_offset") + matrix.mean
    )
    return with_offsets.select(
        "id",
        "score",
        is_holdout().alias("is_holdout"),
        clamp(prediction, LOWEST_SCORE, HIGHEST_SCORE).alias("predicted_score"),
    )
