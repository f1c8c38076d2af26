"""Predict the sentiment band from review text, to detect scores that contradict the text.

The model is multinomial naive Bayes over unigrams and bigrams; the bigrams capture negation. Training is one
count, and inference is one join and one sum. Both stay within whole-stage codegen, whereas building a feature
vector for each review would cost three times as much.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.reviews import NEUTRAL
from starmere.models.common import is_holdout, with_words
from starmere.operators.skew import lookup_join
from starmere.storage.scratch import ScratchDirectory

_REVIEW_COLUMNS = ("id", "sentiment_band", "is_holdout")

# Log-probabilities are stored as fixed-point integers (millionths), so that their sum is order-independent.
_UNITS_PER_NAT = 1_000_000


def predict_bands(reviews: DataFrame, hashed_terms: int = 1 << 18) -> DataFrame:
    """Return each review's `predicted_band` and the model's `confidence` in it.

    `hashed_terms` is the number of hash buckets, which fixes the model size. Bands are weighted equally to
    correct for class imbalance; otherwise the rare neutral band would never be predicted.
    """
    labelled = reviews.withColumn("is_holdout", is_holdout())
    terms = _extract_hashed_terms(with_words(labelled, reviews.count()), hashed_terms)
    scratch = ScratchDirectory(reviews.sparkSession)
    term_counts = scratch.keep(
        terms.filter(~F.col("is_holdout")).groupBy("term", "sentiment_band").count()
    )
    band_totals = dict(term_counts.groupBy("sentiment_band").sum("count").collect())
    if not band_totals:
        return labelled.select(
            *_REVIEW_COLUMNS,
            F.lit(NEUTRAL).alias("predicted_band"),
            F.lit(0.0).alias("confidence"),
        )

    bands = sorted(band_totals)
    weights = [
        _term_log_weight(band, min(band_totals.values()) / band_totals[band])
        for band in bands
    ]
    weight_cols = [f"evidence_{index}" for index in range(len(bands))]
    model = term_counts.groupBy("term").agg(*weights).toDF("term", *weight_cols)
    log_scores = F.array(*(F.zeroifnull(F.sum(name)) for name in weight_cols)).alias(
        "evidence"
    )
    scored = (
        lookup_join(terms, model, ["term"], "left", scratch=scratch)
        .groupBy(*_REVIEW_COLUMNS)
        .agg(log_scores)
    )

    max_log_score = F.array_max("evidence")
    odds = (
        F.exp((F.get("evidence", index) - max_log_score) / _UNITS_PER_NAT)
        for index in range(len(bands))
    )
    return scored.select(
        *_REVIEW_COLUMNS,
        F.element_at(
            F.lit(bands), F.array_position("evidence", max_log_score).cast("int")
        ).alias("predicted_band"),
        (1 / sum(odds)).alias("confidence"),
    )


def _extract_hashed_terms(reviews: DataFrame, hashed_terms: int) -> DataFrame:
    """Return one row per unigram and bigram, hashed to a `term`. Reviews with no words get placeholder terms."""
    bigrams = F.arrays_zip("words", F.slice("words", 2, F.size("words")))
    bigrams_df = reviews.select(
        *_REVIEW_COLUMNS, F.inline_outer(bigrams).alias("word", "next_word")
    )
    hashes = F.hash("word"), F.hash("word", F.lit(" "), "next_word")
    terms = F.array(*(F.pmod(value, F.lit(hashed_terms)) for value in hashes))
    return bigrams_df.select(*_REVIEW_COLUMNS, F.explode_outer(terms).alias("term"))


def _term_log_weight(band: str, scale: float) -> Column:
    """Return an aggregate expression for the log of a term's smoothed count in `band`, scaled to the smallest band."""
    count = F.zeroifnull(F.sum(F.when(F.col("sentiment_band") == band, F.col("count"))))
    return (F.log1p(count * scale) * _UNITS_PER_NAT).cast("bigint")
