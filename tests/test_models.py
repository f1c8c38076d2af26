"""Tests for model holdout accuracy, label leakage and detection of synthetic patterns."""

import math
from collections import defaultdict
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.models import bots, helpfulness, ratings, segments, sentiment, topics
from starmere.models.common import is_holdout
from starmere.sources.snapshot import Snapshot
from tests.compare import assert_same_rows
from tests.rows import epoch, hash_account, make_processed_df, make_review


@pytest.fixture
def sample(spark, sample_dir) -> DataFrame:
    return Snapshot(spark, sample_dir).processed


def test_sentiment_model_meets_balanced_accuracy_threshold(sample):
    correct_by_band = defaultdict(list)
    for row in sentiment.predict_bands(sample).where("is_holdout").collect():
        correct_by_band[row["sentiment_band"]].append(
            row["predicted_band"] == row["sentiment_band"]
        )
    assert fmean(map(fmean, correct_by_band.values())) >= 0.6


def test_sentiment_model_uses_full_text_and_ignores_case(spark):
    texts = {
        1: ("süß", 5),
        2: ("stale", 1),
        5: ("SÜSS", 1),
        10: ("süß", 3),
        15: ("so " * 9000 + "stale", 5),
    }
    reviews = [
        make_review(review_id, summary=None, review_text=text, score=score)
        for review_id, (text, score) in texts.items()
    ]
    predictions = {
        row["id"]: row[3:]
        for row in sentiment.predict_bands(make_processed_df(spark, *reviews)).collect()
    }
    assert predictions[1] == predictions[5] == predictions[10]
    assert (predictions[1][0], predictions[15][0]) == ("Positive", "Negative")


def test_rating_model_beats_global_mean_baseline(sample):
    rows = ratings.predict_scores(sample).collect()
    train_mean = fmean(row["score"] for row in rows if not row["is_holdout"])
    holdout = [row for row in rows if row["is_holdout"]]
    mse = fmean((row["score"] - row["predicted_score"]) ** 2 for row in holdout)
    assert (
        math.sqrt(mse / fmean((row["score"] - train_mean) ** 2 for row in holdout))
        <= 0.95
    )


def test_helpfulness_model_beats_band_mean_baseline(sample):
    predictions = (
        helpfulness.predict_ratios(sample)
        .join(sample, "id")
        .where("observed_ratio IS NOT NULL")
        .toPandas()
    )
    band_means = (
        predictions[~predictions.is_holdout]
        .groupby("sentiment_band")
        .observed_ratio.mean()
    )
    holdout = predictions[predictions.is_holdout]
    baseline_mse = (
        (holdout.observed_ratio - holdout.sentiment_band.map(band_means)) ** 2
    ).mean()
    assert (
        (holdout.observed_ratio - holdout.predicted_ratio) ** 2
    ).mean() < baseline_mse


@pytest.mark.parametrize(
    ("predict", "label", "other_label", "prediction", "bounds"),
    [
        (ratings.predict_scores, "score", "6 - score", "predicted_score", (1, 5)),
        (
            helpfulness.predict_ratios,
            "helpfulness_ratio",
            "1 - helpfulness_ratio",
            "predicted_ratio",
            (0, 1),
        ),
        (sentiment.predict_bands, "sentiment_band", "'Neutral'", "confidence", (0, 1)),
    ],
)
def test_edge_case_rows_get_predictions_without_holdout_label_leakage(
    spark, odd_dir, predict, label, other_label, prediction, bounds
):
    reviews_df = Snapshot(spark, odd_dir).processed
    relabelled_df = reviews_df.withColumn(
        label, F.when(is_holdout(), F.expr(other_label)).otherwise(F.col(label))
    )
    predictions = predict(reviews_df).select("id", prediction).collect()
    assert len(dict(predictions)) == len(predictions) > 400
    assert all(bounds[0] <= value <= bounds[1] for _, value in predictions)
    assert_same_rows(predict(relabelled_df).select("id", prediction), predictions)


def test_segments_meet_explained_variance_threshold(sample):
    reviewers = segments.segment_reviewers(sample).toPandas()
    features = reviewers[["positive_share", "helpful_share"]].assign(
        activity=np.log(reviewers.review_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(reviewers.segment).transform("mean")
    assert set(reviewers.segment) == {1, 2, 3, 4}
    assert (residuals**2).to_numpy().sum() <= 0.6 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("counts", [[10, 10], [10, 10, 11], [10] * 20 + [11, 12, 13]])
def test_segmentation_groups_identical_reviewers_and_separates_distinct_ones(
    spark, counts
):
    authors = [str(author) for author, count in enumerate(counts) for _ in range(count)]
    reviews_df = make_processed_df(
        spark,
        *(
            make_review(review_id, user_id=author)
            for review_id, author in enumerate(authors)
        ),
    )
    segments_df = segments.segment_reviewers(reviews_df).select(
        "review_count", "segment"
    )
    assert_same_rows(segments_df, [(count, count - 9) for count in counts])


def test_synthetic_bots_rank_as_most_anomalous(spark):
    rng = Random(5)
    organic_reviews = [
        make_review(
            review_id,
            user_id=f"person{review_id % 100}",
            product_id=f"p{rng.randrange(20)}",
            score=rng.choice([3, 4, 5, 5]),
            review_time=epoch(2020) + rng.randrange(10**8),
            review_text=f"text {review_id}",
        )
        for review_id in range(600)
    ]
    bot_reviews = [
        make_review(1000 + n, user_id=f"bot{n % 3}", product_id=f"p{n // 3}", score=1)
        for n in range(24)
    ]
    ranked = (
        bots.score_accounts(make_processed_df(spark, *organic_reviews, *bot_reviews))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert len(ranked) == 103
    assert {row["user_id"] for row in ranked[:3]} == {
        hash_account(f"bot{n}") for n in range(3)
    }
    assert (ranked[0]["anomaly_rank"], ranked[3]["anomaly_rank"]) == (1, 4)


def test_coordinated_single_review_accounts_rank_as_most_anomalous(spark):
    organic_reviews = [
        make_review(
            n, user_id=f"person{n}", product_id=f"p{n % 5}", review_time=n * 86_400
        )
        for n in range(200)
    ]
    coordinated_reviews = [
        make_review(1000 + n, user_id=f"throwaway{n}", product_id="p0", score=1)
        for n in range(8)
    ]
    ranked = bots.score_accounts(
        make_processed_df(spark, *organic_reviews, *coordinated_reviews)
    ).collect()
    top_ranked = [row for row in ranked if row["anomaly_rank"] == 1]
    assert len(ranked) == 208
    assert {row["user_id"] for row in top_ranked} == {
        hash_account(row["user_id"]) for row in coordinated_reviews
    }
    assert top_ranked[0]["anomaly_score"] == pytest.approx(2 * math.log2(208 / 8))


def test_helpfulness_model_handles_small_training_sets(spark):
    reviews = [
        make_review(n, score=1 + 4 * (n % 2), helpfulness_numerator=2 * (n % 2))
        for n in (1, 2, 3, 4, 5, 10)
    ]
    predictions_df = helpfulness.predict_ratios(make_processed_df(spark, *reviews))
    ratio_by_id = dict(predictions_df.select("id", "predicted_ratio").collect())
    assert ratio_by_id[5] > 0.9 and ratio_by_id[10] < 0.1
    assert (
        helpfulness.predict_ratios(make_processed_df(spark, make_review(1))).first()[
            "predicted_ratio"
        ]
        == 0.5
    )


def test_topic_model_finds_rare_topic_in_large_vocabulary(spark):
    common_texts = [
        "stale bitter "
        + " ".join(f"w{(n * 1500 + offset) % 6000}" for offset in range(4500))
        for n in range(40)
    ]
    texts = [*common_texts, *["glass splinter"] * 3]
    reviews = [
        make_review(n, product_id=text[:5], score=1, summary=None, review_text=text)
        for n, text in enumerate(texts)
    ]
    topics_df = topics.negative_topics(
        make_processed_df(spark, make_review(-1), *reviews), topics=5, terms=2
    )
    assert_same_rows(
        topics_df.select("product_id", "negative_reviews"),
        [*[("stale", 10)] * 4, ("glass", 3)],
    )
    assert (
        topics_df.where("product_id = 'glass'").first()["topic_terms"]
        == "glass, splinter"
    )


def test_topic_model_separates_synthetic_complaints(spark):
    rng = Random(6)
    complaint_terms = {
        "jam": ["mouldy", "rancid", "sour", "stale"],
        "mug": ["cracked", "crushed", "dented", "late"],
    }
    reviews = [
        make_review(-1, product_id="jam", score=1, summary=None, review_text=None)
    ]
    for review_id, product in enumerate(list(complaint_terms) * 100):
        words, score = (
            (complaint_terms[product], 1)
            if review_id < 100
            else (["lovely", "fine"], 5)
        )
        text = " ".join(["the", "order", *rng.choices(words, k=6)])
        reviews.append(
            make_review(
                review_id,
                product_id=product,
                score=score,
                summary=None,
                review_text=text,
            )
        )
    topic_rows = topics.negative_topics(
        make_processed_df(spark, *reviews), topics=2, terms=4
    ).collect()

    topic_by_product = {
        row["product_id"]: row for row in topic_rows if row["topic"] != topics.NO_TOPIC
    }
    assert {
        product: sorted(row["topic_terms"].split(", "))
        for product, row in topic_by_product.items()
    } == complaint_terms
    assert sorted(row["negative_reviews"] for row in topic_rows) == [1, 50, 50]
    assert (
        topic_by_product["mug"]["avg_score"],
        topic_by_product["mug"]["score_drag"],
    ) == (3.0, 2.0)
