"""Cluster frequent reviewers by activity, positivity and helpfulness."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import filled
from starmere.functions.reviews import MIN_COHORT_REVIEWS, POSITIVE, in_band
from starmere.models.common import SEED
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently

Point = list[float]

_HELPFUL_RATIO = 0.5


def segment_reviewers(
    reviews: DataFrame, segments: int = 4, starts: int = 3
) -> DataFrame:
    """Assign each frequent reviewer a `segment`, numbered from 1 in ascending order of activity.

    The three features are standardised and clustered with k-means, keeping the best of `starts` initialisations.
    """
    features = [F.log("review_count"), F.col("positive_share"), F.col("helpful_share")]
    reviewers, metrics = ScratchDirectory(reviews.sparkSession).keep_measured(
        reviews.filter(filled("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("review_count"),
            (F.count_if(in_band(POSITIVE)) / F.count("*")).alias("positive_share"),
            (
                F.count_if(F.col("helpfulness_ratio") >= _HELPFUL_RATIO) / F.count("*")
            ).alias("helpful_share"),
        )
        .filter(F.col("review_count") >= MIN_COHORT_REVIEWS),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(
            *(F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in features)
        ),
    )
    if not any(metrics["spreads"]):
        return reviewers.withColumn("segment", F.lit(1))

    feature_stats = zip(features, metrics["means"], metrics["spreads"], strict=True)
    point = F.array(
        *(
            (feature - mean) / std if std else F.lit(0.0)
            for feature, mean, std in feature_stats
        )
    )
    points = reviewers.withColumns({"point": point, "features": array_to_vector(point)})
    fit_jobs = [
        partial(KMeans(k=segments, seed=SEED + n).fit, points) for n in range(starts)
    ]
    best_model = min(
        run_concurrently(reviews.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = _fill_empty_segments(
        points,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        segments,
    )
    return points.select(
        *reviewers.columns,
        (_nearest_centroid(sorted(centroids))["index"] + 1).alias("segment")
    )


def _fill_empty_segments(
    points: DataFrame, centroids: list[Point], segments: int
) -> list[Point]:
    """Reseed each empty cluster left by k-means with the point farthest from its nearest centroid."""
    while True:
        assignments = points.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        )
        used_indices, (max_distance, farthest_point) = assignments.agg(
            F.collect_set("nearest.index"), F.max(F.struct("nearest.distance", "point"))
        ).first()
        centroids = [centroids[index] for index in sorted(used_indices)]
        if len(centroids) == segments or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared `distance` from the `point` column to its nearest centroid, and its `index`."""

    def sq_distance(centroid: Point) -> Column:
        return sum(
            F.pow(F.col("point")[axis] - value, 2)
            for axis, value in enumerate(centroid)
        )

    candidates = [
        F.struct(sq_distance(c).alias("distance"), F.lit(i).alias("index"))
        for i, c in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))
