"""Extract topics from negative reviews and measure their impact on each product's yearly mean score."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.analytics.curated import aggregate_score_totals
from starmere.functions.reviews import NEGATIVE, in_band
from starmere.models.common import SEED, with_words
from starmere.operators.ranking import top_n_per_group
from starmere.operators.skew import lookup_join
from starmere.settings import get_shuffle_partitions
from starmere.storage.scratch import ScratchDirectory

# Topic assigned to negative reviews that contain no complaint terms.
NO_TOPIC = 0

# Thresholds for a complaint term: minimum document frequency in negative reviews, and minimum lift over other reviews.
_FEWEST_REVIEWS, _LEAST_LIFT = 3, 1.5

_WORD_BUCKETS = 1 << 16
_PASSES = 15
_REVIEW_COLUMNS = ("id", "review_year", "product_id", "score")


def negative_topics(reviews: DataFrame, topics: int = 8, terms: int = 6) -> DataFrame:
    """Summarise negative reviews, returning one row per year, product and topic.

    Topics are clusters of reviews with similar complaint terms (spherical k-means: Dhillon and Modha, 2001).
    Each iteration reads all negative reviews and all their complaint terms, hashed to fixed-size vectors.
    `topic_terms` lists the topic's most representative terms; no term is shared between topics. `score_drag` is how
    much higher the product's mean score for the year would be without these reviews, or null if there are no others.
    """
    spark = reviews.sparkSession
    scratch = ScratchDirectory(spark)
    review_count, negative_count = reviews.agg(
        F.count("*"), F.count_if(in_band(NEGATIVE))
    ).first()
    review_words = with_words(reviews, review_count).select(
        *_REVIEW_COLUMNS,
        "sentiment_band",
        F.explode_outer(F.array_distinct("words")).alias("word")
    )
    vocabulary = _select_negative_terms(
        review_words, negative_count, review_count - negative_count
    )
    negative_df, metrics = scratch.keep_measured(
        lookup_join(
            review_words.filter(in_band(NEGATIVE)),
            vocabulary,
            ["word"],
            "left",
            scratch=scratch,
        )
        .groupBy(*_REVIEW_COLUMNS)
        .agg(
            F.collect_list(F.when(F.col("is_complaint"), F.col("word"))).alias(
                "complaints"
            )
        )
        .repartition(get_shuffle_partitions(spark), *_REVIEW_COLUMNS)
        .sortWithinPartitions("id"),
        complaining=F.count_if(F.size("complaints") > 0),
    )
    assignments = negative_df.filter(F.size("complaints") == 0).withColumn(
        "topic", F.lit(NO_TOPIC)
    )
    if metrics["complaining"]:
        assignments = assignments.unionByName(
            _cluster_reviews(negative_df.filter(F.size("complaints") > 0), topics)
        )
    labels = _get_top_terms_per_topic(assignments, terms)

    key = F.struct("review_year", "product_id").alias("cell")
    by_topic = aggregate_score_totals(assignments, key, "topic").toDF(
        "cell", "topic", "negative_reviews", "negative_sum"
    )
    count = F.col("review_count")
    total = F.col("score_sum")
    mean_excluding_topic = F.try_divide(
        total - F.col("negative_sum"), count - F.col("negative_reviews")
    )
    return by_topic.join(aggregate_score_totals(reviews, key), "cell").select(
        "cell.*",
        "topic",
        F.get(
            F.lit([", ".join(labels.get(topic, [])) for topic in range(topics + 1)]),
            "topic",
        ).alias("topic_terms"),
        "negative_reviews",
        "review_count",
        (total / count).alias("avg_score"),
        (mean_excluding_topic - total / count).alias("score_drag"),
    )


def _select_negative_terms(
    review_words: DataFrame, negative_count: int, other_count: int
) -> DataFrame:
    """Return the complaint terms: words that are overrepresented in negative reviews.

    Without this filter, the topics would describe the products rather than the complaints about them.
    """
    is_negative = in_band(NEGATIVE)
    return (
        review_words.groupBy("word")
        .agg(
            F.count_if(is_negative).alias("negative"),
            F.count_if(~is_negative).alias("others"),
        )
        .filter(F.col("negative") >= _FEWEST_REVIEWS)
        .filter(
            F.col("negative") * float(other_count)
            >= F.col("others") * (_LEAST_LIFT * negative_count)
        )
        .filter(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .select("word", F.lit(True).alias("is_complaint"))
    )


def _cluster_reviews(complaints_df: DataFrame, topics: int) -> DataFrame:
    """Cluster reviews by their complaint terms and add a 1-based `topic` column."""
    hashing_tf = HashingTF(
        numFeatures=_WORD_BUCKETS,
        binary=True,
        inputCol="complaints",
        outputCol="features",
    )
    vectors = hashing_tf.transform(complaints_df)
    model = KMeans(k=topics, distanceMeasure="cosine", maxIter=_PASSES, seed=SEED).fit(
        vectors
    )
    return model.transform(vectors).select(
        *complaints_df.columns, (F.col("prediction") + 1).alias("topic")
    )


def _get_top_terms_per_topic(
    assignments: DataFrame, terms: int
) -> dict[int, list[str]]:
    """Return the top-ranked terms for each topic.

    Each term is assigned to the topic where it occurs most, and ranked by that count times its share of the
    term's total count.
    """
    scores = (
        assignments.select("topic", F.explode("complaints").alias("word"))
        .groupBy("word", "topic")
        .count()
        .groupBy("word")
        .agg(
            F.max(F.struct("count", "topic"))["topic"].alias("topic"),
            (F.pow(F.max("count"), 2) / F.sum("count")).alias("weight"),
        )
    )
    labels = {}
    for row in (
        top_n_per_group(scores, ["topic"], [F.desc("weight"), "word"], terms, "place")
        .orderBy("place")
        .collect()
    ):
        labels.setdefault(row["topic"], []).append(row["word"])
    return labels
