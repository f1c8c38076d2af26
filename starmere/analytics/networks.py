"""Graph analysis of products and accounts: shared reviewers, cross-posts and coordinated scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import filled
from starmere.functions.hashing import text_digest
from starmere.functions.reviews import has_text
from starmere.operators.components import connected_components
from starmere.operators.overlap import find_overlapping_pairs
from starmere.operators.skew import find_hot_keys, salted_join
from starmere.storage.scratch import ScratchDirectory


def co_reviewed_products(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find product pairs with at least `min_shared` common reviewers, with their Jaccard similarity as `overlap`."""
    pairs, metrics = ScratchDirectory(reviews.sparkSession).keep_measured(
        find_overlapping_pairs(reviews, "product_id", "user_id", min_shared).toDF(
            "product_a", "product_b", "shared"
        )
    )
    reviewer_counts = (
        reviews.filter(filled("product_id", "user_id"))
        .groupBy("product_id")
        .agg(F.count_distinct("user_id"))
    )
    with_counts = pairs
    for side in "ab":
        side_counts = reviewer_counts.toDF(f"product_{side}", f"reviewers_{side}")
        with_counts = find_hot_keys(pairs, [f"product_{side}"], metrics["rows"]).join(
            with_counts, side_counts
        )
    shared = F.col("shared")
    jaccard = shared / (F.col("reviewers_a") + F.col("reviewers_b") - shared)
    return with_counts.select(
        "product_a",
        "product_b",
        shared.alias("shared_reviewers"),
        jaccard.alias("overlap"),
    )


def find_coordinated_pairs(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Find account pairs that gave at least `min_products` products the same score on the same day."""
    return find_overlapping_pairs(
        reviews, "user_id", "product_id", min_products, ["review_date", "score"]
    ).select(
        F.col("owner_a").alias("user_a"),
        F.col("owner_b").alias("user_b"),
        F.col("shared").alias("shared_products"),
        F.col("first_occasion.review_date").alias("first_date"),
        F.col("last_occasion.review_date").alias("last_date"),
    )


def reviewer_rings(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Group accounts into rings, defined as connected components in the graph of coordinated pairs."""
    edges, metrics = ScratchDirectory(reviews.sparkSession).keep_measured(
        find_coordinated_pairs(reviews, min_products).select("user_a", "user_b")
    )
    members = connected_components(edges, "user_a", "user_b").toDF("user_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    degrees = (
        edges.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("link_count"))
    )
    return (
        salted_join(members, ring_sizes, ["ring_id"], row_count=2 * metrics["rows"])
        .join(degrees, "user_id")
        .select("user_id", "ring_id", "ring_size", "link_count")
    )


def find_cross_posts(reviews: DataFrame) -> DataFrame:
    """Find review texts that a reviewer posted for multiple products on the same day."""
    return (
        _filter_cross_post_candidates(reviews)
        .groupBy("user_id", "review_date", text_digest(F.col("review_text")))
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("review_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
        .filter(F.col("product_count") > 1)
        .select("first_id", "user_id", "review_date", "review_count", "product_count")
    )


def group_product_variants(reviews: DataFrame) -> DataFrame:
    """Group products that are linked by cross-posted texts, directly or transitively.

    Each product in a cross-post is linked to that post's smallest product id, which needs only one edge
    per product rather than one per pair.
    """
    post_key = text_digest(
        F.concat_ws(":", "review_date", F.length("user_id"), "user_id", "review_text")
    )
    with ScratchDirectory(reviews.sparkSession) as scratch:
        posts, metrics = scratch.keep_measured(
            _filter_cross_post_candidates(reviews).select(
                post_key.alias("posting"), "product_id"
            )
        )
        anchors = (
            posts.groupBy("posting")
            .agg(F.min("product_id").alias("anchor"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        edges = salted_join(posts, anchors, ["posting"], row_count=metrics["rows"])
        components = connected_components(edges, "product_id", "anchor").toDF(
            "product_id", "group_id"
        )

    members, metrics = ScratchDirectory(reviews.sparkSession).keep_measured(
        reviews.filter(filled("product_id"))
        .groupBy("product_id")
        .count()
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("count").alias("group_reviews")
    )
    with_stats = salted_join(
        members, group_stats, ["group_id"], row_count=metrics["rows"]
    )
    return with_stats.select("product_id", "group_id", "group_size", "group_reviews")


def _filter_cross_post_candidates(reviews: DataFrame) -> DataFrame:
    """Keep reviews that have all the fields required for cross-post detection."""
    return reviews.filter(filled("user_id", "product_id", "review_date") & has_text())
