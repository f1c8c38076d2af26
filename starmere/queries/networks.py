"""Graph queries over product and reviewer relationships."""

from pyspark.sql import DataFrame, SparkSession

from starmere.analytics import networks
from starmere.sources.snapshot import Snapshot

_IS_COMPLETE_REVIEW = "user_id IS NOT NULL AND product_id IS NOT NULL AND review_date IS NOT NULL AND trim(review_text, ' ') <> ''"


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least three reviewers in common."""
    return networks.co_reviewed_products(Snapshot(spark, data_dir).processed)


CO_REVIEWED_PRODUCTS_SQL = """
    WITH audience AS (
        SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS reviewers
        FROM reviews_processed WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id, product_id)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_reviewers,
        count(*) / (a.reviewers + b.reviewers - count(*)) AS overlap
    FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.reviewers, b.reviewers HAVING count(*) >= 3"""


def coordinated_reviewer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewer pairs with matching scores and review dates on at least three products."""
    return networks.find_coordinated_pairs(Snapshot(spark, data_dir).processed)


COORDINATED_REVIEWER_PAIRS_SQL = """
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT product_id) AS shared_products,
        min(review_date) AS first_date, max(review_date) AS last_date
    FROM reviews_processed a JOIN reviews_processed b USING (product_id, review_date, score)
    WHERE a.user_id < b.user_id GROUP BY user_a, user_b HAVING shared_products >= 3"""


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reviewers into rings, the connected components of the graph of coordinated pairs."""
    return networks.reviewer_rings(Snapshot(spark, data_dir).processed)


REVIEWER_RINGS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS partner
        FROM ({COORDINATED_REVIEWER_PAIRS_SQL})),
    reach AS (
        SELECT user_id, user_id AS reached FROM links
        UNION SELECT reach.user_id, partner FROM reach JOIN links ON links.user_id = reached)
    SELECT * FROM (SELECT user_id, min(reached) AS ring_id, count(*) AS ring_size FROM reach GROUP BY user_id)
        JOIN (SELECT user_id, count(*) AS link_count FROM links GROUP BY user_id) USING (user_id)"""


def cross_posted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review texts posted to multiple products by the same reviewer on the same day."""
    return networks.find_cross_posts(Snapshot(spark, data_dir).processed)


CROSS_POSTED_REVIEWS_SQL = f"""
    SELECT min(id) AS first_id, user_id, review_date, count(*) AS review_count,
        count(DISTINCT product_id) AS product_count
    FROM reviews_processed WHERE {_IS_COMPLETE_REVIEW} GROUP BY user_id, review_date, review_text HAVING product_count > 1"""


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share cross-posted reviews so that variants can be counted once."""
    return networks.group_product_variants(Snapshot(spark, data_dir).processed)


PRODUCT_VARIANT_GROUPS_SQL = f"""
    WITH RECURSIVE posted AS (FROM reviews_processed WHERE {_IS_COMPLETE_REVIEW}),
    links AS (
        SELECT DISTINCT a.product_id AS origin, b.product_id AS partner
        FROM posted a JOIN posted b USING (user_id, review_date, review_text)),
    products AS (
        SELECT product_id AS reached, count(*) AS reviews FROM reviews_processed
        WHERE product_id IS NOT NULL GROUP BY product_id),
    reach AS (
        SELECT reached AS product_id, reached FROM products
        UNION SELECT product_id, partner FROM reach JOIN links ON origin = reached)
    SELECT product_id, min(reached) AS group_id, count(*) AS group_size, sum(reviews)::BIGINT AS group_reviews
    FROM reach JOIN products USING (reached) GROUP BY product_id"""
