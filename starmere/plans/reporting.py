"""Write processed-zone and landing-folder reports as Parquet to the lake's reports folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starmere.analytics import (
    deliveries,
    helpfulness,
    integrity,
    networks,
    products,
    reviewers,
    trends,
)
from starmere.lake import Lake
from starmere.models import bots, ratings, segments, sentiment, topics
from starmere.models.helpfulness import predict_ratios
from starmere.operators.privacy import compute_k_anonymity
from starmere.sources.csv_passages import read_chunks
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently, read_table, write_table

Report = Callable[[DataFrame], DataFrame]

ZONE_REPORTS: dict[str, Report] = {
    "check_processed_zone": integrity.count_zone_violations,
    "reidentification_risk": compute_k_anonymity,
    "yearly_distinct_reviewers": trends.yearly_distinct_reviewers,
    "monthly_review_trends": trends.monthly_trends,
    "sentiment_year_cube": trends.sentiment_year_cube,
    "reviewer_retention": trends.reviewer_retention,
    "product_scorecard": products.build_product_scorecard,
    "top_products_per_year": products.get_top_products_per_year,
    "product_score_at_review_time": products.compute_score_at_review_time,
    "negative_review_spikes": products.detect_negative_spikes,
    "helpfulness_normalised_by_band": helpfulness.normalise_by_band,
    "helpfulness_weighted_scores": helpfulness.compute_weighted_scores,
    "most_helpful_reviews": helpfulness.get_most_helpful_reviews,
    "top_reviewers": reviewers.get_top_reviewers,
    "heavy_vs_casual_reviewers": reviewers.summarise_activity_tiers,
    "outlier_reviewers": reviewers.find_outlier_reviewers,
    "reviewer_vs_product_peers": reviewers.compare_to_product_peers,
    "co_reviewed_products": networks.co_reviewed_products,
    "coordinated_reviewer_pairs": networks.find_coordinated_pairs,
    "reviewer_rings": networks.reviewer_rings,
    "cross_posted_reviews": networks.find_cross_posts,
    "product_variant_groups": networks.group_product_variants,
    "debiased_product_scores": ratings.compute_debiased_scores,
    "reviewer_trust_scores": ratings.compute_trust_scores,
    "predict_review_scores": ratings.predict_scores,
    "predict_sentiment_band": sentiment.predict_bands,
    "predict_helpfulness": predict_ratios,
    "reviewer_segments": segments.segment_reviewers,
    "detect_bot_reviewers": bots.score_accounts,
    "negative_review_topics": topics.negative_topics,
}

DELIVERY_REPORTS: dict[str, Report] = {
    "csv_header_check": deliveries.build_header_report,
    "infer_csv_schema": deliveries.infer_column_types,
    "csv_cast_failures": deliveries.find_cast_failures,
    "landing_row_count_check": deliveries.count_records_per_file,
}


def report_on_zone(lake: Lake, name: str) -> DataFrame:
    """Rebuild one of the `ZONE_REPORTS`, and return it as read back from storage."""
    report_df = ZONE_REPORTS[name](lake.processed.existing().read())
    _write_report(lake, name, report_df)
    return read_table(lake.spark, lake.report(name), report_df.schema)


def inspect_deliveries(lake: Lake, folder: str) -> None:
    """Rebuild all `DELIVERY_REPORTS` from a single read of the CSV files under `folder`, without ingesting them."""
    with ScratchDirectory(lake.spark) as scratch:
        chunks_df = scratch.keep(read_chunks(lake.spark, folder, scratch))
        write_jobs = [
            partial(_write_report, lake, name, build(chunks_df))
            for name, build in DELIVERY_REPORTS.items()
        ]
        run_concurrently(lake.spark, *write_jobs)


def _write_report(lake: Lake, name: str, rows: DataFrame) -> None:
    lake.audit.record(name, write_table(rows, lake.report(name)))
