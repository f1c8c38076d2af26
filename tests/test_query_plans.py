"""Tests for the physical plan properties that determine whether a report scales."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from starmere.analytics import curated, helpfulness, products, reviewers
from starmere.operators.dedup import (
    get_latest_reviews_with_sparse_duplicates,
    get_latest_reviews,
    filter_new_rows,
)
from starmere.sources.snapshot import Snapshot
from starmere.storage.scratch import ScratchDirectory


@pytest.fixture
def snapshot(spark, sample_dir) -> Snapshot:
    return Snapshot(spark, sample_dir)


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture) -> Callable[[DataFrame], str]:
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_curated_table_pushes_down_filter_prunes_columns_and_shuffles_once(
    snapshot, plan_of
):
    plan = plan_of(curated.helpfulness_by_band(snapshot.processed))
    assert "PushedFilters: [IsNotNull(helpfulness_ratio)]" in plan
    assert (
        "ReadSchema: struct<score:int,helpfulness_ratio:double,sentiment_band:string>"
        in plan
    )
    assert plan.count("hashpartitioning") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(snapshot, plan_of):
    plan = plan_of(get_latest_reviews(snapshot.raw))
    assert "partial_max" in plan and plan.count("hashpartitioning") == 1


def test_rows_with_unique_ids_skip_aggregation(spark, snapshot, plan_of):
    with ScratchDirectory(spark) as scratch:
        plan = plan_of(get_latest_reviews_with_sparse_duplicates(snapshot.raw, scratch))
    assert re.search(
        r"Union.*Exchange.*BroadcastHashJoin LeftSemi.*BroadcastHashJoin LeftAnti",
        plan,
        re.DOTALL,
    )
    assert plan.count("hashpartitioning") == 1


def test_existing_id_lookup_pushes_down_id_range_without_shuffle(
    spark, snapshot, plan_of
):
    with ScratchDirectory(spark) as scratch:
        plan = plan_of(
            filter_new_rows(spark.range(10, 20), snapshot.processed, scratch)
        )
    assert (
        "GreaterThanOrEqual(id,10), LessThanOrEqual(id,19)" in plan
        and "hashpartitioning" not in plan
    )


def test_top_n_applies_partial_window_limit_before_shuffle(snapshot, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(helpfulness.get_most_helpful_reviews(snapshot.processed)),
    )


@pytest.mark.parametrize(
    "report",
    [
        curated.yearly_trends,
        curated.build_reviewer_cohort,
        helpfulness.normalise_by_band,
        helpfulness.compute_weighted_scores,
        products.detect_negative_spikes,
        products.compute_score_at_review_time,
        products.build_product_scorecard,
        products.get_top_products_per_year,
        reviewers.summarise_activity_tiers,
        reviewers.compare_to_product_peers,
        reviewers.get_top_reviewers,
        reviewers.find_outlier_reviewers,
    ],
)
def test_reports_avoid_review_text_python_udfs_and_non_equi_joins(
    snapshot, plan_of, report
):
    assert not re.search(
        "review_text|Python|Cartesian|NestedLoop", plan_of(report(snapshot.processed))
    )
