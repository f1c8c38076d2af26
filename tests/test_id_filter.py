"""Tests for splitting rows with a Bloom filter on IDs."""

import pytest

from starmere import settings
from starmere.operators.id_filter import split_by_bloom_filter
from starmere.plans.feed_loads import replace_reviews
from tests.compare import assert_same_rows
from tests.rows import make_processed_df, make_review, table


def test_split_preserves_rows_with_no_false_negatives_and_few_false_positives(spark):
    target_ids = [-(2**63), 2**63 - 1, *range(0, 10_000, 10)]
    input_df = table(spark, zip([None, None, *target_ids, *range(10_000)]), "id bigint")
    ids_df = table(spark, zip(target_ids), "id bigint")
    candidates_df, unmatched_df = split_by_bloom_filter(
        input_df, ids_df, len(target_ids)
    )
    assert_same_rows(candidates_df.union(unmatched_df), input_df)
    assert unmatched_df.join(ids_df, "id").isEmpty()
    assert candidates_df.join(ids_df, "id", "left_anti").count() < 90


@pytest.mark.parametrize("leaving", [0, 200])
def test_replace_reviews_is_exact_with_empty_or_saturated_filter(
    spark, set_setting, leaving
):
    set_setting(settings.BROADCAST_BYTES.key, 0)
    stored_reviews = [
        *map(make_review, range(300)),
        make_review(299),
        make_review(None),
    ]
    removed_ids_df = table(spark, zip(range(leaving)), "id int")
    new_review = make_review(400)
    result_df = replace_reviews(
        make_processed_df(spark, *stored_reviews),
        removed_ids_df,
        leaving,
        make_processed_df(spark, new_review),
    )
    assert_same_rows(
        result_df, make_processed_df(spark, *stored_reviews[leaving:], new_review)
    )
