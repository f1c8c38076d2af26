"""Tests for approximate aggregates against exact counts on the sample and edge-case snapshots."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from starmere.queries import products, profiles


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def reviews(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/reviews_processed.parquet").to_pylist()


def approx_distinct_count(values: list) -> object:
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir):
    columns = pq.read_table(f"{data_dir}/reviews_raw.parquet").to_pydict()
    expected = [
        (name, len(values) - values.count(None), approx_distinct_count(values))
        for name, values in columns.items()
    ]
    assert profiles.approx_column_cardinality(spark, data_dir).collect() == expected


def test_heavy_keys(spark, data_dir, reviews):
    columns = ("product_id", "user_id")
    exact_counts = Counter(
        (name, row[name])
        for row in reviews
        for name in columns
        if row[name] is not None
    )
    approx_counts = {
        row[:2]: row["approx_count"]
        for row in profiles.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(reviews)
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key]
            >= 0.0025 * len(reviews)
            >= abs(estimate - exact_counts[key])
        )


def test_helpfulness_quantiles(spark, data_dir, reviews):
    voted_reviews = [
        row
        for row in reviews
        if row["helpfulness_ratio"] is not None and row["helpfulness_denominator"] > 0
    ]
    voted_reviews = [row for row in voted_reviews if 0 <= row["helpfulness_ratio"] <= 1]
    quantiles = products.approx_helpfulness_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * 2 * 6
    for band, measure, probability, count, value in quantiles:
        values = sorted(
            row[measure] for row in voted_reviews if row["sentiment_band"] == band
        )
        rank_tolerance = 0.005 * count + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - rank_tolerance
            <= probability * count
            <= bisect_right(values, value) + rank_tolerance
        )
