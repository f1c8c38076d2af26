"""Boundary-condition tests for reports, using hand-written rows."""

from datetime import date, timedelta

from starmere.analytics import feed, products, reviewers
from tests.compare import assert_same_rows
from tests.rows import (
    ARRIVAL_TIME,
    SALT,
    make_delivery,
    epoch,
    make_feed_df,
    hash_account,
    make_processed_df,
    make_raw_df,
    make_review,
)


def test_burst_window_includes_3599_seconds_but_not_3600(spark):
    times_by_user = {"inside": [0, 1, 1, 2, 3599, 3600], "outside": [0, 1, 1, 2, 3600]}
    rows = [
        make_review(n, user_id=user_id, review_time=time)
        for user_id, times in times_by_user.items()
        for n, time in enumerate(times)
    ]
    ignored_rows = [
        make_review(0, user_id="outside", review_time=3),
        make_review(9, user_id="outside", review_time=4, score=None),
    ]
    assert_same_rows(
        reviewers.detect_posting_bursts(make_raw_df(spark, *rows, *ignored_rows), SALT),
        [(hash_account("inside"), 6, 5, 0)],
    )


def test_spike_requires_five_reviews_in_iso_week_and_twice_baseline_negative_share(
    spark,
):
    monday, sunday, next_monday = (epoch(2024, 6, day) for day in (3, 9, 10))
    spike = [(monday, 1)] * 4 + [(sunday, 2)]
    ratings_by_product = {
        "exactly twice": [*spike, (next_monday, 1), (next_monday, 3)],
        "under twice": [*spike, (monday, 5), (next_monday, 1), (next_monday, 3)],
        "four": [*spike[1:], (next_monday, 1), *[(next_monday, 5)] * 9],
        "no other week": spike,
    }
    rows = [
        (product, time, score)
        for product, ratings in ratings_by_product.items()
        for time, score in ratings
    ]
    reviews = [
        make_review(n, product_id=row[0], review_time=row[1], score=row[2])
        for n, row in enumerate(rows)
    ]
    spikes_df = products.detect_negative_spikes(make_processed_df(spark, *reviews))
    assert_same_rows(spikes_df, [("exactly twice", date(2024, 6, 3), 5, 5, 0.5)])


def test_drift_counts_null_as_an_id_and_compares_shares_of_scored_rows(spark):
    scores = [(1, 5), (1, 6), (None, 0), (None, 5), (2, None)]
    rows = [
        make_delivery(n, review_id, score=score)
        for n, (review_id, score) in enumerate(scores)
    ]
    feed_df = make_feed_df(spark, *rows, make_delivery(9, 3, batch_id=2, score=None))
    drift_df = feed.profile_drift(
        feed_df, make_processed_df(spark, make_review(1), make_review(2, score=1))
    )
    assert_same_rows(drift_df, [(1, 5, 2, 4, 2, 4.0, 0.5), (2, 1, 0, 0, 0, None, None)])


def test_change_report_compares_to_last_valid_version_by_day_and_year(spark):
    feed_df = make_feed_df(
        spark,
        make_delivery(1, 1, review_time=epoch(2024) + 86_399, profile_name="Other"),
        make_delivery(2, 1, review_time=epoch(2024) + 86_400),
        make_delivery(3, 2),
        make_delivery(4, 2, score=None),
        make_delivery(5, 2, batch_id=2),
        make_delivery(6, 2, batch_id=2, review_time=None),
        make_delivery(7, 2, batch_id=2, review_time=None, summary="good"),
    )
    changes_df = feed.build_change_report(
        feed_df, make_processed_df(spark, make_review(1)), SALT
    )
    assert_same_rows(changes_df, [(1, 1, 1, 1, 1, 0), (2, 0, 0, 1, 2, 1)])


def test_version_history_ignores_redeliveries_but_records_reverted_values(spark):
    next_day = ARRIVAL_TIME + timedelta(days=1)
    feed_df = make_feed_df(
        spark,
        make_delivery(1, 1),
        make_delivery(2, 1, product_id="other"),
        make_delivery(3, 1, score=None),
        make_delivery(4, 1, arrived_at=next_day, helpfulness_numerator=None),
        make_delivery(5, 1, arrived_at=next_day),
    )
    expected = [
        (1, 1, 5, 1, 2, ARRIVAL_TIME, next_day),
        (2, 4, 5, None, 2, next_day, next_day),
        (3, 5, 5, 1, 2, next_day, None),
    ]
    assert_same_rows(feed.build_version_history(feed_df).drop("id"), expected)


def test_quarantined_row_is_resolved_by_next_valid_row_with_delay_in_whole_seconds(
    spark,
):
    feed_df = make_feed_df(
        spark,
        make_delivery(1, None),
        make_delivery(
            2, 1, score=None, arrived_at=ARRIVAL_TIME + timedelta(seconds=0.9)
        ),
        make_delivery(3, 1, arrived_at=ARRIVAL_TIME + timedelta(seconds=1.1)),
        make_delivery(4, 1),
        *(
            make_delivery(4 + review_id, review_id, score=None)
            for review_id in (1, 2, 3)
        ),
    )
    assert_same_rows(
        feed.build_quarantine_resolution_report(
            feed_df, make_processed_df(spark, make_review(2))
        ).drop("batch_id", "id"),
        [
            (1, "no_id", None, None),
            (2, "resolved", 3, 1),
            (5, "older_version_kept", None, None),
            (6, "older_version_kept", None, None),
            (7, "missing", None, None),
        ],
    )
