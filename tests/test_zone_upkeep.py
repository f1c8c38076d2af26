"""Tests for zone maintenance: loads, rollbacks, erasure and compaction, including reruns and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmere.analytics.curated import REVIEWER_COHORT, YEARLY_TRENDS
from starmere.plans import (
    curation,
    erasure,
    feed_loads,
    landing,
    processing,
    withdrawal,
)
from starmere.plans.compaction import compact
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.zone import ProcessedZone, RowCountMismatch
from tests.compare import assert_same_rows
from tests.failures import inject_write_failure, inject_failure
from tests.rows import (
    SALT,
    list_data_files,
    make_delivery,
    epoch,
    make_feed_df,
    hash_account,
    make_processed_df,
    make_raw_df,
    make_review,
    table,
)

OLD = make_review(1, review_time=epoch(2020), user_id="old")
RECENT_REVIEW = make_review(2, review_time=epoch(2023), user_id="bob")
UNDATED_REVIEW = make_review(3, review_time=None, user_id=None)


@pytest.fixture
def zone(spark, lake) -> ProcessedZone:
    lake.processed.replace(make_processed_df(spark, OLD, RECENT_REVIEW, UNDATED_REVIEW))
    return lake.processed


def assert_zone_matches(zone: ProcessedZone, *expected_reviews: dict) -> None:
    """Assert that reading the zone directly as Parquet returns exactly the expected reviews."""
    assert_same_rows(
        zone.spark.read.parquet(zone.path),
        make_processed_df(zone.spark, *expected_reviews),
    )


def list_partition_files(zone: ProcessedZone, year: int) -> set[Path]:
    return list_data_files(f"{zone.path}/review_year={year}")


def test_read_prunes_partitions_to_requested_years(spark, zone):
    reviews_df = zone.read([2023, None, 1999])
    assert_same_rows(
        reviews_df, make_processed_df(spark, RECENT_REVIEW, UNDATED_REVIEW)
    )
    assert not any("2020" in Path(path).parent.name for path in reviews_df.inputFiles())


def test_appending_feed_is_idempotent(spark, lake, zone):
    feed_df = make_feed_df(
        spark,
        make_delivery(1, 4, score=None),
        make_delivery(2, 4, score=2),
        make_delivery(3, 4),
        make_delivery(4, 1),
    )
    assert feed_loads.append_new_reviews(lake, feed_df, SALT).count() == 1
    assert feed_loads.append_new_reviews(lake, feed_df, SALT).count() == 0
    assert_zone_matches(
        zone, OLD, RECENT_REVIEW, UNDATED_REVIEW, make_review(4, score=2)
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine("feed")).select("feed_id"), [(1,)]
    )


def test_upsert_moves_updated_reviews_and_preserves_other_partitions(spark, lake, zone):
    failing_batch = [
        make_delivery(3, 1, batch_id=2),
        make_delivery(4, None, batch_id=2),
        make_delivery(5, None, batch_id=2),
    ]
    feed_df = make_feed_df(
        spark, make_delivery(1, 2, summary=None), make_delivery(2, None), *failing_batch
    )
    unaffected_files = list_partition_files(zone, 2020)
    feed_loads.upsert_reviews(lake, feed_df, SALT)
    assert_zone_matches(zone, OLD, UNDATED_REVIEW, make_review(2, summary=None))
    assert list_partition_files(zone, 2020) == unaffected_files
    quality_report_df = spark.read.parquet(lake.report("batch_gate"))
    assert_same_rows(
        quality_report_df.select("batch_id", "passed"), [(1, True), (2, False)]
    )


def test_upsert_failure_during_partition_overwrite_loses_no_data(spark, lake, zone):
    new_review = make_review(4, review_time=epoch(2023))
    feed_df = make_feed_df(spark, make_delivery(1, 4, review_time=epoch(2023)))
    with inject_failure(ProcessedZone, "_publish"):
        feed_loads.upsert_reviews(lake, feed_df, SALT)
    for path in list_partition_files(zone, 2023):
        path.unlink()
    assert_same_rows(
        zone.read(),
        make_processed_df(spark, OLD, RECENT_REVIEW, UNDATED_REVIEW, new_review),
    )
    feed_loads.upsert_reviews(lake, feed_df, SALT)
    assert_zone_matches(zone, OLD, RECENT_REVIEW, UNDATED_REVIEW, new_review)


def test_rewrite_aborts_on_row_count_mismatch(zone):
    files_before = list_data_files(zone.path)
    with pytest.raises(RowCountMismatch):
        zone.rewrite([2020, 2023], lambda df: df.filter("id = 1"), expected_rows=2)
    assert list_data_files(zone.path) == files_before


def test_failed_batch_is_quarantined_but_not_published(spark, lake):
    failing_batch = [
        make_delivery(3, 5, batch_id=2),
        make_delivery(4, None, batch_id=2),
        make_delivery(5, None, batch_id=2),
    ]
    feed_loads.publish_gated_batches(
        lake,
        make_feed_df(spark, make_delivery(1, 4), make_delivery(2, 4), *failing_batch),
        SALT,
    )
    assert_same_rows(
        spark.read.parquet(lake.batches).select("batch_id", "id", "user_id"),
        [(1, 4, hash_account("ann"))],
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine("feed")).select("feed_id"), [(4,), (5,)]
    )


def test_erasure_removes_reviewer_from_all_zone_files(spark, lake, zone):
    requests_df = table(
        spark,
        enumerate(["bob", "bob", "OLD", None]),
        "request_id bigint, user_id string",
    )
    erasure.erase_reviewers(lake, requests_df, SALT)
    assert_zone_matches(zone, OLD, UNDATED_REVIEW)
    assert_same_rows(
        spark.read.parquet(*map(str, list_data_files(zone.path))).select("id"),
        [(1,), (3,)],
    )
    audit_log_df = spark.read.parquet(lake.report("erasures"))
    assert_same_rows(
        audit_log_df.drop("run_id", "zone"), [(0, 1), (1, 1), (2, 0), (3, 0)]
    )


def test_restarted_erasure_preserves_audit_log(spark, lake, zone):
    requests_df = table(spark, [(0, "bob")], "request_id bigint, user_id string")
    with inject_failure(ProcessedZone, "_publish", after=True):
        erasure.erase_reviewers(lake, requests_df, SALT)
    erasure.erase_reviewers(lake, requests_df, SALT)
    assert_zone_matches(zone, OLD, UNDATED_REVIEW)
    assert_same_rows(
        spark.read.parquet(lake.report("erasures")).drop("run_id", "zone"), [(0, 1)]
    )


def test_erasure_from_all_zones_recovers_from_failure_and_removes_all_copies(
    spark, lake
):
    reviews_to_erase = [
        make_review(review_id, user_id="bob") for review_id in range(10, 20)
    ]
    raw_df = make_raw_df(
        spark,
        OLD,
        *reviews_to_erase,
        make_review(None, user_id="bob"),
        make_review(None),
    )
    landing.write_raw(lake, raw_df)
    processing.process_reviews(lake, raw_df, SALT)
    curation.curate(lake)
    requests_df = table(spark, [(7, "bob")], "request_id bigint, user_id string")
    with inject_failure(landing, "write_raw"):
        erasure.erase_everywhere(lake, requests_df, SALT)
    for path in list_data_files(lake.raw):
        path.unlink()

    erasure.erase_everywhere(lake, requests_df, SALT)
    assert_same_rows(
        landing.read_typed_raw_zone(lake), make_raw_df(spark, OLD, make_review(None))
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine("reviews")).select("user_id"), [("ann",)]
    )
    audit_log_df = spark.read.parquet(lake.report("erasures")).drop("run_id")
    assert_same_rows(
        audit_log_df,
        [(7, 11, "raw"), (7, 1, "quarantine_reviews"), (7, 10, "processed")],
    )
    for path in list_data_files(lake.root):
        content = (
            path.read_text()
            if path.suffix == ".csv"
            else str(pq.ParquetFile(path).read().to_pylist())
        )
        assert "bob" not in content and hash_account("bob") not in content


def test_rollback_restores_previous_versions_idempotently_and_recovers_from_failure(
    spark, lake, zone
):
    baseline_df = make_processed_df(spark, OLD, RECENT_REVIEW, UNDATED_REVIEW)
    second_batch = [make_delivery(i, i, batch_id=2, score=1) for i in (2, 4, 5, 6)]
    feed_df = make_feed_df(
        spark, make_delivery(1, 4), *second_batch, make_delivery(9, 6, batch_id=3)
    )
    feed_loads.upsert_reviews(lake, feed_df, SALT)
    unaffected_files = list_partition_files(zone, 2020)
    with inject_failure(ProcessedZone, "_publish", after=True):
        withdrawal.roll_back_batch(lake, 2, feed_df, baseline_df, SALT)
    outcomes_df = withdrawal.roll_back_batch(
        lake, 2, feed_df, baseline_df, SALT
    ).filter("id NOT IN (1, 3)")
    expected = [
        (2, "restored", None),
        (4, "restored", 1),
        (5, "removed", None),
        (6, "kept", 9),
    ]
    assert_same_rows(outcomes_df.select("id", "outcome", "source_feed_id"), expected)
    assert_zone_matches(
        zone, OLD, RECENT_REVIEW, UNDATED_REVIEW, make_review(4), make_review(6)
    )

    withdrawal.roll_back_batch(lake, 3, feed_df, baseline_df, SALT)
    assert_zone_matches(zone, OLD, RECENT_REVIEW, UNDATED_REVIEW, make_review(4))
    assert_same_rows(
        curation.read_curated(lake, YEARLY_TRENDS), YEARLY_TRENDS.build(zone.read())
    )
    files_after_rollback = list_data_files(zone.path)
    for batch_id in (2, 99):
        withdrawal.roll_back_batch(lake, batch_id, feed_df, baseline_df, SALT)
    assert unaffected_files < list_data_files(zone.path) == files_after_rollback


def test_cohort_refresh_matches_full_rebuild_and_is_idempotent(spark, lake):
    user_ids = ["leaves"] * 10 + ["enters"] * 9 + ["stays"] * 10
    reviews = [
        make_review(review_id, user_id=user_id, score=review_id % 5)
        for review_id, user_id in enumerate(user_ids)
    ]
    processed_df = make_processed_df(spark, *reviews)
    feed_df = make_feed_df(spark, make_delivery(1, 0, user_id="enters"))
    rebuilt_df = REVIEWER_COHORT.build(
        make_processed_df(spark, make_review(0, user_id="enters"), *reviews[1:])
    )
    curation.publish(lake, REVIEWER_COHORT, REVIEWER_COHORT.build(processed_df))
    with inject_write_failure():
        curation.refresh_cohort(lake, processed_df, feed_df, SALT)
    for _ in range(2):
        report_df = curation.refresh_cohort(lake, processed_df, feed_df, SALT).select(
            "user_id", "membership"
        )
        assert_same_rows(
            report_df,
            zip(
                map(hash_account, ["leaves", "enters", "stays"]),
                ["left", "entered", "stayed"],
            ),
        )
        assert_same_rows(curation.read_curated(lake, REVIEWER_COHORT), rebuilt_df)


def test_compaction_balances_files_and_skips_already_compact_partitions(
    spark, lake, zone
):
    new_reviews = [make_review(review_id) for review_id in range(10, 610)]
    make_processed_df(spark, *new_reviews).repartition(12).write.mode(
        "append"
    ).partitionBy("review_year").parquet(zone.path)
    unaffected_files = list_partition_files(zone, 2020)
    partition_bytes = sum(
        path.stat().st_size for path in list_partition_files(zone, 2024)
    )
    report_df = compact(lake, partition_bytes // 3 + 1).select(
        "review_year", "review_count", "files_before", "files_after"
    )
    assert_same_rows(
        report_df,
        [(2024, 600, 12, 3), (2020, 1, 1, 1), (2023, 1, 1, 1), (None, 1, 1, 1)],
    )
    assert all(
        150 < spark.read.parquet(str(path)).count() < 250
        for path in list_partition_files(zone, 2024)
    )
    assert list_partition_files(zone, 2020) == unaffected_files
    assert_zone_matches(zone, OLD, RECENT_REVIEW, UNDATED_REVIEW, *new_reviews)


def test_scratch_tables_are_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    with ScratchDirectory(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert list_data_files(checkpoint_dir) > files_before
    assert list_data_files(checkpoint_dir) == files_before
