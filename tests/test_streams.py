"""Tests that streaming job results are independent of micro-batch boundaries and epoch replays."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from starmere.queries import streams
from starmere.sources.snapshot import SAMPLE_SALT, Snapshot
from starmere.streaming.curated import DailySentiment, HelpfulnessByBand, YearlyTrends
from starmere.streaming.deliveries import CurrentReviews, QualityMonitor
from starmere.streaming.epoch_table import PAGE_ROWS, EpochTable, make_sum_merge
from starmere.streaming.job import StreamJob, read_feed
from starmere.streaming.landing import LandingStream
from starmere.streaming.signals import (
    CohortEntries,
    ProductScoreAlerts,
    ReviewerSessions,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import inject_failure
from tests.rows import (
    ARRIVAL_TIME,
    SALT,
    format_csv_file,
    make_delivery,
    make_feed_df,
    make_processed_df,
    make_review,
    table,
    write_files,
)

JOBS = {
    "current": (
        lambda lake, processed_df: CurrentReviews(lake, SAMPLE_SALT),
        streams.STREAM_UPSERT_REVIEWS_SQL,
    ),
    "quality": (
        lambda lake, processed_df: QualityMonitor(lake),
        streams.STREAM_QUALITY_MONITOR_SQL,
    ),
    "yearly": (YearlyTrends, streams.STREAM_YEARLY_TRENDS_SQL),
    "helpfulness": (HelpfulnessByBand, streams.STREAM_HELPFULNESS_BY_BAND_SQL),
    "daily": (
        lambda lake, processed_df: DailySentiment(lake),
        streams.STREAM_DAILY_SENTIMENT_SQL,
    ),
    "cohort": (
        lambda lake, processed_df: CohortEntries(lake, processed_df, SAMPLE_SALT),
        streams.STREAM_COHORT_ENTRIES_SQL,
    ),
    "sessions": (
        lambda lake, processed_df: ReviewerSessions(lake, SAMPLE_SALT),
        streams.STREAM_REVIEWER_SESSIONS_SQL,
    ),
    "alerts": (ProductScoreAlerts, streams.STREAM_PRODUCT_SCORE_ALERTS_SQL),
}


def catch_up(job: StreamJob, incoming_df: DataFrame | None = None) -> None:
    input_dir = f"{job.folder}/inbox"
    if incoming_df is not None:
        incoming_df.write.mode("append").parquet(input_dir)
    job.catch_up(read_feed(job.spark, input_dir), state_partitions=2)


def deliver(job: StreamJob, *deliveries: dict) -> None:
    catch_up(job, make_feed_df(job.spark, *deliveries))


@pytest.mark.parametrize(("make_job", "statement"), JOBS.values(), ids=JOBS)
def test_epoch_replay_is_idempotent_after_failure_between_write_and_commit(
    spark, lake, odd_dir, make_job, statement
):
    snapshot = Snapshot(spark, odd_dir)
    job = make_job(lake, snapshot.processed)
    catch_up(job, snapshot.feed.filter("feed_id < 500"))
    with inject_failure(job, "apply", after=True):
        catch_up(job, snapshot.feed.filter("feed_id >= 500"))

    restarted_job = make_job(lake, snapshot.processed)
    catch_up(restarted_job)
    assert not restarted_job.result().isEmpty()
    assert_matches_sql(restarted_job.result(), statement, odd_dir)


def test_processing_backlog_one_file_per_trigger_matches_sql(spark, lake, odd_dir):
    job = QualityMonitor(lake)
    input_dir = f"{lake.root}/inbox"
    Snapshot(spark, odd_dir).feed.repartition(4).write.parquet(input_dir)
    (query,) = job.start(
        read_feed(spark, input_dir, files_per_trigger=1), state_partitions=2
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress["numInputRows"] > 0 for progress in query.recentProgress) == 4
    assert_matches_sql(job.result(), streams.STREAM_QUALITY_MONITOR_SQL, odd_dir)


def test_stale_or_invalid_rows_do_not_overwrite_current_version(spark, lake):
    job = CurrentReviews(lake, SALT)
    deliver(job, make_delivery(5, 1, summary=None))
    deliver(job, make_delivery(4, 1), make_delivery(6, 1, score=None))
    assert_same_rows(
        job.result().select("feed_id", "summary", "delivery_count"), [(5, None, 2)]
    )
    quarantined_df = spark.read.parquet(lake.quarantine(job.name))
    assert_same_rows(
        quarantined_df.select("feed_id", "rule"), [(6, "schema_violation")]
    )


def test_row_is_late_only_when_allowed_lateness_is_exceeded(spark, lake):
    job = DailySentiment(lake)
    cutoff = ARRIVAL_TIME + timedelta(days=2)
    deliver(
        job,
        make_delivery(1, 1, arrived_at=cutoff),
        make_delivery(2, 2, arrived_at=cutoff + timedelta(microseconds=1)),
    )
    assert_same_rows(job.result().select("review_count"), [(1,)])
    assert_same_rows(
        spark.read.parquet(lake.quarantine("late_reviews")).select("id"), [(2,)]
    )


def test_late_review_merges_two_sessions(lake):
    job = ReviewerSessions(lake, SALT)
    deliver(
        job,
        *(
            make_delivery(timestamp, timestamp, review_time=timestamp)
            for timestamp in (0, 3600, 5401)
        ),
    )
    assert job.result().count() == 3
    deliver(
        job,
        make_delivery(9000, 9000, review_time=1800),
        make_delivery(9001, 0, review_time=0),
    )
    assert_same_rows(job.result().drop("user_id"), [(0, 3600, 3), (5401, 5401, 1)])


def test_later_reviews_retract_alert(spark, lake):
    job = ProductScoreAlerts(lake, make_processed_df(spark, make_review(100)))
    deliver(job, *(make_delivery(i, i, score=4) for i in range(5)))
    assert_same_rows(job.result().drop("window_start"), [("tea", 5, 4.0, 5.0)] * 3)
    deliver(job, make_delivery(5, 5))
    assert job.result().isEmpty()


def test_landing_files_are_validated_independently_and_loaded_once(
    spark, lake, tmp_path
):
    invalid_csv = format_csv_file(
        make_review(1, score=1), make_review(None), make_review(None)
    )
    files = {
        "a.csv": invalid_csv,
        "b/c.csv": format_csv_file(make_review(1), make_review(None)),
        "d.csv": "Id\n5\n",
        "e.csv": "",
    }
    job = LandingStream(lake, write_files(tmp_path / "landing", files), SALT)
    with inject_failure(job, "apply", after=True):
        job.catch_up(job.source())
    write_files(
        tmp_path / "landing",
        {"0.csv": format_csv_file(make_review(1, score=2), make_review(2))},
    )
    job.catch_up(job.source())

    assert_same_rows(
        job.result(), make_processed_df(spark, make_review(1), make_review(2))
    )
    assert spark.read.parquet(lake.quarantine("landing_stream")).count() == 3
    assert_same_rows(
        job.file_log.read().select("file_path", "outcome"),
        [
            ("a.csv", "too_many_rows_lost"),
            ("b/c.csv", "accepted"),
            ("d.csv", "bad_header"),
            ("e.csv", "bad_header"),
            ("0.csv", "accepted"),
        ],
    )


def test_final_batch_with_only_hidden_files_is_loaded(spark, lake, tmp_path):
    job = LandingStream(
        lake,
        write_files(
            tmp_path / "landing", {"_src=web/a.csv": format_csv_file(make_review(1))}
        ),
        SALT,
    )
    job.catch_up(job.source())
    write_files(
        tmp_path / "landing",
        {
            "_late/b.csv": format_csv_file(make_review(2)),
            ".x/c.csv": format_csv_file(make_review(3)),
            "_OK": "x",
        },
    )
    job.catch_up(job.source())
    assert_same_rows(
        job.result(),
        make_processed_df(spark, make_review(1), make_review(2), make_review(3)),
    )
    file_log_df = job.file_log.read().select("verdict", "raw_rows")
    assert_same_rows(file_log_df, [*[("ok", 1)] * 3, ("not_opened", 0)])


@pytest.mark.parametrize("key", ["id", "sha2(string(id), 256)"])
def test_batch_lookup_scan_stays_bounded_as_history_grows(
    spark, tmp_path, set_setting, key
):
    set_setting("spark.sql.adaptive.enabled", "false")
    batch_df = spark.range(0, 50_000, 10_000).selectExpr(f"{key} AS key")
    for history_size in (50_000, 500_000):
        history_table = EpochTable(
            spark,
            str(tmp_path / str(history_size)),
            batch_df.schema.toDDL(),
            sorted_by="key",
        )
        history_table.seed(spark.range(history_size).selectExpr(f"{key} AS key"))
        matched_df = history_table.read(matching=batch_df)
        assert_same_rows(matched_df, batch_df)
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 5 * PAGE_ROWS


def test_epoch_table_reads_compacted_parts_and_ignores_uncommitted_ones(
    spark, tmp_path
):
    totals = EpochTable(
        spark,
        str(tmp_path),
        "key string, total bigint",
        make_sum_merge("key"),
        fan_in=2,
    )
    for epoch in (0, 1, 2, 3, 3, 4, 5, 6):
        totals.commit(epoch, table(spark, [("a", 10**epoch)], totals.columns))
    (tmp_path / "epochs-000000006-000000006/_SUCCESS").unlink()
    assert totals.read().collect() == [("a", 111_111)]
    assert totals.read(before=3).collect() == [("a", 111)]
    assert len(totals.read().inputFiles()) == 2

    for epoch in range(6):
        totals.free_merged_parts(epoch)
    assert totals.read().collect() == [("a", 111_111)]
    assert len(list(tmp_path.iterdir())) == 3
