"""Tests that upserts and batch rollbacks shuffle only the affected reviews, not the whole zone."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere import settings
from starmere.plans import feed_loads, withdrawal
from tests.compare import assert_same_rows
from tests.rows import SALT, make_delivery, make_feed_df, make_processed_df, make_review

REVIEW_COUNT, TEXT_BYTES = 2000, 2048


def make_long_reviews_df(spark: SparkSession) -> DataFrame:
    """Build reviews with long synthetic text, generated from hash digests so that it resists compression."""
    text = F.concat(
        *(
            F.sha2(F.concat_ws("/", "id", F.lit(part)), 512)
            for part in range(TEXT_BYTES // 128)
        )
    )
    template_df = F.broadcast(make_processed_df(spark, make_review(0)).drop("id"))
    return (
        spark.range(REVIEW_COUNT).crossJoin(template_df).withColumn("review_text", text)
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def test_unchanged_review_text_is_not_shuffled_when_changes_exceed_broadcast_limit(
    spark, lake, set_setting
):
    baseline_df = make_long_reviews_df(spark)
    lake.processed.replace(baseline_df)
    feed_df = make_feed_df(
        spark,
        make_delivery(1, 1),
        *(
            make_delivery(5 + review_id, review_id, batch_id=2)
            for review_id in (-1, 1, 2)
        )
    )
    set_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    set_setting(settings.BROADCAST_BYTES.key, 100)

    def roll_back() -> None:
        withdrawal.roll_back_batch(lake, 2, feed_df, baseline_df, SALT).write.parquet(
            lake.report("outcomes")
        )

    upsert_bytes = measure_shuffle_bytes(
        spark, lambda: feed_loads.upsert_reviews(lake, feed_df, SALT)
    )
    rollback_bytes = measure_shuffle_bytes(spark, roll_back)
    assert all(
        0 < volume < REVIEW_COUNT * TEXT_BYTES / 10
        for volume in (upsert_bytes, rollback_bytes)
    ), (upsert_bytes, rollback_bytes)
    outcomes_df = spark.read.parquet(lake.report("outcomes")).select(
        "id", "outcome", "source_feed_id"
    )
    unchanged_rows = [
        (review_id, "kept", None)
        for review_id in range(REVIEW_COUNT)
        if review_id not in (1, 2)
    ]
    assert_same_rows(
        outcomes_df,
        [
            (-1, "removed", None),
            (1, "restored", 1),
            (2, "restored", None),
            *unchanged_rows,
        ],
    )
