"""Tests for reading externally written processed zones and rejecting unsupported layouts."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.analytics.curated import YEARLY_TRENDS
from starmere.plans import curation
from starmere.storage.zone_layout import UnknownLayout
from tests.compare import assert_same_rows
from tests.rows import list_data_files, make_processed_df, make_review

COLUMN_TITLES = """Id ProductId UserId ProfileName HelpfulnessNumerator HelpfulnessDenominator Score Summary Text
    ReviewDate ReviewMonth HelpfulnessRatio SentimentBand ReviewYear""".split()


def make_titled_df(spark, *reviews: dict) -> DataFrame:
    return make_processed_df(spark, *reviews).toDF(*COLUMN_TITLES)


def test_zone_with_pascal_case_columns_and_int_ids_is_curated_read_only(spark, lake):
    reviews = [
        make_review(1, summary=""),
        make_review(2, review_time=None),
        make_review(2**40, score=2),
    ]
    zone = lake.processed
    int_id_df = (
        make_titled_df(spark, *reviews[:2])
        .withColumn("Id", F.col("Id").cast("int"))
        .select(*reversed(COLUMN_TITLES))
    )
    for df in (int_id_df, make_titled_df(spark, reviews[2])):
        df.write.partitionBy("ReviewYear").parquet(zone.path, mode="append")
    original_files = list_data_files(zone.path)

    curation.curate(lake)
    assert_same_rows(zone.read(), make_processed_df(spark, *reviews))
    assert_same_rows(
        curation.read_curated(lake, YEARLY_TRENDS),
        [(2024, 2, 3.5, 2), (None, 1, 5.0, 1)],
    )
    with pytest.raises(UnknownLayout, match="only read"):
        zone.append(make_processed_df(spark, make_review(3)))
    assert list_data_files(zone.path) == original_files


@pytest.mark.parametrize(
    ("folders", "dropped", "message"),
    [
        ([], [], "one folder per year"),
        (["Score"], [], "one folder per year"),
        (["ReviewYear"], ["Summary"], "lacks Summary"),
    ],
)
def test_rejects_unsupported_layout_before_publishing(
    spark, lake, tmp_path, folders, dropped, message
):
    path = str(tmp_path / "zone")
    make_titled_df(spark, make_review(1)).write.partitionBy("ReviewYear").parquet(path)
    make_titled_df(spark, make_review(2)).drop(*dropped).write.partitionBy(
        *folders
    ).parquet(path, mode="append")
    with pytest.raises(UnknownLayout, match=message):
        curation.curate_external_zone(lake, path)
    assert not lake.curated(YEARLY_TRENDS.name).exists()
