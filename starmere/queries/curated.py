"""Queries that build, serve and export the curated tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.analytics.curated import (
    CURATED_TABLES,
    HELPFULNESS_BY_BAND,
    REVIEWER_COHORT,
    YEARLY_TRENDS,
    CuratedTable,
)
from starmere.plans import curation, serving
from starmere.queries import sql_parts as sql
from starmere.queries.sandbox import create_empty_lake
from starmere.settings import SHUFFLE_PARTITIONS, get_shuffle_partitions
from starmere.sources.snapshot import Snapshot
from starmere.storage.export import read_exported_lines, to_report_title
from starmere.storage.scratch import ScratchDirectory


def yearly_review_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, register and serve review volume and mean score per year."""
    return _build_and_serve(Snapshot(spark, data_dir), YEARLY_TRENDS)


YEARLY_REVIEW_TRENDS_SQL = sql.yearly_trends("reviews_processed")


def helpfulness_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, register and serve the mean helpfulness per sentiment band and score."""
    return _build_and_serve(Snapshot(spark, data_dir), HELPFULNESS_BY_BAND)


HELPFULNESS_BY_SCORE_BAND_SQL = sql.helpfulness_by_band("reviews_processed")


def top_reviewer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, register and serve the reviewers with ten or more reviews, compared with the overall mean."""
    return _build_and_serve(Snapshot(spark, data_dir), REVIEWER_COHORT)


TOP_REVIEWER_COHORT_SQL = sql.reviewer_cohort("reviews_processed")

_STACKED_COLUMNS = (
    "table_name",
    "review_year",
    "sentiment_band",
    "score",
    "user_id",
    "review_count",
    "avg_score",
    "unique_reviewers",
    "avg_helpfulness_ratio",
    "vs_overall_avg",
)


def processed_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three curated tables in one audited run, and return their union with a `table_name` column."""
    lake = create_empty_lake(spark)
    curation.curate(lake, Snapshot(spark, data_dir).processed)
    curated_dfs = [
        curation.read_curated(lake, table)
        .withColumnRenamed("total_reviews", "review_count")
        .withColumn("table_name", F.lit(table.name))
        for table in CURATED_TABLES
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), curated_dfs
    ).select(*_STACKED_COLUMNS)


PROCESSED_TO_CURATED_SQL = f"""
    SELECT {", ".join(_STACKED_COLUMNS)} FROM (
        SELECT 'yearly_review_trends' AS table_name, total_reviews AS review_count, *
        FROM ({YEARLY_REVIEW_TRENDS_SQL})
        UNION ALL BY NAME SELECT 'helpfulness_by_score_band' AS table_name, total_reviews AS review_count, *
        FROM ({HELPFULNESS_BY_SCORE_BAND_SQL})
        UNION ALL BY NAME SELECT 'top_reviewer_cohort' AS table_name, * FROM ({TOP_REVIEWER_COHORT_SQL}))"""


def serve_lasting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register the curated tables, then read and unpivot their report views from a new session."""
    lake = create_empty_lake(spark)
    curation.curate(lake, Snapshot(spark, data_dir).processed)
    serving.register_all(lake)
    reader_session = spark.newSession()
    reader_session.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return ScratchDirectory(spark).keep(
        serving.unpivot_reports(reader_session, lake.report_database)
    )


def _unpivot_sql(table: CuratedTable, statement: str) -> str:
    order_by = ", ".join(f"{term} NULLS FIRST" for term in table.order_by)
    return " UNION ALL ".join(f"""
        SELECT '{table.name}' AS table_name, row_number() OVER (ORDER BY {order_by}) AS row_no,
            '{to_report_title(name)}' AS column_name, {name if data_type == "STRING" else "NULL"}::VARCHAR AS text_value,
            {"NULL" if data_type == "STRING" else name}::DOUBLE AS number_value
        FROM ({statement})""" for name, data_type in table.column_types.items())


SERVE_LASTING_TABLES_SQL = " UNION ALL ".join(
    map(
        _unpivot_sql,
        CURATED_TABLES,
        [
            YEARLY_REVIEW_TRENDS_SQL,
            HELPFULNESS_BY_SCORE_BAND_SQL,
            TOP_REVIEWER_COHORT_SQL,
        ],
    )
)


def export_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly trends and helpfulness tables as CSV files, and return the lines of both."""
    lake = create_empty_lake(spark)
    curation.curate(lake, Snapshot(spark, data_dir).processed, serving.REPORT_TABLES)
    serving.export_reports(lake, lake.report("exports"))
    return read_exported_lines(spark, lake.report("exports"))


EXPORT_CURATED_CSV_SQL = f"""
    SELECT 'yearly_review_trends.csv' AS file_name, 1 AS line_no,
        'ReviewYear,TotalReviews,AvgScore,UniqueReviewers' AS line_text
    UNION ALL SELECT 'yearly_review_trends.csv', (1 + row_number() OVER (ORDER BY review_year NULLS FIRST))::INT,
        concat(review_year, ',', total_reviews, ',', rtrim(rtrim(printf('%.2f', avg_score), '0'), '.'), ',',
               unique_reviewers)
    FROM ({YEARLY_REVIEW_TRENDS_SQL})
    UNION ALL SELECT 'helpfulness_by_score_band.csv', 1, 'SentimentBand,Score,TotalReviews,AvgHelpfulnessRatio'
    UNION ALL SELECT 'helpfulness_by_score_band.csv', (1 + row_number() OVER (ORDER BY score, sentiment_band))::INT,
        concat_ws(',', sentiment_band, score, total_reviews,
                  rtrim(rtrim(printf('%.4f', avg_helpfulness_ratio), '0'), '.'))
    FROM ({HELPFULNESS_BY_SCORE_BAND_SQL})"""


def _build_and_serve(snapshot: Snapshot, table: CuratedTable) -> DataFrame:
    lake = create_empty_lake(snapshot.spark)
    curation.publish(lake, table, table.build(snapshot.processed))
    return serving.serve(lake, table)
