"""Build the curated tables from the processed zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.analytics import trends
from starmere.analytics.curated import (
    CURATED_TABLES,
    REVIEWER_COHORT,
    CuratedTable,
    compare_to_overall_mean,
)
from starmere.functions.hashing import pseudonymise_account
from starmere.functions.reviews import MIN_COHORT_REVIEWS
from starmere.lake import Lake
from starmere.operators.dedup import keep_max_per_key
from starmere.operators.quality import is_valid
from starmere.operators.skew import lookup_join
from starmere.plans.catalog import update_table_location
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently, read_table, write_table
from starmere.storage.zone import ProcessedZone

STAGE = "curation"
INPUT = "input"


def curate(
    lake: Lake,
    reviews: DataFrame | None = None,
    tables: Sequence[CuratedTable] = CURATED_TABLES,
) -> None:
    """Rebuild the curated tables from `reviews`, which defaults to the lake's processed zone."""
    reviews = lake.processed.existing().read() if reviews is None else reviews
    write_jobs = [
        partial(publish, lake, table, table.build(reviews)) for table in tables
    ]
    row_counts = run_concurrently(lake.spark, reviews.count, *write_jobs)
    lake.audit.record(
        STAGE,
        dict(zip([INPUT, *(table.name for table in tables)], row_counts, strict=True)),
    )


def curate_external_zone(lake: Lake, path: str) -> DataFrame:
    """Build the curated tables from an externally written zone at `path`, and return its reviews.

    The source files are not modified. An unknown layout, or a file with a missing column, is rejected before
    anything is published.
    """
    reviews_df = ProcessedZone(lake.spark, path).existing().read(check_files=True)
    curate(lake, reviews_df)
    return reviews_df


def publish(lake: Lake, table: CuratedTable, rows: DataFrame) -> int:
    """Replace a curated table with `rows`, cast to its schema. The old version is served until the write succeeds.

    The catalog is updated first: after an interrupted run it may still point to the folder about to be reused.
    """
    typed_df = rows.select(
        *(F.col(name).cast(data_type) for name, data_type in table.column_types.items())
    )
    update_table_location(lake, table)
    written_count = lake.curated(table.name).replace(typed_df)
    update_table_location(lake, table)
    return written_count


def overwrite_previous_versions(lake: Lake) -> None:
    """Republish each table so that both of its version folders contain the current rows."""
    for table in CURATED_TABLES:
        publish(lake, table, read_curated(lake, table))


def read_curated(lake: Lake, table: CuratedTable) -> DataFrame:
    """Read the table's current version. Raises rather than returning an empty table if no write has completed."""
    return lake.spark.read.schema(table.ddl).parquet(
        lake.curated(table.name).current_folder()
    )


def write_monthly_sketches(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Write one reviewer sketch per month, which `trends.rolling_reviewers` can merge over any window."""
    sketches_df = trends.monthly_reviewer_sketches(reviews)
    sketch_table = lake.curated("monthly_reviewer_sketches")
    sketch_table.replace(sketches_df)
    return read_table(lake.spark, sketch_table.current_folder(), sketches_df.schema)


def refresh_cohort(
    lake: Lake, existing_df: DataFrame, feed: DataFrame, salt: str
) -> DataFrame:
    """Incrementally update the curated cohort of `existing_df` from a feed, and report who entered, left or stayed.

    Only reviewers who gain or lose a review are re-aggregated. The other members keep their published
    count and mean and are compared with the new overall mean. The table update is idempotent because it
    uses no running totals. Run this before the feed is merged into `existing_df`.
    """
    columns = ["id", "user_id", "score"]
    report_path = lake.report("cohort_changes")
    with ScratchDirectory(lake.spark) as scratch:
        latest_df = keep_max_per_key(
            feed.filter(is_valid()).select("feed_id", *columns), ["id"], ["feed_id"]
        )
        incoming_df = scratch.keep(
            latest_df.select(
                "id",
                pseudonymise_account(F.col("user_id"), salt).alias("user_id"),
                "score",
            )
        )
        replaced_df = scratch.keep(
            existing_df.select(*columns).join(incoming_df, "id", "left_semi")
        )
        changes_df = incoming_df.withColumn("sign", F.lit(1)).unionByName(
            replaced_df.withColumn("sign", F.lit(-1))
        )

        affected_users_df = changes_df.select("user_id").distinct()
        history_df = lookup_join(
            existing_df.select(*columns),
            affected_users_df,
            ["user_id"],
            "left_semi",
            match_nulls=True,
            scratch=scratch,
        )
        sign = F.coalesce("sign", F.lit(1))
        mean_score = F.try_divide(
            F.sum(sign.cast("bigint") * F.col("score")), F.sum(sign)
        )
        recomputed_df = (
            history_df.unionByName(changes_df, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                F.count_if(F.col("sign").isNull()).alias("previous_count"),
                F.sum(sign).alias("review_count"),
                mean_score.alias("avg_score"),
            )
        )
        is_affected = F.col("user_id").eqNullSafe(F.col("touched"))
        unaffected_df = (
            read_curated(lake, REVIEWER_COHORT)
            .join(affected_users_df.toDF("touched"), is_affected, "left_anti")
            .select(
                "user_id",
                F.col("review_count").alias("previous_count"),
                "review_count",
                "avg_score",
            )
        )
        overall_mean = (
            existing_df.select("score")
            .unionByName(changes_df, allowMissingColumns=True)
            .agg(mean_score)
            .scalar()
        )
        report_df = _add_membership_status(
            compare_to_overall_mean(
                recomputed_df.unionByName(unaffected_df), overall_mean
            )
        )
        write_table(report_df, report_path)

    report_df = read_table(lake.spark, report_path, report_df.schema)
    publish(lake, REVIEWER_COHORT, report_df.filter(F.col("membership") != "left"))
    return report_df


def _add_membership_status(reviewers_df: DataFrame) -> DataFrame:
    was_member, is_member = (
        F.col(name) >= MIN_COHORT_REVIEWS for name in ("previous_count", "review_count")
    )
    return reviewers_df.filter(was_member | is_member).select(
        "user_id",
        F.when(~was_member, "entered")
        .when(is_member, "stayed")
        .otherwise("left")
        .alias("membership"),
        "previous_count",
        "review_count",
        *(
            F.when(is_member, F.col(name)).alias(name)
            for name in ("avg_score", "vs_overall_avg")
        ),
    )
