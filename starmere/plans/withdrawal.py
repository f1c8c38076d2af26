"""Roll back a feed batch that has been merged into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.lake import Lake
from starmere.operators.features import transform_raw_reviews
from starmere.operators.id_filter import split_by_bloom_filter
from starmere.operators.quality import (
    DEFAULT_GATE,
    RowLossGate,
    build_gate_report,
    is_valid,
)
from starmere.operators.skew import Lookup, lookup_join
from starmere.plans import curation
from starmere.plans.feed_loads import replace_reviews
from starmere.schema import PROCESSED_SCHEMA, REVIEWS
from starmere.storage import files
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import write_table
from starmere.storage.zone import YEAR_COLUMN, to_year_set, collect_distinct_years

KEPT = "kept"
RESTORED = "restored"
REMOVED = "removed"


def roll_back_batch(
    lake: Lake,
    batch_id: int,
    feed_df: DataFrame,
    baseline_df: DataFrame,
    salt: str,
    gate: RowLossGate = DEFAULT_GATE,
) -> DataFrame:
    """Roll back one batch, leaving the processed zone as if `feed_df` had been merged into `baseline_df` without it.

    A review whose latest version came from the batch reverts to its previous version, or is removed if it had none.
    Later batches are preserved, earlier rollbacks stay in effect, and reviews erased since are not restored. Only
    the affected year partitions are rewritten, and the curated tables are rebuilt.

    The rollback plan is written to the 'withdrawals' report before the zone is modified, so an interrupted run
    resumes with the same plan. A completed rollback is not reapplied. Returns the zone's rows plus the removed ids,
    each with its `outcome` and the `source_feed_id` of its version (null for a baseline version).
    """
    spark = lake.spark
    zone = lake.processed.existing()
    report_root = lake.report("withdrawals")
    zone.recover()
    plan_path = f"{report_root}/batch_id={batch_id}"
    if not files.is_committed(spark, plan_path):
        others = [
            int(value)
            for value in files.list_partition_values(spark, report_root, "batch_id")
            if int(value) != batch_id
        ]
        rolled_back_ids = [
            other_id
            for other_id in others
            if files.is_committed(spark, f"{report_root}/batch_id={other_id}")
        ]
        loaded_batches_df = build_gate_report(feed_df, ["batch_id"], gate=gate).filter(
            F.col("passed") & ~F.col("batch_id").isin(rolled_back_ids)
        )
        with ScratchDirectory(spark) as scratch:
            valid_df = feed_df.filter(is_valid()).select("batch_id", "id", "feed_id")
            versions_df = lookup_join(
                valid_df,
                loaded_batches_df.select("batch_id"),
                ["batch_id"],
                "left_semi",
                scratch=scratch,
            )
            write_table(
                _plan_rollback(versions_df, batch_id, baseline_df, zone.read()),
                plan_path,
            )
    plan_df = spark.read.parquet(plan_path)

    if not files.exists(spark, f"{plan_path}/_FINISHED"):
        _apply_rollback(
            lake, plan_df.filter(F.col("outcome") != KEPT), feed_df, baseline_df, salt
        )
        files.write_marker(spark, f"{plan_path}/_FINISHED", lake.run_id)
    candidates_df, others = split_by_bloom_filter(zone.read(), plan_df, plan_df.count())
    outcomes_df = candidates_df.join(
        plan_df.drop(YEAR_COLUMN), "id", "full"
    ).unionByName(others, allowMissingColumns=True)
    return outcomes_df.fillna({"outcome": KEPT}).select(
        *PROCESSED_SCHEMA.names, "outcome", "source_feed_id"
    )


def _plan_rollback(
    versions_df: DataFrame, batch_id: int, baseline_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the current year, rollback outcome and feed row to retain for each stored review that is in the feed."""
    source_feed_id = F.max(
        F.when(F.col("batch_id") != batch_id, F.col("feed_id"))
    ).alias("source_feed_id")
    outcome = (
        F.when(F.col("source_feed_id") == F.col("last_feed_id"), KEPT)
        .when(F.col("source_feed_id").isNotNull() | F.col("in_baseline"), RESTORED)
        .otherwise(REMOVED)
    )
    return (
        versions_df.groupBy("id")
        .agg(source_feed_id, F.max("feed_id").alias("last_feed_id"))
        .join(stored_df.select("id", YEAR_COLUMN), "id")
        .join(baseline_df.select("id", F.lit(True).alias("in_baseline")), "id", "left")
        .select("id", YEAR_COLUMN, outcome.alias("outcome"), "source_feed_id")
    )


def _apply_rollback(
    lake: Lake,
    changes_df: DataFrame,
    feed_df: DataFrame,
    baseline_df: DataFrame,
    salt: str,
) -> None:
    with ScratchDirectory(lake.spark) as scratch:
        sources_df = changes_df.select("id", F.col("source_feed_id").alias("feed_id"))
        source_lookup = Lookup(sources_df, ["id"], scratch)
        from_feed_df = lookup_join(
            feed_df,
            sources_df.select("feed_id").dropna(),
            ["feed_id"],
            "left_semi",
            scratch=scratch,
        )
        from_baseline_df = (
            source_lookup.join(baseline_df)
            .filter(F.col("feed_id").isNull())
            .drop("feed_id")
        )
        restored_df, metrics = scratch.keep_measured(
            transform_raw_reviews(
                from_feed_df.select(*REVIEWS.columns), salt
            ).unionByName(from_baseline_df),
            years=collect_distinct_years(),
        )
        change_count, old_years = changes_df.agg(
            F.count("*"), collect_distinct_years()
        ).first()
        lake.processed.rewrite(
            to_year_set(metrics["years"]) | to_year_set(old_years),
            lambda stored_df: replace_reviews(
                stored_df, changes_df, change_count, restored_df
            ),
        )
    if change_count:
        curation.curate(lake)
    lake.audit.record(
        "withdrawal",
        {RESTORED: metrics["rows"], REMOVED: change_count - metrics["rows"]},
    )
