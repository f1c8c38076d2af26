"""Incremental feed loads: publish batches separately, or append or upsert them into the processed zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.lake import Lake
from starmere.operators.dedup import (
    keep_max_per_key,
    keep_min_per_key,
    get_latest_reviews,
    filter_new_rows,
)
from starmere.operators.features import transform_raw_reviews
from starmere.operators.id_filter import split_by_bloom_filter
from starmere.operators.quality import (
    DEFAULT_GATE,
    RowLossGate,
    build_gate_report,
    is_valid,
)
from starmere.operators.skew import lookup_join
from starmere.schema import REVIEWS
from starmere.storage.quarantine import quarantine_batches
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import (
    run_concurrently,
    rebalance_partitions,
    read_table,
    write_table,
)
from starmere.storage.zone import (
    YEAR_COLUMN,
    to_year_set,
    rebalance_by_year,
    collect_distinct_years,
)


def publish_gated_batches(
    lake: Lake, feed_df: DataFrame, salt: str, gate: RowLossGate = DEFAULT_GATE
) -> DataFrame:
    """Validate and publish each batch independently, and return one row of counts per batch.

    A batch that passes the quality gate is deduplicated by id, transformed and written to its own partition
    under `lake.batches`. A batch that fails publishes nothing and does not block the others. All batches share
    the same few Spark jobs, regardless of how many batches there are.
    """
    gate_results_df, accepted_df = _quarantine_and_gate(lake, feed_df, gate)
    reviews_df = transform_raw_reviews(
        get_latest_reviews(
            accepted_df.select("batch_id", *REVIEWS.columns), ["batch_id"]
        ),
        salt,
    )
    write_table(
        rebalance_partitions(reviews_df, "batch_id"),
        lake.batches,
        mode="replace_partitions",
        partition_by=["batch_id"],
    )
    published_counts_df = (
        read_table(lake.spark, lake.batches, reviews_df.schema)
        .groupBy("batch_id")
        .count()
    )
    return gate_results_df.join(published_counts_df, "batch_id", "left").select(
        *gate_results_df.drop("failure_message").columns,
        F.when(F.col("passed"), F.zeroifnull("count"))
        .otherwise(0)
        .alias("published_rows"),
        "failure_message",
    )


def append_new_reviews(lake: Lake, feed_df: DataFrame, salt: str) -> DataFrame:
    """Append the first valid version of each review not yet in the processed zone, and return those rows.

    Ids are checked against the zone itself, so a rerun, even after an interruption, creates no duplicates.
    """
    zone = lake.processed
    zone.recover()
    valid_df = _reviews(feed_df.filter(is_valid()))
    scratch = ScratchDirectory(lake.spark)
    quarantined_count, new_ids_df = run_concurrently(
        lake.spark,
        lambda: quarantine_batches(feed_df, lake.quarantine("feed")),
        lambda: scratch.keep(
            filter_new_rows(valid_df.select("id").distinct(), zone.read(), scratch)
        ),
    )
    new_df = (
        keep_min_per_key(valid_df, ["id"], ["feed_id"])
        .drop("feed_id")
        .join(new_ids_df, "id", "left_semi")
    )
    lake.audit.record(
        "append",
        {
            "quarantined": quarantined_count,
            "appended": zone.append(transform_raw_reviews(new_df, salt)),
        },
    )
    return zone.read().join(new_ids_df, "id", "left_semi")


def upsert_reviews(
    lake: Lake, feed_df: DataFrame, salt: str, gate: RowLossGate = DEFAULT_GATE
) -> None:
    """Upsert the latest version of each review into the processed zone, skipping batches that fail the quality gate.

    Only the year partitions that gain or lose a review are rewritten.
    """
    zone = lake.processed
    zone.recover()
    _, accepted_df = _quarantine_and_gate(lake, feed_df, gate)
    with ScratchDirectory(lake.spark) as scratch:
        incoming_df = transform_raw_reviews(
            _get_latest_versions(_reviews(accepted_df), scratch), salt
        )
        incoming_count, years, min_id, max_id = incoming_df.agg(
            F.count("*"), collect_distinct_years(), F.min("id"), F.max("id")
        ).first()
        in_range_df = (
            zone.read()
            .select("id", YEAR_COLUMN)
            .filter(F.col("id").between(min_id, max_id))
        )
        replaced_df, metrics = scratch.keep_measured(
            in_range_df.join(incoming_df.select("id"), "id", "left_semi"),
            years=collect_distinct_years(),
        )
        zone.rewrite(
            to_year_set(years) | to_year_set(metrics["years"]),
            lambda existing_df: replace_reviews(
                existing_df, replaced_df, metrics["rows"], incoming_df
            ),
        )
    lake.audit.record(
        "upsert",
        {"inserted": incoming_count - metrics["rows"], "replaced": metrics["rows"]},
    )


def replace_reviews(
    existing_df: DataFrame, ids_df: DataFrame, id_count: int, incoming_df: DataFrame
) -> DataFrame:
    """Remove the `id_count` reviews listed in `ids_df` from `existing_df`, and add those in `incoming_df`.

    Nearly all retained reviews bypass the shuffle, so they also remain clustered by year.
    """
    candidates_df, unaffected_df = split_by_bloom_filter(existing_df, ids_df, id_count)
    retained_df = candidates_df.join(ids_df.select("id"), "id", "left_anti")
    return unaffected_df.unionByName(
        rebalance_by_year(retained_df.unionByName(incoming_df))
    )


def _get_latest_versions(reviews_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each review's latest version. Nearly all rows with a unique id are neither shuffled nor materialised."""
    duplicate_ids_df, metrics = scratch.keep_measured(
        reviews_df.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        reviews_df, duplicate_ids_df, metrics["rows"]
    )
    return (
        scratch.keep(keep_max_per_key(candidates_df, ["id"], ["feed_id"]))
        .unionByName(unique_df)
        .drop("feed_id")
    )


def _quarantine_and_gate(
    lake: Lake, feed_df: DataFrame, gate: RowLossGate
) -> tuple[DataFrame, DataFrame]:
    """Quarantine each batch's invalid rows and write the 'batch_gate' report. Return the report and accepted rows."""
    report_df = build_gate_report(feed_df, ["batch_id"], gate=gate)
    path = f"{lake.report('batch_gate')}/run_id={lake.run_id}"
    run_concurrently(
        lake.spark,
        lambda: quarantine_batches(feed_df, lake.quarantine("feed")),
        lambda: write_table(report_df, path),
    )
    gate_results_df = read_table(lake.spark, path, report_df.schema)
    passed_batches_df = gate_results_df.filter("passed").select("batch_id")
    return gate_results_df, lookup_join(
        feed_df.filter(is_valid()), passed_batches_df, ["batch_id"], "left_semi"
    )


def _reviews(feed_df: DataFrame) -> DataFrame:
    return feed_df.select("feed_id", *REVIEWS.columns)
