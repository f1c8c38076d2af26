"""Validate, deduplicate and transform raw reviews into the processed zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.lake import Lake
from starmere.operators.dedup import (
    get_latest_reviews_with_sparse_duplicates,
    get_latest_reviews,
    filter_new_rows,
)
from starmere.operators.features import transform_raw_reviews
from starmere.operators.quality import (
    DEFAULT_GATE,
    REQUIRED_RULES,
    RowLossGate,
    Rule,
    is_valid,
)
from starmere.schema import REVIEWS, Layout, require_schema
from starmere.sources.csv_passages import read_chunks
from starmere.sources.csv_records import (
    filter_accepted_records,
    refused_files,
    parse_typed_records,
)
from starmere.storage.quarantine import validate
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import read_table, write_table

STAGE = "processing"


def process_reviews(
    lake: Lake,
    raw: DataFrame,
    salt: str,
    rules: Sequence[Rule] = REQUIRED_RULES,
    gate: RowLossGate = DEFAULT_GATE,
) -> None:
    """Overwrite the processed zone with valid raw reviews, deduplicated by id, pseudonymised and with features added.

    Invalid rows are first written to the 'reviews' quarantine. If row loss then exceeds the gate's threshold,
    this raises and the zone is unchanged. Row counts and per-column null counts are recorded in the audit table.
    `raw` is scanned several times, so it should be materialised.
    """
    require_schema(raw.schema, REVIEWS.schema)
    validation = validate(
        raw.select(*REVIEWS.columns), lake.quarantine("reviews"), rules
    )
    lake.audit.record("null_counts", validation.null_counts)
    gate.enforce(validation.raw_rows, validation.valid_rows)
    with ScratchDirectory(lake.spark) as scratch:
        written_count = lake.processed.replace(
            transform_raw_reviews(
                get_latest_reviews_with_sparse_duplicates(validation.valid, scratch),
                salt,
            )
        )
    lake.audit.record(
        STAGE,
        {
            "raw": validation.raw_rows,
            "quarantined": validation.quarantined_rows,
            "valid": validation.valid_rows,
            "duplicates_removed": validation.valid_rows - written_count,
            "processed": written_count,
        },
    )


def process_csv_files(
    lake: Lake,
    folder: str,
    salt: str,
    rules: Sequence[Rule] = REQUIRED_RULES,
    gate: RowLossGate = DEFAULT_GATE,
) -> None:
    """Run `process_reviews` on the CSV files under `folder` that have the expected header."""
    with ScratchDirectory(lake.spark) as scratch:
        records_df = load_csv_files(lake, folder, scratch)
        process_reviews(lake, records_df.select(*REVIEWS.columns), salt, rules, gate)


def load_csv_files(
    lake: Lake, folder: str, scratch: ScratchDirectory, layout: Layout = REVIEWS
) -> DataFrame:
    """Parse the CSV files under `folder` once, materialise them in `scratch`, and return their typed records.

    Files with an unexpected header are listed in the 'refused_files' report instead of being read by position.
    """
    typed_df = scratch.keep(
        parse_typed_records(read_chunks(lake.spark, folder, scratch), layout)
    )
    write_table(refused_files(typed_df), lake.report("refused_files"))
    return filter_accepted_records(typed_df)


def release_quarantine(
    lake: Lake, salt: str, rules: Sequence[Rule] = REQUIRED_RULES
) -> DataFrame:
    """Load quarantined reviews that now pass validation under relaxed rules, and return those rows.

    Reviews already in the zone are never replaced, so reruns are idempotent. The quarantine is left unchanged
    as a record of what the original load rejected.
    """
    zone = lake.processed
    zone.recover()
    valid_df = read_table(
        lake.spark, lake.quarantine("reviews"), REVIEWS.schema
    ).filter(is_valid(rules))
    scratch = ScratchDirectory(lake.spark)
    released_df = scratch.keep(
        transform_raw_reviews(
            filter_new_rows(get_latest_reviews(valid_df), zone.read(), scratch), salt
        )
    )
    lake.audit.record("release", {"released": zone.append(released_df)})
    return released_df


def deduplicate(lake: Lake, valid: DataFrame) -> DataFrame:
    """Deduplicate reviews as a standalone step, adding `copies_removed` and recording counts in the audit table."""
    scratch = ScratchDirectory(lake.spark)
    deduped_df = get_latest_reviews_with_sparse_duplicates(
        valid, scratch, count_as="copies_removed"
    )
    deduped_df = deduped_df.withColumn("copies_removed", F.col("copies_removed") - 1)
    deduped_df, metrics = scratch.keep_measured(
        deduped_df, removed=F.zeroifnull(F.sum("copies_removed"))
    )
    rows_after = metrics["rows"]
    rows_removed = metrics["removed"]
    lake.audit.record(
        "deduplication",
        {
            "before": rows_after + rows_removed,
            "after": rows_after,
            "removed": rows_removed,
        },
    )
    return deduped_df
