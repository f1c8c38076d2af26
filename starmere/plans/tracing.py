"""Record-level lineage through landing, validation and deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmere.lake import Lake
from starmere.operators.dedup import find_duplicate_keys
from starmere.operators.quality import is_valid
from starmere.operators.ranking import top_n_per_group
from starmere.operators.skew import lookup_join
from starmere.plans import landing
from starmere.schema import REVIEWS
from starmere.sources.csv_passages import read_chunks
from starmere.sources.csv_records import explode_records
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import read_table, write_table


def trace_records(lake: Lake, landing_folder: str) -> DataFrame:
    """Write and return the 'record_trace' report, which gives the load outcome of each record in the folder.

    Records are identified by `file_path` and a 1-based `record_no`. `fate` is 'refused_file' or 'skipped' if the
    record is not landed, 'quarantined' if it lacks an id or a score, and otherwise 'published' or 'duplicate'. The
    last two reference the record published for their `id`. Ties go to the first record by path and record number.
    """
    report_path = lake.report("record_trace")
    with ScratchDirectory(lake.spark) as scratch:
        records_df = _add_record_numbers(
            read_chunks(lake.spark, landing_folder, scratch), scratch
        )
        is_copied = F.col("outcome") == landing.COPIED
        valid_df = records_df.filter(is_copied & is_valid())
        dedup_order = [
            *map(F.desc, ["review_time", *REVIEWS.columns]),
            "file_path",
            "record_no",
        ]
        duplicates_df = find_duplicate_keys(valid_df, "id", scratch).join(
            valid_df, "left_semi"
        )
        record_key = F.struct("file_path", "record_no")
        latest_df = top_n_per_group(
            duplicates_df, ["id"], dedup_order, 1, "place"
        ).select("id", record_key.alias("winner"))

        classified_df = records_df.select(
            "file_path",
            "record_no",
            F.when(is_copied, F.col("id")).alias("id"),
            F.when(F.col("outcome") == landing.REFUSED_FILE, "refused_file")
            .when(~is_copied, "skipped")
            .when(~is_valid(), "quarantined")
            .alias("dropped_as"),
        )
        published_key = F.when(
            F.col("dropped_as").isNull(), F.coalesce("winner", record_key)
        )
        trace_df = lookup_join(
            classified_df, latest_df, ["id"], "left", scratch=scratch
        ).select(
            "file_path",
            "record_no",
            F.coalesce(
                "dropped_as",
                F.when(published_key == record_key, "published").otherwise("duplicate"),
            ).alias("fate"),
            "id",
            published_key["file_path"].alias("kept_file_path"),
            published_key["record_no"].alias("kept_record_no"),
        )
        lake.audit.record("trace", write_table(trace_df, report_path))
    return read_table(lake.spark, report_path, trace_df.schema)


def _add_record_numbers(chunks_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Explode chunks into records and number them from 1 per file, offsetting by the record count of earlier chunks."""
    exploded_df = explode_records(landing.with_column_positions(chunks_df)).filter(
        F.col("record").isNotNull()
    )
    records_df = scratch.keep(
        landing.cast_numeric_columns(
            exploded_df.select(
                "file_path", "passage", "record_index", *landing.build_landing_columns()
            )
        )
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("passage")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        records_df.filter(F.col("passage").isNotNull())
        .groupBy("file_path", "passage")
        .count()
        .select(
            "file_path",
            "passage",
            F.sum("count").over(preceding_window).alias("records_before"),
        )
    )
    with_offsets_df = lookup_join(
        records_df, offsets_df, ["file_path", "passage"], "left", scratch=scratch
    )
    return with_offsets_df.withColumn(
        "record_no", F.zeroifnull("records_before") + F.col("record_index") + 1
    )
