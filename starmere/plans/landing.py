"""Ingest source files into the raw zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmere.functions.numbers import parse_strict_integer
from starmere.lake import Lake
from starmere.schema import REVIEWS, Layout
from starmere.sources.csv_passages import read_chunks
from starmere.sources.csv_records import explode_records, is_header_mappable
from starmere.storage.export import VERBATIM_CSV_OPTIONS
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently, rebalance_partitions, write_table

STAGE = "landing"
COPIED = "copied"
MALFORMED_ROW = "malformed_row"
REFUSED_FILE = "refused_file"

# Spark reads a multi-line CSV file in a single task, so raw zone files are kept small.
_RECORDS_PER_FILE = 250_000


def land_files(lake: Lake, landing_folder: str, layout: Layout = REVIEWS) -> None:
    """Copy the source CSV files into the raw zone, mapping the layout's columns by name.

    Values remain strings. A record whose field count differs from its header's is skipped, and a file whose
    header omits or duplicates an expected column is rejected; both are logged in the 'landing' quarantine.
    Each run overwrites both outputs, so reruns are idempotent.
    """
    outcome = F.col("outcome")
    with ScratchDirectory(lake.spark) as scratch:
        parsed_df, metrics = scratch.keep_measured(
            _map_columns(read_chunks(lake.spark, landing_folder, scratch), layout),
            copied=F.count_if(outcome == COPIED),
            skipped=F.count_if(outcome == MALFORMED_ROW),
        )
        entries_df = parsed_df.select("file_path", "detail", outcome.alias("rule"))
        malformed_df, rejected_df = (
            entries_df.filter(F.col("rule") == rule)
            for rule in (MALFORMED_ROW, REFUSED_FILE)
        )
        quarantine_df = rebalance_partitions(
            malformed_df.unionByName(rejected_df.distinct()), "rule"
        )
        _, quarantine_metrics = run_concurrently(
            lake.spark,
            lambda: write_raw(lake, parsed_df.filter(outcome == COPIED), layout),
            lambda: write_table(
                quarantine_df, lake.quarantine("landing"), partition_by=["rule"]
            ),
        )
    lake.audit.record(
        STAGE,
        {
            "copied_records": metrics["copied"],
            "skipped_records": metrics["skipped"],
            "refused_files": quarantine_metrics["rows"] - metrics["skipped"],
        },
    )


def write_raw(lake: Lake, df: DataFrame, layout: Layout = REVIEWS) -> None:
    """Overwrite the raw zone with `df`, as fully quoted CSV with the source header."""
    writer = (
        df.select(*layout.columns)
        .toDF(*layout.header)
        .write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    )
    writer.csv(lake.raw, mode="overwrite", quoteAll=True, **VERBATIM_CSV_OPTIONS)


def read_raw_zone(lake: Lake, layout: Layout = REVIEWS) -> DataFrame:
    """Read the raw zone as ingested, with every column as a string."""
    schema = StructType([StructField(name, StringType()) for name in layout.header])
    raw_df = lake.spark.read.csv(
        lake.raw, schema, multiLine=True, enforceSchema=False, **VERBATIM_CSV_OPTIONS
    )
    return raw_df.toDF(*layout.columns)


def read_typed_raw_zone(lake: Lake, layout: Layout = REVIEWS) -> DataFrame:
    return cast_numeric_columns(read_raw_zone(lake, layout), layout)


def cast_numeric_columns(df: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Cast string columns to the layout's numeric types. Invalid numbers become null."""
    numeric_cols = {
        f.name: parse_strict_integer(F.col(f.name), f.data_type)
        for f in layout.fields
        if not f.is_text
    }
    return df.withColumns(numeric_cols)


def with_column_positions(chunks_df: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Add a `mappable` flag for each chunk's header, and the `positions` of the layout's columns in that header."""
    positions = F.transform(
        F.lit(layout.header),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return chunks_df.withColumns(
        {"mappable": is_header_mappable(layout), "positions": positions}
    )


def build_landing_columns(layout: Layout = REVIEWS) -> list[Column]:
    """Build expressions for a record's `outcome` and layout columns. Apply `with_column_positions` first."""
    is_malformed = F.array_size("cells") != F.size("header")
    outcome = (
        F.when(~F.col("mappable"), REFUSED_FILE)
        .when(is_malformed, MALFORMED_ROW)
        .when(~is_malformed, COPIED)
    )
    data_cols = [
        F.get("cells", F.get("positions", index)).alias(name)
        for index, name in enumerate(layout.columns)
    ]
    return [outcome.alias("outcome"), *data_cols]


def _map_columns(chunks_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per record or rejected chunk, with the `detail` to log, its `outcome` and the mapped columns."""
    records_df = explode_records(
        with_column_positions(chunks_df, layout), only_if=F.col("mappable")
    )
    is_malformed = F.array_size("cells") != F.size("header")
    detail = F.when(~F.col("mappable"), F.array_join("header", ",")).when(
        is_malformed, F.col("record")
    )
    return records_df.select(
        "file_path", detail.alias("detail"), *build_landing_columns(layout)
    )
