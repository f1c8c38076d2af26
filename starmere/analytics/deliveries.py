"""Pre-load data quality checks for delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.functions.hashing import text_digest
from starmere.functions.numbers import (
    cell_type_index,
    cell_type_name,
    is_integer_text,
    parse_strict_integer,
)
from starmere.operators.skew import salted_join
from starmere.schema import REVIEWS, Layout
from starmere.sources.csv_records import (
    HEADER_OK,
    explode_records,
    is_header_mappable,
    classify_header,
)
from starmere.storage.scratch import ScratchDirectory


def build_header_report(passages: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Report each file's header validation result and any missing or extra columns."""
    extra_columns = F.filter("header", lambda name: ~name.isin(layout.header))
    return (
        passages.select("file_path", "header")
        .distinct()
        .select(
            "file_path",
            classify_header(layout).alias("verdict"),
            F.size("header").alias("column_count"),
            F.array_join(F.array_except(F.lit(layout.header), "header"), ",").alias(
                "missing_columns"
            ),
            F.array_join(extra_columns, ",").alias("extra_columns"),
        )
    )


def infer_column_types(passages: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    exploded = explode_records(passages).select(
        "file_path", "cells", F.posexplode("header").alias("index", "name")
    )
    column_values = exploded.select(
        "file_path",
        (F.col("index") + 1).alias("column_position"),
        F.col("name").alias("column_name"),
        F.get("cells", "index").alias("value"),
    )
    return column_values.groupBy("file_path", "column_position", "column_name").agg(
        cell_type_name(F.max(cell_type_index(F.col("value")))).alias("inferred_type"),
        F.count("value").alias("filled_cells"),
    )


def find_cast_failures(passages: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Find values in numeric columns that would be cast to null on load, with the reason and frequency."""
    failure_columns = []
    for index, field in enumerate(layout.fields):
        if not field.is_text:
            raw_value = F.get("cells", index)
            invalid_value = F.when(
                parse_strict_integer(raw_value, field.data_type).isNull(), raw_value
            )
            failure_columns.append(invalid_value.alias(field.delivered_as))
    reason = F.when(is_integer_text(F.col("cell_text")), "out_of_range").otherwise(
        "not_integer"
    )
    return (
        explode_records(passages, only_if=classify_header(layout) == HEADER_OK)
        .select("file_path", *failure_columns)
        .unpivot("file_path", None, "column_name", "cell_text")
        .filter(F.col("cell_text").isNotNull())
        .groupBy("column_name", "cell_text")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_path").alias("file_count"),
        )
        .select(
            "column_name",
            "cell_text",
            reason.alias("reason"),
            "occurrences",
            "file_count",
        )
    )


def count_records_per_file(passages: DataFrame, layout: Layout = REVIEWS) -> DataFrame:
    """Count each file's records and how many the landing copy would load or skip."""
    field_count_diff = F.array_size("cells") - F.size("header")
    return (
        explode_records(passages.withColumn("refused", ~is_header_mappable(layout)))
        .groupBy("file_path", "refused")
        .agg(
            F.count("record").alias("record_count"),
            F.count_if(field_count_diff < 0).alias("short_records"),
            F.count_if(field_count_diff > 0).alias("long_records"),
            F.count_if((field_count_diff == 0) & ~F.col("refused")).alias(
                "copied_records"
            ),
        )
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find archived files that are byte-identical to an earlier file, with the earliest match as `first_path`.

    Empty files are excluded. File contents are hashed first, so only their digests are shuffled.
    """
    files, metrics = ScratchDirectory(archive.sparkSession).keep_measured(
        archive.filter(F.col("file_text") != "").select(
            "file_path",
            "modified_at",
            F.octet_length("file_text").cast("bigint").alias("size_bytes"),
            text_digest(F.col("file_text")).alias("digest"),
        )
    )
    originals = files.groupBy("digest").agg(
        F.min(F.struct("modified_at", "file_path"))["file_path"].alias("first_path")
    )
    joined = salted_join(files, originals, ["digest"], row_count=metrics["rows"])
    return joined.filter(F.col("file_path") != F.col("first_path")).drop("digest")
