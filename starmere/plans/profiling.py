"""Profile a dataset before it is loaded."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.lake import new_run_id
from starmere.operators import profile
from starmere.operators.profile import (
    SOURCE_ROLES,
    LAKE_ROLES,
    DatasetSummary,
    ColumnRoles,
)
from starmere.sources.csv_passages import read_chunks
from starmere.sources.json_lines import read_lines
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import rebalance_partitions

FORMATS = ("csv", "json", "parquet")


def profile_dataset(
    spark: SparkSession,
    path: str,
    file_format: str,
    report_folder: str,
    *,
    roles: ColumnRoles | None = None,
    csv_header: Sequence[str] | None = None,
) -> DataFrame:
    """Profile the dataset at `path`, write a new JSON report under `report_folder`, and return its metrics.

    The report has one JSON object per metric, each with the input path, format and UTC time of the run.
    `roles` names the key, score and time columns if they differ from the review schema. For CSV, only files
    matching `csv_header` are profiled. By default the most common header is used, and every other file
    is listed with its own header under the 'file_left_out' metric.
    """
    if file_format not in FORMATS:
        raise ValueError(f"Unsupported file_format: {file_format}")
    report_path = f"{report_folder}/run_id={new_run_id()}"
    with ScratchDirectory(spark) as scratch:
        summary = _summarise_dataset(path, file_format, roles, csv_header, scratch)
        metrics_df = profile.compute_profile_metrics(summary)
        if summary.files_left_out is not None:
            header = F.concat_ws(",", "header")
            metrics_df = metrics_df.union(
                summary.files_left_out.select(
                    F.lit("file_left_out"), "file_path", header
                )
            )
        report_df = (
            rebalance_partitions(metrics_df)
            .sortWithinPartitions("metric", "item")
            .select(
                F.lit(path).alias("input_path"),
                F.lit(file_format).alias("format"),
                F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S}").alias(
                    "profiled_at_utc"
                ),
                *metrics_df.columns,
            )
        )
        report_df.write.json(report_path)
    return spark.read.schema(metrics_df.schema).json(report_path)


def _summarise_dataset(
    path: str,
    file_format: str,
    roles: ColumnRoles | None,
    csv_header: Sequence[str] | None,
    scratch: ScratchDirectory,
) -> DatasetSummary:
    spark = scratch.spark
    if file_format == "parquet":
        df = spark.read.parquet(path)
        default_roles = SOURCE_ROLES if SOURCE_ROLES.key in df.columns else LAKE_ROLES
        return profile.summarise_table(df, roles or default_roles)
    if file_format == "json":
        return profile.summarise_json(
            read_lines(spark, path), roles or SOURCE_ROLES, scratch
        )
    chunks_df = read_chunks(spark, path, scratch)
    if csv_header:
        return profile.summarise_csv(
            chunks_df, csv_header, roles or SOURCE_ROLES, scratch
        )
    headers_df = scratch.keep(chunks_df.select("file_path", "header").distinct())
    most_common = (
        headers_df.filter(F.size("header") > 0)
        .groupBy("header")
        .count()
        .orderBy(F.desc("count"), "header")
        .first()
    )
    if most_common is None:
        raise ValueError("There is no CSV file with a header to profile")
    summary = profile.summarise_csv(
        chunks_df, most_common["header"], roles or SOURCE_ROLES, scratch
    )
    return replace(
        summary,
        files_left_out=headers_df.filter(
            ~F.col("header").eqNullSafe(F.lit(most_common["header"]))
        ),
    )
