"""Merging the small files that repeated appends leave in the processed zone."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.lake import Lake
from starmere.storage.zone import YEAR_COLUMN, ProcessedZone, Year

TARGET_FILE_BYTES = 128 << 20


def compute_year_statistics(zone: ProcessedZone) -> DataFrame:
    """For each year that holds reviews, figures to reconcile its content with, and its `files` and `bytes`."""
    per_file = (
        zone.read_with_files()
        .groupBy(YEAR_COLUMN, "file_path", "file_size")
        .agg(
            F.count("*").alias("review_count"),
            F.sum("score").alias("score_sum"),
            F.sum(F.zeroifnull(F.octet_length("review_text"))).alias("text_bytes"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    return per_file.groupBy(YEAR_COLUMN).agg(
        *(
            F.sum(name).alias(name)
            for name in ("review_count", "score_sum", "text_bytes")
        ),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each year that has more files than its size needs into even files of about the target size.

    Returns the `year_statistics` afterwards, with the number of `files_before` and `files_after`.
    """
    zone = lake.processed.existing()
    years = (
        compute_year_statistics(zone)
        .select(YEAR_COLUMN, "review_count", "files", "bytes")
        .collect()
    )
    needed = {
        year[YEAR_COLUMN]: math.ceil(year["bytes"] / target_file_bytes)
        for year in years
    }
    fragmented = [year for year in years if year["files"] > needed[year[YEAR_COLUMN]]]
    files_per_year = {
        year[YEAR_COLUMN]: needed[year[YEAR_COLUMN]] for year in fragmented
    }
    rewritten = zone.rewrite(
        files_per_year,
        lambda reviews: reviews,
        expected_rows=sum(year["review_count"] for year in fragmented),
        arrange=lambda reviews: _repartition_into_files(reviews, files_per_year),
    )
    lake.audit.record("compaction", {"rewritten": rewritten})

    files_before = _lookup_by_year({year[YEAR_COLUMN]: year["files"] for year in years})
    counts = {"files_before": files_before, "files_after": F.col("files")}
    return compute_year_statistics(zone).withColumns(counts).drop("files", "bytes")


def _repartition_into_files(
    reviews: DataFrame, files_per_year: Mapping[Year, int]
) -> DataFrame:
    """Give each year its own run of tasks, one per file, and deal its reviews to them by id."""
    first_tasks = dict(
        zip(
            files_per_year, accumulate(files_per_year.values(), initial=0), strict=False
        )
    )
    task = _lookup_by_year(first_tasks) + F.pmod(
        F.xxhash64("id"), _lookup_by_year(files_per_year)
    )
    return reviews.repartitionById(sum(files_per_year.values()), task.cast("int"))


def _lookup_by_year(numbers: Mapping[Year, int]) -> Column:
    """The number that belongs to a row's year, which may be the null year."""
    choices = [
        F.when(F.col(YEAR_COLUMN).eqNullSafe(year), number)
        for year, number in numbers.items()
    ]
    return F.coalesce(*choices, F.lit(None).cast("bigint"))
