"""Read CSV files of any size and with any header as chunks.

A chunk is a sequence of complete records from one file. Its columns are `file_path`, `header` (the names in
the file's first record) and `records` (its data records as text). Every file yields at least one chunk; an
unopened file yields one with a null header. The `passage` column orders the chunks of a large file in a directory.

A small file is a single chunk and needs no shuffle. A large file is read in splits like plain text, and its
lines are regrouped so that no chunk starts inside a quoted cell. This lets even a single file with line
breaks inside quotes be parsed in parallel across the cluster.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmere import settings
from starmere.functions.csv_text import (
    ends_inside_quotes,
    parse_header_names,
    split_records,
    strip_byte_order_mark,
)
from starmere.operators.skew import lookup_join
from starmere.sources.landing import list_files, read_skipped_files, is_spark_readable
from starmere.storage.files import is_file, qualify_path
from starmere.storage.scratch import ScratchDirectory

_SCHEME_AND_AUTHORITY = r"^[\w+.-]+:(//[^/]*)?"
_MAX_SLICE_LENGTH = 1 << 30
_BLOCK_START = "_metadata.file_block_start"
_CHUNK_ID_TYPE = "struct<split_start: bigint, run: bigint>"


def read_chunks(
    spark: SparkSession, folder: str, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Recursively read each file under `folder` once as chunks, without partition discovery.

    A single listing detects large files and files that Spark skips. If there are none, one plain scan is enough.
    """
    scratch = scratch or ScratchDirectory(spark)
    size = F.col("size_bytes")
    is_small_readable = is_spark_readable(F.col("file_path"), size) & (
        size <= settings.WHOLE_FILE_BYTES.get(spark)
    )
    listing, metrics = scratch.keep_measured(
        list_files(spark, folder).filter(~is_small_readable), largest=F.max(size)
    )
    has_large_files = is_file(spark, folder) or (
        metrics["largest"] or 0
    ) > settings.WHOLE_FILE_BYTES.get(spark)
    scan_df = (
        scan_text(spark, folder)
        if has_large_files
        else _scan_files(spark, folder, whole=True)
    )
    return chunk_scan(
        scan_df, listing if metrics["rows"] else None, folder, has_large_files, scratch
    )


def chunk_archive(archive: DataFrame) -> DataFrame:
    """Chunk an archive table that stores one file per row in the columns `file_path` and `file_text`.

    Only the records of large files are shuffled, so that their cells are parsed by more than one task.
    """
    spark = archive.sparkSession
    files = archive.select("file_path", F.col("file_text").alias("text"))
    is_large = F.octet_length("text") > settings.WHOLE_TEXT_BYTES.get(spark)
    chunk_size = settings.CHUNK_LINES.get(spark)
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("records"), F.lit(1)), F.lit(chunk_size)
    )
    record_slices = F.transform(
        chunk_starts, lambda start: F.slice("records", start, chunk_size)
    )
    large_file_chunks = (
        _chunk_whole_files(files.filter(is_large))
        .select(
            "file_path",
            "header",
            F.posexplode_outer(record_slices).alias("piece", "records"),
        )
        .repartition(settings.get_shuffle_partitions(spark), "file_path", "piece")
    )
    return _chunk_whole_files(files.filter(~is_large)).unionByName(
        large_file_chunks.drop("piece")
    )


def scan_text(
    spark: SparkSession, folder: str, *, streaming: bool = False
) -> DataFrame:
    """Scan `folder` into a `text` column: small files whole, and large files line by line with `split_start`."""
    whole_files, lines = (
        _scan_files(spark, folder, whole=whole, streaming=streaming)
        for whole in (True, False)
    )
    return whole_files.unionByName(lines)


def chunk_scan(
    scan_df: DataFrame,
    listing: DataFrame | None,
    folder: str,
    has_large_files: bool,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Chunk the output of `scan_text`, or one micro-batch of it, plus the files in `listing` that the scan skips."""
    if listing is not None:
        scan_df = scan_df.unionByName(
            read_skipped_files(
                listing, folder, settings.WHOLE_FILE_BYTES.get(scan_df.sparkSession)
            )
        )
    is_line = F.col("split_start").isNotNull()
    chunks = _chunk_whole_files(scan_df.filter(~is_line)).withColumn(
        "passage", F.lit(None).cast(_CHUNK_ID_TYPE)
    )
    return (
        chunks.unionByName(_chunk_lines(scan_df.filter(is_line), scratch))
        if has_large_files
        else chunks
    )


def _scan_files(
    spark: SparkSession, folder: str, *, whole: bool, streaming: bool = False
) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    path = _relative_path(qualify_path(spark, folder))
    size = F.col("_metadata.file_size")
    is_small = size <= settings.WHOLE_FILE_BYTES.get(spark)
    options, split_start = (
        ({"wholetext": True}, F.lit(None))
        if whole
        else ({"lineSep": "\n"}, F.col(_BLOCK_START))
    )
    return (
        reader.text(folder, recursiveFileLookup=True, **options)
        .filter(is_spark_readable(path, size) & (is_small if whole else ~is_small))
        .select(
            path.alias("file_path"),
            split_start.cast("bigint").alias("split_start"),
            F.col("value").alias("text"),
        )
    )


def _chunk_whole_files(files: DataFrame) -> DataFrame:
    text = strip_byte_order_mark(F.col("text"))
    header = F.when(F.col("text").isNotNull(), parse_header_names(text))
    return files.select(
        "file_path", header.alias("header"), _extract_data_records(text, F.lit(True))
    )


def _chunk_lines(lines: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Group lines into blocks, reassigning continuation lines to the block where their record starts."""
    line_no, text = F.col("line_no"), F.col("text")
    lines_per_block = settings.CHUNK_LINES.get(lines.sparkSession)
    numbered_lines = scratch.keep(
        lines.withColumn("line_no", F.monotonically_increasing_id()).select(
            "file_path",
            F.struct(
                "split_start", F.expr(f"line_no div {lines_per_block}").alias("run")
            ).alias("block"),
            line_no,
            ends_inside_quotes(text, starts_inside=False).alias("opens"),
            ends_inside_quotes(text, starts_inside=True).alias("stays_open"),
            (~text.isin("", "\r")).alias("has_content"),
            text,
        )
    )
    blocks = scratch.keep(_link_blocks(_summarise_blocks(numbered_lines)))
    continuations = blocks.filter("starts_open").select(
        "file_path", "block", "home", "first_close"
    )
    is_continuation = F.col("home").isNotNull() & (
        line_no <= F.coalesce("first_close", line_no)
    )
    chunked_lines = lookup_join(
        numbered_lines, continuations, ["file_path", "block"], "left", scratch=scratch
    ).select(
        "file_path",
        F.when(is_continuation, F.col("home"))
        .otherwise(F.col("block"))
        .alias("passage"),
        F.struct("block", line_no, text).alias("line"),
    )

    first_chunks = (
        blocks.filter("has_content")
        .groupBy("file_path")
        .agg(F.min("block").alias("passage"))
    )
    first_chunk_lines = lookup_join(
        chunked_lines,
        first_chunks,
        ["file_path", "passage"],
        "left_semi",
        scratch=scratch,
    )
    headers = _concat_lines(first_chunk_lines).select(
        "file_path",
        F.col("passage").alias("first_passage"),
        parse_header_names(text).alias("header"),
    )
    return lookup_join(
        _concat_lines(chunked_lines), headers, ["file_path"], "left", scratch=scratch
    ).select(
        "file_path",
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        _extract_data_records(text, F.col("passage") == F.col("first_passage")),
        "passage",
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Summarise how each block changes the quote state (inside a quoted cell or not), for any initial state.

    A line preserves the state, toggles it, or resets it to a fixed value. A block's final state is the one
    set by its last reset, or its initial state if there is none, with all subsequent toggles applied.
    """
    line_no = F.col("line_no")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    reset_line_no = F.when(opens == stays_open, line_no)
    summaries = lines.groupBy("file_path", "block").agg(
        F.max_by(opens.cast("int"), reset_line_no).alias("forced"),
        F.coalesce(F.max(reset_line_no), F.lit(-1)).alias("forced_at"),
        F.collect_list(F.when(opens & ~stays_open, line_no)).alias("flips"),
        F.min(F.when(~stays_open, line_no)).alias("first_close"),
        F.bool_or("has_content").alias("has_content"),
    )
    return summaries.withColumn(
        "flips", F.size(F.filter("flips", lambda line: line > F.col("forced_at")))
    )


def _link_blocks(summaries: DataFrame) -> DataFrame:
    """Propagate quote state through each file to find blocks that start mid-record, and where that record began."""
    preceding = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_flips = F.col("earlier_flips")
    last_reset = F.last(F.col("forced") - earlier_flips, ignorenulls=True).over(
        preceding
    )
    starts_in_quotes = F.pmod(F.zeroifnull(last_reset) + earlier_flips, F.lit(2)) == 1
    can_start_records = ~F.col("starts_open") | F.col("first_close").isNotNull()
    return (
        summaries.withColumn(
            "earlier_flips", F.coalesce(F.sum("flips").over(preceding), F.lit(0))
        )
        .withColumn("starts_open", starts_in_quotes)
        .withColumn(
            "home", F.max(F.when(can_start_records, F.col("block"))).over(preceding)
        )
    )


def _concat_lines(chunked_lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list("line"))["text"]
    return chunked_lines.groupBy("file_path", "passage").agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )


def _extract_data_records(text: Column, has_header: Column) -> Column:
    return F.slice(
        split_records(text), F.when(has_header, 2).otherwise(1), _MAX_SLICE_LENGTH
    ).alias("records")


def _relative_path(root: str) -> Column:
    """Return the scanned file's URL-decoded path relative to `root`, or its name if `root` is the file itself."""
    encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_AUTHORITY, "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root_path = re.sub(_SCHEME_AND_AUTHORITY, "", root).rstrip("/")
    relative_path = F.substr(path, F.lit(len(root_path) + 2))
    return F.when(path == root_path, F.substring_index(path, "/", -1)).otherwise(
        relative_path
    )
