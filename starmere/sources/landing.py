"""List, read and write the files of a landing directory on the executors.

Spark's file sources skip empty files and names that start with '_' or '.', fail on names with a colon, and
cannot write a file under a given name. These functions handle those cases using Arrow's file systems (local
or mounted directories, HDFS and the common object stores).
"""

import codecs
import io
import os
import posixpath
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyarrow.parquet import read_schema
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.storage.files import qualify_path

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Paths that Spark's readers skip. A segment that starts with '_' is hidden only if it contains no '='.
HIDDEN_PATH = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)"

_ENTRIES = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_ENTRY_COLUMNS = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_TEXTS = pa.schema(
    {"file_path": pa.string(), "split_start": pa.int64(), "text": pa.string()}
)
_TEXT_COLUMNS = "file_path string, split_start bigint, text string"
_DELIVERY = r"(?i)\.(csv|txt)\z"
_ENTRIES_PER_BATCH = 10_000
_SHARED_OUT_LEVELS = 2


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under `folder` with its relative `file_path`, `size_bytes` and `modified_at` in UTC.

    Entries in the first two levels are repartitioned across all tasks, which stat them and list them recursively.
    """
    location = qualify_path(spark, folder)
    num_partitions = spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).select(
        F.lit("").alias("file_path"), F.lit(True).alias("is_folder")
    )
    for _ in range(_SHARED_OUT_LEVELS):
        entries = entries.mapInArrow(
            partial(_expand_folders, location, 1), _ENTRY_COLUMNS
        ).repartition(num_partitions, "file_path")
    return entries.mapInArrow(
        partial(_expand_folders, location, sys.maxsize), _ENTRY_COLUMNS
    ).drop("is_folder")


def with_logged_arrivals(
    listing: DataFrame, arrival_log: DataFrame | None
) -> DataFrame:
    """Override `modified_at` with the logged arrival time, if any, because copying a file resets its mtime."""
    if arrival_log is None:
        return listing
    arrival_times = arrival_log.select(
        "file_path", F.col("modified_at").alias("logged_at")
    )
    return (
        listing.join(arrival_times, "file_path", "left")
        .withColumn("modified_at", F.coalesce("logged_at", "modified_at"))
        .drop("logged_at")
    )


def build_manifest(
    spark: SparkSession, folder: str, arrival_log: DataFrame | None = None
) -> DataFrame:
    """Return one row per file in a landing directory, with its parent directory, name, size and arrival time."""
    return with_logged_arrivals(list_files(spark, folder), arrival_log).select(
        "file_path",
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def is_spark_readable(file_path: Column, size_bytes: Column) -> Column:
    """Check whether Spark's built-in readers can read a file. `read_skipped_files` handles exactly the rest.

    Hadoop interprets the text before a colon in a file name as a URL scheme.
    """
    return (
        (size_bytes > 0)
        & ~file_path.rlike(HIDDEN_PATH)
        & ~F.substring_index(file_path, "/", -1).contains(":")
    )


def read_skipped_files(
    listing: DataFrame, folder: str, whole_file_bytes: int
) -> DataFrame:
    """Read the listed files that Spark skips into `text`, either whole or line by line with `split_start`.

    A hidden file without a .csv or .txt extension (case-insensitive) is treated as a marker, checksum or
    partial upload. It is not opened, but is returned with null text so that jobs can log it.
    """
    spark = listing.sparkSession
    location = qualify_path(listing.sparkSession, folder)
    path = F.col("file_path")
    size = F.col("size_bytes")
    split_bytes = max(whole_file_bytes, 1)

    def read_splits(batches: Batches) -> Batches:
        file_system, root = _resolve_filesystem(location)
        for split in (row for batch in batches for row in batch.to_pylist()):
            texts = [None]
            if split["is_delivery"]:
                with file_system.open_input_file(
                    f"{root}/{split['file_path']}"
                ) as source:
                    start = split["split_start"]
                    buffers = (
                        [source.read()]
                        if start is None
                        else _read_lines_in_range(source, start, start + split_bytes)
                    )
                    texts = [buffer.decode(errors="replace") for buffer in buffers]
            yield pa.RecordBatch.from_pylist(
                [split | {"text": text} for text in texts], _TEXTS
            )

    is_data_file = ~path.rlike(HIDDEN_PATH) | path.rlike(_DELIVERY)
    split_starts = F.when(
        is_data_file & (size > whole_file_bytes),
        F.sequence(F.lit(0), size - 1, F.lit(split_bytes)),
    )
    return (
        listing.filter(~is_spark_readable(path, size))
        .select(
            path,
            is_data_file.alias("is_delivery"),
            F.explode_outer(split_starts).alias("split_start"),
        )
        .repartition(spark.sparkContext.defaultParallelism, "file_path", "split_start")
        .mapInArrow(read_splits, _TEXT_COLUMNS)
    )


def with_parquet_columns(listing: DataFrame, folder: str) -> DataFrame:
    """Return each listed `file_path` with the `columns` from its Parquet footer (empty for non-Parquet files)."""
    location = qualify_path(listing.sparkSession, folder)

    def read_footers(batches: Batches) -> Batches:
        file_system, root = _resolve_filesystem(location)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            column_names = []
            with suppress(pa.ArrowInvalid):
                column_names = read_schema(
                    f"{root}/{path}", filesystem=file_system
                ).names
            yield pa.record_batch(
                {
                    "file_path": [path],
                    "columns": pa.array([column_names], pa.list_(pa.string())),
                }
            )

    return listing.select("file_path").mapInArrow(
        read_footers, "file_path string, columns array<string>"
    )


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each row (`file_path`, `modified_at`, `file_text`) of an archive table as a file under `folder`.

    Task retries are idempotent. Modification times are restored where the file system supports it.
    """
    spark = archive.sparkSession
    location = qualify_path(spark, folder)
    file_system, root = _resolve_filesystem(location)
    file_system.create_dir(root)

    def write_files(batches: Batches) -> Batches:
        file_system, root = _resolve_filesystem(location)
        for batch in batches:
            for path, modified_at, text in zip(*batch.columns, strict=True):
                target = posixpath.normpath(f"{root}/{path.as_py()}")
                if not target.startswith(f"{root}/"):
                    raise ValueError(
                        f"An archived path leads out of the landing folder: {path}"
                    )
                file_system.create_dir(posixpath.dirname(target))
                with file_system.open_output_stream(target, compression=None) as sink:
                    sink.write(text.as_buffer())
                if isinstance(file_system, fs.LocalFileSystem):
                    os.utime(target, ns=(modified_at.value * 1000,) * 2)
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = archive.select("file_path", "modified_at", "file_text").mapInArrow(
        write_files, "files bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(//[^/]*|)(.*)", location, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}{quote(path)}"
    )


def _read_lines_in_range(
    source: pa.NativeFile, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range [`start`, `end`), without line feeds or a byte-order mark."""
    reader = io.BufferedReader(source, 1 << 20)
    if start:
        reader.seek(start - 1)
        start += len(reader.readline()) - 1
    while start < end and (line := reader.readline()):
        yield (line if start else line.removeprefix(codecs.BOM_UTF8)).removesuffix(
            b"\n"
        )
        start += len(line)


def _expand_folders(location: str, levels: int, batches: Batches) -> Batches:
    """Replace each directory entry with its contents, up to `levels` deep, yielding batches of bounded size."""
    file_system, root = _resolve_filesystem(location)

    def walk(entry: dict, remaining_levels: int) -> Iterator[dict]:
        path = posixpath.join(root, entry["file_path"])
        if remaining_levels and entry.get("is_folder") is None:
            entry = _build_listing_entry(
                entry["file_path"], file_system.get_file_info(path)
            )
        if entry and remaining_levels and entry["is_folder"]:
            for child in _list_children(file_system, path, entry["file_path"]):
                yield from walk(child, remaining_levels - 1)
        elif entry:
            yield entry

    input_entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = (
        entry for input_entry in input_entries for entry in walk(input_entry, levels)
    )
    while entries := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRIES)


def _list_children(
    file_system: fs.FileSystem, folder: str, relative_dir: str
) -> Iterator[dict]:
    """Yield a directory's entries: paths only if local or mounted (any task can stat them), else with metadata."""
    if not relative_dir and file_system.get_file_info(folder.rstrip("/")).is_file:
        return
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as children:
            yield from (
                {"file_path": posixpath.join(relative_dir, child.name)}
                for child in children
            )
    else:
        infos = file_system.get_file_info(fs.FileSelector(folder))
        yield from filter(
            None,
            (
                _build_listing_entry(posixpath.join(relative_dir, info.base_name), info)
                for info in infos
            ),
        )


def _build_listing_entry(path: str, info: fs.FileInfo) -> dict | None:
    """Return a listing row, or None if the path no longer exists or is neither a file nor a directory."""
    if info.is_file:
        return {
            "file_path": path,
            "is_folder": False,
            "size_bytes": info.size,
            "modified_at": info.mtime_ns // 1000,
        }
    return (
        {"file_path": path, "is_folder": True}
        if info.type == fs.FileType.Directory
        else None
    )
