"""Helpers for markers and single files, using the same Hadoop file system connectors as Spark's table writes."""

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark resolves it."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.isFile(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the `column=value` partition directories directly under `folder`."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def count_files(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    return (
        file_system.getContentSummary(hadoop_path).getFileCount()
        if file_system.exists(hadoop_path)
        else 0
    )


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or '' if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def copy_single_part(spark: SparkSession, folder: str, target: str) -> None:
    """Copy the only part file that Spark wrote to `folder` to the file `target`."""
    source_fs, pattern = _resolve_filesystem(spark, f"{folder}/part-*")
    target_fs, target_path = _resolve_filesystem(spark, target)
    (part_file,) = source_fs.globStatus(pattern)
    streams = source_fs.open(part_file.getPath()), target_fs.create(target_path, True)
    getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
        *streams, source_fs.getConf(), True
    )


class ManagedDirectory:
    """A directory created and owned by this object. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _resolve_filesystem(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self.path = path

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
