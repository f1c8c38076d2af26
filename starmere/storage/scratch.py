"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts the lineage of a plan, and tells the optimizer
how large it is.
"""

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress
from typing import Any, Self

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession

from starmere.storage.files import ManagedDirectory
from starmere.storage.tables import read_table, write_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="starmere-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchDirectory:
    """A temporary directory for intermediate tables.

    As a context manager, it is removed when the block exits. Otherwise it is kept until the program exits,
    so that lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedDirectory(
            spark, f"{get_checkpoint_dir(spark)}/starmere-{uuid.uuid4().hex}"
        )
        atexit.register(self._remove_at_exit)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        atexit.unregister(self._remove_at_exit)
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` as a scratch table and return a DataFrame that reads from it."""
        return self.keep_measured(rows)[0]

    def keep_measured(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `keep`, but also return the row count and the aggregates observed during the write."""
        path = self.new_path()
        metrics = write_table(rows, path, **measures)
        return read_table(self.spark, path, rows.schema), metrics

    def _remove_at_exit(self) -> None:
        """Attempt cleanup at exit. The directory is left in place if the JVM has already shut down."""
        with suppress(Py4JError, OSError):
            self._folder.remove()
