"""Temporary lakes in the shared scratch directory for running jobs against snapshot tables."""

import atexit
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from starmere.lake import Lake
from starmere.sources.landing import unpack_archive
from starmere.sources.snapshot import Snapshot
from starmere.storage.scratch import ScratchDirectory


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with its own databases to isolate concurrent runs. It is cleaned up at exit."""
    lake = Lake(
        spark,
        ScratchDirectory(spark).new_path(),
        database=f"sandbox_{uuid.uuid4().hex}",
    )
    atexit.register(_drop_databases, lake)
    return lake


def restore_lake(snapshot: Snapshot) -> Lake:
    """Create a lake and load its processed zone from the snapshot, partitioned by year."""
    lake = create_empty_lake(snapshot.spark)
    lake.processed.replace(snapshot.processed, arrange=None)
    return lake


def restore_landing_folder(snapshot: Snapshot) -> str:
    """Unpack the snapshot's landing files into a new directory and return its path."""
    landing_dir = ScratchDirectory(snapshot.spark).new_path()
    unpack_archive(snapshot.landing_archive, landing_dir)
    return landing_dir


def _drop_databases(lake: Lake) -> None:
    """Drop the lake's databases, ignoring errors because the session and its catalog may already be stopped."""
    with suppress(Py4JError, PySparkException, OSError):
        for database in (lake.report_database, lake.database):
            if lake.spark.catalog.databaseExists(database):
                lake.spark.sql(f"DROP DATABASE {database} CASCADE")
