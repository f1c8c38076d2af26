"""Read and write Parquet tables, collecting metrics during each write."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmere.functions.columns import quoted_col

WriteMode = Literal["replace", "replace_partitions", "append"]

# Hadoop's committer publishes everything in the directory for its attempt ID, which always defaults
# to 0. A unique ID prevents an append from committing stale task output left by a killed job.
_COMMIT_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


def write_table(
    rows: DataFrame,
    path: str,
    *,
    mode: WriteMode = "replace",
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
    **measures: Column,
) -> dict[str, Any]:
    """Write Parquet and return the row count under the key `rows`, along with any aggregates in `measures`.

    `replace_partitions` overwrites only the partitions that receive rows. Metrics are observed in the
    write stage, where Spark counts each partition once regardless of task retries.
    """
    observation = Observation()
    aggregates = [
        measure.alias(name)
        for name, measure in {"rows": F.count("*"), **measures}.items()
    ]
    (
        rows.observe(observation, *aggregates)
        .write.mode("append" if mode == "append" else "overwrite")
        .option(
            "partitionOverwriteMode",
            "dynamic" if mode == "replace_partitions" else "static",
        )
        .option(_COMMIT_ATTEMPT_KEY, secrets.randbelow(2**31))
        .options(**(options or {}))
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return observation.get


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the column order and types of `schema`, even if it is empty."""
    return (
        spark.read.schema(schema).parquet(path).select(*map(quoted_col, schema.names))
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def rebalance_partitions(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows for evenly sized output files. Spark splits skewed partitions and coalesces small ones."""
    return rows.hint("rebalance", *partition_columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
