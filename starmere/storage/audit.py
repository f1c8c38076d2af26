"""Audit table of the row counts read, dropped and written by each stage of each run."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from starmere.storage import files
from starmere.storage.tables import create_empty_table, read_table

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    StructType()
    .add("run_id", StringType())
    .add("stage", StringType())
    .add("metric", StringType())
    .add("row_count", LongType())
    .add("recorded_at", TimestampType())
)


@dataclass(frozen=True)
class AuditLog:
    """Audit log partitioned by run and stage. Earlier runs are kept; rerunning a stage overwrites its partition."""

    spark: SparkSession
    path: str
    run_id: str

    def record(self, stage: str, counts: Mapping[str, int]) -> None:
        """Record a stage's row counts. Jobs call this last, so it also marks the stage as finished."""
        log.info("run %s, stage %s: %s", self.run_id, stage, dict(counts))
        table = pa.table(
            {"metric": list(counts), "row_count": pa.array(counts.values(), pa.int64())}
        )
        entries = self.spark.createDataFrame(table).withColumn(
            "recorded_at", F.current_timestamp()
        )
        entries.coalesce(1).write.mode("overwrite").parquet(self._partition(stage))

    def has_finished(self, stage: str) -> bool:
        return files.is_committed(self.spark, self._partition(stage))

    def all_runs(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_table(self.spark, AUDIT_SCHEMA)
        return read_table(self.spark, self.path, AUDIT_SCHEMA)

    def this_run(self) -> DataFrame:
        return self.all_runs().filter(F.col("run_id") == self.run_id)

    def _partition(self, stage: str) -> str:
        return f"{self.path}/run_id={self.run_id}/stage={stage}"
