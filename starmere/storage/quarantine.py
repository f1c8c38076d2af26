"""Quarantine invalid rows, partitioned by the rule they violate."""

from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmere.operators.quality import (
    REQUIRED_RULES,
    Rule,
    is_valid,
    count_nulls_per_column,
    get_rejected_rows,
)
from starmere.storage.tables import rebalance_partitions, read_table, write_table


@dataclass(frozen=True)
class ValidationResult:
    """The valid and quarantined rows of a table, with the counts collected during validation."""

    valid: DataFrame
    quarantined: DataFrame
    raw_rows: int
    quarantined_rows: int
    null_counts: dict[str, int]

    @property
    def valid_rows(self) -> int:
        return self.raw_rows - self.quarantined_rows


def validate(
    df: DataFrame, path: str, rules: Sequence[Rule] = REQUIRED_RULES
) -> ValidationResult:
    """Split `df` into valid and invalid rows, overwriting the quarantine at `path` with the invalid ones.

    The row count and per-column null counts are collected in the same pass that writes the quarantine.
    """
    observation = Observation()
    aggregates = F.count("*").alias("rows"), count_nulls_per_column(df.columns).alias(
        "nulls"
    )
    rejected_df = get_rejected_rows(df.observe(observation, *aggregates), rules)
    quarantined_count = write_table(rejected_df, path, partition_by=["rule"])["rows"]
    try:
        metrics = observation.get
    except Py4JJavaError:
        # If the schema alone proves that no row can violate a rule, Spark skips the scan and collects no metrics.
        metrics = df.agg(*aggregates).first()
    return ValidationResult(
        valid=df.filter(is_valid(rules)),
        quarantined=read_table(df.sparkSession, path, rejected_df.schema),
        raw_rows=metrics["rows"],
        quarantined_rows=quarantined_count,
        null_counts=dict(metrics["nulls"]),
    )


def quarantine_batches(
    feed: DataFrame, path: str, rules: Sequence[Rule] = REQUIRED_RULES
) -> int:
    """Quarantine a feed's invalid rows by rule and batch, overwriting only the partitions that receive rows."""
    partition_columns = ["rule", "batch_id"]
    rejected_df = rebalance_partitions(
        get_rejected_rows(feed, rules), *partition_columns
    )
    return write_table(
        rejected_df, path, mode="replace_partitions", partition_by=partition_columns
    )["rows"]
