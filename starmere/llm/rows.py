"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate IDs. Keys sort by ID, nulls first.

    Both fields are declared nullable so that the key's schema is unchanged after being written and read back.
    """
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(
        F.when(F.col("doc_id").isNotNull(), F.col("doc_id")).alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def wrap_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct so their names cannot collide with the added `temp_columns`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing any existing columns with the same names."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, where array functions would otherwise recompute it per element."""
    return F.transform(F.array(value), body)[0]
