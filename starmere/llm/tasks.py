"""Helpers for limiting the memory and disk usage of text processing jobs."""

from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starmere.settings import override_conf

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB unless the session already sets a size. A larger text gets its own batch.

    Tokenizing and hashing use about 20 times the text's size in memory. The setting is left in the session
    because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(_BATCH_BYTES))


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: pa.DataType, text: Column
) -> Column:
    """Apply `batch_fn` as an Arrow UDF, after converting nulls to empty strings and replacing invalid UTF-8."""
    use_small_batches(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return batch_fn(texts)

    valid_text = F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))
    return F.arrow_udf(process_batch, from_arrow_type(result_type))(valid_text)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each write, without waiting for garbage collection."""
    return override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")
