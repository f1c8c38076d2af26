"""Fault injection helpers that abort a job mid-run to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.storage import switched

_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def inject_failure(owner: object, name: str, *, after: bool = False) -> Iterator[None]:
    """Raise just before, or just `after`, the first call to a function or method, and assert the block fails."""
    original = getattr(owner, name)

    def fail(*args: object, **kwargs: object) -> None:
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, fail)
        yield


@contextmanager
def inject_write_failure() -> Iterator[None]:
    """Fail a Spark task during a curated table write, and assert the block fails."""
    original = switched.write_table

    def write_with_failure(df: DataFrame, path: str) -> None:
        original(
            df.filter(
                F.assert_true(F.spark_partition_id() < 0, _FAILURE_MESSAGE).isNull()
            ),
            path,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(switched, "write_table", write_with_failure)
        yield
