"""Compare each query with its reference SQL on the sample snapshot, edge-case rows with hot keys, and empty tables.

For the edge-case rows, all size limits are lowered to force each operator onto its large-data code path, and the
session time zone is not UTC. Queries without reference SQL are only smoke-tested; their results are tested elsewhere.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

import starmere.queries
from starmere import settings
from tests.compare import assert_matches_sql

_EDGE_CASE_SETTINGS = {
    settings.BROADCAST_BYTES.key: 200,
    settings.HOT_KEY_ROWS.key: 5,
    settings.TILE_ROWS.key: 4,
    settings.MAX_EVENT_SETS.key: 40,
    settings.WHOLE_FILE_BYTES.key: 1000,
    settings.WHOLE_TEXT_BYTES.key: 1000,
    settings.CHUNK_LINES.key: 3,
    "spark.sql.session.timeZone": "America/St_Johns",
}


def _find_queries() -> dict[str, tuple[Callable, str | None]]:
    queries = {}
    for module_info in pkgutil.iter_modules(
        starmere.queries.__path__, "starmere.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = function, getattr(module, f"{name.upper()}_SQL", None)
    return queries


QUERIES = _find_queries()


def _check_query(spark: SparkSession, name: str, data_dir: str) -> None:
    query, reference_sql = QUERIES[name]
    result_df = query(spark, data_dir)
    if reference_sql:
        assert_matches_sql(result_df, reference_sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Run the selected query checks concurrently, since no single query saturates the cores on so few rows."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ExitStack() as stack:
        if request.param == "odd":
            for key, value in _EDGE_CASE_SETTINGS.items():
                stack.enter_context(settings.override_conf(spark, key, value))
        pool = ThreadPoolExecutor(6)
        stack.callback(pool.shutdown, cancel_futures=True)
        query_names = [
            params["name"]
            for params in selected_params
            if params["checks"] == request.param
        ]
        yield {
            name: pool.submit(_check_query, spark, name, data_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks: dict[str, Future], name: str) -> None:
    checks[name].result()
