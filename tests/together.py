"""Helpers for running small queries concurrently, since a single query leaves most cores idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from decant.catalogue import Query
from decant.session import materialize


def get_selected_names(request: pytest.FixtureRequest, test_func: Callable) -> set[str]:
    """Return the ``name`` parameter values selected for ``test_func`` in this pytest session."""
    return {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }


def materialize_queries(
    spark: SparkSession,
    queries: Mapping[str, Query],
    query_names: Iterable[str],
    data_dir: str,
) -> dict[str, Future[DataFrame]]:
    """Materialize the named queries concurrently and return a future with each query's result or exception."""

    def materialize_query(name: str) -> DataFrame:
        return materialize(queries[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(materialize_query, name) for name in query_names}
