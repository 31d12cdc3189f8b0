"""Shared fixture for running named queries in tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gleanery.plans import discover_queries
from gleanery.sources.scratch import materialize


@pytest.fixture(scope="module")
def run(spark, tables):
    """Yield a function that returns a query's materialized result.

    Small tables leave most cores idle, so the other queries in the same module are submitted concurrently.
    """
    futures, executor = {}, ThreadPoolExecutor(4)

    def get_result(query):
        for candidate in [query, *discover_queries().values()]:
            if candidate.__module__ == query.__module__ and candidate not in futures:
                futures[candidate] = executor.submit(
                    lambda query_fn: materialize(query_fn(spark, tables.path)),
                    candidate,
                )
        return futures[query].result()

    yield get_result
    executor.shutdown(cancel_futures=True)
