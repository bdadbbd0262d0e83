"""Compare each query that has reference SQL against it on realistic, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from salescope.queries import (
    cleaning,
    dashboard,
    evaluation,
    features,
    history,
    profiling,
    reports,
    streams,
)
from tests.comparing import assert_matches_sql

CASES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        cleaning,
        dashboard,
        evaluation,
        features,
        history,
        profiling,
        reports,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
}
CASES["training_table_refresh"] = (
    history.training_table_refresh,
    history.TRAINING_TABLE_SQL,
)
CASES["customer_month_rollup"] = (
    history.customer_month_rollup,
    history.TRAINING_TABLE_SQL,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling_spark, given_dir, odd_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since each leaves most cores idle."""
    inputs = {
        "realistic": (spark, given_dir),
        "odd": (shuffling_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, tables: str) -> None:
        (query, reference_sql), (session, data_dir) = CASES[name], inputs[tables]
        assert_matches_sql(query(session, data_dir), reference_sql, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "odd", "empty"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
