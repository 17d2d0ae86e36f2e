"""Test that every query with an exact result matches its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pyarrow as pa
import pytest

from earnspan.catalog import discover_queries
from earnspan.session import session_settings
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper()
    )
    for name, query in QUERIES.items()
    if not name.startswith("approx_") and ".learning." not in query.__module__
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


class QueryResult(NamedTuple):
    found: pa.Table
    expected: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_set(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, data_set, sample_data, messy_dir, empty_dir):
    """Yield futures for the selected queries, run concurrently since each leaves most cores idle.

    The messy tables are planned as if they were too large to broadcast.
    """
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[data_set]
    conf = CLUSTER_LIKE_CONF if data_set == "messy" else {}

    def run_query(name: str) -> QueryResult:
        with session_settings(sessions[name], conf):
            result_df = QUERIES[name](sessions[name], data_dir)
            actual = result_df.toArrow()
        return QueryResult(
            actual, run_sql(data_dir, STATEMENTS[name]), get_physical_plan(result_df)
        )

    selected_tests = {item.name for item in request.session.items}
    query_names = [
        name
        for name in STATEMENTS
        if f"test_agrees[{data_set}-{name}]" in selected_tests
    ]
    sessions = {name: spark.newSession() for name in query_names}
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_agrees(outcomes, data_set, name):
    actual, expected, plan = outcomes[name].result()
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or data_set != "messy"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("key_frequency", "n_rows"),
        ("products_per_subscription", "products"),
        ("customers_per_subscription", "customers"),
        ("revenue_by_use_case", "total_revenue_usd"),
        ("billing_period_distribution", "billing_period_days"),
    ],
)
def test_result_is_sorted_descending_with_nulls_first(spark, messy_dir, name, column):
    values = [row[column] for row in QUERIES[name](spark, messy_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=True
    )


def test_mart_is_sorted_ascending_with_nulls_last(spark, messy_dir):
    keys = [row[:3] for row in QUERIES["mrr_by_use_case"](spark, messy_dir).collect()]
    assert keys == sorted(
        keys, key=lambda key: [(value is None, value) for value in key]
    )
