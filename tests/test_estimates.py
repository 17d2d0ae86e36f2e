"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from earnspan.profiling import queries
from earnspan.profiling.estimates import estimate_frequent_values
from earnspan.revenue.sql import VALID_PERIOD_INVOICES, explode_months_sql
from earnspan.sources.sql import INVOICES
from tests.support import rows_of, run_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, sample_data, messy_dir, empty_dir) -> str:
    data_dirs = {
        "sample": str(sample_data / "sf0.1"),
        "messy": messy_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_paying_customer_estimates_are_within_five_percent(spark, data_dir):
    paying_customers_sql = f"""
        SELECT DISTINCT {explode_months_sql("billing_start_date", "billing_end_date")},
            use_case, customer_id
        FROM {VALID_PERIOD_INVOICES} NATURAL LEFT JOIN subscriptions NATURAL LEFT JOIN schools
        WHERE amount_usd > 0 AND customer_id IS NOT NULL"""
    customers = defaultdict(set)
    for month, use_case, customer_id in rows_of(
        run_sql(data_dir, paying_customers_sql)
    ):
        customers[month.year * 12 + month.month, use_case].add(customer_id)

    estimates = rows_of(queries.approx_paying_customers(spark, data_dir))
    assert len(estimates) == len(customers)
    for month, use_case, *estimated_counts in estimates:
        trailing_year = [
            customers[month.year * 12 + month.month - lag, use_case]
            for lag in range(12)
        ]
        for estimate, exact in zip(
            estimated_counts,
            [trailing_year[0], set().union(*trailing_year)],
            strict=True,
        ):
            assert exact and abs(estimate - len(exact)) <= max(2, 0.05 * len(exact))


def test_percentiles_are_observed_amounts_within_one_percent_rank_error(
    spark, data_dir
):
    amounts_sql = f"""
        SELECT product_id, year(invoice_date), list(amount_usd) FROM {INVOICES}
        WHERE amount_usd > 0 AND invoice_date IS NOT NULL GROUP BY ALL"""
    estimates = rows_of(queries.approx_amount_percentiles(spark, data_dir))
    exact_rows = rows_of(run_sql(data_dir, amounts_sql))
    for estimate_row, (*group_key, amounts) in zip(estimates, exact_rows, strict=True):
        assert estimate_row[:3] == (*group_key, len(amounts))
        for quantile, estimate in zip(
            (0.1, 0.5, 0.9, 0.99), estimate_row[3:], strict=True
        ):
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)


def assert_finds_heavy_hitters(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    heavy_hitters = {value for value, n in exact_counts.items() if n >= 0.005 * total}
    assert heavy_hitters <= {value for value, _, _ in estimates}
    for value, n_rows, total_rows in estimates:
        assert total_rows == total and exact_counts[value] >= 0.004 * total
        assert abs(n_rows - exact_counts[value]) <= 0.001 * total


def test_finds_all_frequent_customers(spark, data_dir):
    counts_sql = "SELECT customer_id, count(*) FROM invoices WHERE customer_id IS NOT NULL GROUP BY ALL"
    estimates = rows_of(queries.approx_frequent_customers(spark, data_dir))
    assert_finds_heavy_hitters(
        estimates, Counter(dict(rows_of(run_sql(data_dir, counts_sql))))
    )


def test_sketch_merge_retains_frequent_values_at_threshold(spark):
    value_expr = """CASE WHEN id % 1000 < 5 THEN '' WHEN id < 1500 THEN 'clustered'
        WHEN id % 10000 BETWEEN 10 AND 48 THEN 'just too rare' ELSE string(id) END AS value"""
    df = spark.range(200_000, numPartitions=6).selectExpr(value_expr)
    exact_counts = Counter(value for (value,) in rows_of(df))
    assert_finds_heavy_hitters(
        rows_of(estimate_frequent_values(df, "value")), exact_counts
    )
