"""Test that per-customer reports scale their aggregation task count with the input size."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from earnspan.customers import queries
from earnspan.operators import skew
from tests.support import invoice, rows_of, collect_stage_metrics, write_sources

NUM_CUSTOMERS = 2000


@pytest.fixture
def run(spark, tmp_path, monkeypatch, as_on_a_cluster):
    """Return a query runner for a single input file whose size requires 16 tasks.

    The runner returns the result rows and the maximum rows per task across stages that use
    execution memory. Every customer pays one dollar per day throughout 2024.
    """
    invoices = [
        invoice(
            "2024-01-01",
            "2024-12-31",
            "366",
            customer_id=str(n),
            subscription_id=str(n),
        )
        for n in range(NUM_CUSTOMERS)
    ]
    data_dir = write_sources(tmp_path, invoices=invoices)
    bytes_per_partition = Path(data_dir, "invoices.parquet").stat().st_size / 16
    monkeypatch.setitem(vars(skew), "_GROUPED_BYTES_PER_PARTITION", bytes_per_partition)
    return measuring(spark, data_dir)


@pytest.fixture
def run_on_long_periods(spark, tmp_path, monkeypatch, as_on_a_cluster):
    """Return a query runner for a tiny file of three-year invoices.

    The number of monthly slices, rather than the file size, requires 16 tasks.
    """
    invoices = [
        invoice("2024-01-01", "2026-12-31", "1096", customer_id=str(n))
        for n in range(NUM_CUSTOMERS)
    ]
    monkeypatch.setitem(
        vars(skew), "_GROUPED_ROWS_PER_PARTITION", 36 * NUM_CUSTOMERS / 16
    )
    return measuring(spark, write_sources(tmp_path, invoices=invoices))


@pytest.fixture
def run_on_a_dense_file(spark, tmp_path, monkeypatch, as_on_a_cluster):
    """Return a query runner for a single input split that feeds over 200 tasks.

    Each customer has 20 invoices, all for January.
    """
    invoices = [
        invoice("2024-01-01", "2024-01-31", "31", customer_id=str(n))
        for n in range(NUM_CUSTOMERS)
    ]
    monkeypatch.setitem(
        vars(skew), "_GROUPED_ROWS_PER_PARTITION", 20 * NUM_CUSTOMERS / 210
    )
    return measuring(spark, write_sources(tmp_path, invoices=20 * invoices))


@pytest.fixture
def run_on_distinct_prices(spark, tmp_path, monkeypatch, as_on_a_cluster):
    """Return a query runner for invoices with a distinct price per customer.

    Prices range from 2,001 to 4,000 dollars per day throughout 2024.
    """
    invoices = [
        invoice("2024-01-01", "2024-12-31", str(366 * (2001 + n)), customer_id=str(n))
        for n in range(NUM_CUSTOMERS)
    ]
    monkeypatch.setitem(
        vars(skew), "_GROUPED_ROWS_PER_PARTITION", 12 * NUM_CUSTOMERS / 16
    )
    return measuring(spark, write_sources(tmp_path, invoices=invoices))


def measuring(spark, data_dir: str):
    def run_with_metrics(query) -> tuple[list[tuple], float]:
        rows = []
        stages = collect_stage_metrics(
            spark, lambda: rows.extend(rows_of(query(spark, data_dir)))
        )
        return rows, max(
            max(stage.shuffleReadRecords(), stage.shuffleWriteRecords())
            / stage.numTasks()
            for stage in stages
            if stage.peakExecutionMemory()
        )

    return run_with_metrics


def test_active_customers_daily(run):
    rows, max_rows_per_task = run(queries.active_customers_daily)
    assert [row[1:] for row in rows] == [(NUM_CUSTOMERS, NUM_CUSTOMERS)] * 366
    assert max_rows_per_task < 4 * NUM_CUSTOMERS / 10


def test_mrr_by_customer(run):
    rows, max_rows_per_task = run(queries.mrr_by_customer)
    assert len(rows) == 12 * NUM_CUSTOMERS and rows[1] == ("0", date(2024, 2, 1), 1, 29)
    assert max_rows_per_task < 12 * NUM_CUSTOMERS / 10


def test_cohort_retention(run):
    rows, max_rows_per_task = run(queries.cohort_retention)
    assert rows[1] == (
        date(2024, 1, 1),
        1,
        NUM_CUSTOMERS,
        NUM_CUSTOMERS,
        29 * NUM_CUSTOMERS,
        1.0,
    )
    assert max_rows_per_task < 12 * NUM_CUSTOMERS / 10


def test_mrr_movements(run):
    rows, max_rows_per_task = run(queries.mrr_movements)
    assert [row[-2:] for row in rows] == [
        (NUM_CUSTOMERS, 0),
        *[(0, 0)] * 11,
        (0, NUM_CUSTOMERS),
    ]
    assert max_rows_per_task < 12 * NUM_CUSTOMERS / 10


def test_revenue_retention(run):
    rows, max_rows_per_task = run(queries.revenue_retention)
    assert rows[0] == (
        date(2025, 1, 1),
        NUM_CUSTOMERS,
        31 * NUM_CUSTOMERS,
        0.0,
        0.0,
        0.0,
    )
    assert max_rows_per_task < 12 * NUM_CUSTOMERS / 10


def test_revenue_per_customer(run):
    rows, max_rows_per_task = run(queries.revenue_per_customer)
    assert rows[0] == (
        date(2024, 1, 1),
        NUM_CUSTOMERS,
        31 * NUM_CUSTOMERS,
        31.0,
        31,
        31,
    )
    assert max_rows_per_task < 12 * NUM_CUSTOMERS / 10


def test_cohort_retention_with_long_periods(run_on_long_periods):
    rows, max_rows_per_task = run_on_long_periods(queries.cohort_retention)
    assert rows[-1] == (
        date(2024, 1, 1),
        35,
        NUM_CUSTOMERS,
        NUM_CUSTOMERS,
        31 * NUM_CUSTOMERS,
        1.0,
    )
    assert max_rows_per_task < 36 * NUM_CUSTOMERS / 10


def test_mrr_movements_with_long_periods(run_on_long_periods):
    rows, max_rows_per_task = run_on_long_periods(queries.mrr_movements)
    assert [row[-2:] for row in rows] == [
        (NUM_CUSTOMERS, 0),
        *[(0, 0)] * 35,
        (0, NUM_CUSTOMERS),
    ]
    assert max_rows_per_task < 36 * NUM_CUSTOMERS / 10


def test_revenue_retention_with_long_periods(run_on_long_periods):
    rows, max_rows_per_task = run_on_long_periods(queries.revenue_retention)
    assert rows[0] == (
        date(2025, 1, 1),
        NUM_CUSTOMERS,
        31 * NUM_CUSTOMERS,
        1.0,
        1.0,
        1.0,
    )
    assert max_rows_per_task < 36 * NUM_CUSTOMERS / 10


def test_revenue_per_customer_with_long_periods(run_on_long_periods):
    rows, max_rows_per_task = run_on_long_periods(queries.revenue_per_customer)
    assert rows[-1] == (
        date(2026, 12, 1),
        NUM_CUSTOMERS,
        31 * NUM_CUSTOMERS,
        31.0,
        31,
        31,
    )
    assert max_rows_per_task < 36 * NUM_CUSTOMERS / 10


def test_mrr_movements_with_dense_file(run_on_a_dense_file):
    rows, max_rows_per_task = run_on_a_dense_file(queries.mrr_movements)
    assert [row[-3:] for row in rows] == [
        (620 * NUM_CUSTOMERS, NUM_CUSTOMERS, 0),
        (0, 0, NUM_CUSTOMERS),
    ]
    assert max_rows_per_task < 20 * NUM_CUSTOMERS / 10


def test_revenue_retention_with_dense_file(run_on_a_dense_file):
    rows, max_rows_per_task = run_on_a_dense_file(queries.revenue_retention)
    assert rows == [
        (date(2025, 1, 1), NUM_CUSTOMERS, 620 * NUM_CUSTOMERS, 0.0, 0.0, 0.0)
    ]
    assert max_rows_per_task < 20 * NUM_CUSTOMERS / 10


def test_revenue_per_customer_with_dense_file(run_on_a_dense_file):
    rows, max_rows_per_task = run_on_a_dense_file(queries.revenue_per_customer)
    assert rows == [
        (date(2024, 1, 1), NUM_CUSTOMERS, 620 * NUM_CUSTOMERS, 620.0, 620, 620)
    ]
    assert max_rows_per_task < 20 * NUM_CUSTOMERS / 10


def test_revenue_per_customer_with_distinct_prices(run_on_distinct_prices):
    rows, max_rows_per_task = run_on_distinct_prices(queries.revenue_per_customer)
    mean = 31 * 3000.5
    assert rows[0] == (
        date(2024, 1, 1),
        NUM_CUSTOMERS,
        mean * NUM_CUSTOMERS,
        mean,
        31 * 3000,
        31 * 3800,
    )
    assert max_rows_per_task < 12 * NUM_CUSTOMERS / 10
