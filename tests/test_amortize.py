"""Example-based and property-based tests for amortizing amounts over months."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earnspan.functions.calendars import RepeatingCalendar
from earnspan.operators.amortize import (
    Terms,
    amortize,
    compute_amortized_totals,
    has_slices,
)
from earnspan.revenue.attribution import enrich
from earnspan.revenue.mart import compute_mart, mart_from_slices, compute_monthly_slices
from tests.support import (
    VALID_PARENT_TABLES,
    assert_same_rows,
    make_billing,
    make_df,
    invoice,
    rows_of,
)

YEAR_MONTHLY_AMOUNTS = "101.92 92.05 101.92 98.63 101.92 98.63 101.92 101.92 98.63 101.92 98.63 101.92".split()

# (start, end, amount, expected revenue for consecutive months from the start month)
EXAMPLES = {
    "year": ("2023-01-01", "2023-12-31", "1200", YEAR_MONTHLY_AMOUNTS),
    "leap quarter": ("2024-01-01", "2024-03-31", "91", ["31.00", "29.00", "31.00"]),
    "mid-month": ("2024-01-15", "2024-02-14", "31", ["17.00", "14.00"]),
    "credit note": (
        "2023-11-16",
        "2024-02-15",
        "-92",
        ["-15.00", "-31.00", "-31.00", "-15.00"],
    ),
    "one day": ("2024-02-29", "2024-02-29", "10", ["10.00"]),
    "half-cent tie": ("2024-01-31", "2024-02-01", "0.25", ["0.13", "0.13"]),
    "negative tie": ("2024-01-31", "2024-02-01", "-0.25", ["-0.13", "-0.13"]),
    "zero amount": ("2024-03-01", "2024-03-31", "0", ["0.00"]),
    "no amount": ("2024-03-01", "2024-03-31", None, [None]),
    "no end": ("2024-03-01", None, "50", []),
    "no start": (None, "2024-03-31", "50", []),
    "reversed across months": ("2024-03-10", "2024-01-20", "50", []),
    "reversed within a month": ("2024-03-20", "2024-03-10", "50", ["50.00"]),
    "zero days": ("2024-03-11", "2024-03-10", "50", []),
}


@pytest.fixture(scope="module")
def examples(spark):
    """Build billing tables with one invoice per example, each in a country named after it."""
    return make_billing(
        spark,
        invoices=[
            invoice(*terms, customer_id=name) for name, (*terms, _) in EXAMPLES.items()
        ],
        customers=[{"customer_id": name, "country": name} for name in EXAMPLES],
    )


def via_slices(billing):
    return mart_from_slices(compute_monthly_slices(enrich(billing)))


@pytest.mark.parametrize("build", [compute_mart, via_slices])
def test_monthly_revenue_matches_examples(examples, build):
    mrr_by_example = defaultdict(dict)
    for month, _, name, mrr in rows_of(build(examples)):
        mrr_by_example[name][month] = None if mrr is None else str(mrr)
    for name, (start, _, _, expected) in EXAMPLES.items():
        assert list(mrr_by_example[name].values()) == expected, name
        if expected:
            assert min(mrr_by_example[name]) == date.fromisoformat(start).replace(
                day=1
            ), name


def test_has_slices_flags_amortizable_rows(examples):
    actual = dict(rows_of(examples.invoices.select("customer_id", has_slices())))
    assert actual == {name: bool(example[-1]) for name, example in EXAMPLES.items()}


PERIODS = st.tuples(
    st.dates(date(1, 1, 1), date(9990, 1, 1)),
    st.integers(0, 1500),
    st.decimals(-(10**15), 10**15, places=2),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(PERIODS, min_size=20, max_size=60))
def test_slices_preserve_totals_and_are_symmetric_under_negation(spark, periods):
    rows = [
        (i, sign, start, start + timedelta(duration_days), sign * amount)
        for i, (start, duration_days, amount) in enumerate(periods)
        for sign in (1, -1)
    ]
    df = make_df(
        spark, "id int, sign int, first date, last date, paid decimal(18,2)", rows
    )
    amortized_df = amortize(df, terms=Terms("first", "last", "paid"))
    slices = defaultdict(list)
    for i, sign, _, *measures in rows_of(
        amortized_df.select("id", "sign", "period_start", "overlap_days", "earned")
    ):
        slices[i, sign].append(tuple(measures))
    for i, (_, duration_days, amount) in enumerate(periods):
        days, earned = zip(*slices[i, 1], strict=True)
        assert sum(days) == duration_days + 1
        assert abs(sum(earned) - amount) <= len(earned) * Decimal("0.5e-11")
        assert slices[i, -1] == [(n, -value) for n, value in slices[i, 1]]


def test_weights_act_as_row_counts_and_negative_weights_retract_rows(spark):
    weekly_calendar = RepeatingCalendar(date(2024, 1, 1), (7,))
    invoices_df = make_billing(
        spark, invoices=[invoice("2024-01-06", "2024-01-08", "1")]
    ).invoices
    weighted_df = invoices_df.withColumn("weight", F.explode(F.lit([5, -2])))
    assert rows_of(compute_amortized_totals(weighted_df, calendar=weekly_calendar)) == [
        (date(2024, 1, 1), 3, 3, Decimal("2.00000000001")),
        (date(2024, 1, 8), 3, 3, Decimal("0.99999999999")),
    ]


def test_duplicate_dimension_rows_fan_out_revenue_equally_in_both_implementations(
    spark,
):
    duplicated_tables = {table: rows * 3 for table, rows in VALID_PARENT_TABLES.items()}
    billing = make_billing(
        spark,
        invoices=[invoice("2024-01-01", "2024-01-31", "2")] * 2,
        **duplicated_tables,
    )
    assert rows_of(compute_mart(billing).select("mrr_usd")) == [(Decimal(2 * 2 * 27),)]
    assert_same_rows(compute_mart(billing), via_slices(billing))


def test_many_to_many_joins_do_not_cause_row_explosion(spark):
    duplicated_tables = {
        table: rows * 5000 for table, rows in VALID_PARENT_TABLES.items()
    }
    invoices = [invoice("2024-01-01", "2024-01-31", "0.01")] * 5000
    mart = compute_mart(make_billing(spark, invoices=invoices, **duplicated_tables))
    assert rows_of(mart.select("mrr_usd")) == [(Decimal(5000**4) / 100,)]
