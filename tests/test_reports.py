"""Test each report's edge cases against small, hand-computed examples."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from earnspan.audit.charges import match_credit_notes, find_price_deviations
from earnspan.audit.coverage import find_billing_overlaps, find_billing_gaps
from earnspan.customers.groups import build_account_groups
from earnspan.customers.rankings import compute_concentration, compute_mrr_distribution
from earnspan.customers.retention import compute_mrr_movements
from earnspan.profiling.periods import (
    FULL_PERIOD,
    SHORT_PERIOD,
    compute_period_length_histogram,
)
from earnspan.quality.reconciliation import (
    find_mismatches,
    reconcile_months,
    recompute_group_totals,
)
from earnspan.revenue.mart import compute_mart
from earnspan.revenue.recognition import compute_rollforward
from earnspan.subscriptions.churn import estimate_survival_curves
from tests.support import VALID_PARENT_TABLES, make_billing, make_df, invoice, rows_of

CUSTOMER_MRR_SCHEMA = "customer_id string, month date, mrr_usd decimal(38,2)"


def month(number: int) -> date:
    return date(2024, number, 1)


def make_january_invoice(start_day: int, end_day: int, amount: str, **overrides):
    return invoice(
        f"2024-01-{start_day:02}", f"2024-01-{end_day:02}", amount, **overrides
    )


def make_staged_invoices(spark, *invoices):
    return make_billing(spark, invoices=invoices).invoices


def term(subscription_id: str, start_day: int, end_day: int, **overrides):
    dates = {
        "start_date": f"2024-01-{start_day:02}",
        "billed_until_date": f"2024-01-{end_day:02}",
    }
    return {"subscription_id": subscription_id, **dates, **overrides}


class TestReconciliation:
    @pytest.mark.parametrize(("unbooked", "fails"), [("0.09", False), ("0.10", True)])
    def test_fails_when_difference_is_at_least_ten_cents(self, spark, unbooked, fails):
        invoices = [make_january_invoice(1, 31, "5"), invoice(None, None, unbooked)]
        totals_df = recompute_group_totals(
            make_billing(spark, invoices=invoices, **VALID_PARENT_TABLES)
        )
        assert find_mismatches(totals_df).isEmpty() != fails

    def test_only_monthly_reconciliation_detects_join_fanout(self, spark):
        tables = {
            **VALID_PARENT_TABLES,
            "customers": VALID_PARENT_TABLES["customers"] * 2,
        }
        billing = make_billing(
            spark, invoices=[make_january_invoice(1, 31, "5")], **tables
        )
        assert find_mismatches(recompute_group_totals(billing)).isEmpty()
        reconciliation_df = reconcile_months(compute_mart(billing), billing.invoices)
        assert rows_of(reconciliation_df) == [(month(1), 10, 5, 5, False)]

    def test_valid_mart_reconciles_in_every_month(self, spark):
        invoices = [
            invoice(f"2024-01-{day:02}", "2025-03-07", "1000.01")
            for day in range(1, 30)
        ]
        billing = make_billing(spark, invoices=invoices, **VALID_PARENT_TABLES)
        reconciliation_df = reconcile_months(compute_mart(billing), billing.invoices)
        assert rows_of(reconciliation_df.select("agrees")) == [(True,)] * 15


def test_revenue_is_accrued_before_and_deferred_after_invoicing(spark):
    quarterly_invoice = invoice(
        "2024-01-01", "2024-03-31", "91", invoice_date="2024-02-10"
    )
    assert rows_of(
        compute_rollforward(make_staged_invoices(spark, quarterly_invoice))
    ) == [
        (month(1), 0, 31, 0, 31),
        (month(2), 91, 29, 31, 0),
        (month(3), 0, 31, 0, 0),
    ]


def test_classifies_every_mrr_movement_type_for_one_customer(spark):
    mrr_rows = [
        ("a", month(n), Decimal(usd)) for n, usd in {1: 10, 2: 15, 3: 12, 6: 4}.items()
    ]
    assert rows_of(
        compute_mrr_movements(make_df(spark, CUSTOMER_MRR_SCHEMA, mrr_rows))
    ) == [
        (month(1), 0, 10, 0, 0, 0, 0, 10, 1, 0),
        (month(2), 10, 0, 0, 5, 0, 0, 15, 0, 0),
        (month(3), 15, 0, 0, 0, -3, 0, 12, 0, 0),
        (month(4), 12, 0, 0, 0, 0, -12, 0, 0, 1),
        (month(5), 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (month(6), 0, 0, 4, 0, 0, 0, 4, 0, 0),
        (month(7), 4, 0, 0, 0, 0, -4, 0, 0, 1),
    ]


def test_percentiles_are_never_interpolated(spark):
    mrr_rows = [(str(n), month(1), Decimal(n)) for n in range(1, 11)]
    distribution_df = compute_mrr_distribution(
        make_df(spark, CUSTOMER_MRR_SCHEMA, mrr_rows)
    )
    assert rows_of(distribution_df) == [(month(1), 10, 55, 5.5, 5, 9)]


def test_percentiles_are_exact_across_mrr_distributions(spark, as_on_a_cluster):
    cents_by_month = {
        month(1): [1],
        month(2): [4900] * 11,
        month(3): [10**8 + n for n in range(101)],
        month(4): [10**n for n in range(21)],
        month(5): [100] * 5 + [5000] * 4 + [10**6],
        month(6): [10_000 + n * n % 997 for n in range(1001)],
    }
    mrr_rows, expected = [], []
    for month_start, values in cents_by_month.items():
        amounts = [Decimal(value) / 100 for value in values]
        mrr_rows += [(str(n), month_start, amount) for n, amount in enumerate(amounts)]
        count, total = len(amounts), sum(amounts)
        median, p90 = (
            sorted(amounts)[math.ceil(count * decile / 10) - 1] for decile in (5, 9)
        )
        expected.append((month_start, count, total, float(total) / count, median, p90))
    assert (
        rows_of(compute_mrr_distribution(make_df(spark, CUSTOMER_MRR_SCHEMA, mrr_rows)))
        == expected
    )


def test_abc_band_ends_at_cumulative_share_threshold(spark):
    billings = [
        ("c", Decimal(40)),
        ("b", Decimal(40)),
        ("a", Decimal(15)),
        ("d", Decimal(5)),
    ]
    ranked_df = compute_concentration(
        make_df(spark, "customer_id string, net_usd decimal(38,2)", billings)
    )
    assert rows_of(
        ranked_df.select("rank", "customer_id", "cumulative_share", "band")
    ) == [
        (1, "b", 0.4, "A"),
        (2, "c", 0.8, "A"),
        (3, "a", 0.95, "B"),
        (4, "d", 1.0, "C"),
    ]


def test_account_groups_link_customers_only_through_non_null_schools(spark):
    subscription_schools = [
        ("s1", "x"),
        ("s2", "x"),
        ("s2", "y"),
        ("s3", "y"),
        ("s4", None),
    ]
    subscription_by_customer = {"d": "s1", "c": "s2", "b": "s3", "e": "s4", "f": "s4"}
    billing = make_billing(
        spark,
        subscriptions=[
            {"subscription_id": s, "school_id": school}
            for s, school in subscription_schools
        ],
        invoices=[
            make_january_invoice(1, 2, "1", customer_id=c, subscription_id=s)
            for c, s in subscription_by_customer.items()
        ],
    )
    assert rows_of(build_account_groups(billing.invoices, billing.subscriptions)) == [
        *[(customer, "b", 3, 3) for customer in "bcd"],
        *[(customer, customer, 1, 1) for customer in "ef"],
    ]


def test_survival_curve_right_censors_active_subscriptions(spark):
    subscriptions = [
        term("a", 1, 2, status="cancelled"),
        term("b", 1, 8, status="cancelled"),
        term("c", 6, 31, status="cancelled"),
        term("d", 10, 31, status="active"),
    ]
    curve_df = estimate_survival_curves(
        make_billing(spark, subscriptions=subscriptions).subscriptions
    )
    assert rows_of(curve_df) == [
        (None, 2, 3, 1, pytest.approx(2 / 3)),
        (None, 8, 1, 1, 0.0),
    ]


def test_billing_coverage_includes_zero_amounts_and_excludes_credit_notes(spark):
    billing = make_billing(
        spark,
        subscriptions=[term("sub", 1, 31)],
        invoices=[
            make_january_invoice(3, 10, "5"),
            make_january_invoice(11, 15, "0"),
            make_january_invoice(20, 25, "-5"),
        ],
    )
    assert rows_of(find_billing_gaps(billing.subscriptions, billing.invoices)) == [
        ("sub", date(2024, 1, 1), date(2024, 1, 2), 2),
        ("sub", date(2024, 1, 16), date(2024, 1, 31), 16),
    ]


def test_contiguous_overlaps_merge_regardless_of_overlap_count(spark):
    periods = [(1, 10), (1, 10), (5, 20), (8, 12), (21, 31)]
    overlaps_df = find_billing_overlaps(
        make_staged_invoices(
            spark, *[make_january_invoice(*period, "5") for period in periods]
        )
    )
    assert rows_of(overlaps_df) == [("sub", date(2024, 1, 5), date(2024, 1, 12), 8, 3)]


def test_credit_note_matching_skips_newer_charge_whose_period_has_ended(spark):
    invoices_df = make_staged_invoices(
        spark,
        make_january_invoice(1, 31, "30", invoice_id="long"),
        make_january_invoice(5, 9, "4", invoice_id="short"),
        make_january_invoice(9, 9, "-5", invoice_id="during"),
        make_january_invoice(10, 10, "-30", invoice_id="after"),
        invoice("2024-02-01", None, "-1", invoice_id="beyond"),
    )
    matched_df = match_credit_notes(invoices_df)
    assert rows_of(
        matched_df.select("credit_note_id", "original_invoice_id", "outcome")
    ) == [
        ("after", "long", "matched"),
        ("beyond", None, "unmatched"),
        ("during", "short", "exceeds"),
    ]


def test_price_deviation_of_exactly_25_percent_is_not_flagged(spark):
    amounts = ["100", "100", "75", "75", "125", "125.01"]
    deviations_df = find_price_deviations(
        make_staged_invoices(
            spark, *[make_january_invoice(1, 31, amount) for amount in amounts]
        )
    )
    assert rows_of(deviations_df.select("amount_usd", "usual_usd")) == [
        (Decimal("125.01"), 100)
    ]


def test_calendar_year_is_full_period_only_in_leap_year(spark):
    billing = make_billing(
        spark,
        products=[{"product_id": "prd", "billing_frequency": "annual"}],
        invoices=[
            invoice(f"{year}-01-01", f"{year}-12-31", "1") for year in (2023, 2024)
        ],
    )
    labels_df = compute_period_length_histogram(billing).drop(
        "billing_frequency", "status", "n_invoices"
    )
    assert rows_of(labels_df) == [(364, SHORT_PERIOD), (365, FULL_PERIOD)]
