"""Test data quality checks and profiling queries against hand-computed results on sample data."""

from __future__ import annotations

import pytest

from earnspan.catalog import discover_queries
from tests.support import change, invoice, rows_of, write_sources

JANUARY_INVOICE = invoice("2023-01-01", "2023-01-31", "31", invoice_id="a")
TABLES = {
    "invoices": [
        JANUARY_INVOICE,
        {**JANUARY_INVOICE, "invoice_id": "b", "invoice_date": "2023-02-01"},
        invoice(
            "2023-02-01", "2023-02-28", "31", invoice_id="c", subscription_id="next"
        ),
        invoice("2023-03-10", "2023-03-09", "-5", invoice_id="c", product_id=None),
        invoice("2023-02-01", "2023-02-28", "0", invoice_id="d", customer_id="ghost"),
    ],
    "subscriptions": [
        {
            "subscription_id": name,
            "subscription_type": "plan",
            "school_id": "scl",
            "billing_method": "wire",
            "status": status,
            "start_date": start,
            "billed_until_date": end,
        }
        for name, status, start, end in [
            ("sub", "cancelled", "2023-01-02", "2023-01-31"),
            ("next", "active", "2023-02-01", "2023-02-28"),
            ("idle", "paused", None, None),
        ]
    ],
    "customers": [
        {"customer_id": name, "country": "Arvenia", "default_billing_method": method}
        for name, method in [
            ("cus", "wire"),
            ("2", "credit_card"),
            ("3", "debit_card"),
            ("4", ""),
        ]
    ],
    "schools": [
        {"school_id": "scl", "use_case": "customer_training"},
        {"school_id": "2", "use_case": "b2b_course_sellers"},
        {"school_id": "3", "use_case": "b2c_course_sellers"},
        {"school_id": "4", "use_case": "corporate_training"},
        {"school_id": "5", "use_case": "government_ngos"},
    ],
    "products": [
        {"product_id": name, "billing_frequency": frequency}
        for name, frequency in [("prd", "monthly"), ("2", "quarterly"), ("3", "annual")]
    ],
    "invoice_changes": [
        change(1, "2026-01-06", "delete", JANUARY_INVOICE),
        change(2, "2026-01-05", "update", JANUARY_INVOICE),
    ],
}

EXPECTED = {
    "check_unique": ["invoices|invoice_id|c|2"],
    "check_not_null": ["invoices|product_id|c", "mart|country|2023-02-01"],
    "check_relationships": ["invoices|customer_id|d|ghost"],
    "check_accepted_values": [
        "customers|default_billing_method||1",
        "subscriptions|status|paused|1",
    ],
    "check_invoice_dates": [
        "b|2023-02-01|2023-01-01|2023-01-31",
        "c|2023-03-10|2023-03-10|2023-03-09",
    ],
    "check_billing_periods": ["c|zero_days|0|-5.00|False"],
    "check_reconciliation_strict": [
        "customer_training|Arvenia|mismatch|93.00|88.00|-5.00|5.00"
    ],
    "reconciliation_report": [
        "customer_training|None|0.00|None|False|None",
        "customer_training|Arvenia|93.00|88.00|False|5.00",
    ],
    "unattributed_revenue": ["country|invoices|customer_id|unmatched|d|1|0.00"],
    "key_frequency": ["a|1", "b|1", "c|2", "d|1"],
    "join_coverage": ["5|5|4|5|4"],
    "products_per_subscription": ["next|1", "sub|1"],
    "customers_per_subscription": ["next|1", "sub|2"],
    "customer_portfolio": ["cus|2|1", "ghost|1|1"],
    "out_of_period_count": ["2"],
    "amount_profile": ["5|1|1|-5.00|31.00"],
    "invoice_date_range": ["2023-01-01|2023-03-09"],
    "subscription_date_range": ["2023-01-02|2023-02-28"],
    "product_price_range": ["prd|31.00|31.00"],
    "revenue_by_use_case": ["customer_training|4|88.00"],
    "revenue_by_status": ["active|1|31.00", "cancelled|4|57.00"],
    "billing_period_distribution": [
        "-1|None|cancelled|Full billing period|1",
        "27|monthly|active|Billing ended before full billing period|1",
        "27|monthly|cancelled|Billing ended before full billing period|1",
        "30|monthly|cancelled|Full billing period|2",
    ],
    "subscription_anomalies": [
        "sub|2023-01-02|2023-01-31|2023-01-01|2023-03-09"
        "|invoice starts before subscription|invoice ends after subscription"
    ],
    "subscription_anomaly_count": ["1"],
    "mrr_growth": [
        "2023-01-01|customer_training|Arvenia|62.00|None|None|62.00",
        "2023-02-01|customer_training|None|0.00|None|None|0.00",
        "2023-02-01|customer_training|Arvenia|31.00|-0.5|None|93.00",
    ],
    "mrr_subtotals": [
        "2023-01-01|country|Arvenia|62.00|1.0",
        "2023-01-01|total|None|62.00|1.0",
        "2023-01-01|use_case|customer_training|62.00|1.0",
        "2023-02-01|country|None|0.00|0.0",
        "2023-02-01|country|Arvenia|31.00|1.0",
        "2023-02-01|total|None|31.00|1.0",
        "2023-02-01|use_case|customer_training|31.00|1.0",
    ],
    "revenue_retention": [
        "2024-01-01|1|62.00|0.0|0.0|0.0",
        "2024-02-01|1|31.00|0.0|0.0|0.0",
    ],
    "cohort_retention": ["2023-01-01|0|1|1|62.00|1.0", "2023-01-01|1|1|1|31.00|1.0"],
    "subscription_churn_rate": ["2023-01-01|0|1|1|0|None", "2023-02-01|0|1|0|1|None"],
    "plan_changes": ["prd|prd|1"],
    "renewals_due": ["2023-03-01|wire|1|0|31.00"],
    "duplicate_charges": ["cus|sub|2023-01-01|2023-01-31|31.00|2|a|31.00"],
    # The SHA-256 digests of a, b, c and d begin with ca, 3e, 2e and 18.
    "audit_sample": [
        "2023-01-01|invoice|a|1|1",
        "2023-02-01|invoice|b|3|3",
        "2023-02-01|invoice|c|2|3",
        "2023-02-01|invoice|d|1|3",
        "2023-03-01|credit_note|c|1|1",
    ],
    "invoice_version_history": [
        "1|a|2|2026-01-06 00:00:00|None|True|None|None|None",
        "2|a|1|2026-01-05 00:00:00|2026-01-06 00:00:00|False|2023-01-01|2023-01-31|31.00",
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    rows = rows_of(discover_queries()[name](spark, data_dir))
    assert ["|".join(map(str, row)) for row in rows] == EXPECTED[name]
