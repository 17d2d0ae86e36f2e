"""Data quality rules for the billing tables.

The violation queries, quality report and quarantine all use these definitions, so a rule added
here applies to all three. Every table's primary key must also be unique.
"""

from __future__ import annotations

from decimal import Decimal

MART = "mart"

# Columns that must not be null.
REQUIRED_COLUMNS = {
    "invoices": (
        "invoice_id",
        "customer_id",
        "subscription_id",
        "product_id",
        "billing_start_date",
        "billing_end_date",
        "amount_usd",
    ),
    "subscriptions": ("subscription_id", "school_id"),
    "customers": ("customer_id", "country"),
    "schools": ("school_id",),
    "products": ("product_id",),
    MART: ("month", "use_case", "country", "mrr_usd"),
}

# Maps each (table, foreign key) to the parent table whose primary key it references.
PARENT_TABLES = {
    ("invoices", "customer_id"): "customers",
    ("invoices", "subscription_id"): "subscriptions",
    ("invoices", "product_id"): "products",
    ("subscriptions", "school_id"): "schools",
}

# School categories used for revenue reporting.
USE_CASES = (
    "b2b_course_sellers",
    "b2c_course_sellers",
    "customer_training",
    "corporate_training",
    "government_ngos",
)

# Accepted values for each categorical column. Nulls are also allowed.
ACCEPTED_VALUES = {
    ("customers", "default_billing_method"): ("credit_card", "debit_card", "wire"),
    ("products", "billing_frequency"): ("monthly", "quarterly", "annual"),
    ("subscriptions", "status"): ("active", "cancelled"),
    ("schools", "use_case"): USE_CASES,
}

# A group fails if its amortized and invoiced totals differ by at least this amount, in USD.
RECONCILIATION_TOLERANCE = Decimal("0.10")

# Three years, including one leap day.
MAX_PLAUSIBLE_PERIOD_DAYS = 1096


def get_foreign_keys(table: str) -> dict[str, str]:
    """Map each of the table's foreign key columns to its parent table."""
    return {
        column: parent
        for (rule_table, column), parent in PARENT_TABLES.items()
        if rule_table == table
    }


def accepted_values(table: str) -> dict[str, tuple[str, ...]]:
    """Map each of the table's categorical columns to its accepted values."""
    return {
        column: values
        for (rule_table, column), values in ACCEPTED_VALUES.items()
        if rule_table == table
    }
