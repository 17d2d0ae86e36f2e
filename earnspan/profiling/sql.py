"""DuckDB reference SQL that tests compare against the output of the profiling queries."""

from __future__ import annotations

from earnspan.profiling.periods import (
    ENDS_LATE,
    FULL_PERIOD,
    SHORT_PERIOD,
    STARTS_EARLY,
)
from earnspan.quality.sql import CHECK_INVOICE_DATES
from earnspan.sources.sql import INVOICES, SUBSCRIPTIONS


def _count_distinct_sql(key: str, **columns: str) -> str:
    counts = ", ".join(
        f"count(DISTINCT {column}) AS {name}" for name, column in columns.items()
    )
    return f"SELECT {key}, {counts} FROM invoices GROUP BY ALL"


KEY_FREQUENCY = "SELECT invoice_id, count(*) AS n_rows FROM invoices GROUP BY ALL"
PRODUCTS_PER_SUBSCRIPTION = _count_distinct_sql(
    "subscription_id", products="product_id"
)
CUSTOMERS_PER_SUBSCRIPTION = _count_distinct_sql(
    "subscription_id", customers="customer_id"
)
CUSTOMER_PORTFOLIO = _count_distinct_sql(
    "customer_id", subscriptions="subscription_id", products="product_id"
)

_PARENT_ENTITIES = ("subscription", "product", "school", "customer")

JOIN_COVERAGE = f"""
    SELECT count(*) AS total_invoices,
        {", ".join(f"count({name}s.{name}_id) AS matched_{name}s" for name in _PARENT_ENTITIES)}
    FROM invoices {" ".join(f"LEFT JOIN {name}s USING ({name}_id)" for name in _PARENT_ENTITIES)}"""

OUT_OF_PERIOD_COUNT = f"SELECT count(*) AS n_invoices FROM ({CHECK_INVOICE_DATES})"

AMOUNT_PROFILE = f"""
    SELECT count(*) AS total_invoices,
        sum(if(amount_usd < 0, 1, 0))::BIGINT AS credit_notes,
        sum(if(amount_usd = 0, 1, 0))::BIGINT AS zero_amount,
        min(amount_usd) AS min_amount, max(amount_usd) AS max_amount
    FROM {INVOICES}"""

INVOICE_DATE_RANGE = f"""
    SELECT min(billing_start_date) AS earliest_start, max(billing_end_date) AS latest_end
    FROM {INVOICES}"""

SUBSCRIPTION_DATE_RANGE = f"""
    SELECT min(start_date) AS earliest_start, max(billed_until_date) AS latest_end
    FROM {SUBSCRIPTIONS}"""

PRODUCT_PRICE_RANGE = f"""
    SELECT product_id, max(amount_usd) AS max_amount, min(amount_usd) AS min_amount
    FROM {INVOICES} WHERE amount_usd > 0 GROUP BY ALL"""

REVENUE_BY_USE_CASE = f"""
    SELECT use_case, count(DISTINCT invoice_id) AS invoice_count,
        sum(amount_usd) AS total_revenue_usd
    FROM {INVOICES} NATURAL LEFT JOIN subscriptions NATURAL LEFT JOIN schools GROUP BY ALL"""

REVENUE_BY_STATUS = f"""
    SELECT status, count(DISTINCT invoice_id) AS invoice_count, sum(amount_usd) AS total_revenue
    FROM {INVOICES} NATURAL LEFT JOIN subscriptions GROUP BY ALL"""

BILLING_PERIOD_DISTRIBUTION = f"""
    WITH expected(billing_frequency, full_days) AS (
        VALUES ('monthly', 30), ('quarterly', 90), ('annual', 365)
    ), lengths AS (
        SELECT *, date_diff('day', billing_start_date, billing_end_date)::INT AS billing_period_days
        FROM {INVOICES} NATURAL LEFT JOIN subscriptions NATURAL LEFT JOIN products)
    SELECT billing_period_days, billing_frequency, status,
        if(billing_period_days < full_days, '{SHORT_PERIOD}', '{FULL_PERIOD}')
            AS billing_period_classification,
        count(*) AS n_invoices
    FROM lengths NATURAL LEFT JOIN expected GROUP BY ALL"""

_INVOICED_TERMS = f"""
    SELECT *, if(first_invoice_start < sub_start, '{STARTS_EARLY}', 'ok') AS start_check,
        if(last_invoice_end > sub_end, '{ENDS_LATE}', 'ok') AS end_check
    FROM (SELECT DISTINCT subscription_id, start_date AS sub_start, billed_until_date AS sub_end
          FROM {SUBSCRIPTIONS})
    NATURAL JOIN (
        SELECT subscription_id, min(billing_start_date) AS first_invoice_start,
            max(billing_end_date) AS last_invoice_end
        FROM {INVOICES} GROUP BY ALL)"""

SUBSCRIPTION_ANOMALIES = f"""
    {_INVOICED_TERMS} WHERE first_invoice_start > sub_start OR end_check <> 'ok'"""

SUBSCRIPTIONS_BILLED_OUTSIDE_TERM = f"""
    {_INVOICED_TERMS} WHERE start_check <> 'ok' OR end_check <> 'ok'"""

SUBSCRIPTION_ANOMALY_COUNT = f"""
    SELECT count(DISTINCT subscription_id) AS n_subscriptions FROM ({SUBSCRIPTION_ANOMALIES})"""

SOURCE_PROFILE = f"""
    SELECT * FROM ({AMOUNT_PROFILE})
    POSITIONAL JOIN ({INVOICE_DATE_RANGE})
    POSITIONAL JOIN ({SUBSCRIPTION_DATE_RANGE}) terms(earliest_sub_start, latest_sub_end)
    POSITIONAL JOIN ({OUT_OF_PERIOD_COUNT}) misdated(out_of_period)
    POSITIONAL JOIN ({SUBSCRIPTION_ANOMALY_COUNT}) misaligned(anomalous_subscriptions)"""
