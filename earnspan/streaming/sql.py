"""DuckDB reference batch SQL, used by tests to verify the final output of the streaming jobs."""

from __future__ import annotations

from earnspan.corrections.sql import CORRECTED_INVOICES, LATEST_STATES
from earnspan.revenue.sql import MART_SQL, cents_or_zero, monthly_slices_sql
from earnspan.sources.sql import INVOICES, VALIDATED_LINES

STREAM_MRR_MART = f"SELECT * FROM {MART_SQL}"
STREAM_INVOICE_UPSERTS = LATEST_STATES

STREAM_INVOICE_FILES = f"""
    SELECT file_name, status, count(*) AS n_lines, sum(amount_usd) AS amount_usd
    FROM ({VALIDATED_LINES}) GROUP BY ALL"""

_UNKNOWN_PARENTS = " ".join(
    f"WHEN ({name}_id IN (SELECT {name}_id FROM {name}s)) IS NOT true THEN 'unknown_{name}'"
    for name in ("customer", "subscription", "product")
)

STREAM_INVOICE_VALIDATION = f"""
    SELECT month, outcome, count(*) AS n_rows, sum(amount_usd) AS amount_usd
    FROM (
        SELECT date_trunc('month', invoice_date)::DATE AS month, amount_usd, CASE
            WHEN invoice_id || customer_id || subscription_id || product_id
                || billing_start_date || billing_end_date || amount_usd IS NULL THEN 'missing_value'
            {_UNKNOWN_PARENTS}
            WHEN billing_end_date < billing_start_date THEN 'reversed_period'
            WHEN invoice_date NOT BETWEEN billing_start_date AND billing_end_date
                THEN 'date_outside_period'
            ELSE 'accepted' END AS outcome
        FROM {INVOICES})
    GROUP BY ALL"""

STREAM_MRR_RESTATEMENT = f"""
    SELECT month, {cents_or_zero("sum(reported)")} AS reported_usd,
        {cents_or_zero("sum(earned)")} AS current_usd, current_usd - reported_usd AS delta_usd
    FROM (
        SELECT month, earned AS reported FROM {monthly_slices_sql(INVOICES)}
        UNION ALL BY NAME SELECT month, earned FROM {monthly_slices_sql(f"({CORRECTED_INVOICES})")})
    GROUP BY month"""

STREAM_CHANGE_ACTIVITY = """
    SELECT changed_at::DATE AS day, change_type, count(*) AS n_changes,
        count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
        floor(max(epoch_us(received_at) - epoch_us(changed_at)) * 0.000001)::BIGINT
            AS max_delay_seconds
    FROM (SELECT DISTINCT * FROM invoice_changes) GROUP BY ALL"""
