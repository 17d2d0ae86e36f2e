"""DuckDB reference SQL that tests use to verify the audit queries."""

from __future__ import annotations

from earnspan.revenue.sql import CHARGES, VALID_PERIOD_INVOICES, explode_days_sql
from earnspan.sources.sql import INVOICES
from earnspan.subscriptions.sql import VALID_SUBSCRIPTIONS

_BILLED_DAY = explode_days_sql("billing_start_date", "billing_end_date")
_ISLAND_KEY = (
    "day - (row_number() OVER (PARTITION BY subscription_id ORDER BY day))::INT"
)

BILLING_GAPS = f"""
    WITH uncovered AS (
        SELECT subscription_id, {explode_days_sql("start_date", "billed_until_date")} AS day
        FROM {VALID_SUBSCRIPTIONS}
        EXCEPT SELECT subscription_id, {_BILLED_DAY} FROM {VALID_PERIOD_INVOICES} WHERE amount_usd >= 0)
    SELECT subscription_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
    FROM (SELECT *, {_ISLAND_KEY} AS run FROM uncovered) GROUP BY subscription_id, run"""

OVERLAPPING_INVOICES = f"""
    WITH doubled AS (
        SELECT subscription_id, day, count(*) AS depth
        FROM (SELECT subscription_id, {_BILLED_DAY} AS day FROM (SELECT DISTINCT * FROM {CHARGES}))
        GROUP BY ALL HAVING depth > 1)
    SELECT subscription_id, min(day) AS overlap_start, max(day) AS overlap_end,
        count(*)::INT AS overlap_days, max(depth) AS max_depth
    FROM (SELECT *, {_ISLAND_KEY} AS run FROM doubled) GROUP BY subscription_id, run"""

DUPLICATE_CHARGES = f"""
    SELECT customer_id, subscription_id, billing_start_date, billing_end_date, amount_usd,
        count(DISTINCT invoice_id) AS n_invoices, min(invoice_id) AS first_invoice_id,
        amount_usd::DECIMAL(38, 2) * (n_invoices - 1) AS excess_usd
    FROM {CHARGES} WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING n_invoices > 1"""

CREDIT_NOTE_MATCHING = f"""
    SELECT note.invoice_id AS credit_note_id, note.subscription_id, note.amount_usd AS credit_usd,
        charge.invoice_id AS original_invoice_id, charge.amount_usd AS original_usd,
        CASE WHEN original_usd IS NULL THEN 'unmatched'
             WHEN -credit_usd > original_usd THEN 'exceeds' ELSE 'matched' END AS outcome
    FROM (SELECT *, row_number() OVER () AS row_id FROM {INVOICES} WHERE amount_usd < 0) note
    LEFT JOIN (FROM {CHARGES} WHERE invoice_id IS NOT NULL) charge
        ON charge.subscription_id = note.subscription_id
        AND note.billing_start_date BETWEEN charge.billing_start_date AND charge.billing_end_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id
        ORDER BY charge.billing_start_date DESC, charge.amount_usd DESC, charge.invoice_id)"""

PRICE_DEVIATIONS = f"""
    WITH sold AS (
        SELECT invoice_id, product_id, year(billing_start_date)::INT AS year, amount_usd,
            count(*) OVER (PARTITION BY product_id, year(billing_start_date), amount_usd) AS n
        FROM {INVOICES}
        WHERE amount_usd > 0 AND product_id IS NOT NULL AND billing_start_date IS NOT NULL
    ), priced AS (
        SELECT * EXCLUDE (n), first_value(amount_usd)
            OVER (PARTITION BY product_id, year ORDER BY n DESC, amount_usd DESC) AS usual_usd
        FROM sold)
    SELECT *, (amount_usd - usual_usd) / usual_usd AS deviation
    FROM priced WHERE 4 * abs(amount_usd - usual_usd) > usual_usd"""

AUDIT_SAMPLE = f"""
    SELECT *, row_number() OVER (PARTITION BY month, kind ORDER BY sha256(invoice_id))::INT AS draw,
        count(*) OVER (PARTITION BY month, kind) AS stratum_size
    FROM (
        SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS month,
            if(amount_usd < 0, 'credit_note', 'invoice') AS kind, invoice_id
        FROM {INVOICES}
        WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND amount_usd IS NOT NULL)
    QUALIFY draw <= 25"""
