"""DuckDB reference SQL that tests compare against the output of the batch jobs."""

from __future__ import annotations

from earnspan.corrections.sql import CORRECTED_INVOICES, VERSIONS
from earnspan.quality.sql import VALID_ROWS
from earnspan.revenue.sql import (
    ATTRIBUTED,
    MART_SQL,
    attributed,
    cents,
    cents_or_zero,
    mart_sql,
    monthly_slices_sql,
)
from earnspan.sources.sql import VALIDATED_LINES

ATTRIBUTED_VALID_ROWS = attributed(
    *(
        VALID_ROWS[table]
        for table in ("invoices", "subscriptions", "schools", "customers")
    )
)
_CORRECTED_MART = mart_sql(attributed(f"({CORRECTED_INVOICES})"))

MRR_BY_USE_CASE = f"SELECT * FROM {MART_SQL} ORDER BY ALL NULLS LAST"
QUARANTINE_BUILD = f"SELECT * FROM {mart_sql(ATTRIBUTED_VALID_ROWS)}"
PARSE_INVOICE_FILES = VALIDATED_LINES
MERGE_INVOICE_CHANGES = CORRECTED_INVOICES
INCREMENTAL_MART_REFRESH = f"SELECT * FROM {_CORRECTED_MART}"

AMORTIZE_INVOICES = f"""
    SELECT month, invoice_id, country, use_case, amount_usd, n_days::INT AS billing_days,
        overlap::INT AS days_in_month, earned AS mrr_usd
    FROM {monthly_slices_sql(ATTRIBUTED)}"""

RESUME_STOPPED_BUILD = f"""
    SELECT * FROM (SELECT month, count(*) AS n_slices FROM {monthly_slices_sql(ATTRIBUTED)} GROUP BY ALL)
    NATURAL JOIN (
        SELECT month, count(*) AS n_cells, sum(mrr_usd) AS mrr_usd FROM {MART_SQL} GROUP BY ALL)"""

APPEND_INVOICE_FILES = f"""
    WITH fates AS (
        SELECT file_name, amount_usd, CASE
            WHEN invoice_id IS NULL THEN 'rejected'
            WHEN EXISTS (FROM invoices WHERE invoices.invoice_id = judged.invoice_id) THEN 'known'
            WHEN row_number() OVER (PARTITION BY invoice_id ORDER BY file_name, line_no) > 1
                THEN 'known'
            ELSE 'inserted' END AS fate
        FROM ({VALIDATED_LINES}) judged)
    SELECT file_name, count(*) FILTER (fate = 'rejected') AS n_rejected,
        count(*) FILTER (fate = 'known') AS n_known,
        count(*) FILTER (fate = 'inserted') AS n_inserted,
        {cents_or_zero("sum(amount_usd) FILTER (fate = 'inserted')")} AS inserted_usd
    FROM (SELECT DISTINCT file_name FROM invoice_csv_lines) NATURAL LEFT JOIN fates
    GROUP BY file_name"""

INVOICE_VERSION_HISTORY = f"""
    SELECT * EXCLUDE (customer_id, subscription_id, product_id, invoice_date) FROM {VERSIONS}"""

FULL_REFRESH_RESTATEMENT = f"""
    SELECT coalesce(was.month, now.month) AS month,
        coalesce(was.use_case, now.use_case) AS use_case,
        coalesce(was.country, now.country) AS country,
        CASE WHEN was.month IS NULL THEN 'added'
             WHEN now.month IS NULL THEN 'removed' ELSE 'restated' END AS outcome,
        was.mrr_usd AS old_mrr_usd, now.mrr_usd AS new_mrr_usd,
        {cents_or_zero("now.mrr_usd")} - {cents_or_zero("was.mrr_usd")} AS delta_usd
    FROM {MART_SQL} was FULL JOIN {_CORRECTED_MART} now
        ON was.month = now.month AND was.use_case IS NOT DISTINCT FROM now.use_case
        AND was.country IS NOT DISTINCT FROM now.country
    WHERE outcome <> 'restated' OR old_mrr_usd IS DISTINCT FROM new_mrr_usd"""

_ALL_FEEDS = f"""(
    FROM ({CORRECTED_INVOICES}) UNION ALL BY NAME
    FROM (
        FROM ({VALIDATED_LINES}) ANTI JOIN invoices USING (invoice_id)
        ANTI JOIN invoice_changes USING (invoice_id) WHERE invoice_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY file_name, line_no) = 1))"""
_SELECT_CELLS_WITH_COUNTS = f"SELECT month, use_case, country, {cents('sum(earned)')} AS mrr_usd, count(*) AS n_slices"
PUBLISH_MART = f"{_SELECT_CELLS_WITH_COUNTS} FROM {monthly_slices_sql(attributed(f'({CORRECTED_INVOICES})'))} GROUP BY ALL"
REFRESH_WAREHOUSE = f"{_SELECT_CELLS_WITH_COUNTS} FROM {monthly_slices_sql(attributed(_ALL_FEEDS))} GROUP BY ALL"

BACKFILL_MART_MONTHS = f"""
    SELECT * FROM {_CORRECTED_MART} WHERE month BETWEEN '2025-07-01' AND '2025-12-01'
    UNION ALL SELECT * FROM {MART_SQL} WHERE month NOT BETWEEN '2025-07-01' AND '2025-12-01'"""
