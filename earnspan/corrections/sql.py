"""DuckDB reference SQL that tests use to verify the jobs that apply the change log."""

from __future__ import annotations

from earnspan.sources.schemas import INVOICE_COLUMNS
from earnspan.sources.sql import INVOICES, build_typed_invoices_sql

VERSIONS = f"""(
    SELECT change_id, invoice_id, row_number() OVER own::INT AS version,
        changed_at AS valid_from, lead(changed_at) OVER own AS valid_to,
        change_type = 'delete' AS is_deleted,
        {", ".join(f"if(is_deleted, NULL, {name}) AS {name}" for name in INVOICE_COLUMNS[1:])}
    FROM ({build_typed_invoices_sql("(SELECT DISTINCT * FROM invoice_changes)")})
    WINDOW own AS (PARTITION BY invoice_id ORDER BY changed_at, change_id))"""

LATEST_STATES = f"""
    SELECT {", ".join(INVOICE_COLUMNS)}, change_id AS last_change_id, is_deleted
    FROM {VERSIONS} WHERE valid_to IS NULL"""

CORRECTED_INVOICES = f"""
    SELECT * EXCLUDE (is_deleted) FROM ({LATEST_STATES}) WHERE NOT is_deleted
    UNION ALL SELECT *, NULL FROM {INVOICES} ANTI JOIN invoice_changes USING (invoice_id)"""
