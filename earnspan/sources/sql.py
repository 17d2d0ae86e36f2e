"""What the staging queries return, restated in DuckDB SQL so that tests can compare the two.

The statements expect each source table as a view of its own name.
"""

from __future__ import annotations

from earnspan.sources.schemas import COLUMNS, INVOICE_COLUMNS


def typed_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
        AND trim({text}) NOT LIKE '0000%' THEN try_cast(trim({text}) AS DATE) END"""


def typed_amount(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[-+]?[0-9]{{1,15}}([.][0-9]+)? *')
        THEN try_cast(trim({text}) AS DECIMAL(18, 2)) END"""


def build_typed_invoices_sql(relation: str) -> str:
    """Any relation that has the invoice columns as text, with those columns typed."""
    return f"""
    SELECT * REPLACE (
        {typed_date("invoice_date")} AS invoice_date,
        {typed_date("billing_start_date")} AS billing_start_date,
        {typed_date("billing_end_date")} AS billing_end_date,
        {typed_amount("amount_usd")} AS amount_usd)
    FROM {relation}"""


SOURCE_SCAN = "SELECT * FROM invoices"
STAGE_INVOICES = build_typed_invoices_sql("invoices")
STAGE_SUBSCRIPTIONS = f"""
    SELECT * REPLACE (
        {typed_date("start_date")} AS start_date,
        {typed_date("billed_until_date")} AS billed_until_date)
    FROM subscriptions"""
STAGE_CUSTOMERS = "SELECT * FROM customers"
STAGE_SCHOOLS = "SELECT * FROM schools"
STAGE_PRODUCTS = "SELECT * FROM products"
PUBLISH_VIEW = STAGE_INVOICES
PUBLISH_TABLE = STAGE_INVOICES

INVOICES = f"({STAGE_INVOICES})"
SUBSCRIPTIONS = f"({STAGE_SUBSCRIPTIONS})"
STAGED_RELATIONS = {
    "invoices": INVOICES,
    "subscriptions": SUBSCRIPTIONS,
    "customers": "customers",
    "schools": "schools",
    "products": "products",
}

PUBLISH_STAGING_VIEWS = " UNION ALL ".join(
    f"""
    SELECT 'stg_{table}' AS view_name, '{column}' AS column_name,
        replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type,
        count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count(DISTINCT {column}) AS n_distinct
    FROM {STAGED_RELATIONS[table]}"""
    for table, columns in COLUMNS.items()
    for column in columns
)

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(INVOICE_COLUMNS))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(found.{name} LIKE '"%', replace(found.{name}[2:-2], '""', '"'), found.{name}), '')
        AS {name}"""
    for name in INVOICE_COLUMNS
)
_NON_NULL_COUNT = " + ".join(
    f"({name} IS NOT NULL)::INT" for name in INVOICE_COLUMNS[4:]
)

VALIDATED_LINES = f"""
    WITH trimmed AS (
        SELECT file_name, line_no, regexp_replace(line, '\\r\\z', '') AS body FROM invoice_csv_lines
    ), headed AS (
        SELECT file_name FROM trimmed
        WHERE line_no = 1
            AND regexp_replace(body, '^\\x{{FEFF}}', '') = '{",".join(INVOICE_COLUMNS)}'
    ), matched AS (
        SELECT file_name, line_no, regexp_full_match(body, '{_RECORD_PATTERN}') AS well_formed,
            regexp_extract(body, '^{_RECORD_PATTERN}\\z', {list(INVOICE_COLUMNS)}) AS found
        FROM trimmed WHERE line_no > 1 AND body <> ''
    ), fields AS (
        SELECT *, {_NON_NULL_COUNT} AS n_given
        FROM (SELECT file_name, line_no, well_formed, {_UNQUOTED_FIELDS} FROM matched)
    ), judged AS (
        SELECT *, CASE
            WHEN file_name NOT IN (FROM headed) THEN 'bad_header'
            WHEN NOT well_formed THEN 'malformed'
            WHEN {_NON_NULL_COUNT} < n_given THEN 'bad_value'
            ELSE 'ok' END AS status
        FROM ({build_typed_invoices_sql("fields")})
    )
    SELECT file_name, line_no, status,
        {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in INVOICE_COLUMNS)}
    FROM judged"""
