"""DuckDB SQL reference implementations of the quality queries, used to verify results in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from earnspan.quality.rules import ACCEPTED_VALUES, PARENT_TABLES, REQUIRED_COLUMNS
from earnspan.revenue.sql import (
    ATTRIBUTED,
    DAILY_RATES,
    MART_SQL,
    attributed,
    cents,
    cents_or_zero,
    mart_sql,
    monthly_slices_sql,
)
from earnspan.sources.schemas import PRIMARY_KEY
from earnspan.sources.sql import INVOICES, STAGED_RELATIONS, typed_amount, typed_date


def _union_all_sql(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _duplicate_ids_sql(tables: Mapping[str, str]) -> str:
    return _union_all_sql(
        f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS value,
            count({key}) AS n_records
        FROM {tables[table]} GROUP BY {key} HAVING n_records > 1"""
        for table, key in PRIMARY_KEY.items()
    )


def _missing_values_sql(tables: Mapping[str, str]) -> str:
    return _union_all_sql(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
            {required[0]}::VARCHAR AS row_id
        FROM {tables[table]} WHERE {column} IS NULL"""
        for table, required in REQUIRED_COLUMNS.items()
        for column in required
    )


def _foreign_key_violations_sql(tables: Mapping[str, str]) -> str:
    return _union_all_sql(
        f"""SELECT '{table}' AS table_name, '{key}' AS column_name,
            {PRIMARY_KEY[table]} AS row_id, {key} AS missing_key
        FROM {tables[table]} ANTI JOIN {tables[parent]} USING ({key}) WHERE {key} IS NOT NULL"""
        for (table, key), parent in PARENT_TABLES.items()
    )


def _unaccepted_values_sql(tables: Mapping[str, str]) -> str:
    return _union_all_sql(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
            count(*) AS n_records
        FROM {tables[table]} WHERE {column} NOT IN {accepted} GROUP BY {column}"""
        for (table, column), accepted in ACCEPTED_VALUES.items()
    )


def _misdated_invoices_sql(invoices: str) -> str:
    return f"""
    SELECT invoice_id, COLUMNS('_date$') FROM {invoices}
    WHERE invoice_date NOT BETWEEN billing_start_date AND billing_end_date"""


def _reconciliation_sql(mart: str, attributed_invoices: str) -> str:
    return f"""
    SELECT use_case, country, mrr_sum, check_sum,
        coalesce(abs(mrr_sum - check_sum) < 0.1, false) AS "check",
        abs(mrr_sum - check_sum) AS diff
    FROM (SELECT use_case, country, sum(mrr_usd) AS mrr_sum FROM {mart} GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT use_case, country, sum(amount_usd) AS check_sum
        FROM {attributed_invoices} GROUP BY ALL)"""


def quality_report_sql(tables: Mapping[str, str]) -> str:
    """Build the quality report query for the five given staged relations."""
    checks = [
        *[(table, key, "unique") for table, key in PRIMARY_KEY.items()],
        *[
            (table, column, "not_null")
            for table, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ],
        *[(*foreign_key, "relationships") for foreign_key in PARENT_TABLES],
        *[(*table_column, "accepted_values") for table_column in ACCEPTED_VALUES],
        ("invoices", "invoice_date", "date_in_period"),
        ("mart", "mrr_usd", "reconciles"),
    ]
    cte_names = {table: f"checked_{table}" for table in (*tables, "mart")}
    joined = attributed(
        *(cte_names[t] for t in ("invoices", "subscriptions", "schools", "customers"))
    )
    return f"""
    WITH {", ".join(f"{cte_names[table]} AS MATERIALIZED (FROM {tables[table]})" for table in tables)},
    checked_mart AS MATERIALIZED {mart_sql(joined)},
    checks(table_name, column_name, check_name) AS (VALUES {", ".join(map(str, checks))}),
    found(table_name, column_name, check_name) AS (
        SELECT table_name, column_name, 'unique' FROM ({_duplicate_ids_sql(cte_names)})
        UNION ALL SELECT table_name, column_name, 'not_null' FROM ({_missing_values_sql(cte_names)})
        UNION ALL SELECT table_name, column_name, 'relationships' FROM ({_foreign_key_violations_sql(cte_names)})
        UNION ALL SELECT table_name, column_name, 'accepted_values'
            FROM ({_unaccepted_values_sql(cte_names)})
        UNION ALL SELECT 'invoices', 'invoice_date', 'date_in_period'
            FROM ({_misdated_invoices_sql(cte_names["invoices"])})
        UNION ALL SELECT 'mart', 'mrr_usd', 'reconciles'
            FROM ({_reconciliation_sql(cte_names["mart"], joined)}) WHERE diff >= 0.1)
    SELECT checks.*, count(found.check_name) AS failures, failures = 0 AS passed
    FROM checks NATURAL LEFT JOIN found GROUP BY 1, 2, 3"""


def _valid_rows_sql(table: str, *extra_conditions: str) -> str:
    """Build a query for the distinct rows that satisfy all rules and ``extra_conditions``."""
    rules = [f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS[table]]
    rules += [
        f"({column} IN {accepted}) IS NOT false"
        for (rule_table, column), accepted in ACCEPTED_VALUES.items()
        if rule_table == table
    ]
    rules += [
        f"{key} IN (SELECT {key} FROM {_valid_rows_sql(parent)})"
        for (rule_table, key), parent in PARENT_TABLES.items()
        if rule_table == table
    ]
    return f"""(
        FROM (FROM (SELECT DISTINCT * FROM {STAGED_RELATIONS[table]})
              QUALIFY count(*) OVER (PARTITION BY {PRIMARY_KEY[table]}) = 1)
        WHERE {" AND ".join([*rules, *extra_conditions])})"""


VALID_ROWS = {
    **{table: _valid_rows_sql(table) for table in STAGED_RELATIONS},
    "invoices": _valid_rows_sql(
        "invoices",
        "billing_start_date <= billing_end_date",
        "(invoice_date BETWEEN billing_start_date AND billing_end_date) IS NOT false",
    ),
}

CHECK_UNIQUE = _duplicate_ids_sql(STAGED_RELATIONS)
CHECK_NOT_NULL = f"WITH cells AS MATERIALIZED {MART_SQL} {_missing_values_sql({**STAGED_RELATIONS, 'mart': 'cells'})}"
CHECK_RELATIONSHIPS = _foreign_key_violations_sql(STAGED_RELATIONS)
CHECK_ACCEPTED_VALUES = _unaccepted_values_sql(STAGED_RELATIONS)
CHECK_INVOICE_DATES = _misdated_invoices_sql(INVOICES)
RECONCILIATION_REPORT = _reconciliation_sql(MART_SQL, ATTRIBUTED)
QUALITY_REPORT = quality_report_sql(STAGED_RELATIONS)

CHECK_RECONCILIATION = f"""
    SELECT use_case, country, mrr_sum AS amortized_amount, check_sum AS raw_amount, diff
    FROM ({RECONCILIATION_REPORT}) WHERE diff >= 0.1"""

_IS_BOOKED = """coalesce(
    last_day(billing_end_date) >= billing_start_date AND billing_end_date + 1 <> billing_start_date,
    false)"""

CHECK_RECONCILIATION_STRICT = f"""
    WITH invoiced AS (
        SELECT use_case, country, {cents_or_zero("sum(amount_usd)")} AS raw_amount,
            {cents_or_zero(f"sum(amount_usd) FILTER (NOT {_IS_BOOKED})")} AS unbooked_amount
        FROM {ATTRIBUTED} GROUP BY use_case, country
    ), earned AS (
        SELECT use_case, country, count(*) AS n_cells, sum(mrr_usd) AS total
        FROM {MART_SQL} GROUP BY ALL)
    SELECT invoiced.use_case, invoiced.country,
        if(n_cells IS NULL, 'missing_in_mart', 'mismatch') AS problem,
        {cents_or_zero("total")} AS amortized_amount, raw_amount, unbooked_amount,
        abs(amortized_amount - raw_amount) AS diff
    FROM invoiced LEFT JOIN earned
        ON invoiced.use_case IS NOT DISTINCT FROM earned.use_case
        AND invoiced.country IS NOT DISTINCT FROM earned.country
    WHERE n_cells IS NULL OR diff >= 0.1"""

MONTHLY_RECONCILIATION = f"""
    SELECT month, {cents_or_zero("cells")} AS mart_usd, {cents_or_zero("days")} AS daily_usd,
        mart_usd - daily_usd AS excess_usd,
        200 * abs(excess_usd) <= 1 + coalesce(n_cells, 0) AS agrees
    FROM (SELECT month, sum(mrr_usd) AS cells, count(mrr_usd) AS n_cells FROM {MART_SQL} GROUP BY ALL)
    NATURAL FULL JOIN (
        SELECT date_trunc('month', day)::DATE AS month, sum(rate) AS days
        FROM ({DAILY_RATES}) GROUP BY ALL)"""

CHECK_BILLING_PERIODS = f"""
    SELECT invoice_id, CASE
            WHEN billing_days IS NULL THEN 'missing_date'
            WHEN billing_days = 0 THEN 'zero_days'
            WHEN billing_days > 0 THEN 'too_long'
            WHEN booked THEN 'reversed_within_month'
            ELSE 'reversed_across_months' END AS problem,
        billing_days, amount_usd, booked
    FROM (SELECT *, (billing_end_date - billing_start_date)::INT + 1 AS billing_days,
              {_IS_BOOKED} AS booked
          FROM {INVOICES})
    WHERE (billing_days BETWEEN 1 AND 1096) IS NOT true"""

CHECK_UNREADABLE_VALUES = _union_all_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
        count(*) AS n_records
    FROM {table} WHERE {column} IS NOT NULL AND {parser(column)} IS NULL GROUP BY {column}"""
    for table, column, parser in [
        ("invoices", "invoice_date", typed_date),
        ("invoices", "billing_start_date", typed_date),
        ("invoices", "billing_end_date", typed_date),
        ("invoices", "amount_usd", typed_amount),
        ("subscriptions", "start_date", typed_date),
        ("subscriptions", "billed_until_date", typed_date),
    ]
)

_INVOICES_WITH_FAULTS = f"""(
    SELECT bill.*,
        CASE WHEN bill.customer_id IS NULL THEN ['invoices', 'customer_id', 'missing', invoice_id]
            WHEN payer.customer_id IS NULL THEN ['invoices', 'customer_id', 'unmatched', invoice_id]
            WHEN country IS NULL THEN ['customers', 'country', 'missing', payer.customer_id]
        END AS of_country,
        CASE WHEN bill.subscription_id IS NULL
                THEN ['invoices', 'subscription_id', 'missing', invoice_id]
            WHEN sub.subscription_id IS NULL
                THEN ['invoices', 'subscription_id', 'unmatched', invoice_id]
            WHEN sub.school_id IS NULL
                THEN ['subscriptions', 'school_id', 'missing', sub.subscription_id]
            WHEN school.school_id IS NULL
                THEN ['subscriptions', 'school_id', 'unmatched', sub.subscription_id]
            WHEN use_case IS NULL THEN ['schools', 'use_case', 'missing', school.school_id]
        END AS of_use_case
    FROM {INVOICES} bill
    LEFT JOIN customers payer ON bill.customer_id = payer.customer_id
    LEFT JOIN subscriptions sub ON bill.subscription_id = sub.subscription_id
    LEFT JOIN schools school ON sub.school_id = school.school_id)"""

UNATTRIBUTED_REVENUE = f"""
    SELECT dimension, fault[1] AS table_name, fault[2] AS column_name, fault[3] AS cause,
        fault[4] AS row_id, count(*) AS n_slices, {cents("sum(earned)")} AS mrr_usd
    FROM (
        SELECT earned, unnest(['country', 'use_case']) AS dimension,
            unnest([of_country, of_use_case]) AS fault
        FROM {monthly_slices_sql(_INVOICES_WITH_FAULTS)})
    WHERE fault IS NOT NULL GROUP BY ALL"""
