"""DuckDB SQL reference implementations of the revenue queries, for parity tests against Spark.

The queries are deliberately naive: they enumerate every slice or day and use none of the
pre-aggregation or sweep-line optimizations that the Spark jobs rely on.
"""

from __future__ import annotations

from earnspan.sources.sql import INVOICES


def prorate_sql(days: str, period_days: str) -> str:
    """Prorate ``amount_usd`` to 11 decimals with integer math; DuckDB divides decimals as doubles."""
    numerator = (
        f"(abs(amount_usd)::DECIMAL(30, 2) * 100)::HUGEINT * 1000000000 * abs({days})"
    )
    rounded = f"(2 * {numerator} + abs({period_days})) // (2 * abs({period_days}))"
    return f"((sign(amount_usd) * ({rounded}))::DECIMAL(27, 0) * 0.00000000001)::DECIMAL(38, 11)"


def cents(total: str) -> str:
    return f"round({total}, 2)::DECIMAL(38, 2)"


def cents_or_zero(total: str) -> str:
    return cents(f"coalesce({total}, 0)")


def explode_months_sql(start: str, end: str) -> str:
    bounds = f"date_trunc('month', {start}), date_trunc('month', {end})"
    return f"unnest(generate_series({bounds}, INTERVAL 1 MONTH))::DATE"


def explode_days_sql(start: str, end: str) -> str:
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE"


def attributed(
    invoices: str = INVOICES,
    subscriptions: str = "subscriptions",
    schools: str = "schools",
    customers: str = "customers",
) -> str:
    return f"""(
        SELECT bill.*, payer.country, served.use_case
        FROM {invoices} bill
        LEFT JOIN {customers} payer USING (customer_id)
        LEFT JOIN (FROM {subscriptions} LEFT JOIN {schools} USING (school_id)) served
            USING (subscription_id))"""


def monthly_slices_sql(invoices: str) -> str:
    """Explode invoices by month, adding ``month``, ``n_days``, ``overlap`` and ``earned``."""
    return f"""(
        SELECT *, {prorate_sql("overlap", "n_days")} AS earned
        FROM (
            SELECT *, 1 + date_diff('day', billing_start_date, billing_end_date) AS n_days,
                1 + date_diff('day', greatest(month, billing_start_date),
                                     least(last_day(month), billing_end_date)) AS overlap
            FROM (SELECT *, {explode_months_sql("billing_start_date", "billing_end_date")} AS month
                  FROM {invoices}))
        WHERE n_days <> 0)"""


def mart_sql(attributed_invoices: str) -> str:
    return f"""(
        SELECT month, use_case, country, {cents("sum(earned)")} AS mrr_usd
        FROM {monthly_slices_sql(attributed_invoices)} GROUP BY ALL)"""


ATTRIBUTED = attributed()
MART_SQL = mart_sql(ATTRIBUTED)
VALID_PERIOD_INVOICES = f"""(
    FROM {INVOICES} WHERE amount_usd IS NOT NULL AND billing_start_date <= billing_end_date)"""
CHARGES = f"(FROM {VALID_PERIOD_INVOICES} WHERE amount_usd > 0 AND subscription_id IS NOT NULL)"

MONTH_SPINE = f"""
    SELECT {explode_months_sql("min(billing_start_date)", "max(billing_end_date)")} AS month
    FROM {INVOICES}"""

MONTH_OVERLAP_JOIN = f"""
    SELECT month, invoice_id, billing_start_date, billing_end_date
    FROM ({MONTH_SPINE}) JOIN {INVOICES}
        ON month <= billing_end_date AND last_day(month) >= billing_start_date"""

ENRICH_INVOICES = f"""
    SELECT invoice_id, amount_usd, billing_start_date, billing_end_date,
        (1 + date_diff('day', billing_start_date, billing_end_date))::INT AS billing_days,
        country, use_case
    FROM {ATTRIBUTED}"""

MRR_BY_PRODUCT = f"""
    SELECT month, product_id,
        (SELECT min(billing_frequency) FROM products WHERE products.product_id = sold.product_id)
            AS billing_frequency,
        {cents("sum(earned)")} AS mrr_usd
    FROM {monthly_slices_sql(INVOICES)} sold GROUP BY month, product_id"""

MRR_SUBTOTALS = f"""
    WITH cells AS MATERIALIZED {MART_SQL}, sums AS (
        SELECT month, level, segment, {cents_or_zero("sum(mrr_usd)")} AS mrr_usd
        FROM (
            SELECT month, 'total' AS level, NULL::VARCHAR AS segment, mrr_usd FROM cells
            UNION ALL SELECT month, 'use_case', use_case, mrr_usd FROM cells
            UNION ALL SELECT month, 'country', country, mrr_usd FROM cells)
        GROUP BY ALL)
    SELECT part.*, part.mrr_usd / nullif(whole.mrr_usd, 0) AS share
    FROM sums part JOIN sums whole ON whole.month = part.month AND whole.level = 'total'"""

MRR_GROWTH = f"""
    WITH cells AS MATERIALIZED {MART_SQL}, series AS (
        SELECT month, use_case, country, {cents_or_zero("sum(mrr_usd)")} AS mrr_usd
        FROM (
            FROM cells UNION ALL BY NAME
            SELECT use_case, country, {explode_months_sql("min(month)", "max(month)")} AS month
            FROM cells GROUP BY use_case, country)
        GROUP BY ALL
    ), compared AS (
        SELECT *, lag(mrr_usd) OVER own AS month_ago, lag(mrr_usd, 12) OVER own AS year_ago,
            sum(mrr_usd) OVER (own ROWS 11 PRECEDING) AS trailing_12m_usd
        FROM series WINDOW own AS (PARTITION BY use_case, country ORDER BY month))
    SELECT month, use_case, country, mrr_usd,
        if(month_ago > 0, (mrr_usd - month_ago) / month_ago, NULL) AS mom_growth,
        if(year_ago > 0, (mrr_usd - year_ago) / year_ago, NULL) AS yoy_growth,
        trailing_12m_usd
    FROM compared"""

CREDIT_NOTE_IMPACT = f"""
    SELECT *, -credit_usd / nullif(gross_usd, 0) AS credit_share
    FROM (
        SELECT month, use_case,
            {cents_or_zero("sum(earned) FILTER (amount_usd > 0)")} AS gross_usd,
            {cents_or_zero("sum(earned) FILTER (amount_usd < 0)")} AS credit_usd,
            {cents_or_zero("sum(earned)")} AS net_usd,
            count(*) FILTER (amount_usd < 0) AS n_credit_slices
        FROM {monthly_slices_sql(ATTRIBUTED)} GROUP BY month, use_case)"""

_BILLED_AND_EARNED = f"""(
    SELECT date_trunc('month', invoice_date)::DATE AS billed_month, month AS earned_month,
        count(*) AS n_slices, sum(earned) AS earned
    FROM {monthly_slices_sql(INVOICES)} WHERE amount_usd IS NOT NULL GROUP BY ALL)"""

REVENUE_WATERFALL = f"""
    SELECT billed_month, earned_month AS month,
        date_diff('month', billed_month, earned_month)::INT AS months_ahead,
        n_slices, {cents("earned")} AS revenue_usd
    FROM {_BILLED_AND_EARNED}"""

DEFERRED_REVENUE_ROLLFORWARD = f"""
    WITH flows AS MATERIALIZED (FROM {_BILLED_AND_EARNED} WHERE billed_month IS NOT NULL),
    bounds AS (
        SELECT min(least(billed_month, earned_month)) AS earliest,
            max(greatest(billed_month, earned_month)) AS latest
        FROM flows)
    SELECT month,
        {cents_or_zero("(SELECT sum(earned) FROM flows WHERE billed_month = month)")} AS billed_usd,
        {cents_or_zero("(SELECT sum(earned) FROM flows WHERE earned_month = month)")} AS earned_usd,
        (SELECT {cents_or_zero("sum(earned)")} FROM flows
         WHERE billed_month <= month AND earned_month > month) AS deferred_usd,
        (SELECT {cents_or_zero("sum(earned)")} FROM flows
         WHERE earned_month <= month AND billed_month > month) AS accrued_usd
    FROM (SELECT {explode_months_sql("earliest", "latest")} AS month FROM bounds)"""

DAILY_RATES = f"""
    WITH rated AS MATERIALIZED (
        SELECT billing_start_date AS first_day, billing_end_date AS final_day,
            {prorate_sql("1", "billing_end_date - billing_start_date + 1")} AS rate
        FROM {VALID_PERIOD_INVOICES})
    SELECT day, count(rate) AS n_invoices, sum(rate) AS rate
    FROM (
        SELECT {explode_days_sql("first_day", "final_day")} AS day, rate FROM rated
        UNION ALL SELECT {explode_days_sql("min(first_day)", "max(final_day)")}, NULL FROM rated)
    GROUP BY day"""

DAILY_REVENUE = f"""
    SELECT day, n_invoices, {cents_or_zero("rate")} AS revenue_usd FROM ({DAILY_RATES})"""

REVENUE_BY_FISCAL_PERIOD = f"""
    WITH days AS (
        SELECT *, ((day - DATE '2023-01-02') % 91 + 91) % 91 AS day_of_quarter
        FROM (SELECT *, {explode_days_sql("billing_start_date", "billing_end_date")} AS day
              FROM (SELECT *, row_number() OVER () AS row_id FROM {VALID_PERIOD_INVOICES}))
    ), shares AS (
        SELECT row_id, amount_usd, billing_end_date - billing_start_date + 1 AS n_days,
            day - (day_of_quarter - 28 * least(day_of_quarter // 28, 2))::INT AS period_start,
            if(day_of_quarter < 56, 28, 35) AS period_days, count(*) AS overlap
        FROM days GROUP BY ALL)
    SELECT period_start, period_start + period_days - 1 AS period_end, count(*) AS n_invoices,
        {cents(f"sum({prorate_sql('overlap', 'n_days')})")} AS revenue_usd
    FROM shares GROUP BY ALL"""
