"""DuckDB SQL reference implementations of the customer queries, used for comparison in tests."""

from __future__ import annotations

from earnspan.revenue.sql import (
    VALID_PERIOD_INVOICES,
    cents,
    cents_or_zero,
    explode_days_sql,
    explode_months_sql,
    monthly_slices_sql,
)
from earnspan.sources.sql import INVOICES

MRR_BY_CUSTOMER = f"""
    SELECT customer_id, month, count(*) AS n_slices, {cents("sum(earned)")} AS mrr_usd
    FROM {monthly_slices_sql(INVOICES)} WHERE customer_id IS NOT NULL GROUP BY ALL"""

_PAYING_CTE = f"paying AS MATERIALIZED (FROM ({MRR_BY_CUSTOMER}) WHERE mrr_usd > 0)"

TOP_CUSTOMERS_BY_MONTH = f"""
    WITH {_PAYING_CTE}
    SELECT month,
        row_number() OVER (PARTITION BY month ORDER BY mrr_usd DESC, customer_id)::INT AS rank,
        customer_id, company_name, mrr_usd,
        mrr_usd / sum(mrr_usd) OVER (PARTITION BY month) AS share
    FROM paying NATURAL LEFT JOIN (
        SELECT customer_id, min(company_name) AS company_name FROM customers GROUP BY ALL)
    QUALIFY rank <= 10"""

REVENUE_CONCENTRATION = f"""
    SELECT customer_id, net_usd, rank, so_far / total AS cumulative_share,
        CASE WHEN (so_far - net_usd) * 5 < total * 4 THEN 'A'
             WHEN (so_far - net_usd) * 20 < total * 19 THEN 'B' ELSE 'C' END AS band
    FROM (
        SELECT *, row_number() OVER by_size AS rank, sum(net_usd) OVER by_size AS so_far,
            sum(net_usd) OVER () AS total
        FROM (SELECT customer_id, sum(amount_usd) AS net_usd FROM {INVOICES} GROUP BY ALL)
        WHERE customer_id IS NOT NULL AND net_usd > 0
        WINDOW by_size AS (ORDER BY net_usd DESC, customer_id))"""

REVENUE_PER_CUSTOMER = f"""
    WITH {_PAYING_CTE}
    SELECT month, count(*) AS n_customers, sum(mrr_usd) AS total_usd,
        total_usd / n_customers AS mean_usd,
        list(mrr_usd ORDER BY mrr_usd)[(n_customers + 1) // 2] AS median_usd,
        list(mrr_usd ORDER BY mrr_usd)[(9 * n_customers + 9) // 10] AS p90_usd
    FROM paying GROUP BY month"""


def _movement_sum_sql(condition: str) -> str:
    return cents_or_zero(f"sum(closing - opening) FILTER ({condition})")


MRR_MOVEMENTS = f"""
    WITH {_PAYING_CTE}, steps AS (
        SELECT month, coalesce(earlier.mrr_usd, 0) AS opening,
            coalesce(paying.mrr_usd, 0) AS closing,
            month = min(month) OVER (PARTITION BY customer_id) AS is_first
        FROM paying
        FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM paying) earlier
            USING (customer_id, month))
    SELECT month, {cents_or_zero("sum(opening)")} AS opening_usd,
        {_movement_sum_sql("is_first")} AS new_usd,
        {_movement_sum_sql("opening = 0 AND NOT is_first")} AS reactivation_usd,
        {_movement_sum_sql("opening > 0 AND closing > opening")} AS expansion_usd,
        {_movement_sum_sql("closing > 0 AND closing < opening")} AS contraction_usd,
        {_movement_sum_sql("closing = 0")} AS churn_usd,
        {cents_or_zero("sum(closing)")} AS closing_usd,
        count(*) FILTER (is_first) AS n_new, count(*) FILTER (closing = 0) AS n_churned
    FROM (SELECT {explode_months_sql("min(month)", "max(month)")} AS month FROM steps)
    NATURAL LEFT JOIN steps GROUP BY month"""

REVENUE_RETENTION = f"""
    WITH {_PAYING_CTE}, base AS (
        SELECT customer_id, (month + INTERVAL 1 YEAR)::DATE AS month, mrr_usd AS earlier
        FROM paying)
    SELECT month, count(*) AS base_customers, sum(earlier) AS base_usd,
        sum(coalesce(mrr_usd, 0)) / base_usd AS net_retention,
        sum(least(coalesce(mrr_usd, 0), earlier)) / base_usd AS gross_retention,
        count(mrr_usd) / base_customers AS customer_retention
    FROM base NATURAL LEFT JOIN paying GROUP BY month"""

COHORT_RETENTION = f"""
    WITH {_PAYING_CTE},
    starts AS (SELECT customer_id, min(month) AS cohort_month FROM paying GROUP BY ALL),
    sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
        count(*) AS active_customers, sum(mrr_usd) AS mrr_usd, count(*) / cohort_size AS retention
    FROM paying NATURAL JOIN starts NATURAL JOIN sizes GROUP BY 1, 2, 3"""

ACTIVE_CUSTOMERS_DAILY = f"""
    WITH paid AS MATERIALIZED (FROM {VALID_PERIOD_INVOICES} WHERE amount_usd > 0)
    SELECT day, count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT subscription_id) AS active_subscriptions
    FROM (
        SELECT {explode_days_sql("billing_start_date", "billing_end_date")} AS day,
            customer_id, subscription_id
        FROM paid
        UNION ALL BY NAME
        SELECT {explode_days_sql("min(billing_start_date)", "max(billing_end_date)")} AS day FROM paid)
    GROUP BY day"""

BILLING_ACCOUNT_GROUPS = f"""
    WITH RECURSIVE pays AS MATERIALIZED (
        SELECT DISTINCT customer_id, school_id
        FROM invoices JOIN subscriptions USING (subscription_id)
        WHERE customer_id IS NOT NULL AND school_id IS NOT NULL
    ), billed AS MATERIALIZED (
        SELECT customer_id, {cents_or_zero("sum(amount_usd)")} AS net_usd
        FROM {INVOICES} WHERE customer_id IS NOT NULL GROUP BY ALL
    ), labels(customer_id, group_id) USING KEY (customer_id) AS (
        SELECT customer_id, customer_id FROM billed
        UNION ALL
        SELECT other.customer_id, min(labels.group_id)
        FROM labels JOIN pays own USING (customer_id) JOIN pays other USING (school_id)
        JOIN recurring.labels held ON held.customer_id = other.customer_id
        WHERE labels.group_id < held.group_id GROUP BY ALL)
    SELECT customer_id, group_id, count(*) OVER own AS group_size,
        sum(net_usd) OVER own AS group_net_usd
    FROM labels NATURAL JOIN billed WINDOW own AS (PARTITION BY group_id)"""
