"""DuckDB reference SQL for the subscription queries, used to validate their results in tests."""

from __future__ import annotations

from earnspan.revenue.sql import CHARGES, cents_or_zero, explode_months_sql
from earnspan.sources.sql import SUBSCRIPTIONS

VALID_SUBSCRIPTIONS = f"""(
    FROM (SELECT DISTINCT * FROM {SUBSCRIPTIONS})
    QUALIFY count(subscription_id) OVER (PARTITION BY subscription_id) = 1
        AND start_date <= billed_until_date)"""

SUBSCRIPTION_CHURN_RATE = f"""
    WITH lives AS MATERIALIZED (
        SELECT date_trunc('month', start_date) AS started,
            if(status = 'cancelled', date_trunc('month', billed_until_date), NULL) AS ended
        FROM {VALID_SUBSCRIPTIONS})
    SELECT month, count(*) FILTER (started < month) AS n_opening,
        count(*) FILTER (started = month) AS n_started,
        count(*) FILTER (ended = month) AS n_cancelled,
        n_opening + n_started - n_cancelled AS n_closing,
        count(*) FILTER (started < month AND ended = month) / nullif(n_opening, 0) AS churn_rate
    FROM (SELECT {explode_months_sql("min(started)", "max(coalesce(ended, started))")} AS month
          FROM lives)
    LEFT JOIN lives ON month BETWEEN started AND coalesce(ended, 'infinity')
    GROUP BY month"""

SUBSCRIPTION_SURVIVAL = f"""
    WITH seen AS MATERIALIZED (
        SELECT billing_method, (least(billed_until_date, as_of) - start_date)::INT + 1 AS days,
            status = 'cancelled' AND billed_until_date <= as_of AS cancelled
        FROM (SELECT *, max(start_date) OVER () AS as_of FROM {VALID_SUBSCRIPTIONS})
    ), steps AS (
        SELECT billing_method, days AS duration_days,
            (SELECT count(*) FROM seen peer WHERE peer.days >= own.days
                AND peer.billing_method IS NOT DISTINCT FROM own.billing_method) AS n_at_risk,
            count(*) AS n_cancelled
        FROM seen own WHERE cancelled GROUP BY billing_method, days)
    SELECT *, product((n_at_risk - n_cancelled) / n_at_risk)
        OVER (PARTITION BY billing_method ORDER BY duration_days) AS survival
    FROM steps"""

_PREDECESSOR_CTES = f"""
    usable AS MATERIALIZED {VALID_SUBSCRIPTIONS}, linked AS MATERIALIZED (
        SELECT subscription_id, start_date,
            (SELECT min(subscription_id) FROM usable earlier
             WHERE earlier.school_id = own.school_id
                AND earlier.subscription_type = own.subscription_type
                AND earlier.billed_until_date = own.start_date - 1) AS predecessor_id
        FROM usable own)"""

SUBSCRIPTION_LINEAGE = f"""
    WITH RECURSIVE {_PREDECESSOR_CTES}, traced AS (
        SELECT subscription_id, predecessor_id, subscription_id AS root_id, 0 AS depth,
            start_date AS root_start_date
        FROM linked WHERE predecessor_id IS NULL
        UNION ALL
        SELECT linked.subscription_id, linked.predecessor_id, root_id, depth + 1, root_start_date
        FROM traced JOIN linked ON linked.predecessor_id = traced.subscription_id)
    FROM traced"""

PLAN_CHANGES = f"""
    WITH {_PREDECESSOR_CTES}, sold AS (
        SELECT subscription_id, list(product_id ORDER BY billing_start_date, product_id) AS products
        FROM {CHARGES} WHERE product_id IS NOT NULL GROUP BY ALL)
    SELECT earlier.products[-1] AS from_product_id, later.products[1] AS to_product_id,
        count(*) AS n_changes
    FROM linked
    LEFT JOIN sold earlier ON earlier.subscription_id = linked.predecessor_id
    LEFT JOIN sold later ON later.subscription_id = linked.subscription_id
    WHERE predecessor_id IS NOT NULL GROUP BY ALL"""

RENEWALS_DUE = f"""
    SELECT date_trunc('month', billed_until_date + 1)::DATE AS renewal_month, billing_method,
        count(*) AS n_subscriptions, count(*) - count(price) AS n_unpriced,
        {cents_or_zero("sum(price)")} AS expected_usd
    FROM {VALID_SUBSCRIPTIONS} NATURAL LEFT JOIN (
        SELECT subscription_id, last(amount_usd ORDER BY billing_start_date, amount_usd) AS price
        FROM {CHARGES} GROUP BY ALL)
    WHERE status = 'active' GROUP BY ALL"""
