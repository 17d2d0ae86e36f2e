"""Estimate customer lifetime value from billing history.

Renewal probabilities, price trends and refund rates are estimated from past billing. A plan change
counts as a renewal. Renewal probability rises with subscription age, so it is estimated for each
lifecycle stage, per product, billing method and use case. Groups with little history are smoothed
towards their product's rate, which is in turn smoothed towards the rate for the billing term.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.customers.levels import compute_net_billings
from earnspan.functions.calendars import MEAN_MONTH_DAYS, date_literal, days_inclusive
from earnspan.functions.money import round_to_cents_or_zero
from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import get_school_use_cases
from earnspan.revenue.invoices import AMOUNT_USD, END, START, select_priced_periods
from earnspan.sources.billing import Billing
from earnspan.sources.scratch import materialize
from earnspan.subscriptions.lineage import with_predecessors
from earnspan.subscriptions.usable import is_cancelled, get_valid_subscriptions

_GROUP_COLUMNS = ["term_months", "product_id", "billing_method", "use_case"]
_TERM = _GROUP_COLUMNS[:1]
_PRODUCT = _GROUP_COLUMNS[:2]
# Ranges of zero-based renewal numbers that share one probability. The last range is open-ended.
_STAGES = dict(enumerate(pairwise([0, 1, 3, 7, 10**6])))
# Prior strength: with this many observations, a group's own data and the prior have equal weight.
_PRIOR_OBSERVATIONS = 30
# Standard deviation of the zero-mean prior on the monthly change in log price.
_PRIOR_TREND_DEVIATION = 0.01
# A period length that occurs only once for a subscription is an outlier if it is this many times
# rarer than the product's most common length.
_IRREGULAR_PERIOD_ODDS_AGAINST = 100
# The price is the median of this many recent charges, so it is robust to a single wrong amount.
_NUM_RECENT_CHARGES = 3
_BILLING_STAT_COLUMNS = (
    "price_change",
    "squared_change",
    "months",
    "charged",
    "refunded",
)


def estimate_lifetime_values(
    billing: Billing, as_of: date | None = None, horizon_months: int = 120
) -> DataFrame:
    """Return each invoiced customer's billings to date and expected future billings.

    ``expected_remaining_usd`` sums the renewals of active subscriptions due within the horizon,
    each at its expected price net of refunds, weighted by survival probability. Data after
    ``as_of`` is ignored, so a past date gives a backtest; it defaults to the latest subscription
    start date.
    """
    valid_subscriptions = materialize(
        get_valid_subscriptions(billing.subscriptions), "subscriptions"
    )
    cutoff_date = date_literal(
        as_of or valid_subscriptions.agg(F.max("start_date")).first()[0] or date.max
    )
    invoices = billing.invoices.filter(
        F.coalesce("invoice_date", START, cutoff_date) <= cutoff_date
    )
    subscriptions = valid_subscriptions.filter(F.col("start_date") <= cutoff_date)
    histories = materialize(
        _build_renewal_histories(subscriptions, invoices, billing.schools, cutoff_date),
        "histories",
    )
    rates = materialize(_estimate_rates(histories), "rates")

    expected_billings = (
        lookup_join(histories.filter("is_running"), rates, _GROUP_COLUMNS, "inner")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_running"),
            F.sum(F.col("price") / F.col("term_months")).alias("monthly"),
            F.sum(_expected_billings(horizon_months)).alias("remaining"),
        )
    )
    countries = billing.customers.groupBy("customer_id").agg(
        F.min("country").alias("country")
    )
    billed = round_to_cents_or_zero(F.col("net_usd"))
    remaining = round_to_cents_or_zero(F.col("remaining"))
    return (
        compute_net_billings(invoices)
        .join(expected_billings, "customer_id", "left")
        .join(countries, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            F.coalesce("n_running", F.lit(0)).alias("running_subscriptions"),
            round_to_cents_or_zero(F.col("monthly")).alias("monthly_run_rate_usd"),
            billed.alias("billed_to_date_usd"),
            remaining.alias("expected_remaining_usd"),
            (billed + remaining).alias("lifetime_value_usd"),
        )
    )


def _aggregate_subscription_billing(invoices: DataFrame) -> DataFrame:
    """Return the billing term, current price and totals for each charged subscription."""
    amount = F.col("amount")
    term = F.col("term_months")
    priced_periods = select_priced_periods(
        invoices, "subscription_id", "customer_id", "product_id"
    ).withColumns(
        {"amount": F.col(AMOUNT_USD).cast("double"), "days": days_inclusive(START, END)}
    )
    charge_struct = F.struct(START, "amount", "days", "customer_id", "product_id")
    recency_rank = F.row_number().over(
        Window.partitionBy("subscription_id").orderBy(charge_struct.desc())
    )
    recent_charges = (
        priced_periods.filter(amount > 0)
        .withColumn("recency", recency_rank)
        .filter(F.col("recency") <= _NUM_RECENT_CHARGES)
        .groupBy("subscription_id")
        .agg(F.sort_array(F.collect_list(charge_struct), asc=False).alias("latest"))
    )
    totals = priced_periods.groupBy("subscription_id").agg(
        F.min(F.when(amount > 0, charge_struct)).alias("first"),
        F.max(amount).alias("highest"),
        F.sum(F.greatest(amount, F.lit(0.0))).alias("charged"),
        F.sum(F.greatest(-amount, F.lit(0.0))).alias("refunded"),
    )

    def scale_to_full_term(charge: Column) -> Column:
        """Scale a prorated charge to a full term, capped at the subscription's highest amount."""
        scale = F.greatest(term * MEAN_MONTH_DAYS / charge["days"], F.lit(1.0))
        return F.least(charge["amount"] * scale, "highest")

    first_charge = F.col("first")
    last_charge = F.col("latest")[0]
    prices = F.sort_array(F.transform("latest", scale_to_full_term))
    median_price = prices[F.floor((F.size(prices) - 1) / 2).cast("int")]
    log_price_change = F.log(median_price / scale_to_full_term(first_charge))
    return (
        totals.join(recent_charges, "subscription_id")
        .join(
            _infer_billing_terms(priced_periods.filter(amount > 0)), "subscription_id"
        )
        .select(
            "subscription_id",
            last_charge["customer_id"].alias("customer_id"),
            last_charge["product_id"].alias("product_id"),
            term,
            last_charge[START].alias("last_start"),
            median_price.alias("price"),
            log_price_change.alias("price_change"),
            (log_price_change**2).alias("squared_change"),
            (
                F.datediff(last_charge[START], first_charge[START]) / MEAN_MONTH_DAYS
            ).alias("months"),
            "charged",
            "refunded",
        )
    )


def _infer_billing_terms(charges: DataFrame) -> DataFrame:
    """Return each subscription's modal period length, using its product's mode for outliers."""
    months = F.greatest(F.round(F.col("days") / MEAN_MONTH_DAYS).cast("int"), F.lit(1))
    product = F.coalesce("product_id", F.lit("")).alias("product_id")
    subscription_counts = charges.groupBy(
        "subscription_id", product, months.alias("months")
    ).count()
    subscription_counts = materialize(subscription_counts, "period-lengths")
    product_mode = F.max(F.struct("n_alike", "months")).over(
        Window.partitionBy("product_id")
    )
    product_counts = subscription_counts.groupBy("product_id", "months").agg(
        F.sum("count").alias("n_alike")
    )
    mode = F.max(F.struct("count", "n_alike", "months", "usual"))
    is_rare = (
        mode["n_alike"] * _IRREGULAR_PERIOD_ODDS_AGAINST < mode["usual"]["n_alike"]
    )
    is_outlier = is_rare & (mode["count"] == 1)
    term = F.when(is_outlier, mode["usual"]["months"]).otherwise(mode["months"])
    return (
        lookup_join(
            subscription_counts,
            product_counts.withColumn("usual", product_mode),
            ["product_id", "months"],
            "inner",
        )
        .groupBy("subscription_id")
        .agg(term.alias("term_months"))
    )


def _build_renewal_histories(
    subscriptions: DataFrame,
    invoices: DataFrame,
    schools: DataFrame,
    cutoff_date: Column,
) -> DataFrame:
    """Return one row per charged subscription with its group keys, renewal counts and status."""
    term = F.col("term_months")
    successor_counts = (
        with_predecessors(subscriptions)
        .groupBy(F.col("predecessor.subscription_id").alias("subscription_id"))
        .agg(F.count("*").alias("n_successors"))
    )
    charged_subscriptions = subscriptions.join(
        _aggregate_subscription_billing(invoices), "subscription_id"
    )
    joined = charged_subscriptions.join(successor_counts, "subscription_id", "left")
    months_to_renewal = (
        F.datediff(F.add_months("last_start", term), cutoff_date) / MEAN_MONTH_DAYS
    )
    has_successor = F.col("n_successors").isNotNull()
    has_ended = is_cancelled() & (F.col("billed_until_date") <= cutoff_date)
    # Count churn only once the renewal is due, since renewals cannot be observed earlier either.
    has_churned = has_ended & ~has_successor & (months_to_renewal <= 0)
    n_renewals = F.round(F.col("months") / term)
    histories = lookup_join(
        joined, get_school_use_cases(schools), ["school_id"], keyed_like=subscriptions
    ).select(
        "customer_id",
        *_GROUP_COLUMNS,
        n_renewals.alias("renewed"),
        (n_renewals + has_successor.cast("int")).alias("stayed"),
        (n_renewals + (has_successor | has_churned).cast("int")).alias("faced"),
        (~has_ended & ~has_successor).alias("is_running"),
        months_to_renewal.alias("months_to_renewal"),
        "price",
        *_BILLING_STAT_COLUMNS,
    )
    return histories.fillna("", subset=_GROUP_COLUMNS[1:])


def _estimate_rates(histories: DataFrame) -> DataFrame:
    """Estimate each group's per-stage renewal probabilities, price trend and refund rate."""
    group_totals = histories.groupBy(*_GROUP_COLUMNS).agg(
        *[
            F.sum(_count_renewals_in_stage(stage, F.lit(0), F.col(outcome))).alias(
                f"{outcome}_{stage}"
            )
            for outcome in ("stayed", "faced")
            for stage in _STAGES
        ],
        *[F.sum(name).alias(name) for name in _BILLING_STAT_COLUMNS],
    )
    trend = _smoothed_mean(F.lit(0.0), "price_change", "months", _TERM)
    # Shrink the trend according to its variance, so a steep trend is kept only with enough data.
    variance = (
        _sum_over_partition("squared_change", _TERM)
        / (_sum_over_partition("months", _TERM) + 1) ** 2
    )
    shrinkage_factor = _PRIOR_TREND_DEVIATION**2 / (
        _PRIOR_TREND_DEVIATION**2 + variance
    )
    refund_share = _sum_over_partition("refunded", _TERM) / _sum_over_partition(
        "charged", _TERM
    )
    return group_totals.select(
        *_GROUP_COLUMNS,
        *_renewal_probabilities(),
        (trend * shrinkage_factor).alias("monthly_trend"),
        F.least(refund_share, F.lit(1.0)).alias("refund_share"),
    )


def _renewal_probabilities() -> list[Column]:
    """Return per-stage renewal probabilities. An unobserved stage falls back on the previous one."""
    probabilities, term_rate = [], F.lit(0.5)
    for stage in _STAGES:
        count_cols = f"stayed_{stage}", f"faced_{stage}"
        term_rate = _smoothed_mean(term_rate, *count_cols, _TERM, weight=2)
        product_rate = _smoothed_mean(term_rate, *count_cols, _PRODUCT)
        probabilities.append(
            _smoothed_mean(product_rate, *count_cols, _GROUP_COLUMNS).alias(
                f"chance_{stage}"
            )
        )
    return probabilities


def _smoothed_mean(
    prior: Column,
    total_col: str,
    count_col: str,
    partition_cols: list[str],
    weight: int = _PRIOR_OBSERVATIONS,
) -> Column:
    return (_sum_over_partition(total_col, partition_cols) + weight * prior) / (
        _sum_over_partition(count_col, partition_cols) + weight
    )


def _sum_over_partition(value_col: str, partition_cols: list[str]) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*partition_cols))


def _expected_billings(horizon_months: int) -> Column:
    """Sum expected billings as one geometric series per stage, accumulated from last to first."""
    term = F.col("term_months")
    n_renewals = F.col("renewed")
    months_left = horizon_months - F.greatest("months_to_renewal", F.lit(0.0))
    renewals_at_horizon = n_renewals + F.ceil(months_left / term)
    price_growth = F.exp(F.col("monthly_trend") * F.least(term, F.lit(horizon_months)))
    multiplier = F.lit(0.0)
    for stage in reversed(_STAGES):
        ratio = F.col(f"chance_{stage}") * price_growth
        count = _count_renewals_in_stage(stage, n_renewals, renewals_at_horizon)
        series_sum = F.coalesce(
            F.try_divide(ratio * (1 - ratio**count), 1 - ratio), count
        )
        multiplier = series_sum + ratio**count * multiplier
    return F.col("price") * multiplier * (1 - F.col("refund_share"))


def _count_renewals_in_stage(stage: int, start: Column, stop: Column) -> Column:
    """Count the renewal numbers in ``[start, stop)`` that fall within a stage."""
    low, high = _STAGES[stage]
    return F.greatest(
        F.least(stop, F.lit(high)) - F.greatest(start, F.lit(low)), F.lit(0)
    )
