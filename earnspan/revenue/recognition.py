"""Recognized revenue at grains the mart does not cover, such as product, billing month and day.

Invoices may be pre-aggregated, with a ``weight`` column holding the source row count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import (
    Calendar,
    RepeatingCalendar,
    days_inclusive,
    month_of,
    months_diff,
)
from earnspan.functions.money import (
    prorate,
    safe_divide,
    round_to_cents,
    round_to_cents_or_zero,
    multiply_share,
    to_cents,
)
from earnspan.operators.amortize import (
    compute_amortized_totals,
    compute_monthly_totals,
    aggregate_by_terms,
)
from earnspan.operators.intervals import (
    explode_days,
    fill_missing_months,
    sum_overlapping_intervals,
)
from earnspan.revenue.invoices import AMOUNT_USD, END, START, select_priced_periods
from earnspan.revenue.mart import aggregate_attributed_terms
from earnspan.sources.billing import Billing

# 4-4-5 week fiscal quarters, anchored on the first Monday of 2023.
FISCAL_CALENDAR = RepeatingCalendar(anchor=date(2023, 1, 2), lengths=(28, 28, 35))


def compute_product_revenue(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute MRR per month and product. Products are deduplicated to prevent join fan-out."""
    totals = compute_monthly_totals(
        aggregate_by_terms(invoices, ["product_id"]), ["product_id"]
    )
    product_lookup = products.groupBy("product_id").agg(
        F.min("billing_frequency").alias("billing_frequency")
    )
    return totals.join(product_lookup, "product_id", "left").select(
        "month",
        "product_id",
        "billing_frequency",
        round_to_cents(F.col("earned")).alias("mrr_usd"),
    )


def compute_gross_and_credits(billing: Billing) -> DataFrame:
    """Compute gross revenue, credit note totals and net revenue per month and use case."""
    sign, earned = F.col("sign"), F.col("earned")
    signed_terms = aggregate_attributed_terms(billing).withColumn(
        "sign", F.signum(AMOUNT_USD).cast("int")
    )
    return (
        compute_monthly_totals(signed_terms, ["use_case", "sign"])
        .groupBy("month", "use_case")
        .agg(
            round_to_cents_or_zero(F.sum(F.when(sign > 0, earned))).alias("gross_usd"),
            round_to_cents_or_zero(F.sum(F.when(sign < 0, earned))).alias("credit_usd"),
            round_to_cents_or_zero(F.sum(earned)).alias("net_usd"),
            F.sum(F.when(sign < 0, F.col("n_slices")).otherwise(0)).alias(
                "n_credit_slices"
            ),
        )
        .withColumn(
            "credit_share", safe_divide(-F.col("credit_usd"), F.col("gross_usd"))
        )
    )


def compute_waterfall(invoices: DataFrame) -> DataFrame:
    """Sum revenue by billing and recognition month; ``months_ahead`` is negative if backdated."""
    return _sum_by_billed_and_earned_month(invoices).select(
        "billed_month",
        "month",
        months_diff(F.col("billed_month"), F.col("month")).alias("months_ahead"),
        F.col("n_priced").alias("n_slices"),
        round_to_cents(F.col("earned")).alias("revenue_usd"),
    )


def compute_rollforward(invoices: DataFrame) -> DataFrame:
    """Compute monthly billings, recognized revenue, and closing deferred and accrued balances.

    Revenue is deferred from its billing month until it is recognized, and accrued from its
    recognition month until it is billed. Each balance is the running sum of those ledger entries.
    """
    billed_month = F.col("billed_month")
    earned_month = F.col("month")
    amount = F.col("earned")
    deferred = F.when(billed_month < earned_month, amount)
    accrued = F.when(earned_month < billed_month, amount)

    def build_entry(
        month: Column, is_billing: bool, deferred_delta: Column, accrued_delta: Column
    ) -> Column:
        return F.struct(
            month.alias("month"),
            F.lit(is_billing).alias("is_billing"),
            deferred_delta.alias("defers"),
            accrued_delta.alias("accrues"),
        )

    entries = F.array(
        build_entry(billed_month, True, deferred, -accrued),
        build_entry(earned_month, False, -deferred, accrued),
    )
    monthly_totals = (
        _sum_by_billed_and_earned_month(invoices)
        .select(amount, F.inline(F.when(billed_month.isNotNull(), entries)))
        .groupBy("month")
        .agg(
            F.sum(F.when(F.col("is_billing"), amount)).alias("billed"),
            F.sum(F.when(~F.col("is_billing"), amount)).alias("earned"),
            F.sum("defers").alias("defers"),
            F.sum("accrues").alias("accrues"),
        )
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return fill_missing_months(monthly_totals).select(
        "month",
        round_to_cents_or_zero(F.col("billed")).alias("billed_usd"),
        round_to_cents_or_zero(F.col("earned")).alias("earned_usd"),
        round_to_cents_or_zero(F.sum("defers").over(cumulative_window)).alias(
            "deferred_usd"
        ),
        round_to_cents_or_zero(F.sum("accrues").over(cumulative_window)).alias(
            "accrued_usd"
        ),
    )


def compute_daily_rates(invoices: DataFrame) -> DataFrame:
    """Compute ``n_invoices`` and the unrounded ``rate`` per ``day`` with a sweep-line sum."""
    weight = F.col("weight")
    rate = prorate(to_cents(F.col(AMOUNT_USD)), F.lit(1), days_inclusive(START, END))
    rates = select_priced_periods(aggregate_by_terms(invoices), "weight").withColumn(
        "rate", multiply_share(rate, weight)
    )
    return explode_days(
        sum_overlapping_intervals(
            rates, [], START, END, {"n_invoices": weight, "rate": F.col("rate")}
        )
    )


def compute_daily_run_rate(invoices: DataFrame) -> DataFrame:
    """Compute revenue for every day in the billed date range, including days no invoice covers."""
    revenue = round_to_cents(F.col("rate")).alias("revenue_usd")
    return compute_daily_rates(invoices).select("day", "n_invoices", revenue)


def compute_period_revenue(invoices: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the revenue recognized in each period of ``calendar``."""
    totals = compute_amortized_totals(
        select_priced_periods(aggregate_by_terms(invoices), "weight"), calendar=calendar
    )
    next_start = calendar.first_day(calendar.number(F.col("period_start")) + 1)
    return totals.select(
        "period_start",
        F.date_sub(next_start, 1).alias("period_end"),
        F.col("n_slices").alias("n_invoices"),
        round_to_cents(F.col("earned")).alias("revenue_usd"),
    )


def _sum_by_billed_and_earned_month(invoices: DataFrame) -> DataFrame:
    """Compute exact totals per ``billed_month`` and recognition ``month``, ignoring null amounts."""
    billed_invoices = invoices.withColumn("billed_month", month_of("invoice_date"))
    totals = compute_monthly_totals(
        aggregate_by_terms(billed_invoices, ["billed_month"]), ["billed_month"]
    )
    return totals.filter(F.col("n_priced") > 0)
