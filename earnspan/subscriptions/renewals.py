"""Upcoming renewals of active subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import month_of
from earnspan.functions.money import round_to_cents_or_zero
from earnspan.operators.rows import last_per_key
from earnspan.revenue.invoices import (
    AMOUNT_USD,
    END,
    START,
    select_subscription_charges,
)


def compute_upcoming_renewals(
    subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Aggregate renewals by month and billing method, using each subscription's latest charge."""
    latest_charges = last_per_key(
        select_subscription_charges(invoices).drop(END),
        ["subscription_id"],
        [START, AMOUNT_USD],
    )
    renewal_month = month_of(F.date_add("billed_until_date", 1))
    return (
        subscriptions.filter(F.col("status") == "active")
        .join(latest_charges, "subscription_id", "left")
        .groupBy(renewal_month.alias("renewal_month"), "billing_method")
        .agg(
            F.count("*").alias("n_subscriptions"),
            F.count_if(F.isnull(AMOUNT_USD)).alias("n_unpriced"),
            round_to_cents_or_zero(F.sum(AMOUNT_USD)).alias("expected_usd"),
        )
    )
