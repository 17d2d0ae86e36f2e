"""Profiling of invoiced amounts before amortization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import round_to_cents
from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import (
    deduplicate_with_count,
    join_multiplicity,
    get_subscription_use_cases,
)
from earnspan.revenue.invoices import select_positive_amounts
from earnspan.sources.billing import Billing


def compute_price_range(invoices: DataFrame) -> DataFrame:
    """Return the maximum and minimum positive amount per product."""
    return (
        select_positive_amounts(invoices, "product_id")
        .groupBy("product_id")
        .agg(
            F.max("amount_usd").alias("max_amount"),
            F.min("amount_usd").alias("min_amount"),
        )
    )


def billings_by_use_case(billing: Billing) -> DataFrame:
    """Return the distinct invoice count and net billings per use case, highest billings first."""
    use_cases = get_subscription_use_cases(billing)
    totals = _aggregate_billings_by(
        billing.invoices, use_cases, "use_case", "total_revenue_usd"
    )
    return totals.orderBy(F.desc_nulls_first("total_revenue_usd"))


def billings_by_status(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the distinct invoice count and net billings per subscription status."""
    statuses = deduplicate_with_count(
        subscriptions, "subscription_id", "status", name="n_subscriptions"
    )
    return _aggregate_billings_by(invoices, statuses, "status", "total_revenue")


def _aggregate_billings_by(
    invoices: DataFrame, lookup: DataFrame, group_col: str, total_col: str
) -> DataFrame:
    """Aggregate invoices by a subscription attribute, weighting amounts by join multiplicity."""
    amounts = invoices.select("invoice_id", "subscription_id", "amount_usd")
    weighted_amount = F.col("amount_usd") * join_multiplicity("n_subscriptions").cast(
        "decimal(19,0)"
    )
    return (
        lookup_join(amounts, lookup, ["subscription_id"])
        .groupBy(group_col)
        .agg(
            F.count_distinct("invoice_id").alias("invoice_count"),
            round_to_cents(F.sum(weighted_amount)).alias(total_col),
        )
    )
