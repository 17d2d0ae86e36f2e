"""Named customer queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnspan.customers import rankings, retention
from earnspan.customers.activity import count_daily_active
from earnspan.customers.groups import build_account_groups
from earnspan.customers.levels import (
    compute_customer_mrr,
    compute_net_billings,
    get_paying_months,
)
from earnspan.sources.billing import Billing, read_staged


def mrr_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MRR per customer and month."""
    return compute_customer_mrr(read_staged(spark, data_dir, "invoices"))


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by MRR, with company name and MRR share."""
    customers = read_staged(spark, data_dir, "customers")
    return rankings.rank_top_customers_by_month(
        _read_paying_months(spark, data_dir), customers
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ranked by net billings, with their cumulative share."""
    return rankings.compute_concentration(
        compute_net_billings(read_staged(spark, data_dir, "invoices"))
    )


def revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean, median and 90th percentile of MRR per paying customer."""
    return rankings.compute_mrr_distribution(_read_paying_months(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly MRR movements: new, reactivation, expansion, contraction and churn."""
    return retention.compute_mrr_movements(_read_paying_months(spark, data_dir))


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month net, gross and customer retention for each month."""
    return retention.compute_retention(_read_paying_months(spark, data_dir), months=12)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying customer counts and MRR by monthly cohort and cohort age."""
    return retention.compute_cohort_retention(_read_paying_months(spark, data_dir))


def active_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily counts of customers and subscriptions in a paid billing period."""
    return count_daily_active(read_staged(spark, data_dir, "invoices"))


def billing_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers grouped by shared schools, with each group's net billings."""
    billing = Billing.from_folder(spark, data_dir)
    return build_account_groups(billing.invoices, billing.subscriptions)


def _read_paying_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_paying_months(read_staged(spark, data_dir, "invoices"))
