"""Named profiling queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.profiling import amounts, estimates, keys, periods, summary
from earnspan.sources.billing import Billing, read_source, read_staged


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per invoice id, most frequent first, to check primary key uniqueness."""
    return keys.count_by_value(read_source(spark, data_dir, "invoices"), "invoice_id")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice matches against subscriptions, products, schools and customers."""
    return keys.compute_join_coverage(Billing.from_folder(spark, data_dir))


def products_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoiced products per subscription, in descending order."""
    invoices = read_source(spark, data_dir, "invoices")
    counts = keys.count_distinct_per_key(
        invoices, "subscription_id", products="product_id"
    )
    return keys.sort_by_count_desc(counts)


def customers_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoiced customers per subscription, in descending order."""
    invoices = read_source(spark, data_dir, "invoices")
    counts = keys.count_distinct_per_key(
        invoices, "subscription_id", customers="customer_id"
    )
    return keys.sort_by_count_desc(counts)


def customer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoiced subscriptions and products per customer."""
    invoices = read_source(spark, data_dir, "invoices")
    return keys.count_distinct_per_key(
        invoices, "customer_id", subscriptions="subscription_id", products="product_id"
    )


def out_of_period_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices dated outside their billing period."""
    metrics = summary.summarize_invoices(read_staged(spark, data_dir, "invoices"))
    return metrics.select(F.col("out_of_period").alias("n_invoices"))


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of invoices, credit notes and zero amounts, plus the min and max amount."""
    metrics = summary.summarize_invoices(read_staged(spark, data_dir, "invoices"))
    return metrics.select(*summary.AMOUNT_METRIC_COLUMNS)


def invoice_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start date and latest end date across all billing periods."""
    metrics = summary.summarize_invoices(read_staged(spark, data_dir, "invoices"))
    return metrics.select(*summary.DATE_RANGE_COLUMNS)


def subscription_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start date and latest billed-until date across all subscriptions."""
    return summary.get_subscription_date_range(
        read_staged(spark, data_dir, "subscriptions")
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source amounts, date ranges and anomaly counts in a single row."""
    billing = Billing.from_folder(spark, data_dir)
    return summary.summarize_sources(billing.invoices, billing.subscriptions)


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum amount charged for each product."""
    return amounts.compute_price_range(read_staged(spark, data_dir, "invoices"))


def revenue_by_use_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and net billings per use case, highest billings first."""
    return amounts.billings_by_use_case(Billing.from_folder(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and net billings per subscription status."""
    billing = Billing.from_folder(spark, data_dir)
    return amounts.billings_by_status(billing.invoices, billing.subscriptions)


def billing_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per period length, frequency and status, and label short periods."""
    return periods.compute_period_length_histogram(Billing.from_folder(spark, data_dir))


def subscription_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions whose billing starts after their start date or runs past their end."""
    billing = Billing.from_folder(spark, data_dir)
    return periods.find_misaligned_subscriptions(
        billing.subscriptions, billing.invoices
    )


def subscription_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions whose billing periods are misaligned with their dates."""
    billing = Billing.from_folder(spark, data_dir)
    return summary.count_misaligned_subscriptions(
        billing.subscriptions, billing.invoices
    )


def subscriptions_billed_outside_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions invoiced for days before their start date or after their end date."""
    billing = Billing.from_folder(spark, data_dir)
    return periods.find_misaligned_subscriptions(
        billing.subscriptions, billing.invoices, invoiced_early=True
    )


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing 12-month paying customers per use case."""
    return estimates.estimate_paying_customers(Billing.from_folder(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amounts charged per product and year."""
    return estimates.estimate_amount_percentiles(
        read_staged(spark, data_dir, "invoices")
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, such as resellers, account for at least 0.5% of all invoices."""
    return estimates.estimate_frequent_values(
        read_source(spark, data_dir, "invoices"), "customer_id"
    )
