"""Single-row summaries of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.profiling.periods import find_misaligned_subscriptions
from earnspan.revenue.invoices import END, START, is_dated_outside_period

AMOUNT_METRIC_COLUMNS = (
    "total_invoices",
    "credit_notes",
    "zero_amount",
    "min_amount",
    "max_amount",
)
DATE_RANGE_COLUMNS = ("earliest_start", "latest_end")


def summarize_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoice counts, min and max amounts, the date range and the out-of-period count.

    Spark prunes any aggregates that the caller does not select.
    """
    amount = F.col("amount_usd")
    has_rows = F.count("*") > 0
    return invoices.agg(
        F.count("*").alias("total_invoices"),
        F.when(has_rows, F.count_if(amount < 0)).alias("credit_notes"),
        F.when(has_rows, F.count_if(amount == 0)).alias("zero_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.min(START).alias("earliest_start"),
        F.max(END).alias("latest_end"),
        F.count_if(is_dated_outside_period()).alias("out_of_period"),
    )


def get_subscription_date_range(subscriptions: DataFrame) -> DataFrame:
    """Return the earliest start date and latest billed-until date across all subscriptions."""
    return subscriptions.agg(
        F.min("start_date").alias("earliest_start"),
        F.max("billed_until_date").alias("latest_end"),
    )


def count_misaligned_subscriptions(
    subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count the distinct ids from `find_misaligned_subscriptions` as ``n_subscriptions``."""
    misaligned = find_misaligned_subscriptions(subscriptions, invoices)
    return misaligned.agg(F.count_distinct("subscription_id").alias("n_subscriptions"))


def summarize_sources(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Combine the invoice summary, subscription date range and anomaly count into a single row."""
    sub_range_cols = ("earliest_sub_start", "latest_sub_end")
    combined = summarize_invoices(invoices)
    for summary in (
        get_subscription_date_range(subscriptions).toDF(*sub_range_cols),
        count_misaligned_subscriptions(subscriptions, invoices).toDF(
            "anomalous_subscriptions"
        ),
    ):
        combined = combined.unionByName(summary, allowMissingColumns=True)
    columns = (
        *AMOUNT_METRIC_COLUMNS,
        *DATE_RANGE_COLUMNS,
        *sub_range_cols,
        "out_of_period",
        "anomalous_subscriptions",
    )
    return combined.agg(*[F.max(name).alias(name) for name in columns])
