"""Profiling of billing periods against product billing frequencies and subscription dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.operators.joins import lookup_join
from earnspan.revenue.attribution import deduplicate_with_count, join_multiplicity
from earnspan.revenue.invoices import END, START
from earnspan.sources.billing import Billing

# Minimum days between start and end for a full billing period, followed by the report labels.
FULL_PERIOD_DAYS = {"monthly": 30, "quarterly": 90, "annual": 365}
SHORT_PERIOD = "Billing ended before full billing period"
FULL_PERIOD = "Full billing period"
STARTS_EARLY = "invoice starts before subscription"
ENDS_LATE = "invoice ends after subscription"


def compute_period_length_histogram(billing: Billing) -> DataFrame:
    """Count invoices per period length, billing frequency and subscription status, longest first.

    The length is ``datediff(end, start)``, one less than the number of billed days. A full non-leap
    year therefore has length 364 and is labelled short. Periods with an unknown frequency are never
    labelled short.
    """
    group_cols = ["billing_period_days", "billing_frequency", "status"]
    period_lengths = billing.invoices.select(
        "subscription_id",
        "product_id",
        F.datediff(END, START).alias("billing_period_days"),
    )
    statuses = deduplicate_with_count(
        billing.subscriptions, "subscription_id", "status", name="n_subscriptions"
    )
    frequencies = deduplicate_with_count(
        billing.products, "product_id", "billing_frequency", name="n_products"
    )
    full_period_days = F.create_map(
        *[F.lit(item) for pair in FULL_PERIOD_DAYS.items() for item in pair]
    )
    is_short = (
        F.col("billing_period_days") < full_period_days[F.col("billing_frequency")]
    )
    label = F.when(is_short, SHORT_PERIOD).otherwise(FULL_PERIOD)
    return (
        lookup_join(period_lengths, statuses, ["subscription_id"])
        .groupBy("billing_period_days", "product_id", "status")
        .agg(F.sum(join_multiplicity("n_subscriptions")).alias("n_invoices"))
        .join(frequencies, "product_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.sum(F.col("n_invoices") * join_multiplicity("n_products")).alias(
                "n_invoices"
            )
        )
        .select(*group_cols, label.alias("billing_period_classification"), "n_invoices")
        .orderBy(F.desc_nulls_first("billing_period_days"))
    )


def find_misaligned_subscriptions(
    subscriptions: DataFrame, invoices: DataFrame, *, invoiced_early: bool = False
) -> DataFrame:
    """Return subscriptions whose billing starts after their start date or runs past their end date.

    With ``invoiced_early``, check for billing that starts before the start date instead of after.
    In both modes, ``start_check`` flags an early start and ``end_check`` flags a late end.
    """
    terms = subscriptions.select(
        "subscription_id",
        F.col("start_date").alias("sub_start"),
        F.col("billed_until_date").alias("sub_end"),
    )
    invoice_ranges = invoices.groupBy("subscription_id").agg(
        F.min(START).alias("first_invoice_start"), F.max(END).alias("last_invoice_end")
    )
    starts_early = F.col("first_invoice_start") < F.col("sub_start")
    starts_late = F.col("first_invoice_start") > F.col("sub_start")
    ends_late = F.col("last_invoice_end") > F.col("sub_end")
    return (
        lookup_join(
            terms.distinct(),
            invoice_ranges,
            ["subscription_id"],
            "inner",
            keyed_like=terms,
        )
        .filter((starts_early if invoiced_early else starts_late) | ends_late)
        .withColumn("start_check", F.when(starts_early, STARTS_EARLY).otherwise("ok"))
        .withColumn("end_check", F.when(ends_late, ENDS_LATE).otherwise("ok"))
    )
