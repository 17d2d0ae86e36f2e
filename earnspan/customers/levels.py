"""MRR per customer and month, the basis for the other customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import round_to_cents
from earnspan.operators.amortize import INVOICE_TERMS, compute_monthly_totals


def compute_customer_mrr(invoices: DataFrame) -> DataFrame:
    """Compute ``n_slices`` and rounded ``mrr_usd`` per non-null customer and month with a slice."""
    customer_invoices = invoices.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", *INVOICE_TERMS
    )
    totals = compute_monthly_totals(customer_invoices, ["customer_id"], many_keys=True)
    return totals.select(
        "customer_id",
        "month",
        "n_slices",
        round_to_cents(F.col("earned")).alias("mrr_usd"),
    )


def get_paying_months(invoices: DataFrame) -> DataFrame:
    """Return the `compute_customer_mrr` rows with positive MRR. Other months count as zero MRR."""
    return compute_customer_mrr(invoices).filter(F.col("mrr_usd") > 0).drop("n_slices")


def compute_net_billings(invoices: DataFrame) -> DataFrame:
    """Compute ``net_usd`` per non-null customer: total invoiced minus credit notes."""
    customer_invoices = invoices.filter(F.col("customer_id").isNotNull())
    return customer_invoices.groupBy("customer_id").agg(
        round_to_cents(F.sum("amount_usd")).alias("net_usd")
    )
