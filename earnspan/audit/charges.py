"""Audit checks for duplicate charges, credit notes and price deviations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import safe_divide, round_to_cents
from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.constraints import repeated_keys
from earnspan.operators.intervals import find_best_covering_rank
from earnspan.operators.joins import lookup_join
from earnspan.operators.rows import last_per_key
from earnspan.revenue.invoices import (
    AMOUNT_USD,
    END,
    START,
    select_subscription_charges,
    select_positive_amounts,
)
from earnspan.sources.scratch import materialize


def find_duplicate_charges(invoices: DataFrame) -> DataFrame:
    """Find charges with the same customer, subscription, period and amount but different ids."""
    charge_key = ("customer_id", "subscription_id", *INVOICE_TERMS)
    invoices_with_ids = invoices.dropna(subset=["invoice_id", "customer_id"])
    charges = select_subscription_charges(
        invoices_with_ids, "invoice_id", "customer_id"
    ).distinct()
    n_invoices = F.col("n_records")
    return repeated_keys(
        charges, charge_key, F.min("invoice_id").alias("first_invoice_id")
    ).select(
        *charge_key,
        n_invoices.alias("n_invoices"),
        "first_invoice_id",
        round_to_cents(F.col(AMOUNT_USD) * (n_invoices - 1)).alias("excess_usd"),
    )


def match_credit_notes(invoices: DataFrame) -> DataFrame:
    """Match each credit note to its original charge and flag credits that exceed the charge.

    Candidates are charges for the same subscription whose period contains the credit note's start
    date. They are ranked by latest start date, then largest amount, then smallest invoice id.
    """
    credit_notes = materialize(
        invoices.filter(F.col(AMOUNT_USD) < 0).select(
            F.col("invoice_id").alias("credit_note_id"),
            "subscription_id",
            F.col(START).alias("day"),
            F.col(AMOUNT_USD).alias("credit_usd"),
        ),
        "credit-notes",
    )
    candidates = select_subscription_charges(
        invoices.filter(F.col("invoice_id").isNotNull()), "invoice_id"
    )
    rank_key = F.struct(
        (-F.unix_date(START)).alias("age"),
        (-F.col(AMOUNT_USD)).alias("refundable"),
        "invoice_id",
    )
    best_matches = find_best_covering_rank(
        credit_notes, candidates, "subscription_id", "day", START, END, rank_key
    )
    refundable = F.col("best.refundable")
    outcome = (
        F.when(refundable.isNull(), "unmatched")
        .when(F.col("credit_usd") < refundable, "exceeds")
        .otherwise("matched")
    )
    return lookup_join(credit_notes, best_matches, ["subscription_id", "day"]).select(
        "credit_note_id",
        "subscription_id",
        "credit_usd",
        F.col("best.invoice_id").alias("original_invoice_id"),
        (-refundable).alias("original_usd"),
        outcome.alias("outcome"),
    )


def find_price_deviations(
    invoices: DataFrame, tolerance: Decimal = Decimal("0.25")
) -> DataFrame:
    """Find invoices whose relative deviation from the usual price exceeds ``tolerance``.

    The usual price is the most frequent amount per product and year, with ties broken by highest
    amount. The price list is materialized first so the broadcast decision uses its actual size.
    """
    group_keys = ["product_id", "year"]
    product_invoices = invoices.filter(F.col("product_id").isNotNull()).withColumn(
        "year", F.year(START)
    )
    price_counts = (
        select_positive_amounts(product_invoices, *group_keys)
        .groupBy(*group_keys, AMOUNT_USD)
        .count()
    )
    price_list = last_per_key(price_counts, group_keys, ["count", AMOUNT_USD]).select(
        *group_keys, F.col(AMOUNT_USD).alias("usual_usd")
    )
    charges = select_positive_amounts(product_invoices, "invoice_id", *group_keys)
    usual_price = F.col("usual_usd")
    price_diff = F.col(AMOUNT_USD) - usual_price
    return (
        lookup_join(charges, materialize(price_list, "prices"), group_keys, "inner")
        .filter(F.abs(price_diff) > usual_price * tolerance)
        .select(
            *charges.columns,
            usual_price,
            safe_divide(price_diff, usual_price).alias("deviation"),
        )
    )
