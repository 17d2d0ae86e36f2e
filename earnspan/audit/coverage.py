"""Detect gaps and overlaps in subscription billing periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import days_inclusive
from earnspan.operators.intervals import sum_overlapping_intervals
from earnspan.revenue.invoices import (
    AMOUNT_USD,
    END,
    START,
    select_subscription_charges,
    select_priced_periods,
)


def find_billing_gaps(valid_subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Find the maximal date ranges in each valid subscription's term that no invoice covers.

    Zero-amount invoices count as coverage; credit notes do not. Terms and invoices are unioned and
    processed in one sweep-line pass, which avoids joining the two tables.
    """
    terms = valid_subscriptions.select(
        "subscription_id",
        F.col("start_date").alias(START),
        F.col("billed_until_date").alias(END),
        F.lit(1).alias("is_term"),
    )
    billed_periods = (
        select_priced_periods(
            invoices.filter(F.col("subscription_id").isNotNull()), "subscription_id"
        )
        .filter(F.col(AMOUNT_USD) >= 0)
        .select("subscription_id", START, END, F.lit(0).alias("is_term"))
    )
    count_exprs = {"n_terms": F.col("is_term"), "n_invoices": 1 - F.col("is_term")}
    return (
        sum_overlapping_intervals(
            terms.unionByName(billed_periods),
            ["subscription_id"],
            START,
            END,
            count_exprs,
        )
        .filter("n_terms > 0 AND n_invoices = 0")
        .select(
            "subscription_id",
            F.col("first_day").alias("gap_start"),
            F.col("last_day").alias("gap_end"),
            days_inclusive("first_day", "last_day").alias("gap_days"),
        )
    )


def find_billing_overlaps(invoices: DataFrame) -> DataFrame:
    """Find the maximal date ranges in which a subscription has two or more distinct charges."""
    charges = select_subscription_charges(
        invoices, "invoice_id", "customer_id", "product_id", "invoice_date"
    )
    segments = sum_overlapping_intervals(
        charges.distinct(), ["subscription_id"], START, END, {"depth": F.lit(1)}
    )
    # Gaps and islands: segments are contiguous, so an overlap continues until the next segment
    # with fewer than two charges.
    island_id = F.count_if(F.col("depth") < 2).over(
        Window.partitionBy("subscription_id").orderBy("first_day")
    )
    overlap_start = F.min("first_day")
    overlap_end = F.max("last_day")
    return (
        segments.withColumn("partings", island_id)
        .filter(F.col("depth") >= 2)
        .groupBy("subscription_id", "partings")
        .agg(
            overlap_start.alias("overlap_start"),
            overlap_end.alias("overlap_end"),
            days_inclusive(overlap_start, overlap_end).alias("overlap_days"),
            F.max("depth").alias("max_depth"),
        )
        .drop("partings")
    )
