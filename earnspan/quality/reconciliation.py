"""Reconcile amortized revenue against invoiced amounts.

For each use case and country, the mart total across all months must match the invoiced total.
A tolerance is needed because rounding each mart row shifts a total by up to half a cent per month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.calendars import month_of
from earnspan.functions.money import round_to_cents, round_to_cents_or_zero
from earnspan.operators.amortize import has_slices
from earnspan.operators.rows import with_optimizer_barrier
from earnspan.quality.rules import RECONCILIATION_TOLERANCE
from earnspan.revenue.attribution import DIMENSIONS
from earnspan.revenue.mart import aggregate_attributed_terms, mart_from_terms
from earnspan.revenue.recognition import compute_daily_rates
from earnspan.sources.billing import Billing

_HALF_CENT = Decimal("0.005")


def compute_group_totals(mart: DataFrame, terms: DataFrame) -> DataFrame:
    """Aggregate the mart and the weighted, attributed invoices by use case and country.

    Returns ``amortized_amount``, ``raw_amount``, ``unbooked_amount`` (invoices that produce no
    slices) and ``in_mart``. Groups with null dimensions are included.
    """
    weighted_amount = F.col("amount_usd") * F.col("weight").cast("decimal(19,0)")
    invoiced = terms.select(
        *DIMENSIONS,
        weighted_amount.alias("raw"),
        F.when(~has_slices(), weighted_amount).alias("unbooked"),
    )
    return (
        mart.unionByName(invoiced, allowMissingColumns=True)
        .groupBy(*DIMENSIONS)
        .agg(
            F.sum("mrr_usd").alias("amortized_amount"),
            round_to_cents(F.sum("raw")).alias("raw_amount"),
            round_to_cents(F.sum("unbooked")).alias("unbooked_amount"),
            (F.count("month") > 0).alias("in_mart"),
        )
    )


def recompute_group_totals(billing: Billing) -> DataFrame:
    """Rebuild the mart from the source tables and compute its group totals."""
    terms = with_optimizer_barrier(aggregate_attributed_terms(billing))
    return compute_group_totals(mart_from_terms(terms), terms)


def find_mismatches(
    totals: DataFrame, tolerance: Decimal = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Return groups whose amortized and invoiced totals differ by at least ``tolerance``.

    Groups with a null dimension or a null total are skipped.
    """
    diff = F.abs(F.col("amortized_amount") - F.col("raw_amount"))
    return (
        totals.dropna(subset=list(DIMENSIONS))
        .select(*DIMENSIONS, "amortized_amount", "raw_amount", diff.alias("diff"))
        .filter(F.col("diff") >= tolerance)
    )


def find_strict_mismatches(
    totals: DataFrame, tolerance: Decimal = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Like `find_mismatches`, but include null dimensions and groups missing from the mart."""
    amount_columns = ("amortized_amount", "raw_amount", "unbooked_amount")
    diff = F.abs(F.col("amortized_amount") - F.col("raw_amount"))
    problem = F.when(~F.col("in_mart"), "missing_in_mart").when(
        diff >= tolerance, "mismatch"
    )
    return (
        totals.withColumns(
            {name: round_to_cents_or_zero(F.col(name)) for name in amount_columns}
        )
        .select(
            *DIMENSIONS, problem.alias("problem"), *amount_columns, diff.alias("diff")
        )
        .filter(F.col("problem").isNotNull())
    )


def reconcile_groups(
    totals: DataFrame, tolerance: Decimal = RECONCILIATION_TOLERANCE
) -> DataFrame:
    """Return every mart group with a ``check`` flag that is true if the group reconciles.

    Groups with a null dimension always fail, since they cannot be traced to a group of invoices.
    """
    is_attributed = F.col("use_case").isNotNull() & F.col("country").isNotNull()
    check_sum = F.when(is_attributed, F.col("raw_amount"))
    diff = F.abs(F.col("amortized_amount") - check_sum)
    return totals.filter("in_mart").select(
        *DIMENSIONS,
        F.col("amortized_amount").alias("mrr_sum"),
        check_sum.alias("check_sum"),
        F.coalesce(diff < tolerance, F.lit(False)).alias("check"),
        diff.alias("diff"),
    )


def reconcile_months(mart: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compare each month's mart total with the sum of the invoices' daily rates for that month.

    Totals across all months miss revenue booked in the wrong month, and join fan-out from
    duplicate dimension keys, which inflates both sides. This check catches both because the daily
    side is neither sliced nor joined. It excludes reversed periods, so any that were booked also
    show up as differences. A month ``agrees`` if ``excess_usd`` is within cent-rounding error.
    """
    daily_rates = compute_daily_rates(invoices).select(
        month_of("day").alias("month"), "rate"
    )
    mart_total = round_to_cents_or_zero(F.sum("mrr_usd"))
    daily_total = round_to_cents_or_zero(F.sum("rate"))
    n_rounded_values = F.count("mrr_usd") + 1
    return (
        mart.unionByName(daily_rates, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            mart_total.alias("mart_usd"),
            daily_total.alias("daily_usd"),
            (mart_total - daily_total).alias("excess_usd"),
            (F.abs(mart_total - daily_total) <= n_rounded_values * _HALF_CENT).alias(
                "agrees"
            ),
        )
    )
