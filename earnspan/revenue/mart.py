"""Build the Monthly Recurring Revenue (MRR) mart by month, use case and country.

Revenue is recognized daily, so February totals are lower than January's. Credit notes are treated
as negative invoices over their own billing period, and subscription status is ignored. Each total
is rounded once, after aggregation. Key combinations with no invoice slices produce no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.functions.money import round_to_cents
from earnspan.operators.amortize import (
    INVOICE_TERMS,
    amortize,
    compute_monthly_totals,
    aggregate_by_terms,
)
from earnspan.operators.intervals import explode_months
from earnspan.revenue.attribution import DIMENSIONS, attributed
from earnspan.revenue.invoices import END, START
from earnspan.sources.billing import Billing

MART_KEY = ("month", *DIMENSIONS)
MART_SOURCES = ("invoices", "subscriptions", "customers", "schools")


def build_month_spine(invoices: DataFrame) -> DataFrame:
    """Return every ``month`` from the earliest period start to the latest end, with no gaps."""
    bounds = invoices.agg(F.min(START).alias(START), F.max(END).alias(END))
    return explode_months(bounds, F.col(START), F.col(END)).select("month")


def compute_monthly_slices(enriched_invoices: DataFrame) -> DataFrame:
    """Amortize each invoice by month; ``days_in_month`` counts its billing days in that month."""
    return amortize(enriched_invoices).select(
        F.col("period_start").alias("month"),
        "invoice_id",
        "country",
        "use_case",
        "amount_usd",
        "billing_days",
        F.col("overlap_days").alias("days_in_month"),
        F.col("earned").alias("mrr_usd"),
    )


def mart_from_slices(slices: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_monthly_slices` into the mart."""
    return slices.groupBy(*MART_KEY).agg(
        round_to_cents(F.sum("mrr_usd")).alias("mrr_usd")
    )


def aggregate_attributed_terms(billing: Billing) -> DataFrame:
    """Aggregate invoices to one weighted row per use case, country, billing period and amount."""
    return aggregate_by_terms(attributed(billing, *INVOICE_TERMS), DIMENSIONS)


def mart_from_totals(totals: DataFrame) -> DataFrame:
    """Build the mart by rounding exact monthly totals to cents."""
    return totals.select(*MART_KEY, round_to_cents(F.col("earned")).alias("mrr_usd"))


def mart_from_terms(terms: DataFrame) -> DataFrame:
    """Build the mart by amortizing the output of `aggregate_attributed_terms`."""
    return mart_from_totals(compute_monthly_totals(terms, DIMENSIONS))


def compute_mart(billing: Billing) -> DataFrame:
    """Compute the same result as `mart_from_slices`, amortizing identical terms only once."""
    return mart_from_terms(aggregate_attributed_terms(billing))


def key_by_cell(df: DataFrame, value_col: str) -> DataFrame:
    """Select a null-safe struct join key ``cell``, and ``mrr_usd`` aliased to ``value_col``."""
    return df.select(
        F.struct(*MART_KEY).alias("cell"), F.col("mrr_usd").alias(value_col)
    )


def with_slice_counts(mart: DataFrame, slices: DataFrame) -> DataFrame:
    """Add ``n_slices``, the number of slices that contribute to each mart row."""
    counts = (
        slices.groupBy(*MART_KEY)
        .count()
        .select(F.struct(*MART_KEY).alias("cell"), "count")
    )
    joined = key_by_cell(mart, "mrr_usd").join(counts, "cell", "left")
    return joined.select(
        "cell.*", "mrr_usd", F.coalesce("count", F.lit(0)).alias("n_slices")
    )


def sort_for_report(mart: DataFrame) -> DataFrame:
    """Sort the mart by month, use case and country, with nulls last."""
    return mart.orderBy(*[F.asc_nulls_last(name) for name in MART_KEY])
