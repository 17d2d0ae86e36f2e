"""Named revenue queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.operators.amortize import INVOICE_TERMS
from earnspan.operators.intervals import overlap_join
from earnspan.operators.rows import with_optimizer_barrier
from earnspan.revenue import recognition, trends
from earnspan.revenue.attribution import enrich
from earnspan.revenue.invoices import END, START
from earnspan.revenue.mart import compute_mart, build_month_spine
from earnspan.sources.billing import Billing, read_staged, read_weighted_rows
from earnspan.sources.scratch import materialize


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly date spine for reports, covering the full range of billing periods."""
    return build_month_spine(
        read_weighted_rows(spark, data_dir, "invoices", START, END)
    )


def month_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join each invoice to the month spine rows that overlap its billing period."""
    invoices = read_staged(spark, data_dir, "invoices").select("invoice_id", START, END)
    spine = month_spine(spark, data_dir).select(
        F.col("month").alias("period_start"), F.last_day("month").alias("period_end")
    )
    joined = overlap_join(
        with_optimizer_barrier(invoices), START, END, materialize(spine, "spine")
    )
    return joined.select(F.col("period_start").alias("month"), "invoice_id", START, END)


def enrich_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice with its billing period length, country and use case."""
    return enrich(Billing.from_folder(spark, data_dir))


def mrr_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR per month and product, labelled with the billing frequency."""
    products = read_staged(spark, data_dir, "products")
    return recognition.compute_product_revenue(
        _read_invoice_terms(spark, data_dir, "product_id"), products
    )


def mrr_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals, with subtotals and shares by use case and by country."""
    return trends.compute_subtotals(compute_mart(Billing.from_folder(spark, data_dir)))


def mrr_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MoM growth, YoY growth and trailing 12-month revenue per use case and country."""
    return trends.compute_growth_rates(
        compute_mart(Billing.from_folder(spark, data_dir))
    )


def credit_note_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much gross revenue is offset by credit notes per month and use case."""
    return recognition.compute_gross_and_credits(Billing.from_folder(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by billing month and recognition month."""
    return recognition.compute_waterfall(
        _read_invoice_terms(spark, data_dir, "invoice_date")
    )


def deferred_revenue_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly billings, recognized revenue, and deferred and accrued balances."""
    return recognition.compute_rollforward(
        _read_invoice_terms(spark, data_dir, "invoice_date")
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, a run rate that is independent of month length."""
    return recognition.compute_daily_run_rate(_read_invoice_terms(spark, data_dir))


def revenue_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per 4-4-5 fiscal period instead of per calendar month."""
    return recognition.compute_period_revenue(
        _read_invoice_terms(spark, data_dir), recognition.FISCAL_CALENDAR
    )


def _read_invoice_terms(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return read_weighted_rows(spark, data_dir, "invoices", *keys, *INVOICE_TERMS)
