"""Named data-quality queries over a data directory. A check passes if it returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnspan.operators.rows import union_all
from earnspan.quality import reconciliation, violations
from earnspan.quality.report import build_quality_report
from earnspan.quality.unattributed import revenue_by_fault
from earnspan.revenue.mart import compute_mart
from earnspan.sources.billing import Billing, read_source, read_staged


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary key values in the source tables."""
    return violations.find_duplicate_ids(Billing.from_folder(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows in the staged tables and the mart that have a null in a required column."""
    billing = Billing.from_folder(spark, data_dir)
    return violations.find_not_null_violations(billing, compute_mart(billing))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices and subscriptions whose foreign keys have no matching parent row."""
    return violations.find_foreign_key_violations(Billing.from_folder(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing methods, frequencies, statuses and use cases outside the accepted values."""
    return violations.find_accepted_value_violations(
        Billing.from_folder(spark, data_dir)
    )


def check_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices dated outside their billing period."""
    return violations.find_misdated_invoices(read_staged(spark, data_dir, "invoices"))


def check_billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with an invalid billing period and whether their revenue is recognized."""
    return violations.find_invalid_periods(read_staged(spark, data_dir, "invoices"))


def check_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw dates and amounts that cannot be parsed during staging."""
    return union_all(
        violations.find_unparseable_values(table, read_source(spark, data_dir, table))
        for table in ("invoices", "subscriptions")
    )


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return use case and country groups whose amortized and invoiced revenue do not match."""
    return reconciliation.find_mismatches(_totals(spark, data_dir))


def check_reconciliation_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue mismatches, including null dimensions and groups missing from the mart."""
    return reconciliation.find_strict_mismatches(_totals(spark, data_dir))


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amortized and invoiced revenue for every use case and country in the mart."""
    return reconciliation.reconcile_groups(_totals(spark, data_dir))


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month of the mart against an independent sum of daily invoice revenue."""
    billing = Billing.from_folder(spark, data_dir)
    return reconciliation.reconcile_months(compute_mart(billing), billing.invoices)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 32 checks on the staged tables and the mart."""
    return build_quality_report(Billing.from_folder(spark, data_dir))


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.recompute_group_totals(Billing.from_folder(spark, data_dir))


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue missing a country or use case, grouped by the source row that caused it."""
    return revenue_by_fault(Billing.from_folder(spark, data_dir))
