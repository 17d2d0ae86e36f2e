"""Named audit queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnspan.audit.charges import (
    match_credit_notes,
    find_price_deviations,
    find_duplicate_charges,
)
from earnspan.audit.coverage import find_billing_overlaps, find_billing_gaps
from earnspan.audit.sampling import stratified_sample
from earnspan.sources.billing import Billing, read_staged
from earnspan.subscriptions.usable import get_valid_subscriptions


def billing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue leakage: date ranges in a subscription's term that no invoice covers."""
    billing = Billing.from_folder(spark, data_dir)
    return find_billing_gaps(
        get_valid_subscriptions(billing.subscriptions), billing.invoices
    )


def overlapping_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double billing: date ranges for which a subscription was charged more than once."""
    return find_billing_overlaps(read_staged(spark, data_dir, "invoices"))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical charges issued under multiple invoice ids."""
    return find_duplicate_charges(read_staged(spark, data_dir, "invoices"))


def credit_note_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match credit notes to their original invoices and flag unmatched or excessive credits."""
    return match_credit_notes(read_staged(spark, data_dir, "invoices"))


def price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that deviate by more than 25% from the product's usual price for the year."""
    return find_price_deviations(read_staged(spark, data_dir, "invoices"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 25 invoices and 25 credit notes per month."""
    return stratified_sample(read_staged(spark, data_dir, "invoices"))
