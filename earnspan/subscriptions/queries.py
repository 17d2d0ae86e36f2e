"""Named subscription queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnspan.sources.billing import read_staged
from earnspan.subscriptions.churn import compute_monthly_churn, estimate_survival_curves
from earnspan.subscriptions.lineage import count_product_transitions, trace_lineage
from earnspan.subscriptions.renewals import compute_upcoming_renewals
from earnspan.subscriptions.usable import get_valid_subscriptions


def subscription_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of active, started and cancelled subscriptions, with the churn rate."""
    return compute_monthly_churn(_read_valid_subscriptions(spark, data_dir))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves by billing method, right-censoring ongoing subscriptions."""
    return estimate_survival_curves(_read_valid_subscriptions(spark, data_dir))


def subscription_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each subscription through consecutive plan changes to its root subscription."""
    return trace_lineage(_read_valid_subscriptions(spark, data_dir))


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between consecutive subscriptions."""
    return count_product_transitions(
        _read_valid_subscriptions(spark, data_dir),
        read_staged(spark, data_dir, "invoices"),
    )


def renewals_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly renewal counts and expected billings for active subscriptions."""
    return compute_upcoming_renewals(
        _read_valid_subscriptions(spark, data_dir),
        read_staged(spark, data_dir, "invoices"),
    )


def _read_valid_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_subscriptions(read_staged(spark, data_dir, "subscriptions"))
