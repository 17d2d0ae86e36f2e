"""Deduplication and date validation for staged subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate by ID, dropping null IDs, IDs with conflicting rows and invalid date ranges."""
    attributes = F.struct(
        *[name for name in subscriptions.columns if name != "subscription_id"]
    )
    return (
        subscriptions.filter(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.min(attributes).alias("least"), F.max(attributes).alias("greatest"))
        .filter(F.col("least") == F.col("greatest"))
        .select("subscription_id", "least.*")
        .filter(F.col("start_date") <= F.col("billed_until_date"))
    )


def is_cancelled() -> Column:
    """Flag cancelled subscriptions, which end on ``billed_until_date``. All others are ongoing."""
    return F.col("status").eqNullSafe("cancelled")
