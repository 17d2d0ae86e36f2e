"""Churn and survival of valid subscriptions. Window functions run on monthly or daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnspan.functions.calendars import days_inclusive, month_of
from earnspan.functions.money import safe_divide
from earnspan.operators.intervals import fill_missing_months
from earnspan.operators.rows import with_exploded_column
from earnspan.sources.scratch import materialize
from earnspan.subscriptions.usable import is_cancelled


def compute_monthly_churn(subscriptions: DataFrame) -> DataFrame:
    """Count opening, started, cancelled and closing subscriptions per month.

    The churn rate is the fraction of opening subscriptions that end during the month, so it
    excludes subscriptions that start and end in the same month.
    """
    month = F.col("month")
    start_month = F.col("started")
    end_month = F.col("ended")
    n = F.col("count")
    period_counts = subscriptions.groupBy(
        month_of("start_date").alias("started"),
        F.when(is_cancelled(), month_of("billed_until_date")).alias("ended"),
    ).count()
    monthly_counts = (
        with_exploded_column(
            period_counts,
            "month",
            F.array_distinct(F.array(start_month, F.coalesce(end_month, start_month))),
        )
        .groupBy("month")
        .agg(
            F.sum(F.when(start_month == month, n)).alias("n_started"),
            F.sum(F.when(end_month == month, n)).alias("n_cancelled"),
            F.sum(F.when(start_month < month, n)).alias("n_churned"),
        )
    )
    net_change = F.col("n_started") - F.col("n_cancelled")
    opening_count = F.col("n_closing") - net_change
    return (
        fill_missing_months(monthly_counts)
        .fillna(0)
        .withColumn("n_closing", F.sum(net_change).over(Window.orderBy("month")))
        .select(
            "month",
            opening_count.alias("n_opening"),
            "n_started",
            "n_cancelled",
            "n_closing",
            safe_divide(F.col("n_churned"), opening_count).alias("churn_rate"),
        )
    )


def estimate_survival_curves(
    subscriptions: DataFrame, by: str = "billing_method"
) -> DataFrame:
    """Estimate a Kaplan-Meier subscription survival curve for each value of ``by``.

    Observation ends on the latest start date. Subscriptions not cancelled by then are
    right-censored: they count as at risk while observed, but not as cancellations.
    """
    periods = subscriptions.groupBy(
        by, "start_date", "billed_until_date", is_cancelled().alias("ended")
    )
    periods = materialize(periods.count(), "terms")
    as_of, n = F.col("as_of"), F.col("count")
    duration = days_inclusive("start_date", F.least("billed_until_date", as_of))
    event_observed = F.col("ended") & (F.col("billed_until_date") <= as_of)
    at_risk_window = Window.partitionBy(by).orderBy(F.desc("duration_days"))
    survival_window = Window.partitionBy(by).orderBy("duration_days")
    conditional_survival = safe_divide(
        F.col("n_at_risk") - F.col("n_cancelled"), F.col("n_at_risk")
    )
    return (
        periods.withColumn("as_of", periods.agg(F.max("start_date")).scalar())
        .groupBy(by, duration.alias("duration_days"))
        .agg(
            F.sum(n).alias("n_ending"),
            F.sum(F.when(event_observed, n)).alias("n_cancelled"),
        )
        .withColumn("n_at_risk", F.sum("n_ending").over(at_risk_window))
        .filter(F.col("n_cancelled") > 0)
        .select(by, "duration_days", "n_at_risk", "n_cancelled")
        .withColumn("survival", F.product(conditional_survival).over(survival_window))
    )
